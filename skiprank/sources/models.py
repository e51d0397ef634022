"""Save and load models as a small table of each feature's ordinal, name, mean, scale and weight."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skiprank.errors import InputError
from skiprank.model import RankModel, Scaler
from skiprank.plans.sizing import collect_config_rows
from skiprank.schemas import MODEL, NAMED_MODELS, SCALER
from skiprank.sources.snapshots import publish_snapshot
from skiprank.sources.tables import read_table

CURRENT_MODEL = "current"


def save_model(spark: SparkSession, model: RankModel, folder: str) -> str:
    """Publish the weights, scaler and feature order in one snapshot to keep them consistent."""
    return publish_snapshot(spark, folder, model.to_frame(spark).write.parquet)


def load_model(spark: SparkSession, path: str, name: str = CURRENT_MODEL) -> RankModel:
    """Load a saved model, selecting it by ``name`` if the path contains several."""
    return RankModel.from_rows(*_load_saved_rows(spark, path, name, MODEL))


def load_scaler(spark: SparkSession, path: str, name: str = CURRENT_MODEL) -> Scaler:
    """Load a scaler that was saved alone or as part of a model."""
    return Scaler.from_rows(*_load_saved_rows(spark, path, name, SCALER))


def save_models(models: DataFrame, folder: str) -> str:
    """Publish a table of named models, keeping each model's rows contiguous in one file."""
    writer = models.repartition("model").sortWithinPartitions("model", "ordinal").write
    return publish_snapshot(models.sparkSession, folder, writer.parquet)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Load a table of any number of named models, raising ``InputError`` if any value is null."""
    models = read_table(spark, path, NAMED_MODELS)
    if incomplete_row := models.filter(
        F.greatest(*map(F.isnull, models.columns))
    ).first():
        null_cols = ", ".join(
            name for name in models.columns if incomplete_row[name] is None
        )
        raise InputError(
            f"model {incomplete_row.model!r} of {path} lacks a feature's {null_cols}"
        )
    return models


def _load_saved_rows(
    spark: SparkSession, path: str, name: str, schema: StructType
) -> tuple[list[Row], str]:
    """Return the saved rows and a source label for error messages."""
    read_schema = StructType([NAMED_MODELS["model"], *schema])
    df = read_table(spark, path, read_schema, ["model"])
    source_label = f"model {path}"
    if "model" in df.columns:
        df = df.filter(F.col("model") == name)
        source_label = f"model {name!r} of {path}"
    return collect_config_rows(df.select(*schema.names), "features"), source_label
