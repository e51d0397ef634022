"""Read and write rankings as one CSV file per list, with a header and the top result first."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skiprank.filesystem import StoragePath
from skiprank.functions.labels import query_file_name
from skiprank.plans.limits import GROUP_ROWS, task_count
from skiprank.schemas import DOC_ID
from skiprank.sources.csv_tables import CsvTable
from skiprank.sources.plain_files import (
    format_csv_header,
    format_csv_line,
    replace_files,
)
from skiprank.sources.snapshots import MANIFEST


def publish_rankings(
    ranked_df: DataFrame, folder: str, file_name: Column | None = None
) -> None:
    """Write one file per query, sorted by ``position``, overwriting the previous run's output.

    Unless ``file_name`` overrides it, the name is ``<slug>.csv`` whenever that identifies the query.
    Long lists are split into position ranges, which are sorted and written in parallel.
    """
    spark = ranked_df.sparkSession
    name_col = query_file_name("query") if file_name is None else file_name
    piece = F.floor(F.col("position") / GROUP_ROWS.get(spark))
    lines_df = (
        ranked_df.select(name_col, format_csv_line(ranked_df.schema), piece, "position")
        .toDF("file_name", "line", "piece", "position")
        .repartition(task_count(spark), "file_name", "piece")
        .sortWithinPartitions("file_name", "position")
    )
    replace_files(
        lines_df.drop("position"),
        folder,
        format_csv_header(ranked_df.columns),
        in_pieces=True,
    )


def has_query_column(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder's rankings were written by ``publish_rankings``."""
    return StoragePath(spark, f"{folder}/{MANIFEST}").exists()


def read_rankings(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read published rankings with the given schema, plus an ``_origin`` column.

    CSV does not distinguish '' from null. Both are read as null, except in the key columns, which
    are never null.
    """
    key_columns = [name for name in schema.names if name in ("query", DOC_ID)]
    return CsvTable.read(spark, folder, schema).rows.fillna("", key_columns)
