"""Jobs that apply and compare saved models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiprank.errors import InputError
from skiprank.jobs.reporting import open_csv_files, quarantine_rows
from skiprank.model_table import ModelTable
from skiprank.operators.differences import FeatureLookup
from skiprank.operators.evaluation import pair_accuracy, replay_clicks
from skiprank.operators.features import numeric_feature_names
from skiprank.operators.ranking import TOP_K, ranking_order, interleaved, leaders, rank
from skiprank.plans.groups import GroupKey, top_k
from skiprank.plans.sizing import shuffled
from skiprank.schemas import (
    CLICK_LOG,
    DOC_ID,
    NAMED_MODELS,
    SCORE,
    quoted,
    require_columns,
)
from skiprank.sources.file_formats import (
    FEATURE_FOLDER,
    parse_feature_records,
    missing_features,
)
from skiprank.sources.inputs import read_features, read_pairs
from skiprank.sources.models import CURRENT_MODEL, load_model, load_scaler
from skiprank.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)

_MAX_LOGGED_MODELS = 100


def rank_with_saved_model(
    spark: SparkSession,
    model: str,
    features: str,
    k: int = TOP_K,
    full: bool = False,
    model_name: str = CURRENT_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Score every query's candidates with a saved model, and return the top ``k`` per query.

    If ``full`` is set, all candidates are returned with all their columns. If ``output`` is set,
    the result is also written to ``ranking``.
    """
    scored = load_model(spark, model, model_name).with_score(
        read_features(spark, features)
    )
    if full:
        ranked = rank(
            scored.withColumnRenamed("position", "baseline_position"), position=SCORE
        )
    else:
        columns = (DOC_ID, "long_common_name", SCORE)
        require_columns(scored, columns, f"input {features}")
        ranked = leaders(scored.select("query", *columns), k).select(
            "query", "position", *columns
        )
    return replace_table(ranked, f"{output}/ranking") if output else ranked


def rank_feature_files(
    spark: SparkSession, model: str, files: str, output: str, k: int = TOP_K
) -> DataFrame:
    """Score feature files, and write the top ``k`` records per file to ``ranking``.

    Files missing a model feature go to ``refused_files``. In the remaining files, records with no
    id or a non-numeric feature go to ``refused_records``. Both tables have a ``reason`` column.
    """
    rank_model = load_model(spark, model)
    feature_files = open_csv_files(spark, files, FEATURE_FOLDER, output)
    invalid_files = missing_features(feature_files, {"": rank_model}).filter(
        ~F.col("can_score")
    )
    file_reason = F.concat(F.lit("missing_column: "), "missing_features").alias(
        "reason"
    )
    invalid_files = invalid_files.select("file_id", "file_name", file_reason)
    invalid_files = quarantine_rows(
        invalid_files, f"{output}/refused_files", "files lack a feature of the model"
    )

    scored = rank_model.with_score(
        parse_feature_records(feature_files, rank_model.features)
    )
    null_features = F.concat_ws(
        ",", *(F.when(F.isnull(quoted(f)), f) for f in rank_model.features)
    )
    record_reason = F.when(F.isnull(DOC_ID), "no_id").otherwise(
        F.concat(F.lit("not_a_number: "), null_features)
    )
    invalid_records = scored.filter(F.isnull(DOC_ID) | F.isnull(SCORE))
    invalid_records = invalid_records.select(
        "file_id", "record_no", DOC_ID, record_reason.alias("reason")
    )
    invalid_records = invalid_records.join(
        shuffled(invalid_files), "file_id", "left_anti"
    )
    quarantine_rows(
        invalid_records, f"{output}/refused_records", "records cannot be scored"
    )

    valid_records = scored.dropna(subset=[DOC_ID, SCORE])
    top_records = top_k(
        valid_records, "file_id", ranking_order(SCORE, DOC_ID, "record_no"), k
    )
    top_records = top_records.select(
        "file_id", "position", "query", "record_no", DOC_ID, SCORE
    )
    return replace_table(top_records, f"{output}/ranking")


def standardize_features(
    spark: SparkSession, scaler: str, features: str, output: str | None = None
) -> DataFrame:
    """Standardize stored features with a saved scaler, or the scaler of a saved model.

    If ``output`` is set, the result is also written to ``standardized``.
    """
    saved_scaler = load_scaler(spark, scaler)
    standardized = saved_scaler.standardize(read_features(spark, features))
    standardized = standardized.select(
        "query", DOC_ID, *map(quoted, saved_scaler.features)
    ).distinct()
    return (
        replace_table(standardized, f"{output}/standardized")
        if output
        else standardized
    )


def interleave_rankings(
    spark: SparkSession,
    model: str,
    features: str,
    output: str,
    model_name: str = CURRENT_MODEL,
) -> DataFrame:
    """Interleave each query's learned and baseline rankings into the serving table ``interleaved``.

    Every query gets two lists, one starting with each ranking. Serve either at random, and
    attribute each click to its row's ``source``.
    """
    merged = interleaved(
        read_features(spark, features), load_model(spark, model, model_name)
    )
    return replace_table(merged, f"{output}/interleaved")


def compare_on_pairs(
    spark: SparkSession,
    models: str,
    pairs: str,
    features: str,
    output: str | None = None,
) -> DataFrame:
    """Compute every saved model's accuracy and hinge loss on stored preferences.

    If ``output`` is set, models that require a missing feature are listed in ``refused_models``.
    """
    feature_rows = read_features(spark, features)
    preferences = read_pairs(spark, pairs)
    model_table = _filter_applicable_models(models, feature_rows, output)
    differences = FeatureLookup.of(feature_rows, model_table.features).differences(
        preferences
    )
    return pair_accuracy(
        differences, model_table, GroupKey.measure(preferences, "query")
    )


def compare_on_clicks(
    spark: SparkSession,
    models: str,
    clicks: str,
    features: str,
    output: str | None = None,
) -> DataFrame:
    """Replay a click log to measure how high every saved model would rank the clicked results.

    If ``output`` is set, models that require a missing feature are listed in ``refused_models``.
    """
    feature_rows = read_features(spark, features)
    click_log = read_table(spark, clicks, CLICK_LOG)
    return replay_clicks(
        click_log, feature_rows, _filter_applicable_models(models, feature_rows, output)
    )


def _filter_applicable_models(
    models: str, feature_rows: DataFrame, output: str | None
) -> ModelTable:
    """Load the saved models, and report those that require a feature missing from ``feature_rows``."""
    available_features = numeric_feature_names(feature_rows)
    if not available_features:
        raise InputError("the feature input has no numeric column to use as a feature")
    model_table = ModelTable.of(
        read_table(feature_rows.sparkSession, models, NAMED_MODELS), available_features
    )
    for name, missing in model_table.refused.orderBy("model").head(_MAX_LOGGED_MODELS):
        log.warning("model %r is refused: the features lack %s", name, missing)
    if output:
        quarantine_rows(
            model_table.refused,
            f"{output}/refused_models",
            "models need another feature",
        )
    return model_table
