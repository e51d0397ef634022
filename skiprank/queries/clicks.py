"""Click log queries for preference pairs, data quality, position bias and volume."""

from pyspark.sql import DataFrame, SparkSession

from skiprank.jobs import preferences
from skiprank.learning.position_bias import estimate_position_bias
from skiprank.operators import clicks, sketches
from skiprank.operators.ranking import rank
from skiprank.operators.sampling import sample_by_position
from skiprank.queries.tables import (
    load,
    create_output_dir,
    get_table_path,
    get_table_paths,
)
from skiprank.schemas import BASELINE_SCORE, DOC_ID


def click_log_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pairs per logged list, preferring each click over every result skipped above it."""
    return preferences.pair_click_log(
        spark, get_table_path(data_dir, "click_log"), create_output_dir(spark)
    )


def clicks_to_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mirrored feature differences and vote counts for each distinct logged preference."""
    input_paths = get_table_paths(data_dir, "click_log", "feature_rows")
    return preferences.clicks_to_training_rows(
        spark, *input_paths, create_output_dir(spark)
    )


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count result lists, clicks and preference pairs per query."""
    return clicks.click_stats_per_query(_load_click_log(spark, data_dir))


def click_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged result lists that are incomplete or inconsistent."""
    return clicks.find_invalid_lists(_load_click_log(spark, data_dir))


def click_rate_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed and assumed click-through rates at each position."""
    return clicks.click_rates_by_position(_load_click_log(spark, data_dir))


def document_click_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clicks over position-based expected clicks for each query and document."""
    return clicks.lift(_load_click_log(spark, data_dir))


def cascade_click_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate document attractiveness and satisfaction, assuming users stop at the last click."""
    return clicks.cascade_estimates(_load_click_log(spark, data_dir))


def position_bias_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each position's examination probability, controlling for the documents shown."""
    return estimate_position_bias(_load_click_log(spark, data_dir))


def position_weighted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each baseline ranking with a probability that decays by position to mimic clicks."""
    scores_df = load(spark, data_dir, "feature_rows").select(
        "query", DOC_ID, BASELINE_SCORE
    )
    return sample_by_position(rank(scores_df, position=BASELINE_SCORE)).drop(
        BASELINE_SCORE
    )


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct query, document and query-document counts, per day and overall."""
    return sketches.daily_reach(_load_click_log(spark, data_dir))


def approx_heavy_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter queries that account for at least 1% of the click log."""
    return sketches.heavy_queries(_load_click_log(spark, data_dir))


def _load_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "click_log")
