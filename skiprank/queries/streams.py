"""Queries that run each streaming job over its full input table and return the stored output."""

from pyspark.sql import DataFrame, SparkSession

from skiprank.jobs import search, streams
from skiprank.queries.tables import create_output_dir, get_table_path, get_table_paths


def stream_click_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the click stream as deduplicated impressions with a log date and late-arrival flag."""
    return streams.stream_click_ingest(
        spark, get_table_path(data_dir, "click_log"), create_output_dir(spark)
    )


def stream_daily_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click-through rates per day and query, counting late rows separately."""
    clicks_path = get_table_path(data_dir, "click_log")
    return streams.stream_daily_click_rates(
        spark, clicks_path, create_output_dir(spark)
    )


def stream_preference_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each preference pair in the click stream with its vote count and latest log time."""
    return streams.stream_preference_votes(
        spark, get_table_path(data_dir, "click_log"), create_output_dir(spark)
    )


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily pairwise accuracy of the current model and the baseline."""
    input_paths = get_table_paths(data_dir, "click_log", "feature_rows", "rank_models")
    return streams.stream_model_monitor(spark, *input_paths, create_output_dir(spark))


def stream_click_files_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preference pairs from the latest version of each click log file."""
    files_path = get_table_path(data_dir, "csv_files")
    return streams.stream_click_files_upsert(
        spark, files_path, create_output_dir(spark)
    )


def stream_top_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table of the top 10 documents per query."""
    input_paths = get_table_paths(data_dir, "feature_rows", "rank_models")
    return streams.stream_top_results(spark, *input_paths, create_output_dir(spark))


def stream_catalog_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all catalog revisions and return the inverted index with term and document frequencies."""
    *input_paths, phrases_path = get_table_paths(
        data_dir, "lab_catalog", "catalog_revisions", "code_phrases"
    )
    return streams.stream_catalog_index(
        spark, *input_paths, create_output_dir(spark), phrases_path
    )


def search_stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the revised catalog, then search the stored index for the top 10 entries per query."""
    *input_paths, phrases_path = get_table_paths(
        data_dir, "lab_catalog", "catalog_revisions", "code_phrases"
    )
    index_dir = create_output_dir(spark)
    streams.stream_catalog_index(spark, *input_paths, index_dir, phrases_path)
    return search.search_stored_index(
        spark, index_dir, *get_table_paths(data_dir, "search_queries")
    )


def stream_online_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model after online updates from all streamed preference pairs."""
    input_paths = get_table_paths(
        data_dir, "stored_pairs", "feature_rows", "rank_models"
    )
    return streams.stream_online_ranker(spark, *input_paths, create_output_dir(spark))
