"""Streaming jobs. Each watches a folder of Parquet files and incrementally updates a table in ``output``.

``every`` is a trigger interval such as '1 minute'. Without it, a job processes the available files
and stops. When restarted with the same output, it resumes with the files that have arrived since.
"""

from pyspark.sql import DataFrame, SparkSession

from skiprank.operators.ranking import TOP_K
from skiprank.schemas import CATALOG
from skiprank.sources.inputs import read_code_book, read_features
from skiprank.sources.models import load_model
from skiprank.sources.tables import read_table
from skiprank.streaming.catalog_index import CatalogIndex
from skiprank.streaming.click_archive import ClickArchive
from skiprank.streaming.click_sinks import (
    DailyClickRates,
    ModelMonitor,
    PreferenceVotes,
)
from skiprank.streaming.online_ranker import OnlineRanker
from skiprank.streaming.runner import FILES_PER_BATCH, run_stream
from skiprank.streaming.serving_sinks import NewestFilePairs, TopResults


def stream_click_ingest(
    spark: SparkSession,
    clicks: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Ingest the click stream partitioned by day, deduplicating impressions and flagging late rows."""
    return run_stream(
        spark, clicks, ClickArchive(spark, output), files_per_batch, every
    )


def stream_daily_click_rates(
    spark: SparkSession,
    clicks: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain click rates per day and query, counting rows more than a day late separately."""
    return run_stream(
        spark, clicks, DailyClickRates(spark, output), files_per_batch, every
    )


def stream_preference_votes(
    spark: SparkSession,
    clicks: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain a vote count per preference, regardless of how far apart its two rows arrive."""
    return run_stream(
        spark, clicks, PreferenceVotes(spark, output), files_per_batch, every
    )


def stream_model_monitor(
    spark: SparkSession,
    clicks: str,
    features: str,
    model: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Track per day how well a saved model and the baseline agree with the click stream."""
    sink = ModelMonitor(
        spark, output, read_features(spark, features), load_model(spark, model)
    )
    return run_stream(spark, clicks, sink, files_per_batch, every)


def stream_click_files_upsert(
    spark: SparkSession,
    files: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Watch a table of file deliveries, and upsert the preferences of each click log's latest version."""
    return run_stream(
        spark, files, NewestFilePairs(spark, output), files_per_batch, every
    )


def stream_top_results(
    spark: SparkSession,
    features: str,
    model: str,
    output: str,
    k: int = TOP_K,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Score incoming feature rows, and maintain the top ``k`` documents per query."""
    sink = TopResults(spark, output, load_model(spark, model), k)
    return run_stream(spark, features, sink, files_per_batch, every)


def stream_catalog_index(
    spark: SparkSession,
    catalog: str,
    revisions: str,
    output: str,
    code_phrases: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Build the catalog's inverted ``index`` once, and update it incrementally as revisions arrive.

    Revisions without an id go to ``rejected``. Returns the postings with their frequencies.
    """
    index = CatalogIndex(spark, output, read_code_book(spark, code_phrases))
    index.start_from(read_table(spark, catalog, CATALOG))
    return run_stream(spark, revisions, index, files_per_batch, every)


def stream_online_ranker(
    spark: SparkSession,
    pairs: str,
    features: str,
    model: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Update a saved model online as preferences arrive, and save the result as ``model``."""
    sink = OnlineRanker(
        spark, output, read_features(spark, features), load_model(spark, model)
    )
    return run_stream(spark, pairs, sink, files_per_batch, every)
