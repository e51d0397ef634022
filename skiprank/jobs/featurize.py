"""Jobs that compute features and baseline rankings from worksheets."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from skiprank.errors import InputError
from skiprank.functions.labels import slug
from skiprank.jobs.reporting import quarantine_rows
from skiprank.jobs.worksheets import build_validated_outline
from skiprank.operators import sheets as worksheets
from skiprank.operators import upkeep
from skiprank.operators.codes import CodeBook
from skiprank.operators.differences import FeatureLookup
from skiprank.operators.features import CandidateLists
from skiprank.operators.ranking import rank, sheet_order
from skiprank.plans.scratch import materialize
from skiprank.schemas import (
    BASELINE_SCORE,
    CATALOG,
    DOCUMENT_TYPES,
    FEATURE_TYPES,
    LONG,
    REVISIONS,
    SHEET_ROWS,
    STRING,
    TEXT_FIELDS,
    build_schema,
)
from skiprank.sources.inputs import read_code_book, read_feature_rows, read_pairs
from skiprank.sources.ranked_files import publish_rankings, read_rankings
from skiprank.sources.snapshots import resolve_current_path
from skiprank.sources.tables import publish_table, read_table

log = logging.getLogger(__name__)

RANKING_SCHEMA = build_schema(
    query=STRING, position=LONG, **DOCUMENT_TYPES, **FEATURE_TYPES
)


def rank_sheets(
    sheet_rows: DataFrame,
    outline: DataFrame,
    codes: CodeBook,
    baseline_fields: Sequence[str] = TEXT_FIELDS,
) -> DataFrame:
    """Return the candidates of each slug's latest sheet, with features and baseline position."""
    candidate_lists = _get_latest_candidate_lists(sheet_rows, outline, codes)
    ranked = candidate_lists.with_features(baseline_fields, sheet_order(BASELINE_SCORE))
    return ranked.select(
        "sheet_id", "row_no", "query", _slug_column(), *RANKING_SCHEMA.names[1:]
    )


def build_feature_rankings(
    spark: SparkSession,
    sheets: str,
    output: str,
    code_phrases: str | None = None,
    baseline_fields: tuple[str, ...] = TEXT_FIELDS,
    csv_files: bool = True,
) -> DataFrame:
    """Compute the nine text features for each sheet's candidates and rank them by baseline score.

    Writes the ``features`` table, plus one CSV file per query in ``rankings``. Disable the CSV files
    for millions of queries, since downstream jobs can read the table instead. When queries map to
    the same file name, only the latest sheet is used. Invalid sheets go to ``rejected_sheets``.
    """
    if not baseline_fields or not set(baseline_fields) <= set(TEXT_FIELDS):
        raise InputError(
            f"the baseline's fields must be some of {', '.join(TEXT_FIELDS)}"
        )
    sheet_rows = read_table(spark, sheets, SHEET_ROWS)
    codes = read_code_book(spark, code_phrases)
    ranked = rank_sheets(
        sheet_rows, build_validated_outline(sheet_rows, output), codes, baseline_fields
    )
    ranked = publish_table(ranked, f"{output}/features")
    if csv_files:
        publish_rankings(ranked.select(*RANKING_SCHEMA.names), f"{output}/rankings")
    return ranked


def export_ranked_files(spark: SparkSession, features: str, output: str) -> DataFrame:
    """Write stored features to ``rankings``, one CSV file per query in baseline order.

    A rerun overwrites the previous run's records. Returns the records read back from the files.
    """
    ranked = rank(read_feature_rows(spark, features), position=BASELINE_SCORE)
    publish_rankings(ranked.select(*RANKING_SCHEMA.names), f"{output}/rankings")
    written = read_rankings(spark, f"{output}/rankings", RANKING_SCHEMA)
    return written.select(
        "query", "position", _slug_column(), *RANKING_SCHEMA.names[2:]
    )


def refresh_feature_store(
    spark: SparkSession,
    features: str,
    sheets: str,
    output: str,
    code_phrases: str | None = None,
) -> DataFrame:
    """Featurize sheets and upsert each query's full candidate list into the ``features`` store.

    The first run initializes the store from the feature input; later runs read the existing store.
    """
    store_path = f"{output}/features"
    stored = _load_stored_features(spark, store_path, features)
    sheet_rows = read_table(spark, sheets, SHEET_ROWS)
    codes = read_code_book(spark, code_phrases)
    featurized = _get_latest_candidate_lists(
        sheet_rows, build_validated_outline(sheet_rows, output), codes
    ).with_features()
    updates = upkeep.deduplicate_documents(featurized)
    return publish_table(upkeep.upsert_lists(stored, updates), store_path)


def repair_feature_store(
    spark: SparkSession,
    features: str,
    pairs: str,
    catalog: str,
    revisions: str,
    output: str,
    code_phrases: str | None = None,
) -> DataFrame:
    """Apply catalog revisions to the ``features`` store and backfill documents referenced by pairs.

    Affected candidate lists are replaced in full, in one atomic update. The first run initializes
    the store from the feature input; later runs read the existing store. Pairs that still have no
    features go to ``skipped_pairs``.
    """
    store_path = f"{output}/features"
    stored = _load_stored_features(spark, store_path, features)
    codes = read_code_book(spark, code_phrases)
    preferences = read_pairs(spark, pairs, f"{output}/rejected_values")
    latest = upkeep.latest_revisions(read_table(spark, revisions, REVISIONS))
    entries = upkeep.apply_revisions(read_table(spark, catalog, CATALOG), latest)
    repaired = upkeep.repair_lists(
        stored, preferences, materialize(entries, "catalog"), codes
    )
    repaired = publish_table(repaired, store_path)
    unmatched_pairs = FeatureLookup.of(repaired).unresolved(preferences)
    quarantine_rows(
        unmatched_pairs, f"{output}/skipped_pairs", "pairs still have no features"
    )
    return repaired


def _load_stored_features(
    spark: SparkSession, store_path: str, features: str
) -> DataFrame:
    if not resolve_current_path(spark, store_path):
        return read_feature_rows(spark, features)
    if features.rstrip("/") != store_path:
        log.warning(
            "%s is not read, since the store %s exists already", features, store_path
        )
    return read_feature_rows(spark, store_path)


def _get_latest_candidate_lists(
    sheet_rows: DataFrame, outline: DataFrame, codes: CodeBook
) -> CandidateLists:
    candidates = worksheets.candidates(sheet_rows, worksheets.latest_per_slug(outline))
    return CandidateLists(
        candidates.fillna("", list(TEXT_FIELDS)), "sheet_id", "row_no", codes
    )


def _slug_column() -> Column:
    return slug("query").alias("slug")
