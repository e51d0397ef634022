"""Queries for catalog text normalization, abbreviation codes and revisions."""

from pyspark.sql import DataFrame, SparkSession

from skiprank.jobs import featurize
from skiprank.jobs.ingest import upsert_catalog
from skiprank.operators import codes, upkeep
from skiprank.operators.search import term_statistics
from skiprank.queries.tables import (
    load_code_book,
    load,
    create_output_dir,
    get_table_paths,
)
from skiprank.schemas import TEXT_FIELDS


def normalize_catalog_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the codes in each catalog entry and build its combined search text."""
    return codes.normalized_texts(
        _load_catalog(spark, data_dir), load_code_book(spark, data_dir)
    )


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog codes that have no mapping in the code book."""
    return codes.count_unknown_codes(
        _load_catalog(spark, data_dir), load_code_book(spark, data_dir)
    )


def specimen_filter_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which systems pass the specimen filter and which it drops due to abbreviations."""
    return codes.specimen_filter_outcomes(
        _load_catalog(spark, data_dir), load_code_book(spark, data_dir)
    )


def catalog_term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of every term in each text field."""
    return term_statistics(
        _load_catalog(spark, data_dir), load_code_book(spark, data_dir)
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after applying its revisions as inserts, updates and deletes."""
    input_paths = get_table_paths(data_dir, "lab_catalog", "catalog_revisions")
    return upsert_catalog(spark, *input_paths, create_output_dir(spark))


def stale_feature_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queries whose stored features are stale after the catalog revisions."""
    latest_revisions_df = upkeep.latest_revisions(
        load(spark, data_dir, "catalog_revisions")
    )
    revised_catalog_df = upkeep.apply_revisions(
        _load_catalog(spark, data_dir), latest_revisions_df
    )
    return upkeep.find_stale_lists(
        load(spark, data_dir, "feature_rows"), revised_catalog_df
    )


def repair_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stale features and backfill missing documents referenced by preference pairs."""
    table_names = (
        "feature_rows",
        "stored_pairs",
        "lab_catalog",
        "catalog_revisions",
        "code_phrases",
    )
    *input_paths, phrases_path = get_table_paths(data_dir, *table_names)
    repaired_df = featurize.repair_feature_store(
        spark, *input_paths, create_output_dir(spark), phrases_path
    )
    return repaired_df.drop(*TEXT_FIELDS)


def _load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "lab_catalog")
