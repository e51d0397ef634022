"""Queries that process worksheets and compute text features for their candidates."""

from pyspark.sql import DataFrame, SparkSession

from skiprank.jobs import featurize, worksheets
from skiprank.operators import sheets
from skiprank.operators.features import CandidateLists
from skiprank.operators.ranking import sheet_order
from skiprank.plans.scratch import materialize
from skiprank.queries.tables import (
    load_code_book,
    load,
    create_output_dir,
    get_table_path,
    get_table_paths,
)
from skiprank.schemas import DOC_ID, TEXT_FIELDS


def sheet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the query and candidate documents from every valid sheet."""
    return worksheets.ingest_sheets(
        spark, get_table_path(data_dir, "sheet_rows"), create_output_dir(spark)
    )


def sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sheet's validation status and its dropped, duplicate and ragged row counts."""
    return sheets.audit_sheets(load(spark, data_dir, "sheet_rows"))


def sheet_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored query's candidates as a worksheet with banner and header rows."""
    features_path = get_table_path(data_dir, "feature_rows")
    return sheets.as_cell_columns(
        worksheets.lay_out_sheets(spark, features_path, create_output_dir(spark))
    )


def merge_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the added sheets with the original ones and report which are kept."""
    return worksheets.merge_workbooks(
        spark, get_table_path(data_dir, "sheet_rows"), create_output_dir(spark)
    )


def build_feature_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine text features and rank each query's candidates by baseline score."""
    sheets_path, phrases_path = get_table_paths(data_dir, "sheet_rows", "code_phrases")
    return featurize.build_feature_rankings(
        spark, sheets_path, create_output_dir(spark), phrases_path
    )


def refresh_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature store after upserting the sheets' candidate lists by query."""
    features_path, sheets_path, phrases_path = get_table_paths(
        data_dir, "feature_rows", "sheet_rows", "code_phrases"
    )
    store_df = featurize.refresh_feature_store(
        spark, features_path, sheets_path, create_output_dir(spark), phrases_path
    )
    return store_df.drop(*TEXT_FIELDS)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF weights used for similarity, per sheet and field. The query is row 0."""
    return _load_candidate_lists(spark, data_dir).term_weights(query_member=0)


def baseline_without_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sheet's baseline ranking with and without ``long_common_name``."""
    candidate_lists = _load_candidate_lists(spark, data_dir)
    fields_by_score = {"short_score": TEXT_FIELDS[1:], "full_score": TEXT_FIELDS}
    ranked_df = candidate_lists.with_similarities(fields_by_score).select(
        "sheet_id", "row_no", DOC_ID, *fields_by_score
    )
    for variant in ("short", "full"):
        order = sheet_order(f"{variant}_score")
        ranked_df = candidate_lists.groups.with_position(
            ranked_df, order, f"{variant}_position"
        )
    return ranked_df


def _load_candidate_lists(spark: SparkSession, data_dir: str) -> CandidateLists:
    sheet_rows_df = load(spark, data_dir, "sheet_rows")
    candidates_df = sheets.candidates(
        sheet_rows_df, materialize(sheets.outline(sheet_rows_df), "outline")
    )
    return CandidateLists(
        candidates_df, "sheet_id", "row_no", load_code_book(spark, data_dir)
    )
