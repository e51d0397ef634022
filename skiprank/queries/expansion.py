"""Query set expansion and candidate matching against the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiprank.jobs import worksheets
from skiprank.operators import matching, query_sets
from skiprank.operators.query_sets import Vocabulary
from skiprank.operators.sheets import as_cell_columns, uncovered_queries
from skiprank.plans.groups import with_ordinal
from skiprank.plans.scratch import materialize
from skiprank.queries.tables import load, create_output_dir, get_table_paths
from skiprank.schemas import DOC_ID, TEXT_FIELDS


def generate_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate all new queries from the templates, numbered in lexicographic order."""
    return with_ordinal(
        Vocabulary(load(spark, data_dir, "query_vocab")).new_queries(), ["query"]
    )


def select_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the original queries plus a sample stratified by specimen."""
    return Vocabulary(load(spark, data_dir, "query_vocab")).select()


def expand_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a worksheet of pooled candidates for each selected query with no original sheet."""
    input_paths = get_table_paths(data_dir, "query_vocab", "lab_catalog", "sheet_rows")
    return as_cell_columns(
        worksheets.expand_dataset(spark, *input_paths, create_output_dir(spark))
    )


def expand_with_own_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each worksheet from only its query's matches, including abbreviated specimens."""
    input_paths = get_table_paths(data_dir, "query_vocab", "lab_catalog", "sheet_rows")
    options = {"shared_pool": False, "specimen_filter": False}
    return as_cell_columns(
        worksheets.expand_dataset(
            spark, *input_paths, create_output_dir(spark), **options
        )
    )


def skip_existing_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged queries that still need a worksheet."""
    return uncovered_queries(
        _load_searched_queries(spark, data_dir), load(spark, data_dir, "sheet_rows")
    )


def query_label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the logged queries for colliding or lossy file and sheet names."""
    return query_sets.label_collisions(_load_searched_queries(spark, data_dir))


def query_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged queries and result lists by specimen (the query's last word)."""
    return query_sets.count_searches_by_last_word(load(spark, data_dir, "click_log"))


def match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all catalog entries that match each query on specimen and a component keyword."""
    return _match_catalog_entries(spark, data_dir).select(
        "query_id", DOC_ID, "query", *TEXT_FIELDS
    )


def cap_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 50 matches per query and include the total match count."""
    matches_df = _match_catalog_entries(spark, data_dir).select("query_id", DOC_ID)
    match_counts_df = matches_df.groupBy("query_id").agg(F.count("*").alias("matches"))
    sampled_df = matching.cap(matches_df, "query_id").join(match_counts_df, "query_id")
    return sampled_df.select("query_id", "draw_no", "matches", DOC_ID)


def candidate_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matched catalog entry with its count of distinct matching query texts."""
    distinct_queries_df = (
        load(spark, data_dir, "search_queries").select("query").distinct()
    )
    return matching.pool(
        matching.match(distinct_queries_df, load(spark, data_dir, "lab_catalog"))
    )


def keyword_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates matched by each query keyword to help identify stop words."""
    queries_df = load(spark, data_dir, "search_queries")
    return matching.keyword_counts(queries_df, load(spark, data_dir, "lab_catalog"))


def _load_searched_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        load(spark, data_dir, "click_log").select("query").distinct(), "searched"
    )


def _match_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    queries_df = load(spark, data_dir, "search_queries")
    return matching.match(queries_df, load(spark, data_dir, "lab_catalog"))
