"""Free-text search over an entire document collection."""

from pyspark.sql import DataFrame, SparkSession

from skiprank.operators.features import CandidateLists
from skiprank.operators.matching import match
from skiprank.operators.ranking import TOP_K, ranking_order
from skiprank.operators.search import TextSearch
from skiprank.plans.groups import top_k
from skiprank.queries.tables import load_code_book, load, load_saved_model
from skiprank.schemas import BASELINE_SCORE, DOC_ID, SCORE


def catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 catalog entries per query by TF-IDF cosine similarity."""
    return (
        _build_catalog_search(spark, data_dir)
        .pruned()
        .withColumnRenamed("doc_id", DOC_ID)
    )


def approx_catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate top 10 per query, scoring far fewer candidates.

    The results reach at least 90% of the exact top scores.
    """
    return (
        _build_catalog_search(spark, data_dir)
        .pruned(quality=0.9)
        .withColumnRenamed("doc_id", DOC_ID)
    )


def long_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 prose documents per passage by TF-IDF cosine similarity."""
    passages_df = load(spark, data_dir, "benchmark").toDF("query_id", "query")
    results_df = TextSearch.of_texts(
        load(spark, data_dir, "documents"), "text", passages_df
    ).pruned()
    return results_df.withColumnRenamed("query_id", "item_id")


def catalog_search_reranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurize each query's matching entries and return the top 10 by saved model score."""
    matches_df = match(
        load(spark, data_dir, "search_queries"), load(spark, data_dir, "lab_catalog")
    )
    candidate_lists = CandidateLists(
        matches_df, "query_id", DOC_ID, load_code_book(spark, data_dir)
    )
    output_columns = (DOC_ID, "long_common_name", SCORE)
    scored_df = load_saved_model(spark, data_dir).with_score(
        candidate_lists.with_features()
    )
    scored_df = scored_df.select("query_id", *output_columns, BASELINE_SCORE)
    ranked_df = candidate_lists.groups.with_position(
        scored_df, ranking_order(BASELINE_SCORE), "baseline_position"
    )
    top_k_df = top_k(ranked_df, "query_id", ranking_order(SCORE), TOP_K)
    return top_k_df.select("query_id", "position", *output_columns, "baseline_position")


def _build_catalog_search(spark: SparkSession, data_dir: str) -> TextSearch:
    catalog_df, queries_df = (
        load(spark, data_dir, name) for name in ("lab_catalog", "search_queries")
    )
    return TextSearch.of_catalog(
        catalog_df, load_code_book(spark, data_dir), queries_df
    )
