"""Jobs that run a table of search queries against the catalog or its stored index."""

from pyspark.sql import DataFrame, SparkSession

from skiprank.errors import InputError
from skiprank.operators.ranking import TOP_K
from skiprank.operators.search import TextSearch
from skiprank.schemas import CATALOG, DOC_ID, SEARCH_QUERIES
from skiprank.sources.inputs import read_code_book
from skiprank.sources.tables import read_table, replace_table
from skiprank.streaming.catalog_index import load_postings


def search_catalog(
    spark: SparkSession,
    catalog: str,
    queries: str,
    k: int = TOP_K,
    quality: float = 1.0,
    code_phrases: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Find the ``k`` most similar entries per query, and write ``results`` if ``output`` is set.

    A ``quality`` below 1 scores fewer candidates, and guarantees at least that fraction of each
    exact top score.
    """
    _validate_settings(k, quality)
    entries = read_table(spark, catalog, CATALOG)
    search_queries = read_table(spark, queries, SEARCH_QUERIES)
    search = TextSearch.of_catalog(
        entries, read_code_book(spark, code_phrases), search_queries
    )
    return _run_search(search, k, quality, output)


def search_stored_index(
    spark: SparkSession,
    index: str,
    queries: str,
    k: int = TOP_K,
    quality: float = 1.0,
    output: str | None = None,
) -> DataFrame:
    """Search the revised catalog through its index, without reading or tokenizing any entry.

    ``index`` is the output folder of ``stream-catalog-index``, which must not process a batch
    during the search. The other options are the same as for ``search-catalog``.
    """
    _validate_settings(k, quality)
    search = TextSearch(
        *load_postings(spark, index), read_table(spark, queries, SEARCH_QUERIES)
    )
    return _run_search(search, k, quality, output)


def _validate_settings(k: int, quality: float) -> None:
    if k < 1 or not 0 < quality <= 1:
        raise InputError("k must be at least 1, and the quality above 0 and at most 1")


def _run_search(
    search: TextSearch, k: int, quality: float, output: str | None
) -> DataFrame:
    results = search.pruned(k, quality).withColumnRenamed("doc_id", DOC_ID)
    return replace_table(results, f"{output}/results") if output else results
