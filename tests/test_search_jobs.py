"""Searching the stored index returns the same results as searching the upserted catalog."""

import pytest

from skiprank.errors import InputError
from skiprank.jobs.ingest import upsert_catalog
from skiprank.jobs.search import search_catalog, search_stored_index
from skiprank.jobs.streams import stream_catalog_index
from skiprank.queries.tables import get_table_path, get_table_paths
from tests.support import assert_tables_equal


def test_stored_index_search_matches_upserted_catalog_search(spark, odd, tmp_path):
    *input_paths, queries_path = get_table_paths(
        odd, "lab_catalog", "catalog_revisions", "search_queries"
    )
    upsert_catalog(spark, *input_paths, f"{tmp_path}/batch")
    stream_catalog_index(spark, *input_paths, f"{tmp_path}/stream")
    expected = search_catalog(
        spark, f"{tmp_path}/batch/catalog", queries_path, k=3
    ).toArrow()
    search_stored_index(
        spark, f"{tmp_path}/stream", queries_path, k=3, output=str(tmp_path)
    )
    assert expected.num_rows > 0
    assert_tables_equal(spark.read.parquet(f"{tmp_path}/results").toArrow(), expected)


def test_search_rejects_missing_index_and_invalid_parameters(spark, odd, tmp_path):
    queries_path = get_table_path(odd, "search_queries")
    with pytest.raises(InputError, match="no finished index"):
        search_stored_index(spark, str(tmp_path), queries_path)
    for invalid_kwargs in ({"k": 0}, {"quality": 0.0}, {"quality": 1.5}):
        with pytest.raises(InputError, match="k must be at least 1"):
            search_catalog(
                spark,
                get_table_path(odd, "lab_catalog"),
                queries_path,
                **invalid_kwargs,
            )
