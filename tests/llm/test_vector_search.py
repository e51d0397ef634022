"""Tests that bit-sliced search matches brute-force top-k inner product search."""

import math
import random

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from skiprank.llm import queries
from skiprank.llm.bit_slices import BitSlicedIndex
from skiprank.llm.vector_search import top_inner_products
from tests.support import (
    assert_tables_equal,
    connect_duckdb,
    make_df,
    get_reference_sql,
    collect_sorted_tuples,
)

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.mark.parametrize(
    "rows, dimensions, limit", [(1, 1, 1), (200, 3, 2), (130, 17, 10**8)]
)
def test_block_search_returns_exact_scores_and_breaks_ties_by_row(
    rows, dimensions, limit
):
    rng = np.random.default_rng(rows)
    vectors, query_vectors = (
        rng.integers(-limit, limit, (n, dimensions)) for n in (rows, 9)
    )
    query_vectors[0] = 0
    candidate_mask = rng.random((9, rows)) < 0.9
    actual = sorted(
        zip(*BitSlicedIndex.build(vectors).search(query_vectors, candidate_mask, 7))
    )
    scores = query_vectors @ vectors.T
    top_k = [
        sorted(np.flatnonzero(candidate_mask[q]), key=lambda r: -scores[q, r])[:7]
        for q in range(9)
    ]
    assert actual == sorted(
        (q, row, scores[q, row]) for q in range(9) for row in top_k[q]
    )


def test_multi_block_search_matches_brute_force_with_edge_case_rows(spark):
    rng = random.Random(1)
    valid_vectors = {
        n: [rng.randrange(-40, 40) / 128 for _ in range(4)] for n in range(200)
    }
    valid_vectors |= {n: valid_vectors[0] for n in range(200, 300)} | {
        300: [],
        310: [0.5],
        -10: [2.0**20] * 4,
    }
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 1.0]]
    rows = [*valid_vectors.items(), *enumerate(invalid_vectors, 400)]
    rows += [(None, [1.0]), (10, valid_vectors[10]), (20, [9.0])]
    vectors_df = make_df(spark, [(*row, "clashes") for row in rows], SCHEMA)

    def score(query_id, candidate_id):
        pairs = zip(valid_vectors[query_id], valid_vectors[candidate_id])
        return sum(math.floor(64 * x) * math.floor(64 * y) for x, y in pairs)

    expected = [
        (query_id, rank, candidate_id, score(query_id, candidate_id))
        for query_id in sorted(valid_vectors)
        for rank, candidate_id in enumerate(
            sorted(
                set(valid_vectors) - {query_id}, key=lambda n: (-score(query_id, n), n)
            )[:5],
            1,
        )
    ]
    top_k_df = top_inner_products(vectors_df, vectors_df, k=5, block_values=256)
    assert collect_sorted_tuples(top_k_df) == expected


def test_supports_large_values_and_raises_only_on_overflow(spark):
    def search(query, k, *candidates):
        vectors_df = make_df(
            spark, [(n, v, None) for n, v in enumerate([query, *candidates])], SCHEMA
        )
        top_k_df = top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, k)
        return collect_sorted_tuples(top_k_df, "vec_id", "score")

    assert search([1.0, 1.0], 1, [4e7, 0.0], [2.0, 2.0]) == [(1, 64 * 64 * 40_000_000)]
    large = 2.0**40
    assert search([large, large], 1, [large, -large], [-large, -large]) == [(1, 0)]
    with pytest.raises(SparkRuntimeException, match="score of query 0 exceeds"):
        search([large], 1, [large])
    with pytest.raises(SparkRuntimeException, match="vector 1 exceeds"):
        search([1.0], 1, [1e30])


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = make_df(spark, [(1, [1.0], None), (2, [-1.0], None)], SCHEMA)
    assert collect_sorted_tuples(
        top_inner_products(vectors_df.limit(1), vectors_df, skip_own=False)
    ) == [
        (1, 1, 1, 4096),
        (1, 2, 2, -4096),
    ]
    assert (
        collect_sorted_tuples(top_inner_products(vectors_df, vectors_df.limit(0))) == []
    )
    assert (
        collect_sorted_tuples(top_inner_products(vectors_df.limit(0), vectors_df)) == []
    )


def test_query_matches_reference_sql(spark, tables):
    expected = (
        connect_duckdb(tables)
        .sql(get_reference_sql(queries.nearest_embeddings))
        .to_arrow_table()
    )
    assert_tables_equal(queries.nearest_embeddings(spark, tables).toArrow(), expected)
