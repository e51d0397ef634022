"""Tests that signatures estimate weighted Jaccard similarity and clusters match all-pairs search."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from skiprank.llm import queries
from skiprank.llm.components import connected_components
from skiprank.llm.dart_minhash import NO_DART, compute_signatures
from skiprank.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from skiprank.llm.words import WeightedSets
from tests.llm.prose import (
    DOCS_SCHEMA,
    apply_random_edits,
    shingles,
    split,
    weighted_jaccard,
    words,
)
from tests.support import make_df, sort_rows, collect_sorted_tuples


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((roots[left], roots[right]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


@pytest.mark.parametrize("elements, scale", [(3, 0.4), (40, 7.5), (5000, 1.0)])
def test_signature_match_rate_estimates_weighted_jaccard(elements, scale):
    weights = np.random.default_rng(elements).random((2, elements)) * scale
    ids = np.arange(elements, dtype=np.uint64)
    weighted_sets = WeightedSets(
        3, np.repeat([0, 2], elements), np.tile(ids, 2), weights.ravel()
    )
    left, empty, right = compute_signatures(weighted_sets, 4000)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert abs((left == right).mean() - similarity) < 0.03
    assert (empty == NO_DART).all() and (left != NO_DART).all()
    assert (
        compute_signatures(
            WeightedSets(1, np.zeros(elements, int), ids, weights[1]), 4000
        )
        == right
    ).all()


def test_connected_components_on_long_path_star_and_self_loop(spark, any_plan):
    path = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((n, 900) for n in range(100, 300)),
        (50, 50),
        (100, 900),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(make_df(spark, edges, "a long, b long"))
    assert collect_sorted_tuples(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize("block_shingles", [250_000, 2000])
def test_clusters_match_all_pairs_connected_components(spark, block_shingles):
    rng = random.Random(2)
    original = words(rng, 200)
    boilerplate = words(rng, 120)
    texts = [apply_random_edits(rng, original, rng.randrange(8)) for _ in range(70)]
    texts += [boilerplate + words(rng, rng.randrange(10, 60)) for _ in range(70)]
    texts += [words(rng, 150)]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    repeated_phrase = words(rng, 10)
    suffix = words(rng, 50)
    texts += [repeated_phrase * repeats + suffix for repeats in (2, 30, 33)]
    rng.shuffle(texts)

    shingle_counts = [shingles(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if weighted_jaccard(shingle_counts[a], shingle_counts[b]) >= 0.8
    ]
    docs = make_df(
        spark, [(n, " ".join(text)) for n, text in enumerate(texts)], DOCS_SCHEMA
    )
    clusters_df = find_duplicate_clusters(
        docs, SimilarityConfig(block_shingles=block_shingles)
    )
    assert collect_sorted_tuples(clusters_df) == sorted(
        reference_connected_components(range(len(texts)), edges).items()
    )


def test_shingle_counts_match_python_reference():
    texts = [
        "Straße STRASSE straße, é É 😀 é_x 漢字 1 2 3",
        "",
        "a b a b a b a b a b",
        "?",
        "a b",
    ]
    weighted_sets = WeightedSets.of_shingles(texts, 2)
    for index, text in enumerate(texts):
        expected = Counter(shingles(split(text), 2).values())
        assert (
            Counter(weighted_sets.weight[weighted_sets.owner == index].tolist())
            == expected
        )


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    rng = random.Random(3)
    long_doc = words(rng, 60_000)
    expected_rows = [
        (1, None, "a"),
        (3, "?!", "b"),
        (4, "Two words", "c"),
        (4, "other text under a repeated id", "d"),
        (None, "alone and without an id", None),
        (7, " ".join(long_doc), "e"),
        (8, " ".join(long_doc[:30_000] + words(rng, 30_000)), "f"),
    ]
    duplicate_rows = [
        (2, "", "g"),
        (None, "two, WORDS", "h"),
        (9, " ".join(long_doc[500:]), "i"),
        *expected_rows[2:5],
    ]
    docs = make_df(spark, duplicate_rows + expected_rows, f"{DOCS_SCHEMA}, node string")
    assert collect_sorted_tuples(drop_near_duplicates(docs)) == sort_rows(expected_rows)


def test_empty_input_returns_no_clusters(spark):
    assert (
        collect_sorted_tuples(find_duplicate_clusters(make_df(spark, [], DOCS_SCHEMA)))
        == []
    )


def test_query_keeps_one_document_per_cluster_and_no_exact_duplicates(
    spark, tiny_tables
):
    clusters_df = queries.near_duplicate_classes(spark, tiny_tables)
    rows = clusters_df.join(
        queries.load(spark, tiny_tables, "documents"), "doc_id"
    ).toPandas()
    assert sorted(rows[rows.keep].doc_id) == sorted(set(rows.class_id))
    assert rows[rows.keep].text.is_unique and not rows.keep.all()
