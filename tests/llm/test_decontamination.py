"""Test Hamming index recall and compare matches with a brute-force sliding-window search."""

import random

import pytest
from pyspark.sql import functions as F

from skiprank.llm import queries
from skiprank.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_benchmark_matches,
    simhash,
    join_within_hamming_radius,
)
from tests.llm.prose import DOCS_SCHEMA, apply_random_edits, shingles, split, words
from tests.support import make_df, sort_rows, collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


def signed(bits):
    return bits - (bits >> 63 << 64)


def similarity(window, item):
    """Return the number of window tokens covered by shared shingles, divided by item length."""
    width = min(len(item), 5)
    unmatched, covered = shingles(item, width), set()
    for i in range(len(window) - width + 1):
        if unmatched[shingle := tuple(window[i : i + width])]:
            unmatched[shingle] -= 1
            covered.update(range(i, i + width))
    return len(covered) / len(item)


def test_simhash_is_bitwise_majority(spark):
    a, b, c = (signed(random.Random(seed).getrandbits(64)) for seed in range(3))
    features_df = make_df(spark, [([a, b, c],)], "features array<long>")
    assert collect_sorted_tuples(features_df.select(simhash(F.col("features")))) == [
        (a & b | a & c | b & c,)
    ]


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(radius=3, blocks=4)]
)
def test_hamming_join_returns_each_pair_within_radius_once(spark, overlap):
    rng = random.Random(1)
    items = [rng.getrandbits(64) for _ in range(20)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 18)) for n in range(2000)
    ]
    windows = {rng.choice(items) ^ mask for mask in flip_masks}
    result_df = join_within_hamming_radius(
        make_df(
            spark, [(1, signed(bits)) for bits in windows], "size int, fingerprint long"
        ),
        make_df(
            spark, [(1, signed(bits)) for bits in items], "size int, item_print long"
        ),
        overlap,
    )
    pairs = [
        (signed(w), signed(i), (w ^ i).bit_count()) for w in windows for i in items
    ]
    expected = sorted(pair for pair in pairs if pair[2] <= overlap.radius)
    assert (
        collect_sorted_tuples(result_df, "fingerprint", "item_print", "distance")
        == expected
    )


def test_best_windows_match_brute_force(spark, any_plan):
    rng = random.Random(2)
    items = [words(rng, size) for size in (5, 14, 40, 40, 90)] + [words(rng, 4) * 10]
    items.append(words(rng, 3))
    texts = [
        items[4][3:],
        items[2] + items[3] + items[2],
        items[5][:12] + words(rng, 40),
    ]
    for _ in range(80):
        edited_item = apply_random_edits(rng, rng.choice(items), rng.randrange(3))[
            rng.randrange(4) :
        ]
        prefix, suffix = (words(rng, rng.randrange(limit)) for limit in (30, 9))
        texts.append(prefix + edited_item + suffix)

    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            windows = [
                text[i : i + len(item)]
                for i in range(max(1, len(text) - len(item) + 1))
            ]
            scores = [similarity(window, item) for window in windows]
            if max(scores) >= 0.8:
                expected.append(
                    (doc_id, item_id, scores.index(max(scores)), max(scores))
                )
    docs_df, benchmark_df = (
        make_df(spark, list(enumerate(map(" ".join, token_lists))), schema)
        for token_lists, schema in ((texts, DOCS_SCHEMA), (items, ITEMS_SCHEMA))
    )
    result_df = find_benchmark_matches(
        docs_df, benchmark_df, OverlapConfig(radius=23, blocks=8)
    )
    matches_df = result_df.select("doc_id", F.inline("matches")).drop("distance")
    assert collect_sorted_tuples(matches_df) == expected and len(expected) > 15
    default_matches_df = find_benchmark_matches(docs_df, benchmark_df).select(
        "doc_id", F.explode("matches.item_id")
    )
    assert collect_sorted_tuples(default_matches_df) == [
        match[:2] for match in expected
    ]


def test_default_radius_detects_near_duplicates_above_threshold(spark):
    rng = random.Random(4)
    items = [words(rng, 50) for _ in range(400)]
    near_duplicates = [
        words(rng, 5) + item[:25] + ["changed"] + item[26:] for item in items
    ]
    docs_df, benchmark_df = (
        make_df(spark, list(enumerate(map(" ".join, token_lists))), schema)
        for token_lists, schema in (
            (near_duplicates, DOCS_SCHEMA),
            (items, ITEMS_SCHEMA),
        )
    )
    assert find_benchmark_matches(docs_df, benchmark_df).filter(
        "contaminated"
    ).count() >= 0.98 * len(items)


def test_detects_sample_items_after_single_word_edit(spark, tables):
    rng = random.Random(6)
    benchmark_df = queries.load(spark, tables, "benchmark")
    edited_docs = []
    for _, text in collect_sorted_tuples(benchmark_df, "item_id", "text"):
        for num_removed, replacement in ((1, ["changed"]), (0, ["inserted"]), (1, [])):
            tokens = text.split()
            position = rng.randrange(len(tokens))
            tokens[position : position + num_removed] = replacement
            edited_docs.append(
                (len(edited_docs), " ".join(words(rng, 9) + tokens + words(rng, 9)))
            )
    contaminated_df = find_benchmark_matches(
        make_df(spark, edited_docs, DOCS_SCHEMA), benchmark_df
    ).filter("contaminated")
    assert contaminated_df.count() >= 0.9 * len(edited_docs)


def test_matches_short_items_and_scripts_without_spaces(spark):
    items = [
        "Who wrote Moby Dick?",
        "世界上最高的山峰是哪一座，它位于哪两个国家的边界上？",
    ]
    texts = [f"Quiz: {items[0].upper()} Melville.", f"请回答{items[1]}答案如下"]
    texts += [texts[1].replace("位", "处"), "Who wrote Moby?", "世界上最高的山峰"]
    docs_df = make_df(spark, list(enumerate(texts)), DOCS_SCHEMA)
    benchmark_df = make_df(spark, list(enumerate(items)), ITEMS_SCHEMA)
    actual = collect_sorted_tuples(
        find_benchmark_matches(docs_df, benchmark_df), "doc_id", "matches.item_id"
    )
    assert [item_ids for _, item_ids in actual] == [[0], [1], [1], [], []]
    assert (
        collect_sorted_tuples(find_benchmark_matches(docs_df.limit(0), benchmark_df))
        == []
    )


def test_query_finds_all_documents_with_verbatim_items(spark, tables):
    def load_normalized_texts(table, id_col):
        rows = collect_sorted_tuples(queries.load(spark, tables, table), id_col, "text")
        return {row_id: f" {' '.join(split(text))} " for row_id, text in rows}

    items = load_normalized_texts("benchmark", "item_id").values()
    docs = load_normalized_texts("documents", "doc_id")
    expected = [
        (doc_id,)
        for doc_id, text in docs.items()
        if any(item in text for item in items)
    ]
    result_df = queries.benchmark_contamination(spark, tables).filter("similarity = 1")
    assert collect_sorted_tuples(result_df, "doc_id") == expected != []


def test_finds_best_window_in_long_document(spark):
    rng = random.Random(5)
    item = words(rng, 60)
    near_duplicate = item[:30] + ["changed"] + item[31:]
    docs_df = make_df(
        spark,
        [(1, " ".join(near_duplicate * 200 + item + near_duplicate * 30))],
        DOCS_SCHEMA,
    )
    result_df = find_benchmark_matches(
        docs_df, make_df(spark, [(7, " ".join(item))], ITEMS_SCHEMA)
    )
    assert collect_sorted_tuples(result_df.select(F.inline("matches"))) == [
        (7, 200 * 60, 0, 1.0)
    ]


def test_drop_contaminated_handles_edge_cases(spark):
    rng = random.Random(3)
    question = "Wie groß ist der höchste Berg der Alpen?"
    long_text = " ".join(words(rng, 100_000))
    clean_rows = [
        (1, None, "a"),
        (1, "", "b"),
        (None, "too short", "c"),
        (4, long_text, None),
    ] * 2
    contaminated_rows = [
        (1, question.upper(), "d"),
        (None, "!! ".join(question.split()), "e"),
    ]
    contaminated_rows.append((5, f"{long_text} {question}", "f"))
    docs_df = make_df(
        spark, clean_rows + contaminated_rows, f"{DOCS_SCHEMA}, matches string"
    )
    benchmark_df = make_df(
        spark, [(None, question)] * 2 + [(2, None), (3, "much too short")], ITEMS_SCHEMA
    )
    assert collect_sorted_tuples(drop_contaminated(docs_df, benchmark_df)) == sort_rows(
        clean_rows
    )


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_benchmark_matches(
        make_df(spark, [(1, "a b c d e f")], DOCS_SCHEMA),
        make_df(spark, [], ITEMS_SCHEMA),
    )
    assert collect_sorted_tuples(result_df, "contaminated", "matches") == [(False, [])]
