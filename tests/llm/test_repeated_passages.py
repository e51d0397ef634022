"""Tests for matching statistics and removed spans against brute-force substring search."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skiprank.llm import queries
from skiprank.llm.arrays import start_offsets
from skiprank.llm.repeated_passages import remove_repeated_passages
from skiprank.llm.run_length_index import RunLengthIndex, PartitionedStrings
from tests.llm.prose import DOCS_SCHEMA, apply_random_edits, words
from tests.support import (
    assert_tables_equal,
    connect_duckdb,
    make_df,
    sort_rows,
    get_reference_sql,
    collect_sorted_tuples,
)

GROUPED_BYTES_STRATEGY = st.lists(
    st.tuples(
        st.integers(0, 2),
        st.lists(st.sampled_from(b"\x00a\xff"), max_size=25).map(bytes),
    ),
    max_size=8,
)


def make_strings(partitioned_texts):
    lengths = np.array([len(text) for _, text in partitioned_texts], np.int64)
    data = np.frombuffer(b"".join(text for _, text in partitioned_texts), np.uint8)
    partitions = np.array([partition for partition, _ in partitioned_texts], np.int64)
    return PartitionedStrings(data, start_offsets(lengths), lengths, partitions)


def brute_force_repeated_passages(rows, min_length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_passage = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for offset in range(len(data) - min_length + 1):
            first_doc_by_passage.setdefault(data[offset : offset + min_length], doc_id)
    for doc_id, data in encoded:
        mask = bytearray(len(data))
        for offset in range(len(data) - min_length + 1):
            first_doc_id = first_doc_by_passage.get(data[offset : offset + min_length])
            if first_doc_id is not None and (doc_id is None or first_doc_id < doc_id):
                mask[offset : offset + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield doc_id, len(data), spans, bytes(
            b for b, is_repeated in zip(data, mask) if not is_repeated
        )


@settings(max_examples=400, deadline=None)
@given(GROUPED_BYTES_STRATEGY, GROUPED_BYTES_STRATEGY)
def test_matching_statistics(texts, patterns):
    patterns += [(partition, b"a" + text + text) for partition, text in texts]
    actual = RunLengthIndex.build(make_strings(sorted(texts))).matching_statistics(
        make_strings(patterns)
    )
    for match_lengths, (partition, pattern) in zip(actual, patterns, strict=True):
        for offset in range(len(pattern)):
            prefixes = (
                pattern[offset:end] for end in range(offset + 1, len(pattern) + 1)
            )
            assert match_lengths[offset] == sum(
                any(part == partition and p in t for part, t in texts) for p in prefixes
            )


def test_index_of_duplicate_texts_has_few_runs():
    text = random.Random(1).randbytes(100)
    assert RunLengthIndex.build(make_strings([(0, text)] * 200)).run_count < 110


@pytest.mark.parametrize("length, group", [(50, 2000), (50, 3), (7, 3), (130, 5)])
def test_spans_match_brute_force_on_repetitive_and_edge_case_rows(spark, length, group):
    rng = random.Random(length)
    original = words(rng, 150)
    passage = words(rng, 30)
    texts = [
        " ".join(apply_random_edits(rng, original, rng.randrange(6))) for _ in range(30)
    ]
    texts += [
        " ".join(words(rng, 9, 5) + passage + words(rng, 9, 5)) for _ in range(60)
    ]
    texts += [
        "".join(rng.choices("ab", [30, 1], k=rng.randrange(200))) for _ in range(30)
    ]
    long_text = " ".join(words(rng, 45_000))
    repeated_text = " ".join(words(rng, 30) * 2)
    texts += [
        None,
        "",
        "x" * 49,
        "x" * 49,
        "y" * 50,
        "y" * 50,
        "é" * 80 + "ä",
        "é" * 80 + "ö",
    ]
    texts += [
        long_text,
        long_text[131_000:131_200] + "|" + long_text[-150:],
        repeated_text,
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (3, " ".join(original)),
        (None, repeated_text),
        (None, "z" * 200),
    ]
    rows += rows[-3:]
    docs = make_df(
        spark, [(*row, "clashes") for row in rows], f"{DOCS_SCHEMA}, chunk string"
    )
    cleaned_df = remove_repeated_passages(
        docs, length, chunk_bytes=20_000, group_passages=group
    )
    actual = collect_sorted_tuples(cleaned_df, "doc_id", "n_bytes", "spans", "kept")
    assert actual == sort_rows(brute_force_repeated_passages(rows, length))


def test_replaces_split_multibyte_character_and_handles_empty_input(spark):
    docs = make_df(spark, [(1, "abcä"), (2, "abcö!")], DOCS_SCHEMA)
    assert collect_sorted_tuples(remove_repeated_passages(docs, 4), "text") == [
        ("abcä",),
        ("�!",),
    ]
    assert collect_sorted_tuples(remove_repeated_passages(docs.limit(0))) == []


def test_query_matches_reference_sql_and_shuffles_texts_once(spark, tiny_tables):
    result = queries.repeated_passage_removal(spark, tiny_tables)
    expected = (
        connect_duckdb(tiny_tables)
        .sql(get_reference_sql(queries.repeated_passage_removal))
        .to_arrow_table()
    )
    assert_tables_equal(result.toArrow(), expected)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"ReusedExchange.*bytes.*hashpartitioning\(chunk", plan)) == 2
