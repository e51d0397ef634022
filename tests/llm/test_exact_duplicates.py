"""Test that deduplication with length and prefix blocking matches full-text comparison."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skiprank.llm import queries
from skiprank.llm.exact_duplicates import (
    find_duplicate_groups,
    drop_exact_duplicates,
    with_digests,
)
from tests.support import (
    assert_tables_equal,
    connect_duckdb,
    make_df,
    sort_rows,
    settings,
    get_reference_sql,
    collect_sorted_tuples,
)

SCHEMA = "doc_id long, text string"
LONG_TEXT = "Long text. " * 50_000
TEXTS = [
    None,
    "",
    " ",
    "Abc",
    "aBC",
    "abd",
    "abc ",
    "É",
    "é",
    "ÉA",
    "Éa",
    "K",
    "K",
    "İ",
    "i̇",
]
TEXTS += [
    LONG_TEXT + "a",
    LONG_TEXT.upper() + "A",
    LONG_TEXT + "b",
    "a" + LONG_TEXT,
    "alone",
]
ROWS = [
    *enumerate(TEXTS),
    (4, "aBC"),
    (4, "ABC"),
    (None, "abd"),
    (None, "no id"),
    (3, "same id"),
]


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append((doc_id, text))
    return [sort_rows(group) for group in groups.values()]


@pytest.mark.parametrize("prefix_length", [1, 256])
def test_edge_cases_match_brute_force(spark, any_plan, prefix_length):
    conflicting_cols = dict.fromkeys(
        ["Kept", "digest", "row", "start", "a.b"], F.lit("clashes")
    )
    result_df = find_duplicate_groups(
        make_df(spark, ROWS, SCHEMA).withColumns(conflicting_cols), prefix_length
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        (doc_id, *["clashes"] * 4, group[-1][0], len(group), doc_id == group[-1][0])
        for group in expected_duplicate_groups(ROWS)
        for doc_id, _ in group
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    docs_df = make_df(spark, ROWS, SCHEMA).withColumn("digest", F.lit(7)).repartition(3)
    expected_rows = (
        next(row for row in group if row[0] == group[-1][0])
        for group in expected_duplicate_groups(ROWS)
    )
    assert collect_sorted_tuples(drop_exact_duplicates(docs_df)) == sort_rows(
        (*row, 7) for row in expected_rows
    )


def test_only_duplicate_candidates_are_fully_hashed(spark):
    unique_length_rows = [(n, "x" * n) for n in range(10, 200)]
    unique_prefix_rows = [(n, f"{n} end") for n in range(200, 400)]
    candidate_rows = [(1, "Same one"), (2, "same one"), (3, "same two")]
    docs_df = make_df(
        spark, unique_length_rows + unique_prefix_rows + candidate_rows, SCHEMA
    )
    hashed_ids = collect_sorted_tuples(
        with_digests(docs_df, ["doc_id"], 4).dropna(subset="digest"), "row.doc_id"
    )
    assert hashed_ids[:3] == [(1,), (2,), (3,)] and len(hashed_ids) < 6


def test_skewed_group_is_spread_across_partitions(spark):
    text = F.when(F.col("id") % 3 == 0, "Copy").otherwise(F.col("id").cast("string"))
    docs_df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_pdf = (
            find_duplicate_groups(docs_df)
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    duplicates_pdf = result_pdf[result_pdf.group_size == 10_000]
    assert set(duplicates_pdf.keep_id) == {29_997} and result_pdf.kept.sum() == 20_001
    assert (
        len(duplicates_pdf) == 10_000
        and duplicates_pdf.task.value_counts().max() < 4000
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(find_duplicate_groups(make_df(spark, [], SCHEMA))) == []
    )
    assert (
        collect_sorted_tuples(drop_exact_duplicates(make_df(spark, [], SCHEMA))) == []
    )


def test_query_matches_reference_sql(spark, tables):
    expected = (
        connect_duckdb(tables)
        .sql(get_reference_sql(queries.exact_duplicate_groups))
        .to_arrow_table()
    )
    assert_tables_equal(
        queries.exact_duplicate_groups(spark, tables).toArrow(), expected
    )
