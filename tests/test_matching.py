"""Tests for candidate pruning and stop word skew handling in keyword matching joins."""

import random
from collections import Counter

from pyspark.sql import functions as F

from skiprank.operators import containment
from skiprank.operators.containment import containment_join, with_rarest_anchor
from skiprank.operators.matching import SpecimenRule, entries_by_specimen, match
from skiprank.plans.limits import BROADCAST_BYTES, GROUP_ROWS
from skiprank.plans.tiles import StripedSide, tiled_join
from skiprank.schemas import CATALOG
from tests.support import make_df, settings, collect_sorted_tuples

NO_BROADCAST_SETTINGS = {
    BROADCAST_BYTES.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_tiled_join_emits_each_matching_pair_once(spark):
    left_df, right_df = (
        spark.range(n).select((F.col("id") % 3).alias("key"), "id") for n in (30, 12)
    )
    joined_df = tiled_join(
        StripedSide(left_df, ["id"], F.col("key") + 1),
        StripedSide(right_df.toDF("key", "other"), ["other"], 4 - F.col("key")),
        ["key"],
    )
    expected = [(a, b) for a in range(30) for b in range(12) if a % 3 == b % 3]
    assert collect_sorted_tuples(joined_df, "id", "other") == expected


def test_anchor_is_least_frequent_substring_within_group(spark):
    counts = {
        "blood": {"ins": 9.0, "nsu": 2.0, "sul": 5.0, "in": 70.0},
        "urine": {"ins": 1.0},
    }
    rows = [
        (specimen, *entry)
        for specimen, anchor_counts in counts.items()
        for entry in anchor_counts.items()
    ]
    frequencies_df = make_df(
        spark, rows, "specimen string, _anchor string, _offers double"
    )
    rows = [("blood", "insul"), ("blood", "in"), ("urine", "insu")]
    needles_df = make_df(spark, rows, "specimen string, needle string")
    assert collect_sorted_tuples(
        with_rarest_anchor(needles_df, "needle", 3, frequencies_df)
    ) == [
        ("blood", "in", 70.0, "in"),
        ("blood", "insul", 2.0, "nsu"),
        ("urine", "insu", 0.0, "nsu"),
    ]


def test_grouped_containment_join_with_rarest_anchors_matches_brute_force(
    spark, any_plan, monkeypatch
):
    monkeypatch.setattr(containment, "FEW_NEEDLES", 0)
    rng = random.Random(3)
    texts, needles = (
        [
            (n % 3, "".join(rng.choices("aaab😀", k=rng.randrange(length_limit))))
            for n in range(90)
        ]
        for length_limit in (30, 7)
    )
    joined_df = containment_join(
        make_df(spark, texts, "kind long, text string"),
        "text",
        make_df(spark, needles, "kind long, needle string"),
        "needle",
        2,
        within=["kind"],
    )
    expected = [(a, t, n) for a, t in texts for b, n in needles if a == b and n in t]
    assert collect_sorted_tuples(joined_df, "kind", "text", "needle") == sorted(
        expected
    )


def test_stop_word_matches_are_spread_across_partitions_without_broadcast(spark):
    entries = [(f"{n}-0", None, "amine", "Blood", None) for n in range(2000)]
    queries_df = make_df(spark, [(f"{n} in blood",) for n in range(60)], "query string")
    with settings(spark, NO_BROADCAST_SETTINGS | {GROUP_ROWS.key: "1000"}):
        matches_df = match(queries_df, make_df(spark, entries, CATALOG))
        partition_sizes = Counter(
            matches_df.select(F.spark_partition_id()).toArrow()[0].to_pylist()
        )
    assert partition_sizes.total() == 120_000
    assert len(partition_sizes) > 5 and max(partition_sizes.values()) < 120_000 / 3


def test_entries_are_filtered_by_specimen_before_keyword_join(spark, any_plan):
    systems = ["Blood/Bld", "Ser/Plas", "Urine", "Hair", None]
    catalog_df = make_df(
        spark, [(f"{n}", None, "x", s, None) for n, s in enumerate(systems)], CATALOG
    )
    specimens_df = make_df(
        spark, [("blood",), ("serum",), ("plasma",), ("nail",)], "_specimen string"
    )
    entries_df = entries_by_specimen(
        catalog_df, specimens_df, SpecimenRule(required_words=None)
    )
    assert collect_sorted_tuples(entries_df, "system", "_specimen") == [
        ("Blood/Bld", "blood"),
        ("Ser/Plas", "plasma"),
        ("Ser/Plas", "serum"),
    ]
