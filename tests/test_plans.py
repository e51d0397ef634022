"""Skewed groups are split without changing results, and broadcasts are guarded by a size check."""

import random
from collections import Counter
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from skiprank import queries
from skiprank.errors import InputError
from skiprank.operators.containment import containment_join
from skiprank.operators.differences import FeatureLookup
from skiprank.plans import tasks
from skiprank.plans.groups import GroupKey, top_k, with_group_stats, with_ordinal
from skiprank.plans.limits import BROADCAST_BYTES, GROUP_ROWS, PASS_BYTES
from skiprank.plans.scratch import materialize, scratch_scope
from skiprank.plans.sizing import (
    MAX_SETTING_ROWS,
    collect_config_rows,
    prepare_lookup_table,
    prepare_for_skew_join,
)
from tests.support import make_df, settings, collect_sorted_tuples

SCHEMA = "key string, member long, part long, value long"
# Makes adaptive query execution (AQE) treat a partition of a few kilobytes as skewed.
EAGER_SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(1)
    keys = ["hot"] * 400 + ["warm"] * 60 + [f"k{n % 20}" for n in range(100)] + [""]
    return [(key, n, rng.randrange(3), rng.randrange(5)) for n, key in enumerate(keys)]


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_groups_above_row_threshold_are_flagged_as_skewed(spark, skewed):
    df = make_df(spark, skewed, SCHEMA)
    assert not GroupKey.measure(df, "key").heavy
    with settings(spark, {GROUP_ROWS.key: "50"}):
        assert collect_sorted_tuples(GroupKey.measure(df, "key").heavy_keys) == [
            ("hot",),
            ("warm",),
        ]


def test_skew_handling_supports_many_hot_keys(spark):
    df = spark.range(100_010).withColumn("key", (F.col("id") / 20).cast("long"))
    with settings(spark, {GROUP_ROWS.key: "15"}):
        group_key = GroupKey.measure(df, "key")
    result_df = group_key.separately(
        df,
        lambda subset_df, subset_key: subset_df.withColumn(
            "split", F.lit(subset_key.heavy)
        ),
    )
    assert collect_sorted_tuples(result_df.drop("id").distinct()) == [
        (key, key < 5000) for key in range(5001)
    ]


def test_with_group_stats_filters_groups_without_duplicating_rows(spark, skewed):
    stats = {"size": F.count("*"), "first": F.min("member")}
    df = make_df(spark, skewed, SCHEMA)
    result_df = with_group_stats(df, ["key"], "member", stats, F.col("size") > 5)
    expected = [(n, 400, 0) for n in range(400)] + [
        (n, 60, 400) for n in range(400, 460)
    ]
    assert collect_sorted_tuples(result_df, "member", "size", "first") == expected


def test_running_totals_match_sequential_sum(spark, any_plan, skewed):
    df = make_df(spark, skewed, SCHEMA)
    totals = {"position": F.lit(1), "so_far": F.col("value")}
    order_by = [F.desc("value"), "member"]
    result_df = GroupKey.measure(df, "key").with_running_totals(
        df, order_by, totals, ["part"]
    )
    expected = []
    for group in {(key, part) for key, _, part, _ in skewed}:
        group_rows = sorted(
            (-value, m) for key, m, part, value in skewed if (key, part) == group
        )
        running_sums = accumulate(-value for value, _ in group_rows)
        expected += [
            (m, position, s)
            for position, ((_, m), s) in enumerate(zip(group_rows, running_sums), 1)
        ]
    assert collect_sorted_tuples(result_df, "member", "position", "so_far") == sorted(
        expected
    )


def test_with_totals_covers_every_row_and_can_overwrite_a_column(
    spark, any_plan, skewed
):
    df = make_df(spark, skewed, SCHEMA)
    group_key = GroupKey.measure(df, "key")
    result_df = group_key.with_totals(df, {"value": F.col("value")}, "member", ["part"])
    sums = Counter()
    for key, _, part, value in skewed:
        sums[key, part] += value
    assert collect_sorted_tuples(result_df, "member", "value") == [
        (m, sums[k, p]) for k, m, p, _ in skewed
    ]


def test_salted_join_matches_each_row_once(spark, any_plan, skewed):
    df = make_df(spark, skewed, SCHEMA)
    lookup_df = make_df(
        spark, [("hot", 1), ("k3", 2), ("absent", 3)], "key string, extra long"
    )
    joined_df = GroupKey.measure(df, "key").join(df, lookup_df, "member", "left")
    extra_by_key = {"hot": 1, "k3": 2}
    assert collect_sorted_tuples(joined_df, "member", "extra") == [
        (row[1], extra_by_key.get(row[0])) for row in skewed
    ]


def test_skewed_group_is_ranked_across_multiple_partitions(spark):
    df = spark.range(40_000).select(F.lit("hot").alias("key"), "id")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, {GROUP_ROWS.key: "1000", **no_coalesce_conf}):
        ranked_df = GroupKey.measure(df, "key").with_position(df, ["id"])
        correctly_ranked_df = ranked_df.filter(F.col("position") == F.col("id") + 1)
        partition_sizes = [
            count
            for _, count in correctly_ranked_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 20_000


@pytest.mark.parametrize("k", [3, 5000])
def test_top_k(spark, skewed, k):
    top_k_df = top_k(
        make_df(spark, skewed, SCHEMA), "key", [F.desc("value"), "member"], k
    )
    expected = [
        (key, position, member)
        for key in {row[0] for row in skewed}
        for position, (_, member) in enumerate(
            sorted((-r[3], r[1]) for r in skewed if r[0] == key), 1
        )
        if position <= k
    ]
    assert collect_sorted_tuples(top_k_df, "key", "position", "member") == sorted(
        expected
    )


def test_global_row_numbering_avoids_single_partition_shuffle(spark):
    numbered_df = with_ordinal(spark.range(1000), [F.desc("id")])
    assert collect_sorted_tuples(numbered_df, "id", "ordinal") == [
        (n, 1000 - n) for n in range(1000)
    ]
    assert "SinglePartition" not in get_executed_plan(numbered_df)


@pytest.mark.parametrize("anchor_length", [1, 3, 31])
def test_containment_join_matches_brute_force(spark, any_plan, anchor_length):
    rng = random.Random(2)
    texts, substrings = (
        sorted(
            {
                "".join(rng.choices("ab.\n😀", k=rng.randrange(length_limit)))
                for _ in range(80)
            }
        )
        for length_limit in (40, 6)
    )
    joined_df = containment_join(
        make_df(spark, [(text,) for text in [*texts, None]], "text string"),
        "text",
        make_df(
            spark,
            [(substring,) for substring in [*substrings, "?", None]],
            "needle string",
        ),
        "needle",
        anchor_length,
    )
    assert collect_sorted_tuples(joined_df, "text", "needle") == [
        (t, s) for t in texts for s in substrings if s in t
    ]


def test_lookup_table_is_broadcast_only_below_size_threshold(spark):
    def get_join_plan():
        return get_executed_plan(
            spark.range(10).join(prepare_lookup_table(spark.range(100), "side"), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan()
    with settings(spark, {BROADCAST_BYTES.key: "1000"}):
        assert "BroadcastHashJoin" not in get_join_plan()


def test_collect_config_rows_rejects_oversized_table(spark):
    with pytest.raises(InputError, match="at most"):
        collect_config_rows(spark.range(MAX_SETTING_ROWS + 1), "templates")


def test_aqe_splits_skewed_join_against_own_aggregate(spark):
    df = spark.range(60_000).withColumn("key", F.col("id") * (F.col("id") % 2))
    with settings(spark, EAGER_SKEW_SETTINGS):
        assert "skew=true" in get_executed_plan(
            df.join(prepare_for_skew_join(df.groupBy("key").count()), "key")
        )


def test_aqe_splits_skewed_feature_lookup_joins(spark):
    id_col = F.col("id")
    features_df = spark.range(500).select(F.lit("q"), id_col.cast("string"), id_col / 2)
    doc_id = (id_col % 500 * (id_col % 2)).cast("string")
    pairs_df = spark.range(60_000).select(id_col, F.lit("q"), doc_id, doc_id)
    features_df = materialize(features_df.toDF("query", "loinc_num", "x"), "features")
    pair_columns = "pair_id", "query", "preferred_doc_id", "not_preferred_doc_id"
    pairs_df = materialize(pairs_df.toDF(*pair_columns), "pairs")
    with settings(spark, EAGER_SKEW_SETTINGS):
        plan = get_executed_plan(
            FeatureLookup.of(features_df, ["x"]).differences(pairs_df)
        )
    assert plan.count("skew=true") == 2


def test_plans_use_partial_top_k_predicate_pushdown_and_column_pruning(
    spark, tiny_tables
):
    assert "Partial" in get_executed_plan(
        queries.models.rank_with_saved_model(spark, tiny_tables)
    )
    plan = get_executed_plan(queries.clicks.click_rate_by_position(spark, tiny_tables))
    assert "PushedFilters: [IsNotNull(clicked)]" in plan
    assert "ReadSchema: struct<list_id:bigint,position:bigint,clicked:boolean>" in plan


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def write_scratch_file():
        return Path(
            urlparse(materialize(spark.range(3), "numbers").inputFiles()[0]).path
        )

    outer_file = write_scratch_file()
    with scratch_scope(spark):
        inner_file = write_scratch_file()
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()


def test_block_aggregation_uses_more_tasks_than_cores_for_large_input(
    spark, monkeypatch
):
    def count_tasks(acc, block):
        acc[:] = 1, acc[1] + block.sum()

    monkeypatch.setattr(tasks, "core_count", lambda spark: 2)
    df = spark.range(0, 16_000, 1, 16)
    for pass_bytes, expected_tasks in (("8000", 16), ("1000000", 2)):
        with (
            settings(spark, {PASS_BYTES.key: pass_bytes}),
            tasks.cached_blocks(
                df, lambda batch: [batch["id"].to_numpy()[:, None]]
            ) as blocks,
        ):
            assert list(blocks.total(count_tasks, (2,))) == [
                expected_tasks,
                sum(range(16_000)),
            ]
