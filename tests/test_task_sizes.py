"""Shuffle partition counts scale with click log size, keeping rows per task bounded."""

import math
import re
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from skiprank import queries
from skiprank.operators.clicks import skip_above_pairs
from skiprank.plans.limits import BROADCAST_BYTES, GROUP_ROWS, TASK_ROWS, task_count
from skiprank.queries.clicks import click_log_pairs
from skiprank.queries.tables import load, get_table_path
from skiprank.streaming.click_archive import ClickArchive
from skiprank.streaming.click_sinks import PreferenceVotes
from tests.support import settings, collect_sorted_tuples

CLICK_QUERIES = [
    "click_list_audit",
    "pair_counts",
    "cascade_click_estimates",
    "stream_daily_click_rates",
    "stream_click_ingest",
    "click_log_pairs",
    "clicks_to_reranked_sheets",
]
# These queries also aggregate identical preference pairs as they are generated.
VOTING_QUERIES = [
    "stream_model_monitor",
    "ranksvm_debiased_clicks",
    "ranksvm_weekly_backtest",
    "clicks_to_training_rows",
    "stream_preference_votes",
]
SIZED_SHUFFLE_PATTERN = (
    r"Exchange \w+partitioning\(([^)]*), (\d+)\), REPARTITION_BY_NUM"
)


def collect_sized_shuffles(spark, query_name, folder, rows_per_task):
    """Return (keys, partition count) for each explicitly sized shuffle in a query's result and write plans."""

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return DataFrameWriter(df)

    # Lower the group row limit so the sampling rate is high enough to estimate this small log's size.
    plans = []
    limits = {TASK_ROWS.key: str(rows_per_task), GROUP_ROWS.key: "30000"}
    with pytest.MonkeyPatch.context() as monkeypatch, settings(spark, limits):
        monkeypatch.setattr(type(spark.range(0)), "write", property(capture_plan))
        capture_plan(queries.get_queries_by_name()[query_name](spark, folder))
    return re.findall(SIZED_SHUFFLE_PATTERN, "".join(plans))


@contextmanager
def written_plans(spark, rows_per_task):
    """Capture the physical plan of every DataFrame written inside the block."""

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return DataFrameWriter(df)

    plans = []
    limits = {TASK_ROWS.key: str(rows_per_task)}
    with pytest.MonkeyPatch.context() as monkeypatch, settings(spark, limits):
        monkeypatch.setattr(type(spark.range(0)), "write", property(capture_plan))
        yield plans


def make_click_log(spark, num_lists, list_length):
    """Build a synthetic click log where each list has a unique query and a click at position 2."""
    return spark.range(num_lists * list_length).selectExpr(
        f"id div {list_length} AS list_id",
        f"id % {list_length} + 1 AS position",
        "concat('query ', list_id) AS query",
        "concat('doc ', position) AS loinc_num",
        "position = 2 AS clicked",
        "TIMESTAMP_NTZ '2024-05-01 10:00:00' AS shown_at",
        "TIMESTAMP_NTZ '2024-05-01 10:00:05' AS logged_at",
    )


@pytest.mark.parametrize("name", CLICK_QUERIES + VOTING_QUERIES)
def test_shuffle_partitions_scale_with_log_size(spark, tiny_tables, name):
    expected_partitions = 2 * task_count(spark)
    num_rows = len(pq.read_table(get_table_path(tiny_tables, "click_log")))
    shuffles = collect_sized_shuffles(
        spark, name, tiny_tables, num_rows // expected_partitions
    )
    for key in (
        ["list_id#", "preferred_doc_id#"] if name in VOTING_QUERIES else ["list_id#"]
    ):
        partition_counts = [int(count) for keys, count in shuffles if key in keys]
        assert partition_counts and all(
            expected_partitions / 2 < count < expected_partitions * 2
            for count in partition_counts
        )


def test_merge_partitions_scale_with_stored_pair_count(spark, tiny_tables):
    num_pairs = click_log_pairs(spark, tiny_tables).count()
    rows_per_task = num_pairs // (2 * task_count(spark))
    shuffles = collect_sized_shuffles(
        spark, "clicks_to_reranked_sheets", tiny_tables, rows_per_task
    )
    partition_counts = {
        int(count) for keys, count in shuffles if "preferred_doc_id#" in keys
    }
    assert partition_counts == {math.ceil(num_pairs / rows_per_task)}


def test_large_overlapping_batches_are_deduplicated(spark, odd, tmp_path):
    log_df = load(spark, odd, "click_log")
    archive = ClickArchive(spark, str(tmp_path))
    initial_df = log_df.filter("position % 2 = 1")
    rows_per_task = max(1, log_df.count() // (2 * task_count(spark)))
    with settings(spark, {TASK_ROWS.key: str(rows_per_task)}):
        for batch_df, batch_id in [
            (initial_df.union(initial_df), 0),
            (log_df.union(log_df), 1),
            (log_df, 1),
        ]:
            archive.update(batch_df, batch_id)
    assert collect_sorted_tuples(
        archive.result(), *log_df.columns
    ) == collect_sorted_tuples(log_df.distinct())


def test_vote_table_write_has_no_sort_after_last_shuffle(spark, tmp_path):
    votes_sink = PreferenceVotes(spark, str(tmp_path))
    with written_plans(spark, TASK_ROWS.default) as plans:
        votes_sink.update(make_click_log(spark, 100, 2), 0)
    final_stage_plan, _ = plans[-1].split("Exchange", 1)
    assert "Sort" not in final_stage_plan
    assert collect_sorted_tuples(votes_sink.result(), "query", "votes") == sorted(
        (f"query {n}", 1) for n in range(100)
    )


def test_merge_partitions_scale_with_stored_vote_count(spark, tmp_path):
    num_lists = 20 * task_count(spark)
    log_df = make_click_log(spark, num_lists, 2)
    votes_sink = PreferenceVotes(spark, str(tmp_path))
    votes_sink.update(log_df, 0)
    with written_plans(spark, 10) as plans:
        votes_sink.update(log_df.withColumn("list_id", log_df.list_id + num_lists), 1)
    merge_shuffles = re.findall(
        r"hashpartitioning\(query#[^)]*, (\d+)\), (\w+)", plans[-1]
    )
    assert merge_shuffles == [(str(2 * num_lists // 10), "REPARTITION_BY_NUM")]
    expected = sorted((f"query {n}", 2) for n in range(num_lists))
    assert collect_sorted_tuples(votes_sink.result(), "query", "votes") == expected


def test_votes_in_unaffected_files_are_preserved_with_low_max_records_per_file(
    spark, tmp_path
):
    log_df = make_click_log(spark, 100, 2)
    votes_sink = PreferenceVotes(spark, str(tmp_path))
    repeat_clicks_df = log_df.filter("list_id < 2").withColumn(
        "list_id", log_df.list_id + 100
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "5"}):
        votes_sink.update(log_df, 0)
        votes_sink.update(repeat_clicks_df, 1)
    expected = sorted((f"query {n}", 1 + (n < 2)) for n in range(100))
    assert collect_sorted_tuples(votes_sink.result(), "query", "votes") == expected


def test_batch_with_many_lists_looks_up_stored_rows_without_sorting(spark, tmp_path):
    num_lists = 20 * task_count(spark)
    log_df = make_click_log(spark, num_lists, 3)
    archive = ClickArchive(spark, str(tmp_path))
    archive.update(log_df.filter("position > 1"), 0)
    with settings(spark, {BROADCAST_BYTES.key: "0"}), written_plans(spark, 10) as plans:
        archive.update(log_df.filter("position < 3"), 1)
    (lookup_plan,) = (plan for plan in plans if "LeftSemi" in plan)
    assert "Sort" not in lookup_plan
    assert (
        re.findall(r"hashpartitioning\(list_id#\w+, (\d+)\)", lookup_plan)
        == [str(num_lists // 10)] * 2
    )
    assert collect_sorted_tuples(
        archive.result(), *log_df.columns
    ) == collect_sorted_tuples(log_df)


def test_pair_generation_partitions_scale_with_list_length(spark):
    expected_partitions = 2 * task_count(spark)
    log_df = make_click_log(spark, 2, 25 * expected_partitions)
    with settings(spark, {TASK_ROWS.key: "100", GROUP_ROWS.key: "1000"}):
        pairs_df = skip_above_pairs(log_df.union(log_df))
        plan = pairs_df._jdf.queryExecution().executedPlan().toString()
    assert "ENSURE_REQUIREMENTS" not in plan
    shuffles = re.findall(SIZED_SHUFFLE_PATTERN, plan)
    assert [int(count) for keys, count in shuffles if "position#" in keys] == [
        expected_partitions
    ] * 2
    assert [
        int(count) > expected_partitions for keys, count in shuffles if "_salt#" in keys
    ] == [True] * 2
    columns = "list_id", "preferred_position", "not_preferred_position"
    assert collect_sorted_tuples(pairs_df, *columns) == [(0, 2, 1), (1, 2, 1)]
