"""Streaming results match batch results regardless of arrival order, batching and failures."""

import random
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skiprank.errors import InputError
from skiprank.jobs import streams
from skiprank.queries import streams_sql
from skiprank.queries.pairs_sql import BUILD_DIFFERENCE_DATASET
from skiprank.queries.tables import (
    load_code_book,
    load,
    get_table_path,
    get_table_paths,
    load_saved_model,
)
from skiprank.schemas import FEATURES, LONG, REVISIONS, diff_name, build_schema
from skiprank.sources.models import load_model
from skiprank.sources.snapshots import snapshots
from skiprank.streaming.catalog_index import CatalogIndex
from skiprank.streaming.click_archive import ClickArchive, ListArchive
from skiprank.streaming.click_sinks import (
    DailyClickRates,
    ModelMonitor,
    PreferenceVotes,
)
from skiprank.streaming.online_ranker import OnlineRanker
from skiprank.streaming.runner import run_stream
from skiprank.streaming.serving_sinks import NewestFilePairs, TopResults
from skiprank.streaming.stored_table import StoredTable
from tests.support import (
    assert_tables_equal,
    connect_duckdb,
    make_df,
    settings,
    collect_sorted_tuples,
    write_table,
)
from tests.svm_bounds import lower_bound

# Sink class -> (source table, extra constructor arguments, SQL for the expected result).
SINKS = {
    ClickArchive: ("click_log", [], streams_sql.STREAM_CLICK_INGEST),
    DailyClickRates: ("click_log", [], streams_sql.STREAM_DAILY_CLICK_RATES),
    PreferenceVotes: ("click_log", [], streams_sql.STREAM_PREFERENCE_VOTES),
    ModelMonitor: (
        "click_log",
        ["features", "model"],
        streams_sql.STREAM_MODEL_MONITOR,
    ),
    NewestFilePairs: ("csv_files", [], streams_sql.STREAM_CLICK_FILES_UPSERT),
    TopResults: ("feature_rows", ["model"], streams_sql.STREAM_TOP_RESULTS),
}
COUNTS_SCHEMA = build_schema(key=LONG, n=LONG)


class FailAfterWriteSink:
    """Sink wrapper that fails after writing batch 1, forcing Spark to replay that batch."""

    def __init__(self, sink):
        self._sink = sink
        self.folder = sink.folder
        self.input_schema = sink.input_schema

    def update(self, batch_df, batch_id):
        self._sink.update(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("stopped by the test")


def run_stream_with_restart(
    spark, table_path, source_dir, make_sink, duplicate_fraction
):
    """Stream the rows in random order as three files, adding the last after a failed run."""
    table = pq.read_table(table_path)
    indices = random.Random(10).sample(range(len(table)), len(table))
    splits = [
        indices[0::3],
        indices[1::3],
        indices[2::3] + indices[: int(duplicate_fraction * len(indices))],
    ]
    Path(source_dir).mkdir()
    for file_index in (0, 1):
        pq.write_table(
            table.take(splits[file_index]), f"{source_dir}/{file_index}.parquet"
        )
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream(
            spark, source_dir, FailAfterWriteSink(make_sink()), files_per_batch=1
        )
    pq.write_table(table.take(splits[2]), f"{source_dir}/2.parquet")
    return run_stream(spark, source_dir, make_sink(), files_per_batch=1)


@pytest.mark.parametrize("sink", SINKS, ids=lambda sink: sink.__name__)
def test_restarted_stream_matches_batch_result(spark, odd, tmp_path, sink):
    table_name, dependency_names, expected_sql = SINKS[sink]
    dependencies = {
        "features": load(spark, odd, "feature_rows"),
        "model": load_saved_model(spark, odd),
    }

    def make_sink():
        return sink(spark, f"{tmp_path}/out", *map(dependencies.get, dependency_names))

    result_df = run_stream_with_restart(
        spark, get_table_path(odd, table_name), f"{tmp_path}/in", make_sink, 0.3
    )
    assert_tables_equal(
        result_df.toArrow(), connect_duckdb(odd).sql(expected_sql).to_arrow_table()
    )


def test_batches_with_late_rows_read_only_affected_day_partitions(
    spark, tiny_tables, tmp_path
):
    click_log = pq.read_table(get_table_path(tiny_tables, "click_log")).sort_by(
        "logged_at"
    )
    assert click_log["shown_at"].null_count
    votes_sink = PreferenceVotes(spark, str(tmp_path))
    batch_size = len(click_log) // 10 + 1
    for batch_id in range(10):
        batch = click_log[batch_id * batch_size : (batch_id + 1) * batch_size]
        batch_partitions = {
            f"shown_day={ts.date()}" for ts in batch["shown_at"].drop_null().to_pylist()
        }
        files = tmp_path.glob("lists/shown_day=2*/*.parquet")
        unaffected_files = {
            file: file.read_bytes()
            for file in files
            if file.parent.name not in batch_partitions
        }
        # Corrupt the files in unaffected partitions so that reading any of them fails the batch.
        for file in unaffected_files:
            file.write_bytes(b"not a Parquet file")
        pq.write_table(batch, tmp_path / f"{batch_id}.parquet")
        votes_sink.update(
            spark.read.parquet(f"{tmp_path}/{batch_id}.parquet"), batch_id
        )
        if batch_id == 6:
            # Simulate a restart, after which Spark replays the last batch.
            votes_sink = PreferenceVotes(spark, str(tmp_path))
            votes_sink.update(
                spark.read.parquet(f"{tmp_path}/{batch_id}.parquet"), batch_id
            )
        for file, content in unaffected_files.items():
            file.write_bytes(content)
    assert len(unaffected_files) > 20
    expected = (
        connect_duckdb(tiny_tables)
        .sql(streams_sql.STREAM_PREFERENCE_VOTES)
        .to_arrow_table()
    )
    assert_tables_equal(votes_sink.result().toArrow(), expected)


def test_land_returns_only_lists_in_batch(spark, any_plan, tiny_tables, tmp_path):
    log_df = load(spark, tiny_tables, "click_log")
    archive = ListArchive(spark, str(tmp_path))
    is_updated_list = F.col("list_id") % 50 == 0
    position = F.col("position")
    archive.update(log_df.where(~is_updated_list | (position != 2)), 0)
    batch_df = log_df.where(is_updated_list & (position <= 2))
    lists_df = log_df.distinct().join(batch_df.select("list_id").distinct(), "list_id")
    expected = collect_sorted_tuples(
        lists_df.select("list_id", position, (position == 2).cast(LONG))
    )
    assert len({row[0] for row in expected}) > 1
    for _ in ("first delivery", "replay"):
        assert (
            collect_sorted_tuples(
                archive.land(batch_df, 1), "list_id", "position", "batch_id"
            )
            == expected
        )
    assert archive.result().count() == log_df.distinct().count()


def test_staged_files_from_aborted_write_are_not_committed(spark, odd, tmp_path):
    batch_df = load(spark, odd, "click_log")
    ClickArchive(spark, f"{tmp_path}/first").update(batch_df, 0)
    staging_dir = (
        tmp_path / "second/clicks/_temporary/0/task_202501010000_0001_m_000000"
    )
    shutil.copytree(tmp_path / "first/clicks", staging_dir)
    archive = ClickArchive(spark, f"{tmp_path}/second")
    archive.update(batch_df, 0)
    assert archive.result().count() == batch_df.distinct().count()


def test_restarted_online_ranker_does_not_double_count_pairs(spark, odd, tmp_path):
    features_df = load(spark, odd, "feature_rows")
    initial_model = load_saved_model(spark, odd)

    def make_sink():
        return OnlineRanker(spark, f"{tmp_path}/out", features_df, initial_model)

    result_df = run_stream_with_restart(
        spark, get_table_path(odd, "stored_pairs"), f"{tmp_path}/in", make_sink, 0
    )
    rows = (
        connect_duckdb(odd)
        .sql(f"FROM ({BUILD_DIFFERENCE_DATASET}) WHERE label = 1")
        .df()
    )
    x = (
        rows[[diff_name(feature) for feature in FEATURES]].to_numpy()
        / initial_model.scaler.scales
    )
    mean_hinge = np.maximum(
        0, 1 - x @ load_model(spark, f"{tmp_path}/out/model").weights
    ).mean()
    assert (
        collect_sorted_tuples(result_df, "pairs", "mean_hinge")
        == [(len(x), pytest.approx(mean_hinge))] * 9
    )
    assert mean_hinge <= lower_bound(x, 1e4) / (1e4 * len(x)) + 0.02
    assert [
        snapshot.number for snapshot in snapshots(spark, f"{tmp_path}/out/model")
    ] == [0, 1, 2]


def test_small_batch_does_not_trigger_refit(spark, odd, tmp_path):
    pairs_df = load(spark, odd, "stored_pairs")
    features_df = load(spark, odd, "feature_rows")
    ranker = OnlineRanker(
        spark, str(tmp_path), features_df, load_saved_model(spark, odd)
    )
    ranker.update(pairs_df, 0)
    before = ranker.result().toPandas()
    ranker.update(pairs_df.orderBy(F.desc("pair_id")).limit(1), 1)
    after = ranker.result().toPandas()
    assert (
        list(after.weight) == list(before.weight)
        and after.pairs[0] == before.pairs[0] + 1
    )


def make_counter_table(spark, table_dir):
    """Return a table of counts per key and a function that upserts a batch of keys into it."""
    table = StoredTable(spark, str(table_dir), COUNTS_SCHEMA, ["key"])

    def upsert_counts(batch_id, keys):
        increments_df = make_df(spark, [(key, 1) for key in keys], COUNTS_SCHEMA)
        table.upsert(
            batch_id,
            increments_df,
            lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        )

    return table, upsert_counts


def test_bucketed_table_is_plain_parquet_and_upsert_rewrites_only_affected_files(
    spark, tmp_path
):
    table, upsert_counts = make_counter_table(spark, tmp_path)
    assert collect_sorted_tuples(table.read()) == []
    upsert_counts(0, range(100))
    initial_files = list(tmp_path.glob("*.parquet"))
    with settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        for batch_id, keys in [(1, [7]), (1, [7]), (2, []), (3, [7])]:
            upsert_counts(batch_id, keys)
    expected = [(key, 3 if key == 7 else 1) for key in range(100)]
    assert collect_sorted_tuples(table.read()) == expected
    stored = pq.read_table(tmp_path).to_pandas()
    assert sorted(zip(stored.key, stored.n, strict=True)) == expected
    rewritten_files = [
        file
        for file in initial_files
        if set(pq.read_table(file)["batch_id"].to_pylist()) != {0}
    ]
    assert len(initial_files) > 1 and len(rewritten_files) == 1


def test_replay_completes_partially_written_batch(spark, tmp_path):
    _, upsert_counts = make_counter_table(spark, tmp_path)
    upsert_counts(0, range(100))
    file_backups = {
        file: file.read_bytes() for file in sorted(tmp_path.glob("*.parquet"))[::2]
    }
    upsert_counts(1, range(50))
    for file, content in file_backups.items():
        file.write_bytes(content)
    reopened_table, upsert_counts = make_counter_table(spark, tmp_path)
    upsert_counts(1, range(50))
    assert collect_sorted_tuples(reopened_table.read()) == [
        (key, 1 + (key < 50)) for key in range(100)
    ]
    with pytest.raises(InputError, match="lacks the batches"):
        make_counter_table(spark, tmp_path / "lost")[1](2, [1])


def test_catalog_index_handles_out_of_order_revisions_across_restart(
    spark, odd, tmp_path
):
    def make_sink():
        index = CatalogIndex(spark, f"{tmp_path}/out", load_code_book(spark, odd))
        index.start_from(load(spark, odd, "lab_catalog"))
        return index

    revisions = collect_sorted_tuples(load(spark, odd, "catalog_revisions"))
    invalid_revisions = [
        (-n, *revisions[0][1:3], None, *revisions[0][4:]) for n in (3, 2, 1)
    ]
    revisions_path = write_table(
        tmp_path / "revisions.parquet", revisions + invalid_revisions * 2, REVISIONS
    )
    result_df = run_stream_with_restart(
        spark, revisions_path, f"{tmp_path}/in", make_sink, 0.3
    )
    expected = (
        connect_duckdb(odd).sql(streams_sql.STREAM_CATALOG_INDEX).to_arrow_table()
    )
    assert_tables_equal(result_df.toArrow(), expected)
    assert (
        collect_sorted_tuples(make_sink().result(["blood"]))
        == collect_sorted_tuples(result_df.where("term = 'blood'"))
        != []
    )
    assert (
        collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/out/rejected").drop("batch_id")
        )
        == invalid_revisions
    )


def test_stream_without_input_files_returns_empty_result(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert streams.stream_preference_votes(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    ).isEmpty()


def test_stream_with_missing_feature_column_raises(spark, odd, tmp_path):
    features_path, models_path = get_table_paths(odd, "feature_rows", "rank_models")
    spark.read.parquet(features_path).drop("system_similarity").write.parquet(
        f"{tmp_path}/in"
    )
    with pytest.raises(InputError, match="system_similarity"):
        streams.stream_top_results(
            spark, f"{tmp_path}/in", models_path, f"{tmp_path}/out"
        )
