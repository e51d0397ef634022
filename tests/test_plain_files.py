"""Reading an output directly returns the latest run's rows exactly once, even after interrupted runs."""

import csv
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skiprank.errors import InputError
from skiprank.filesystem import StoragePath
from skiprank.jobs.data_folder import publish_data_folder
from skiprank.jobs.preferences import build_preference_pairs
from skiprank.jobs.worksheets import expand_dataset
from skiprank.plans.limits import GROUP_ROWS
from skiprank.queries.tables import get_table_paths
from skiprank.schemas import FEATURE_ROWS, LONG, PAIRS, build_schema
from skiprank.sources import plain_files
from skiprank.sources.plain_files import write_csv_in_place
from skiprank.sources.ranked_files import publish_rankings
from skiprank.sources.snapshots import resolve_current_path
from skiprank.sources.tables import publish_table, read_table, replace_table
from tests.support import (
    make_df,
    published,
    read_all_csv_records,
    settings,
    collect_sorted_tuples,
    write_files,
    write_table,
)


def list_file_names(folder):
    return sorted(path.name for path in Path(folder).iterdir())


def ranking(spark, queries):
    rows = [(query, position) for query in queries for position in (2, 1)]
    return make_df(spark, rows, "query string, position long")


def test_csv_rerun_overwrites_only_its_own_files_after_interruption(
    spark, tmp_path, monkeypatch
):
    def commit_one_file_then_interrupt(df, func, schema):
        original_map_rows(
            df.filter("file_name = 'rows-00005.csv'"), func, schema
        ).collect()
        raise KeyboardInterrupt

    original_map_rows = plain_files.map_rows
    folder = write_files(
        tmp_path, {"mine.csv": "id\n1000\n", "rows-00009.csv": "id\n1001\n"}
    )
    write_csv_in_place(spark.range(0, 40, 1, 4), folder, "rows")
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(plain_files, "map_rows", commit_one_file_then_interrupt)
        write_csv_in_place(spark.range(50, 56, 1, 6), folder, "rows")
    assert ["55"] in read_all_csv_records(tmp_path)
    with pytest.raises(InputError, match="half replaced"):
        read_table(spark, folder, build_schema(id=LONG))

    write_csv_in_place(spark.range(70, 72, 1, 2), folder, "rows")
    assert read_all_csv_records(tmp_path) == [["1000"], ["1001"], ["70"], ["71"]]
    assert spark.read.csv(folder, header=True, recursiveFileLookup=True).count() == 4
    assert read_table(spark, folder, build_schema(id=LONG)).count() == 4


def test_failure_during_computation_leaves_output_unchanged(spark, tmp_path):
    write_csv_in_place(spark.range(0, 2, 1, 1), str(tmp_path), "rows")
    failing_df = spark.range(0, 8, 1, 4).filter(F.assert_true(F.col("id") < 7).isNull())
    with pytest.raises(Exception, match="is not true"):
        write_csv_in_place(failing_df, str(tmp_path), "rows")
    assert collect_sorted_tuples(
        read_table(spark, str(tmp_path), build_schema(id=LONG))
    ) == [(0,), (1,)]


def test_csv_write_does_not_overwrite_unmanaged_files_or_snapshot_tables(
    spark, tmp_path
):
    folder = write_files(tmp_path / "files", {"rows-00001.csv": "id\nkept\n"})
    for _ in range(2):
        with pytest.raises(
            InputError, match="rows-00001.csv, which no earlier run wrote"
        ):
            write_csv_in_place(spark.range(0, 4, 1, 2), folder, "rows")
    assert read_all_csv_records(tmp_path) == [["kept"]]
    assert list_file_names(folder) == ["_manifest", "rows-00001.csv"]
    publish_table(spark.range(1), f"{tmp_path}/table")
    with pytest.raises(InputError, match="snapshots of a table"):
        write_csv_in_place(spark.range(1), f"{tmp_path}/table", "rows")


def test_all_parquet_readers_see_only_the_latest_rows(spark, tmp_path):
    def make_range_df(*range_args):
        extra_columns = (
            "array(string(id), null) cells",
            "timestamp_ntz'2024-05-01 10:00' at",
        )
        return spark.range(*range_args).selectExpr("id", *extra_columns)

    for df in (
        make_range_df(0, 40, 1, 4),
        make_range_df(70, 73, 1, 2),
        make_range_df(5).filter("false"),
        make_range_df(3),
    ):
        expected = collect_sorted_tuples(df)
        assert collect_sorted_tuples(replace_table(df, str(tmp_path))) == expected
        assert (
            collect_sorted_tuples(read_table(spark, str(tmp_path), df.schema))
            == expected
        )
        assert (
            collect_sorted_tuples(
                spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
            )
            == expected
        )
        assert (
            sorted(duckdb.sql(f"FROM '{tmp_path}/**/*.parquet'").fetchall()) == expected
        )
        assert pq.read_table(tmp_path).num_rows == len(expected)


def test_interrupted_parquet_write_blocks_reads_until_rerun(
    spark, tmp_path, monkeypatch
):
    def commit_one_file_then_interrupt(df, func, schema):
        original_map_rows(
            df.filter("file_name = 'part-00003.parquet'"), func, schema
        ).collect()
        raise KeyboardInterrupt

    original_map_rows = plain_files.map_rows
    folder = str(tmp_path)
    replace_table(spark.range(0, 4, 1, 2), folder)
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(plain_files, "map_rows", commit_one_file_then_interrupt)
        replace_table(spark.range(50, 54, 1, 4), folder)
    with pytest.raises(InputError, match="half replaced"):
        read_table(spark, folder, build_schema(id=LONG))
    assert collect_sorted_tuples(replace_table(spark.range(7, 8, 1, 1), folder)) == [
        (7,)
    ]


def test_parquet_table_requires_a_dedicated_directory(spark, tmp_path):
    write_table(tmp_path / "theirs/mine.parquet", [(9,)], build_schema(id=LONG))
    with pytest.raises(InputError, match="mine.parquet, which no earlier run wrote"):
        replace_table(spark.range(1), f"{tmp_path}/theirs")
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/theirs")) == [(9,)]
    write_csv_in_place(spark.range(1), f"{tmp_path}/csv", "rows")
    with pytest.raises(InputError, match="another format"):
        replace_table(spark.range(1), f"{tmp_path}/csv")
    replace_table(spark.range(1), f"{tmp_path}/parquet")
    with pytest.raises(InputError, match="another format"):
        write_csv_in_place(spark.range(1), f"{tmp_path}/parquet", "rows")


def test_expand_dataset_is_idempotent(spark, odd, tmp_path):
    input_paths = get_table_paths(odd, "query_vocab", "lab_catalog", "sheet_rows")
    expected = collect_sorted_tuples(
        expand_dataset(spark, *input_paths, str(tmp_path)), "sheet_id", "row_no"
    )
    expand_dataset(spark, *input_paths, str(tmp_path))
    actual = duckdb.sql(
        f"SELECT sheet_id, row_no FROM '{tmp_path}/sheets/**/*.parquet'"
    ).fetchall()
    assert sorted(actual) == expected != []


def test_commit_retry_preserves_already_committed_files(spark, tmp_path):
    address = StoragePath(
        spark, write_files(tmp_path, {"_staged/1": "id\n1\n"})
    ).address()
    for _ in range(2):
        list(
            plain_files._commit_staged_files(
                address, "_staged", b"", [{"file_name": "a.csv", "staged": "1"}]
            )
        )
    assert read_all_csv_records(tmp_path) == [["1"]]
    with pytest.raises(InputError, match="not the name of a file"):
        list(
            plain_files._commit_staged_files(
                address, "_staged", b"", [{"file_name": "../a", "staged": None}]
            )
        )


def test_csv_write_emits_header_for_empty_input_and_preserves_null_rows(
    spark, tmp_path
):
    write_csv_in_place(make_df(spark, [], "`a,b` string"), str(tmp_path), "rows")
    assert (tmp_path / "rows-00000.csv").read_text() == '"a,b"\n'
    write_csv_in_place(
        make_df(spark, [(None,), ("x\n",)], "`a,b` string"), str(tmp_path), "rows"
    )
    assert read_all_csv_records(tmp_path) == [[""], ["x\n"]]


def test_publish_rankings_sanitizes_file_names_and_truncates_dropped_query_files(
    spark, tmp_path
):
    edge_case_queries = [
        "Urea in blood",
        "urea_in_blood",
        "",
        "_a",
        "../b",
        "c*",
        "d\0",
        "é" * 200,
    ]
    publish_rankings(
        ranking(spark, ["urea in blood", "é", "dropped", *edge_case_queries]),
        str(tmp_path),
    )
    publish_rankings(
        ranking(spark, ["urea in blood", "é", *edge_case_queries]), str(tmp_path)
    )
    readable_names = [
        name for name in list_file_names(tmp_path) if not name.startswith("Q-")
    ]
    assert readable_names == ["_manifest", "dropped.csv", "urea_in_blood.csv", "é.csv"]
    assert (tmp_path / "dropped.csv").read_text() == "query,position\n"
    assert (tmp_path / "é.csv").read_text("utf-8") == "query,position\né,1\né,2\n"
    assert (
        len(read_all_csv_records(tmp_path))
        == spark.read.csv(str(tmp_path), header=True).count()
        == 20
    )


def test_large_ranking_is_staged_in_parts_and_merged_into_one_sorted_file(
    spark, tmp_path
):
    def make_rankings(max_position):
        rows = [("long", n) for n in range(max_position, 0, -1)] + [
            ("short", 2),
            ("short", 1),
        ]
        return make_df(spark, rows, "query string, position long")

    small_batch_conf = {
        GROUP_ROWS.key: "50",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    }
    for max_position, num_parts in ((999, 20), (120, 3)):
        with settings(spark, small_batch_conf):
            publish_rankings(make_rankings(max_position), str(tmp_path))
        records = "".join(f"long,{n}\n" for n in range(1, max_position + 1))
        assert (tmp_path / "long.csv").read_text() == "query,position\n" + records
        assert (
            tmp_path / "short.csv"
        ).read_text() == "query,position\nshort,1\nshort,2\n"
        assert list_file_names(tmp_path) == ["_manifest", "long.csv", "short.csv"]
        manifest_df = spark.read.json(
            resolve_current_path(spark, f"{tmp_path}/_manifest")
        )
        assert collect_sorted_tuples(
            manifest_df.select(F.size(F.split("staged", " ")))
        ) == [(1,), (num_parts,)]


def test_commit_retry_concatenates_parts_only_once(spark, tmp_path):
    staged_parts = {"_staged/1": "id\n1\n", "_staged/2": "id\n2\n"}
    address = StoragePath(spark, write_files(tmp_path, staged_parts)).address()
    manifest_entry = {"file_name": "a.csv", "staged": "2 1"}
    for _ in range(2):
        list(
            plain_files._commit_staged_files(
                address, "_staged", b"id\n", [manifest_entry]
            )
        )
    assert (tmp_path / "a.csv").read_text() == "id\n2\n1\n"


def test_build_preference_pairs_is_idempotent(spark, tmp_path):
    logs_path = write_files(
        tmp_path / "in", {"q.csv": "loinc_num,clicked\na,false\nb,true\n"}
    )
    for _ in range(2):
        build_preference_pairs(spark, logs_path, f"{tmp_path}/out")
    assert read_all_csv_records(tmp_path / "out") == [["q", "b", "a", "1"]]


def test_publish_data_folder_joins_pairs_on_slug_and_reports_exclusions(
    spark, tmp_path
):
    scores = {
        ("a b", "x"): 9.0,
        ("a_b", "x"): 0.25,
        ("a_b", "y"): 1.0,
        ("c/d", "x"): 0.0,
    }
    rows = [(*key, *[None] * 4, *[0, 0.0] * 4, score) for key, score in scores.items()]
    features_path = write_table(tmp_path / "features.parquet", rows, FEATURE_ROWS)
    pairs = [(1, "A b", "x", "y"), (2, "a_b", "x", None), (3, "unseen", "x", "y")]
    pairs = write_table(tmp_path / "pairs.parquet", pairs, PAIRS)
    output_dir = tmp_path / "out"
    assert collect_sorted_tuples(
        publish_data_folder(spark, features_path, str(output_dir), pairs)
    ) == [
        ("a_b", "a_b.csv", "y", 2, 2, 2, 1.5),
        ("c/d", None, "x", 1, 0, 0, 0.0),
        ("unseen", None, None, 0, 1, 0, 0.0),
    ]
    with open(output_dir / "feature_rankings/a_b.csv") as file:
        assert [row["loinc_num"] for row in csv.DictReader(file)] == ["y", "x"]
    assert [
        (row[0], *row[-2:]) for row in read_all_csv_records(output_dir / "differences")
    ] == [
        ("A b", "-0.75", "1"),
        ("A b", "0.75", "-1"),
    ]
    displaced_df = published(spark, output_dir / "_reports/displaced_queries")
    assert collect_sorted_tuples(displaced_df, "query", "displaced_by") == [
        ("a b", "a_b")
    ]
    assert collect_sorted_tuples(
        published(spark, output_dir / "_reports/skipped_pairs"), "query", "reason"
    ) == [
        ("a_b", "not_preferred_unknown"),
        ("unseen", "unknown_query"),
    ]
    with pytest.raises(InputError, match="either stored pairs or a click log"):
        publish_data_folder(spark, features_path, str(output_dir))


def test_format_csv_line_quotes_fields_without_regex(spark):
    texts = ["plain é", "", None, 'a"b', "a,b", "a\rb", "a\n"]
    df = make_df(spark, list(enumerate(texts)), "n long, text string")
    line_expr = plain_files.format_csv_line(df.schema)
    csv_text = "".join(
        text for (text,) in collect_sorted_tuples(df.select(line_expr.alias("line")))
    )
    assert csv_text == '0,plain é\n1,""\n2,\n3,"a""b"\n4,"a,b"\n5,"a\rb"\n6,"a\n"\n'
    assert "rlike" not in str(line_expr).lower()
