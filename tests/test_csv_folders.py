"""Tests that CSV folder reads never silently drop data, regardless of file names or contents."""

import os

import pytest
from pyspark.sql import functions as F

from skiprank.errors import InputError
from skiprank.jobs.ingest import audit_files
from skiprank.jobs.preferences import build_preference_pairs, publish_training_set
from skiprank.jobs.ranking import rank_feature_files
from skiprank.plans.limits import RANGE_BYTES
from skiprank.schemas import FEATURES, LONG, MODEL, STRING, build_schema
from skiprank.sources.csv_files import CsvFiles
from skiprank.sources.listing import list_files
from skiprank.sources.tables import read_table
from tests.support import (
    make_df,
    published,
    read_all_csv_records,
    settings,
    collect_sorted_tuples,
    write_files,
    write_table,
)

CLICK_LOG_CSV = "loinc_num,clicked,query\n1-1,False,other\n2-2,True,other\n"
# Synthetic test data: intentionally malformed files.
MALFORMED_FILES = {
    "stray.csv": 'loinc_num,clicked\n5" tube,False\n2-2,True\n',
    "two_stray.csv": 'loinc_num,clicked\n5" tube,False\n6" tube,True\n',
    "unclosed.csv": 'loinc_num,clicked\n1-1,False\n2-2,"True\n',
}


def test_every_file_yields_pairs_or_is_reported(spark, tmp_path):
    logs = dict.fromkeys(
        ["_a.csv", "deeper/.b %.csv", "part-00001-a.csv"], CLICK_LOG_CSV
    )
    folder = write_files(
        tmp_path / "in", {**logs, **MALFORMED_FILES, "empty.csv": "", "_empty.csv": ""}
    )
    pairs_df = build_preference_pairs(spark, folder, str(tmp_path))
    assert collect_sorted_tuples(pairs_df, "query", "preferred_doc_id") == [
        (query, "2-2") for query in (" a", ".b %", "part-00001-a")
    ]
    no_clicks_df = published(spark, tmp_path / "files_without_clicks")
    assert collect_sorted_tuples(no_clicks_df, "file_name") == [
        ("_empty.csv",),
        ("empty.csv",),
    ]
    malformed_df = published(spark, tmp_path / "broken_files")
    assert collect_sorted_tuples(malformed_df, "file_name", "reason") == [
        (name, "broken_quoting") for name in MALFORMED_FILES
    ]


def test_from_contents_quarantines_files_with_broken_quoting(spark):
    rows = [
        (n, *file)
        for n, file in enumerate(
            {**MALFORMED_FILES, "fine.csv": 'a\r\n"b""\n"\r\n'}.items()
        )
    ]
    contents_df = make_df(spark, rows, "file_id long, file_name string, content string")
    files = CsvFiles.from_contents(contents_df)
    assert collect_sorted_tuples(files.broken, "file_name") == [
        (name,) for name in MALFORMED_FILES
    ]
    assert collect_sorted_tuples(files.records, "fields") == [(['b"\n'],)]


def test_audit_reports_status_of_every_file(spark, tmp_path):
    files = {
        "click_logs/.notes": ("x", "other_ending", None),
        "click_logs/_ok.csv": (CLICK_LOG_CSV, "ok", 2),
        "click_logs/none.csv": ("", "empty", 0),
        "click_logs/stray.csv": (MALFORMED_FILES["stray.csv"], "broken_quoting", None),
        "elsewhere/head.csv": ("a,b\n\n", "no_records", 0),
        "elsewhere/old.csv.bak": ("", "other_ending", None),
        "elsewhere/short.csv": ("a,b\n1\n", "ragged", 1),
        "pairs/part-1.csv": (CLICK_LOG_CSV, "missing_column", 2),
        "pairs/part-2.parquet": ("not Parquet", "other_ending", None),
    }
    folder = write_files(
        tmp_path / "in", {name: content for name, (content, *_) in files.items()}
    )
    audit_df = audit_files(spark, folder, str(tmp_path))
    actual_df = audit_df.select(
        F.concat_ws("/", "folder", "file_name"), "status", "records", "superseded"
    )
    assert collect_sorted_tuples(actual_df) == [
        (name, *expected, False) for name, (_, *expected) in files.items()
    ]


def test_audit_without_csv_files_marks_superseded_by_mtime(spark, tmp_path):
    mtimes = {"monday": 3, "sunday": 9, "tuesday": 5}
    folder = write_files(
        tmp_path / "in", {f"{day}/pairs/x.parquet": day for day in mtimes}
    )
    for day, mtime in mtimes.items():
        os.utime(f"{folder}/{day}/pairs/x.parquet", (mtime, mtime))
    audit_df = audit_files(spark, folder, str(tmp_path))
    audit_df = audit_df.join(list_files(spark, folder).files, "file_id")
    assert collect_sorted_tuples(audit_df, "path", "status", "superseded") == [
        (f"{folder}/{day}/pairs/x.parquet", "other_ending", day != "sunday")
        for day in mtimes
    ]
    with pytest.raises(InputError, match="does not exist"):
        audit_files(spark, f"{tmp_path}/none", str(tmp_path))


def test_read_table_uses_per_file_headers_and_multiple_partitions(spark, tmp_path):
    large_csv = "id,n\n" + "".join(f'"a\n{n}",{n}\n' for n in range(1, 3000))
    folder = write_files(
        tmp_path, {"large.csv": large_csv, "_turned.csv": "N,extra,ID\n0,x,b\n"}
    )
    schema = build_schema(n=LONG, id=STRING)
    with settings(spark, {RANGE_BYTES.key: "500"}):
        rows = collect_sorted_tuples(read_table(spark, folder, schema))
        records_df = CsvFiles.from_folder(spark, f"{folder}/large.csv").records
        assert records_df.select(F.spark_partition_id()).distinct().count() > 5
    assert rows == [(0, "b"), *((n, f"a\n{n}") for n in range(1, 3000))]
    assert collect_sorted_tuples(
        read_table(spark, f"{folder}/_turned.csv", schema)
    ) == [(0, "b")]
    with pytest.raises(InputError, match="lacks the column.* extra"):
        read_table(spark, folder, build_schema(extra=STRING))
    with pytest.raises(InputError, match="broken quoting in .*csv"):
        read_table(spark, write_files(tmp_path, MALFORMED_FILES), schema)


def test_unscorable_records_and_files_are_reported(spark, tmp_path):
    model_path = write_table(
        tmp_path / "model.parquet", [("x", 1, 0.0, 1.0, 1.0)], MODEL
    )
    files = {
        "a.csv": "loinc_num,x\n1-1,1\n,2\n3-3,n/a\n",
        "b.csv": "loinc_num,y\n1-1,1\n",
    }
    ranked_df = rank_feature_files(
        spark, model_path, write_files(tmp_path / "in", files), str(tmp_path)
    )
    assert collect_sorted_tuples(ranked_df, "query", "record_no") == [("a", 1)]
    rejected_df = published(spark, tmp_path / "refused_records")
    assert collect_sorted_tuples(rejected_df, "record_no", "reason") == [
        (2, "no_id"),
        (3, "not_a_number: x"),
    ]
    rejected_df = published(spark, tmp_path / "refused_files")
    assert collect_sorted_tuples(rejected_df, "file_name", "reason") == [
        ("b.csv", "missing_column: x")
    ]


def test_publish_training_set_writes_plain_csv_and_reports_skipped_pairs(
    spark, tmp_path
):
    rows = [
        ("loinc_num", "clicked", *FEATURES),
        ("a", "false", *"1" * 9),
        ("b", "false", "7"),
    ]
    log_csv = "\n".join(map(",".join, [*rows, ("c", "true", *"3" * 9)]))
    input_dir = write_files(tmp_path / "in", {"_q.csv": log_csv})
    output_dir = tmp_path / "out"
    assert publish_training_set(spark, input_dir, str(output_dir)).count() == 2
    assert read_all_csv_records(output_dir) == [
        ["_q.csv", "3", "1", f"{sign}1", " q", *[f"{sign}2.0"] * 9]
        for sign in ("-", "")
    ]
    assert collect_sorted_tuples(
        published(spark, output_dir / "_reports/skipped_pairs")
    ) == [("_q.csv", 3, 2, " q")]
