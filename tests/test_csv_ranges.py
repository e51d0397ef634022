"""Tests for listing and parsing CSV files on executors with arbitrary byte-range splits."""

import csv
import io
import os
import random
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from skiprank.errors import InputError
from skiprank.jobs.ingest import load_catalog_export
from skiprank.plans.limits import RANGE_BYTES
from skiprank.sources import csv_ranges, listing
from skiprank.sources.csv_files import CsvFiles
from skiprank.sources.quoting import ParsedChunk
from tests.support import published, settings, collect_sorted_tuples, write_files

EXPORT_HEADER = "LOINC_NUM,COMPONENT,LONG_COMMON_NAME,PROPERTY,SYSTEM\n"


def exported(field):
    """Quote a field only when unavoidable, mimicking an exporter that leaves bare quotes."""
    needs_quotes = field.startswith('"') or set(field) & set(",\r\n")
    return '"' + field.replace('"', '""') + '"' if needs_quotes else field


def reference_quote_scan(text, starts_in_quotes):
    """Return the offsets of unquoted line feeds and whether the text ends inside quotes."""
    state = "quoted" if starts_in_quotes else "start"
    line_breaks = []
    for offset, character in enumerate(text):
        if state == "quoted":
            state = "closed" if character == '"' else state
        elif character == '"' and state in ("start", "closed"):
            state = "quoted"
        else:
            state = "start" if character in ",\n" else "bare"
            line_breaks += [offset] * (character == "\n")
    return line_breaks, state == "quoted"


@given(st.text('a"",\n', max_size=30), st.booleans())
def test_quote_parity_matches_reference_scan(text, starts_in_quotes):
    line_breaks, ends_in_quotes = reference_quote_scan(text + "\n", starts_in_quotes)
    starts = [0] * (not starts_in_quotes) + [
        offset + 1 for offset in line_breaks if offset < len(text)
    ]
    chunk = ParsedChunk(text.encode() + b"\n", starts_in_quotes)
    assert chunk.ends_inside == ends_in_quotes
    assert list(chunk.starts) == [start for start in starts if start not in line_breaks]


@pytest.mark.parametrize("range_bytes", [1, 37, 10**6])
def test_records_are_independent_of_range_boundaries(
    spark, tmp_path, monkeypatch, range_bytes
):
    monkeypatch.setattr(csv_ranges, "RANGES_PER_TASK", 1000)
    rng, files = random.Random(range_bytes), {}
    for file_idx in range(12):
        # Synthetic test data: bare, doubled and leading quotes mixed with line breaks and commas.
        fields = (
            "".join(rng.choices('é"""",\n\r ', k=rng.randrange(5))) for _ in range(90)
        )
        lines = [
            ",".join(map(exported, record)) for record in zip(fields, fields, fields)
        ]
        line_sep = rng.choice(["\n", "\r\n", "\n\n"])
        files[f"{file_idx}.csv"] = (
            "\n" * (file_idx % 3) + line_sep.join(lines) + line_sep * (file_idx % 2)
        )
    files["long.csv"] = f'"{"h\n" * 3000}",b\n"{"x,\n" * 200}",1\n'
    with settings(spark, {RANGE_BYTES.key: str(range_bytes)}):
        parsed = CsvFiles.from_folder(
            spark, write_files(tmp_path, files), bare_quotes=True
        )
    expected = [
        (name, *indexed_record)
        for name, text in sorted(files.items())
        for indexed_record in enumerate(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        )
    ]
    headers = [(name, fields) for name, record_no, fields in expected if not record_no]
    assert collect_sorted_tuples(parsed.headers, "file_name", "header") == headers
    records = collect_sorted_tuples(parsed.records, "file_name", "record_no", "fields")
    assert records == [record for record in expected if record[1]]


def test_large_file_is_read_in_parallel_without_shuffling_records(spark, tmp_path):
    large_csv = "id,n\n" + "".join(f'"a\n{n}",{n}\n' for n in range(1, 3000))
    with settings(spark, {RANGE_BYTES.key: "500"}):
        records_df = CsvFiles.from_folder(
            spark, write_files(tmp_path, {"large.csv": large_csv})
        ).records
    with_partition_df = records_df.select(
        "record_no", F.get("fields", 1).cast("long"), F.spark_partition_id()
    )
    rows = with_partition_df.collect()
    assert sorted(row[:2] for row in rows) == [(n, n) for n in range(1, 3000)]
    assert len({row[2] for row in rows}) > 5
    plan = with_partition_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("MapInArrow")]


def test_file_modified_after_listing_raises(spark, tmp_path):
    parsed = CsvFiles.from_folder(spark, write_files(tmp_path, {"a.csv": "n\n1\n2\n"}))
    write_files(tmp_path, {"a.csv": "n\n10\n20\n"})
    with pytest.raises(PythonException, match="has changed since it was listed"):
        parsed.records.collect()


def test_list_files_traverses_nested_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "FOLDERS_PER_TASK", 1)
    names = [
        f"{a}/{b}/{name}"
        for a in "abc"
        for b in "xyz"
        for name in ("_é.csv", "[1]*.csv")
    ]
    ignored_files = dict.fromkeys(["_hidden/a.csv", "a/other.txt", "a/.b.csv.crc"], "")
    folder = write_files(tmp_path, dict.fromkeys(names, "12345") | ignored_files)
    for name in names:
        os.utime(tmp_path / name, (0, 86_400))
    file_listing = listing.list_files(spark, folder, ".csv")
    assert (file_listing.count, file_listing.size) == (18, 90)
    assert collect_sorted_tuples(
        file_listing.files, "path", "folder", "file_name", "modified_at"
    ) == [
        (f"{folder}/{name}", *name.split("/")[1:], datetime(1970, 1, 2))
        for name in sorted(names)
    ]


def test_load_catalog_export_preserves_bare_quotes(spark, tmp_path):
    records = (
        '1-1,5" tube,"a, ""b""\r\nc",,Bld\\\n,no id,,,\n2-2,2"x3", a"",x,y,surplus\n'
    )
    export_dir = write_files(tmp_path / "in", {"export.csv": EXPORT_HEADER + records})
    assert collect_sorted_tuples(
        load_catalog_export(spark, f"{export_dir}/export.csv", str(tmp_path))
    ) == [
        ("1-1", 'a, "b"\r\nc', '5" tube', "Bld\\", None, 1),
        ("2-2", ' a""', '2"x3"', "y", "x", 4),
    ]
    assert collect_sorted_tuples(
        published(spark, tmp_path / "rejected"), "record_no"
    ) == [(2,)]
    assert collect_sorted_tuples(
        published(spark, tmp_path / "rejected_values"), "value"
    ) == [("surplus",)]


@pytest.mark.parametrize(
    "content, complaint",
    [
        (None, "does not exist"),
        ("\n", "lacks the column.* loinc_num"),
        (
            "LOINC_NUM,COMPONENT,SYSTEM,PROPERTY\n",
            "lacks the column.* long_common_name in export",
        ),
        # Synthetic test data: intentionally malformed exports.
        (EXPORT_HEADER + '1-1,"never closed,,,\n', "broken quoting in export"),
        (
            EXPORT_HEADER + '1-1,"5 tube,,,\n2-2,6" tube,,,\n',
            "broken quoting in export",
        ),
    ],
)
def test_missing_or_malformed_export_raises(spark, tmp_path, content, complaint):
    write_files(tmp_path, {"export.csv": content} if content else {})
    with pytest.raises(InputError, match=complaint):
        load_catalog_export(spark, f"{tmp_path}/export.csv", f"{tmp_path}/out")
