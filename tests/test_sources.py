"""Tests for file I/O: lossless round trips, input validation and atomic writes."""

import csv
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from skiprank.errors import InputError
from skiprank.jobs import ingest
from skiprank.jobs.featurize import export_ranked_files
from skiprank.model import RankModel, Scaler
from skiprank.plans.limits import RANGE_BYTES
from skiprank.queries.tables import get_table_path
from skiprank.schemas import (
    CATALOG,
    MODEL,
    PREFERENCE_COLUMNS,
    UTC_TIME,
    conform_to_schema,
    build_schema,
)
from skiprank.sources.csv_files import CsvFiles
from skiprank.sources.inputs import read_features, read_pairs
from skiprank.sources.models import load_model, save_model
from skiprank.sources.ranked_files import publish_rankings, read_rankings
from skiprank.sources.snapshots import resolve_current_path, publish_snapshot
from skiprank.sources.tables import publish_table, read_table
from tests.odd_tables import format_csv
from tests.support import (
    make_df,
    published,
    settings,
    collect_sorted_tuples,
    write_table,
)

# Synthetic text fragments that a CSV reader or writer might mishandle.
TEXT_FRAGMENTS = [*'aé😀 ,"\n\r\t\\#\u00a0\ufeff', '""', "\r\n"]


def make_edge_case_text(rng):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6)))


def read_csv(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


@pytest.fixture(scope="module")
def awkward_files():
    """Map each edge-case file name to its CSV text and expected records."""
    rng, files = random.Random(4), {}
    for name, num_records in {
        "a b.csv": 300,
        "é+%41.csv": 20,
        "c=d.csv": 20,
        "head.csv": 0,
    }.items():
        records = [
            [make_edge_case_text(rng) for _ in range(rng.randrange(5))]
            for _ in range(num_records)
        ]
        text = format_csv([["x", "y,\nz"], *records], rng.choice(["\n", "\r\n"]))
        files[name] = text, [record for record in records if record]
    files["long.csv"] = format_csv([["x", "y,\nz"], ['",' * 50_000]]), [['",' * 50_000]]
    return files


def assert_records_match(parsed, files):
    assert collect_sorted_tuples(parsed.headers, "file_name", "header") == [
        (name, ["x", "y,\nz"]) for name in sorted(files)
    ]
    assert collect_sorted_tuples(
        parsed.records, "file_name", "record_no", "fields"
    ) == [
        (name, *numbered_record)
        for name in sorted(files)
        for numbered_record in enumerate(files[name][1], 1)
    ]


def test_csv_content_column_parses_into_original_records(spark, awkward_files):
    rows = [
        (n, name, text) for n, (name, (text, _)) in enumerate(awkward_files.items())
    ]
    contents_df = make_df(spark, rows, "file_id long, file_name string, content string")
    assert_records_match(CsvFiles.from_contents(contents_df), awkward_files)


def test_csv_files_read_in_splits_parse_into_original_records(
    spark, any_plan, awkward_files, tmp_path
):
    for name, (text, _) in awkward_files.items():
        (tmp_path / name).write_bytes(text.encode("utf-8-sig"))
    (tmp_path / "other.csv.bak").write_text("x\n1\n")
    with settings(spark, {RANGE_BYTES.key: "1500"}):
        assert_records_match(CsvFiles.open(spark, str(tmp_path), "any"), awkward_files)


def test_rankings_round_trip_through_csv(spark, tmp_path):
    rng = random.Random(5)
    rows = [
        (f"q{n % 3}", n // 3 + 1, make_edge_case_text(rng), rng.random())
        for n in range(900)
    ]
    ranked_df = make_df(
        spark, rows, "query string, position long, text string, score double"
    )
    publish_rankings(ranked_df.orderBy("score"), str(tmp_path))
    expected = sorted(
        (query, position, text or None, score) for query, position, text, score in rows
    )
    assert (
        collect_sorted_tuples(
            read_rankings(spark, str(tmp_path), ranked_df.schema), *ranked_df.columns
        )
        == expected
    )
    csv_rows = [
        row for file in sorted(tmp_path.glob("*.csv")) for row in read_csv(file)
    ]
    assert [
        (row["query"], int(row["position"]), row["text"] or None) for row in csv_rows
    ] == [row[:3] for row in expected]


def test_export_writes_one_sorted_file_per_query(spark, any_plan, odd, tmp_path):
    export_ranked_files(spark, get_table_path(odd, "feature_rows"), str(tmp_path))
    files = tmp_path.glob("rankings/*.csv")
    positions = sorted(
        [int(row["position"]) for row in read_csv(file)] for file in files
    )
    assert positions == [
        list(range(1, size + 1)) for size in (1, 2, 2, 3, 4, 5, 6, 12, 14, 26)
    ]


def test_csv_catalog_reads_ids_as_strings_and_matches_columns_case_insensitively(
    spark, tmp_path
):
    header = [
        "SYSTEM",
        "LOINC_NUM",
        "STATE",
        "Component",
        "PROPERTY",
        "LONG_COMMON_NAME",
    ]
    record = ["Bld", "1975-2", "x", " Urea ", "", 'a "b",\nc']
    (tmp_path / "export.csv").write_text(format_csv([header, record]))
    catalog_df = read_table(spark, str(tmp_path / "export.csv"), CATALOG)
    assert collect_sorted_tuples(catalog_df) == [
        ("1975-2", 'a "b",\nc', " Urea ", "Bld", None)
    ]


def test_read_features_keeps_first_row_per_document_and_numeric_columns(
    spark, tmp_path
):
    (tmp_path / "a_b.csv").write_text("loinc_num,z,note,a,clicked\n1-1,1,x,2.5,1\n")
    (tmp_path / "c.csv").write_text("loinc_num,z,note,a\n2-2,3,7,\n2-2,0,0,0\n,4,4,4\n")
    features_df = read_features(spark, str(tmp_path))
    assert features_df.columns[-3:] == ["property", "z", "a"]
    assert collect_sorted_tuples(features_df, "query", "z", "a") == [
        ("a b", 1.0, 2.5),
        ("c", 3.0, None),
    ]


def test_pairs_without_ids_are_numbered_in_sorted_order(spark, tmp_path):
    (tmp_path / "p.csv").write_text(
        ",".join(PREFERENCE_COLUMNS) + "\nq,b,a\nq,a,\nq,b,a"
    )
    expected = [(1, "q", "a", None), (2, "q", "b", "a"), (3, "q", "b", "a")]
    assert collect_sorted_tuples(read_pairs(spark, str(tmp_path))) == expected


def test_invalid_records_are_quarantined(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/p.csv").write_text(
        "LOINC_NUM,b,c,d\nq,1-1,2-2,1\n,1-1,2-2,1\nq,1-1,2-2,0\n"
    )
    ingest.ingest_pair_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    ingest.ingest_catalog_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert collect_sorted_tuples(read_pairs(spark, f"{tmp_path}/out/pairs")) == [
        (1, "q", "1-1", "2-2")
    ]
    quarantine_df = published(spark, tmp_path / "out/quarantine")
    assert collect_sorted_tuples(quarantine_df, "record_no", "status") == [
        (2, "missing_value"),
        (3, "bad_label"),
    ]
    assert collect_sorted_tuples(
        published(spark, tmp_path / "out/rejected"), "record_no"
    ) == [(2,)]


def test_invalid_inputs_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(InputError, match="does not exist"):
        read_table(spark, str(tmp_path / "missing"), CATALOG)
    with pytest.raises(InputError, match="holds no CSV file"):
        CsvFiles.open(spark, str(tmp_path), "click_logs")
    with pytest.raises(InputError, match="lacks the column.* system, property"):
        conform_to_schema(
            make_df(spark, [], CATALOG).drop("system", "property"),
            CATALOG,
            "the catalog",
        )
    with pytest.raises(InputError, match="loinc_num as int, but it must be string"):
        conform_to_schema(
            make_df(spark, [], CATALOG).withColumn("loinc_num", F.lit(1)), CATALOG, "it"
        )


def test_timezone_aware_timestamps_are_read_as_utc(spark):
    timestamp_df = spark.range(1).select(F.timestamp_seconds(F.lit(86_400)).alias("at"))
    assert collect_sorted_tuples(
        conform_to_schema(timestamp_df, build_schema(at=UTC_TIME), "it")
    ) == [(datetime(1970, 1, 2),)]


def test_snapshot_is_replaced_only_by_a_completed_write(spark, tmp_path):
    def write_then_interrupt(path):
        spark.range(99).write.parquet(path)
        raise KeyboardInterrupt

    folder = str(tmp_path)
    with pytest.raises(KeyboardInterrupt):
        publish_snapshot(spark, folder, write_then_interrupt)
    assert resolve_current_path(spark, folder) is None
    publish_table(spark.range(2), folder)
    with pytest.raises(KeyboardInterrupt):
        publish_snapshot(spark, folder, write_then_interrupt)
    assert published(spark, folder).count() == 2
    publish_table(spark.range(3), folder)
    assert published(spark, folder).count() == 3


def test_saved_model_round_trips_and_invalid_models_are_rejected(spark, odd, tmp_path):
    model = RankModel(Scaler(("b", "a"), (0.1, -2.0), (1 / 3, 5.0)), (1e-300, -0.7))
    save_model(spark, model, str(tmp_path / "model"))
    assert load_model(spark, str(tmp_path / "model")) == model
    with pytest.raises(InputError, match="'unheard of' .* has no features"):
        load_model(spark, get_table_path(odd, "rank_models"), "unheard of")
    with pytest.raises(InputError, match="lacks a feature's weight"):
        load_model(
            spark,
            write_table(tmp_path / "w.parquet", [("a", 1, 0.0, 1.0, None)], MODEL),
        )
    with pytest.raises(
        InputError, match="lacks a feature's name, ordinal, mean or scale"
    ):
        load_model(
            spark,
            write_table(tmp_path / "m.parquet", [("a", 1, 0.0, None, 1.0)], MODEL),
        )
