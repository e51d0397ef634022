"""Tests for merging files with different headers into one table and reporting rejected values."""

import pytest
from pyspark.sql import DataFrameWriter

from skiprank.errors import InputError
from skiprank.jobs.preferences import build_difference_dataset
from skiprank.plans import sizing
from skiprank.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    PAIRS,
    PREFERENCE_COLUMNS,
    SHEET_ROWS,
    STRING,
    build_schema,
)
from skiprank.sources.csv_tables import CsvTable
from skiprank.sources.inputs import read_features, read_pairs
from skiprank.sources.tables import read_table
from tests.support import published, collect_sorted_tuples, write_files, write_table

PAIR_HEADER = ",".join(PREFERENCE_COLUMNS)


def test_records_are_parsed_once_without_per_row_header_lookup(
    spark, tmp_path, monkeypatch
):
    def capture_write_plan(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return DataFrameWriter(df)

    plans = []
    folder = write_files(tmp_path, {"a.csv": "x,n\n0.5,1\n", "b.csv": "N,X\n2,1.5\n"})
    monkeypatch.setattr(type(spark.range(0)), "write", property(capture_write_plan))
    table = CsvTable.read(spark, folder, build_schema(n=LONG, x=DOUBLE))
    assert collect_sorted_tuples(table.rows, "n", "x") == [(1, 0.5), (2, 1.5)]
    per_record_plan, _ = plans[-1].split("Generate posexplode")
    assert (
        per_record_plan.count("try_cast") == 2
        and "array_position" not in per_record_plan
    )


def test_existing_pair_ids_are_preserved_when_csv_file_lacks_id_column(spark, tmp_path):
    files = {
        "numbered.csv": f"pair_id,{PAIR_HEADER}\n70,q,a,b\n,q,c,d\n3,q,b,a\n",
        "plain.csv": f"{PAIR_HEADER}\nq,a,c\n",
    }
    assert collect_sorted_tuples(read_pairs(spark, write_files(tmp_path, files))) == [
        (3, "q", "b", "a"),
        (70, "q", "a", "b"),
        (71, "q", "a", "c"),
        (72, "q", "c", "d"),
    ]


@pytest.mark.parametrize("plain, numbered", ["ab", "ba"])
def test_existing_pair_ids_are_preserved_when_parquet_file_lacks_id_column(
    spark, tmp_path, plain, numbered
):
    write_table(tmp_path / f"{plain}.parquet", [("q", "a", "c")], PAIRS[1:])
    write_table(tmp_path / f"{numbered}.parquet", [(70, "q", "a", "b")], PAIRS)
    assert collect_sorted_tuples(read_pairs(spark, str(tmp_path))) == [
        (70, "q", "a", "b"),
        (71, "q", "a", "c"),
    ]


def test_failed_casts_and_surplus_fields_are_reported(spark, tmp_path):
    files = {
        "a.csv": "n,x,flag\n1,0.5,TRUE\nx9,much,true\n3,,\n4,1,false,,\n5,1,false,,more\n",
        "b.csv": "FLAG,note,N\nperhaps,text,6\nfalse,text,99999999999999999999\ntrue\n",
    }
    schema = build_schema(n=LONG, x=DOUBLE, flag=BOOLEAN, nowhere=STRING)
    table = CsvTable.read(spark, write_files(tmp_path, files), schema, ["x", "nowhere"])
    assert collect_sorted_tuples(table.rows.drop("_origin")) == [
        (None, None, True),
        (1, 0.5, True),
        (3, None, None),
        (4, 1.0, False),
        (5, 1.0, False),
    ]
    assert table.faulty_records == 4
    assert collect_sorted_tuples(table.rejects) == [
        ("a.csv", 2, "n", "x9", "not_bigint", False),
        ("a.csv", 2, "x", "much", "not_double", False),
        ("a.csv", 5, None, ",more", "surplus_fields", True),
        ("b.csv", 1, "flag", "perhaps", "not_boolean", False),
        ("b.csv", 2, "n", "99999999999999999999", "not_bigint", False),
    ]


def test_invalid_value_raises_unless_job_reports_rejects(spark, tmp_path):
    pairs_dir = write_files(
        tmp_path / "p", {"p.csv": f"pair_id,{PAIR_HEADER}\n70,q,a,b\nx9,q,b,a\n"}
    )
    features_dir = write_files(tmp_path / "f", {"q.csv": "loinc_num,x\na,3\nb,1\n"})
    with pytest.raises(
        InputError, match="1 faulty record.* number 2 of p.csv: 'x9' is not_bigint"
    ):
        read_pairs(spark, pairs_dir)
    differences_df = build_difference_dataset(
        spark, pairs_dir, features_dir, f"{tmp_path}/out"
    )
    assert collect_sorted_tuples(differences_df) == [
        (70, -1, "q", -2.0),
        (70, 1, "q", 2.0),
    ]
    rejected_df = published(spark, tmp_path / "out/rejected_values")
    assert collect_sorted_tuples(rejected_df) == [
        ("p.csv", 2, "pair_id", "x9", "not_bigint", False)
    ]


def test_distinct_header_and_column_counts_are_not_limited(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_SETTING_ROWS", 5)
    files = {f"q{n}.csv": f"loinc_num,note{n},x\n1-1,text,{n}\n" for n in range(30)}
    folder = write_files(tmp_path, files)
    expected = [(n,) for n in range(30)]
    assert (
        collect_sorted_tuples(read_table(spark, folder, build_schema(x=LONG)))
        == expected
    )
    assert collect_sorted_tuples(read_features(spark, folder), "x") == expected


def test_csv_files_are_read_when_folder_also_contains_parquet(spark, tmp_path):
    files = {f"{n}.parquet": "not Parquet" for n in range(9)} | {
        "deeper/a.csv": "x\n1\n"
    }
    assert collect_sorted_tuples(
        read_table(spark, write_files(tmp_path, files), build_schema(x=LONG))
    ) == [(1,)]


def test_reading_nested_column_from_csv_raises(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": ",".join(SHEET_ROWS.names)})
    with pytest.raises(InputError, match="cannot hold the column.* cells"):
        read_table(spark, folder, SHEET_ROWS)
