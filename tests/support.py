"""Shared test helpers."""

import csv
import importlib
import importlib.util
import math
import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skiprank.plans import limits
from skiprank.plans.sizing import create_local_df
from skiprank.sources.snapshots import resolve_current_path

# Low thresholds force small tables to use the plans meant for hot keys and large join sides.
LARGE_DATA_SETTINGS = {
    limits.GROUP_ROWS.key: "30",
    limits.IN_MEMORY_ROWS.key: "25",
    limits.BROADCAST_BYTES.key: "800",
    limits.RANGE_BYTES.key: "700",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return create_local_df(spark, rows, schema)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_table(path: Path | str, rows: list, schema: StructType) -> str:
    """Write rows as one Parquet file, without Spark."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def read_all_csv_records(folder: Path) -> list[list[str]]:
    """Recursively read the records of all CSV files in a folder, as an external tool would."""
    records = []
    for path in folder.rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += list(csv.reader(file))[1:]
    return sorted(records)


def published(spark: SparkSession, folder: Path | str) -> DataFrame:
    return spark.read.parquet(resolve_current_path(spark, str(folder)))


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
        )
    return connection


def get_reference_sql(query: Callable) -> str | None:
    """Return a named query's reference SQL from its ``_sql`` module, or None if there is none."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared within a tolerance, but negative zero in ``actual`` is rejected.
    """
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        for row_idx, (value, expected_value) in enumerate(pairs):
            if name in exact_columns or value is None or expected_value is None:
                matches = value == expected_value
            else:
                matches = (
                    math.isclose(value, expected_value, rel_tol=1e-9, abs_tol=1e-11)
                    and str(value) != "-0.0"
                )
            assert (
                matches
            ), f"{name} should be {expected_value!r} in {actual.slice(row_idx, 1).to_pylist()}"
