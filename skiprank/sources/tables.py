"""Tables stored as Parquet or as CSV with a header row."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skiprank.errors import InputError
from skiprank.schemas import conform_to_schema
from skiprank.sources.csv_tables import CsvTable
from skiprank.sources.plain_files import write_parquet_in_place
from skiprank.sources.snapshots import resolve_input, publish_snapshot

log = logging.getLogger(__name__)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional_columns: Collection[str] = (),
    rejects: str | None = None,
) -> DataFrame:
    """Read the schema's columns, failing on a type mismatch or a missing required column.

    A CSV value that cannot be parsed as its column's type fails the read, unless a ``rejects``
    folder is given. In that case all invalid values are written there and their records skipped.
    """
    data_path, file_format = resolve_input(spark, path)
    if file_format == "parquet":
        df = spark.read.parquet(data_path)
        if not set(optional_columns) <= set(df.columns):
            # The schema was inferred from one file; others may contain the missing column.
            df = spark.read.parquet(data_path, mergeSchema=True)
    else:
        df = _handle_rejects(
            CsvTable.read(spark, data_path, schema, optional_columns), path, rejects
        )
    missing_optional = set(optional_columns) - set(df.columns)
    expected_schema = StructType(
        [field for field in schema if field.name not in missing_optional]
    )
    return conform_to_schema(df, expected_schema, f"input {path}")


def publish_table(df: DataFrame, folder: str) -> DataFrame:
    """Publish ``df`` as a Parquet snapshot and return a DataFrame that reads from it."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        publish_snapshot(spark, folder, df.write.parquet)
    )


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the plain Parquet table in ``folder`` and return a DataFrame that reads from it.

    The result is valid until the next overwrite. If a job reads its own previous output, use
    ``publish_table``, which keeps the previous version readable after a failure.
    """
    write_parquet_in_place(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _handle_rejects(table: CsvTable, path: str, rejects: str | None) -> DataFrame:
    if rejects:
        publish_table(table.rejects, rejects)
    if table.faulty_records:
        example = table.rejects.orderBy("kept", "file_name", "record_no").first()
        message = (
            f"input {path} has {table.faulty_records} faulty record(s), such as number"
            f" {example.record_no} of {example.file_name}: {example.value!r} is {example.reason}"
        )
        if not rejects and not example.kept:
            raise InputError(message)
        log.warning(
            "%s", f"{message}; all are listed in {rejects}" if rejects else message
        )
    return table.rows
