"""Read CSV files with differing headers, preserving file names and record order.

Spark's CSV source applies one header to a whole folder and does not expose record numbers, which
click logs use as the rank. Files are therefore read as text and parsed with column expressions.
All values remain strings until the caller casts them. Empty lines are skipped.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skiprank.errors import InputError
from skiprank.functions.labels import CSV_EXTENSION
from skiprank.plans.limits import GROUP_ROWS, task_count
from skiprank.plans.sizing import repartition_across_cores
from skiprank.schemas import DELIVERED_FILES, conform_to_schema
from skiprank.sources.csv_ranges import RecordRanges
from skiprank.sources.listing import list_files
from skiprank.sources.snapshots import resolve_input

BROKEN_QUOTING = "broken_quoting"

# Line breaks and commas are delimiters only outside quotes. An escaped (doubled) quote matches as
# two adjacent quoted segments. Possessive quantifiers keep matching linear in the input length.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?|\r(?!\n))++'
# A field is quoted only if its first character is a quote.
_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'
_QUOTED_FIELD_PATTERN = r'(?<![^,])(?:"[^"]*+")++'
# Quoting is valid if every field is either fully quoted or contains no quotes.
_VALID_QUOTING_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"\r?|[^",\n]*+)(?:[,\n]|\z))*+\z'
# Low estimate of record size, used to detect files that may have too many records for one task.
_RECORD_BYTES = 40


@dataclass(frozen=True)
class CsvFiles:
    """Parsed CSV files, split into headers, records and malformed files.

    ``headers`` has each file's ``file_id``, ``file_name`` and ``header`` array (empty for an empty
    file). ``records`` adds each record's 1-based ``record_no``, its ``fields``, and ``bare_quotes``,
    the number of quotes in unquoted fields. Files with a stray or unclosed quote cannot be parsed
    reliably, so they appear only in ``broken``, with a ``reason``.
    """

    headers: DataFrame
    records: DataFrame
    broken: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str, delivery_folder: str) -> Self:
        """Read a folder of CSV files, or the files under ``delivery_folder`` in a deliveries table."""
        resolved_path, file_format = resolve_input(spark, path)
        if file_format == "csv":
            return cls.from_folder(spark, resolved_path)
        deliveries = conform_to_schema(
            spark.read.parquet(resolved_path), DELIVERED_FILES, f"input {path}"
        )
        return cls.from_contents(filter_delivered_files(deliveries, delivery_folder))

    @classmethod
    def from_contents(cls, files: DataFrame) -> Self:
        """Parse a DataFrame with one row per file and the full text in ``content``.

        Large files are split into records and repartitioned so that field parsing runs in parallel.
        """
        spark = files.sparkSession
        is_malformed = _has_invalid_quoting(F.col("content"))
        files, malformed_files = files.filter(~is_malformed), _with_reject_reason(
            files.filter(is_malformed)
        )
        is_large = F.octet_length("content") > _RECORD_BYTES * GROUP_ROWS.get(spark)
        small_df = _split_records(
            repartition_across_cores(files.filter(~is_large), "file_id")
        )
        large_df = _split_records(files.filter(is_large)).repartition(
            task_count(spark), "file_id", "record_no"
        )
        headers = files.select("file_id", "file_name", _parse_header())
        return cls(
            headers, _parse_data_records(small_df.union(large_df)), malformed_files
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        bare_quotes: bool = False,
        lower_names: bool = False,
        from_header: Mapping[str, Column] | None = None,
    ) -> Self:
        """Parse CSV files of any name and size, listing and reading them directly on executors.

        ``bare_quotes`` treats quotes in unquoted fields as literal text rather than errors.
        ``lower_names`` lowercases the headers. ``from_header`` adds columns that depend only on the
        header to the records, without recomputing them for each record.
        """
        from_header = dict(from_header or {})
        ranges = RecordRanges.of(list_files(spark, folder, CSV_EXTENSION), bare_quotes)
        header_names = _parse_fields(
            F.lower("header") if lower_names else F.col("header")
        )
        file_cols = (
            "file_id",
            "file_name",
            F.coalesce(header_names, F.array()).alias("header"),
        )
        records = (
            ranges.record_runs()
            .select(*file_cols, "first_no", "lines")
            .withColumns(from_header)
            .select("*", F.posexplode("lines").alias("place", "line"))
            .withColumn("record_no", F.col("first_no") + F.col("place"))
        )
        files = ranges.files()
        headers = files.filter(~F.col("broken")).select(*file_cols)
        return cls(
            headers,
            _parse_data_records(records, *from_header),
            _with_reject_reason(files.filter("broken")),
        )

    def intact(self, source_label: str) -> Self:
        """Return ``self``, or raise ``InputError`` if any file has invalid quoting."""
        if malformed_file := self.broken.first():
            raise InputError(
                f"{source_label} has broken quoting in {malformed_file.file_name}"
            )
        return self


def filter_delivered_files(files: DataFrame, folder: str) -> DataFrame:
    """Filter a deliveries table to the CSV files in ``folder``."""
    return files.filter(
        (F.col("folder") == folder) & F.col("file_name").endswith(CSV_EXTENSION)
    )


def get_field_by_index(index: Column | int) -> Column:
    """Return the field at a 0-based index, or null if it is empty or missing."""
    return F.nullif(F.get("fields", index), F.lit(""))


def get_field_by_name(name: str) -> Column:
    """Return the field whose name in the file's header exactly matches ``name``."""
    return get_field_by_index((F.array_position("header", name) - 1).cast("int"))


def _parse_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def _parse_header() -> Column:
    first_record = F.regexp_extract("content", _RECORD_PATTERN, 0)
    return (
        F.when(first_record != "", _parse_fields(first_record))
        .otherwise(F.array())
        .alias("header")
    )


def _split_records(files: DataFrame) -> DataFrame:
    lines = F.posexplode(F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 0))
    files_with_header = files.select("file_id", "file_name", _parse_header(), "content")
    return files_with_header.select(
        "file_id", "file_name", "header", lines.alias("record_no", "line")
    )


def _parse_data_records(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    data_records = records.filter(F.col("record_no") > 0)
    record_no = F.col("record_no").cast("long")
    fields = _parse_fields(F.col("line")).alias("fields")
    quote_count = F.regexp_count(
        F.regexp_replace("line", _QUOTED_FIELD_PATTERN, ""), F.lit('"')
    )
    bare_quote_count = (
        F.when(F.col("line").contains('"'), quote_count).otherwise(0).cast("long")
    )
    return data_records.select(
        "file_id",
        "file_name",
        "header",
        record_no,
        fields,
        bare_quote_count.alias("bare_quotes"),
        *passthrough_cols,
    )


def _has_invalid_quoting(text: Column) -> Column:
    return F.isnotnull(text) & text.contains('"') & ~text.rlike(_VALID_QUOTING_PATTERN)


def _with_reject_reason(files: DataFrame) -> DataFrame:
    return files.select("file_id", "file_name", F.lit(BROKEN_QUOTING).alias("reason"))
