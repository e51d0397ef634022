"""Read CSV files with differing headers into one typed table and report rejected values.

Types are never inferred, since IDs such as ``1975-2`` would be mistaken for dates. Schema columns
are matched against each file's own header, ignoring order and case. Headers are validated in Spark,
so there is no limit on the number of distinct headers.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField, StructType

from skiprank.errors import InputError
from skiprank.functions.text import text_array
from skiprank.plans.scratch import materialize_with_aggregates
from skiprank.schemas import STRING
from skiprank.sources.csv_files import CsvFiles, get_field_by_index

ORIGIN_COLUMN = "_origin"
_ERRORS_COLUMN = "_faults"


@dataclass(frozen=True)
class CsvTable:
    """Successfully cast ``rows``, plus ``rejects`` and a count of ``faulty_records``.

    Each row's ``_origin`` holds its ``file_name``, ``record_no`` and ``bare_quotes`` count.
    ``rejects`` has one row per rejected value, with ``file_name``, ``record_no``, ``column_name``,
    ``value``, ``reason`` and whether the record was ``kept``. Records with a failed cast (such as
    'not_bigint') are dropped; extra fields beyond the header ('surplus_fields') are only reported.
    """

    rows: DataFrame
    rejects: DataFrame
    faulty_records: int

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        optional_cols: Collection[str] = (),
    ) -> Self:
        """Read a file or folder. Empty and missing fields become null; bare quotes are literal text.

        A column in ``optional_cols`` is included if any file has it, and is null for the other files.
        Raises ``InputError``, naming the file, on a missing required column or an unclosed quote.
        """
        header_indices = (
            F.array_position("header", name.lower()) - 1 for name in schema.names
        )
        layout = {
            "places": F.array(*header_indices).cast("array<int>"),
            "width": F.size("header"),
        }
        files = CsvFiles.from_folder(
            spark, path, bare_quotes=True, lower_names=True, from_header=layout
        )
        fields = _merge_header_fields(
            files.intact(f"input {path}"), schema, optional_cols, f"input {path}"
        )
        origin = F.struct("file_name", "record_no", "bare_quotes").alias(ORIGIN_COLUMN)
        num_cols = F.col("width")
        num_fields = F.size("fields")
        extra_fields = F.when(
            num_fields > num_cols,
            F.array_join(F.slice("fields", num_cols + 1, num_fields), ","),
        )
        field_indices = (
            F.get("places", schema.names.index(field.name)) for field in fields
        )
        raw_cols = (
            get_field_by_index(index).alias(f"text_{i}")
            for i, index in enumerate(field_indices)
        )
        # Project the casts as separate columns so each value is parsed once across all checks.
        indexed_types = enumerate(field.dataType for field in fields)
        casts = {
            f"value_{i}": F.col(f"text_{i}").try_cast(dtype)
            for i, dtype in indexed_types
        }
        records = files.records.select(
            origin, extra_fields.alias("surplus"), *raw_cols
        ).withColumns(casts)

        has_extra_fields = F.btrim("surplus", F.lit(",")) != ""
        value_cols = []
        error_conditions = [has_extra_fields]
        error_structs = [
            _build_error_struct(
                has_extra_fields, None, F.col("surplus"), "surplus_fields", True
            )
        ]
        for i, field in enumerate(fields):
            raw_value = F.col(f"text_{i}")
            value = F.col(f"value_{i}")
            value_cols.append(value.alias(field.name))
            if field.dataType != STRING:
                cast_failed = value.isNull() & raw_value.isNotNull()
                type_name = field.dataType.simpleString()
                error_conditions.append(cast_failed)
                error_structs.append(
                    _build_error_struct(
                        cast_failed, field.name, raw_value, f"not_{type_name}"
                    )
                )
        errors_col = F.when(
            reduce(or_, error_conditions), F.array(*error_structs)
        ).alias(_ERRORS_COLUMN)
        typed_df = records.select(*value_cols, ORIGIN_COLUMN, errors_col)
        typed_df, num_bad_records = materialize_with_aggregates(
            typed_df, "csv-table", F.count(_ERRORS_COLUMN)
        )

        errors = F.array_compact(_ERRORS_COLUMN)
        rejects = typed_df.select(
            f"{ORIGIN_COLUMN}.file_name", f"{ORIGIN_COLUMN}.record_no", F.inline(errors)
        )
        if num_bad_records:
            typed_df = typed_df.filter(
                F.isnull(_ERRORS_COLUMN) | F.array_min(errors.kept)
            )
        return cls(typed_df.drop(_ERRORS_COLUMN), rejects, num_bad_records)


def _merge_header_fields(
    files: CsvFiles,
    schema: StructType,
    optional_cols: Collection[str],
    source_label: str,
) -> list[StructField]:
    """Validate all headers in one aggregation and return the schema fields present in the input."""
    if nested_cols := [
        field.name for field in schema if not isinstance(field.dataType, AtomicType)
    ]:
        raise InputError(
            f"{source_label} is CSV, which cannot hold the column(s) {', '.join(nested_cols)}"
        )
    required_cols = text_array(
        name.lower() for name in schema.names if name not in optional_cols
    )
    missing_cols = F.array_except(required_cols, "header").alias("names")
    error = F.when(F.size(missing_cols) > 0, F.struct("file_name", missing_cols))
    has_header = F.size("header") > 0
    # Empty files fail validation only if every file is empty.
    first_error = F.when(
        F.bool_or(has_header), F.min(F.when(has_header, error))
    ).otherwise(F.min(error))
    presence_aggs = (
        F.bool_or(F.array_contains("header", name.lower())) for name in schema.names
    )
    first_error, *presence_flags = files.headers.agg(
        first_error, *presence_aggs
    ).first()
    if first_error:
        missing_names = ", ".join(first_error.names)
        raise InputError(
            f"{source_label} lacks the column(s) {missing_names} in {first_error.file_name}"
        )
    field_presence = zip(schema, presence_flags, strict=True)
    return [
        field
        for field, is_present in field_presence
        if is_present or field.name not in optional_cols
    ]


def _build_error_struct(
    condition: Column,
    col_name: str | None,
    raw_value: Column,
    reason: str,
    keep_record: bool = False,
) -> Column:
    details = F.lit(col_name).cast(STRING).alias("column_name"), raw_value.alias(
        "value"
    )
    return F.when(
        condition,
        F.struct(
            *details, F.lit(reason).alias("reason"), F.lit(keep_record).alias("kept")
        ),
    )
