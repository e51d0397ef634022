"""Readers for inputs that support multiple formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiprank.errors import InputError
from skiprank.operators.codes import STANDARD_CODES, CodeBook
from skiprank.operators.differences import FeatureLookup
from skiprank.operators.features import numeric_feature_names
from skiprank.plans.groups import first_row_per_group, with_ordinal
from skiprank.plans.scratch import materialize
from skiprank.schemas import (
    CODE_PHRASES,
    FEATURE_ROWS,
    FEATURE_TYPES,
    LONG,
    PAIRS,
    PREFERENCE_COLUMNS,
    STRING,
    conform_to_schema,
    build_schema,
)
from skiprank.sources.csv_files import CsvFiles
from skiprank.sources.file_formats import parse_feature_records, find_numeric_columns
from skiprank.sources.ranked_files import has_query_column
from skiprank.sources.snapshots import resolve_input
from skiprank.sources.tables import read_table


def read_code_book(spark: SparkSession, path: str | None) -> CodeBook:
    """Read a table of code phrases, or return the standard codes if no path is given."""
    return (
        CodeBook.from_table(read_table(spark, path, CODE_PHRASES))
        if path
        else STANDARD_CODES
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read all features from a Parquet table or a folder of per-query CSV files.

    Rankings are deduplicated by query and document, keeping the highest-ranked row.
    """
    resolved_path, file_format = resolve_input(spark, path)
    key_schema = build_schema(query=STRING, loinc_num=STRING)
    if file_format == "parquet":
        df = spark.read.parquet(resolved_path)
        conform_to_schema(df, key_schema, f"input {path}")
        return (
            first_row_per_group(df, key_schema.names, ["position"])
            if "position" in df.columns
            else df
        )
    files = CsvFiles.from_folder(spark, resolved_path).intact(f"input {path}")
    records = parse_feature_records(
        files, find_numeric_columns(files), has_query_column(spark, resolved_path)
    )
    records = records.dropna(subset=key_schema.names)
    order_cols = ["record_no", "file_id"]
    types = {**FEATURE_TYPES, "position": LONG}
    casts = {
        name: F.col(name).try_cast(types[name])
        for name in records.columns
        if name in types
    }
    return (
        first_row_per_group(records, key_schema.names, order_cols)
        .drop(*order_cols)
        .withColumns(casts)
    )


def read_feature_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature input, selecting only the query, the document and the nine text features."""
    return conform_to_schema(read_features(spark, path), FEATURE_ROWS, f"input {path}")


def read_feature_lookup(
    spark: SparkSession, path: str, scope: str = "query"
) -> FeatureLookup:
    """Build a feature lookup for pairs, using the input's numeric columns as features."""
    df = read_features(spark, path)
    features = numeric_feature_names(df)
    if not features:
        raise InputError(f"input {path} has no numeric column to use as a feature")
    return FeatureLookup.of(df, features, scope)


def read_pairs(
    spark: SparkSession, path: str, rejects_path: str | None = None
) -> DataFrame:
    """Read preferences, keeping existing ``pair_id`` values and numbering the rest after the maximum.

    CSV records with a non-numeric ID are reported under ``rejects_path``, as in ``read_table``.
    """
    df = read_table(spark, path, PAIRS, ["pair_id"], rejects_path)
    if "pair_id" not in df.columns:
        return with_pair_ids(df)
    missing_id_df = df.filter(F.isnull("pair_id"))
    if missing_id_df.isEmpty():
        return df
    (max_id,) = df.agg(F.max("pair_id")).first()
    return df.filter(F.isnotnull("pair_id")).union(
        with_pair_ids(missing_id_df, max_id or 0)
    )


def with_pair_ids(preferences: DataFrame, id_offset: int = 0) -> DataFrame:
    """Assign deterministic IDs by numbering preferences in sorted order."""
    # Duplicates are interchangeable; a unique tiebreaker spreads a hot key across many tasks.
    salted_df = preferences.select(
        *PREFERENCE_COLUMNS, F.monotonically_increasing_id().alias("copy")
    )
    numbered_df = with_ordinal(
        materialize(salted_df, "preferences"), [*PREFERENCE_COLUMNS, "copy"], "pair_id"
    )
    return numbered_df.withColumn("pair_id", F.col("pair_id") + id_offset).select(
        *PAIRS.names
    )
