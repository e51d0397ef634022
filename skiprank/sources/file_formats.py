"""Parse the four CSV formats into typed tables: catalog exports, rankings, click logs and pairs."""

import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiprank.functions.labels import CSV_EXTENSION, query_from_file_name
from skiprank.functions.numbers import (
    is_decimal,
    parse_decimal,
    parse_flag,
    parse_integer,
)
from skiprank.functions.text import or_empty, text_array
from skiprank.model import RankModel
from skiprank.operators.features import NON_FEATURE_COLUMNS
from skiprank.plans.groups import with_group_stats
from skiprank.plans.limits import task_count
from skiprank.plans.scratch import materialize
from skiprank.plans.sizing import collect_config_rows
from skiprank.plans.tiles import StripedSide, tiled_join
from skiprank.schemas import (
    DOC_ID,
    DOCUMENT_COLUMNS,
    FEATURE_TYPES,
    LONG,
    PREFERENCE_COLUMNS,
    quoted,
)
from skiprank.sources.csv_files import CsvFiles, get_field_by_index, get_field_by_name

log = logging.getLogger(__name__)

# Delivery folder for each file type.
CATALOG_FOLDER = "catalog"
FEATURE_FOLDER = "feature_rankings"
CLICK_FOLDER = "click_logs"
PAIR_FOLDER = "pairs"
# Required header columns for each file type.
REQUIRED_COLUMNS = {
    CATALOG_FOLDER: tuple(map(str.upper, DOCUMENT_COLUMNS)),
    FEATURE_FOLDER: (DOC_ID,),
    CLICK_FOLDER: (DOC_ID, "clicked"),
    PAIR_FOLDER: PREFERENCE_COLUMNS,
}
# Maximum number of non-feature columns to log, ordered by fewest non-numeric values.
_LOGGED_COLUMNS = 20


def parse_catalog_records(files: CsvFiles) -> DataFrame:
    """Parse catalog exports, which use uppercase column names."""
    columns = (get_field_by_name(name.upper()).alias(name) for name in DOCUMENT_COLUMNS)
    return _materialize_records(files.records.select("file_id", "record_no", *columns))


def parse_click_records(files: CsvFiles, *passthrough_cols: str) -> DataFrame:
    """Parse click logs. Each file is one displayed result list in rank order, named after its query."""
    raw_cols = (
        get_field_by_name(name).alias(name) for name in (*FEATURE_TYPES, "clicked")
    )
    position = F.col("record_no").alias("position")
    features = {
        name: (parse_integer if dtype == LONG else parse_decimal)(F.col(name))
        for name, dtype in FEATURE_TYPES.items()
    }
    metadata_cols = "file_id", *passthrough_cols, position
    records = files.records.select(
        *metadata_cols, _query_column(), *_document_columns(), *raw_cols
    )
    return records.withColumns({**features, "clicked": parse_flag(F.col("clicked"))})


def parse_pair_records(files: CsvFiles) -> DataFrame:
    """Parse preference files by column position. ``status`` is 'ok' for valid training records."""
    label = parse_integer(get_field_by_index(len(PREFERENCE_COLUMNS)))
    status = (
        F.when(F.size("fields") != len(PREFERENCE_COLUMNS) + 1, "field_count")
        .when(F.array_contains("fields", ""), "missing_value")
        .when(~label.eqNullSafe(1), "bad_label")
        .otherwise("ok")
    )
    raw_cols = (
        get_field_by_index(index).alias(name)
        for index, name in enumerate(PREFERENCE_COLUMNS)
    )
    records = files.records.select(
        "file_id", "record_no", *raw_cols, label.alias("label"), status.alias("status")
    )
    return _materialize_records(records)


def feature_values(files: CsvFiles) -> DataFrame:
    """Unpivot feature files to one row per value, preserving every file's feature columns."""
    return (
        _explode_cells(files)
        .filter(~F.col("column_name").isin(*NON_FEATURE_COLUMNS))
        .select(
            "file_id",
            F.col("record_no").alias("position"),
            F.col("column_name").alias("feature"),
            "query",
            DOC_ID,
            parse_decimal(F.col("text")).alias("value"),
        )
    )


def profile_columns(files: CsvFiles) -> DataFrame:
    """Return each column's lowest index (``place``), file and value counts, and ``is_feature`` flag."""
    header_df = files.headers.select(
        F.posexplode("header").alias("place", "column_name"),
        F.lit(True).alias("in_header"),
    )
    return (
        _explode_cells(files)
        .select("place", "column_name", "text")
        .unionByName(header_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.min("place").alias("place"),
            F.count("in_header").alias("files"),
            F.count("text").alias("filled"),
            F.count_if(~is_decimal(F.col("text"))).alias("non_numeric"),
        )
        .withColumn(
            "is_feature",
            (F.col("non_numeric") == 0)
            & ~F.col("column_name").isin(*NON_FEATURE_COLUMNS),
        )
    )


def find_numeric_columns(files: CsvFiles) -> list[str]:
    """Return the names of feature columns that contain only numbers, in header order."""
    profile = profile_columns(files).filter(
        ~F.col("column_name").isin("query", *NON_FEATURE_COLUMNS)
    )
    profile = materialize(
        profile.select("place", "column_name", "non_numeric"), "columns"
    )
    non_numeric_df = profile.filter(F.col("non_numeric") > 0).orderBy(
        "non_numeric", "column_name"
    )
    for _, name, non_numeric_count in non_numeric_df.head(_LOGGED_COLUMNS):
        log.warning(
            "column %s is not a feature: %d value(s) are not numbers",
            name,
            non_numeric_count,
        )
    features = collect_config_rows(
        profile.filter(F.col("non_numeric") == 0), "features"
    )
    return [name for _, name, _ in sorted(features)]


def parse_feature_records(
    files: CsvFiles, numeric_cols: Sequence[str], query_in_column: bool = False
) -> DataFrame:
    """Parse feature files into one wide table, converting ``numeric_cols`` to numbers.

    The query comes from the file name, or from the ``query`` column if ``query_in_column`` is set.
    """
    query = (
        or_empty(get_field_by_name("query")).alias("query")
        if query_in_column
        else _query_column()
    )
    raw_cols = (get_field_by_name(name).alias(name) for name in numeric_cols)
    records = files.records.select(
        "file_id", "record_no", query, *_document_columns(), *raw_cols
    )
    return _materialize_records(
        records.withColumns({c: parse_decimal(F.col(quoted(c))) for c in numeric_cols})
    )


def missing_features(files: CsvFiles, models: Mapping[str, RankModel]) -> DataFrame:
    """For each file and model, report the model's features that are missing from the header."""
    required_features = F.array(
        *(text_array(model.features) for model in models.values())
    )
    features_by_model = F.map_from_arrays(
        text_array(models), required_features.cast("array<array<string>>")
    )
    return _find_missing_features(
        files.headers.select("*", F.explode(features_by_model).alias("model", "needed"))
    )


def check_model_compatibility(files: CsvFiles, models: DataFrame) -> DataFrame:
    """Build the ``missing_features`` report for a DataFrame with any number of named models.

    Files and models are cross joined in tiles, so no task holds either table in full.
    """
    num_stripes = math.isqrt(4 * task_count(models.sparkSession))
    required_features = F.sort_array(
        F.collect_list(F.struct("ordinal", "feature"))
    ).feature
    model_side = StripedSide(
        models.groupBy("model").agg(required_features.alias("needed")),
        ["model"],
        num_stripes,
    )
    return _find_missing_features(
        tiled_join(StripedSide(files.headers, ["file_id"], num_stripes), model_side)
    )


def _find_missing_features(file_model_pairs: DataFrame) -> DataFrame:
    """Compare the ``header`` of a file with the features ``needed`` by a model."""
    missing = F.array_except("needed", "header")
    return file_model_pairs.select(
        "model",
        "file_id",
        "file_name",
        F.size(missing).cast("long").alias("missing_count"),
        F.array_join(missing, ",").alias("missing_features"),
        (F.size(missing) == 0).alias("can_score"),
    )


def audit_deliveries(deliveries: DataFrame, files: CsvFiles) -> DataFrame:
    """Report each delivery's ``status``, record counts, and whether a later version supersedes it.

    ``deliveries`` lists files with any extension, and ``files`` holds the CSV subset.
    """
    field_count_diff = F.size("fields") - F.size("header")
    count_aggs = {
        "records": F.count("*"),
        "short_records": F.count_if(field_count_diff < 0),
        "long_records": F.count_if(field_count_diff > 0),
    }
    record_counts = files.records.groupBy("file_id").agg(
        *(expr.alias(name) for name, expr in count_aggs.items())
    )
    file_stats = files.headers.join(record_counts, "file_id", "left").fillna(
        0, list(count_aggs)
    )
    file_stats = file_stats.unionByName(files.broken, allowMissingColumns=True).drop(
        "file_name"
    )

    required_arrays = F.array(*map(text_array, REQUIRED_COLUMNS.values()))
    required_cols = F.try_element_at(
        F.map_from_arrays(text_array(REQUIRED_COLUMNS), required_arrays), "folder"
    )
    status = (
        F.when(~F.col("file_name").endswith(CSV_EXTENSION), "other_ending")
        .when(F.isnotnull("reason"), F.col("reason"))
        .when(F.size("header") == 0, "empty")
        .when(F.size(F.array_except(required_cols, "header")) > 0, "missing_column")
        .when(F.col("records") == 0, "no_records")
        .when(F.col("short_records") + F.col("long_records") > 0, "ragged")
        .otherwise("ok")
    )
    version = F.struct("modified_at", "file_id")
    key_cols = ["folder", "file_name"]
    versions = deliveries.select("file_id", *key_cols, "modified_at")
    versions = with_group_stats(
        versions, key_cols, "file_id", {"newest": F.max(version)}
    )
    superseded = (version < F.col("newest")).alias("superseded")
    return versions.join(file_stats, "file_id", "left").select(
        "file_id", *key_cols, status.alias("status"), *count_aggs, superseded
    )


def _materialize_records(records: DataFrame) -> DataFrame:
    """Materialize records before filtering, since predicate pushdown would reparse each line."""
    return materialize(records, "records")


def _query_column() -> Column:
    return query_from_file_name("file_name").alias("query")


def _document_columns() -> list[Column]:
    return [get_field_by_name(name).alias(name) for name in DOCUMENT_COLUMNS]


def _explode_cells(files: CsvFiles) -> DataFrame:
    """Explode each record into one row per column in its file's header."""
    return (
        files.records.select(
            "*", _query_column(), get_field_by_name(DOC_ID).alias(DOC_ID)
        )
        .select("*", F.posexplode("header").alias("place", "column_name"))
        .withColumn("text", get_field_by_index(F.col("place")))
    )
