"""Size-checked broadcast, collect and repartition helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from skiprank.errors import InputError
from skiprank.functions.numbers import total
from skiprank.plans.limits import (
    BROADCAST_BYTES,
    core_count,
    exceeds_core_capacity,
    task_count_for_rows,
)
from skiprank.plans.scratch import materialize_with_aggregates

# Row limit for job config (templates, column names, model weights), which becomes plan literals.
MAX_SETTING_ROWS = 10_000


def collect_config_rows(rows: DataFrame, description: str) -> list[Row]:
    """Collect a config table to the driver, raising ``InputError`` if it has too many rows."""
    collected = rows.limit(MAX_SETTING_ROWS + 1).collect()
    if len(collected) > MAX_SETTING_ROWS:
        raise InputError(f"expected at most {MAX_SETTING_ROWS} {description}")
    return collected


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame. Arrow makes it a local relation that needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, table: acc.unionByName(table), tables)


def fits_broadcast(rows: DataFrame) -> Column:
    """Return an aggregate that checks the in-memory size of ``rows`` against the broadcast limit."""
    estimated_bytes = F.sum(
        total(_estimate_value_bytes(field) for field in rows.schema)
    )
    return F.coalesce(estimated_bytes, F.lit(0)) <= BROADCAST_BYTES.get(
        rows.sparkSession
    )


def materialize_and_check_broadcast(
    rows: DataFrame, label: str
) -> tuple[DataFrame, bool]:
    """Materialize ``rows``, and return the result and whether it is small enough to broadcast."""
    return materialize_with_aggregates(rows, label, fits_broadcast(rows))


def prepare_lookup_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the smaller side of a join, and hint broadcast if it fits or sort-merge if not.

    In a sort-merge join both sides come directly from a shuffle, which adaptive query execution
    (AQE) requires to split skewed partitions.
    """
    materialized, can_broadcast = materialize_and_check_broadcast(rows, label)
    return F.broadcast(materialized) if can_broadcast else shuffled(materialized)


def shuffled(side: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides grow with the data.

    Spark would decide by file size, but repetitive Parquet data can be 100x larger in memory.
    """
    return side.hint("merge")


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame before joining it back on its grouping key.

    AQE splits skewed partitions only if there is no aggregation between a side's shuffle and
    the join, so this adds a small shuffle after the aggregation.
    """
    return aggregated.hint("rebalance")


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input with few files across all cores before expensive per-row work.

    An input with many files is already read in parallel and is not shuffled.
    """
    num_cores = core_count(rows.sparkSession)
    # Count in the JVM, since the public method would fetch the file names one by one.
    num_files = len(rows._jdf.inputFiles())
    return rows if num_files >= num_cores else rows.repartition(num_cores, *keys)


def repartition_if_large(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for a join or aggregation, given an estimated row count ``size``.

    If the table fits in one task per core, partitioning is left to Spark.
    """
    spark = rows.sparkSession
    return (
        rows.repartition(task_count_for_rows(spark, size), *keys)
        if exceeds_core_capacity(spark, size)
        else rows
    )


def _estimate_value_bytes(field: StructField) -> Column:
    base_bytes = F.lit(16).cast("long")
    if isinstance(field.dataType, (StringType, ArrayType, MapType, StructType)):
        return base_bytes + F.coalesce(
            F.octet_length(F.col(field.name).cast("string")), F.lit(0)
        )
    return base_bytes
