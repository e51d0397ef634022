"""Executor-side helpers for work that SQL cannot express: iterative algorithms and file I/O."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import skiprank
from skiprank.plans.limits import (
    BROADCAST_BYTES,
    IN_MEMORY_ROWS,
    PASS_BYTES,
    Limit,
    core_count,
    task_count,
)
from skiprank.plans.scratch import materialize

# Pickle task functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(skiprank)

# Adds a block's contribution to an array of sums, in place: ``accumulate(sums, block)``.
AccumulateFn = Callable[[np.ndarray, np.ndarray], None]

_BLOCK_SCHEMA = "width long, values binary"
_BATCH_ROWS = 1000


class CachedBlocks:
    """A table cached as float64 matrices, for iterative algorithms that sum over it repeatedly."""

    def __init__(self, matrices: DataFrame):
        spark = matrices.sparkSession
        total_bytes = matrices.agg(F.sum(F.length("values"))).first()[0] or 0
        self._matrices = matrices
        # Scale with data size, so that a pass requests more executors and task retries stay cheap.
        self.tasks = max(core_count(spark), total_bytes // PASS_BYTES.get(spark))

    def total(self, accumulate: AccumulateFn, shape: tuple[int, ...]) -> np.ndarray:
        """Aggregate all blocks in one pass. Each task returns only its array of partial sums."""
        spark = self._matrices.sparkSession
        partial_sums = _sum_per_task(
            self._matrices.coalesce(self.tasks), accumulate, shape
        )
        max_partials = max(
            1, BROADCAST_BYTES.get(spark) // max(1, np.zeros(shape).nbytes)
        )
        if self.tasks > max_partials:
            partial_sums = _sum_per_task(
                partial_sums.repartition(max_partials), _add_partial_sum, shape
            )
        return _sum_batches(
            partial_sums.toArrow().to_batches(), _add_partial_sum, shape
        )


@contextmanager
def cached_blocks(
    rows: DataFrame, pack: Callable[[pa.RecordBatch], Iterable[np.ndarray]]
) -> Iterator[CachedBlocks]:
    """Convert each batch of ``rows`` to matrices with ``pack``, and cache them until exit.

    The cache keeps its lineage, so blocks are recomputed after an executor is lost.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_encode_block(block) for batch in batches for block in pack(batch))

    matrices = rows.mapInArrow(pack_partition, _BLOCK_SCHEMA).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        yield CachedBlocks(matrices)
    finally:
        matrices.unpersist()


def split_by_group_size(
    rows: DataFrame, key: str, limit: Limit = IN_MEMORY_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups within ``limit`` and oversized groups, using exact counts.

    The second result is ``None`` if no group is oversized.
    """
    group_sizes = rows.groupBy(key).count()
    oversized_keys = group_sizes.where(
        F.col("count") > limit.get(rows.sparkSession)
    ).select(key)
    if oversized_keys.isEmpty():
        return rows, None
    oversized_keys = materialize(oversized_keys, "oversized")
    return rows.join(oversized_keys, key, "left_anti"), rows.join(
        oversized_keys, key, "left_semi"
    )


def apply_per_group(
    rows: DataFrame, keys: Sequence[str], func: Callable, schema: StructType | str
) -> DataFrame:
    """Apply an Arrow function to each group, using all cores. Callers must check group sizes."""
    partitioned = rows.repartition(task_count(rows.sparkSession), *keys)
    return partitioned.groupBy(*keys).applyInArrow(func, schema)


def map_rows(
    rows: DataFrame,
    work: Callable[[Iterable[dict]], Iterable[dict]],
    schema: StructType,
) -> DataFrame:
    """Apply ``work`` to each partition's rows. Intended for tables that list files or directories."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            work(row for batch in batches for row in batch.to_pylist()), schema
        )

    return rows.mapInArrow(map_partition, schema)


def to_record_batches(
    rows: Iterable[dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Convert dict rows to Arrow record batches. Missing columns are set to null."""
    arrow_schema = to_arrow_schema(schema)
    for chunk in batched(rows, _BATCH_ROWS):
        yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)


def _encode_block(block: np.ndarray) -> pa.RecordBatch:
    values = block.astype(np.float64).tobytes()
    return pa.record_batch({"width": [block.shape[1]], "values": [values]})


def _sum_batches(
    batches: Iterable[pa.RecordBatch], accumulate: AccumulateFn, shape: tuple[int, ...]
) -> np.ndarray:
    sums = np.zeros(shape)
    for batch in batches:
        for width, values in zip(
            batch["width"].to_pylist(), batch["values"], strict=True
        ):
            accumulate(sums, np.frombuffer(values.as_buffer()).reshape(-1, width))
    return sums


def _sum_per_task(
    matrices: DataFrame, accumulate: AccumulateFn, shape: tuple[int, ...]
) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _encode_block(_sum_batches(batches, accumulate, shape).reshape(-1, 1))

    return matrices.mapInArrow(sum_partition, _BLOCK_SCHEMA)


def _add_partial_sum(sums: np.ndarray, part: np.ndarray) -> None:
    sums += part.reshape(sums.shape)
