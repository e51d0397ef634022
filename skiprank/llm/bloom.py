"""A broadcastable Bloom filter, built with Spark from 64-bit hashes.

Its size is capped at the broadcast limit. Beyond that capacity the false positive rate rises, so
use it only where false positives cost extra work without affecting the result.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiprank.plans.limits import BROADCAST_BYTES
from skiprank.plans.scratch import materialize_with_aggregates

# Each key sets three bits in one 64-bit cell. These offsets into its hash select the bits and cell.
_BIT_SHIFTS = (0, 6, 12)
_CELL_SHIFT = 18
_KEYS_PER_CELL = 3
_CELL_BYTES = 16

MATCH_ALL_BITS = np.array([2**64 - 1], np.uint64)


@dataclass(frozen=True)
class BloomFilter:
    """A filter of ``size`` cells. ``cells`` holds a (``cell``, ``bits``) row per non-empty cell."""

    cells: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, key: Column | str) -> Self:
        keys, num_keys = materialize_with_aggregates(
            df.select(key).toDF("key"), "filter-keys", F.count("*")
        )
        max_cells = BROADCAST_BYTES.get(df.sparkSession) // _CELL_BYTES
        size = max(1, min(num_keys // _KEYS_PER_CELL, max_cells))
        cells = keys.groupBy(_cell(F.col("key"), size)).agg(
            F.bit_or(_bit_mask(F.col("key")))
        )
        return cls(cells.toDF("cell", "bits"), size)

    def with_admitted(self, df: DataFrame, key: Column) -> DataFrame:
        """Add an ``admitted`` flag for keys that may be in the filter, without shuffling ``df``."""
        cells = F.broadcast(self.cells.toDF("_cell", "_bits"))
        might_contain = (
            F.col("_bits").bitwiseAND(_bit_mask(key)).eqNullSafe(_bit_mask(key))
        )
        joined = df.join(cells, _cell(key, self.size) == F.col("_cell"), "left")
        return joined.withColumn("admitted", might_contain).drop("_cell", "_bits")

    def to_numpy(self) -> np.ndarray:
        """Collect the cells into a dense array for use with ``admits`` on executors."""
        sparse_cells = self.cells.toArrow()
        cells = np.zeros(self.size, np.int64)
        cells[sparse_cells["cell"].to_numpy()] = sparse_cells["bits"].to_numpy()
        return cells.view(np.uint64)


def admits(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a mask of the unsigned keys that may be in the filter."""
    masks = reduce(
        np.bitwise_or, (np.uint64(1) << (keys >> shift & 63) for shift in _BIT_SHIFTS)
    )
    return cells[((keys >> _CELL_SHIFT) % len(cells)).view(np.int64)] & masks == masks


def _cell(key: Column, size: int) -> Column:
    return F.shiftrightunsigned(key, _CELL_SHIFT) % size


def _bit_mask(key: Column) -> Column:
    positions = (
        F.shiftright(key, shift).bitwiseAND(63).cast("int") for shift in _BIT_SHIFTS
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
