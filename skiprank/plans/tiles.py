"""Many-to-many joins partitioned into a grid of tiles, so that no task holds an entire side."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiprank.plans.limits import task_count
from skiprank.plans.sizing import shuffled

_TILE_AXES = ("_down", "_across")


@dataclass(frozen=True)
class StripedSide:
    """One side of a join, hash-partitioned on the ``by`` columns into ``count`` stripes."""

    rows: DataFrame
    by: Sequence[str]
    count: Column | int


def tiled_join(
    left: StripedSide, right: StripedSide, keys: Sequence[str] = ()
) -> DataFrame:
    """Inner join on ``keys``, emitting each pair once. A tile joins one stripe from each side.

    Stripe counts may vary by key if both sides have the columns they are derived from. The
    partition count is fixed because a tile's input size does not reflect its compute cost.
    """
    join_keys = [*keys, *_TILE_AXES]
    num_partitions = task_count(left.rows.sparkSession)

    def assign_tiles(
        side: StripedSide, other: StripedSide, own_axis: str, other_axis: str
    ) -> DataFrame:
        num_stripes = F.lit(side.count).cast("long")
        num_replicas = F.lit(other.count).cast("long")
        stripe_id = F.when(
            num_stripes > 1, F.pmod(F.xxhash64(*side.by), num_stripes)
        ).otherwise(0)
        replica_id = F.explode(F.sequence(F.lit(0), num_replicas - 1))
        replicated = side.rows.select("*", stripe_id.alias(own_axis)).select(
            "*", replica_id.alias(other_axis)
        )
        return replicated.repartition(num_partitions, *join_keys)

    joined = assign_tiles(left, right, *_TILE_AXES).join(
        shuffled(assign_tiles(right, left, *_TILE_AXES[::-1])), join_keys
    )
    return joined.drop(*_TILE_AXES)
