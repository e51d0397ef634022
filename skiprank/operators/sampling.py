"""Seeded samples and splits that do not depend on row order or partitioning."""

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiprank.errors import InputError
from skiprank.functions.draws import DEFAULT_SEED, seeded_hash, uniform
from skiprank.functions.numbers import total
from skiprank.plans.groups import GroupKey
from skiprank.plans.limits import GROUP_ROWS
from skiprank.schemas import DOC_ID

TEST_FRACTION = 0.2
NUM_FOLDS = 5

# Bucketing by this many leading hash bits limits the histogram to 4096 rows.
_HISTOGRAM_BITS = 12


@dataclass(frozen=True)
class PositionCurve:
    """A position bias model with click probability ``top_rate / position``, down to ``depth``."""

    top_rate: float = 0.8
    depth: int = 20

    def rate(self, position: Column) -> Column:
        return F.when(position <= self.depth, self.top_rate / position).otherwise(0.0)

    def inverse_rate(self, position: Column) -> Column:
        """Return the inverse propensity weight, with the position clipped to ``depth``."""
        return F.least(position, F.lit(self.depth)) / self.top_rate


DEFAULT_POSITION_CURVE = PositionCurve()


def sample_by_position(
    ranked: DataFrame,
    curve: PositionCurve = DEFAULT_POSITION_CURVE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each ranked row's sampling ``probability`` from the curve, and a ``sampled`` flag."""
    random_value = uniform(seed, "position", "query", "position", DOC_ID)
    probability = curve.rate(F.col("position"))
    return ranked.withColumns(
        {"probability": probability, "sampled": random_value < probability}
    )


def simulate_clicks(
    ranked: DataFrame,
    curve: PositionCurve = DEFAULT_POSITION_CURVE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a simulated ``clicked`` column by sampling rows by position."""
    sampled = sample_by_position(ranked, curve, seed)
    return sampled.withColumn("clicked", F.col("sampled")).drop(
        "probability", "sampled"
    )


@dataclass(frozen=True)
class RandomSplit:
    """A random split of keys with exact sizes. ``part`` computes the split index from the key."""

    part: Column
    sizes: tuple[int, ...]


def split_keys(
    keys: DataFrame, compute_sizes: Callable[[int], Sequence[int]], salt: str, seed: int
) -> RandomSplit:
    """Randomly split ``keys``, a single-column DataFrame of distinct values.

    Keys are ordered by a seeded hash and split at exact ranks. Only the boundaries are computed: a
    histogram of the hashes locates their buckets, and only those buckets are sorted. Assigning a
    split is then a comparison, so the table being split is neither sorted nor shuffled.
    """
    (key,) = keys.columns
    key_hash = seeded_hash(seed, salt, key)
    bucket = F.shiftright(key_hash, 64 - _HISTOGRAM_BITS)
    hashed_keys = keys.select(key, key_hash.alias("lot"), bucket.alias("bucket"))
    histogram = sorted(hashed_keys.groupBy("bucket").count().collect())
    cumulative_counts = list(accumulate(count for _, count in histogram))
    sizes = tuple(compute_sizes(cumulative_counts[-1] if cumulative_counts else 0))

    # Locate the last key of each split as (bucket, position within the bucket).
    boundary_ranks = list(accumulate(sizes[:-1]))
    boundaries = []
    for rank in filter(None, boundary_ranks):
        index = bisect_left(cumulative_counts, rank)
        boundaries.append(
            (
                histogram[index].bucket,
                rank - cumulative_counts[index] + histogram[index]["count"],
            )
        )

    max_rows = GROUP_ROWS.get(keys.sparkSession)
    boundary_buckets = {bucket_id for bucket_id, _ in boundaries}
    groups = GroupKey(
        "bucket",
        heavy=any(b in boundary_buckets and n > max_rows for b, n in histogram),
    )
    ranked_keys = groups.with_position(
        hashed_keys.filter(F.col("bucket").isin(*boundary_buckets)), ["lot", key]
    )
    boundary_rows = ranked_keys.filter(
        F.col("position").isin(*(pos for _, pos in boundaries))
    ).collect()
    boundary_values = {
        (row.bucket, row.position): (F.lit(row.lot), F.lit(row[key]))
        for row in boundary_rows
    }

    past_boundary_flags = [
        (
            (key_hash > last_hash) | ((key_hash == last_hash) & (F.col(key) > last_key))
        ).cast("long")
        for last_hash, last_key in map(boundary_values.get, boundaries)
    ]
    return RandomSplit(
        total([F.lit(boundary_ranks.count(0)).cast("long"), *past_boundary_flags]),
        sizes,
    )


@dataclass(frozen=True)
class Holdout:
    """A train/test split of keys."""

    is_test: Column
    train_size: int
    test_size: int

    @property
    def side(self) -> Column:
        return F.when(self.is_test, "test").otherwise("train")


def split_holdout(
    keys: DataFrame, share: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> Holdout:
    """Hold out exactly ``ceil(share * n)`` of the ``n`` distinct keys."""
    if not 0 <= share <= 1:
        raise InputError(f"the test share must lie between 0 and 1, not {share}")

    def compute_sizes(num_keys: int) -> tuple[int, int]:
        test_size = math.ceil(Fraction(str(share)) * num_keys)
        return num_keys - test_size, test_size

    split = split_keys(keys, compute_sizes, "holdout", seed)
    return Holdout(split.part == 1, *split.sizes)


def assign_folds(
    keys: DataFrame, num_folds: int = NUM_FOLDS, seed: int = DEFAULT_SEED
) -> Column:
    """Return the zero-based fold index of each distinct key. Fold sizes differ by at most one."""

    def compute_sizes(num_keys: int) -> list[int]:
        return [len(range(fold, num_keys, num_folds)) for fold in range(num_folds)]

    return split_keys(keys, compute_sizes, "fold", seed).part
