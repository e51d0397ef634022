"""Deterministic, hash-based random values.

``rand()`` depends on partitioning, so a retried task or reordered input would produce different
values. Hashing the row's key with a seed is reproducible. ``salt`` keeps two draws on the same key
independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_hash(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed 64-bit hash. Sorting by it puts rows in pseudorandom order."""
    return F.xxhash64(F.lit(f"{salt}/{seed}"), *key_cols)


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(seed, salt, *key_cols), 11) / float(2**53)
