"""Weighted MinHash signatures using the DartMinHash algorithm.

Each element is assigned a quadrant of the plane, with weight on one axis and rank on the other.
Points ("darts") are drawn from a Poisson process seeded only by the element's hash, and a dart hits
a weighted set if it lies below the set's weight for that element. The lowest-ranked dart that hits
either of two sets hits both with probability equal to their weighted Jaccard similarity. Each dart
is also hashed to one signature coordinate, so a single stream of darts fills every coordinate, and
the cost is about ``elements + length * ln(length)`` instead of ``elements * length``.

See Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020. This implementation divides
the plane into unit cells rather than dyadic regions, which suits weights that are counts.
"""

import math

import numpy as np

from skiprank.llm.arrays import GOLDEN_GAMMA, ranges, splitmix64
from skiprank.llm.words import WeightedSets

NO_DART = np.iinfo(np.uint64).max

# Number of darts in a unit cell, indexed by the top 16 bits of the cell's hash.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(10)]),
    np.arange(0.5, 2**16) / 2**16,
).astype(np.uint8)


def compute_signatures(sets: WeightedSets, length: int) -> np.ndarray:
    """Return the minimum dart rank per set and coordinate, or ``NO_DART`` for an empty set."""
    strip_counts = np.ceil(sets.weight).astype(np.int64)
    strip_offset = ranges(0, strip_counts)
    strip_set_idx = np.repeat(sets.owner, strip_counts)
    strip_hash = splitmix64(
        np.repeat(sets.element, strip_counts)
        + strip_offset.view(np.uint64) * GOLDEN_GAMMA
    )
    hit_threshold = (
        np.minimum(np.repeat(sets.weight, strip_counts) - strip_offset, 1) * 2**16
    )

    total_weights = sets.totals()
    # This many darts fill every coordinate with a probability of about 7/8.
    target_darts = length * (math.log(length) + 2)
    rank_step = np.ceil(
        target_darts / np.where(total_weights > 0, total_weights, np.inf)
    ).astype(np.int64)
    signatures = np.full((sets.count, length), NO_DART)
    incomplete, iteration = total_weights > 0, 0
    while incomplete.any():
        cell_counts = (rank_step * incomplete)[strip_set_idx]
        cell_strip_idx = np.repeat(np.arange(len(strip_hash)), cell_counts)
        cell_rank = ranges(iteration * cell_counts, cell_counts).view(np.uint64)
        cell_hash = splitmix64(strip_hash[cell_strip_idx] + cell_rank * GOLDEN_GAMMA)

        dart_counts = _POISSON_TABLE[(cell_hash >> 48).view(np.int64)].astype(np.int64)
        dart_hash = splitmix64(
            np.repeat(cell_hash, dart_counts)
            + ranges(1, dart_counts).view(np.uint64) * GOLDEN_GAMMA
        )
        dart_strip_idx = np.repeat(cell_strip_idx, dart_counts)
        # Dart hash layout: rank within the cell (32 bits), coordinate (16), weight offset (16).
        rank = np.repeat(cell_rank, dart_counts) << 32 | dart_hash >> 32
        rank[dart_hash & 0xFFFF >= hit_threshold[dart_strip_idx]] = NO_DART
        coordinate = ((dart_hash >> 16 & 0xFFFF) * length >> 16).view(np.int64)
        np.minimum.at(
            signatures.reshape(-1),
            strip_set_idx[dart_strip_idx] * length + coordinate,
            rank,
        )

        incomplete &= (signatures == NO_DART).any(axis=1)
        iteration += 1
    return signatures


def compute_band_keys(sets: WeightedSets, num_bands: int, band_size: int) -> np.ndarray:
    """Return one LSH key per set and band. Two sets share a key if the whole band matches."""
    bands = compute_signatures(sets, num_bands * band_size).reshape(
        sets.count, num_bands, band_size
    )
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for coordinate in range(band_size):
        keys = splitmix64(keys + bands[:, :, coordinate])
    return keys.view(np.int64)
