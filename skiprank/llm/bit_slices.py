"""A bit-sliced index over one block of integer vectors, with bitmap arithmetic.

A numeric column is stored as one bitmap (slice) per bit position, least significant first, with one
bit per row. Adding two columns then takes a few bitwise operations per slice, 64 rows at a time.
See Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic", SIGMOD 2001.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from skiprank.llm.arrays import ranges

SCORE_LIMIT = 2**63 - 1


@dataclass(frozen=True)
class BitSlicedIndex:
    """``slices[bit, dimension]`` is the bitmap for that bit of ``value - lowest[dimension]``."""

    lowest: np.ndarray
    slices: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> Self:
        min_values = vectors.min(axis=0)
        columns = np.ascontiguousarray((vectors - min_values).T)
        num_bits = max(1, int(columns.max()).bit_length())
        return cls(
            min_values,
            np.stack([pack_bitmap(columns >> bit & 1) for bit in range(num_bits)]),
        )

    def search(
        self, queries: np.ndarray, candidate_mask: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row index and inner product of each query's top-k candidates.

        Ties at the cutoff are broken by row order. Selection is exact for inner products of any
        magnitude, but the returned scores are clipped to ``SCORE_LIMIT``.
        """
        sums = self._weighted_sums(queries)
        above_cutoff, tied = _select_top_k(sums, pack_bitmap(candidate_mask), k)
        tied_query_idx, tied_row_idx = _find_set_bits(tied)
        keep_mask = (
            ranges(0, _popcount(tied)) < (k - _popcount(above_cutoff))[tied_query_idx]
        )
        query_idx, row_idx = np.hstack(
            [
                _find_set_bits(above_cutoff),
                (tied_query_idx[keep_mask], tied_row_idx[keep_mask]),
            ]
        )

        score_bits = (
            sums[:, query_idx, row_idx // 64] >> (row_idx % 64).view(np.uint64) & 1
        )
        # Fall back to arbitrary-precision Python integers if int64 could overflow.
        max_value = 2 ** len(self.slices) - 1
        score_bound = np.abs(queries).astype(float) @ (
            np.abs(self.lowest) + 2.0 * max_value
        )
        dtype = np.int64 if score_bound.max() < 2.0**62 else object
        weights = queries.astype(dtype)
        shifts = np.arange(len(score_bits)).astype(dtype)
        complement_offsets = np.minimum(weights, 0).sum(axis=1) * max_value
        offsets = weights @ self.lowest.astype(dtype) + complement_offsets
        scores = (score_bits.astype(dtype) << shifts[:, None]).sum(axis=0) + offsets[
            query_idx
        ]
        return (
            query_idx,
            row_idx,
            scores.clip(-SCORE_LIMIT, SCORE_LIMIT).astype(np.int64),
        )

    def _weighted_sums(self, queries: np.ndarray) -> np.ndarray:
        """Return the bit-sliced score of every row for every query, minus a per-query offset.

        Multiplication uses shift-and-add. Negative weights use the column's complement,
        ``max_value - value``, so that all terms stay non-negative.
        """
        num_bits, num_dims, num_words = self.slices.shape
        zero_term = np.zeros((num_bits, 1, num_words), np.uint64)
        terms = np.concatenate([self.slices, ~self.slices, zero_term], axis=1)
        term_idx = np.arange(num_dims) + num_dims * (queries < 0)
        weights = np.abs(queries)

        zero_slice = np.zeros((1, len(queries), num_words), np.uint64)
        sums = zero_slice
        for bit in reversed(range(int(weights.max()).bit_length())):
            has_bit = (weights >> bit & 1).astype(bool)
            sums = np.concatenate([zero_slice, sums])
            if max_terms := has_bit.sum(axis=1).max():
                selected_idx = np.sort(np.where(has_bit, term_idx, 2 * num_dims))[
                    :, :max_terms
                ]
                sums = _ripple_carry_add(
                    sums, _tree_sum(terms.take(selected_idx.T, axis=1))
                )
        return sums


def pack_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    return np.pad(packed, [(0, 0), (0, -packed.shape[1] % 8)]).view("<u8")


def _ripple_carry_add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced arrays, propagating the carry along the first axis."""
    if len(left) < len(right):
        left, right = right, left
    result = np.empty((len(left) + 1, *left.shape[1:]), np.uint64)
    carry = result[-1]
    carry[:] = 0
    for bit, left_slice in enumerate(left):
        half_sum = left_slice ^ right[bit] if bit < len(right) else left_slice
        np.bitwise_xor(half_sum, carry, out=result[bit])
        carry &= half_sum
        if bit < len(right):
            carry |= left_slice & right[bit]
    return result if carry.any() else result[:-1]


def _tree_sum(terms: np.ndarray) -> np.ndarray:
    """Sum over the second axis by pairwise reduction, which keeps early bit widths small."""
    unpaired_terms = []
    while half := terms.shape[1] // 2:
        if terms.shape[1] % 2:
            unpaired_terms.append(terms[:, -1])
        terms = _ripple_carry_add(terms[:, :half], terms[:, half : 2 * half])
    total = terms[:, 0]
    for term in unpaired_terms:
        total = _ripple_carry_add(total, term)
    return total


def _select_top_k(
    sums: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bitmaps of the rows above and tied at the top-k cutoff, scanning high bits first."""
    above_cutoff = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in sums[::-1]:
        expanded = above_cutoff | tied & bit_slice
        within_k = (_popcount(expanded) <= k)[:, None]
        above_cutoff = np.where(within_k, expanded, above_cutoff)
        tied = tied & np.where(within_k, ~bit_slice, bit_slice)
    return above_cutoff, tied


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and row index of every set bit, ordered by bitmap and then row."""
    bitmap_idx, word_idx = np.nonzero(bitmaps)
    entry_idx, bit = np.nonzero(
        bitmaps[bitmap_idx, word_idx, None] >> np.arange(64, dtype=np.uint64) & 1
    )
    return bitmap_idx[entry_idx], word_idx[entry_idx] * 64 + bit
