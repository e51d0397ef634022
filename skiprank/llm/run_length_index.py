"""Run-length compressed Burrows-Wheeler indexes, and matching statistics against them.

Of the transform only the runs are kept, and of the suffix array only the two ends of each run
(Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs
Bounded Space", 2020). A pattern is streamed from right to left. Where its next byte is not the one
that precedes the current suffix, the match moves to the nearest run of that byte above or below,
whichever shares more with it (Boucher et al., "PHONI", 2021).

One object holds many independent indexes side by side, each on its own *shelf*, so that NumPy can
build them together and advance all patterns in step.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skiprank.llm.arrays import run_start_mask, ranges, find_runs, start_offsets

# A symbol is a byte plus one, the separator between two strings, or zero at the end of a shelf.
_SYMBOL_BITS = 9
_SEPARATOR = 257
_NO_ROW = -1


@dataclass(frozen=True)
class PartitionedStrings:
    """Byte strings as ranges of ``data``, each assigned to a shelf."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    shelves: np.ndarray


@dataclass(frozen=True)
class RunLengthIndex:
    """The runs in order of shelf, symbol and first row, between two that match nothing.

    A row is a suffix's place in sorted order. ``keys`` holds ``label * len(text) + first row``,
    where a label is a shelf and a symbol. ``steps`` is what to add to a row of the run to reach the
    suffix that begins one symbol earlier, and ``heads`` and ``tails`` are the text positions of the
    run's first and last suffix.
    """

    text: np.ndarray
    keys: np.ndarray
    last_rows: np.ndarray
    steps: np.ndarray
    heads: np.ndarray
    tails: np.ndarray

    @classmethod
    def build(cls, strings: PartitionedStrings) -> Self:
        """Index strings that come in the order of their shelves, numbered from 0."""
        lengths = strings.lengths
        size = int(lengths.sum()) + len(lengths)
        # Padding lets any two suffixes be compared over the length of the longest string.
        text = np.zeros(size + lengths.max(initial=0) + 8, np.int16)
        content = strings.data[ranges(strings.starts, lengths)]
        starts = start_offsets(lengths + 1)
        text[ranges(starts, lengths)] = content.astype(np.int16) + 1
        text[starts[~run_start_mask(strings.shelves)] - 1] = _SEPARATOR
        shelves = np.repeat(strings.shelves, lengths + 1)
        suffixes, row_of = _build_suffix_array(text, shelves)

        transform = shelves[suffixes] << _SYMBOL_BITS | text[suffixes - 1]
        first, length = find_runs(transform)
        order = np.argsort(transform[first], kind="stable")
        first, last = first[order], (first + length - 1)[order]
        heads = suffixes[first]
        keys = np.concatenate([[-1], transform[first] * len(text) + first, [2**62]])
        columns = last, row_of[heads - 1] - first, heads, suffixes[last]
        return cls(text, keys, *(np.pad(column, 1) for column in columns))

    @property
    def run_count(self) -> int:
        return len(self.keys) - 2

    def matching_statistics(self, patterns: PartitionedStrings) -> np.ndarray:
        """At [pattern, i], the length of the longest prefix of ``pattern[i:]`` on its shelf."""
        count, rows = len(patterns.starts), len(self.text)
        statistics = np.zeros((patterns.lengths.max(initial=0), count), np.int32)
        # Per pattern a suffix, as row and as text position, that shares ``length`` symbols with it.
        row = np.full(count, _NO_ROW)
        position, length = np.zeros((2, count), np.int64)
        first_label = (patterns.shelves << _SYMBOL_BITS) + 1
        for offset in reversed(range(len(statistics))):
            begun = patterns.lengths > offset
            base = (
                first_label + patterns.data.take(patterns.starts + offset, mode="clip")
            ) * rows
            run = np.searchsorted(self.keys, base + row, "right") - 1
            extends = begun & (self.keys[run] >= base) & (row <= self.last_rows[run])

            if len(lost := np.flatnonzero(begun & ~extends)):
                nearest = np.stack([run[lost], run[lost] + 1])
                first_rows = self.keys[nearest] - base[lost]
                samples = np.stack([self.tails[nearest[0]], self.heads[nearest[1]]])
                common = self._common_lengths(position[lost], samples, length[lost])
                common[(first_rows < 0) | (first_rows >= rows)] = -1
                below = common[1] > common[0]
                run[lost] += below
                row[lost] = np.where(below, first_rows[1], self.last_rows[nearest[0]])
                position[lost] = np.where(below, samples[1], samples[0])
                length[lost] = common.max(axis=0)
                extends[lost] = length[lost] >= 0

            row = np.where(extends, row + self.steps[run], _NO_ROW)
            position = (position - 1) * extends
            statistics[offset] = length = (length + 1) * extends
        return statistics.T

    def _common_lengths(
        self, own: np.ndarray, others: np.ndarray, most: np.ndarray
    ) -> np.ndarray:
        """How many symbols, up to ``most``, the suffixes at these positions have in common."""
        windows = sliding_window_view(self.text, most.max() + 1)
        differs = windows[own] != windows[others]
        differs[:, np.arange(len(own)), most] = True
        return differs.argmax(axis=2)


def _build_suffix_array(
    text: np.ndarray, shelves: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array, shelf by shelf, and its inverse.

    It is built by prefix doubling, in which each round sorts only the suffixes that still tie.
    """
    size = len(shelves)
    depth = min(6, (63 - int(shelves.max(initial=0)).bit_length()) // _SYMBOL_BITS)
    keys = shelves
    for shift in range(depth):
        keys = keys << _SYMBOL_BITS | text[shift : shift + size]
    suffixes, tied = np.arange(size), np.arange(size)
    row_of = np.full(size + 1, -1)
    while len(tied):
        order = np.argsort(keys, kind="stable")
        suffixes[tied] = positions = suffixes[tied[order]]
        first, length = find_runs(keys[order])
        row_of[positions] = np.repeat(tied[first], length)
        still_tied = np.repeat(length > 1, length)
        tied = tied[still_tied]
        positions = positions[still_tied]
        keys = (
            row_of[positions] * (size + 1) + row_of[np.minimum(positions + depth, size)]
        )
        depth *= 2
    return suffixes, row_of
