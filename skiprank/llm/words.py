"""Vectorised tokenization and hashing of words and word shingles within a task.

A word is a run of letters, combining marks and digits in any script. Text is case-folded, and null
is treated as an empty string.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skiprank.llm.arrays import (
    GOLDEN_GAMMA,
    slice_by_budget,
    ranges,
    find_runs,
    splitmix64,
    start_offsets,
)

# The major Unicode category of each code point. There are no letters beyond the end of the table.
_UNICODE_CATEGORIES = np.array(
    [unicodedata.category(chr(code))[0] for code in range(0x34000)], "S1"
)
_IS_WORD_CHAR = np.isin(_UNICODE_CATEGORIES, [b"L", b"M", b"N"])
_IS_LETTER = np.isin(_UNICODE_CATEGORIES, [b"L", b"M"])

# Process texts in chunks small enough that temporary arrays roughly fit in the CPU cache.
_PORTION_BYTES = 2**18
_MIN_TEXT_BYTES = 2**10
_SHINGLE_BITS = 52


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[slice, list[str]]]:
    """Yield the texts in small chunks, as (row slice, list of strings) pairs."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    for row_slice in slice_by_budget(sizes + _MIN_TEXT_BYTES, _PORTION_BYTES):
        yield row_slice, texts[row_slice].fill_null("").to_pylist()


def letter_code_points(text: str) -> np.ndarray:
    """Return the code points of the text's letters, with one zero around and between their runs."""
    codes = _code_points(f" {text.casefold()} ")
    is_letter = _IS_LETTER.take(codes, mode="clip")
    keep_mask = is_letter.copy()
    keep_mask[0] = True
    keep_mask[1:] |= is_letter[:-1]
    return (codes * is_letter)[keep_mask]


class TokenizedTexts:
    """The words of a batch of texts, flattened in order. ``counts`` has each text's word count."""

    def __init__(self, texts: Sequence[str]):
        casefolded = [text.casefold() for text in texts]
        codes = _code_points(" ".join(["", *casefolded, ""]))
        in_word = _IS_WORD_CHAR.take(codes, mode="clip")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        text_ends = np.cumsum([len(text) + 1 for text in casefolded])
        self.counts = np.diff(np.searchsorted(boundaries[::2], text_ends), prepend=0)
        self._lengths = boundaries[1::2] - boundaries[::2]
        positional_codes = codes[in_word] | (
            ranges(0, self._lengths).view(np.uint64) << 21
        )
        self._sums = np.zeros(len(positional_codes) + 1, np.uint64)
        np.cumsum(splitmix64(positional_codes), out=self._sums[1:])

    def hashes(self, max_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_length`` characters."""
        starts = start_offsets(self._lengths)
        return (
            self._sums[starts + self._lengths.clip(0, max_length)] - self._sums[starts]
        )


@dataclass(frozen=True)
class WeightedSets:
    """Weighted sets in sparse COO format: set ``owner`` contains ``element`` with ``weight``."""

    count: int
    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    @classmethod
    def of_shingles(cls, texts: Sequence[str], width: int) -> Self:
        """Count the shingles of ``width`` words in each text of a single chunk.

        A text with fewer words yields one shingle, and a text with no words yields none.
        """
        words = TokenizedTexts(texts)
        hashes, word_counts = words.hashes(), words.counts
        # Pad with zeros between texts so that no shingle crosses a text boundary.
        text_starts = start_offsets(word_counts + width)
        padded = np.zeros(len(hashes) + width * (len(texts) + 1), np.uint64)
        padded[ranges(text_starts, word_counts)] = hashes
        rolling_hashes = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            rolling_hashes = (
                rolling_hashes * GOLDEN_GAMMA + padded[shift : shift - width]
            )

        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        shingles = splitmix64(rolling_hashes[ranges(text_starts, shingle_counts)]) >> (
            64 - _SHINGLE_BITS
        )
        text_idx = np.repeat(np.arange(len(texts), dtype=np.uint64), shingle_counts)
        packed_keys = np.sort(text_idx << _SHINGLE_BITS | shingles)
        run_starts, weights = find_runs(packed_keys)
        set_idx, elements = np.divmod(packed_keys[run_starts], 2**_SHINGLE_BITS)
        return cls(len(texts), set_idx.view(np.int64), elements, weights)

    def totals(self) -> np.ndarray:
        return np.bincount(self.owner, self.weight, self.count)

    def units(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand integer weights into one set index and hash per unit of weight.

        The Jaccard similarity of the expanded sets equals the weighted Jaccard of the originals.
        """
        hash_offsets = ranges(0, self.weight).view(np.uint64) * GOLDEN_GAMMA
        return (
            np.repeat(self.owner, self.weight),
            np.repeat(self.element, self.weight) + hash_offsets,
        )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
