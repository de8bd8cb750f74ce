"""Blocked Bloom filters, one per word length, for pruning candidate single-character edits.

Each word sets a few bits in a single 64-bit block, so a probe costs one memory access; see Putze et
al., "Cache-, Hash- and Space-Efficient Bloom Filters" (WEA 2007). Words use a polynomial hash, so
the hash of any edit can be computed in constant time without building the edited string.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterloom.llm.arrays import lengths_to_offsets, to_byte_buffers, parent_indices

N_CODE_POINTS = 0x110000
BLOCK_BYTES = 8

_BITS_PER_PATTERN = 6
_PATTERN_INDEX_BITS = 16

# The 64-bit golden ratio constant, and the two multipliers of the MurmurHash3 finaliser.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)


def to_code_points(words: pa.Array) -> np.ndarray:
    """Return the Unicode code points of all words as one flat array."""
    return np.frombuffer(
        to_byte_buffers(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )


class FlattenedWords:
    """Words as a flat array of code points, each with its ``word`` index and position (``place``)."""

    def __init__(self, words: pa.Array):
        self.letters = to_code_points(words)
        self.lengths = pc.utf8_length(words).to_numpy()
        self._bounds = lengths_to_offsets(self.lengths)
        self.word = parent_indices(self._bounds)
        self.place = np.arange(len(self.word)) - self._bounds[self.word]
        self._powers = np.full(self.lengths.max() + 1, _HASH_BASE, np.uint64).cumprod()
        self._sums = self._running_sums(self.place + 1)
        self.hashes = np.diff(self._sums[self._bounds])

    def deleted(self, indices: np.ndarray) -> np.ndarray:
        """For each character index, return the hash of its word with that character deleted."""
        word_indices = self.word[indices]
        shifted_sums = self._running_sums(self.place)
        prefix_hashes = self._sums[indices] - self._sums[self._bounds[word_indices]]
        return (
            prefix_hashes
            + shifted_sums[self._bounds[word_indices + 1]]
            - shifted_sums[indices + 1]
        )

    def replaced(self, indices: np.ndarray, code_point: int) -> np.ndarray:
        """For each character index, return the hash of its word with ``code_point`` substituted."""
        delta = np.uint64(code_point) - self.letters[indices]
        return (
            self.hashes[self.word[indices]]
            + delta * self._powers[self.place[indices] + 1]
        )

    def _running_sums(self, exponents: np.ndarray) -> np.ndarray:
        return np.cumulative_sum(
            self.letters * self._powers[exponents], include_initial=True
        )


@dataclass(frozen=True)
class FilterLayout:
    """Block ranges of the filters: word length ``lengths[i]`` uses ``bounds[i]:bounds[i + 1]``."""

    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def for_words(
        cls, counts_by_length: dict[int, int], bits_per_letter: float
    ) -> "FilterLayout":
        """Size the filters for the given number of words of each length.

        Longer words get more bits, since they have more edits and their false positives cost more.
        """
        lengths, counts = (
            np.array(sorted(counts_by_length.items()), np.int64).reshape(-1, 2).T
        )
        n_blocks = np.ceil(lengths * counts * bits_per_letter / (8 * BLOCK_BYTES))
        return cls(lengths, lengths_to_offsets(n_blocks.astype(np.int64)))

    def lengths_in(self, start: int, end: int) -> tuple[int, int]:
        """Return the minimum and maximum word lengths with blocks in ``start:end``."""
        low, high = np.searchsorted(
            self.bounds, [start, min(end, self.bounds[-1]) - 1], "right"
        )
        return int(self.lengths[low - 1]), int(self.lengths[high - 1])

    def filters_of(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the filter index for each length, and whether any word has that length."""
        filter_ids = np.searchsorted(self.lengths, lengths).clip(
            max=len(self.lengths) - 1
        )
        return filter_ids, self.lengths[filter_ids] == lengths

    def locate(
        self, hashes: np.ndarray, filter_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the block index and bit mask for each hash."""
        mixed = _mix_hashes(hashes)
        offsets = (mixed >> _PATTERN_INDEX_BITS).view(np.int64) % np.diff(self.bounds)[
            filter_ids
        ]
        return (
            self.bounds[filter_ids] + offsets,
            _build_bit_patterns()[mixed.astype(np.uint16)],
        )


@dataclass(frozen=True)
class EditFilters:
    """A contiguous slice of a layout's ``blocks``, starting at block index ``first``.

    ``alphabet`` is sorted by descending frequency.
    """

    layout: FilterLayout
    first: int
    blocks: np.ndarray
    alphabet: np.ndarray

    def passing_edits(self, words: FlattenedWords) -> Iterator[tuple[np.ndarray, str]]:
        """Yield (character indices, replacement) for the edits that pass the Bloom filters.

        Each pair of words at edit distance 1 is generated once, in one direction: by deleting the
        first of a run of equal characters, or by replacing a rarer character with a more frequent
        one. Frequent characters therefore have few edits, regardless of the alphabet size.
        """
        shorter_ids, has_shorter = self.layout.filters_of(words.lengths - 1)
        is_run_start = (words.place == 0) | (words.letters != np.roll(words.letters, 1))
        indices = np.flatnonzero(is_run_start & has_shorter[words.word])
        yield indices[
            self.may_hold(words.deleted(indices), shorter_ids[words.word[indices]])
        ], ""

        filter_ids, _ = self.layout.filters_of(words.lengths)
        indices = np.arange(len(words.letters))
        for code_point in self.alphabet.tolist():
            indices = indices[words.letters[indices] != code_point]
            if not len(indices):
                return
            hits = self.may_hold(
                words.replaced(indices, code_point), filter_ids[words.word[indices]]
            )
            yield indices[hits], chr(code_point)

    def may_hold(self, hashes: np.ndarray, filter_ids: np.ndarray) -> np.ndarray:
        """Test membership: true for every word stored in this slice, with few false positives."""
        block_ids, masks = self.layout.locate(hashes, filter_ids)
        block_ids -= self.first
        in_range = (block_ids >= 0) & (block_ids < len(self.blocks))
        return in_range & (self.blocks.take(block_ids, mode="clip") & masks == masks)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    for multiplier in _MIX_MULTIPLIERS:
        hashes = (hashes ^ (hashes >> 33)) * np.uint64(multiplier)
    return hashes ^ (hashes >> 33)


@cache
def _build_bit_patterns() -> np.ndarray:
    hashes = _mix_hashes(
        np.arange(1 << _PATTERN_INDEX_BITS, dtype=np.uint64) + _HASH_BASE
    )
    bits = [np.uint64(1) << ((hashes >> 6 * i) & 63) for i in range(_BITS_PER_PATTERN)]
    return np.bitwise_or.reduce(bits)
