"""Jaccard similarity self-join over one tile of sets, with index-level and answer-level skipping.

See Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (VLDB 2017).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from meterloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)

_UNKNOWN = -1


class SkipJoin:
    """Finds, for each set, the later sets that meet the Jaccard similarity threshold.

    Sets must be sorted by ascending size, and each set's tokens by the same global order.
    """

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray, threshold: Fraction):
        self._above, self._below = threshold.as_integer_ratio()
        self._bounds = bounds
        self._sizes = np.diff(bounds)
        token_order = np.argsort(tokens)
        self._holder_bounds = run_offsets(tokens[token_order])
        self._holders = parent_indices(bounds)[token_order].astype(np.int32)
        self._tokens = np.empty(len(tokens), np.int64)
        self._tokens[token_order] = parent_indices(self._holder_bounds)
        self._marks = np.zeros(len(self._holder_bounds), bool)
        self._index_prefixes(prefix_lengths(self._sizes, threshold))

    def answers(self, query_mask: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the id of each set selected by ``query_mask`` with the ids of its matches.

        A set that matches an earlier one skips the index probe. Its matches are derived from the
        earlier set's overlap counts and the few tokens in which the two differ.
        """
        is_pending = query_mask.copy()
        for source_id in np.flatnonzero(query_mask):
            if not is_pending[source_id]:
                continue
            overlaps = np.full(len(self._sizes), _UNKNOWN)
            candidates = self._probe(source_id)
            overlaps[candidates] = self._count_overlaps(source_id, candidates)
            matches = candidates[
                overlaps[candidates] >= self._needed(source_id, candidates)
            ]
            yield source_id, matches
            for target_id in matches[is_pending[matches]]:
                is_pending[target_id] = False
                yield target_id, self._derive(target_id, source_id, matches, overlaps)

    def _index_prefixes(self, lengths: np.ndarray) -> None:
        """Build an inverted prefix index, with postings blocked by set size, sorted by position."""
        token_indices = concat_ranges(self._bounds[:-1], lengths)
        set_ids = parent_indices(lengths_to_offsets(lengths))
        positions = token_indices - self._bounds[set_ids]
        keys = _composite_key(self._tokens[token_indices], self._sizes[set_ids])
        order = np.lexsort((positions, keys))
        self._block_bounds = run_offsets(keys[order])
        self._block_keys = keys[order][self._block_bounds[:-1]]
        self._entry_keys = _composite_key(
            parent_indices(self._block_bounds), positions[order]
        )
        self._entry_sets = set_ids[order]

    def _probe(self, probe_id: int) -> np.ndarray:
        """Return the later sets that pass the prefix, length and positional filters."""
        size = self._sizes[probe_id]
        prefix = self._set(probe_id)[: size - self._needed(probe_id, probe_id) + 1]
        remaining = size - np.arange(len(prefix))
        max_sizes = remaining * (self._above + self._below) // self._above - size
        block_starts = np.searchsorted(self._block_keys, _composite_key(prefix, size))
        block_ends = np.searchsorted(
            self._block_keys, _composite_key(prefix, max_sizes), "right"
        )
        blocks = concat_ranges(block_starts, block_ends - block_starts)
        starts = self._block_bounds[blocks]
        first_set_ids = self._entry_sets[starts]
        # Once an entry fails the positional filter, the rest of its block can be skipped.
        max_positions = self._sizes[first_set_ids] - self._needed(
            probe_id, first_set_ids
        )
        ends = np.searchsorted(
            self._entry_keys, _composite_key(blocks, max_positions), "right"
        )
        candidates = self._entry_sets[concat_ranges(starts, ends - starts)]
        return np.flatnonzero(np.bincount(candidates[candidates > probe_id]))

    def _derive(
        self,
        target_id: int,
        source_id: int,
        source_matches: np.ndarray,
        overlaps: np.ndarray,
    ) -> np.ndarray:
        """Derive the target set's matches from the source set's overlap counts.

        The target is at least as large as the source, so only added tokens can create new matches.
        """
        overlap_gain = self._count_holders(self._difference(target_id, source_id))
        overlap_loss = self._count_holders(self._difference(source_id, target_id))
        is_candidate = overlap_gain > overlap_loss
        is_candidate[source_matches] = True
        is_candidate[: target_id + 1] = False
        is_candidate &= (
            self._sizes * self._above <= self._sizes[target_id] * self._below
        )
        candidates = np.flatnonzero(is_candidate)
        uncached_ids = candidates[overlaps[candidates] == _UNKNOWN]
        overlaps[uncached_ids] = self._count_overlaps(source_id, uncached_ids)
        target_overlaps = (overlaps + overlap_gain - overlap_loss)[candidates]
        return candidates[target_overlaps >= self._needed(target_id, candidates)]

    def _needed(self, set_id: int, other_ids: np.ndarray | int) -> np.ndarray:
        """Return the minimum overlap each pair of sets needs to meet the threshold."""
        total_size = self._sizes[set_id] + self._sizes[other_ids]
        return -(-total_size * self._above // (self._above + self._below))

    def _count_overlaps(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        if not len(other_ids):
            return other_ids
        sizes = self._sizes[other_ids]
        is_shared = self._held_by(
            set_id, self._tokens[concat_ranges(self._bounds[other_ids], sizes)]
        )
        return np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )

    def _count_holders(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of the given tokens each set contains."""
        starts = self._holder_bounds[tokens]
        set_ids = self._holders[
            concat_ranges(starts, self._holder_bounds[tokens + 1] - starts)
        ]
        return np.bincount(set_ids, minlength=len(self._sizes))

    def _difference(self, set_id: int, other_id: int) -> np.ndarray:
        return self._set(set_id)[~self._held_by(other_id, self._set(set_id))]

    def _held_by(self, set_id: int, tokens: np.ndarray) -> np.ndarray:
        self._marks[self._set(set_id)] = True
        is_member = self._marks[tokens]
        self._marks[self._set(set_id)] = False
        return is_member

    def _set(self, set_id: int) -> np.ndarray:
        return self._tokens[self._bounds[set_id] : self._bounds[set_id + 1]]


def prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return each set's prefix-filter length. Any similar set must share a token in that prefix."""
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    return np.minimum(sizes - min_overlap + 1, sizes)


def _composite_key(major: np.ndarray, minor: np.ndarray | int) -> np.ndarray:
    """Pack ``(major, minor)`` into one integer that preserves the pair's sort order."""
    return (major << 32) + np.minimum(minor, (1 << 32) - 1)
