"""Plan sequence packing from a histogram of piece lengths.

Sequences with the same layout share a pattern, so plan size depends on sequence capacity and is
largely independent of the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PackingPattern:
    """A layout shared by ``n_sequences`` sequences, with ``pieces[length]`` pieces of each length."""

    pieces: Counter
    n_sequences: int
    n_tokens: int


class SumIndex:
    """An index of the remaining pieces by the sums of up to three lengths.

    ``_ways[n][total]`` counts the ordered ``n``-tuples of available lengths that sum to ``total``.
    It is indexed directly by sum, so one lookup tells whether a gap can be filled exactly.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        is_available = (self.counts > 0).astype(np.int64)
        self._ways = [np.eye(1, capacity + 1, dtype=np.int64)[0], is_available]
        for _ in (2, 3):
            self._ways.append(np.convolve(self._ways[-1], is_available)[: capacity + 1])

    def complement(self, gap: int, taken: Counter) -> Counter | None:
        """Find the fewest available pieces (up to three) that fill ``gap``, excluding ``taken``."""
        for n_pieces in range(4):
            for lengths in self._choices(gap, n_pieces, 1):
                if self.n_available(taken + Counter(lengths)):
                    return Counter(lengths)
        return None

    def longest_within(self, gap: int, taken: Counter) -> int | None:
        lengths = np.flatnonzero(self.counts[: gap + 1])[::-1]
        return next(
            (int(length) for length in lengths if self.counts[length] > taken[length]),
            None,
        )

    def n_available(self, pieces: Counter) -> int:
        """Return how many copies of this combination the remaining pieces can supply."""
        return int(min(self.counts[length] // n for length, n in pieces.items()))

    def consume(self, pieces: Counter, n_copies: int) -> None:
        for length, n in pieces.items():
            self.counts[length] -= n * n_copies
            if not self.counts[length]:
                self._forget(length)

    def _choices(
        self, total: int, n_pieces: int, min_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield ascending lengths that sum to ``total``, balanced splits first to save short pieces."""
        if not self._ways[n_pieces][total]:
            return
        if n_pieces < 2:
            yield (total,) * n_pieces
            return
        first_lengths = np.arange(total // n_pieces, min_length - 1, -1)
        is_feasible = (
            self._ways[1][first_lengths]
            * self._ways[n_pieces - 1][total - first_lengths]
            > 0
        )
        for first in first_lengths[is_feasible].tolist():
            for rest in self._choices(total - first, n_pieces - 1, first):
                yield first, *rest

    def _forget(self, length: int) -> None:
        """Remove from the index all tuples that use ``length`` one, two or three times."""
        for n_pieces, coefficients in ((1, [1]), (2, [2, 1]), (3, [3, 3, 1])):
            for n_uses, coefficient in enumerate(coefficients, start=1):
                affected_counts = self._ways[n_pieces][n_uses * length :]
                affected_counts -= (
                    coefficient * self._ways[n_pieces - n_uses][: len(affected_counts)]
                )


def plan_sequences(counts: dict[int, int], capacity: int) -> list[PackingPattern]:
    """Fill sequences exactly where possible, and pack the remainder with best-fit decreasing.

    When short pieces are scarce, using several for one gap can leave long pieces unpaired. A second
    plan therefore fills gaps with single pieces only, and is chosen if it needs fewer sequences.
    """
    plans = (
        _build_plan(counts, capacity, fill_fn)
        for fill_fn in (_fill_exactly, _fill_with_complement)
    )
    return min(plans, key=lambda plan: sum(pattern.n_sequences for pattern in plan))


def _build_plan(
    counts: dict[int, int], capacity: int, fill_fn: Callable
) -> list[PackingPattern]:
    index = SumIndex(counts, capacity)
    exact_patterns, residuals = [], {}
    for longest in sorted(counts, reverse=True):
        while index.counts[longest]:
            pieces = fill_fn(index, longest, capacity)
            if pieces:
                exact_patterns.append(
                    PackingPattern(pieces, index.n_available(pieces), capacity)
                )
                index.consume(pieces, exact_patterns[-1].n_sequences)
            else:
                residuals[longest] = int(index.counts[longest])
                index.consume(Counter([longest]), residuals[longest])
    return exact_patterns + best_fit_decreasing(residuals, capacity)


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[PackingPattern]:
    """Put each piece, longest first, into the fullest sequence that has room for it."""

    def remaining_capacity(pattern: PackingPattern) -> int:
        return capacity - pattern.n_tokens

    patterns = [PackingPattern(Counter(), sum(counts.values()), 0)]
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            best_fit = patterns.pop(
                bisect_left(patterns, length, key=remaining_capacity)
            )
            n_per_sequence = min(remaining_capacity(best_fit) // length, n_remaining)
            n_filled = min(best_fit.n_sequences, n_remaining // n_per_sequence)
            pieces = best_fit.pieces + Counter({length: n_per_sequence})
            insort(
                patterns,
                PackingPattern(
                    pieces, n_filled, best_fit.n_tokens + n_per_sequence * length
                ),
                key=remaining_capacity,
            )
            if n_unchanged := best_fit.n_sequences - n_filled:
                insort(
                    patterns,
                    PackingPattern(best_fit.pieces, n_unchanged, best_fit.n_tokens),
                    key=remaining_capacity,
                )
            n_remaining -= n_per_sequence * n_filled
    return [pattern for pattern in patterns if pattern.pieces]


def _fill_exactly(index: SumIndex, longest: int, capacity: int) -> Counter | None:
    """Start with one piece and greedily add long pieces until the gap can be filled exactly."""
    taken = Counter([longest])
    gap = capacity - longest
    while (complement := index.complement(gap, taken)) is None:
        length = index.longest_within(gap // 2, taken)
        if length is None:
            return None
        taken[length] += 1
        gap -= length
    return taken + complement


def _fill_with_complement(
    index: SumIndex, longest: int, capacity: int
) -> Counter | None:
    pieces = Counter(filter(None, [longest, capacity - longest]))
    return pieces if index.n_available(pieces) else None
