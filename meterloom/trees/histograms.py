"""The array steps of a tree whose rows lie in many tasks."""

import gc
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from typing import NamedTuple

import numpy as np

# Enough to repay the start of an array step, and few enough for buffers to be reused.
_ROWS_PER_CHUNK = 131_072


class Block(NamedTuple):
    """The rows of partition ``number``, or a piece of them. ``bins`` has a line per feature."""

    number: int
    bins: np.ndarray
    label: np.ndarray
    prediction: np.ndarray

    def pieces(self, n_rows: int = _ROWS_PER_CHUNK) -> Iterator["Block"]:
        """The rows in order, in pieces that a task adds up while the next are on their way."""
        for start in range(0, len(self.label), n_rows):
            yield Block(
                self.number,
                *(one[..., start : start + n_rows].copy() for one in self[1:]),
            )


class Node(NamedTuple):
    """The count, sum and sum of squares of a node's targets, and its cut if it has one."""

    totals: list[float]
    gain: float = 0.0
    feature: int = 0
    last_left_bin: int = 0

    @property
    def is_cut(self) -> bool:
        return self.gain > 0

    @property
    def is_pure(self) -> bool:
        return abs(variance(*self.totals)) < np.finfo(float).eps

    @property
    def mean(self) -> float:
        return self.totals[1] / self.totals[0]


# The root is number 1, and the children of n are 2n and 2n + 1.
Tree = dict[int, Node]

# A node's number, with a block's number and its totals for each feature and bin.
Histogram = tuple[int, tuple[int, np.ndarray]]


def variance(count, total, squares):
    """The variance of values with these totals, which may be numbers or arrays."""
    return (squares - total * total / count) / count


def add_tree(tree: Tree, weight: float, block: Block) -> Block:
    """The block with one more tree in its predictions."""
    values = np.zeros(max(tree) + 1)
    values[list(tree)] = [node.mean * weight for node in tree.values()]
    return block._replace(
        prediction=block.prediction + values.take(_assign_leaves(tree, block.bins))
    )


@dataclass(frozen=True)
class LevelwiseTreeConfig:
    """How a tree on ``factor`` times the residual is grown. ``n_cuts`` is given per feature."""

    n_cuts: Sequence[int]
    max_depth: int
    min_rows: int
    factor: float

    def draft(
        self,
        tree: Tree,
        growing: Sequence[int],
        estimate: Callable[[Tree, list[int]], bytes],
    ) -> Tree:
        """The tree with the likely cuts below its growing leaves, down to the last level but one.

        ``estimate`` gives the ``rough_sum`` of all tasks' ``add_up_roughly``. Of two siblings it is
        asked only for the smaller, and the other gets what remains of their parent.
        """
        draft, parents, asked = dict(tree), {}, growing
        while asked := list(filter(self._has_growing_children, asked)):
            totals = _decompress_totals(estimate(draft, asked)).reshape(
                len(asked), len(self.n_cuts), -1
            )
            found = dict(zip(asked, totals))
            if parents:
                found |= {
                    number ^ 1: parents[number // 2] - found[number] for number in asked
                }
            parents, asked = found, []
            for number, both in found.items():
                draft |= self._cut(
                    number, np.stack([both.real, both.imag, 0 * both.real])
                )
                if draft[number].is_cut:
                    asked.append(
                        min(_children(number), key=lambda one: draft[one].totals[0])
                    )
        return draft

    def add_up_roughly(
        self, tree: Tree, asked: Sequence[int], pieces: Iterable[Block]
    ) -> Iterator[bytes]:
        """Per asked leaf, feature and bin: a task's count, and its residuals as imaginary part."""
        _freeze_worker_gc()
        totals = np.zeros(
            (len(asked), len(self.n_cuts), max(self.n_cuts) + 1), dtype=complex
        )
        for piece in pieces:
            leaves = _assign_leaves(tree, piece.bins)
            residual = piece.label - piece.prediction
            for number, lines in zip(asked, totals):
                bins, own = piece.bins, residual
                if number > 1:
                    rows = (leaves == number).nonzero()[0]
                    bins = bins.take(rows, axis=1, mode="wrap")
                    own = own.take(rows)
                _accumulate_histograms(lines, 0, bins, _pack_complex(1, own))
        yield _compress_totals(totals)

    def add_up(
        self, draft: Tree, growing: Sequence[int], pieces: Iterable[Block]
    ) -> Iterator[Histogram]:
        """Each block's histogram for the growing leaves and for all nodes drafted below them."""
        _freeze_worker_gc()
        numbers = list(growing)
        for number in sorted(draft):
            if number // 2 in numbers:
                numbers.append(number)
        for block_no, block in groupby(pieces, key=lambda piece: piece.number):
            totals = self._add_up_block(
                draft, {number.bit_length() for number in numbers}, block
            )
            yield from (
                (number, (block_no, totals[:, :, number].copy())) for number in numbers
            )

    def _add_up_block(
        self, tree: Tree, levels: set[int], pieces: Iterable[Block]
    ) -> np.ndarray:
        n_bins = max(self.n_cuts) + 1
        numbers = range(max(tree, default=1) + 1)
        shape = len(self.n_cuts), len(numbers) * n_bins
        # The rows of a leaf above a level count there for number 0, which no node has.
        above = [
            [_get_ancestor(number, level) * n_bins for number in numbers]
            for level in levels
        ]
        first_cells = np.array(above, dtype=np.min_scalar_type(shape[1]))
        counts = np.zeros(shape)
        sums = np.zeros(shape, dtype=complex)
        for piece in pieces:
            target = self.factor * (piece.label - piece.prediction)
            leaves = _assign_leaves(tree, piece.bins)
            both = _pack_complex(target, target * target)
            _accumulate_histograms(
                counts, leaves.astype(first_cells.dtype) * n_bins, piece.bins, 1.0
            )
            for first_cell in first_cells.take(leaves, axis=1, mode="wrap"):
                _accumulate_histograms(sums, first_cell, piece.bins, both)
        totals = np.stack([counts, sums.real, sums.imag]).reshape(
            3, shape[0], -1, n_bins
        )
        for number in reversed(numbers[2:]):
            totals[0, :, number // 2] += totals[0, :, number]
        return totals

    def choose_cuts(
        self,
        tree: Tree,
        growing: Sequence[int],
        merged: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[tuple[Tree, list[int]]]:
        """The tree with the best cuts as far as the draft was right, and the leaves left growing.

        A drafted node serves for any node with the same rows, whichever cut has set them apart.
        """
        _freeze_worker_gc()
        tree = dict(tree)
        histograms = dict(merged)
        left_growing = []
        drafted_as = {number: number for number in growing}
        while drafted_as:
            number, drafted = drafted_as.popitem()
            tree |= self._cut(
                number, histograms[drafted], tree[number].totals if tree else None
            )
            if not (
                (node := tree[number]).is_cut and self._has_growing_children(number)
            ):
                continue
            below = histograms.keys() & _children(drafted)
            by_sides = {_count_split_rows(node, histograms[one]): one for one in below}
            n_left, n_right = _count_split_rows(node, histograms[drafted])
            for child, sides in zip(_children(number), [(n_left, 0), (0, n_right)]):
                if tree[child].is_pure:
                    continue
                if sides in by_sides:
                    drafted_as[child] = by_sides[sides]
                else:
                    left_growing.append(child)
        yield tree, left_growing

    def _cut(
        self, number: int, histogram: np.ndarray, totals: list[float] | None = None
    ) -> Tree:
        """A leaf with its best cut, and its children if it gains by that."""
        left = histogram.cumsum(axis=2)
        right = left[:, :, -1:] - left
        first_varying = np.argmax(np.array(self.n_cuts) > 0)
        totals = totals or (left + right)[:, first_varying, 0].tolist()
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = variance(*totals) - left[0] / totals[0] * variance(*left)
            gains -= right[0] / totals[0] * variance(*right)
        gains[np.minimum(left[0], right[0]) < self.min_rows] = 0
        feature, last_bin = divmod(int(gains.argmax()), gains.shape[1])
        node = Node(totals, gains.item(feature, last_bin), feature, last_bin)
        children = [Node(side[:, feature, last_bin].tolist()) for side in (left, right)]
        return {number: node} | dict(
            zip(_children(number), children if node.is_cut else [])
        )

    def _has_growing_children(self, number: int) -> bool:
        return number.bit_length() < self.max_depth


def rough_sum(one: bytes, other: bytes) -> bytes:
    """Two results of ``add_up_roughly`` as one."""
    return _compress_totals(_decompress_totals(one) + _decompress_totals(other))


def merge_blocks(added: Iterable[Histogram]) -> Iterator[tuple[int, np.ndarray]]:
    """Each node's histogram over all blocks, which are added in their order."""
    _freeze_worker_gc()
    ordered = sorted(added, key=lambda one: (one[0], one[1][0]))
    for number, parts in groupby(ordered, key=lambda one: one[0]):
        yield number, sum(totals for _, (_, totals) in parts)


def _compress_totals(totals: np.ndarray) -> bytes:
    """The totals in single precision. Like bytes of all numbers go together, to pack better."""
    return zlib.compress(
        totals.astype(np.complex64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_totals(compressed: bytes) -> np.ndarray:
    by_number = np.frombuffer(zlib.decompress(compressed), np.uint8).reshape(8, -1).T
    return by_number.ravel().view(np.complex64).astype(complex)


def _children(number: int) -> tuple[int, int]:
    return 2 * number, 2 * number + 1


def _get_ancestor(number: int, level: int) -> int:
    """The node of that level, from 1, on the way to ``number``; 0 if the way ends before."""
    return number >> number.bit_length() - level if number.bit_length() >= level else 0


def _count_split_rows(cut: Node, histogram: np.ndarray) -> tuple[float, float]:
    """How many of a histogram's rows the cut sends to the left and to the right."""
    counts = histogram[0, cut.feature]
    first_right = cut.last_left_bin + 1
    return counts[:first_right].sum(), counts[first_right:].sum()


def _pack_complex(real: np.ndarray | float, imaginary: np.ndarray) -> np.ndarray:
    """A complex number carries two values through a single addition."""
    both = np.empty(len(imaginary), dtype=complex)
    both.real, both.imag = real, imaginary
    return both


def _accumulate_histograms(
    lines: np.ndarray,
    first_cell: np.ndarray | int,
    bins: np.ndarray,
    values: np.ndarray | float,
) -> None:
    """Add each row's value, in order, to its bin in every feature's line."""
    for line, column in zip(lines, bins):
        np.add.at(line, (first_cell + column).astype(np.intp), values)


@cache
def _freeze_worker_gc() -> None:
    """Once in a worker's life, exempt its imported modules from garbage collection.

    A worker collects after every task, and going through them takes longer than a level does.
    """
    gc.collect()
    gc.freeze()


def _assign_leaves(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """The number of each row's leaf."""
    leaves = np.ones(bins.shape[1], dtype=np.min_scalar_type(max(tree, default=1)))
    for number, node in sorted(tree.items()):
        if node.is_cut:
            goes_right = (bins[node.feature] > node.last_left_bin).view(np.uint8)
            leaves += (leaves == number).view(np.uint8) * (
                goes_right + leaves.dtype.type(number)
            )
    return leaves
