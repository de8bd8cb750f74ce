"""Word-level sparse suffix trees: suffix sampling and duplicate detection within a subtree.

A *window* is a word n-gram of the minimum duplicate length. Its *anchor* is the position of its
minimizer: the lowest-hash run of words a third as long as the window. Identical windows select the
same anchor and adjacent windows usually share one, so indexing only the suffixes at anchors still
finds every duplicate.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from meterloom.llm.arrays import parent_indices, run_offsets
from meterloom.llm.tokens import SpanHasher, split_words

_POSITION_MASK = np.uint64((1 << 32) - 1)


def prefix_lengths(window_words: int) -> list[int]:
    """Return the increasing prefix lengths used to split oversized groups."""
    return sorted({max(thirds * window_words // 3, 1) for thirds in (1, 2, 3)})


class TokenWindows:
    """Sliding windows over a batch of texts, with each window's start, text index and anchor."""

    def __init__(self, texts: pa.Array, length: int):
        self.length = length
        self.words = split_words(texts)
        self.starts, offsets = self.words.windows(length)
        self.texts = parent_indices(offsets)
        self._hash = SpanHasher(self.words.hashes())
        self.anchors = self._find_anchors(prefix_lengths(length)[0])

    def prefixes(self, n_words: int) -> np.ndarray:
        """Hash the ``n_words`` words starting at each window's anchor.

        Identical windows must map to the same group, so the hash uses only words inside the window.
        A prefix that reaches the window's end is extended with the words before the anchor.
        """
        prefix_starts = np.minimum(self.anchors, self.starts + self.length - n_words)
        return self._hash(prefix_starts, n_words).view(np.int64)

    def _find_anchors(self, n_words: int) -> np.ndarray:
        positions = np.arange(max(len(self.words.codes) - n_words + 1, 0))
        minimizers = self._hash(positions, n_words) & ~_POSITION_MASK | positions.view(
            np.uint64
        )
        width, n_candidates = 1, self.length - n_words + 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width += step
        return (minimizers[self.starts] & _POSITION_MASK).view(np.int64)


@dataclass(frozen=True)
class Subtree:
    """A suffix tree stored as an inverse suffix array and a longest common prefix (LCP) array.

    ``branch_depths[i]`` is the depth of the lowest common ancestor of leaves ``i - 1`` and ``i``.
    """

    leaf_of: np.ndarray
    branch_depths: np.ndarray

    @classmethod
    def build(
        cls, symbols: np.ndarray, suffix_starts: np.ndarray, max_depth: int
    ) -> "Subtree":
        """Build a tree of the suffixes at ``suffix_starts``, truncated to ``max_depth`` symbols."""
        padded = np.pad(symbols, (0, max_depth), constant_values=-1)
        paths = sliding_window_view(padded, max_depth)[suffix_starts]
        order = np.argsort(
            paths.view(f"V{paths.itemsize * max_depth}").ravel(), kind="stable"
        )
        paths = paths[order]
        mismatches = paths[1:] != paths[:-1]
        lcp_lengths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), max_depth
        )
        return cls(np.argsort(order), np.append(0, lcp_lengths))

    def nodes(self, suffixes: np.ndarray, depth: int) -> np.ndarray:
        """Return the id of the shallowest node at least ``depth`` deep on each suffix's path."""
        return np.cumsum(self.branch_depths < depth)[self.leaf_of[suffixes]]


def min_doc_id_per_window(windows: TokenWindows, doc_ids: np.ndarray) -> np.ndarray:
    """Return, for each window, the minimum id among texts containing the same word sequence.

    Suffixes below an internal node of depth ``d`` share their first ``d`` words. They match on a
    whole window if they also share its remaining words before the anchor, which is checked with a
    tree of the reversed text. Words are compared exactly, not by hash.
    """
    symbols = windows.words.codes
    length = windows.length
    anchors, suffix_indices = np.unique(windows.anchors, return_inverse=True)
    forward = Subtree.build(symbols, anchors, length)
    backward = Subtree.build(symbols[::-1], len(symbols) - anchors, length)

    min_doc_ids = doc_ids[windows.texts]
    depths = (windows.starts + length - windows.anchors).astype(
        np.min_scalar_type(length)
    )
    depth_order = np.argsort(depths, kind="stable")
    for start, end in pairwise(run_offsets(depths[depth_order])):
        window_indices = depth_order[start:end]
        depth = int(depths[window_indices[0]])
        suffixes = suffix_indices[window_indices]
        match_keys = forward.nodes(suffixes, depth) << 32 | backward.nodes(
            suffixes, length - depth
        )
        order = np.argsort(match_keys)
        window_indices = window_indices[order]
        offsets = run_offsets(match_keys[order])
        group_min_ids = np.minimum.reduceat(min_doc_ids[window_indices], offsets[:-1])
        min_doc_ids[window_indices] = np.repeat(group_min_ids, np.diff(offsets))
    return min_doc_ids
