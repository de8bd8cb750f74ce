"""Isolation forest training and anomaly scoring (Liu, Ting and Zhou, 2008)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from meterloom.trees.ensemble import NO_NODE, Ensemble, build_node_table

# (row, tree) pairs per scoring batch; small enough for the working arrays to fit in the CPU cache.
_SCORING_BATCH_CELLS = 8_192


class FittedIsolationForest:
    """An isolation forest grown level-wise across all trees and stored as flat level-order arrays.

    Each tree uses its own row sample. Nodes split on a random non-constant feature at a uniformly
    sampled threshold, until their rows are identical or they reach the depth of a balanced tree.
    """

    def __init__(self, rows: np.ndarray, n_trees: int, max_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        n_samples = min(max_samples, len(rows))
        self._n_trees = n_trees
        self._depth = (n_samples - 1).bit_length()
        samples = [
            rng.choice(len(rows), n_samples, replace=False) for _ in range(n_trees)
        ]

        # Sampled rows are never reordered; ``node`` tracks their node in the current level. Rows
        # that have reached a leaf are assigned to a sentinel node after the last one.
        flat_rows = rows.astype(float).ravel()
        offsets = np.concatenate(samples) * rows.shape[1]
        tree = np.arange(n_trees)
        sizes = np.full(n_trees, n_samples)
        node, levels = tree.repeat(n_samples), []
        while len(tree) and len(levels) < self._depth:
            ranks = rng.random((len(tree), rows.shape[1]))
            feature, low, high, value = _select_split_feature(
                flat_rows, offsets, node, sizes, ranks
            )
            threshold = low + rng.random(len(tree)) * (high - low)
            is_split = high > low
            threshold = np.where(
                is_split, np.where(threshold < high, threshold, low), np.inf
            )
            levels.append((tree, feature, threshold, is_split, sizes))

            tree = tree[is_split].repeat(2)
            left = np.append(
                np.where(is_split, 2 * is_split.cumsum() - 2, len(tree)), len(tree)
            )
            goes_right = value > np.append(threshold, np.inf)[node]
            node = left[node]
            node += goes_right
            sizes = np.bincount(node)[: len(tree)]
        zeros = np.zeros_like(tree)
        levels.append((tree, zeros, zeros + np.inf, zeros > 0, sizes))

        columns = map(np.concatenate, zip(*levels))
        self._tree, self._feature, self._threshold, self._splits, self._sizes = columns
        first_child = n_trees + 2 * self._splits.cumsum() - 2
        self._left = np.where(self._splits, first_child, np.arange(len(first_child)))
        depths = np.arange(len(levels)).repeat([len(level[0]) for level in levels])
        self._paths = (
            depths + expected_path_length(np.arange(1, n_samples + 1))[self._sizes - 1]
        )

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores, equivalent to ``compute_isolation_scores`` on ``nodes``."""
        expected_total = self._paths[: self._n_trees].sum()
        if not expected_total:
            return np.full(len(rows), 0.5)
        step = max(1, _SCORING_BATCH_CELLS // self._n_trees)
        totals = np.empty(len(rows))
        for start in range(0, len(rows), step):
            batch = rows[start : start + step]
            flat_rows = batch.ravel()
            offsets = np.arange(0, batch.size, batch.shape[1]).repeat(self._n_trees)
            node = np.tile(np.arange(self._n_trees), len(batch))
            for _ in range(self._depth):
                goes_right = (
                    flat_rows[offsets + self._feature[node]] > self._threshold[node]
                )
                node = self._left[node]
                node += goes_right
            totals[start : start + step] = (
                self._paths[node].reshape(len(batch), -1).sum(axis=1)
            )
        return np.exp2(-totals / expected_total)

    def nodes(self, features: Sequence[str]) -> pa.Table:
        """Return the node table, with nodes numbered in level order within each tree."""
        order = self._tree.argsort(kind="stable")
        counts = np.bincount(self._tree)
        node_ids = np.empty_like(order)
        node_ids[order] = np.arange(len(order)) - (counts.cumsum() - counts).repeat(
            counts
        )
        left_node = np.where(self._splits, node_ids[self._left], NO_NODE)
        layout = (self._tree, node_ids, self._feature, self._threshold, left_node)
        return build_node_table(features, *layout, n_rows=self._sizes.astype(np.int32))


def fit_isolation_forest(
    rows: np.ndarray, features: Sequence[str], n_trees: int, max_samples: int, seed: int
) -> pa.Table:
    """Train a ``FittedIsolationForest`` and return its node table."""
    return FittedIsolationForest(rows, n_trees, max_samples, seed).nodes(features)


def compute_isolation_scores(
    rows: np.ndarray, nodes: pa.Table, features: Sequence[str]
) -> np.ndarray:
    """Return anomaly scores in (0, 1]. A shorter mean path length gives a higher score."""
    forest = Ensemble(nodes, features)
    expected = expected_path_length(nodes["n_rows"].to_numpy())
    expected_total = expected[forest.roots].sum()
    if not expected_total:
        return np.full(len(rows), 0.5)
    return np.exp2(-forest.total(rows, forest.depths() + expected) / expected_total)


def expected_path_length(n_rows: np.ndarray) -> np.ndarray:
    """Return the average number of splits needed to isolate one of ``n_rows`` rows."""
    n_other = np.maximum(n_rows - 1, 1)
    return np.where(
        n_rows > 2,
        2 * (np.log(n_other) + np.euler_gamma - n_other / n_rows),
        n_rows - 1,
    )


def _select_split_feature(
    flat_rows: np.ndarray,
    offsets: np.ndarray,
    node: np.ndarray,
    sizes: np.ndarray,
    ranks: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return each node's top-ranked non-constant feature, its bounds, and each row's value for it.

    The first choice is rarely constant, so other features are read only for nodes where it is.
    """
    feature = np.append(ranks.argmax(axis=1), 0)
    flat_idx = feature[node]
    flat_idx += offsets
    value = flat_rows[flat_idx]
    low, high = _bounds(value, node, len(feature))
    for _ in range(ranks.shape[1] - 1):
        is_constant = ~(high > low) & np.append(sizes > 1, False)
        if not len(retry_nodes := is_constant.nonzero()[0]):
            break
        ranks[retry_nodes, feature[retry_nodes]] = -1
        feature[retry_nodes] = ranks[retry_nodes].argmax(axis=1)
        row_idx = is_constant[node].nonzero()[0]
        value[row_idx] = flat_rows[offsets[row_idx] + feature[node[row_idx]]]
        new_low, new_high = _bounds(value[row_idx], node[row_idx], len(feature))
        low[retry_nodes], high[retry_nodes] = (
            new_low[retry_nodes],
            new_high[retry_nodes],
        )
    return feature[:-1], low[:-1], high[:-1], value


def _bounds(
    value: np.ndarray, node: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    low = np.full(n_nodes, np.inf)
    high = np.full(n_nodes, -np.inf)
    np.minimum.at(low, node, value)
    np.maximum.at(high, node, value)
    return low, high
