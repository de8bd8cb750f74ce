"""Flat-array representation of a tree ensemble, with conversion to and from node tables."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LEAF_MARKER = "leaf"
NO_NODE = -1

# (row, tree) pairs traversed per batch; small enough for the working arrays to fit in CPU cache.
_TRAVERSAL_BATCH_CELLS = 32_768


class Ensemble:
    """One model's nodes, laid out so that each vectorized step traverses one level of every tree.

    Both child pointers of a leaf refer to the leaf itself, so rows that reach it early stay there.
    """

    def __init__(self, nodes: pa.Table, features: Sequence[str]):
        tree_offset = nodes["tree_no"].to_numpy().astype(np.int64) << 32
        node_no = nodes["node_no"].to_numpy()
        children = np.column_stack(
            [nodes["left_node"].to_numpy(), nodes["right_node"].to_numpy()]
        )
        self._is_split = children[:, 0] != NO_NODE
        children = np.where(self._is_split[:, None], children, node_no[:, None])

        order = np.argsort(tree_offset + node_no)
        sorted_keys = (tree_offset + node_no)[order]
        self._children = order[
            np.searchsorted(sorted_keys, (tree_offset[:, None] + children).ravel())
        ]
        self.roots = order[node_no[order] == 0]
        feature_index = pc.index_in(nodes["feature"], pa.array(features))
        self._feature = feature_index.fill_null(0).to_numpy().astype(np.intp)
        self._threshold = nodes["threshold"].to_numpy()
        self._missing_right = np.zeros(len(node_no), dtype=bool)
        if "missing_left" in nodes.column_names:
            self._missing_right = ~nodes["missing_left"].to_numpy()

    def depths(self) -> np.ndarray:
        """Return each node's depth, as the number of edges from its root."""
        depths = np.zeros(len(self._is_split))
        level, depth = self.roots, 0
        while len(level):
            depths[level] = depth
            level = self._children.reshape(-1, 2)[level[self._is_split[level]]].ravel()
            depth += 1
        return depths

    def total(self, rows: np.ndarray, leaf_values: np.ndarray) -> np.ndarray:
        """Sum the values of the leaves that each feature row reaches. NaN is treated as missing.

        ``leaf_values`` holds one value per row of the node table.
        """
        batch_size = max(1, _TRAVERSAL_BATCH_CELLS // len(self.roots))
        totals = np.empty(len(rows))
        for start in range(0, len(rows), batch_size):
            leaves = self._descend(rows[start : start + batch_size])
            totals[start : start + batch_size] = leaf_values[leaves].sum(axis=1)
        return totals

    def total_of_one(self, row: np.ndarray, leaf_values: np.ndarray) -> float:
        """Compute ``total`` for a single row. This fast path runs once per forecast hour."""
        has_missing = np.isnan(row).any()
        node = self.roots
        for _ in range(self._depth):
            value = row[self._feature[node]]
            goes_right = value > self._threshold[node]
            if has_missing:
                goes_right |= np.isnan(value) & self._missing_right[node]
            node = self._children[node + node + goes_right]
        return leaf_values[node].sum()

    @cached_property
    def _depth(self) -> int:
        return int(self.depths().max())

    def _descend(self, rows: np.ndarray) -> np.ndarray:
        flat_values = rows.ravel()
        has_missing = np.isnan(flat_values).any()
        row_offsets = np.arange(0, rows.size, rows.shape[1])[:, None]
        node = self.roots[None, :].repeat(len(rows), axis=0)
        while self._is_split[node].any():
            value = flat_values[row_offsets + self._feature[node]]
            goes_right = value > self._threshold[node]
            if has_missing:
                goes_right |= np.isnan(value) & self._missing_right[node]
            node = self._children[2 * node + goes_right]
        return node


def build_feature_matrix(table: pa.Table, features: Sequence[str]) -> np.ndarray:
    """Stack the feature columns into a float64 matrix, converting nulls to NaN."""
    return np.column_stack(
        [table[name].cast(pa.float64()).to_numpy() for name in features]
    )


def build_node_table(
    features: Sequence[str],
    tree_no: np.ndarray,
    node_no: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    left_node: np.ndarray,
    **extra_columns: np.ndarray,
) -> pa.Table:
    """Build a node table, assuming that each right child is numbered ``left_node + 1``."""
    is_split = left_node != NO_NODE
    names = pa.array([*features, LEAF_MARKER])
    return pa.table(
        {
            "tree_no": tree_no.astype(np.int32),
            "node_no": node_no.astype(np.int32),
            "feature": names.take(np.where(is_split, feature, len(features))),
            "threshold": np.where(is_split, threshold, 0.0),
            "left_node": left_node.astype(np.int32),
            "right_node": np.where(is_split, left_node + 1, NO_NODE).astype(np.int32),
            **extra_columns,
        }
    )
