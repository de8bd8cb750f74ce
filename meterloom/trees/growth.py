"""Level-wise regression tree growth, with one tree for each model in a task.

Each series is so short that NumPy call overhead outweighs the computation, so operations are
batched across models. Models remain independent: a tree does not depend on the rest of its batch.

A sampled row has weight 1 plus its residual, scaled so that every residual sum is below 0.5 in
magnitude. All other rows have weight 0. A single histogram then encodes both the row counts (the
nearest integer) and the residual sums (the remainder).
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from meterloom.trees.ensemble import NO_NODE

# A tree is an array of nodes in level order. A right child directly follows its left sibling.
# ``n_rows`` and ``residual`` are totals over a leaf's sampled rows.
NODE = np.dtype(
    [(name, np.int32) for name in ("feature", "last_left_bin", "left_node", "n_rows")]
    + [("residual", np.float64), ("leaf_value", np.float64)]
)

# Below this number of models, the overhead of batching outweighs the benefit.
MIN_SHARING_MODELS = 6

# Leaf batch size, small enough for the working arrays to fit in the CPU cache.
_LEAVES_AT_ONCE = 96

# The rounding difference between two sums over n rows is less than this times n squared.
_ROUNDING = 2e-15


class TreeGrower:
    """Grows trees for a batch of models whose binned rows are stored consecutively.

    Each leaf tracks its rows in a bitset. On a split, the smaller child becomes a new leaf, while
    the larger one reuses the parent's entry and gets its histograms by subtraction. Only the
    smaller child's sampled rows and features are scanned, and only if a child can be split again.
    """

    def __init__(
        self,
        bins: Sequence[np.ndarray],
        n_train: Sequence[int],
        n_bins: int,
        max_leaves: int,
        min_rows: int,
    ):
        self._n_bins = n_bins
        self._max_splits = max(2, max_leaves) - 1
        self._inputs = list(zip(bins, n_train))
        self._min_rows = max(1, min_rows)
        self._lengths = np.array([b.shape[1] for b in bins])
        self._n_train = np.array(n_train)
        n_bytes = 8 * -(-self._lengths.max() // 64)
        goes_left = np.zeros((len(bins), len(bins[0]), n_bins, n_bytes), dtype=np.uint8)
        last_bins = np.arange(n_bins, dtype=np.min_scalar_type(n_bins))[:, None]
        for bitsets, model_bins in zip(goes_left, bins):
            packed = np.packbits(
                model_bins.astype(last_bins.dtype)[:, None] <= last_bins, axis=2
            )
            bitsets[..., : packed.shape[2]] = packed
        self._goes_left = goes_left.view(np.uint64)
        self._training_bins = [
            b[:, :n].astype(last_bins.dtype) for b, n in self._inputs
        ]
        self._n_filled = (
            np.max([b.max(axis=1) for b in bins], axis=0).astype(np.intp) + 1
        )
        self._models = np.arange(len(bins))

        capacity = self._lengths.clip(max=self._max_splits + 1).sum()
        self._model, self._number, self._path = np.empty((3, capacity), dtype=np.intp)
        self._size = np.empty(capacity)
        self._running = None
        self._is_subtracted = np.empty(capacity, dtype=bool)
        self._members = np.empty((capacity, n_bytes // 8), dtype=np.uint64)
        self.keep(np.ones(len(bins), dtype=bool))

    def keep(self, model_mask: np.ndarray) -> None:
        """Restrict the batch to the models selected by ``model_mask``."""
        self._models, self._lengths = (
            self._models[model_mask],
            self._lengths[model_mask],
        )
        self._starts = self._lengths.cumsum() - self._lengths
        self._n_train, self._features, self._alone = self._n_train[model_mask], None, []
        self._training_starts = self._n_train.cumsum() - self._n_train
        self._model_of_row = np.arange(len(self._models)).repeat(self._lengths)
        bit_idx = np.arange(64 * self._members.shape[1])
        self._is_row = bit_idx < self._lengths[:, None]
        self._is_training = (bit_idx < self._n_train[:, None])[self._is_row]
        if len(self._models) < MIN_SHARING_MODELS:
            for model_id, start in zip(self._models, self._starts):
                bins, n_train = self._inputs[model_id]
                grower = _SingleModelGrower(
                    bins, self._n_bins, self._max_splits, self._min_rows
                )
                self._alone.append((grower, slice(start, start + n_train)))

    def grow(
        self, features: np.ndarray, weights: np.ndarray, n_sampled: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree per model, using its row of ``features`` and its ``n_sampled`` rows.

        Returns all nodes (with values unset), the node count per tree, and each row's leaf index.
        """
        grow = self._grow_alone if self._alone else self._grow_together
        with np.errstate(divide="ignore", invalid="ignore"):
            return grow(features, weights, n_sampled)

    def _grow_alone(
        self, features: np.ndarray, weights: np.ndarray, n_sampled: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        by_model = zip(self._alone, features.tolist(), n_sampled.tolist())
        nodes, sizes, leaves = [], [], []
        for (grower, rows), model_features, n_rows in by_model:
            tree, leaf_ids = grower.grow(model_features, weights[rows], n_rows)
            leaves.append(leaf_ids + len(nodes))
            sizes.append(len(tree))
            nodes += tree
        return np.array(nodes, dtype=NODE), np.array(sizes), np.concatenate(leaves)

    def _grow_together(
        self, features: np.ndarray, weights: np.ndarray, n_sampled: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        n_leaves = len(features)
        n_levels = self._max_splits.bit_length()
        levels = []
        leaves = self._plant_roots(features, weights, n_sampled)
        n_splits = 0 * self._lengths
        # A path has one bit per level, which is set for the smaller child of a split.
        paths = np.zeros(self._is_row.shape, dtype=np.min_scalar_type(2**n_levels - 1))
        min_size = max(2, 2 * self._min_rows)
        while len(levels) < n_levels:
            # Skip leaves that are too small or had no valid split at an earlier level.
            if not len(leaves := leaves[self._size[leaves] >= min_size]):
                break
            n_allowed = self._max_splits - n_splits
            leaves, column, last_bin, left_rows = self._choose_cuts(leaves, n_allowed)
            if not len(leaves):
                break
            model = self._model[leaves]
            new = n_leaves + np.arange(len(leaves))
            feature = features[model, column]
            position = _positions_within_model(model)
            left_node = 2 * (n_splits[model] + position) + 1
            levels.append((model, self._number[leaves], feature, last_bin, left_node))
            n_splits += np.bincount(model, minlength=len(n_splits))

            members = self._members.take(leaves, 0)
            right_rows = self._size[leaves] - left_rows
            is_right = right_rows < left_rows
            smaller = self._left_sides(model, feature, last_bin)
            smaller ^= -is_right.astype(np.uint64)[:, None]
            smaller &= members
            self._members[new], self._members[leaves] = smaller, members ^ smaller
            self._number[new], self._number[leaves] = (
                left_node + is_right,
                left_node + ~is_right,
            )
            self._size[new] = np.minimum(left_rows, right_rows)
            self._size[leaves], self._model[new] = (
                np.maximum(left_rows, right_rows),
                model,
            )
            bit = 1 << len(levels) - 1
            model_starts = (position == 0).nonzero()[0]
            self._path[new] = self._path[leaves] | bit
            moved = np.bitwise_or.reduceat(smaller, model_starts).view(np.uint8)
            paths[model[model_starts]] |= np.unpackbits(
                moved, axis=1
            ) * paths.dtype.type(bit)
            can_split = (self._size[leaves] >= min_size) & (
                n_splits[model] < self._max_splits
            )
            if len(levels) < n_levels:
                for block in _blocks(can_split.nonzero()[0]):
                    self._running[new[block]] = child_hist = self._add_up_leaves(
                        new[block]
                    )
                    parent = self._running.take(leaves[block], axis=0)
                    self._running[leaves[block]] = np.subtract(
                        parent, child_hist, out=parent
                    )
            self._is_subtracted[new], self._is_subtracted[leaves] = False, True
            leaves = np.where(is_right, (leaves, new), (new, leaves)).T.ravel()
            n_leaves += len(new)

        sizes = 2 * n_splits + 1
        tree_offsets = sizes.cumsum() - sizes
        nodes = np.zeros(sizes.sum(), dtype=NODE)
        nodes["left_node"] = NO_NODE
        if levels:
            model, node_id, *fields = map(np.concatenate, zip(*levels))
            for name, field in zip(NODE.names, fields):
                nodes[name][tree_offsets[model] + node_id] = field
        leaf_indices = tree_offsets[self._model[:n_leaves]] + self._number[:n_leaves]
        nodes["n_rows"][leaf_indices] = self._size[:n_leaves]
        leaf_by_path = np.empty((len(sizes), 1 << len(levels)), dtype=np.intp)
        leaf_by_path[self._model[:n_leaves], self._path[:n_leaves]] = leaf_indices
        flat_idx = self._model_of_row << len(levels)
        flat_idx += paths[self._is_row]
        return nodes, sizes, leaf_by_path.take(flat_idx)

    def _left_sides(self, model: np.ndarray, *split: np.ndarray) -> np.ndarray:
        """Return the bitset of all rows that go left for each model, feature and last left bin."""
        *split_shape, n_words = self._goes_left.shape
        flat_idx = np.ravel_multi_index((self._models[model], *split), split_shape)
        return self._goes_left.reshape(-1, n_words).take(flat_idx, axis=0)

    def _plant_roots(
        self, features: np.ndarray, weights: np.ndarray, n_sampled: np.ndarray
    ) -> np.ndarray:
        """Store the sampled rows and features, then initialize and return one root per model."""
        roots = np.arange(len(features))
        if self._running is None:
            self._lay_out_slots(features.shape[1])
        if not np.array_equal(features, self._features):
            by_model = zip(self._models.tolist(), features)
            sampled_bins = [
                self._training_bins[i].take(cols, axis=0) for i, cols in by_model
            ]
            self._features, self._bins = features.copy(), np.concatenate(
                sampled_bins, axis=1
            )
            self._root_cells = self._cells(self._bins, self._n_train)
        is_sampled = np.zeros_like(self._is_row)
        is_sampled[self._is_row] = weights != 0
        self._drawn = np.packbits(is_sampled, axis=1).view(np.uint64)
        self._weights = weights[self._is_training]
        self._model[roots], self._size[roots] = roots, n_sampled
        self._number[roots] = self._path[roots] = self._is_subtracted[roots] = 0
        self._members[roots] = self._goes_left[self._models, 0, -1]
        self._running[roots] = self._add_up(self._root_cells, self._weights, len(roots))
        return roots

    def _lay_out_slots(self, n_columns: int) -> None:
        """Allocate histogram slots per sampled column, sized for its widest possible feature."""
        n_choices = len(self._n_filled) - n_columns + 1
        widths = [
            self._n_filled[start : start + n_choices].max()
            for start in range(n_columns)
        ]
        bounds = np.cumsum([0, *widths])
        self._spans = [slice(*ends) for ends in pairwise(bounds.tolist())]
        self._column_of = np.arange(n_columns).repeat(widths)
        self._slots = np.minimum(
            bounds[:-1, None] + np.arange(self._n_bins), bounds[1:, None] - 1
        )
        self._running = np.empty((len(self._size), bounds[-1]))

    def _choose_cuts(
        self, leaves: np.ndarray, n_allowed: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each model's top ``n_allowed`` splits: leaf, column, last left bin, left count."""
        model = self._model[leaves]
        blocks = (self._running.take(idx, 0) for idx in _blocks(leaves))
        margin, gain, *split = map(np.concatenate, zip(*map(self._best_cuts, blocks)))
        # Histogram subtraction rounds differently. Where that could reorder two splits or two
        # leaves, recompute from the rows so the tree does not depend on what was subtracted.
        over_limit = (np.bincount(model, minlength=len(n_allowed)) > n_allowed)[model]
        if over_limit.any():
            margin = np.where(
                over_limit,
                np.minimum(margin, _compute_residual_sum_bounds(gain, model)),
                margin,
            )
        is_near_tie = self._is_subtracted[leaves] & (
            margin < _ROUNDING * self._lengths[model] ** 2
        )
        for block in _blocks(is_near_tie.nonzero()[0]):
            _, *recomputed = self._best_cuts(self._add_up_leaves(leaves[block]))
            for field, values in zip((gain, *split), recomputed):
                field[block] = values
        if over_limit.any():
            gain[
                np.lexsort((-gain, model))[
                    _positions_within_model(model) >= n_allowed[model]
                ]
            ] = 0
        is_split = gain > 0
        return tuple(field[is_split] for field in (leaves, *split))

    def _best_cuts(self, cum_hist: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each leaf's best split: margin, gain, column, bin and left row count.

        The margin over the second-best split is expressed as a residual sum.
        """
        gain, left_rows = _gains(cum_hist, self._min_rows)
        offsets = np.arange(0, gain.size, gain.shape[1])
        slot = gain.argmax(axis=1)
        best_gain = np.maximum(gain.take(offsets + slot), 0)
        n_left = left_rows.take(offsets + slot)
        # Empty bins produce duplicate splits. Use the first and exclude the rest from the margin.
        column = self._column_of[slot]
        n_rows = left_rows[:, -1]
        column_slots = self._slots.take(column, axis=0) + offsets[:, None]
        is_same_split = left_rows.take(column_slots) == n_left[:, None]
        gain.put(column_slots[is_same_split], 0)
        margin = np.sqrt(best_gain) - np.sqrt(gain.max(axis=1, initial=0))
        margin *= np.sqrt(self._min_rows * (n_rows - self._min_rows))
        return margin, best_gain * n_rows, column, is_same_split.argmax(axis=1), n_left

    def _add_up_leaves(self, leaves: np.ndarray) -> np.ndarray:
        """Apply ``_add_up`` to the leaves' sampled rows, unpacking only nonzero bitset bytes."""
        model = self._model[leaves]
        sizes = self._size[leaves].astype(np.intp)
        packed = (self._members.take(leaves, 0) & self._drawn.take(model, 0)).view(
            np.uint8
        )
        nonzero_idx = (packed.ravel() != 0).nonzero()[0]
        rows = np.unpackbits(packed.take(nonzero_idx)).view(bool).nonzero()[0]
        rows += (nonzero_idx - np.arange(len(nonzero_idx)) << 3).take(rows >> 3)
        offsets = self._training_starts[model] - np.arange(
            0, 8 * packed.size, 8 * packed.shape[1]
        )
        rows += offsets.repeat(sizes)
        flat_idx = self._cells(self._bins.take(rows, axis=1, mode="wrap"), sizes)
        return self._add_up(flat_idx, self._weights.take(rows), len(leaves))

    def _cells(self, bins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return flat (bin, leaf) indices for rows grouped by leaf, ``sizes`` rows per leaf."""
        leaves = _downcast_integers(np.arange(len(sizes)), len(sizes) * self._n_bins)
        flat_idx = bins.astype(leaves.dtype)
        flat_idx *= len(sizes)
        flat_idx += leaves.repeat(sizes)
        return flat_idx

    def _add_up(
        self, flat_idx: np.ndarray, weights: np.ndarray, n_leaves: int
    ) -> np.ndarray:
        """Build each leaf's cumulative histograms for its model's features."""
        cum_hist = np.empty((self._running.shape[1], n_leaves))
        # A complex view accumulates two leaves' totals in a single addition.
        pairs = cum_hist.view(float if n_leaves % 2 else complex)
        for span, indices in zip(self._spans, flat_idx):
            totals = np.bincount(indices, weights, n_leaves * (span.stop - span.start))
            np.add.accumulate(
                totals.reshape(-1, n_leaves).view(pairs.dtype), out=pairs[span]
            )
        return cum_hist.T.copy()


class _SingleModelGrower:
    """Grows trees for a single model, scanning all rows at each level to minimize NumPy calls."""

    def __init__(self, bins: np.ndarray, n_bins: int, max_splits: int, min_rows: int):
        self._n_bins = n_bins
        self._max_splits = max_splits
        self._min_rows = min_rows
        self._bins = bins
        self._every_row = np.arange(bins.shape[1])
        self._features = None

    def grow(
        self, features: list[int], weights: np.ndarray, n_sampled: float
    ) -> tuple[list[tuple], np.ndarray]:
        """Grow one tree and return its node tuples and each row's leaf index."""
        n_bins = self._n_bins
        n_rows = len(self._every_row)
        n_train = len(weights)
        width = len(features) * n_bins
        min_size = max(2, 2 * self._min_rows)
        if self._features is None:
            self._slots, self._cells = np.empty(
                (2, len(features), n_train), dtype=np.intp
            )
            self._weights = np.empty(self._slots.shape)
        if features != self._features:
            self._features, slot_offsets = (
                features,
                np.arange(0, width, n_bins)[:, None],
            )
            np.add(self._bins[features, :n_train], slot_offsets, out=self._slots)
        self._weights[:] = weights

        # An unsplit node points to itself, so its rows stay in place.
        left_child = np.arange(2 * min(self._max_splits, n_train) + 1)
        column_start, hist_offsets = np.zeros((2, len(left_child)), dtype=np.intp)
        last_left = column_start + n_bins
        splits, sizes, frontier, node, flat_idx = {}, [n_sampled], [0], 0, self._slots
        for depth in range(self._max_splits.bit_length()):
            if not (leaves := [leaf for leaf in frontier if sizes[leaf] >= min_size]):
                break
            end = len(leaves) * width
            if depth:
                hist_offsets.fill(end)
                for position, leaf in enumerate(leaves):
                    hist_offsets[leaf] = position * width
                flat_idx = np.add(
                    self._slots, hist_offsets[node[:n_train]], out=self._cells
                )
            totals = np.bincount(flat_idx.ravel(), self._weights.ravel(), end)[:end]
            cum_hist = totals.reshape(-1, n_bins).cumsum(axis=1).reshape(-1, width)
            gain, left_rows = _gains(cum_hist, self._min_rows)
            candidates = [
                (parent, gain.item(position, slot) * sizes[parent], slot, position)
                for position, (parent, slot) in enumerate(
                    zip(leaves, gain.argmax(axis=1).tolist())
                )
                if gain.item(position, slot) > 0
            ]
            if len(candidates) > (n_allowed := self._max_splits - len(splits)):
                candidates = sorted(
                    sorted(candidates, key=lambda split: -split[1])[:n_allowed]
                )
            frontier = range(len(sizes), len(sizes) + 2 * len(candidates))
            for parent, _, slot, position in candidates:
                feature = features[slot // n_bins]
                last_bin = slot % n_bins
                child = len(sizes)
                splits[parent], left_child[parent] = (
                    feature,
                    last_bin,
                    child,
                    0,
                    0,
                    0,
                ), child
                column_start[parent], last_left[parent] = feature * n_rows, last_bin
                n_left = left_rows.item(position, slot)
                sizes += (n_left, sizes[parent] - n_left)
            row_bins = self._bins.ravel()[column_start[node] + self._every_row]
            node = left_child[node] + (row_bins > last_left[node])
        nodes = [
            splits.get(i) or (0, 0, NO_NODE, size, 0, 0) for i, size in enumerate(sizes)
        ]
        return nodes, node if splits else np.zeros(n_rows, dtype=np.intp)


def _gains(cum_hist: np.ndarray, min_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the MSE reduction and left row count for a split after each slot of each leaf."""
    left_rows = np.rint(cum_hist)
    n_rows = left_rows[:, -1:].copy()
    size_product = n_rows - left_rows
    size_product *= left_rows
    gain = left_rows * (cum_hist[:, -1:] / n_rows)
    gain -= cum_hist
    gain *= gain
    gain /= size_product
    # The product of the child sizes is too small exactly when a child has fewer than min_rows rows.
    # Those splits get a negative gain. Valid gains are below 0.5, so they are unaffected.
    size_product -= min_rows * (n_rows - min_rows) - 0.5
    np.fmin(gain, size_product, out=gain)
    return gain, left_rows


def _compute_residual_sum_bounds(gain: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Return, per leaf, a residual sum error too small to change its gain rank within its model."""
    order = np.lexsort((gain, model))
    bounds = np.empty(len(gain))
    gaps = np.abs(np.diff(np.sqrt(gain[order]), prepend=np.inf, append=np.inf))
    bounds[order] = np.minimum(gaps[:-1], gaps[1:]) / 4
    return bounds


def _downcast_integers(values: np.ndarray, max_value: int) -> np.ndarray:
    """Cast ``values`` to the smallest integer dtype that can hold ``max_value``."""
    return values.astype(np.min_scalar_type(max_value))


def _blocks(leaves: np.ndarray) -> list[np.ndarray]:
    starts = range(0, len(leaves), _LEAVES_AT_ONCE)
    return [leaves[start : start + _LEAVES_AT_ONCE] for start in starts]


def _positions_within_model(model: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position within its model. ``model`` must be sorted."""
    return np.arange(len(model)) - model.searchsorted(model)
