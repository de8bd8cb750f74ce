"""Squared-error gradient boosting on binned features (Friedman, 2001)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa

from meterloom.trees.ensemble import NO_NODE, build_node_table
from meterloom.trees.growth import NODE, TreeGrower

N_BINS = 64

# Offset split thresholds slightly from the midpoint of a gap. Meter values are quantized, so a new
# value could land exactly on a midpoint, leaving rounding error to decide its branch.
_CUT_POSITION = 0.4999871

# A training batch is full once it reaches either the model limit or the row limit.
MODELS_AT_ONCE, ROWS_AT_ONCE = 160, 250_000


@dataclass(frozen=True)
class BoostingSettings:
    """Forecaster hyperparameters. The defaults match the baseline model.

    Trees grow level-wise to the minimum depth that allows ``num_leaves``. ``min_child_samples`` is
    the minimum number of rows per leaf. ``subsample`` and ``colsample_bytree`` are the fractions
    of rows and features sampled for each tree.
    """

    n_estimators: int = 500
    learning_rate: float = 0.05
    num_leaves: int = 31
    min_child_samples: int = 20
    subsample: float = 1.0
    colsample_bytree: float = 1.0


# A structured array with dtype ``NODE``.
Tree = np.ndarray


class Booster:
    """Fits the first ``len(target)`` rows. Any remaining rows are a prediction-only holdout set.

    Missing values follow the same branch as the feature's training median.
    """

    def __init__(
        self,
        feature_matrix: np.ndarray,
        target: np.ndarray,
        settings: BoostingSettings,
        seed: int,
        n_bins: int = N_BINS,
    ):
        self.target = target
        self.settings = settings
        self.seed = seed
        self.n_bins = n_bins
        binned = [_bin(column, len(target), n_bins) for column in feature_matrix.T]
        self._cuts, self._median_bins, bins = map(np.array, zip(*binned))
        self.bins = bins.astype(np.min_scalar_type(n_bins))
        self.prediction = np.full(len(feature_matrix), target.mean())
        self.is_stopped = False

    def rounds(self, start_round: int = 0) -> Iterator[tuple[Tree, np.ndarray]]:
        """Yield each new tree with the cumulative holdout predictions.

        The first tree includes the target mean. To resume after ``start_round`` completed rounds,
        first restore ``prediction`` to its value at that point.
        """
        return (
            (tree, holdout) for _, tree, holdout in train_jointly([self], start_round)
        )

    def nodes(self, trees: Sequence[Tree], feature_names: Sequence[str]) -> pa.Table:
        """Convert the trees to a node table."""
        nodes = np.frombuffer(b"".join(trees), NODE)
        sizes = np.array(list(map(len, trees)))
        feature, last_left_bin, left_node = (nodes[name] for name in NODE.names[:3])
        is_split = left_node != NO_NODE
        root = np.repeat(sizes.cumsum() - sizes, sizes)
        return build_node_table(
            feature_names,
            np.repeat(np.arange(len(trees)), sizes),
            np.arange(len(nodes)) - root,
            feature,
            self._cuts[feature, last_left_bin],
            left_node,
            missing_left=is_split & (self._median_bins[feature] <= last_left_bin),
            gain=_compute_split_gains(nodes, root),
            leaf_value=np.where(is_split, 0.0, nodes["leaf_value"]),
        )


def train_jointly(
    boosters: Sequence[Booster], start_round: int = 0
) -> Iterator[tuple[Booster, Tree, np.ndarray]]:
    """Train boosters in batches. Equivalent to calling ``rounds`` on each, but several times faster.

    Set a booster's ``is_stopped`` to stop it early. Pending boosters replace finished ones, so a
    few long-running boosters do not leave the batch underutilized.
    """
    groups = {}
    for booster in boosters:
        groups.setdefault(
            (booster.settings, booster.n_bins, len(booster.bins)), []
        ).append(booster)
    for (settings, n_bins, _), group in groups.items():
        yield from _train_in_batches(group, settings, n_bins, start_round)


def _train_in_batches(
    boosters: Sequence[Booster],
    settings: BoostingSettings,
    n_bins: int,
    start_round: int,
) -> Iterator[tuple[Booster, Tree, np.ndarray]]:
    # Row sets are padded to the longest in the batch, so group boosters with similar row counts.
    pending = sorted(boosters, key=lambda booster: len(booster.prediction))[::-1]
    limits = (n_bins, settings.num_leaves, settings.min_child_samples)
    rngs = {booster: _restore_rng(booster, start_round) for booster in boosters}
    n_trees, batch = dict.fromkeys(boosters, start_round), []

    def should_continue(booster: Booster) -> bool:
        return n_trees[booster] < settings.n_estimators and not booster.is_stopped

    while batch or pending:
        if pending and _batch_utilization(batch) <= 0.75:
            while pending and _batch_utilization(batch) < 1:
                batch.append(pending.pop())
            grower = TreeGrower(
                *zip(*((booster.bins, len(booster.target)) for booster in batch)),
                *limits,
            )
        training_data = _StackedTrainingData(batch)
        while all(is_active := list(map(should_continue, batch))):
            training_data.draw([rngs[booster] for booster in batch])
            for booster, tree in zip(batch, training_data.add_trees(grower)):
                if not n_trees[booster]:
                    tree["leaf_value"] += booster.target.mean()
                n_trees[booster] += 1
                yield booster, tree, booster.prediction[len(booster.target) :].copy()
        for finished in compress(batch, np.logical_not(is_active)):
            # Copy, because a view would keep the whole batch's predictions in memory.
            finished.prediction = finished.prediction.copy()
        batch = list(compress(batch, is_active))
        grower.keep(np.array(is_active))


def _batch_utilization(batch: Sequence[Booster]) -> float:
    n_rows = sum(len(booster.prediction) for booster in batch)
    return max(len(batch) / MODELS_AT_ONCE, n_rows / ROWS_AT_ONCE)


def _restore_rng(booster: Booster, n_rounds: int) -> np.random.Generator:
    """Recreate the booster's RNG state by replaying the sampling of its first ``n_rounds``."""
    rng = np.random.default_rng(booster.seed)
    training_data = _StackedTrainingData([booster])
    for _ in range(n_rounds):
        training_data.draw([rng])
    return rng


class _StackedTrainingData:
    """Concatenated rows of boosters with identical settings. Holdout rows are never sampled."""

    def __init__(self, boosters: Sequence[Booster]):
        self._boosters = boosters
        self._settings = boosters[0].settings
        self._lengths = np.array([len(booster.prediction) for booster in boosters])
        self._prediction = np.concatenate([booster.prediction for booster in boosters])
        self._target, self._in_sample, self._residual = np.zeros(
            (3, len(self._prediction))
        )
        self._lots = np.full(len(self._prediction), np.inf)
        self._training = []
        for booster, row_slice in zip(boosters, _spans(self._lengths)):
            train_slice = slice(row_slice.start, row_slice.start + len(booster.target))
            self._target[train_slice], self._in_sample[train_slice] = booster.target, 1
            self._training.append(train_slice)
            booster.prediction = self._prediction[row_slice]
        self._n_features = len(boosters[0].bins)
        n_sampled = max(
            1, round(self._n_features * min(1, self._settings.colsample_bytree))
        )
        self._features = np.tile(np.arange(n_sampled), (len(boosters), 1))

    def draw(self, rngs: Sequence[np.random.Generator]) -> None:
        """Sample the features and rows for each booster's next tree."""
        n_sampled = self._features.shape[1]
        row_fraction = self._settings.subsample
        if n_sampled < self._n_features or row_fraction < 1:
            permutations = np.tile(np.arange(self._n_features), (len(rngs), 1))
            for rng, permutation, train_slice in zip(
                rngs, permutations, self._training
            ):
                rng.shuffle(permutation)
                rng.random(out=self._lots[train_slice])
            self._features = np.sort(permutations[:, :n_sampled])
            np.less(self._lots, row_fraction, out=self._in_sample)

    def add_trees(self, grower: TreeGrower) -> list[Tree]:
        """Grow each booster's next tree and update its predictions."""
        residual = np.subtract(self._target, self._prediction, out=self._residual)
        residual *= self._in_sample
        weights = np.abs(residual)
        for train_slice in self._training:
            booster_weights = weights[train_slice]
            np.divide(
                residual[train_slice],
                4 * np.add.reduce(booster_weights) or 1.0,
                out=booster_weights,
            )
        weights += self._in_sample
        n_sampled = np.add.reduceat(
            self._in_sample, [train_slice.start for train_slice in self._training]
        )
        nodes, sizes, leaf_indices = grower.grow(self._features, weights, n_sampled)
        residual_sums = np.bincount(leaf_indices, residual, len(nodes))
        leaf_values = (
            self._settings.learning_rate * residual_sums / nodes["n_rows"].clip(min=1)
        )
        self._prediction += leaf_values.take(leaf_indices, out=weights, mode="wrap")
        nodes["residual"], nodes["leaf_value"] = residual_sums, leaf_values
        return [nodes[span] for span in _spans(sizes)]


def _compute_split_gains(nodes: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Compute each split's squared-error reduction from the totals of its descendant leaves."""
    parent = np.flatnonzero(nodes["left_node"] != NO_NODE)
    left = root[parent] + nodes["left_node"][parent]
    right = left + 1
    n_rows = nodes["n_rows"].astype(float)
    residual = nodes["residual"].copy()
    while (n_rows[parent] != (n_child_rows := n_rows[left] + n_rows[right])).any():
        n_rows[parent], residual[parent] = (
            n_child_rows,
            residual[left] + residual[right],
        )
    mean_diff = residual[left] / n_rows[left] - residual[right] / n_rows[right]
    gains = np.zeros(len(nodes))
    gains[parent] = np.square(mean_diff) * n_rows[left] * n_rows[right] / n_child_rows
    return gains


def _spans(lengths: np.ndarray) -> list[slice]:
    return [slice(*bounds) for bounds in pairwise([0, *lengths.cumsum().tolist()])]


def _bin(
    column: np.ndarray, n_train: int, n_bins: int
) -> tuple[np.ndarray, int, np.ndarray]:
    """Return quantile bin edges from the training rows, the median's bin, and each row's bin."""
    sorted_values = np.sort(column[:n_train][~np.isnan(column[:n_train])])
    # Values that differ only by rounding error, like the sines of 01:00 and 11:00, share a bin.
    gaps = np.flatnonzero(
        np.diff(sorted_values) > 1e-12 * (1 + np.abs(sorted_values[1:]))
    )
    if len(gaps) >= n_bins:
        ranks = np.arange(1, n_bins) * len(sorted_values) // n_bins
        gaps = np.unique(gaps[np.searchsorted(gaps, ranks).clip(max=len(gaps) - 1)])
    edges = np.full(n_bins, np.inf)
    edges[: len(gaps)] = (
        sorted_values[gaps]
        + (sorted_values[gaps + 1] - sorted_values[gaps]) * _CUT_POSITION
    )
    median_bin = np.searchsorted(gaps, len(sorted_values) // 2)
    return (
        edges,
        median_bin,
        np.where(np.isnan(column), median_bin, np.searchsorted(edges, column)),
    )
