"""Tests that split search avoids unnecessary histogram work, using synthetic data."""

import numpy as np

from meterloom.trees import growth
from meterloom.trees.boosting import Booster, BoostingSettings, train_jointly


def make_boosters(num_leaves):
    """Build eight boosters whose features have 3, 24 and 2,000 distinct values."""
    rng = np.random.default_rng(0)
    boosters = []
    hour = np.arange(2000) % 24
    for _ in range(8):
        features = np.column_stack([rng.integers(3, size=2000), hour, rng.random(2000)])
        target = features @ [1, 0.1, 3] + rng.normal(size=2000)
        boosters.append(
            Booster(
                features, target, BoostingSettings(1, num_leaves=num_leaves), seed=1
            )
        )
    return boosters


def test_low_cardinality_features_use_fewer_bins(monkeypatch):
    bin_counts, original_gains = set(), growth._gains

    def record_bin_count(cumulative_sums, min_rows):
        bin_counts.add(cumulative_sums.shape[1])
        return original_gains(cumulative_sums, min_rows)

    monkeypatch.setattr(growth, "_gains", record_bin_count)
    list(train_jointly(make_boosters(num_leaves=8)))
    assert bin_counts == {3 + 24 + 64}


def test_leaf_histograms_are_not_recomputed_when_gains_clearly_differ(monkeypatch):
    leaf_counts = []
    original_add_up_leaves = growth.TreeGrower._add_up_leaves

    def record_leaf_count(grower, leaves):
        leaf_counts.append(len(leaves))
        return original_add_up_leaves(grower, leaves)

    monkeypatch.setattr(growth.TreeGrower, "_add_up_leaves", record_leaf_count)
    joint_trees = [
        tree.tolist() for _, tree, _ in train_jointly(make_boosters(num_leaves=3))
    ]
    assert leaf_counts == [8]
    assert joint_trees == [
        next(booster.rounds())[0].tolist() for booster in make_boosters(num_leaves=3)
    ]
