"""Tests for joint training of boosters with shared array operations, using synthetic data."""

import numpy as np
import pytest

from meterloom.columns import PLANT_KEYS
from meterloom.operators.per_series import map_series_batches
from meterloom.trees import growth
from meterloom.trees.boosting import Booster, BoostingSettings, train_jointly
from tests.builders import series, collect_tuples

FEATURE_NAMES = ["hour", "sine", "cosine", "level"]


def make_boosters(settings):
    """Build nine boosters with holdout rows and time features that often tie on split gain."""
    rng, boosters = np.random.default_rng(0), []
    for n_rows, noise in zip(
        (11, 40, 90, 200, 200, 333, 400, 500, 640), (1, 1, 1, 0) * 3
    ):
        hour = np.arange(n_rows) % 24
        angle = hour * np.pi / 12
        features = np.column_stack(
            [hour, np.sin(angle), np.cos(angle), rng.random(n_rows)]
        )
        target = 5 * np.sin(angle) + noise * rng.normal(size=n_rows)
        boosters.append(Booster(features, target[:-10], settings, seed=1))
    return boosters


@pytest.mark.parametrize(
    "settings",
    [BoostingSettings(12, 0.3, 11, 3), BoostingSettings(12, 0.1, 40, 8, 0.7, 0.7)],
)
def test_joint_training_matches_standalone_with_staggered_stopping(settings):
    boosters = make_boosters(settings)
    trees = {booster: [] for booster in boosters}
    for booster, tree, _ in train_jointly(boosters):
        trees[booster].append(tree)
        booster.is_stopped = len(trees[booster]) == 4 + boosters.index(booster)
    for n_trees, (joint, standalone) in enumerate(
        zip(boosters, make_boosters(settings)), start=4
    ):
        expected = [tree for tree, _ in standalone.rounds()][:n_trees]
        assert joint.nodes(trees[joint], FEATURE_NAMES) == standalone.nodes(
            expected, FEATURE_NAMES
        )


def test_split_search_is_batched_and_skips_undersized_leaves(monkeypatch):
    leaf_sizes, original_gains = [], growth._gains

    def record_leaf_sizes(cumulative_sums, min_rows):
        leaf_sizes.append(np.rint(cumulative_sums[:, -1]))
        return original_gains(cumulative_sums, min_rows)

    monkeypatch.setattr(growth, "_gains", record_leaf_sizes)
    list(
        train_jointly(
            make_boosters(BoostingSettings(n_estimators=1, min_child_samples=20))
        )
    )
    assert len(leaf_sizes[0]) == 7 and len(leaf_sizes) <= 10
    assert np.concatenate(leaf_sizes).min() >= 40


def test_histograms_exclude_holdout_rows_and_unsampled_features(monkeypatch):
    boosters = make_boosters(
        BoostingSettings(n_estimators=1, num_leaves=2, colsample_bytree=0.25)
    )
    input_sizes, original_bincount = [], np.bincount

    def record_input_size(bin_indices, weights=None, minlength=0):
        if minlength == len(boosters) * boosters[0].n_bins:
            input_sizes.append(len(bin_indices))
        return original_bincount(bin_indices, weights, minlength)

    monkeypatch.setattr(np, "bincount", record_input_size)
    list(train_jointly(boosters))
    assert input_sizes == [sum(len(booster.target) for booster in boosters)]


def test_series_stay_complete_and_ordered_across_arrow_batches(spark):
    def format_loads(batch):
        for series_table in batch:
            yield series_table, series_table[:1].append_column(
                "loads", [[str(series_table["hourly_pow"].to_pylist())]]
            )

    plant_loads = [
        [float(load) for load in range(n_rows, 0, -1)] for n_rows in range(1, 21)
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        actual = collect_tuples(
            map_series_batches(
                series(spark, *plant_loads), PLANT_KEYS, format_loads, "loads string"
            )
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == [
        (plant_id, str(loads)) for plant_id, loads in enumerate(plant_loads, start=1)
    ]
