"""Tests for models queued for a slot in a joint training batch. All data is synthetic."""

import pytest

from meterloom.columns import PLANT_KEYS
from meterloom.operators.per_series import BATCH_SERIES, map_series_batches
from meterloom.trees import boosting, growth
from meterloom.trees.boosting import BoostingSettings, train_jointly
from tests.builders import series
from tests.test_joint_boosting import FEATURE_NAMES, make_boosters

SUBSAMPLING_SETTINGS = BoostingSettings(12, 0.1, 40, 8, 0.7, 0.7)


def test_queued_models_replace_stopped_models_and_match_standalone_training(
    monkeypatch,
):
    batch_sizes = []
    original_grow = growth.TreeGrower.grow

    def record_batch_size(grower, features, *args):
        batch_sizes.append(len(features))
        return original_grow(grower, features, *args)

    monkeypatch.setattr(boosting, "MODELS_AT_ONCE", 6)
    monkeypatch.setattr(growth.TreeGrower, "grow", record_batch_size)
    n_trees = dict(
        zip(make_boosters(SUBSAMPLING_SETTINGS), (2, 2, 2, 12, 12, 12, 10, 10, 10))
    )
    trees = {booster: [] for booster in n_trees}
    for booster, tree, _ in train_jointly(list(n_trees)):
        trees[booster].append(tree)
        booster.is_stopped = len(trees[booster]) == n_trees[booster]
    assert batch_sizes == [6] * 12
    for joint_model, standalone_model in zip(
        n_trees, make_boosters(SUBSAMPLING_SETTINGS)
    ):
        expected = [tree for tree, _ in standalone_model.rounds()][
            : n_trees[joint_model]
        ]
        assert joint_model.nodes(
            trees[joint_model], FEATURE_NAMES
        ) == standalone_model.nodes(expected, FEATURE_NAMES)


def test_finished_models_do_not_retain_shared_prediction_buffer():
    models = make_boosters(SUBSAMPLING_SETTINGS)
    list(train_jointly(models))
    assert all(model.prediction.flags.owndata for model in models)


@pytest.mark.parametrize("factor", [1, 2])
def test_batch_factor_scales_series_batch_size(spark, factor):
    def emit_batch_size(batch):
        yield batch[0], batch[0][:1].append_column("size", [[len(batch)]])

    df = series(spark, *[[1.0]] * 1000)
    batches_df = map_series_batches(
        df, PLANT_KEYS, emit_batch_size, "size int", batch_factor=factor
    )
    sizes = [row.size for row in batches_df.collect()]
    assert sum(sizes) == 1000 and max(sizes) == factor * BATCH_SERIES
