"""Tests that trees trained on array blocks match MLlib's, using synthetic data."""

from contextlib import closing

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor

from meterloom.columns import PLANT_KEYS
from meterloom.operators import pooled_boosting
from meterloom.operators.features import build_feature_table
from meterloom.operators.fleet_model import FleetTrainer, count_trees
from meterloom.operators.pooled_boosting import PooledBooster
from meterloom.trees.boosting import BoostingSettings
from tests.builders import make_daily_cycle, series


@pytest.fixture(autouse=True)
def blocks_for_any_size(monkeypatch):
    monkeypatch.setattr(pooled_boosting, "_FEWEST_ROWS_PER_CORE", 0)


def make_training_points(spark, n_rows, n_partitions):
    """Build training data with a constant, time features that tie on split gain, and a long-tailed level."""
    rng = np.random.default_rng(0)
    hour = np.arange(n_rows) % 24
    sine = np.sin(hour * np.pi / 12)
    level = rng.lognormal(size=n_rows)
    features = map(Vectors.dense, np.column_stack([0 * hour, hour, sine, level]))
    label = np.where(hour < 6, 0, 5 * sine + np.log(level) + rng.normal(size=n_rows))
    rdd = spark.sparkContext.parallelize(
        list(zip(features, label.tolist())), n_partitions
    )
    return rdd.toDF(["features", "label"]).checkpoint()


def describe_trees(model):
    return model.toDebugString.splitlines()[1:]


# Above 10,000 rows, MLlib computes split thresholds from a sample.
@pytest.mark.parametrize("n_rows, n_partitions", [(2, 3), (400, 1), (12_000, 5)])
def test_trees_match_mllib_exactly(spark, monkeypatch, n_rows, n_partitions):
    monkeypatch.setattr(pooled_boosting, "_TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(pooled_boosting, "_BLOCKS_PER_MERGER", 3)
    train_df = make_training_points(spark, n_rows, n_partitions)
    regressor = GBTRegressor(
        maxIter=4, maxDepth=4, minInstancesPerNode=5, stepSize=0.2, seed=42
    )
    with closing(PooledBooster(regressor, train_df)) as booster:
        assert booster.can_go_on
        booster.grow(2)
        assert describe_trees(booster.model(4)) == describe_trees(
            regressor.fit(train_df)
        )


def test_trees_match_mllib_with_subsampling(spark):
    train_df = make_training_points(spark, 200, 2)
    regressor = GBTRegressor(maxIter=2, maxDepth=2, subsamplingRate=0.5, seed=42)
    assert describe_trees(
        PooledBooster(regressor, train_df).model(2)
    ) == describe_trees(regressor.fit(train_df))


def test_training_resumes_without_refitting_existing_trees(spark, monkeypatch):
    calls = []
    original_next_tree = PooledBooster._next_tree

    def record_next_tree(booster, blocks):
        calls.append(booster)
        return original_next_tree(booster, blocks)

    monkeypatch.setattr(PooledBooster, "_next_tree", record_next_tree)
    monkeypatch.setattr(
        "meterloom.operators.fleet_model.best_round", lambda errors, _: len(errors)
    )
    trainer = FleetTrainer(BoostingSettings(n_estimators=4), patience=1)
    model = trainer.fit(
        build_feature_table(series(spark, make_daily_cycle(300)), PLANT_KEYS)
    )
    assert count_trees(model) == 4
    assert [calls.count(booster) for booster in set(calls)] == [4, 4]
