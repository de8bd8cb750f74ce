from dataclasses import replace

import numpy as np
import pytest

from meterloom.columns import PLANT_KEYS
from meterloom.operators.evaluation import compute_fold_errors, metrics
from meterloom.operators.features import build_feature_table
from meterloom.operators.forecaster import Forecaster
from meterloom.operators.recursion import forecast_recursively
from meterloom.trees.boosting import BoostingSettings
from meterloom.workspace import checkpoint
from tests import brute_force
from tests.builders import at_hour, make_daily_cycle, make_df, series, collect_tuples

FAST_FORECASTER = Forecaster(
    settings=BoostingSettings(n_estimators=30, learning_rate=0.2)
)


@pytest.fixture(scope="module")
def features(spark):
    loads_df = series(
        spark, make_daily_cycle(700), make_daily_cycle(620, level=50, seed=1)
    )
    return checkpoint(build_feature_table(loads_df, PLANT_KEYS))


def test_model_beats_mean_baseline_on_every_fold(features):
    errors = compute_fold_errors(features, PLANT_KEYS, FAST_FORECASTER).collect()
    assert len(errors) == 6
    assert all(row.mae < row.baseline_mae / 4 for row in errors)
    plant_errors = [row for row in errors if row.plant_id == 1]
    assert plant_errors[0].val_mae == pytest.approx(
        np.mean([row.mae for row in plant_errors])
    )


def reference_early_stopping(errors, patience):
    """Return the best round and the last round evaluated, both 1-based."""
    for last_round in range(1, len(errors) + 1):
        best_round = int(np.argmin(errors[:last_round])) + 1
        if last_round - best_round == patience:
            break
    return best_round, last_round


def test_n_bins_limits_thresholds_per_feature(features):
    splits_df = (
        replace(FAST_FORECASTER, n_bins=4)
        .fit(features, PLANT_KEYS)
        .filter("left_node != -1")
    )
    thresholds_df = splits_df.select("plant_id", "feature", "threshold").distinct()
    assert max(
        collect_tuples(thresholds_df.groupBy("plant_id", "feature").count(), "count")
    ) == (3,)


@pytest.mark.parametrize(
    "hours",
    [range(300), [*range(100), *range(280, 295)], [5]],
    ids=["whole", "gappy", "one row"],
)
def test_recursive_forecast_matches_brute_force(spark, features, hours):
    nodes_df = checkpoint(
        FAST_FORECASTER.fit(features.filter("plant_id = 1"), PLANT_KEYS)
    )
    loads = {hour: make_daily_cycle(300)[hour] for hour in hours}
    history_df = series(spark, loads | {300: 1e9}, [1, 2, 3])
    forecast_df = forecast_recursively(
        history_df, nodes_df, PLANT_KEYS, at_hour(300), n_hours=200
    )
    loads_by_time = {at_hour(hour): load for hour, load in loads.items()}
    expected = brute_force.forecast(
        nodes_df.toArrow().to_pylist(), loads_by_time, at_hour(300), 200
    )
    assert collect_tuples(forecast_df, "dt", "hourly_pow") == [
        (at_hour(300 + step), pytest.approx(load)) for step, load in enumerate(expected)
    ]


def test_error_metrics(spark):
    predictions_df = make_df(
        spark, "hourly_pow double, prediction double", [(100, 110), (200, 180), (0, 0)]
    )
    actual = predictions_df.agg(*metrics("mae", "rmse", "smape", "bias")).first()
    assert tuple(actual) == pytest.approx((10, (500 / 3) ** 0.5, 10.025063, -10 / 3))
