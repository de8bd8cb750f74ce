"""Tests for returning a model and its forecast from the same task, using synthetic data."""

from meterloom.columns import PLANT_KEYS
from meterloom.functions.times import timestamp_ntz_literal
from meterloom.operators.features import build_feature_table
from meterloom.operators.forecaster import BASELINE_FORECASTER
from meterloom.operators.recursion import forecast_recursively
from tests.builders import at_hour, make_daily_cycle, series
from tests.compare import assert_same_rows
from tests.plans import checkpoints_of


def test_model_and_forecast_are_checkpointed_as_one_row(spark):
    features_df = build_feature_table(
        series(spark, make_daily_cycle(300), make_daily_cycle(250, 70)), PLANT_KEYS
    )
    forecaster = BASELINE_FORECASTER.with_trees(5)
    start = at_hour(300)
    with checkpoints_of("meterloom.operators.forecaster") as checkpoints:
        nodes_df, forecast_df = forecaster.fit_and_forecast(
            features_df, PLANT_KEYS, timestamp_ntz_literal(start), 30
        )
    assert [df.count() for df in checkpoints] == [2]
    expected_nodes_df = forecaster.fit(features_df, PLANT_KEYS)
    assert_same_rows(nodes_df, expected_nodes_df, tolerance=0)
    expected_forecast_df = forecast_recursively(
        features_df, expected_nodes_df, PLANT_KEYS, start, 30
    )
    assert_same_rows(forecast_df.drop("n_history"), expected_forecast_df, tolerance=0)
