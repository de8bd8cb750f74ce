"""Tests for the fleet-wide model: persistence, recursive forecasting and early stopping."""

from statistics import fmean, stdev

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from meterloom.columns import PLANT_KEYS
from meterloom.functions.times import cyclical_hour_columns
from meterloom.operators import fleet_model, pooled_boosting
from meterloom.operators.features import (
    build_feature_table,
    build_forecast_start_features,
)
from meterloom.operators.fleet_model import (
    FleetTrainer,
    best_round,
    count_partitions,
    count_trees,
)
from meterloom.plans.fleet import FLEET_MODEL, fleet_model_forecast
from meterloom.plans.inputs import FORECAST_START, read_plant_series
from meterloom.trees.boosting import BoostingSettings
from tests.builders import (
    at_hour,
    collect_column,
    make_daily_cycle,
    make_reading,
    series,
    write_tables,
)
from tests.compare import assert_same_rows

FAST_TRAINER = FleetTrainer(BoostingSettings(n_estimators=12, learning_rate=0.5))

# Load level and hour range (relative to the forecast start) per plant: two with long histories, one
# with three days, one with a single hour, one that closed early, and one that has not opened yet.
PLANTS = {
    1: (3000, range(-720, 24)),
    2: (800, range(-480, 0)),
    3: (90, range(-72, 0)),
    4: (50, range(-1, 0)),
    5: (400, range(-720, -240)),
    6: (700, range(0, 24)),
}


def make_plant_loads(plant_id):
    level, hours = PLANTS[plant_id]
    cycle = make_daily_cycle(744, level, plant_id)
    return {at_hour(hour, FORECAST_START): cycle[720 + hour] for hour in hours}


def make_plant_readings(*plant_ids):
    return [
        make_reading(*item, plant_id=plant_id)
        for plant_id in plant_ids
        for item in make_plant_loads(plant_id).items()
    ]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("fleet"), readings=make_plant_readings(*PLANTS)
    )


@pytest.fixture(scope="module")
def steps(spark, data_dir):
    return fleet_model_forecast(
        spark, data_dir, f"{data_dir}/out", trainer=FAST_TRAINER
    ).cache()


def test_forecast_matches_reloaded_pipeline_predictions(spark, data_dir, steps):
    model = PipelineModel.load(f"{data_dir}/out/model/current/{FLEET_MODEL}")
    first_step_df = build_forecast_start_features(
        read_plant_series(spark, data_dir, FORECAST_START), PLANT_KEYS, FORECAST_START
    )
    later_steps_df = (
        steps.filter("step > 1")
        .withColumns(cyclical_hour_columns("dt"))
        .select(first_step_df.columns)
    )
    predictions_df = model.transform(
        first_step_df.union(later_steps_df)
    ).withColumnRenamed("prediction", "hourly_pow")
    columns = ("plant_id", "dt", "hourly_pow")
    assert_same_rows(steps.select(*columns), predictions_df.select(*columns))


@pytest.mark.parametrize("plant_id", [1, 3, 4, 5])
def test_features_use_history_and_previous_predictions(steps, plant_id):
    history = {
        dt: load
        for dt, load in make_plant_loads(plant_id).items()
        if dt < FORECAST_START
    }
    for row in sorted(steps.filter(f"plant_id = {plant_id}").collect()):
        loads = list(history.values())
        lags = [history.get(at_hour(-hours, row.dt)) for hours in (1, 24, 168)]
        rolling_std = stdev(loads[-24:]) if len(loads) > 1 else None
        assert row[6:12] == pytest.approx(
            (*lags, fmean(loads[-24:]), rolling_std, fmean(loads[-168:]))
        )
        assert np.isfinite(row.hourly_pow)
        history[row.dt] = row.hourly_pow


@pytest.mark.parametrize("plant_id", [1, 3])
def test_first_day_beats_mean_baseline_for_long_and_short_histories(steps, plant_id):
    first_day_df = steps.filter(f"plant_id = {plant_id} AND step <= 24")
    actual = make_daily_cycle(744, PLANTS[plant_id][0], plant_id)[720:]
    mae = np.abs(collect_column(first_day_df, "hourly_pow") - actual).mean()
    assert mae < np.abs(first_day_df.first().history_mean - actual).mean() / 4


def test_forecast_ignores_row_order_and_future_readings(spark, steps, tmp_path):
    past_readings = [
        row
        for row in make_plant_readings(*PLANTS)
        if row["received_at"] < FORECAST_START
    ]
    input_dir = write_tables(tmp_path, readings=past_readings[::-1])
    assert_same_rows(
        fleet_model_forecast(spark, input_dir, trainer=FAST_TRAINER), steps, tolerance=0
    )


def test_block_training_produces_same_forecast(spark, data_dir, steps, monkeypatch):
    monkeypatch.setattr(pooled_boosting, "_FEWEST_ROWS_PER_CORE", 0)
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("Fitted row by row")
    )
    assert_same_rows(
        fleet_model_forecast(spark, data_dir, trainer=FAST_TRAINER), steps, tolerance=0
    )


def test_partition_count_scales_with_row_count():
    row_counts = [0, 1, 16_001, 56_000, 1_000_000, 10**9]
    assert list(map(count_partitions, row_counts)) == [0, 1, 2, 4, 8, 4000]


def test_multi_partition_fit_is_independent_of_row_order(spark, monkeypatch):
    monkeypatch.setattr(fleet_model, "_FEWEST_ROWS", 100)
    features_df = build_feature_table(
        series(spark, make_daily_cycle(560)), PLANT_KEYS
    ).cache()
    original_df, reordered_df = (
        FAST_TRAINER.fit(train_df).transform(features_df).select("dt", "prediction")
        for train_df in (
            features_df,
            features_df.repartition(3).sortWithinPartitions("hourly_pow"),
        )
    )
    assert_same_rows(original_df, reordered_df, tolerance=0)


def test_forecast_is_empty_without_training_rows(spark, tmp_path):
    assert fleet_model_forecast(
        spark, write_tables(tmp_path, readings=make_plant_readings(3))
    ).isEmpty()


@pytest.mark.parametrize(
    "errors, patience, best",
    [
        ([5, 3, 4, 2, 2, 9], 2, 4),
        ([5, 3, 4, 3, 1], 2, 2),
        ([5, 4, 3], 50, 3),
        ([1], 1, 1),
    ],
)
def test_best_round_respects_patience(errors, patience, best):
    assert best_round(errors, patience) == best


def test_early_stopping_continues_past_temporary_error_increase(spark, monkeypatch):
    validation_errors = [9, 5, 6, 4, 3, 2, 1, 2, 2, 2, 0, 0]
    original_evaluate = GBTRegressionModel.evaluateEachIteration
    tree_counts = []

    def fake_evaluate(model, df, loss):
        tree_counts.append(len(original_evaluate(model, df, loss)))
        return validation_errors[: tree_counts[-1]]

    monkeypatch.setattr(GBTRegressionModel, "evaluateEachIteration", fake_evaluate)
    trainer = FleetTrainer(FAST_TRAINER.settings, patience=3)
    model = trainer.fit(
        build_feature_table(series(spark, make_daily_cycle(300)), PLANT_KEYS)
    )
    assert (tree_counts, count_trees(model)) == ([6, 12], 7)
