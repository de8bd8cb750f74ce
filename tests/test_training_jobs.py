"""Tests for training jobs, using production settings on a synthetic fleet with daily seasonality."""

from datetime import datetime
from functools import partial
from threading import Barrier

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from meterloom.operators.fleet_model import count_trees
from meterloom.operators.rollup import compute_machine_load, roll_up_to_plant
from meterloom.operators.series import filter_before
from meterloom.plans import end_to_end, experiments, forecasts
from meterloom.plans.inputs import FORECAST_START, HOLDOUT_START, read_plant_features
from meterloom.sources.tables import read_table
from tests import brute_force, odd_tables
from tests.builders import (
    at_hour,
    collect_column,
    make_daily_cycle,
    make_reading,
    series,
    table,
    collect_tuples,
    write_tables,
)

FIRST_HOUR = datetime(2025, 3, 15)


def make_fleet_readings(changed_from=datetime.max):
    """Build readings for plant 1 (two machines, spanning 1 April and 1 May) and plant 2 (too few to train on)."""
    rows = [make_reading(at_hour(hour), 5.0, plant_id=2) for hour in range(30)]
    rows += [make_reading(None, 1.0), make_reading(at_hour(0), 1.0, equipment=None)]
    for machine_index, label in enumerate(["kiln", 'Fan 24", west']):
        for hour, load in enumerate(
            make_daily_cycle(
                1176, 1000 * (machine_index + 1), seed=machine_index
            ).round(1)
        ):
            if not 456 <= hour < 1080:
                timestamp = at_hour(hour, FIRST_HOUR)
                power = load * (5 if timestamp >= changed_from else 1)
                sensors = {
                    name: power / 100
                    for name in ("current_r", "current_s", "current_t")
                }
                sensors["reactive_power_lagging"] = None if hour % 50 == 0 else 1.0
                rows.append(make_reading(timestamp, power, equipment=label, **sensors))
    return rows


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    tables = {
        "readings": make_fleet_readings(),
        "training_runs": odd_tables.training_runs(),
    }
    return write_tables(tmp_path_factory.mktemp("fleet"), **tables)


def to_pandas(df):
    return df.toArrow().to_pandas()


def read_output_csv(output_dir, name):
    return pd.concat(
        map(pd.read_csv, output_dir.glob(f"current/{name}/**/*.csv")), ignore_index=True
    )


def reference_forecast(nodes_df, features_df, start=FORECAST_START, n_hours=30):
    history = dict(
        collect_tuples(filter_before(features_df, start), "dt", "hourly_pow")
    )
    return pytest.approx(
        brute_force.forecast(nodes_df.toArrow().to_pylist(), history, start, n_hours)
    )


def test_saved_model_forecasts_match_reference(spark, odd_dir):
    forecast_pdf = to_pandas(
        forecasts.saved_model_recursive_forecast(spark, odd_dir)
    ).sort_values("step")
    assert set(zip(forecast_pdf.plant_id, forecast_pdf.run_id)) == {(1, 2), (2, 3)}
    for (plant_id, run_id), loads in forecast_pdf.groupby(
        ["plant_id", "run_id"]
    ).hourly_pow:
        nodes_df = read_table(spark, odd_dir, "forecaster_nodes").where(
            f"run_id = {run_id}"
        )
        features_df = read_plant_features(spark, odd_dir).where(
            f"plant_id = {plant_id}"
        )
        assert list(loads) == reference_forecast(nodes_df, features_df, n_hours=672)


def test_sensor_experiment_metrics_match_written_predictions(spark, fleet, tmp_path):
    metrics = sorted(
        experiments.sensor_covariate_experiment(spark, fleet, str(tmp_path)).collect()
    )
    assert [row[:4] for row in metrics] == [
        (1, "sensors", 504, 48),
        (1, "sensors_lags", 329, 47),
    ]
    predictions = pd.read_parquet(tmp_path / "current/holdout_predictions").groupby(
        "feature_set"
    )
    for row, (_, group_pdf) in zip(metrics, predictions):
        assert row.mae == pytest.approx(
            (group_pdf.prediction - group_pdf.hourly_pow).abs().mean()
        )
        assert row.mae <= row.rmse < row.baseline_mae / 4
    energy = predictions.get_group("sensors").prediction.sum()
    assert read_output_csv(tmp_path, "forecast_report").may_bill[0] == pytest.approx(
        180 * energy
    )
    # The synthetic load is a sine function of the hour, and the current is proportional to the load.
    top_features = (
        read_output_csv(tmp_path, "feature_ranking").query("place == 1").feature
    )
    assert len(top_features) == 2 and set(top_features) <= {"current_r", "hour_sin"}


def test_lag_experiment_beats_mean_baseline_and_writes_forecast(spark, fleet, tmp_path):
    holdout_pdf = to_pandas(
        experiments.lag_holdout_experiment(spark, fleet, str(tmp_path))
    )
    assert len(holdout_pdf) == 144 and holdout_pdf.dt.min() == HOLDOUT_START
    assert holdout_pdf.mae[0] == pytest.approx(
        (holdout_pdf.prediction - holdout_pdf.hourly_pow).abs().mean()
    )
    assert (
        holdout_pdf.mae[0]
        < (holdout_pdf.baseline - holdout_pdf.hourly_pow).abs().mean() / 4
    )
    report_pdf = read_output_csv(tmp_path, "forecast_report")
    assert (len(report_pdf), report_pdf.id.max()) == (672, "2025-05-28 23:00:00")


def test_recursive_backtest_does_not_leak_holdout_data(spark, fleet, tmp_path):
    perturbed_dir = write_tables(
        tmp_path, readings=make_fleet_readings(changed_from=HOLDOUT_START)
    )
    original_df = experiments.recursive_backtest(spark, fleet, f"{tmp_path}/out")
    perturbed_df = experiments.recursive_backtest(spark, perturbed_dir)
    [expected_mae] = original_df.selectExpr(
        "avg(abs(recursive_pred - hourly_pow))"
    ).first()
    [written_mae] = read_output_csv(tmp_path / "out", "backtest_errors").recursive_mae
    assert written_mae == pytest.approx(expected_mae)
    assert collect_column(original_df, "step") == list(range(1, 49))
    assert collect_column(original_df, "recursive_pred") == collect_column(
        perturbed_df, "recursive_pred"
    )
    assert collect_column(original_df, "one_step_pred") != collect_column(
        perturbed_df, "one_step_pred"
    )
    assert collect_column(original_df, "one_step_pred")[0] == pytest.approx(
        collect_column(original_df, "recursive_pred")[0]
    )


def test_bottom_up_and_direct_forecasts_beat_mean_baseline_with_new_machine(
    spark, tmp_path
):
    new_machine_readings = [
        make_reading(at_hour(hour, HOLDOUT_START), 1.0, equipment="new")
        for hour in range(48)
    ]
    data_dir = write_tables(
        tmp_path, readings=make_fleet_readings() + new_machine_readings
    )
    metrics = sorted(
        experiments.bottom_up_forecast_comparison(spark, data_dir).collect()
    )
    assert [row[:3] for row in metrics] == [(1, "bottom_up", 144), (1, "direct", 144)]
    assert all(row.mae <= row.rmse < row.baseline_mae / 4 for row in metrics)


def test_fleet_model_scores_plant_without_training_data(spark, tmp_path):
    loads = make_daily_cycle(240, level=500, seed=5)
    new_plant_readings = [
        make_reading(at_hour(hour, HOLDOUT_START), load, plant_id=3)
        for hour, load in enumerate(loads)
    ]
    data_dir = write_tables(
        tmp_path, readings=make_fleet_readings() + new_plant_readings
    )
    metrics = sorted(
        experiments.fleet_model_comparison(spark, data_dir, f"{data_dir}/out").collect()
    )
    assert [row[:3] for row in metrics] == [
        (1, "fleet", 144),
        (1, "own", 144),
        (3, "fleet", 72),
    ]
    assert all(row.smape < 3 for row in metrics)

    reloaded_model = PipelineModel.load(f"{data_dir}/out/current/fleet_model")
    scored_pdf = to_pandas(
        reloaded_model.transform(read_plant_features(spark, data_dir)).drop("features")
    )
    mae = (
        (scored_pdf.prediction - scored_pdf.hourly_pow)
        .abs()[scored_pdf.plant_id == 3]
        .mean()
    )
    assert mae == pytest.approx(metrics[-1].mae)
    assert count_trees(reloaded_model) == metrics[0].n_trees < metrics[1].n_trees == 500


def test_baseline_model_is_saved_concurrently_with_cross_validation(
    spark, empty_dir, monkeypatch
):
    start_barrier = Barrier(2, timeout=60)

    def run_after_barrier(func, *args):
        start_barrier.wait()
        return func(*args)

    for name in ("cross_validate", "save_model"):
        monkeypatch.setattr(
            end_to_end, name, partial(run_after_barrier, getattr(end_to_end, name))
        )
    assert end_to_end.forecast_and_detect_baseline(spark, empty_dir).isEmpty()
