"""Tests for profiles, rollups and forecast summaries against hand-computed results.

``at_hour(0)`` is 00:00 on a Monday.
"""

from math import inf, nan

import pytest

from meterloom.columns import PLANT_KEYS
from meterloom.operators import profile, rollup, seasonality, zscore
from meterloom.operators.evaluation import rank_features
from meterloom.operators.runs import (
    select_best_trials,
    compare_runs,
    resolve_plant_settings,
)
from meterloom.operators.series import head
from tests.builders import at_hour, make_df, make_reading, series, table, collect_tuples


def machines(spark, **loads_by_machine):
    rows = [
        (1, label, at_hour(hour), load)
        for label, loads in loads_by_machine.items()
        for hour, load in (
            loads.items() if isinstance(loads, dict) else enumerate(loads)
        )
    ]
    return make_df(
        spark,
        "plant_id long, equipment string, dt timestamp_ntz, hourly_pow double",
        rows,
    )


@pytest.fixture(scope="module")
def readings(spark):
    duplicate_row = make_reading(at_hour(1), 1.0)
    edge_case_rows = [
        make_reading(at_hour(5), nan, plant_id=2, operation=0),
        make_reading(20250230000000, inf, equipment="Kiln", operation=0),
        make_reading(None, None, plant_id=3, equipment=None, operation=None),
        make_reading(at_hour(2), 7.0, operation=9),
    ]
    return table(spark, "readings", [duplicate_row, duplicate_row, *edge_case_rows])


def test_summary_counts_rows_messages_machines_and_labels_separately(readings):
    assert collect_tuples(profile.summarize_readings(readings)) == [
        (6, 17, 5, 3, 3, 2, 2, at_hour(1), at_hour(5))
    ]


def test_null_nan_and_infinity_count_as_missing(readings):
    counts_df = profile.count_missing_values(
        readings.select("active_power", "local_time", "plant_id")
    )
    assert collect_tuples(counts_df, "column_name", "n_missing", "n_rows") == [
        ("active_power", 3, 6),
        ("local_time", 1, 6),
        ("plant_id", 0, 6),
    ]


def test_value_counts_breaks_ties_by_lowest_value(readings):
    assert collect_tuples(profile.value_counts(readings, "operation")) == [
        (0, 2, 1),
        (1, 2, 2),
        (9, 1, 3),
    ]


def test_merges_power_statistics_from_partial_aggregates(readings):
    partials_df = readings.groupBy("operation").agg(*profile.power_aggregates())
    merged = profile.merge_power_statistics(partials_df, []).first()
    assert tuple(merged) == pytest.approx((3, 3, 12**0.5, 1, 7))


def test_plant_rollup_sums_machine_power_and_averages_currents(spark):
    records = [
        make_reading(at_hour(0), 10.0, current_r=1.0),
        make_reading(at_hour(0.99), 30.0, current_r=3.0),
    ]
    records += [
        make_reading(at_hour(0.5), 5.0, equipment="oven", current_r=8.0, current_s=4.0)
    ]
    records = table(
        spark, "readings", [*records, make_reading(at_hour(1), nan, current_r=inf)]
    )
    columns = ("dt", "hourly_pow", "current_r", "current_s")
    assert collect_tuples(rollup.aggregate_machine_sensors(records), *columns) == [
        (at_hour(0), 5, 8, 4),
        (at_hour(0), 20, 2, None),
        (at_hour(1), None, None, None),
    ]
    assert collect_tuples(rollup.aggregate_plant_sensors(records), *columns) == [
        (at_hour(0), 25, 5, 4),
        (at_hour(1), 0, None, None),
    ]


def test_calendar_profiles_at_weekend_boundaries(spark):
    monday = 0
    friday_night = 119
    saturday = 120
    sunday_night = 167
    next_monday = 168
    loads_df = series(
        spark,
        {monday: 1, friday_night: 8, saturday: 20, sunday_night: 40, next_monday: 3},
    )
    assert collect_tuples(seasonality.mean_load_by_hour(loads_df, PLANT_KEYS)) == [
        (1, 0, 3, 8),
        (1, 23, 2, 24),
    ]
    assert collect_tuples(seasonality.mean_load_by_day_type(loads_df, PLANT_KEYS)) == [
        (1, 0, 3, 4),
        (1, 1, 2, 30),
    ]
    weekdays = collect_tuples(
        seasonality.mean_load_by_weekday(loads_df, PLANT_KEYS),
        "dow",
        "n_hours",
        "mean_load",
    )
    assert weekdays == [(0, 2, 2), (4, 1, 8), (5, 1, 20), (6, 1, 40)]
    matrix = collect_tuples(
        seasonality.weekday_hour_matrix(loads_df, PLANT_KEYS), "dow", "h00", "h23"
    )
    assert matrix == [(0, 2, None), (4, None, 8), (5, 20, None), (6, None, 40)]


def test_daily_profile_is_normalized_by_overall_mean(spark):
    loads_df = series(spark, {0: 1, 24: 3, 1: 8, 2: None}, [-1, 1])
    daily_profile = collect_tuples(
        seasonality.normalized_daily_profile(loads_df, PLANT_KEYS),
        "plant_id",
        "hour",
        "relative_load",
    )
    assert daily_profile == [(1, 0, 0.5), (1, 1, 2), (2, 0, None), (2, 1, None)]


def test_autocorrelation_of_alternating_and_constant_series(spark):
    autocorrelation_df = seasonality.screen_lags(
        series(spark, [0, 2, None, 0, 2], [5] * 4), PLANT_KEYS, (1, 2, 4)
    )
    assert collect_tuples(autocorrelation_df) == [
        (1, 4, -0.75, 0.5, None, 0.98),
        (2, 4, None, None, None, 0.98),
    ]


def test_sweep_does_not_flag_zscore_equal_to_threshold(spark):
    # The last value of 0, 0, 0, 4 has a z-score of exactly 1.5, or 0.707 in a two-row window.
    loads_df = machines(spark, kiln=[0, 0, 0, 4], oven=[7, 7])
    assert collect_tuples(
        zscore.sweep_settings(loads_df, (2, 4), (1.0, 1.5)).drop("plant_id")
    ) == [
        (2, 1.0, 6, 0, 0),
        (2, 1.5, 6, 0, 0),
        (4, 1.0, 6, 1, 1),
        (4, 1.5, 6, 0, 0),
    ]


def test_choose_settings_breaks_ties_by_higher_threshold_then_shorter_window(spark):
    schema = (
        "plant_id long, window_rows int, threshold double, n_hours long, n_flagged long"
    )
    rows = [
        (1, 12, 2.0, 175, 4),
        (1, 168, 2.5, 175, 3),
        (1, 24, 2.5, 175, 3),
        (1, 12, 3.0, 175, 2),
    ]
    assert collect_tuples(
        zscore.choose_settings(make_df(spark, schema, rows), 0.02)
    ) == [(1, 24, 2.5)]


def test_head_returns_first_rows_of_long_and_short_series(spark):
    head_df = head(series(spark, {9: 3, 0: 1, 4: 2}, [7]), PLANT_KEYS, 2)
    assert collect_tuples(head_df, "plant_id", "row_no", "hourly_pow") == [
        (1, 1, 1),
        (1, 2, 2),
        (2, 1, 7),
    ]


def test_compare_runs_reports_metrics_and_ranks(spark):
    def make_run(run_id, val_mae, parent_run_id=None, status="FINISHED"):
        metadata = {
            "run_id": run_id,
            "parent_run_id": parent_run_id,
            "plant_id": 1,
            "status": status,
        }
        return metadata | {"metrics": [{"name": "val_mae", "value": val_mae}]}

    runs = [
        make_run(1, 2.0),
        make_run(2, 0.1),
        make_run(3, 2.0, 2),
        make_run(4, 1.0, 2, "KILLED"),
        make_run(5, 0.0),
    ]
    runs += [
        make_run(6, 1.0, status="FAILED"),
        make_run(7, nan),
        make_run(8, 1.0),
        make_run(9, inf, 8),
        make_run(11, 1.0, 10),
    ]
    nodes_df = make_df(spark, "run_id long, tree_no int", [(1, 0), (1, 0), (1, 5)])
    forecast_errors_df = make_df(
        spark,
        "plant_id long, run_id long, n_hours long, mae double",
        [(1, 1, 9, 5), (1, 5, 9, 5)],
    )
    comparison_df = compare_runs(
        table(spark, "training_runs", runs), nodes_df, forecast_errors_df
    )
    assert collect_tuples(
        comparison_df,
        "run_id",
        "n_trials",
        "val_mae",
        "place",
        "n_trees",
        "error_ratio",
    ) == [
        (1, 0, 2, 2, 2, 2.5),
        (2, 2, 2, 3, 0, None),
        (5, 0, 0, 1, 0, None),
        (6, 0, 1, None, 0, None),
        (7, 0, None, None, 0, None),
        (8, 1, None, None, 0, None),
    ]


def test_ranks_top_ten_features_by_total_gain_then_name(spark):
    run1_splits = [
        ("lag_24", 2),
        ("lag_24", 1),
        ("lag_1", 3),
        ("hour", 2),
        ("hour", 0),
        ("hour_sin", 0),
    ]
    run2_splits = [(f"sensor_{i:02d}", 1 + (i == 11)) for i in range(12)]
    splits = (
        [(1, *split) for split in run1_splits]
        + [(2, *split) for split in run2_splits]
        + [(3, "hour", 0)]
    )
    nodes = [
        (1, "leaf", 9.0, -1),
        *((run_id, name, float(gain), 1) for run_id, name, gain in splits),
    ]
    nodes = make_df(
        spark, "run_id long, feature string, gain double, left_node int", nodes
    )
    ranked_df = rank_features(nodes, ["run_id"])
    assert collect_tuples(
        ranked_df, "run_id", "place", "feature", "total_gain", "n_splits", "gain_share"
    ) == [
        (1, 1, "lag_1", 3, 1, 3 / 8),
        (1, 2, "lag_24", 3, 2, 3 / 8),
        (1, 3, "hour", 2, 2, 2 / 8),
        (2, 1, "sensor_11", 2, 1, 2 / 13),
        *((2, i + 2, f"sensor_{i:02d}", 1, 1, 1 / 13) for i in range(9)),
    ]


def make_trial(run_id, study_id, *val_maes, trees="300", **overrides):
    return {
        "run_id": run_id,
        "parent_run_id": study_id,
        "plant_id": 1,
        "status": "FINISHED",
        "params": [{"name": "n_estimators", "value": trees}],
        "metrics": [{"name": "val_mae", "value": mae} for mae in val_maes],
    } | overrides


def test_best_trial_is_earliest_finished_trial_with_lowest_final_mae(spark):
    runs = [
        make_trial(1, None, 0.1),
        make_trial(2, 1, 0.2, status="KILLED"),
        make_trial(3, 1, 0.3, 9.0),
        make_trial(5, 1, 4.0),
        make_trial(4, 1, 8.0, 4.0, trees="many"),
        make_trial(6, 1, nan),
        make_trial(8, 7),
        make_trial(10, 9, 2.0),
    ]
    best_trials_df = select_best_trials(table(spark, "training_runs", runs))
    columns = (
        "study_id",
        "run_id",
        "val_mae",
        "n_trials",
        "n_qualified",
        "n_estimators",
    )
    assert collect_tuples(best_trials_df, *columns) == [
        (1, 4, 4, 5, 3, None),
        (9, 10, 2, 1, 1, 300),
    ]


def test_plant_best_trial_takes_precedence_over_newer_fleet_wide_trial(spark):
    runs = [make_trial(2, 1, 5.0), make_trial(4, 3, 1.0, trees="700", plant_id=None)]
    plants_df = make_df(spark, "plant_id long", [(1,), (2,)])
    settings_df = resolve_plant_settings(table(spark, "training_runs", runs), plants_df)
    assert collect_tuples(settings_df, "plant_id", "settings.n_estimators") == [
        (1, 300),
        (2, 700),
    ]
