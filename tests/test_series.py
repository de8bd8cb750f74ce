from math import inf, nan
from statistics import stdev

import pytest

from meterloom.columns import PLANT_KEYS
from meterloom.operators import rollup
from meterloom.operators.features import (
    build_feature_table,
    build_forecast_start_features,
    with_detector_features,
)
from meterloom.operators.series import find_reporting_gaps, with_clock_lags
from tests.builders import (
    at_hour,
    collect_column,
    make_reading,
    series,
    table,
    collect_tuples,
)


def test_plant_load_is_sum_of_machine_means(spark):
    readings = [
        make_reading(at_hour(0), 10.0),
        make_reading(at_hour(3599 / 3600), 20.0),
        make_reading(at_hour(0.5), 100.0, equipment="Kiln"),
        *(make_reading(at_hour(1), power) for power in (None, nan, inf)),
    ]
    machine_load_df = rollup.compute_machine_load(table(spark, "readings", readings))
    assert collect_column(machine_load_df, "hourly_pow", ["dt", "equipment"]) == [
        100,
        15,
        None,
    ]
    assert collect_tuples(rollup.roll_up_to_plant(machine_load_df)) == [
        (1, at_hour(0), 115),
        (1, at_hour(1), 0),
    ]


def test_every_reading_is_either_rolled_up_or_rejected(spark):
    readings = [
        make_reading(at_hour(0), 1.0),
        make_reading(None, 1.0),
        make_reading(0, 1.0, equipment=None),
    ]
    readings_df = table(spark, "readings", readings)
    assert collect_tuples(
        rollup.compute_machine_load_with_counts(readings_df), "n_readings"
    ) == [(1,)]
    assert collect_tuples(rollup.get_rejected_readings(readings_df), "reason") == [
        ("bad_time",),
        ("no_equipment",),
    ]


@pytest.mark.parametrize("moment, n_kept", [(0, 0), (0.25, 2), (1, 2), (1.001, 3)])
def test_time_cutoff_keeps_whole_hours(spark, moment, n_kept):
    readings_df = table(
        spark,
        "readings",
        [make_reading(at_hour(hour), 1.0) for hour in (0, 3599 / 3600, 1)],
    )
    assert rollup.filter_readings_before(readings_df, at_hour(moment)).count() == n_kept


def test_feature_values_for_linear_series(spark):
    rows = sorted(
        build_feature_table(series(spark, range(200), range(168)), PLANT_KEYS).collect()
    )
    assert len(rows) == 32
    assert rows[0][2:] == pytest.approx(
        (168, 0, 0, 1, 167, 144, 0, 155.5, stdev(range(24)), 83.5)
    )


def test_row_lags_span_gaps_but_clock_lags_do_not(spark):
    sparse_df = series(spark, {0: 1, 1: 2, 3: 4})
    assert collect_column(with_detector_features(sparse_df, PLANT_KEYS), "lag_1") == [
        None,
        1,
        2,
    ]
    assert collect_column(with_clock_lags(sparse_df, PLANT_KEYS, [1]), "load_1h") == [
        None,
        1,
        None,
    ]


def test_rolling_mean_is_null_for_24_rows_after_null_load(spark):
    features_df = with_detector_features(
        series(spark, [1] * 25 + [None] + [1] * 25), PLANT_KEYS
    )
    non_null_indices = [
        i
        for i, mean in enumerate(collect_column(features_df, "rolling_mean_24"))
        if mean is not None
    ]
    assert non_null_indices == [24, 25, 50]


def test_start_features_use_clock_lags_and_row_based_windows(spark):
    history_df = series(spark, {0: 2, 176: 4, 190: 9}, {3: 5})
    columns = ("n_history", "lag_1", "lag_24", "rolling_mean_24", "rolling_std_24")
    single_row_features, sparse_features = collect_tuples(
        build_forecast_start_features(history_df, PLANT_KEYS, at_hour(200)), *columns
    )
    assert sparse_features == pytest.approx((3, None, 4, 5, stdev([2, 4, 9])))
    assert single_row_features == (1, None, None, 5, None)


def test_reporting_gaps_are_bounded_by_non_null_loads_and_count_null_hours(spark):
    loads = {0: None, 1: 0, 2: None, 5: 3, 6: 3, 8: 1, 9: None}
    gaps = collect_tuples(find_reporting_gaps(series(spark, loads), PLANT_KEYS))
    assert gaps == [
        (1, at_hour(2), at_hour(4), 3, 1),
        (1, at_hour(7), at_hour(7), 1, 0),
    ]
