"""Tests for the physical plan properties that jobs rely on to scale to large data."""

import re

import pytest

from meterloom.operators.exports import parse_lines, get_quarantined_lines
from meterloom.plans import anomalies, exploration, preparation, profiling
from meterloom.sources.tables import read_table
from tests.compare import physical_plan


@pytest.mark.parametrize(
    "job, n_shuffles",
    [
        (preparation.machine_hourly_load, 1),
        (preparation.plant_hourly_load, 2),
        (preparation.machine_feature_table, 2),
        (preparation.clock_lag_lookup, 2),
        (preparation.plant_feature_table, 3),
        (preparation.expanding_folds, 3),
        (preparation.forecast_start_features, 3),
        (profiling.machine_reporting_gaps, 2),
        (profiling.machine_seasonality_screen, 2),
        (profiling.plant_load_pacf, 3),
        (anomalies.machine_anomaly_episodes, 2),
        (anomalies.zscore_setting_sweep, 3),
        (anomalies.plant_zscore_alerts, 3),
    ],
)
def test_series_jobs_scan_four_columns_once_without_python_udfs(
    spark, sample_dir, job, n_shuffles
):
    result_df = job(spark, sample_dir)
    plan = physical_plan(result_df)
    [pushed_filters] = re.findall(
        "PushedFilters: (.*)", physical_plan(result_df, "formatted")
    )
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "plant_id",
        "equipment",
        "local_time",
        "active_power",
    ]
    assert (
        "IsNotNull(equipment)" in pushed_filters
        and "GreaterThanOrEqual(local_time" in pushed_filters
    )
    assert plan.count("Exchange") == n_shuffles
    assert "HashAggregate" in plan.rpartition("Exchange")[2]
    assert not re.search("Python|Arrow|SinglePartition|Join", plan)


@pytest.mark.parametrize(
    "job", [anomalies.machine_anomaly_ranking, preparation.forecast_start_features]
)
def test_time_cutoff_is_pushed_down_to_scan(spark, sample_dir, job):
    plan = physical_plan(job(spark, sample_dir), "formatted")
    assert "LessThanOrEqual(local_time,20250430235959)" in plan


def test_forest_features_and_fitting_share_one_shuffle(spark, sample_dir):
    plan = physical_plan(anomalies.machine_detector_counts(spark, sample_dir))
    assert (plan.count("Exchange"), plan.count("REPARTITION_BY_NUM")) == (3, 1)


def test_export_lines_are_split_once_and_never_shuffled(spark, sample_dir):
    plan = physical_plan(
        get_quarantined_lines(
            parse_lines(read_table(spark, sample_dir, "export_files"))
        )
    )
    assert plan.count("split(line#") == 1
    assert not re.search("Python|Arrow|Exchange", plan)


def test_profile_readings_scans_input_six_times(spark, odd_dir):
    readings_df = read_table(spark, odd_dir, "readings")
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    exploration.profile_readings(
        readings_df.mapInArrow(count_rows, readings_df.schema)
    ).collect()
    assert row_counter.value == 6 * readings_df.count()
