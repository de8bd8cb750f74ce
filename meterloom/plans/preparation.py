"""Jobs that build hourly series, feature tables and training sets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterloom.columns import MACHINE_KEYS, PLANT_KEYS
from meterloom.functions.times import cyclical_hour_columns
from meterloom.operators import features, rollup, series
from meterloom.operators.splits import split_at, with_folds
from meterloom.plans.inputs import (
    FORECAST_START,
    HOLDOUT_START,
    machine_series,
    read_plant_features,
    read_plant_series,
)
from meterloom.sources.results import publish
from meterloom.sources.tables import read_readings


def machine_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean power per machine and hour, with counts of readings and valid power values."""
    return rollup.compute_machine_load_with_counts(read_readings(spark, data_dir))


def plant_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum hourly machine means per plant and count the contributing machines."""
    return rollup.compute_plant_load_with_counts(machine_series(spark, data_dir))


def machine_hourly_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means of power, phase currents and reactive power per machine."""
    return rollup.aggregate_machine_sensors(read_readings(spark, data_dir))


def plant_hourly_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly plant load with mean currents, reactive power and cyclical hour features."""
    return rollup.aggregate_plant_sensors(read_readings(spark, data_dir)).withColumns(
        cyclical_hour_columns("dt")
    )


def plant_load_preview(
    spark: SparkSession, data_dir: str, n_hours: int = 10
) -> DataFrame:
    """Return the first ``n_hours`` rows of each plant's load to spot-check the rollup."""
    preview = series.head(read_plant_series(spark, data_dir), PLANT_KEYS, n_hours)
    return preview.select("plant_id", "row_no", "dt", "hourly_pow")


def plant_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine forecasting features for every hour after each plant's first week."""
    return read_plant_features(spark, data_dir)


def machine_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the isolation forest features per machine and hour, with a completeness flag."""
    features_df = features.with_detector_features(
        machine_series(spark, data_dir), MACHINE_KEYS
    )
    return features_df.withColumn(
        "is_complete", features.has_all_features(features.DETECTOR_FEATURES)
    )


def clock_lag_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly machine load with time-based lags of exactly one hour, day and week."""
    return series.with_clock_lags(
        machine_series(spark, data_dir), MACHINE_KEYS, features.LAGS
    )


def forecast_start_features(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Build each plant's model input features for the first forecast hour."""
    return features.build_forecast_start_features(
        read_plant_features(spark, data_dir, until=start), PLANT_KEYS, start
    )


def train_holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = HOLDOUT_START,
) -> DataFrame:
    """Write and summarize the train (before ``cutoff``) and holdout (from ``cutoff``) sets."""
    features_df = split_at(read_plant_features(spark, data_dir), cutoff)
    features_df = features_df.withColumn(
        "split", expr("IF(is_holdout, 'holdout', 'train')")
    ).drop("is_holdout")
    with publish(spark, output_dir) as results:
        results.write_table("feature_sets", features_df, divide_by=["split"])
    return (
        results.read_table("feature_sets", features_df.schema)
        .groupBy("plant_id", "split")
        .agg(
            expr("count(*) AS n_rows"),
            expr("min(dt) AS first_dt"),
            expr("max(dt) AS last_dt"),
            expr("avg(hourly_pow) AS mean_load"),
        )
    )


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's three expanding-window folds, with rows labeled train or validate."""
    role_expr = "IF(is_holdout, 'validate', 'train') AS role"
    folds_df = with_folds(read_plant_features(spark, data_dir), PLANT_KEYS)
    return folds_df.selectExpr(
        "plant_id", "fold", "dt", "row_no", role_expr, "hourly_pow"
    )
