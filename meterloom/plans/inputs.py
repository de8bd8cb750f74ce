"""Shared input series and default dates for the jobs.

Lags and window frames only look backward, so a job can pass ``until`` as an exclusive upper bound
and have the filter pushed down to the scan.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterloom.columns import PLANT_KEYS
from meterloom.operators.features import build_feature_table
from meterloom.operators.per_series import repartition_by_series
from meterloom.operators.rollup import (
    filter_readings_before,
    compute_machine_load,
    roll_up_to_plant,
)
from meterloom.sources.tables import read_readings

# By default, models are validated on April 2025 and forecasts start on 1 May.
HOLDOUT_START = datetime(2025, 4, 1)
FORECAST_START = datetime(2025, 5, 1)


def machine_series(
    spark: SparkSession, data_dir: str, until: datetime | None = None
) -> DataFrame:
    """Return the hourly load for each machine."""
    readings = read_readings(spark, data_dir)
    return compute_machine_load(
        filter_readings_before(readings, until) if until else readings
    )


def read_plant_series(
    spark: SparkSession, data_dir: str, until: datetime | None = None
) -> DataFrame:
    """Return the hourly load for each plant."""
    return roll_up_to_plant(machine_series(spark, data_dir, until))


def read_plant_features(
    spark: SparkSession, data_dir: str, until: datetime | None = None
) -> DataFrame:
    """Return the feature table, partitioned by plant for downstream modeling."""
    return build_feature_table(
        repartition_by_series(read_plant_series(spark, data_dir, until), PLANT_KEYS),
        PLANT_KEYS,
    )
