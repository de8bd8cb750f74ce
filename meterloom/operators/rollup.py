"""Aggregate raw readings into hourly series.

For most jobs this is the only scan of the raw readings. Map-side partial aggregation reduces each
task's rows to one per machine hour before the shuffle, so even a meter that sends a third of all
rows causes no downstream skew.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnotnull, lit

from meterloom.columns import COVARIATES, MACHINE_KEYS, Keys
from meterloom.functions.numbers import (
    count_finite,
    mean_of_parts,
    stable_mean,
    stable_sum,
    stable_sum_parts,
)
from meterloom.functions.times import (
    is_packed_time,
    truncate_packed_to_hour,
    unpack_valid_time,
)


def is_usable() -> Column:
    """Return a predicate for readings that have a machine and a valid timestamp. Never null."""
    return isnotnull("equipment") & is_packed_time("local_time")


def get_rejected_readings(readings: DataFrame) -> DataFrame:
    """Return the readings excluded from all rollups, each with its rejection ``reason``.

    Other measures are pruned, since including them would scan every column of every row for just
    a few rejects. Readings from CSV keep their existing ``reason`` and ``raw_line``.
    """
    reason_columns = ["IF(equipment IS NULL, 'no_equipment', 'bad_time') AS reason"]
    reason_columns = (
        ["reason", "raw_line"] if "raw_line" in readings.columns else reason_columns
    )
    rejected = readings.filter(~is_usable())
    return rejected.selectExpr(
        "reading_id", *MACHINE_KEYS, "local_time", "active_power", *reason_columns
    )


def filter_readings_before(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep readings whose clock hour starts before ``cutoff``. Supports predicate pushdown."""
    last_hour = cutoff - datetime.resolution
    return readings.filter(f"local_time <= {last_hour:%Y%m%d%H}5959")


def aggregate_by_machine_hour(
    readings: DataFrame, *extra_keys: str, **aggregates: Column
) -> DataFrame:
    """Aggregate the usable readings by machine, clock hour ``dt`` and any ``extra_keys``.

    Rows are grouped on the packed integer, and a timestamp is built only once per group.
    """
    return (
        readings.filter(is_usable())
        .groupBy(
            *MACHINE_KEYS,
            *extra_keys,
            truncate_packed_to_hour("local_time").alias("packed_hour"),
        )
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(
            *MACHINE_KEYS,
            *extra_keys,
            unpack_valid_time("packed_hour").alias("dt"),
            *aggregates,
        )
    )


def compute_machine_load(readings: DataFrame) -> DataFrame:
    """Return mean finite power per machine and clock hour, null if the hour has no such values."""
    return aggregate_by_machine_hour(readings, hourly_pow=stable_mean("active_power"))


def partial_power_aggregates() -> dict[str, Column]:
    """Return mergeable partial aggregates of hourly load for ``aggregate_by_machine_hour``."""
    high, low = stable_sum_parts("active_power")
    return {
        "n_values": count_finite("active_power"),
        "power_high": high,
        "power_low": low,
    }


def merge_power_totals(
    partial_totals: DataFrame, keys: Keys, **aggregates: Column
) -> DataFrame:
    """Merge ``partial_power_aggregates`` into an hourly series, bit-identical to a single pass."""
    aggregates |= {name: F.sum(name) for name in partial_power_aggregates()}
    return (
        partial_totals.groupBy(*keys, "dt")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumn("hourly_pow", mean_of_parts("power_high", "power_low", "n_values"))
    )


def compute_machine_load_with_counts(readings: DataFrame) -> DataFrame:
    """Return hourly machine load with the counts of readings and finite values in each hour."""
    return aggregate_by_machine_hour(
        readings,
        hourly_pow=stable_mean("active_power"),
        n_readings=count("*"),
        n_values=count_finite("active_power"),
    )


def aggregate_machine_sensors(readings: DataFrame) -> DataFrame:
    """Return hourly machine load with the hourly means of phase currents and reactive power."""
    means = {name: stable_mean(name) for name in COVARIATES}
    return aggregate_by_machine_hour(
        readings, hourly_pow=stable_mean("active_power"), **means
    )


def roll_up_to_plant(
    machine_series: DataFrame, *extra_keys: str, **aggregates: Column
) -> DataFrame:
    """Sum hourly machine means into plant load, using 0 for hours where all means are null.

    Summing means rather than readings avoids overweighting machines that report more often.
    """
    load = coalesce(stable_sum("hourly_pow"), lit(0.0)).alias("hourly_pow")
    extra_aggregates = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return machine_series.groupBy("plant_id", *extra_keys, "dt").agg(
        load, *extra_aggregates
    )


def compute_plant_load_with_counts(
    machine_series: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return hourly plant load with the number of machines that had a non-null load."""
    return roll_up_to_plant(
        machine_series, n_machines=count("hourly_pow"), **aggregates
    )


def aggregate_plant_sensors(readings: DataFrame) -> DataFrame:
    """Return hourly plant load with each covariate averaged over the per-machine means."""
    means = {name: stable_mean(name) for name in COVARIATES}
    return roll_up_to_plant(aggregate_machine_sensors(readings), **means)
