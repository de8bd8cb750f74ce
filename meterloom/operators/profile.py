"""Data profiling for raw readings: counts, missing values and distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    stddev_samp,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    to_date,
    when,
    xxhash64,
)

from meterloom.columns import MACHINE_KEYS, MEASURES, PLANT_KEYS, Keys
from meterloom.functions.numbers import count_finite, finite_or_null, stable_mean
from meterloom.functions.times import is_packed_time, unpack_valid_time
from meterloom.operators.joins import combine_summaries
from meterloom.operators.quantiles import (
    QUARTILES,
    estimate_quantiles,
    exact_quantiles,
    quantile_sketch,
)
from meterloom.operators.ranking import with_rank
from meterloom.operators.rollup import is_usable

# A theta sketch of 2^14 entries is exact up to that count and has a 0.8% standard error beyond.
_SKETCH_BITS = 14


def summarize_readings(readings: DataFrame) -> DataFrame:
    """Return one row with exact row, message, plant and machine counts, and the time range."""
    valid_time = when(is_packed_time("local_time"), col("local_time"))
    fleet_stats = (
        readings.select(*MACHINE_KEYS, valid_time.alias("time"))
        .groupBy(*MACHINE_KEYS)
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(time) AS n_times"),
            expr("min(time) AS earliest"),
            expr("max(time) AS latest"),
        )
        .selectExpr(
            "ifnull(sum(n_rows), 0) AS n_rows",
            "count(DISTINCT plant_id) AS n_plants",
            "count(equipment) AS n_machines",
            "count(DISTINCT equipment) AS n_labels",
            "ifnull(sum(n_rows - n_times), 0) AS n_invalid_times",
            "min(earliest) AS earliest",
            "max(latest) AS latest",
        )
    )
    # Message IDs are consecutive, so pack them into 64-bit bitmaps to reduce shuffle size.
    message_count = (
        readings.groupBy(expr("shiftright(reading_id, 6)"))
        .agg(expr("bit_or(shiftleft(1L, int(reading_id & 63))) AS seen"))
        .selectExpr("ifnull(sum(bit_count(seen)), 0) AS n_messages")
    )
    return combine_summaries(fleet_stats, message_count).select(
        "n_rows",
        lit(len(readings.columns)).alias("n_columns"),
        *("n_messages", "n_plants", "n_machines", "n_labels", "n_invalid_times"),
        unpack_valid_time("earliest").alias("first_time"),
        unpack_valid_time("latest").alias("last_time"),
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's data type and its count of null, NaN or infinite values."""
    return merge_missing_counts(df.agg(*non_missing_count_aggregates(df)))


def non_missing_count_aggregates(df: DataFrame) -> list[Column]:
    """Return row count and per-column non-missing count aggregates for ``merge_missing_counts``."""
    entries = []
    for name, dtype in df.dtypes:
        n_present = (
            count_finite(f"`{name}`") if dtype == "double" else count(f"`{name}`")
        )
        entries.append(struct(lit(name), lit(dtype), n_present))
    return [expr("count(*) AS n_rows"), array(*entries).alias("presence")]


def merge_missing_counts(partial_counts: DataFrame) -> DataFrame:
    """Merge partial ``non_missing_count_aggregates`` into per-column missing value counts."""
    return (
        partial_counts.selectExpr(
            "n_rows", "inline(presence) AS (column_name, data_type, n_present)"
        )
        .groupBy("column_name", "data_type")
        .agg(
            expr("sum(n_rows - n_present) AS n_missing"), expr("sum(n_rows) AS n_rows")
        )
    )


def value_counts(df: DataFrame, column: str, weight: str = "1") -> DataFrame:
    """Count and rank the non-null values of ``column``, weighting each row by ``weight``."""
    counts = (
        df.filter(isnotnull(column))
        .groupBy(column)
        .agg(expr(f"sum({weight}) AS n_rows"))
    )
    return with_rank(counts, [], by="n_rows", ties=column)


def describe_power(readings: DataFrame) -> DataFrame:
    """Return one row with the count, mean, stddev, min, max and exact quartiles of finite power."""
    stats = combine_summaries(
        readings.agg(*power_aggregates()), exact_quantiles(readings, [], "active_power")
    )
    return stats.select(
        "n_values", "mean_power", "std_power", "min_power", *QUARTILES, "max_power"
    )


def describe_machines(readings: DataFrame) -> DataFrame:
    """Return raw power statistics per machine, ranked by mean power within each plant."""
    machines = (
        readings.filter("equipment IS NOT NULL")
        .groupBy(*MACHINE_KEYS)
        .agg(*power_aggregates())
    )
    return with_rank(machines, PLANT_KEYS, by="mean_power", ties="equipment")


def merge_power_statistics(partial_stats: DataFrame, keys: Keys) -> DataFrame:
    """Merge partial ``power_aggregates`` into overall statistics for each group."""
    mean = "try_divide(sum(n_values * mean_power), sum(n_values))"
    ss_within = "ifnull(sum((n_values - 1) * std_power * std_power), 0)"
    ss_between = (
        f"sum(n_values * mean_power * mean_power) - sum(n_values) * pow({mean}, 2)"
    )
    variance = f"try_divide({ss_within} + greatest({ss_between}, 0), sum(n_values) - 1)"
    return partial_stats.groupBy(*keys).agg(
        expr("ifnull(sum(n_values), 0) AS n_values"),
        expr(f"{mean} AS mean_power"),
        expr(f"sqrt({variance}) * int(min(min_power) < max(max_power)) AS std_power"),
        expr("min(min_power) AS min_power"),
        expr("max(max_power) AS max_power"),
    )


def sketch_quartiles(
    df: DataFrame, keys: Keys, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the exact count, min and max and approximate quartiles per group and measure.

    Combinations with no finite values are omitted.
    """
    summaries = (
        struct(
            expr(f"'{name}' AS measure"),
            expr(f"count({name}) AS n_values"),
            expr(f"min({name}) AS min_value"),
            expr(f"max({name}) AS max_value"),
            quantile_sketch(name).alias("sketch"),
        )
        for name in measures
    )
    return (
        df.withColumns({name: finite_or_null(name) for name in measures})
        .groupBy(*keys)
        .agg(array(*summaries).alias("summaries"))
        .select(*keys, inline("summaries"))
        .filter("n_values > 0")
        .withColumns(estimate_quantiles("sketch"))
        .select(*keys, "measure", "n_values", "min_value", *QUARTILES, "max_value")
    )


def estimate_daily_distinct_counts(readings: DataFrame) -> DataFrame:
    """Return daily usable row counts and approximate distinct machine and measurement counts.

    A theta sketch retains the smallest hashes, so its estimate depends only on the set of values
    and is unaffected by row order or duplicates.
    """

    def approx_distinct(*columns: str) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(xxhash64(*columns), _SKETCH_BITS))

    return (
        readings.filter(is_usable())
        .groupBy(expr("local_time - local_time % 1000000 AS reading_date"))
        .agg(
            expr("count(*) AS n_rows"),
            approx_distinct(*MACHINE_KEYS).alias("n_machines"),
            approx_distinct(*MACHINE_KEYS, "local_time").alias("n_measurements"),
        )
        .withColumn("reading_date", to_date(unpack_valid_time("reading_date")))
    )


def power_aggregates() -> list[Column]:
    """Return count, mean, stddev, min and max aggregates over finite power values."""
    power = finite_or_null("active_power")
    # Merging partial moments can give a stuck meter a nonzero stddev, but its range is exactly 0.
    has_variation = (F.min(power) < F.max(power)).cast("int")
    return [
        count(power).alias("n_values"),
        stable_mean("active_power").alias("mean_power"),
        (stddev_samp(power) * has_variation).alias("std_power"),
        F.min(power).alias("min_power"),
        F.max(power).alias("max_power"),
    ]
