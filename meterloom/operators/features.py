"""Calendar, lag and rolling features. None uses the current or a future row's load (no leakage)."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lag,
    row_number,
    stddev_samp,
    when,
)

from meterloom.columns import Keys
from meterloom.functions.times import cyclical_hour_columns, timestamp_ntz_literal
from meterloom.operators.series import ordered_series_window, tail, drop_null_loads

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
LAGS = (1, HOURS_PER_DAY, HOURS_PER_WEEK)

# Input features of the forecaster and the isolation forests. Saved models reference these names.
HOUR_FEATURES = ("hour", "hour_sin", "hour_cos")
HISTORY_FEATURES = (
    "lag_1",
    "lag_24",
    "lag_168",
    "rolling_mean_24",
    "rolling_std_24",
    "rolling_mean_168",
)
FORECAST_FEATURES = (*HOUR_FEATURES, *HISTORY_FEATURES)
DETECTOR_FEATURES = ("hourly_pow", "lag_1", "lag_24", "rolling_mean_24")


def with_forecast_features(series_df: DataFrame, keys: Keys) -> DataFrame:
    """Drop rows with a null load and add ``FORECAST_FEATURES``.

    Lags and window frames are row-based, so they reach further back in time after a gap.
    ``is_warm`` flags rows with a full week of preceding rows and therefore complete features.
    """
    window = ordered_series_window(keys)
    day_window = window.rowsBetween(-HOURS_PER_DAY, -1)
    week_window = window.rowsBetween(-HOURS_PER_WEEK, -1)
    return drop_null_loads(series_df).withColumns(
        {
            **cyclical_hour_columns("dt"),
            **{
                f"lag_{offset}": lag("hourly_pow", offset).over(window)
                for offset in LAGS
            },
            "rolling_mean_24": avg("hourly_pow").over(day_window),
            "rolling_std_24": stddev_samp("hourly_pow").over(day_window),
            "rolling_mean_168": avg("hourly_pow").over(week_window),
            "is_warm": row_number().over(window) > HOURS_PER_WEEK,
        }
    )


def build_feature_table(series_df: DataFrame, keys: Keys) -> DataFrame:
    """Build the training table with all features, excluding each series' one-week warm-up.

    Spark prunes the window expressions of features that are not selected downstream.
    """
    return with_forecast_features(series_df, keys).filter("is_warm").drop("is_warm")


def with_detector_features(series_df: DataFrame, keys: Keys) -> DataFrame:
    """Add ``DETECTOR_FEATURES``. Null loads are kept and propagate to the derived features."""
    window = ordered_series_window(keys)
    return series_df.withColumns(
        {
            "lag_1": lag("hourly_pow", 1).over(window),
            "lag_24": lag("hourly_pow", HOURS_PER_DAY).over(window),
            "rolling_mean_24": trailing_aggregate(avg, window, HOURS_PER_DAY),
        }
    )


def trailing_aggregate(
    agg_func: Callable[[str], Column], window: WindowSpec, n_rows: int
) -> Column:
    """Aggregate the previous ``n_rows`` loads, returning null unless all of them are present."""
    frame = window.rowsBetween(-n_rows, -1)
    return when(
        count("hourly_pow").over(frame) == n_rows, agg_func("hourly_pow").over(frame)
    )


def has_all_features(features: Keys) -> Column:
    """Return a predicate that is true when all the given features are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in features))


def build_forecast_start_features(
    history_df: DataFrame, keys: Keys, start: datetime
) -> DataFrame:
    """Build each series' features for the first forecast hour.

    Unlike in training, lags are looked up by timestamp and are null if that hour is missing.
    Rolling statistics use the latest rows regardless of their age or count.
    """
    counted_df = history_df.withColumn(
        "n_history", count("*").over(Window.partitionBy(*keys))
    )
    last_day_filter = f"FILTER (WHERE rows_back <= {HOURS_PER_DAY})"
    return (
        tail(counted_df, keys, HOURS_PER_WEEK)
        .withColumn("start", timestamp_ntz_literal(start))
        .groupBy(*keys, "start", "n_history")
        .agg(
            *(
                expr(
                    f"max(hourly_pow) FILTER (WHERE dt = start - INTERVAL {h} HOURS) AS lag_{h}"
                )
                for h in LAGS
            ),
            expr(f"avg(hourly_pow) {last_day_filter} AS rolling_mean_24"),
            expr(f"stddev_samp(hourly_pow) {last_day_filter} AS rolling_std_24"),
            expr("avg(hourly_pow) AS rolling_mean_168"),
        )
        .withColumns({"dt": col("start"), **cyclical_hour_columns("start")})
        .select(*keys, "dt", "n_history", *FORECAST_FEATURES)
    )
