"""Window specs, filters and gap detection for hourly series."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, row_number

from meterloom.columns import Keys
from meterloom.functions.times import epoch_hours, timestamp_ntz_literal


def ordered_series_window(keys: Keys) -> WindowSpec:
    """Return a per-series window ordered by ``dt``. All its frames share one shuffle and sort."""
    return Window.partitionBy(*keys).orderBy("dt")


def full_series_window(keys: Keys) -> WindowSpec:
    """Return an unbounded window covering all rows of a series."""
    return ordered_series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def filter_before(series: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep the hours that start before ``cutoff``."""
    return series.filter(col("dt") < timestamp_ntz_literal(cutoff))


def drop_null_loads(series: DataFrame) -> DataFrame:
    """Drop rows with a null load."""
    return series.filter("hourly_pow IS NOT NULL")


def head(series: DataFrame, keys: Keys, n_rows: int) -> DataFrame:
    """Return the earliest ``n_rows`` rows of each series, with ``row_no`` starting at 1."""
    numbered = series.withColumn(
        "row_no", row_number().over(ordered_series_window(keys))
    )
    return numbered.filter(col("row_no") <= n_rows)


def tail(series: DataFrame, keys: Keys, n_rows: int) -> DataFrame:
    """Return the latest ``n_rows`` rows of each series. ``rows_back`` is 1 for the latest row."""
    descending_window = Window.partitionBy(*keys).orderBy(desc("dt"))
    numbered = series.withColumn("rows_back", row_number().over(descending_window))
    return numbered.filter(col("rows_back") <= n_rows)


def with_clock_lags(
    series: DataFrame, keys: Keys, lag_hours: Sequence[int]
) -> DataFrame:
    """Add ``load_<h>h``, the load exactly ``h`` clock hours earlier, or null if it is missing."""
    hour_window = Window.partitionBy(*keys).orderBy("hour_no")
    frames = {f"load_{h}h": hour_window.rangeBetween(-h, -h) for h in lag_hours}
    lags = {name: F.max("hourly_pow").over(frame) for name, frame in frames.items()}
    return (
        series.withColumn("hour_no", epoch_hours("dt"))
        .withColumns(lags)
        .drop("hour_no")
    )


def find_reporting_gaps(series: DataFrame, keys: Keys) -> DataFrame:
    """Find gaps of consecutive missing or null-load hours between two hours with a load.

    ``n_null_hours`` counts the hours in a gap that had readings but no valid power value.
    """
    series_window = ordered_series_window(keys)
    return (
        drop_null_loads(series.withColumn("row_no", row_number().over(series_window)))
        .withColumns(
            {
                "last_dt": lag("dt").over(series_window),
                "last_row_no": lag("row_no").over(series_window),
            }
        )
        .select(
            *keys,
            expr("last_dt + INTERVAL 1 HOUR AS gap_start"),
            expr("dt - INTERVAL 1 HOUR AS gap_end"),
            (epoch_hours("dt") - epoch_hours("last_dt") - 1)
            .cast("bigint")
            .alias("n_hours"),
            expr("bigint(row_no - last_row_no - 1) AS n_null_hours"),
        )
        .filter("n_hours > 0")
    )
