"""Daily and weekly seasonality of hourly series: calendar profiles and autocorrelation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    lag,
    lit,
    sqrt,
    try_divide,
    weekday,
    when,
)

from meterloom.columns import Keys
from meterloom.functions.numbers import mean_of_parts, stable_mean, stable_sum_parts
from meterloom.functions.times import is_weekend
from meterloom.operators.features import HOURS_PER_DAY, LAGS
from meterloom.operators.per_series import repartition_by_series
from meterloom.operators.series import (
    ordered_series_window,
    full_series_window,
    drop_null_loads,
)

# Two-sided 95% critical value of the standard normal distribution.
_Z_CRITICAL_95 = 1.96


def mean_load_by_hour(series: DataFrame, keys: Keys) -> DataFrame:
    """Return the mean load of each series by hour of day."""
    return _seasonal_profile(series, keys, F.hour("dt").alias("hour"))


def mean_load_by_weekday(series: DataFrame, keys: Keys) -> DataFrame:
    """Return the mean load of each series by day of week (Monday is 0)."""
    return _seasonal_profile(series, keys, weekday("dt").alias("dow"))


def mean_load_by_day_type(series: DataFrame, keys: Keys) -> DataFrame:
    """Return the mean load of each series on weekdays (0) and weekends (1)."""
    return _seasonal_profile(series, keys, is_weekend("dt").alias("is_weekend"))


def weekday_hour_matrix(series: DataFrame, keys: Keys) -> DataFrame:
    """Pivot mean load by hour into ``h00`` to ``h23``, with one row per series and day of week."""
    hourly_mean_exprs = (
        f"avg(hourly_pow) FILTER (WHERE hour = {hour}) AS h{hour:02d}"
        for hour in range(HOURS_PER_DAY)
    )
    return (
        series.withColumns({"dow": weekday("dt"), "hour": F.hour("dt")})
        .groupBy(*keys, "dow")
        .agg(*map(expr, hourly_mean_exprs))
    )


def normalized_daily_profile(series: DataFrame, keys: Keys) -> DataFrame:
    """Return the hour-of-day profile with ``relative_load``, its ratio to the overall series mean."""
    high, low = stable_sum_parts("hourly_pow")
    series_window = Window.partitionBy(*keys)
    overall_mean = mean_of_parts(
        *(F.sum(name).over(series_window) for name in ("high", "low", "n_hours"))
    )
    return (
        drop_null_loads(series)
        .groupBy(*keys, F.hour("dt").alias("hour"))
        .agg(expr("count(*) AS n_hours"), high.alias("high"), low.alias("low"))
        .withColumn("mean_load", mean_of_parts("high", "low", "n_hours"))
        .withColumn("relative_load", try_divide("mean_load", overall_mean))
        .drop("high", "low")
    )


def autocorrelation(series: DataFrame, keys: Keys, max_lag: int = 200) -> DataFrame:
    """Compute ``acf`` and Bartlett's confidence ``band`` for ``lag_rows`` from 0 to ``max_lag``.

    Lags are row offsets smaller than the series length ``n_hours``. A constant series yields no
    rows. Lagged products come from each row's trailing window frame, so only one shuffle by series
    key is needed.
    """
    trailing_window = ordered_series_window(keys).rowsBetween(-max_lag, 0)
    lag_window = Window.partitionBy(*keys).orderBy("lag_rows")
    preceding_lags_window = lag_window.rowsBetween(Window.unboundedPreceding, -1)
    variance = (2 * expr("sum(acf * acf)").over(preceding_lags_window) - 1) / col(
        "n_hours"
    )
    return (
        _with_centred_load(repartition_by_series(series, keys), keys)
        .withColumn("frame", collect_list("centred").over(trailing_window))
        .selectExpr("*", "posexplode(frame) AS (position, lagged)")
        .groupBy(*keys, "n_hours", expr("size(frame) - 1 - position AS lag_rows"))
        .agg(expr("sum(centred * lagged) AS product"))
        .withColumn("acf", try_divide("product", first("product").over(lag_window)))
        .withColumn("band", coalesce(_Z_CRITICAL_95 * sqrt(variance), lit(0.0)))
        .select(*keys, "lag_rows", "acf", "band", "n_hours")
    )


def partial_autocorrelation(
    series: DataFrame, keys: Keys, max_lag: int = 50
) -> DataFrame:
    """Compute ``pacf`` and its confidence ``band`` for ``lag_rows`` from 1 to ``max_lag``.

    Lags are limited to less than half the series length. The Durbin-Levinson recursion solves the
    Yule-Walker equations of each order from the previous order's coefficients ``phi`` and its
    fraction of unexplained variance.
    """
    explained_sql = (
        "aggregate(transform(fit.phi, (c, j) -> c * r[k - 1 - j]), 0D, (a, b) -> a + b)"
    )
    next_order_sql = """last -> struct(
        array_append(zip_with(fit.phi, reverse(fit.phi), (a, b) -> a - last * b), last) AS phi,
        fit.unexplained * (1 - last * last) AS unexplained,
        array_append(fit.pacf, last) AS pacf)"""
    recursion_sql = f"""aggregate(
        sequence(1, size(r) - 1),
        CAST(struct(array(), 1, array())
             AS STRUCT<phi: ARRAY<DOUBLE>, unexplained: DOUBLE, pacf: ARRAY<DOUBLE>>),
        (fit, k) -> transform(
            array(try_divide(r[k] - {explained_sql}, fit.unexplained)), {next_order_sql})[0],
        fit -> fit.pacf)"""
    return (
        autocorrelation(series, keys, max_lag)
        .filter("2 * lag_rows < n_hours AND n_hours > 2")
        .groupBy(*keys, "n_hours")
        .agg(expr("sort_array(collect_list(struct(lag_rows, acf))).acf AS r"))
        .selectExpr(
            *keys, "n_hours", f"posexplode({recursion_sql}) AS (position, pacf)"
        )
        .selectExpr(
            *keys,
            "position + 1 AS lag_rows",
            "pacf",
            f"{_Z_CRITICAL_95}D / sqrt(n_hours) AS band",
        )
    )


def screen_lags(series: DataFrame, keys: Keys, lags: Sequence[int] = LAGS) -> DataFrame:
    """Return one row per series with ``acf_<lag>`` for each lag and the white-noise ``band``."""
    series_window = ordered_series_window(keys)
    sum_squares_sql = "sum(centred * centred)"
    acf_exprs = (
        f"try_divide(sum(centred * lag_{k}), {sum_squares_sql}) AS acf_{k}"
        for k in lags
    )
    return (
        _with_centred_load(series, keys)
        .withColumns({f"lag_{k}": lag("centred", k).over(series_window) for k in lags})
        .groupBy(*keys, "n_hours")
        .agg(*map(expr, acf_exprs))
        .withColumn("band", _Z_CRITICAL_95 / sqrt("n_hours"))
    )


def _seasonal_profile(series: DataFrame, keys: Keys, season: Column) -> DataFrame:
    return series.groupBy(*keys, season).agg(
        expr("count(hourly_pow) AS n_hours"),
        stable_mean("hourly_pow").alias("mean_load"),
    )


def _with_centred_load(series: DataFrame, keys: Keys) -> DataFrame:
    """Add the series length and the mean-centred load, which is null for a constant series."""
    series_window = full_series_window(keys)
    has_variance = F.min("hourly_pow").over(series_window) < F.max("hourly_pow").over(
        series_window
    )
    return drop_null_loads(series).withColumns(
        {
            "n_hours": count("*").over(series_window),
            "centred": when(
                has_variance,
                col("hourly_pow") - stable_mean("hourly_pow", series_window),
            ),
        }
    )
