"""Rolling z-score anomaly detection and alert summaries."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    inline,
    lit,
    row_number,
    stddev_samp,
    try_divide,
)

from meterloom.columns import MACHINE_KEYS, Keys
from meterloom.functions.times import epoch_hours
from meterloom.operators.per_series import (
    non_key_schema,
    map_series,
    repartition_by_series,
)
from meterloom.operators.series import ordered_series_window

# By default, flag hours more than 2.5 standard deviations from the one-day rolling mean.
WINDOW_ROWS = 24
THRESHOLD = 2.5

# Parameter grid for per-plant calibration.
SWEEP_WINDOWS = (12, 24, 168)
SWEEP_THRESHOLDS = (2.0, 2.5, 3.0)


def with_zscores(
    series: DataFrame,
    keys: Keys,
    window_rows: int = WINDOW_ROWS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score each load against the last ``window_rows`` rows of its series, current row included.

    Adds ``rolling_mean``, ``rolling_std``, ``z_score`` and ``zscore_anomaly``. Windows are partial
    at the start of a series. Rows with a null load or a zero-variance window get a null score and
    are not flagged.
    """
    return _with_zscore_columns(
        series,
        *_rolling_stats(ordered_series_window(keys), window_rows),
        lit(threshold),
    )


def with_per_row_zscores(
    series: DataFrame, keys: Keys, window_sizes: Sequence[int] = SWEEP_WINDOWS
) -> DataFrame:
    """Like ``with_zscores``, but read ``threshold`` and ``window_rows`` from each row.

    Only rows whose ``window_rows`` is in ``window_sizes`` are scored.
    """

    def add_stats(table: pa.Table) -> pa.Table:
        stats = [pa.nulls(table.num_rows, pa.float64())] * 2
        for n in set(window_sizes).intersection(
            table["window_rows"].unique().to_pylist()
        ):
            mask, window_stats = pc.equal(
                table["window_rows"], n
            ), _rolling_stats_arrow(table["hourly_pow"], n)
            stats = [pc.if_else(mask, *choices) for choices in zip(window_stats, stats)]
        return table.append_column("rolling_mean", stats[0]).append_column(
            "rolling_std", stats[1]
        )

    series = series.drop("rolling_mean", "rolling_std")
    output_schema = (
        f"{non_key_schema(series, keys)}, rolling_mean double, rolling_std double"
    )
    with_stats = map_series(series, keys, add_stats, output_schema)
    with_stats = with_stats.select(*series.columns, "rolling_mean", "rolling_std")
    return _with_zscore_columns(
        with_stats, col("rolling_mean"), col("rolling_std"), col("threshold")
    )


def zscore_direction() -> Column:
    """Return a column that labels a flagged hour as a surge or a drop."""
    return expr("IF(z_score > 0, 'surge', 'drop')")


def zscore_alerts(scored: DataFrame, keys: Keys) -> DataFrame:
    """Return the flagged hours with their direction."""
    return scored.filter("zscore_anomaly").select(
        *keys, "dt", "hourly_pow", "z_score", zscore_direction().alias("direction")
    )


def group_alert_episodes(alerts: DataFrame, keys: Keys) -> DataFrame:
    """Group same-direction alerts in consecutive hours into episodes to report each fault once."""
    # Gaps and islands: epoch hour minus row number is constant within an episode.
    episode_id = epoch_hours("dt") - row_number().over(
        ordered_series_window([*keys, "direction"])
    )
    return (
        alerts.withColumn("episode", episode_id)
        .groupBy(*keys, "direction", "episode")
        .agg(
            expr("min(dt) AS start_dt"),
            expr("max(dt) AS end_dt"),
            expr("count(*) AS n_hours"),
            expr("max_by(z_score, abs(z_score)) AS peak_z"),
        )
        .select(*keys, "start_dt", "end_dt", "direction", "n_hours", "peak_z")
    )


def sweep_settings(
    machine_series: DataFrame,
    window_sizes: Sequence[int] = SWEEP_WINDOWS,
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
    in_arrays: bool = False,
) -> DataFrame:
    """Count the machine hours and machines flagged for each plant, window size and threshold.

    All windows share one sort, and flags are counted per machine within its partition before being
    summed by plant. ``in_arrays`` gives the same counts much faster for large windows, but requires
    Python workers.
    """
    count_flags = _count_flags_with_arrays if in_arrays else _count_flags_with_windows
    return (
        count_flags(machine_series, window_sizes, thresholds)
        .groupBy("plant_id", "window_rows", "threshold")
        .agg(
            expr("sum(n_hours) AS n_hours"),
            expr("sum(n) AS n_flagged"),
            expr("count_if(n > 0) AS n_machines_flagged"),
        )
    )


def choose_settings(sweep: DataFrame, alert_rate: float) -> DataFrame:
    """Select each plant's swept ``window_rows`` and ``threshold`` that best match ``alert_rate``.

    Distances use exact integer arithmetic. Ties go to the higher threshold, then the shorter window.
    """
    numerator, denominator = (
        Fraction(alert_rate).limit_denominator(1_000_000).as_integer_ratio()
    )
    sort_key_sql = f"struct(abs({denominator} * n_flagged - {numerator} * n_hours), -threshold, window_rows)"
    nearest = expr(f"min_by(struct(window_rows, threshold), {sort_key_sql}) AS nearest")
    return sweep.groupBy("plant_id").agg(nearest).select("plant_id", "nearest.*")


def attribute_alerts(plant_alerts: DataFrame, machine_scores: DataFrame) -> DataFrame:
    """Attribute each plant alert to the machine furthest from its rolling mean in that direction."""
    candidates = machine_scores.filter("hourly_pow IS NOT NULL").selectExpr(
        *MACHINE_KEYS, "dt", "hourly_pow - rolling_mean AS deviation", "zscore_anomaly"
    )
    # Round so that ties are broken by equipment label rather than floating-point noise.
    sort_key_sql = "round(IF(direction = 'surge', -deviation, deviation), 6)"
    return (
        plant_alerts.join(candidates, ["plant_id", "dt"], "left")
        .groupBy("plant_id", "dt", "z_score", "direction")
        .agg(
            expr(
                f"min(struct({sort_key_sql} AS shortfall, equipment, deviation)) AS cause"
            ),
            expr("count(equipment) AS n_candidates"),
            expr("count_if(zscore_anomaly) AS n_flagged"),
        )
        .select(
            *("plant_id", "dt", "z_score", "direction"),
            *("cause.equipment", "cause.deviation", "n_candidates", "n_flagged"),
        )
    )


def _count_flags_with_windows(
    machine_series: DataFrame, window_sizes: Sequence[int], thresholds: Sequence[float]
) -> DataFrame:
    series_window = ordered_series_window(MACHINE_KEYS)
    abs_zscores = {}
    for n_rows in window_sizes:
        mean, std = _rolling_stats(series_window, n_rows)
        abs_zscores[f"z_{n_rows}"] = F.abs(try_divide(col("hourly_pow") - mean, std))
    counts_sql = ", ".join(
        f"struct({n_rows} AS window_rows, {threshold}D AS threshold, count_if(z_{n_rows} > {threshold}D) AS n)"
        for n_rows in window_sizes
        for threshold in thresholds
    )
    return (
        repartition_by_series(machine_series, MACHINE_KEYS)
        .withColumns(abs_zscores)
        .groupBy(*MACHINE_KEYS)
        .agg(expr("count(*) AS n_hours"), expr(f"array({counts_sql}) AS settings"))
        .select("plant_id", "n_hours", inline("settings"))
    )


def _count_flags_with_arrays(
    machine_series: DataFrame, window_sizes: Sequence[int], thresholds: Sequence[float]
) -> DataFrame:
    def count_flags(machine_table: pa.Table) -> pa.Table:
        loads, counts = machine_table["hourly_pow"], []
        for n_rows in window_sizes:
            mean, std = _rolling_stats_arrow(loads, n_rows)
            zscores = pc.divide(pc.subtract(loads, mean), std).filter(
                pc.not_equal(std, 0)
            )
            abs_zscores = np.abs(zscores.drop_null().to_numpy())
            # Match Spark, which treats NaN as greater than any number.
            counts += [
                (n_rows, threshold, (~(abs_zscores <= threshold)).sum())
                for threshold in thresholds
            ]
        columns = map(pa.array, zip(*counts), (pa.int32(), pa.float64(), pa.int64()))
        table = pa.table(list(columns), ["window_rows", "threshold", "n"])
        return table.append_column(
            "n_hours", pa.repeat(machine_table.num_rows, table.num_rows)
        )

    output_schema = "window_rows int, threshold double, n bigint, n_hours bigint"
    hourly_loads = machine_series.select(*MACHINE_KEYS, "dt", "hourly_pow")
    return map_series(hourly_loads, MACHINE_KEYS, count_flags, output_schema)


def _with_zscore_columns(
    series: DataFrame, mean: Column, std: Column, threshold: Column
) -> DataFrame:
    return (
        series.withColumns({"rolling_mean": mean, "rolling_std": std})
        .withColumn(
            "z_score", expr("try_divide(hourly_pow - rolling_mean, rolling_std)")
        )
        .withColumn(
            "zscore_anomaly", coalesce(F.abs("z_score") > threshold, lit(False))
        )
    )


def _rolling_stats(series_window: WindowSpec, n_rows: int) -> tuple[Column, Column]:
    frame = series_window.rowsBetween(1 - n_rows, 0)
    return avg("hourly_pow").over(frame), stddev_samp("hourly_pow").over(frame)


def _rolling_stats_arrow(
    loads: pa.ChunkedArray, n_rows: int
) -> tuple[pa.Array, pa.Array]:
    """Compute ``_rolling_stats`` for one series inside a task, matching Spark bit for bit.

    Spark aggregates each frame separately, which is slow for week-long frames. This version is
    vectorized across frames and uses Spark's row order and update formulas (Welford, 1962).
    """
    values = np.pad(loads.fill_null(0).to_numpy(), (n_rows - 1, 0))
    valid_mask = np.pad(loads.is_valid().to_numpy(), (n_rows - 1, 0))
    count, total, mean, m2 = np.zeros((4, len(loads)))
    with np.errstate(all="ignore"):
        for start in range(n_rows):
            value, is_valid = (
                array[start : start + len(loads)] for array in (values, valid_mask)
            )
            count += is_valid
            total += value
            delta = np.where(is_valid, value - mean, 0)
            mean_delta = delta / np.maximum(count, 1)
            mean += mean_delta
            m2 += delta * (delta - mean_delta)
        std = np.sqrt(m2 / (count - 1))
        return pa.array(total / count, mask=count < 1), pa.array(std, mask=count < 2)
