"""Rule-based checks on raw readings: power outliers and idle consumption."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from meterloom.columns import MACHINE_KEYS
from meterloom.functions.numbers import count_finite, finite_or_null
from meterloom.functions.times import unpack_time
from meterloom.operators.joins import join_summary, join_summary_for_counts
from meterloom.operators.quantiles import (
    build_histogram,
    estimate_quantiles,
    exact_quantiles,
    histogram_bin,
    quantile_sketch,
)
from meterloom.workspace import checkpoint

IQR_MULTIPLIER = 3.0

_OUTER_QUARTILES = {"q1": 0.25, "q3": 0.75}
_FENCE_COLUMNS = ("lower_fence", "upper_fence")
_CROSSES_FENCE_SQL = "low < lower_fence OR high > upper_fence"


@dataclass(frozen=True)
class Fences:
    """Per-machine counts, quartiles and IQR fences, plus the outlier candidates.

    Each row of ``suspects`` is a machine, or one of its histogram bins (``cell``), with values
    outside the fences. Only those readings are checked again, so very few need a shuffle join
    with their fences, regardless of fleet size.
    """

    machines: DataFrame
    suspects: DataFrame

    @property
    def suspect_keys(self) -> list[str]:
        return self.suspects.drop(*_FENCE_COLUMNS).columns


def exact_fences(readings: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER) -> Fences:
    """Compute each machine's IQR fences from the exact quartiles of its finite power values."""
    grid = checkpoint(build_histogram(readings, MACHINE_KEYS, "active_power"))
    quartiles = exact_quantiles(
        readings, MACHINE_KEYS, "active_power", _OUTER_QUARTILES, grid=grid
    )
    return compute_fences_from_histogram(grid, quartiles, iqr_multiplier)


def compute_fences_from_histogram(
    grid: DataFrame, quartiles: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> Fences:
    """Compute fences from per-machine ``build_histogram`` output and quartiles ``q1``, ``q3``."""
    counts = grid.filter("equipment IS NOT NULL").groupBy(*MACHINE_KEYS)
    counts = counts.agg(
        expr("sum(IF(cell IS NULL, 0, n)) AS n_values"),
        expr("sum(IF(cell IS NULL, n, 0)) AS n_missing"),
    )
    stats = counts.join(
        quartiles.select(*MACHINE_KEYS, *_OUTER_QUARTILES), list(MACHINE_KEYS), "left"
    )
    machines = _with_fences(stats, iqr_multiplier)
    suspects = grid.join(machines, list(MACHINE_KEYS)).filter(_CROSSES_FENCE_SQL)
    return Fences(
        machines, checkpoint(suspects.select(*MACHINE_KEYS, "cell", *_FENCE_COLUMNS))
    )


def approximate_fences(
    readings: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> Fences:
    """Like ``exact_fences``, but use approximate quartiles, which take one pass instead of two."""
    stats = (
        readings.filter("equipment IS NOT NULL")
        .groupBy(*MACHINE_KEYS)
        .agg(
            count_finite("active_power").alias("n_values"),
            (count("*") - count_finite("active_power")).alias("n_missing"),
            F.min(finite_or_null("active_power")).alias("low"),
            F.max(finite_or_null("active_power")).alias("high"),
            quantile_sketch("active_power").alias("sketch"),
        )
        .withColumns(estimate_quantiles("sketch", _OUTER_QUARTILES))
    )
    machines = _with_fences(stats.drop("sketch"), iqr_multiplier)
    suspects = machines.filter(_CROSSES_FENCE_SQL).select(
        *MACHINE_KEYS, *_FENCE_COLUMNS
    )
    return Fences(machines.drop("low", "high"), suspects)


def filter_outlier_readings(readings: DataFrame, fences: Fences) -> DataFrame:
    """Return the readings whose power is strictly outside their machine's fences."""
    power_columns = ("active_power", histogram_bin("active_power"))
    projected = readings.select(
        "reading_id", *MACHINE_KEYS, "local_time", *power_columns
    )
    outliers = join_summary(projected, fences.suspects, fences.suspect_keys).filter(
        _is_outlier()
    )
    return outliers.select(*_output_columns(), *_FENCE_COLUMNS)


def count_outliers(readings: DataFrame, fences: Fences) -> DataFrame:
    """Return each machine's fences and its counts of values, missing values and outliers."""
    values = readings.select("*", histogram_bin("active_power"))
    values = values.select(*fences.suspect_keys, "active_power")
    outliers = join_summary_for_counts(
        values, fences.suspects, fences.suspect_keys
    ).filter(_is_outlier())
    counts = outliers.groupBy(*MACHINE_KEYS).agg(expr("sum(n_alike) AS n_outliers"))
    return fences.machines.join(counts, list(MACHINE_KEYS), "left").fillna(
        {"n_outliers": 0}
    )


def is_idle_consumption() -> Column:
    """Return a predicate for readings with positive, finite power while the machine is idle."""
    return (
        expr("operation = 0 AND active_power > 0")
        & finite_or_null("active_power").isNotNull()
    )


def filter_idle_consumption(readings: DataFrame) -> DataFrame:
    """Return the readings in which an idle machine drew power."""
    return readings.filter(is_idle_consumption()).select(*_output_columns())


def _with_fences(quartiles: DataFrame, iqr_multiplier: float) -> DataFrame:
    margin = f"{iqr_multiplier}D * (q3 - q1)"
    fences = (f"q1 - {margin} AS lower_fence", f"q3 + {margin} AS upper_fence")
    return checkpoint(quartiles.selectExpr("*", *fences))


def _is_outlier() -> Column:
    return ~finite_or_null("active_power").between(
        col("lower_fence"), col("upper_fence")
    )


def _output_columns() -> list[Column | str]:
    return [
        "reading_id",
        *MACHINE_KEYS,
        unpack_time("local_time").alias("reading_time"),
        "active_power",
    ]
