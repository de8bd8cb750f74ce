"""Quantiles of groups too large for one task.

Spark's ``percentile`` collects a group's values in one task's memory. Here the first pass builds a
coarse histogram to locate the bin (``cell``) containing each target rank. The next pass keeps only
the values in those bins, so just a few values per thousand are shuffled and sorted. A bin that is
still too large for one task is subdivided until it fits.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    kll_sketch_agg_double,
    log2,
    rint,
    signum,
)

from meterloom.columns import Keys
from meterloom.functions.numbers import finite_or_null
from meterloom.operators.joins import join_summary_for_counts
from meterloom.workspace import checkpoint

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

MAX_CELL_ROWS = 2_000_000

# An oversized bin is split into this many equal-width sub-bins between its min and max.
_FINE_STEPS = 4096

# KLL sketch size. The rank error has a standard deviation of about 0.014% of the group size.
_SKETCH_SIZE = 8192

_TARGET_RANK_COLUMNS = ("name", "side", "weight", "rank", "cell")


def histogram_bin(measure: str) -> Column:
    """Return a value's log-scale bin (256 per power of two) as ``cell``, or null if not finite."""
    value = finite_or_null(measure)
    bin_index = signum(value) * rint(256 * (log2(F.abs(value.cast("float"))) + 150))
    return coalesce(bin_index, 0 * F.abs(value)).alias("cell")


def build_histogram(df: DataFrame, keys: Keys, measure: str) -> DataFrame:
    """Compute the row count ``n``, min ``low`` and max ``high`` per group and bin (first pass)."""
    value = finite_or_null(measure)
    aggregates = (
        count("*").alias("n"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    return df.groupBy(*keys, histogram_bin(measure)).agg(*aggregates)


def exact_quantiles(
    df: DataFrame,
    keys: Keys,
    measure: str,
    quantiles: Mapping[str, float] = QUARTILES,
    max_cell_rows: int = MAX_CELL_ROWS,
    grid: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group that has a finite value, with one column per named quantile.

    Quantile p is interpolated linearly at position p * (n - 1) of the group's n sorted values.
    Pass a precomputed ``build_histogram`` result as ``grid`` to reuse it.
    """
    values = df.select(
        *keys, histogram_bin(measure), col(measure).alias("value")
    ).dropna()
    grid = grid or build_histogram(df, keys, measure)

    def refine_bins(target_bins: DataFrame, sub_bin_sql: str) -> DataFrame:
        """Find the sub-bin containing each target rank. Constant-valued bins pass through."""
        unresolved_bins = target_bins.filter("low < high")
        sub_bins = (
            join_summary_for_counts(values, unresolved_bins, [*keys, "cell"])
            .filter("value >= low AND value <= high")
            .groupBy(*keys, *_TARGET_RANK_COLUMNS, expr(f"{sub_bin_sql} AS step"))
            .agg(
                *map(
                    expr,
                    ("sum(n_alike) AS n", "min(value) AS low", "max(value) AS high"),
                )
            )
        )
        return _locate(sub_bins.drop("step"), keys).unionByName(
            target_bins.filter("low = high")
        )

    target_ranks_sql = ", ".join(
        f"struct('{name}' AS name, '{side}' AS side, "
        f"{p}D * last % 1 AS weight, {side}({p}D * last) AS rank)"
        for name, p in quantiles.items()
        for side in ("floor", "ceil")
    )
    bins = (
        grid.dropna()
        .withColumn("last", F.sum("n").over(Window.partitionBy(*keys)) - 1)
        .selectExpr(
            *keys, "cell", "n", "low", "high", f"inline(array({target_ranks_sql}))"
        )
    )
    target_bins = checkpoint(_locate(bins, keys))
    while target_bins.filter(f"n > {max_cell_rows} AND low < high").count():
        target_bins = checkpoint(
            refine_bins(
                target_bins, f"floor((value - low) / (high - low) * {_FINE_STEPS})"
            )
        )
    return (
        refine_bins(target_bins, "value")
        .groupBy(*keys)
        .agg(*map(_interpolate_quantile, quantiles))
    )


def quantile_sketch(measure: str) -> Column:
    """Aggregate the finite values into a bounded-memory KLL sketch for ``estimate_quantiles``."""
    return kll_sketch_agg_double(finite_or_null(measure), _SKETCH_SIZE)


def estimate_quantiles(
    sketch_name: str, quantiles: Mapping[str, float] = QUARTILES
) -> dict[str, Column]:
    """Return a sketch's named quantiles for ``withColumns``. An empty sketch gives nulls."""
    has_values = f"kll_sketch_get_n_double({sketch_name}) > 0"
    return {
        name: expr(
            f"IF({has_values}, kll_sketch_get_quantile_double({sketch_name}, {p}D), NULL)"
        )
        for name, p in quantiles.items()
    }


def _locate(bins: DataFrame, keys: Keys) -> DataFrame:
    """Keep the bin containing each target rank, and make the rank relative to that bin's start."""
    window = Window.partitionBy(*keys, "name", "side").orderBy("low")
    rank_in_bin = expr("rank + n") - F.sum("n").over(window)
    return bins.withColumn("rank", rank_in_bin).filter("rank >= 0 AND rank < n")


def _interpolate_quantile(name: str) -> Column:
    low, high, weight = (
        f"{aggregate} FILTER (WHERE name = '{name}')"
        for aggregate in ("min(low)", "max(low)", "max(weight)")
    )
    return expr(f"{low} + ({high} - {low}) * {weight} AS {name}")
