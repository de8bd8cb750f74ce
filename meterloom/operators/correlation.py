"""Pearson correlations between sensor measures, each over the rows where both values are finite."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from meterloom.columns import MEASURES, Keys
from meterloom.functions.numbers import finite_or_null
from meterloom.operators.ranking import with_rank
from meterloom.sources.tables import create_small_dataframe

_MOMENTS_SCHEMA = (
    "measure_a string, measure_b string, n bigint, mean_a double, mean_b double, "
    "aa double, bb double, ab double, low_a double, high_a double, low_b double, high_b double"
)


def correlation_matrix(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Return one row per ordered pair of measures, with their correlation.

    The correlation is null if either measure is constant or the pair has fewer than two rows.

    Each task reduces its rows to centred moments with a few matrix products, which is several times
    faster than updating hundreds of aggregate buffers row by row. Spark then merges the moments.
    """
    names = list(measures)
    moments = df.select(*names).mapInArrow(
        lambda batches: _compute_partition_moments(batches, names), _MOMENTS_SCHEMA
    )
    placeholders = [
        {"measure_a": a, "measure_b": b, "n": 0} for a in names for b in names
    ]
    moments = moments.unionByName(
        create_small_dataframe(df.sparkSession, placeholders, _MOMENTS_SCHEMA)
    )
    return _merge_moments(moments, ["measure_a", "measure_b"])


def rank_by_correlation(
    df: DataFrame,
    keys: Keys,
    target: str = "active_power",
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Rank the measures in each group by signed correlation with ``target``, highest first."""
    return rank_from_moments(
        df.groupBy(*keys).agg(aggregate_moments(target, measures)), keys
    )


def aggregate_moments(target: str, measures: Sequence[str] = MEASURES) -> Column:
    """Build the aggregate expression whose result is passed to ``rank_from_moments``.

    Each measure's moments cover the rows where both it and ``target`` are finite.
    """

    def build_moments(measure: str) -> Column:
        both_finite = (
            finite_or_null(measure).isNotNull() & finite_or_null(target).isNotNull()
        )
        a, b = (
            when(both_finite, col(name).cast("double")) for name in (measure, target)
        )
        n = count(a)
        return struct(
            *(lit(measure), lit(target), n, avg(a), avg(b)),
            *(n * var_pop(a), n * var_pop(b), n * covar_pop(a, b)),
            *(F.min(a), F.max(a), F.min(b), F.max(b)),
        ).cast(f"struct<{_MOMENTS_SCHEMA}>")

    return array(*map(build_moments, measures)).alias("moments")


def rank_from_moments(partials: DataFrame, keys: Keys) -> DataFrame:
    """Rank measures like ``rank_by_correlation``, from the output of ``aggregate_moments``.

    Each input row may cover a whole group or part of one.
    """
    moments = partials.select(*keys, inline("moments")).withColumnRenamed(
        "measure_a", "measure"
    )
    correlations = _merge_moments(moments.repartition(*keys), [*keys, "measure"])
    return with_rank(correlations, keys, by=F.round("correlation", 9), ties="measure")


def _merge_moments(moments: DataFrame, keys: Keys) -> DataFrame:
    window = Window.partitionBy(*keys)

    def mean_offset(mean: str) -> Column:
        pooled = try_divide(
            expr(f"sum(n * {mean})").over(window), F.sum("n").over(window)
        )
        return col(mean) - pooled

    # A pooled moment is the sum of the partial moments plus a correction for their differing means.
    pearson = """try_divide(
        sum(ab + n * offset_a * offset_b),
        sqrt(sum(aa + n * offset_a * offset_a) * sum(bb + n * offset_b * offset_b)))"""
    # Detect constants with min and max, since their pooled moments are not always exactly zero.
    both_vary = "min(low_a) < max(high_a) AND min(low_b) < max(high_b)"
    return (
        moments.withColumns(
            {"offset_a": mean_offset("mean_a"), "offset_b": mean_offset("mean_b")}
        )
        .groupBy(*keys)
        .agg(
            expr("sum(n) AS n_pairs"),
            expr(f"IF({both_vary}, {pearson}, NULL) AS correlation"),
        )
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Compute the pairwise moments of one partition.

    In each pairwise matrix, entry (a, b) describes measure a over the rows where b is also finite.
    """
    size = len(names)
    n, total, squares, products = np.zeros((4, size, size))
    low, high = np.full((2, size, size), np.nan)
    origin = np.full(size, np.nan)
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_finite = np.isfinite(values)
        values[~is_finite] = np.nan
        # Shift each column by its first finite value to avoid catastrophic cancellation.
        origin = np.where(
            np.isnan(origin), values[range(size), is_finite.argmax(axis=1)], origin
        )
        shifted = np.where(is_finite, values - origin[:, None], 0)
        mask = is_finite.astype(float)
        n += mask @ mask.T
        total += shifted @ mask.T
        squares += np.square(shifted) @ mask.T
        products += shifted @ shifted.T
        # Min and max are only used to detect constants, so stop updating them once they differ.
        for b in np.flatnonzero(~(low < high).all(axis=0) & is_finite.any(axis=1)):
            paired_values = values.compress(is_finite[b], axis=1)
            low[:, b] = np.fmin(low[:, b], np.fmin.reduce(paired_values, axis=1))
            high[:, b] = np.fmax(high[:, b], np.fmax.reduce(paired_values, axis=1))

    shifted_mean = total / np.maximum(n, 1)
    mean = origin[:, None] + shifted_mean
    m2 = squares - total * shifted_mean
    comoment = products - total * total.T / np.maximum(n, 1)
    np.fill_diagonal(comoment, m2.diagonal())
    a, b = n.nonzero()
    yield pa.record_batch(
        {
            "measure_a": pa.array(names).take(a),
            "measure_b": pa.array(names).take(b),
            "n": n[a, b].astype(np.int64),
            "mean_a": mean[a, b],
            "mean_b": mean[b, a],
            "aa": m2[a, b],
            "bb": m2[b, a],
            "ab": comoment[a, b],
            "low_a": low[a, b],
            "high_a": high[a, b],
            "low_b": low[b, a],
            "high_b": high[b, a],
        }
    )
