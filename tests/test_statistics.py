from math import ceil, floor, inf, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from meterloom.columns import MACHINE_KEYS, PLANT_KEYS
from meterloom.operators import outliers, profile
from meterloom.operators.correlation import correlation_matrix, rank_by_correlation
from meterloom.operators.quantiles import MAX_CELL_ROWS, exact_quantiles
from meterloom.operators.seasonality import autocorrelation, partial_autocorrelation
from meterloom.plans import profiling
from meterloom.sources.tables import read_readings
from tests.builders import (
    at_hour,
    collect_column,
    make_daily_cycle,
    make_df,
    make_reading,
    series,
    table,
    collect_tuples,
)


def assert_near_rank(estimate: float, values: np.ndarray, p: float) -> None:
    sorted_values, n = np.sort(values), len(values)
    min_rank = max(1, floor((p - 0.001) * n - 1))
    max_rank = min(n, ceil((p + 0.001) * n + 1))
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


@pytest.mark.parametrize("max_cell_rows", [MAX_CELL_ROWS, 1])
def test_exact_quantiles_match_numpy(spark, max_cell_rows):
    rng = np.random.default_rng(1)
    groups = [
        rng.normal(0, 1000, 1001),
        3000 + rng.random(500) * 1e-7,
        rng.choice([-1, 1], 400) * 10.0 ** rng.uniform(-300, 300, 400),
        rng.choice([-0.0, 0.0, 2.5], 102),
        [7.0],
        [1.0, 2.0],
    ]
    rows = [
        (g, x) for g, values in enumerate(groups) for x in [*values, None, nan, inf]
    ]
    probabilities = {"low": 0.0, "q1": 0.25, "q2": 0.5, "p99": 0.99, "high": 1.0}
    df = make_df(spark, "g int, x double", [*rows, (99, nan)])
    actual = collect_tuples(
        exact_quantiles(df, ["g"], "x", probabilities, max_cell_rows)
    )
    expected = [
        [g, *np.quantile(values, list(probabilities.values()))]
        for g, values in enumerate(groups)
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-13)


def test_boundary_and_missing_values_are_not_outliers(spark):
    powers = {
        "on": [1, 2, 3, 4, 10, None, inf],
        "beyond": [1, 2, 3, 4, 100],
        "silent": [nan],
    }
    records = [
        make_reading(at_hour(0), x, equipment=label)
        for label, xs in powers.items()
        for x in xs
    ]
    readings_df = table(spark, "readings", records)
    counts_df = outliers.count_outliers(readings_df, outliers.exact_fences(readings_df))
    assert collect_tuples(
        counts_df, "equipment", "n_missing", "upper_fence", "n_outliers"
    ) == [
        ("beyond", 0, 10, 1),
        ("on", 2, 10, 0),
        ("silent", 1, None, 0),
    ]


def test_approx_quartiles_of_large_group_are_within_rank_error(spark):
    df = spark.range(0, 400_000, numPartitions=7).selectExpr(
        "1 AS g", "exp(randn(1)) AS x"
    )
    estimates = profile.sketch_quartiles(df, ["g"], ["x"]).first()
    values = df.toArrow()["x"].to_numpy()
    for name, p in [("q1", 0.25), ("q2", 0.5), ("q3", 0.75)]:
        assert_near_rank(estimates[name], values, p)


def test_approximate_jobs_match_brute_force(spark, odd_dir):
    readings_pdf = (
        read_readings(spark, odd_dir).toArrow().to_pandas().replace([inf, -inf], nan)
    )
    for row in profiling.approx_sensor_quartiles(spark, odd_dir).collect():
        values = readings_pdf[readings_pdf.plant_id == row.plant_id][
            row.measure
        ].dropna()
        assert [row.n_values, row.min_value, row.max_value] == [
            f(values) for f in (len, min, max)
        ]
        assert_near_rank(row.q2, values, 0.5)

    power_by_machine = (
        readings_pdf.dropna(subset="active_power")
        .groupby(list(MACHINE_KEYS))
        .active_power
    )
    counts = profiling.approx_iqr_outlier_counts(spark, odd_dir).collect()
    assert len(counts) == power_by_machine.ngroups
    for row in counts:
        values = power_by_machine.get_group((row.plant_id, row.equipment))
        assert_near_rank(row.q1, values, 0.25)
        assert_near_rank(row.q3, values, 0.75)
        assert (
            row.n_outliers == (~values.between(row.lower_fence, row.upper_fence)).sum()
        )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    readings_df = spark.range(120_000).selectExpr(
        "id % 3 AS plant_id",
        "string(id % 20000) AS equipment",
        "20250301000000 + id div 60000 AS local_time",
    )
    counts = profile.estimate_daily_distinct_counts(readings_df).first()
    counts_with_duplicates = profile.estimate_daily_distinct_counts(
        readings_df.union(readings_df).repartition(5)
    ).first()
    assert counts[1:] == (
        120_000,
        pytest.approx(60_000, rel=0.05),
        pytest.approx(120_000, rel=0.05),
    )
    assert counts_with_duplicates[1:] == (240_000, *counts[2:])


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"a": rng.normal(size=300), "flat": 0.1, "dead": nan})
    pdf["offset"] = 1e8 + pdf.a + rng.normal(size=300)
    pdf["late"] = np.where(pdf.index < 200, nan, -pdf.a + rng.normal(size=300))
    pdf["settles"] = np.where(pdf.index < 200, pdf.a, 0.7)
    pdf.loc[::17, "a"] = inf
    df = spark.createDataFrame(pdf).repartition(3)
    expected = pdf.replace(inf, nan).corr()
    expected.loc["late", "settles"] = expected.loc["settles", "late"] = nan

    matrix = correlation_matrix(df, pdf.columns).toArrow().to_pandas()
    matrix = matrix.pivot(index="measure_a", columns="measure_b", values="correlation")
    np.testing.assert_allclose(
        matrix.loc[pdf.columns, pdf.columns], expected, rtol=1e-6
    )

    ranked_df = rank_by_correlation(df.withColumn("g", lit(1)), ["g"], "a", pdf.columns)
    expected_ranking = expected.a.sort_index().sort_values(
        ascending=False, kind="stable"
    )
    assert collect_column(ranked_df, "measure", ["place"]) == list(
        expected_ranking.index
    )
    actual = np.array(collect_column(ranked_df, "correlation", ["place"]), dtype=float)
    np.testing.assert_allclose(actual, expected_ranking, rtol=1e-6)


def test_constant_readings_have_zero_variance_across_partitions(spark):
    df = spark.range(0, 4000, numPartitions=7).selectExpr(
        "pmod(hash(id), 40) AS plant_id",
        "'kiln' AS equipment",
        "0.1D * 3 AS active_power",
        "id",
    )
    assert set(collect_tuples(profile.describe_machines(df), "std_power")) == {(0,)}
    ranked_df = rank_by_correlation(df, PLANT_KEYS, measures=["id", "active_power"])
    assert set(collect_tuples(ranked_df, "correlation")) == {(None,)}


def test_autocorrelation_of_short_linear_series(spark):
    acf_df = autocorrelation(series(spark, [1, 2, 3, 4, 5], [0.1] * 9, [4]), PLANT_KEYS)
    assert collect_column(acf_df, "acf", ["lag_rows"]) == pytest.approx(
        [1, 0.4, -0.1, -0.4, -0.4]
    )
    bands = collect_column(acf_df, "band", ["lag_rows"])[:3]
    assert bands == pytest.approx([0, 1.96 * (1 / 5) ** 0.5, 1.96 * (1.32 / 5) ** 0.5])


def test_partial_autocorrelation_solves_yule_walker_equations(spark):
    loads = [make_daily_cycle(400), make_daily_cycle(11), [1, 2], [3] * 50]
    expected = []
    for plant_id, values in enumerate(loads[:2], start=1):
        centred = values - values.mean()
        acf = np.correlate(centred, centred, "full")[len(values) - 1 :] / (
            centred @ centred
        )
        for k in range(1, min(50, (len(values) - 1) // 2) + 1):
            toeplitz = acf[np.abs(np.subtract.outer(range(k), range(k)))]
            pacf = np.linalg.solve(toeplitz, acf[1 : k + 1])[-1]
            expected.append((plant_id, k, pacf, 1.96 / len(values) ** 0.5))
    actual = collect_tuples(partial_autocorrelation(series(spark, *loads), PLANT_KEYS))
    np.testing.assert_allclose(actual, expected, atol=1e-9)
