import csv
import io
from datetime import date, datetime
from math import fsum, inf, nan

import numpy as np
import pytest
from hypothesis import settings

from meterloom.functions import numbers, times
from tests.builders import collect_column, make_df

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate_expression(spark, data_type, values, expression):
    df = make_df(spark, f"i int, x {data_type}", enumerate(values))
    return collect_column(df.withColumn("y", expression), "y", order=["i"])


def reference_parse_time(digits: str) -> datetime | None:
    try:
        parts = [int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, 14, 2))]
        return datetime(*parts) if len(digits) == 14 else None
    except ValueError:
        return None


def test_packed_time_parsing_matches_python_datetime(spark):
    packed_times = [
        int(f"{year}{month:02d}{day:02d}{time_of_day}")
        for year in (999, 1000, 1900, 2000, 2024, 2025, 9999, 10000)
        for month in range(14)
        for day in (0, 1, 9, 28, 29, 30, 31, 32)
        for time_of_day in ("000000", "023000", "235959", "240000", "126000", "120060")
    ]
    expected = [reference_parse_time(str(packed_time)) for packed_time in packed_times]
    assert (
        evaluate_expression(spark, "bigint", packed_times, times.unpack_time("x"))
        == expected
    )
    assert (
        evaluate_expression(
            spark, "string", map(str, packed_times), times.parse_packed_text("x")
        )
        == expected
    )


def test_is_packed_time_rejects_null_and_out_of_range_values(spark):
    values = [None, 0, -20250101000000, 2**63 - 1, -(2**63)]
    assert (
        evaluate_expression(spark, "bigint", values, times.is_packed_time("x"))
        == [False] * 5
    )


def test_time_functions_ignore_session_time_zone_dst_gap(spark):
    timestamps = [datetime(2025, 3, 9, hour, 30) for hour in (1, 2, 3)]

    def evaluate(expression):
        return evaluate_expression(spark, "timestamp_ntz", timestamps, expression)

    assert evaluate(times.format_time("x")) == [
        str(timestamp) for timestamp in timestamps
    ]
    assert evaluate(times.hour_start("x")) == [
        timestamp.replace(minute=0) for timestamp in timestamps
    ]
    assert np.diff(evaluate(times.epoch_hours("x"))).tolist() == [1, 1]
    assert evaluate(times.week_start("x")) == [date(2025, 3, 3)] * 3


def test_parse_decimal_accepts_only_plain_finite_numbers(spark):
    valid = {"1": 1.0, "-.5": -0.5, "+2.": 2.0, "1E-2": 0.01}
    invalid = [
        "",
        " 1",
        "1\n",
        "1,000",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "١",
        None,
    ]
    parsed = evaluate_expression(
        spark, "string", [*valid, *invalid], numbers.parse_decimal("x")
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize(
    "signed, expected", [(True, [7, 7, -7]), (False, [7, None, None])]
)
def test_parse_integer_accepts_only_32_bit_integer_literals(spark, signed, expected):
    values = ["007", "+7", "-7", "7.0", "2147483648", "7 "]
    parsed = evaluate_expression(
        spark, "string", values, numbers.parse_integer("x", signed)
    )
    assert parsed == [*expected, None, None, None]


@pytest.mark.parametrize("n_partitions", [1, 3, 7])
def test_stable_sum_matches_fsum_regardless_of_partitioning(spark, n_partitions):
    values = np.random.default_rng(0).normal(3000, 700, 5000).tolist()
    df = make_df(spark, "x double", zip([*values, None, nan, inf])).repartition(
        n_partitions
    )
    assert df.agg(numbers.stable_sum("x")).first()[0] == fsum(values)


def test_stable_mean_is_exact_for_constant_values(spark):
    df = make_df(
        spark, "n int, x double", [(n, 0.1) for n in range(1, 30) for _ in range(n)]
    )
    assert {
        row[1] for row in df.groupBy("n").agg(numbers.stable_mean("x")).collect()
    } == {0.1}


@pytest.mark.parametrize("scale", [1e-200, 1e15, 1e200])
def test_stable_sum_is_accurate_at_extreme_magnitudes(spark, scale):
    values = [scale * x for x in (1.1, 2.3, -0.7)]
    total = (
        make_df(spark, "x double", zip(values)).agg(numbers.stable_sum("x")).first()[0]
    )
    assert total == pytest.approx(fsum(values), rel=1e-14, abs=0)
