"""Tests that z-scores over long frames match Spark window functions, using synthetic data."""

import pytest
from pyspark.sql.functions import count, count_if, lit

from meterloom.columns import MACHINE_KEYS
from meterloom.operators.zscore import (
    sweep_settings,
    with_per_row_zscores,
    with_zscores,
)
from tests.builders import make_daily_cycle, series, collect_tuples
from tests.compare import assert_same_rows, physical_plan


@pytest.mark.parametrize("n_rows", [12, 168])
def test_zscores_and_counts_match_sliding_window_without_window_operator(spark, n_rows):
    loads = [
        *make_daily_cycle(200),
        1e7,
        None,
        *make_daily_cycle(30),
        *[None] * 14,
        *[0.1] * 15,
        9,
    ]
    machines_df = series(spark, loads, [5], [None], [1e308, 1e308, -1e308, 1])
    extra_columns = {
        "equipment": lit("kiln"),
        "window_rows": lit(n_rows),
        "threshold": lit(2.0),
    }
    machines_df = machines_df.withColumns(extra_columns)
    expected_df = with_zscores(machines_df, MACHINE_KEYS, n_rows, 2.0)
    scored_df = with_per_row_zscores(machines_df, MACHINE_KEYS)
    sweep_df = sweep_settings(machines_df, [n_rows], [2.0], in_arrays=True)
    assert_same_rows(scored_df, expected_df, tolerance=0)
    counts_df = expected_df.groupBy("plant_id").agg(
        count("*"), count_if("zscore_anomaly")
    )
    assert collect_tuples(
        sweep_df, "plant_id", "n_hours", "n_flagged"
    ) == collect_tuples(counts_df)
    assert "Window" not in physical_plan(scored_df) + physical_plan(sweep_df)
