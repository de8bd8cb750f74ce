"""Tests that read back dashboard and calibration outputs and compare them with standalone jobs."""

import pytest
from meterloom.operators.detection import rank_machines
from meterloom.operators.zscore import with_zscores
from meterloom.plans import anomalies
from meterloom.plans.dashboard import (
    Dashboard,
    dashboard_anomaly_panels,
    dashboard_refresh,
)
from meterloom.sources.results import read_current_results
from tests.builders import at_hour, collect_tuples
from tests.compare import assert_same_rows


def test_refresh_writes_ranking_and_alerts_and_reports_forest_not_run(
    spark, odd_dir, tmp_path
):
    dashboard_refresh(spark, odd_dir, str(tmp_path))
    results = read_current_results(spark, str(tmp_path))
    for name, job in [
        ("machine_ranking", anomalies.machine_anomaly_ranking),
        ("plant_alerts", anomalies.plant_zscore_alerts),
    ]:
        expected_df = job(spark, odd_dir)
        assert_same_rows(results.read_csv(name, expected_df.schema), expected_df)
    counts_df = Dashboard(results).direction_matrix()
    assert set(
        collect_tuples(counts_df, "forest_count", "both_count", "forest_status")
    ) == {(None, None, "not run")}
    with pytest.raises(ValueError, match="not run"):
        Dashboard(results).forest_alerts()


def test_plant_panels_read_only_matching_partition(spark, odd_dir, tmp_path):
    dashboard_refresh(spark, odd_dir, str(tmp_path))
    results = read_current_results(spark, str(tmp_path))
    panels = (
        "headline",
        "plant_timeline",
        "zscore_alerts",
        "machine_ranking",
        "machine_timeline",
    )
    expected = [
        getattr(Dashboard(results), name)().filter("plant_id = 1") for name in panels
    ]
    expected = [df.toArrow() for df in expected]
    # Corrupt the other plants' partitions so that reading them fails.
    for file in tmp_path.glob("current/*/plant_id=[!1]/**/*.csv"):
        file.write_text("no,longer\na,result")
    for name, expected_table in zip(panels, expected):
        assert expected_table.num_rows
        assert_same_rows(
            getattr(Dashboard(results, plant_id=1), name)(), expected_table
        )
    assert Dashboard(results, plant_id=404).machine_timeline().isEmpty()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Dashboard(results).machine_ranking().collect()
