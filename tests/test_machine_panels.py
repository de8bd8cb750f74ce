"""Tests for updating machine panels from plant uploads, using synthetic data."""

import os

import pytest

from meterloom.cli import main
from meterloom.plans.dashboard_sql import UPLOADS_TO_MACHINE_PANELS
from meterloom.plans.inputs import FORECAST_START
from tests.builders import (
    CSV_HEADER,
    START_TIME,
    at_hour,
    table,
    make_upload,
    write_tables,
)
from tests.compare import run_sql


def make_csv_body(n_hours=60, start=START_TIME, **spike_hours):
    """Build a CSV of steady machine loads with spikes at the given hours and one invalid timestamp."""
    lines = [
        f"{equipment},{at_hour(hour, start):%Y%m%d%H%M%S},{90 if hour in hours else 10 + hour % 2}"
        for equipment, hours in spike_hours.items()
        for hour in range(n_hours)
    ]
    return "\n".join([CSV_HEADER, "kiln,soon,1", *lines])


FIRST_BATCH = [
    make_upload(1, make_csv_body(kiln=[20, 50], oven=[20], fan=[]), file_name="a.csv"),
    make_upload(2, make_csv_body(kiln=[15]), plant_id=2, file_name="a.csv"),
    make_upload(3, make_csv_body(30, FORECAST_START, oven=[28]), file_name="may.csv"),
    make_upload(4, make_csv_body(pump=[]), plant_id=3, file_name="a.csv"),
]
SECOND_BATCH = [
    make_upload(5, make_csv_body(40, kiln=[], oven=[30], fan=[30]), file_name="a.csv"),
    make_upload(
        6, make_csv_body(kiln=[9]), file_name="may.csv", uploaded_at=at_hour(0)
    ),
    make_upload(7, "", plant_id=3, file_name="a.csv", uploaded_at=at_hour(4)),
]


@pytest.fixture(scope="module")
def expected(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("archive"), export_files=FIRST_BATCH + SECOND_BATCH
    )
    return run_sql(UPLOADS_TO_MACHINE_PANELS, data_dir)


@pytest.mark.parametrize("name", ["line 1/march.csv", "202503.csv"])
def test_overwritten_file_replaces_its_hourly_rows(spark, tmp_path, capsys, name):
    csv_path = tmp_path / "in/plant_id=7" / name
    output_args = ["--output", f"{tmp_path}/out"]
    csv_path.parent.mkdir(parents=True)
    for mtime, content in enumerate(
        [make_csv_body(kiln=[20]), make_csv_body(oven=[20, 50])], start=1
    ):
        csv_path.write_text(content)
        os.utime(csv_path, (mtime, mtime))
        main(["publish-uploads", "--exports", (tmp_path / "in").as_uri(), *output_args])
    for panel in ("ranking", "timeline"):
        main(["machine-panel", panel, "--plant", "7", *output_args])
    stdout = capsys.readouterr().out
    assert "|7       |oven     |2            |1    |" in stdout and "kiln" not in stdout
