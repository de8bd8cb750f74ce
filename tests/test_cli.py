"""CLI tests. The training tests cover running ``forecast`` and ``dashboard``."""

import pytest

from meterloom.cli import main
from meterloom.sources.tables import read_table
from tests.builders import CSV_HEADER, at_hour, make_reading, table, collect_tuples


@pytest.fixture
def landing(spark, tmp_path):
    readings = [
        make_reading(at_hour(0), 10.0),
        make_reading(at_hour(0), 30.0, received_at=at_hour(24)),
    ]
    table(spark, "readings", readings).write.parquet(f"{tmp_path}/landing")
    return f"{tmp_path}/landing"


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/out"


@pytest.mark.parametrize(
    "start", ["2025-05-01T10:30", "2025-05-01T10:00+09:00", "soon"]
)
def test_forecast_start_must_be_naive_timestamp_on_the_hour(start):
    with pytest.raises(SystemExit):
        main(["forecast", "--data", "in", "--output", "out", "--start", start])


@pytest.mark.parametrize(
    "command, result",
    [
        ("explore", "machine_statistics"),
        ("store-by-date", "readings"),
        ("ingest", "machine_series"),
    ],
)
def test_accepts_csv_with_only_required_columns(
    spark, tmp_path, output, command, result
):
    (tmp_path / "meter.csv").write_text(f"{CSV_HEADER}\nkiln,20250303000000,12.5\n")
    main([command, "--data", f"{tmp_path}/meter.csv", "--output", output])
    assert collect_tuples(
        spark.read.parquet(f"{output}/current/{result}"), "equipment"
    ) == [("kiln",)]
