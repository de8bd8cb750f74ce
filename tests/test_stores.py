"""Tests for stored tables and streams with replayed, out-of-order and interrupted batches."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import to_date

from meterloom.columns import MACHINE_KEYS
from meterloom.operators.detection import MACHINE_FOREST, score_machine_hours
from meterloom.operators.features import with_detector_features
from meterloom.operators.rollup import compute_machine_load
from meterloom.operators.zscore import with_zscores, zscore_alerts
from meterloom.sources.stored_table import StoredTable, find_unreferenced_folders
from meterloom.stores.forecasts import CurrentForecasts
from meterloom.stores.messages import CurrentReadings, MessageLog
from meterloom.stores.uploads import CurrentUploads
from tests.builders import (
    CSV_HEADER,
    at_hour,
    make_daily_cycle,
    make_forecast_row,
    make_df,
    make_reading,
    table,
    collect_tuples,
    make_upload,
)
from tests.compare import assert_same_rows
from tests.interruptions import stopping_before_commit_of


@pytest.fixture
def readings(spark):
    return lambda *records: table(spark, "readings", records)


@pytest.fixture
def open_table(spark, tmp_path):
    schema = "dt timestamp_ntz, x int"
    return partial(StoredTable, spark, f"{tmp_path}/days", schema, to_date("dt"))


def make_daily_df(spark, **values_by_day):
    rows = [
        (at_hour({"mon": 0, "tue": 24}[day]), x) for day, x in values_by_day.items()
    ]
    return make_df(spark, "dt timestamp_ntz, x int", rows)


def test_replacing_partition_does_not_rewrite_other_partitions(
    spark, tmp_path, open_table
):
    stored_table = open_table()
    stored_table.append(make_daily_df(spark, mon=1, tue=2))
    monday_files = stored_table.read(["2025-03-03"]).inputFiles()
    snapshot_df = stored_table.read()
    stored_table.replace(["2025-03-04"], make_daily_df(spark, tue=3))

    reopened_table = open_table()
    assert collect_tuples(reopened_table.read(), "x") == [(1,), (3,)]
    assert collect_tuples(snapshot_df, "x") == [(1,), (2,)]
    assert reopened_table.read(["2025-03-03"]).inputFiles() == monday_files
    assert reopened_table.changed_since(1) == ["2025-03-04"]
    with stopping_before_commit_of("days"):
        reopened_table.append(make_daily_df(spark, mon=4))
    [unreferenced_folder] = find_unreferenced_folders(spark, str(tmp_path))
    assert "batch-00000001" in unreferenced_folder and unreferenced_folder.endswith(
        "2025-03-04"
    )


def test_small_appends_are_compacted_into_one_folder(spark, open_table, monkeypatch):
    monkeypatch.setattr("meterloom.sources.stored_table.MAX_FOLDERS_PER_PERIOD", 2)
    for x in range(3):
        open_table().append(make_daily_df(spark, mon=x))
    assert collect_tuples(open_table().read(), "x") == [(0,), (1,), (2,)]
    assert len(open_table().read().inputFiles()) == 1


def test_concurrent_writer_cannot_overwrite_commit(spark, open_table):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(make_daily_df(spark, mon=1))
    with pytest.raises(FileExistsError):
        second_writer.append(make_daily_df(spark, mon=2))
    assert collect_tuples(open_table().read(), "x") == [(1,)]


def read_batch_rows(spark, folder, table_name, version):
    return spark.read.parquet(
        *map(str, folder.glob(f"{table_name}/batch-{version:08d}-*"))
    )


def test_compaction_keeps_latest_row_per_key(spark, open_table, monkeypatch):
    monkeypatch.setattr("meterloom.sources.stored_table.MAX_FOLDERS_PER_PERIOD", 2)
    for x in range(4):
        open_table(["dt"]).append(
            make_daily_df(spark, mon=x) if x else make_daily_df(spark, mon=x, tue=9)
        )
        assert collect_tuples(open_table(["dt"]).read(), "x") == [(x,), (9,)]


def test_upload_writes_only_new_rows_and_compaction_drops_superseded_rows(
    spark, tmp_path, monkeypatch
):
    def apply_uploads(**file_ids):
        body = f"{CSV_HEADER}\nkiln,20250303000000,1"
        files = [
            make_upload(file_id, body, file_name=name)
            for name, file_id in file_ids.items()
        ]
        CurrentUploads(spark, str(tmp_path)).apply(table(spark, "export_files", files))

    monkeypatch.setattr("meterloom.sources.stored_table.MAX_FOLDERS_PER_PERIOD", 2)
    apply_uploads(a=1, b=2)
    with stopping_before_commit_of("uploads"):
        apply_uploads(a=3)
    assert collect_tuples(
        read_batch_rows(spark, tmp_path, "uploaded_readings", 2), "file_id"
    ) == [(3,)]
    assert collect_tuples(CurrentUploads(spark, str(tmp_path)).read(), "file_id") == [
        (1,),
        (2,),
    ]
    for batch in ({"a": 3}, {"c": 4}, {"d": 5}):
        apply_uploads(**batch)
    compacted_df = read_batch_rows(spark, tmp_path, "uploaded_readings", 5)
    assert collect_tuples(compacted_df, "file_id") == [(2,), (3,), (4,), (5,)]


def test_messages_are_deduplicated_within_and_across_batches(spark, tmp_path, readings):
    first = make_reading(at_hour(0), 1.0)
    second = make_reading(None, 2.0, equipment=None)
    log = MessageLog(spark, str(tmp_path))
    for batch_id, batch in enumerate([(first, first), (second, first)]):
        log.apply(readings(*batch), batch_id)
    assert_same_rows(log.read(), readings(first, second))


def test_upsert_keeps_latest_correction_and_does_not_count_replays_as_versions(
    spark, tmp_path, readings
):
    original = make_reading(at_hour(0), 1.0)
    correction = make_reading(at_hour(0), 2.0, received_at=at_hour(50))
    nan_correction = make_reading(at_hour(0), float("nan"), received_at=at_hour(50))
    CurrentReadings(spark, str(tmp_path)).apply(readings(nan_correction, original))
    with stopping_before_commit_of("current_readings"):
        CurrentReadings(spark, str(tmp_path)).apply(
            readings(correction, original, original)
        )
    store = CurrentReadings(spark, str(tmp_path))
    store.apply(readings(correction, original, original))
    columns = ("reading_id", "active_power", "n_versions")
    assert collect_tuples(store.read(), *columns) == [
        (nan_correction["reading_id"], None, 3)
    ]


def test_only_newer_upload_replaces_existing_file(spark, tmp_path):
    def make_file_version(file_id, *powers, name="a.csv"):
        lines = "".join(f"kiln,20250303000000,{power}\n" for power in powers)
        return make_upload(file_id, f"{CSV_HEADER}\n{lines}", file_name=name)

    store = CurrentUploads(spark, str(tmp_path))
    snapshots = []
    initial_batch = [
        make_file_version(200, 2, 2),
        make_file_version(201, 9, name="b.csv"),
    ]
    for batch in (
        initial_batch,
        [make_file_version(1, 1), *initial_batch],
        [make_file_version(2, 1)],
        [make_file_version(400)],
    ):
        store.apply(table(spark, "export_files", batch))
        snapshots.append(
            [power for (power,) in collect_tuples(store.read(), "active_power")]
        )
    assert snapshots == [[2, 2, 9], [2, 2, 9], [2, 2, 9], [9]]
    assert collect_tuples(store.files(), "file_id", "n_uploads", "n_rows") == [
        (201, 1, 1),
        (400, 4, 0),
    ]


def test_forecast_merge_is_order_independent(spark, tmp_path):
    store = CurrentForecasts(spark, str(tmp_path))
    for run_id in (3, 1, 2, 3):
        rows = [
            make_forecast_row(run_id, at_hour(hour), 10.0 * run_id)
            for hour in range(4 - run_id)
        ]
        store.apply(table(spark, "issued_forecasts", rows))
    assert collect_tuples(store.read(), "dt", "hourly_pow", "previous_pow") == [
        (at_hour(0), 30, 20),
        (at_hour(1), 20, 10),
        (at_hour(2), 10, None),
    ]


@pytest.fixture(scope="module")
def eight_dates():
    """Return eight days of readings with increasing daily surges, plus two that arrive days late."""
    loads = make_daily_cycle(192)
    loads.reshape(8, 24)[:, 10:12] *= 4.0 ** np.arange(1, 9)[:, None]
    late_readings = [
        make_reading(at_hour(58), -9e3, received_at=at_hour(100)),
        make_reading(at_hour(70), 9e3, received_at=at_hour(125)),
    ]
    return [
        make_reading(at_hour(hour), load) for hour, load in enumerate(loads)
    ] + late_readings


@pytest.fixture(scope="module")
def nightly_alerts(spark, eight_dates):
    """Compute the expected alerts by running the batch operators once per date."""

    def build_features(received_before):
        received_rows = [
            row for row in eight_dates if row["received_at"] < received_before
        ]
        return with_detector_features(
            compute_machine_load(table(spark, "readings", received_rows)), MACHINE_KEYS
        )

    alerts = {}
    for start, end in [
        (at_hour(24 * day), at_hour(24 * day + 24)) for day in range(2, 8)
    ]:
        updated_times = {
            row["local_time"]
            for row in eight_dates
            if start <= row["received_at"] < end
        }
        forest = MACHINE_FOREST.fit(build_features(start), MACHINE_KEYS)
        for row in MACHINE_FOREST.score(
            build_features(end), forest, MACHINE_KEYS
        ).collect():
            if int(f"{row.dt:%Y%m%d%H%M%S}") in updated_times:
                alert = (
                    row.dt,
                    pytest.approx(row.iso_score),
                    at_hour(-24, start).date(),
                )
                alerts[row.dt] = row.iso_score > row.cutoff and alert
    return sorted(filter(None, alerts.values()))


def test_version_history_stores_only_timestamps_received_more_than_once(
    spark, tmp_path, readings
):
    initial_batch = [make_reading(at_hour(hour), 1.0) for hour in range(30)]
    store = CurrentReadings(spark, str(tmp_path))
    store.apply(readings(*initial_batch))
    store.apply(
        readings(
            make_reading(at_hour(3), 2.0, received_at=at_hour(50)), initial_batch[4]
        )
    )
    assert collect_tuples(store.read(), "active_power", "n_versions") == [
        (1, 1)
    ] * 29 + [(2, 2)]
    versions_df = spark.read.parquet(
        *map(str, tmp_path.glob("reading_versions/batch-*/*/part-*"))
    )
    assert collect_tuples(versions_df, "reading_time") == [
        (at_hour(3),),
        (at_hour(3),),
        (at_hour(4),),
    ]
