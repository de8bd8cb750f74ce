"""Tests for the message stores: scans per batch, shuffles and edge-case rows."""

from datetime import datetime

import pytest

from meterloom.sources.stored_table import StoredTable
from meterloom.stores.messages import CurrentReadings, MessageLog
from tests.builders import at_hour, make_reading, table, collect_tuples
from tests.compare import assert_same_rows, physical_plan
from tests.interruptions import stopping_before_commit_of
from tests.plans import get_scan_metrics


@pytest.fixture
def readings(spark):
    return lambda *records: table(spark, "readings", records)


def with_row_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts rows as they are computed."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def test_first_batch_skips_lookup_of_stored_days(spark, tmp_path, readings):
    batch_df, row_counter = with_row_counter(
        readings(*(make_reading(at_hour(hour % 9), 1.0) for hour in range(10)))
    )
    store = CurrentReadings(spark, str(tmp_path))
    store.apply(batch_df)
    assert row_counter.value == 3 * 10
    assert collect_tuples(store.read(), "n_versions") == [(1,)] * 8 + [(2,)]


def test_read_shuffles_only_days_with_multiple_writes(spark, tmp_path, readings):
    store = CurrentReadings(spark, str(tmp_path))
    store.apply(readings(*(make_reading(at_hour(hour), 1.0) for hour in range(72))))
    store.apply(
        readings(
            make_reading(at_hour(3), 2.0, received_at=at_hour(80)),
            make_reading(at_hour(80), 1.0),
        )
    )
    current_df = store.read()
    assert sorted(row.active_power for row in current_df.collect()) == [1] * 72 + [2]
    assert sorted(get_scan_metrics(current_df, "/current_readings/")) == [
        (25, 1),
        (49, 0),
    ]


def test_corrections_update_stored_readings_at_edge_case_timestamps(
    spark, tmp_path, readings
):
    timestamps = [
        datetime(1000, 1, 1),
        datetime(1582, 10, 10, 1, 2, 3),
        datetime(2024, 2, 29, 12, 34, 56),
        datetime(2025, 3, 9, 2, 30),
        datetime(9999, 12, 31, 23, 59, 59),
    ]
    store = CurrentReadings(spark, str(tmp_path))
    for power in (1.0, 2.0):
        store.apply(
            readings(
                *(
                    make_reading(timestamp, power, received_at=at_hour(power))
                    for timestamp in timestamps
                )
            )
        )
    actual = collect_tuples(store.read(), "reading_time", "active_power", "n_versions")
    assert actual == [(timestamp, 2, 2) for timestamp in timestamps]


def test_current_readings_handles_nulls_duplicates_and_interrupted_first_batch(
    spark, tmp_path, readings
):
    duplicate = make_reading(at_hour(0), 1.0)
    batch_df = readings(
        duplicate,
        duplicate,
        make_reading(at_hour(1), float("inf"), equipment=""),
        make_reading(at_hour(2), 2.0, plant_id=None),
        make_reading(at_hour(3), 3.0, reading_id=None),
        make_reading(at_hour(4), 4.0, equipment=None),
        make_reading(20250230000000, 5.0),
        make_reading(None, 6.0),
    )
    with stopping_before_commit_of("current_readings"):
        CurrentReadings(spark, str(tmp_path)).apply(batch_df)
    store = CurrentReadings(spark, str(tmp_path))
    store.apply(readings())
    assert store.read().collect() == []
    store.apply(batch_df)
    assert collect_tuples(
        store.read(), "reading_time", "plant_id", "active_power", "n_versions"
    ) == [
        (at_hour(0), 1, 1, 1),
        (at_hour(1), 1, None, 1),
        (at_hour(2), None, 2, 1),
        (at_hour(3), 1, 3, 1),
    ]


def test_empty_log_scans_batch_once(spark, tmp_path, readings):
    messages = [make_reading(at_hour(hour), 1.0) for hour in range(30)]
    batch_df, row_counter = with_row_counter(readings(*messages, *messages))
    log = MessageLog(spark, str(tmp_path))
    log.apply(batch_df, 0)
    assert row_counter.value == 60
    assert_same_rows(log.read(), readings(*messages))


def test_log_deduplicates_before_shuffle_without_sort_aggregate(
    spark, tmp_path, readings, monkeypatch
):
    message = make_reading(at_hour(0), 1.0)
    log = MessageLog(spark, str(tmp_path))
    appended_dfs = []
    log.apply(readings(message), 0)
    monkeypatch.setattr(
        StoredTable, "append", lambda _, df, __: appended_dfs.append(df)
    )
    log.apply(readings(message, message, make_reading(at_hour(1), 2.0)), 1)
    plan = physical_plan(appended_dfs[0])
    downstream_plan, _ = plan.split("row_number(), 1, Partial")
    assert (
        "Exchange hashpartitioning(reading_id" in downstream_plan
        and "LeftAnti" in downstream_plan
    )
    assert "SortAggregate" not in plan


def test_log_handles_nulls_duplicate_ids_and_empty_batches(spark, tmp_path, readings):
    null_fields = make_reading(None, None, equipment=None, operation=None)
    null_id = make_reading(at_hour(1), float("nan"), reading_id=None, equipment="")
    duplicate_id = null_fields | {"active_power": 5.0}
    new_message = make_reading(at_hour(2), 2.0)
    log = MessageLog(spark, str(tmp_path))
    batches = [
        (),
        (null_fields, duplicate_id, null_id, null_id),
        (),
        (duplicate_id, new_message, new_message),
    ]
    for batch_id, batch in enumerate(batches):
        log.apply(readings(*batch).coalesce(1), batch_id)
    assert_same_rows(log.read(), readings(null_fields, null_id, new_message))
