"""Builders for small, synthetic test datasets."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meterloom.sources.tables import SCHEMAS, create_small_dataframe, table_path

START_TIME = datetime(2025, 3, 3)
CSV_HEADER = "module(equipment),localtime,activePower"

_reading_id_counter = count(1)


def at_hour(hours: float, start: datetime = START_TIME) -> datetime:
    return start + timedelta(hours=float(hours))


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    names = [column.split()[0] for column in schema.split(", ")]
    return create_small_dataframe(
        spark, [dict(zip(names, row)) for row in rows], schema
    )


def table(spark: SparkSession, name: str, records: Sequence[dict]) -> DataFrame:
    return create_small_dataframe(spark, records, SCHEMAS[name])


def series(
    spark: SparkSession, *plants: Sequence | dict, start: datetime = START_TIME
) -> DataFrame:
    """Build hourly series for plants 1, 2, ..., each from a list of loads or a dict by hour."""
    rows = [
        (plant_id, at_hour(hour, start), None if load is None else float(load))
        for plant_id, loads in enumerate(plants, start=1)
        for hour, load in (
            loads.items() if isinstance(loads, dict) else enumerate(loads)
        )
    ]
    return make_df(spark, "plant_id bigint, dt timestamp_ntz, hourly_pow double", rows)


def make_daily_cycle(n_hours: int, level: float = 3000, seed: int = 0) -> np.ndarray:
    seasonality = np.sin(2 * math.pi * np.arange(n_hours) / 24)
    return level * (
        1 + 0.3 * seasonality + np.random.default_rng(seed).normal(0, 0.01, n_hours)
    )


def make_reading(time: datetime | int | None, power: float | None, **overrides) -> dict:
    """Build a reading with a unique ID. ``received_at`` defaults to the measurement time."""
    is_datetime = isinstance(time, datetime)
    return {
        "reading_id": next(_reading_id_counter),
        "plant_id": 1,
        "equipment": "kiln",
        "local_time": int(f"{time:%Y%m%d%H%M%S}") if is_datetime else time,
        "operation": 1,
        "active_power": power,
        "received_at": time if is_datetime else START_TIME,
    } | overrides


def make_upload(file_id: int, body: str, **overrides) -> dict:
    defaults = {
        "plant_id": 1,
        "file_name": f"{file_id}.csv",
        "uploaded_at": at_hour(file_id),
    }
    return {"file_id": file_id, "body": body} | defaults | overrides


def make_forecast_row(
    run_id: int, hour: datetime | str, load: float | None, **overrides
) -> dict:
    defaults = {"plant_id": 1, "issued_at": START_TIME}
    return (
        {"run_id": run_id, "hour_id": str(hour), "hourly_pow": load}
        | defaults
        | overrides
    )


def write_tables(folder: Path, **records: Sequence[dict]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    spark = SparkSession.active()
    for name in SCHEMAS:
        arrow_table: pa.Table = table(spark, name, records.get(name, [])).toArrow()
        pq.write_table(arrow_table, table_path(str(folder), name))
    return str(folder)


def collect_column(df: DataFrame, name: str, order: Sequence[str] = ("dt",)) -> list:
    """Collect one column's values, sorted by the ``order`` columns."""
    return [
        row[name]
        for row in sorted(df.collect(), key=lambda row: [row[col] for col in order])
    ]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )
