"""Tests for batching series across tasks for joint training, using synthetic data."""

import pytest

from meterloom.columns import PLANT_KEYS
from meterloom.operators.forecaster import with_baseline
from meterloom.operators.per_series import map_series_batches
from tests.builders import series


@pytest.fixture
def batch_sizes(spark):
    def emit_batch_size(batch):
        yield batch[0], batch[0][:1].append_column("size", [[len(batch)]])

    def collect_batch_sizes(n_partitions):
        spark.conf.set("spark.sql.shuffle.partitions", n_partitions)
        df = with_baseline(series(spark, *[[1.0]] * 240), PLANT_KEYS)
        return [
            row.size
            for row in map_series_batches(
                df, PLANT_KEYS, emit_batch_size, "size int"
            ).collect()
        ]

    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    yield collect_batch_sizes
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_series_stay_batched_with_many_shuffle_partitions(batch_sizes):
    sizes = batch_sizes(200)
    assert sum(sizes) == 240 and len(sizes) <= 28


def test_creates_at_least_one_batch_per_core(spark, batch_sizes):
    n_cores = spark.sparkContext.defaultParallelism
    assert len(batch_sizes(n_cores)) >= n_cores
