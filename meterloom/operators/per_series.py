"""Apply Arrow UDFs per series, for logic that built-in functions cannot express.

Each group holds one hourly series and at most one model. Series size is bounded by the time range
and model size by its hyperparameters, regardless of the number of readings, machines or plants.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from meterloom.columns import Keys
from meterloom.sources.tables import NODE_COLUMNS

# A batch is emitted as soon as it reaches either this many series or this many rows.
BATCH_SERIES, BATCH_ROWS = 64, 100_000

# A task holds only one batch at a time, so it can cover this many shuffle partitions.
_PARTITIONS_PER_TASK = 8

_EMPTY_TABLE = pa.table({})


def repartition_by_series(
    df: DataFrame, keys: Keys, tasks_per_core: int = 1
) -> DataFrame:
    """Repartition by series, adding ``tasks_per_core`` per core to the shuffle partition count.

    The count is explicit because AQE sizes partitions by bytes and would assign hours of model
    fitting to a single task. Windows and aggregations on the same keys reuse this partitioning,
    and repeating the same repartition adds no shuffle.
    """
    return df.repartition(get_partition_count(df.sparkSession, tasks_per_core), *keys)


def repartition_for_batches(
    df: DataFrame, keys: Keys, tasks_per_core: int = 1
) -> DataFrame:
    """Like ``repartition_by_series``, but use full waves of tasks, few enough to fill batches.

    The shuffle partition count is tuned for the raw readings. It scales with the fleet, so it
    would give each task only two or three plants at any fleet size.
    """
    spark = df.sparkSession
    n_partitions = get_partition_count(spark, 0)
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = n_cores * max(
        tasks_per_core, math.ceil(n_partitions / (_PARTITIONS_PER_TASK * n_cores))
    )
    # At exactly the shuffle partition count, Spark would reuse a window's shuffle and coalesce it.
    return df.repartition(
        n_tasks + n_cores if n_tasks == n_partitions else n_tasks, *keys
    )


def get_partition_count(spark: SparkSession, tasks_per_core: int) -> int:
    """Return the shuffle partition count plus ``tasks_per_core`` for each core in the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return shuffle_partitions + tasks_per_core * spark.sparkContext.defaultParallelism


def map_series(
    df: DataFrame,
    keys: Keys,
    func: Callable[[pa.Table], pa.Table | None],
    output_ddl: str,
    tasks_per_core: int = 1,
) -> DataFrame:
    """Apply ``func`` to each time-sorted series, returning the keys and ``output_ddl`` columns."""

    def process_group(series: pa.Table) -> pa.Table:
        result = func(series.sort_by("dt"))
        return (
            _EMPTY_TABLE if result is None else _add_group_columns(result, series, keys)
        )

    schema = StructType([*_fields(df, keys), *StructType.fromDDL(output_ddl)])
    return (
        repartition_by_series(df, keys, tasks_per_core)
        .groupBy(*keys)
        .applyInArrow(process_group, schema)
    )


def map_series_batches(
    df: DataFrame,
    keys: Keys,
    func: Callable[[list[pa.Table]], Iterator[tuple[pa.Table, pa.Table]]],
    output_ddl: str,
    tasks_per_core: int = 1,
    batch_factor: int = 1,
) -> DataFrame:
    """Like ``map_series``, but ``func`` takes a batch of series and yields (series, result) pairs.

    ``batch_factor`` scales the batch limits, for functions that need little memory per series.
    """
    schema = StructType([*_fields(df, keys), *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _batch_series(_iter_series(record_batches, keys), batch_factor):
            for series, result in func(batch):
                keyed_result = _add_group_columns(result, series, keys)
                yield from keyed_result.select(arrow_schema.names).cast(
                    arrow_schema
                ).to_batches()

    sorted_df = repartition_for_batches(df, keys, tasks_per_core).sortWithinPartitions(
        *keys, "dt"
    )
    return sorted_df.mapInArrow(process_partition, schema)


def map_series_with_model(
    df: DataFrame,
    nodes: DataFrame,
    keys: Keys,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    output_ddl: str,
) -> DataFrame:
    """Like ``map_series``, but also pass each series' tree nodes. Skip series without a model.

    Models are cogrouped with their series rather than broadcast, because they grow with the fleet.
    Model-level metadata columns, such as ``run_id``, are added to the result.
    """
    metadata_columns = [
        name for name in nodes.columns if name not in (*keys, *NODE_COLUMNS)
    ]

    def process_cogroup(series: pa.Table, model: pa.Table) -> pa.Table:
        if not (series.num_rows and model.num_rows):
            return _EMPTY_TABLE
        result = func(series.sort_by("dt"), model)
        return _add_group_columns(
            _add_group_columns(result, series, keys), model, metadata_columns
        )

    # New attribute IDs avoid self-join ambiguity when the nodes were fitted on this DataFrame.
    models = repartition_by_series(nodes.toDF(*nodes.columns), keys).groupBy(*keys)
    group_fields = [*_fields(df, keys), *_fields(nodes, metadata_columns)]
    schema = StructType([*group_fields, *StructType.fromDDL(output_ddl)])
    return (
        repartition_by_series(df, keys)
        .groupBy(*keys)
        .cogroup(models)
        .applyInArrow(process_cogroup, schema)
    )


def non_key_schema(df: DataFrame, keys: Keys) -> str:
    """Return the DDL schema of the non-key columns, for a UDF that passes its rows through."""
    return ", ".join(
        f"`{name}` {dtype}" for name, dtype in df.dtypes if name not in keys
    )


def stack_outputs(*outputs: pa.Table) -> pa.Table:
    """Union multiple UDF outputs by column name, filling missing columns with nulls."""
    return pa.concat_tables(outputs, promote_options="default")


def pack_outputs(**outputs: pa.Table) -> pa.Table:
    """Pack multiple UDF outputs into a single row with one array of structs per output."""
    structs = {
        name: table.to_struct_array().combine_chunks()
        for name, table in outputs.items()
    }
    return pa.table(
        {
            name: pa.ListArray.from_arrays([0, len(rows)], rows)
            for name, rows in structs.items()
        }
    )


def _iter_series(
    record_batches: Iterator[pa.RecordBatch], keys: Keys
) -> Iterator[pa.Table]:
    """Yield each complete series in a sorted partition, even if it spans record batches."""
    pending = []
    for record_batch in filter(len, record_batches):
        rows = pa.concat_batches([*pending, record_batch])
        key_codes = [
            rows[key].dictionary_encode("encode").indices.to_numpy() for key in keys
        ]
        starts = [0, *(np.diff(key_codes).any(axis=0).nonzero()[0] + 1).tolist()]
        yield from (
            pa.Table.from_batches([rows[start:end]]) for start, end in pairwise(starts)
        )
        pending = [rows[starts[-1] :]]
    if pending:
        yield pa.Table.from_batches(pending)


def _batch_series(
    all_series: Iterator[pa.Table], batch_factor: int
) -> Iterator[list[pa.Table]]:
    batch, n_rows = [], 0
    for series in all_series:
        batch.append(series)
        n_rows += series.num_rows
        if (
            n_rows >= batch_factor * BATCH_ROWS
            or len(batch) == batch_factor * BATCH_SERIES
        ):
            yield batch
            batch, n_rows = [], 0
    if batch:
        yield batch


def _fields(df: DataFrame, names: Keys) -> list[StructField]:
    return [df.schema[name] for name in names]


def _add_group_columns(result: pa.Table, group: pa.Table, names: Keys) -> pa.Table:
    """Add the group's constant columns to a result that lacks them."""
    for name in names:
        if name not in result.column_names:
            result = result.append_column(
                name, pa.repeat(group[name][0], result.num_rows)
            )
    return result
