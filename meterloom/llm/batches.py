"""Apply vectorized functions to Spark partitions in chunks of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterloom.llm.arrays import lengths_to_offsets, run_offsets
from meterloom.operators.per_series import repartition_by_series

Columns = dict[str, np.ndarray | pa.Array | list]

# A step's working memory is tens of times this size, plus the same multiple of one oversized text.
CHUNK_BYTES = 2 << 20

# Composite key of a text. ``version`` distinguishes rows that share an id.
TEXT_KEY = ["doc_id", "version"]

_COUNTERS_PER_SLICE = 1 << 14


def clean_text(name: str = "text") -> Column:
    """Cast a column to string, coalescing null to an empty string and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def text_key_columns() -> list[Column]:
    """Return the ``TEXT_KEY`` column expressions for a documents table."""
    return [col("doc_id").cast("bigint"), xxhash64(clean_text()).alias("version")]


def broadcast_per_worker[T](df: DataFrame, value: T) -> Callable[[], T]:
    """Broadcast a value and its code with cloudpickle, and return a getter for the worker's copy.

    The copy, including anything it has cached, is reused across tasks.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(
        {"pickled": cloudpickle.dumps(value)}
    )

    def get_value() -> T:
        if "value" not in broadcast.value:
            broadcast.value["value"] = cloudpickle.loads(broadcast.value.pop("pickled"))
        return broadcast.value["value"]

    return get_value


def with_text_columns(
    documents: DataFrame,
    step: Callable[..., Columns],
    columns: str,
    *extra_cols: Column,
) -> DataFrame:
    """Add the ``columns`` returned by ``step(texts, *extra_cols)``, with one value per row.

    Existing columns with the same names are replaced. All other columns stay in the JVM.
    """
    spark_schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in _iter_chunks(
            map(pa.RecordBatch.from_struct_array, batches), CHUNK_BYTES
        ):
            yield _to_record_batch(step(*chunk.columns), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for a downstream filter.
    result = arrow_udf(process_batches, spark_schema).asNondeterministic()(
        struct(clean_text(), *extra_cols)
    )
    struct_col = spark_schema.names[0]
    output_cols = {name: col(struct_col)[name] for name in spark_schema.names}
    return documents.withColumn(struct_col, result).withColumns(output_cols)


def map_chunks(
    df: DataFrame, step: Callable[[pa.RecordBatch], Columns], columns: str
) -> DataFrame:
    """Map ``step`` over chunks of rows. The ``text`` column must already be cleaned."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, CHUNK_BYTES):
            yield _to_record_batch(step(chunk), schema)

    return df.mapInArrow(process_batches, columns)


def map_whole_groups(
    df: DataFrame,
    keys: Sequence[str],
    step: Callable[[pa.RecordBatch], Columns],
    columns: str,
) -> DataFrame:
    """Like ``map_chunks``, but each chunk holds complete groups, sorted by their integer keys.

    Small groups are batched into a single call. The caller must bound the group size.
    """
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in _iter_chunks(batches, CHUNK_BYTES // 4):
            last_group_start = group_offsets(chunk, keys)[-2]
            if last_group_start:
                yield _to_record_batch(
                    step(pa.concat_batches([*pending, chunk[:last_group_start]])),
                    schema,
                )
                pending = []
            pending.append(chunk[last_group_start:])
        if pending:
            yield _to_record_batch(step(pa.concat_batches(pending)), schema)

    return (
        repartition_by_series(df, keys, 0)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_batches, columns)
    )


def group_offsets(chunk: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the group offsets of a chunk that is sorted by ``keys``."""
    return run_offsets(*(chunk[key].to_numpy() for key in keys))


def count_buckets(
    df: DataFrame, bucket_fn: Callable[[pa.RecordBatch], np.ndarray], n_buckets: int
) -> np.ndarray:
    """Return a histogram of the bucket indices that ``bucket_fn`` produces over all rows.

    Each task accumulates partial counts in one array, and Spark merges them slice by slice. The
    driver collects at most ``n_buckets`` counts, regardless of the number of rows or tasks.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for chunk in _iter_chunks(batches, CHUNK_BYTES):
            np.add.at(counts, bucket_fn(chunk), 1)
        for start in range(0, n_buckets, _COUNTERS_PER_SLICE):
            if (slice_counts := counts[start : start + _COUNTERS_PER_SLICE]).any():
                yield _pack_count_slice(start, slice_counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for start, slice_counts in _unpack_count_slices(batch):
                totals[start] = totals.get(start, 0) + slice_counts
        yield from (
            _pack_count_slice(start, slice_counts)
            for start, slice_counts in totals.items()
        )

    schema = "first bigint, width bigint, counts binary"
    merged_df = (
        df.mapInArrow(count_partition, schema)
        .repartition("first")
        .mapInArrow(merge_counts, schema)
    )
    totals = np.zeros(n_buckets, np.int64)
    for start, slice_counts in _unpack_count_slices(merged_df.toArrow()):
        totals[start : start + len(slice_counts)] = slice_counts
    return totals


def _pack_count_slice(start: int, counts: np.ndarray) -> pa.RecordBatch:
    """Serialize a slice of counts to one row, using the smallest integer type that fits."""
    downcast_counts = counts.astype(np.min_scalar_type(counts.max()))
    row = {
        "first": start,
        "width": downcast_counts.itemsize,
        "counts": downcast_counts.tobytes(),
    }
    return pa.RecordBatch.from_pylist([row])


def _unpack_count_slices(
    slices: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    for start, width, counts in zip(*slices.columns):
        yield start.as_py(), np.frombuffer(counts.as_buffer(), f"u{width}").astype(
            np.int64
        )


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, end in pairwise(run_offsets(offsets // n_bytes)):
            yield batch[start:end]
    # Python workers are reused across tasks, and Arrow would otherwise hold freed memory while idle.
    pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )
