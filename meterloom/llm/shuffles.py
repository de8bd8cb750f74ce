"""Helpers for intermediate tables, salted joins on skewed keys and bounded label sampling."""

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from meterloom.operators.joins import join_summary
from meterloom.sources.filesystem import Folder
from meterloom.workspace import get_shared_folder

ROWS_PER_SALT_CONF = "spark.meterloom.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 50_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Recommended SparkSession configuration for corpus jobs.
CORPUS_SPARK_CONF = {_SHUFFLE_CLEANUP_CONF: "true"}

CheckpointFn = Callable[[DataFrame], DataFrame]


def stored(df: DataFrame, base_dir: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in ``base_dir`` (default: the shared folder) and read it back.

    The table survives executor loss, so Spark can delete the upstream shuffle files immediately.
    If the session lacks ``CORPUS_SPARK_CONF``, it is applied for the duration of the write.
    """
    spark = df.sparkSession
    path = f"{base_dir or get_shared_folder(spark)}/table-{uuid.uuid4().hex}"
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function like ``stored`` whose tables are deleted when the context exits."""
    with Folder(spark, get_shared_folder(spark)).scratch("scratch") as temp_dir:
        yield lambda df: stored(df, temp_dir)


def salted_join(
    df: DataFrame, summary_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Inner join ``df`` to a materialized summary that has one row per key with its ``n_rows``.

    Keys with more rows than ``ROWS_PER_SALT_CONF`` are salted across as many partitions as needed,
    using a hash of the ``salt_by`` column. Only the summary rows of these hot keys are replicated.
    """
    rows_per_salt = int(
        df.sparkSession.conf.get(ROWS_PER_SALT_CONF, str(DEFAULT_ROWS_PER_SALT))
    )
    n_salts = ceil(col("n_rows") / rows_per_salt)
    hot_keys = summary_df.filter(col("n_rows") > rows_per_salt).select(
        join_key, n_salts.alias("n_salts")
    )
    if hot_keys.isEmpty():
        return df.join(summary_df, join_key)
    salt = pmod(xxhash64(salt_by), coalesce("n_salts", lit(1)))
    salted_df = (
        join_summary(df, hot_keys, [join_key], "left")
        .withColumn("salt", salt)
        .drop("n_salts")
    )
    replicated_df = summary_df.withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, "salt"]).drop("salt")


def top_n_rows(df: DataFrame, n_rows: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``n_rows`` rows, sorted by ``order_by``.

    Spark's built-in top-N sends ``n_rows`` from every partition to a single task. To reduce that
    load, rows are first ranked within sqrt(shuffle partitions) hash buckets, and only each
    bucket's top rows reach the final merge.
    """
    n_buckets = math.isqrt(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    bucket = pmod(F.hash(*df.columns), lit(n_buckets))
    rank = row_number().over(Window.partitionBy("heat").orderBy(*order_by))
    ranked_df = df.withColumn("heat", bucket).withColumn("place", rank)
    return (
        ranked_df.filter(col("place") <= n_rows)
        .select(df.columns)
        .orderBy(*order_by)
        .limit(n_rows)
    )


def sample_labels(
    documents: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for at most ``limit`` documents, sampled by id hash.

    Null labels are ignored, and the maximum is used when an id has several. The limit makes the
    result safe to broadcast, so joining the labels does not shuffle document text.
    """
    labels_by_id = (
        labels.groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .dropna()
    )
    matched_df = labels_by_id.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return broadcast(
        stored(top_n_rows(matched_df, limit, xxhash64("doc_id"), "doc_id"))
    )
