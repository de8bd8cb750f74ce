"""Join a large, possibly skewed table with a per-key summary."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod

from meterloom.columns import Keys
from meterloom.workspace import checkpoint

BROADCAST_THRESHOLD_KEY = "spark.meterloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

N_SALT_BUCKETS = 64

# Maximum size of the Bloom filter bitmap in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 21


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Keys,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join ``df`` with a summary of numeric and string columns that has few rows per key.

    Checkpoint ``summary_df`` first, as estimating its size triggers an action. If it fits the limit
    set by ``BROADCAST_THRESHOLD_KEY``, it is broadcast and the large side is never shuffled.
    Otherwise each key's rows are salted into ``N_SALT_BUCKETS`` buckets by a hash of their content,
    which is deterministic across task retries.
    """
    if _fits_broadcast(summary_df):
        return df.join(broadcast(summary_df), list(keys), how)
    return _join_salted(
        bloom_prefilter(df, summary_df, keys) if how == "inner" else df,
        summary_df,
        keys,
        how,
    )


def join_summary_for_counts(
    df: DataFrame, summary_df: DataFrame, keys: Keys
) -> DataFrame:
    """Inner-join like ``join_summary``, for rows that are only counted downstream.

    Each output row represents ``n_alike`` input rows. Duplicate rows, such as a stuck meter's,
    would share one salt bucket, so each task pre-aggregates them when a shuffle is needed.
    """
    if _fits_broadcast(summary_df):
        return df.join(broadcast(summary_df), list(keys)).withColumn("n_alike", lit(1))
    counts_df = (
        bloom_prefilter(df, summary_df, keys)
        .groupBy(df.columns)
        .agg(expr("count(*) AS n_alike"))
    )
    return _join_salted(counts_df, summary_df, keys, "inner")


def bloom_prefilter(df: DataFrame, lookup_df: DataFrame, keys: Keys) -> DataFrame:
    """Drop most rows whose keys are not in ``lookup_df``, without shuffling ``df``.

    Rows with a matching key are always kept. Follow this with an inner or outer join: Spark would
    push a semi or anti join below the Bloom filter.
    """
    return _probe(df, lookup_df, keys, "inner").filter("may_occur").select(df.columns)


def bloom_rejected_rows(df: DataFrame, lookup_df: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows that ``bloom_prefilter`` drops. They have no match and can bypass a join."""
    return (
        _probe(df, lookup_df, keys, "left")
        .filter("may_occur IS NOT TRUE")
        .select(df.columns)
    )


def semi_join(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the rows that match ``lookup_df`` on all of its columns.

    A Bloom filter keeps most unmatched rows out of the shuffle.
    """
    return bloom_prefilter(df, lookup_df, lookup_df.columns).join(
        lookup_df.distinct(), lookup_df.columns
    )


def filter_latest_run(df: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows with the highest ``run_id`` for each key."""
    latest_runs_df = df.groupBy(*keys).agg(F.max("run_id").alias("run_id"))
    return join_summary(df, checkpoint(latest_runs_df), [*keys, "run_id"])


def combine_summaries(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Combine two summaries with different columns and at most one row each into a single row."""
    union_df = left_df.unionByName(right_df, allowMissingColumns=True)
    return union_df.selectExpr(*(f"max({name}) AS {name}" for name in union_df.columns))


def _probe(df: DataFrame, lookup_df: DataFrame, keys: Keys, how: str) -> DataFrame:
    lookup_df = lookup_df.select(
        *(col(key).cast(df.schema[key].dataType) for key in keys)
    )
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod(shiftright({key_hash}, 6), {_BLOOM_FILTER_WORDS})").alias(
        "word"
    )
    bit_mask = expr(f"shiftleft(1L, int({key_hash} & 63))")
    bitmap_df = lookup_df.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    probed_df = df.select("*", word_index).join(broadcast(bitmap_df), "word", how)
    return probed_df.withColumn("may_occur", bit_mask.bitwiseAND(col("bits")) != 0)


def _join_salted(
    df: DataFrame, summary_df: DataFrame, keys: Keys, how: str
) -> DataFrame:
    salted_df = df.withColumn("salt", pmod(F.hash(*df.columns), lit(N_SALT_BUCKETS)))
    replicated_df = summary_df.withColumn(
        "salt", expr(f"explode(sequence(0, {N_SALT_BUCKETS - 1}))")
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def _fits_broadcast(summary_df: DataFrame) -> bool:
    threshold = summary_df.sparkSession.conf.get(
        BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES)
    )
    return _estimate_size_bytes(summary_df) <= int(threshold)


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate size as string lengths plus 16 bytes per field for padding and lookup overhead."""
    n_fields = df.schema.simpleString().count(":")
    length_exprs = [
        f"ifnull(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_size_sql = " + ".join([str(16 * (n_fields + 1)), *length_exprs])
    return df.selectExpr(f"ifnull(sum({row_size_sql}), 0)").first()[0]
