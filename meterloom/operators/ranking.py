"""Rank rows within groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, row_number

from meterloom.columns import Keys


def with_rank(
    summary: DataFrame, partition_keys: Keys, by: Column | str, ties: str
) -> DataFrame:
    """Add a 1-based rank ``place`` per group: ``by`` descending, nulls last, ``ties`` ascending.

    Each group is sorted by a single task, so use this on aggregated data, e.g. one row per machine.
    """
    window = Window.partitionBy(*partition_keys).orderBy(desc_nulls_last(by), ties)
    return summary.withColumn("place", row_number().over(window))
