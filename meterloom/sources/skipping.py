"""Sort order and pushdown filters for data skipping in Parquet files.

Parquet stores min/max statistics for every page, so in files sorted by series, a filter on a few
series reads only a few pages. Spark does not push down filters on ``timestamp_ntz`` columns, so
the files also store the time as an integer, ``hour_no``.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from meterloom.columns import Keys
from meterloom.functions.times import epoch_hours

# Maximum series listed in a filter. Limits rows collected to the driver without affecting results.
MAX_PUSHDOWN_SERIES = 512

# A page is the smallest unit a scan reads. 1024 rows cover about six weeks of one hourly series.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1024}


@dataclass(frozen=True)
class SeriesSortOrder:
    """Sort order of a table's files: by the ``series`` columns, then by the ``time`` column."""

    series: Keys
    time: str

    def arrange(self, df: DataFrame, *leading_columns: str) -> DataFrame:
        """Add ``hour_no`` and sort within partitions for writing."""
        with_hour_df = df.withColumn("hour_no", epoch_hours(self.time))
        return with_hour_df.sortWithinPartitions(
            *leading_columns, *self.series, self.time
        )

    def scan_filter(self, lookup_df: DataFrame) -> Column:
        """Build a page-skipping filter that matches at least the keys in ``lookup_df``.

        ``lookup_df`` has the first or all of the series columns, and optionally the time column. A
        micro-batch needs recent hours for nearly all series and older hours for a few. So the series
        with the longest lookback are listed explicitly, and one lower time bound covers the rest.
        """
        keys = [name for name in self.series if name in lookup_df.columns]
        hour = (
            epoch_hours(self.time)
            if self.time in lookup_df.columns
            else lit(-(1 << 31))
        )
        min_hours_df = (
            lookup_df.dropna(subset=keys).groupBy(keys).agg(F.min(hour).alias("since"))
        )
        earliest_series = min_hours_df.orderBy("since").take(MAX_PUSHDOWN_SERIES + 1)
        if not earliest_series:
            return lit(False)
        pushdown_series, fallback_filter = earliest_series[:MAX_PUSHDOWN_SERIES], lit(
            False
        )
        if len(earliest_series) > MAX_PUSHDOWN_SERIES:
            pushdown_series = [
                row for row in pushdown_series if row.since < earliest_series[-1].since
            ]
            fallback_filter = _min_hour_filter(earliest_series[-1].since)
        key_filters = (
            col(key).isin({row[key] for row in pushdown_series}) for key in keys
        )
        return (
            reduce(and_, key_filters, _min_hour_filter(earliest_series[0].since))
            | fallback_filter
        )


def _min_hour_filter(min_hour: int) -> Column:
    """Match rows at or after ``min_hour``. Files without ``hour_no`` are read in full."""
    return (col("hour_no") >= min_hour) | isnull("hour_no")
