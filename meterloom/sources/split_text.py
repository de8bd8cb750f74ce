"""Read text files in parallel splits, attaching line numbers and each file's header information.

A task that starts mid-file knows neither the header nor its line offset. So a first pass aggregates
each split to one summary row, and a second pass joins the lines to those summaries.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
)

from meterloom.operators.joins import join_summary
from meterloom.workspace import checkpoint

# File extensions that Hadoop recognizes as compressed.
COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"

_SPLIT_KEYS = ["file_path", "file_block_start"]
_FILE_METADATA_COLUMNS = ["file_size", "file_modification_time"]


def read_lines_with_headers(
    text_df: DataFrame, add_file_columns: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each ``line`` with its ``line_no`` and the columns added by ``add_file_columns``.

    ``text_df`` reads LF-delimited files into a ``line`` column. ``add_file_columns`` gets one row per
    split and derives columns from ``header`` and the file's ``_metadata``. Lines end in LF or CRLF.
    """
    metadata_columns = (
        f"_metadata.{name}" for name in (*_SPLIT_KEYS, *_FILE_METADATA_COLUMNS)
    )
    lines = text_df.select(
        "line", *metadata_columns, monotonically_increasing_id().alias("number")
    )
    splits = _summarise_splits(lines)
    enriched_splits = checkpoint(add_file_columns(splits).drop("header", "_metadata"))
    joined_df = join_summary(
        lines.drop(*_FILE_METADATA_COLUMNS), enriched_splits, _SPLIT_KEYS, "left"
    )
    file_changed_error = (
        "raise_error(file_path || ' changed between two passes over it')"
    )
    line_no_sql = f"IF(number BETWEEN first AND last, n_before + number - first + 1, {file_changed_error})"
    line_sql = f"IF(line_no = open_line_no, line, {_strip_carriage_return_sql('line')})"
    numbered_df = joined_df.withColumn("line_no", expr(line_no_sql)).withColumn(
        "line", expr(line_sql)
    )
    return numbered_df.drop("number", *splits.columns)


def _summarise_splits(lines: DataFrame) -> DataFrame:
    """Compute each split's ``first`` and ``last`` row ID, line offset and file header.

    ``open_line_no`` marks a final line with no terminating LF, where a trailing CR counts as data.
    This cannot be inferred from a compressed file's size, so its last line is assumed terminated.
    """
    file_window = Window.partitionBy("file_path")
    n_lines = col("last") - col("first") + 1
    # Compare modulo 3, as the reader skips a 3-byte BOM. A missing final LF overcounts by one byte.
    is_unterminated = (
        pmod(F.sum("n_bytes").over(file_window) - col("file_size"), 3) == 1
    )
    is_unterminated &= ~col("file_path").rlike(COMPRESSED_FILE_PATTERN)
    return (
        lines.groupBy(*_SPLIT_KEYS, *_FILE_METADATA_COLUMNS)
        .agg(
            expr("min(number) AS first"),
            expr("max(number) AS last"),
            expr("sum(octet_length(line) + 1) AS n_bytes"),
            expr("min_by(IF(file_block_start = 0, line, NULL), number) AS header"),
        )
        .select(
            *(
                *_SPLIT_KEYS,
                "first",
                "last",
                struct("file_path", *_FILE_METADATA_COLUMNS).alias("_metadata"),
            ),
            (
                F.sum(n_lines).over(file_window.orderBy("file_block_start")) - n_lines
            ).alias("n_before"),
            when(is_unterminated, F.sum(n_lines).over(file_window)).alias(
                "open_line_no"
            ),
            F.max(expr(_strip_carriage_return_sql("header")))
            .over(file_window)
            .alias("header"),
        )
    )


def _strip_carriage_return_sql(column: str) -> str:
    return (
        rf"IF(endswith({column}, '\r'), left({column}, length({column}) - 1), {column})"
    )
