"""Parse uploaded CSV exports, given as one row per file (text in ``body``) or one row per line.

Spark's CSV reader applies one header to all files by position, and reports neither line numbers nor
rejection reasons. Uploads have different columns, so each file's header is resolved once into field
positions that are used to parse its lines. Parsing uses only built-in expressions and no shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    explode,
    expr,
    lit,
    size,
)

from meterloom.columns import EXPORT_HEADERS, MACHINE_KEYS, MEASURES, REQUIRED_HEADERS
from meterloom.functions.csv_text import (
    field_at,
    split_fields,
    split_lines,
    unquote_all,
)
from meterloom.functions.numbers import parse_decimal, parse_integer, stable_mean
from meterloom.functions.times import hour_start, parse_packed_text

FILE_KEYS = ("plant_id", "file_name")
LINE_COLUMNS = ("file_id", "line_no", "plant_id")
READING_COLUMNS = ("equipment", "reading_time", "operation", *MEASURES)


def audit_headers(files_df: DataFrame) -> DataFrame:
    """Compare each file's header with the known columns and report whether it can be loaded."""
    optional_headers = lit(
        [name for name in EXPORT_HEADERS if name not in REQUIRED_HEADERS]
    )
    unknown_headers = F.filter("names", lambda name: ~name.isin(*EXPORT_HEADERS))
    status_sql = (
        "IF(n_lines = 0, 'empty', IF(missing_required != '', 'unusable', 'ok'))"
    )
    return (
        _with_header_names(_with_lines(files_df))
        .select(
            "file_id",
            "plant_id",
            size("names").alias("n_columns"),
            size(unknown_headers).alias("n_unknown"),
            size(array_except(optional_headers, "names")).alias("n_optional_missing"),
            array_join("missing", ",").alias("missing_required"),
            expr(
                "bigint(size(array_remove(slice(lines, 2, size(lines)), ''))) AS n_lines"
            ),
        )
        .withColumn("status", expr(status_sql))
    )


def parse_lines(files_df: DataFrame) -> DataFrame:
    """Apply ``parse_and_validate_lines`` to input with one row per file."""
    return parse_and_validate_lines(explode_data_lines(files_df))


def explode_data_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per ``line``.

    Each row includes its ``line_no`` and the columns added by ``resolve_header_positions``.
    """
    return (
        resolve_header_positions(_with_lines(files_df))
        .selectExpr("* EXCEPT (lines)", "posexplode(lines) AS (position, line)")
        .selectExpr("* EXCEPT (position)", "position + 1L AS line_no")
    )


def resolve_header_positions(df: DataFrame) -> DataFrame:
    """Replace the ``header`` string with its field count and the positions of the known columns."""
    position_exprs = [
        f"int(nullif(array_position(names, '{header}'), 0)) AS at_{column}"
        for header, column in EXPORT_HEADERS.items()
    ]
    validation_exprs = ["size(names) AS n_columns", "size(missing) > 0 AS lacks_column"]
    return _with_header_names(df).selectExpr(
        "* EXCEPT (header, names, missing)", *validation_exprs, *position_exprs
    )


def parse_and_validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-empty data line into typed columns using its file's header.

    ``reason`` is null for a valid line. Otherwise it names the first failed check, and ``raw_line``
    preserves the text for repair. An unparseable measure becomes null and does not reject the line.
    """
    columns = EXPORT_HEADERS.values()
    reason_sql = """CASE
        WHEN lacks_column THEN 'missing_column'
        WHEN fields IS NULL OR size(fields) != n_columns THEN 'bad_fields'
        WHEN equipment = '' THEN 'no_equipment'
        WHEN reading_time IS NULL THEN 'bad_time'
    END"""
    return (
        lines_df.filter("line_no > 1 AND line != ''")
        # A generator evaluates the split once; a projection would be inlined in every later filter.
        .withColumn("fields", explode(array(split_fields("line"))))
        .withColumns({column: field_at("fields", f"at_{column}") for column in columns})
        .withColumns(
            {
                "reading_time": parse_packed_text("local_time"),
                "operation": parse_integer("operation"),
                **{measure: parse_decimal(measure) for measure in MEASURES},
            }
        )
        .withColumn("reason", expr(reason_sql))
        .selectExpr(
            *LINE_COLUMNS,
            *READING_COLUMNS,
            "reason",
            "IF(reason IS NULL, NULL, line) AS raw_line",
        )
    )


def get_accepted_lines(lines_df: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return lines_df.filter("reason IS NULL").select(*LINE_COLUMNS, *READING_COLUMNS)


def get_quarantined_lines(lines_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the parsed lines that failed validation."""
    return lines_df.filter("reason IS NOT NULL").select(
        *LINE_COLUMNS, "reason", "raw_line", *extra_cols
    )


def with_destination(lines_df: DataFrame) -> DataFrame:
    """Add ``destination`` ('readings' or 'quarantine') to write both tables in a single pass."""
    return lines_df.withColumn(
        "destination", expr("IF(reason IS NULL, 'readings', 'quarantine')")
    )


def aggregate_machine_load(readings_df: DataFrame) -> DataFrame:
    """Aggregate accepted lines into the mean load and line count per machine and hour."""
    return readings_df.groupBy(
        *MACHINE_KEYS, hour_start("reading_time").alias("dt")
    ).agg(stable_mean("active_power").alias("hourly_pow"), expr("count(*) AS n_lines"))


def get_latest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the latest upload and ``n_uploads`` per plant and file name.

    Ties are broken by the highest ``file_id``.
    """
    latest_upload = expr("max(struct(uploaded_at, file_id)) AS newest")
    files_df = uploads_df.groupBy(*FILE_KEYS).agg(
        latest_upload, expr("count(*) AS n_uploads")
    )
    return files_df.select(*FILE_KEYS, "newest.*", "n_uploads")


def _with_lines(files_df: DataFrame) -> DataFrame:
    lines_df = files_df.select(
        "file_id", "plant_id", split_lines("body").alias("lines")
    )
    return lines_df.withColumn("header", expr("lines[0]"))


def _with_header_names(df: DataFrame) -> DataFrame:
    """Parse ``header`` into column ``names`` and list absent required columns in ``missing``."""
    return (
        df.withColumn("header", expr("nullif(header, '')"))
        .withColumn("header", split_fields("header"))
        .withColumn("names", coalesce(unquote_all("header"), array()))
        .withColumn("missing", array_except(lit(list(REQUIRED_HEADERS)), "names"))
    )
