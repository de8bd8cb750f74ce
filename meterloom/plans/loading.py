"""Jobs that ingest raw exports and readings into typed tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from meterloom.columns import MACHINE_KEYS, MEASURES, PLANT_KEYS
from meterloom.functions.numbers import finite_or_null
from meterloom.functions.times import calendar, is_packed_time, unpack_valid_time
from meterloom.operators import exports
from meterloom.operators.features import build_feature_table
from meterloom.operators.rollup import (
    compute_machine_load_with_counts,
    compute_plant_load_with_counts,
    get_rejected_readings,
)
from meterloom.sources.export_folder import deliver_exports, read_export_lines
from meterloom.sources.filesystem import Folder
from meterloom.sources.readings_csv import read_readings_csv
from meterloom.sources.reports import Report
from meterloom.sources.results import Results, publish
from meterloom.sources.tables import EXPORT_LINE_SCHEMA, read_readings, read_table
from meterloom.workspace import new_temp_path, get_shared_folder

EXPORT_LINES = "export_lines"
REJECTED_COUNTS = Report(
    "rejected_counts", "plant_id bigint, reason string, n_rows bigint"
)

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def ingest_folder(
    spark: SparkSession, exports_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a folder of CSV uploads, quarantine invalid lines and return the accepted readings."""
    with publish(spark, output_dir) as results:
        _write_lines(results, exports_dir)
    return _read_accepted(results)


def roll_up_folder(
    spark: SparkSession, exports_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a folder of CSV uploads, write the machine and plant series, and return the latter."""
    with publish(spark, output_dir) as results:
        _write_lines(results, exports_dir)
        machine_load = exports.aggregate_machine_load(_read_accepted(results))
        machine_load = results.keep("machine_series", machine_load)
        plant_load = compute_plant_load_with_counts(
            machine_load, n_lines=F.sum("n_lines")
        )
        results.write_table("plant_series", plant_load)
    return results.read_table("plant_series", plant_load.schema)


def prepare_large_csv(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Load a CSV file of any size and write rejected rows, machine and plant series, and features.

    Returns the plant feature rows with ``n_lines`` (accepted lines per hour) and file-level counts
    of lines rejected for malformed fields, missing equipment or a missing or invalid timestamp.
    """
    readings = read_readings_csv(spark, path)
    with publish(spark, output_dir) as results, parsed_once(readings) as (
        lines,
        reject_candidates,
    ):
        set_aside_rejects(results, reject_candidates)
        machine_load = results.keep(
            "machine_series", compute_machine_load_with_counts(lines)
        )
        plant_load = compute_plant_load_with_counts(
            machine_load, n_lines=F.sum("n_readings")
        )
        features = build_feature_table(
            results.keep("plant_series", plant_load).drop("n_machines"), PLANT_KEYS
        )
        results.write_table("features", features)
    totals = dict(
        REJECTED_COUNTS.read(results).groupBy("reason").sum("n_rows").collect()
    )
    reasons = ("bad_fields", "no_equipment", "bad_time")
    count_exprs = (f"{totals.get(reason, 0)}L AS n_{reason}" for reason in reasons)
    stored_features = results.read_table("features", features.schema)
    return stored_features.selectExpr("* EXCEPT (n_lines)", "n_lines", *count_exprs)


@contextmanager
def parsed_once(readings: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Prune unused columns and yield the rows to aggregate and the rows to check for rejects.

    CSV input is parsed once and staged as Parquet partitioned by destination, so each step scans
    only its own partition. For other input, both results are the same DataFrame.
    """
    pruned = readings.drop(
        "operation", "received_at", *set(MEASURES) - {"active_power"}
    )
    if "raw_line" not in readings.columns:
        yield pruned, pruned
        return
    spark = readings.sparkSession
    lines = exports.with_destination(pruned)
    with Folder(spark, get_shared_folder(spark)).scratch("parsed") as folder:
        staging = Results(spark, folder)
        with _concurrent_file_writers(spark, n_folders=2):
            lines.write.parquet(staging.location("readings"), partitionBy="destination")
        lines = staging.read_table("readings", lines.schema)
        yield lines.filter("destination = 'readings'"), lines.filter(
            "destination = 'quarantine'"
        )


def set_aside_rejects(results: Results, readings: DataFrame) -> None:
    """Write the readings rejected from aggregation, and their counts by plant and reason."""
    rejected = results.keep(
        "rejected_readings", get_rejected_readings(readings).hint("rebalance")
    )
    counts = rejected.groupBy("plant_id", "reason").agg(expr("count(*) AS n_rows"))
    REJECTED_COUNTS.write(results, counts)


def export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the archived uploads into CSV files and run ``ingest_folder`` on them."""
    return _cast_line_no_to_int(
        ingest_folder(spark, _unpack_uploads(spark, data_dir), output_dir)
    )


def export_to_hourly_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the archived uploads into CSV files and run ``roll_up_folder`` on them."""
    return roll_up_folder(spark, _unpack_uploads(spark, data_dir), output_dir)


def export_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid uploaded lines with their file, line number and rejection reason."""
    rejected = exports.get_quarantined_lines(
        exports.parse_lines(read_table(spark, data_dir, "export_files"))
    )
    with publish(spark, output_dir) as results:
        results.write_table("quarantine", rejected)
    return _cast_line_no_to_int(results.read_table("quarantine", rejected.schema))


def export_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare upload headers with the known columns to detect schema drift before loading."""
    return exports.audit_headers(read_table(spark, data_dir, "export_files"))


def write_partitioned_by_date(
    readings: DataFrame, output_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write and return readings with parsed timestamps and calendar columns, partitioned by date.

    Rows without a valid timestamp are quarantined. In ``strict`` mode, a malformed non-null
    timestamp raises ``ValueError`` and nothing is published.
    """
    has_valid_time = is_packed_time("local_time")
    enriched = (
        readings.filter(has_valid_time)
        .withColumn("reading_time", unpack_valid_time("local_time"))
        .withColumns(
            {
                **calendar("reading_time"),
                **{name: finite_or_null(name) for name in MEASURES},
            }
        )
    )
    with publish(readings.sparkSession, output_dir) as results:
        quarantine = results.keep("quarantine", readings.filter(~has_valid_time))
        if strict and (bad_row := quarantine.filter("local_time IS NOT NULL").first()):
            raise ValueError(
                f"Reading {bad_row.reading_id} has the malformed time {bad_row.local_time}"
            )
        results.write_table("readings", enriched, divide_by=["reading_date"])
    return results.read_table("readings", enriched.schema)


def readings_calendar_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run ``write_partitioned_by_date`` on the readings and return calendar columns and power."""
    stored = write_partitioned_by_date(
        read_readings(spark, data_dir), output_dir, strict
    )
    calendar_columns = calendar("reading_time").keys()
    return stored.select(
        "reading_id", *MACHINE_KEYS, "reading_time", *calendar_columns, "active_power"
    )


@contextmanager
def _concurrent_file_writers(spark: SparkSession, n_folders: int) -> Iterator[None]:
    """Let each task write to ``n_folders`` partition directories concurrently to avoid a sort."""
    previous_limit = spark.conf.get(_MAX_FILE_WRITERS_KEY)
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(_MAX_FILE_WRITERS_KEY, n_folders + 1)
    try:
        yield
    finally:
        spark.conf.set(_MAX_FILE_WRITERS_KEY, previous_limit)


def _cast_line_no_to_int(lines: DataFrame) -> DataFrame:
    """Cast ``line_no`` to int; it fits in 32 bits because an archived upload is a single string."""
    return lines.withColumn("line_no", col("line_no").cast("int"))


def _unpack_uploads(spark: SparkSession, data_dir: str) -> str:
    exports_dir = new_temp_path(spark, "exports")
    deliver_exports(read_table(spark, data_dir, "export_files"), exports_dir)
    return exports_dir


def _write_lines(results: Results, exports_dir: str) -> None:
    lines = exports.with_destination(read_export_lines(results.spark, exports_dir))
    lines.write.parquet(results.location(EXPORT_LINES), partitionBy="destination")


def _read_accepted(results: Results) -> DataFrame:
    lines = results.read_table(EXPORT_LINES, EXPORT_LINE_SCHEMA)
    return exports.get_accepted_lines(lines.filter("destination = 'readings'"))
