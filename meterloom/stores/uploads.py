"""Readings from export files that plants may re-upload under the same name."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterloom.functions.numbers import stable_mean
from meterloom.functions.times import week_start
from meterloom.operators.exports import (
    FILE_KEYS,
    get_accepted_lines,
    get_latest_uploads,
    parse_lines,
)
from meterloom.operators.joins import join_summary
from meterloom.sources.stored_table import StoredTable
from meterloom.sources.tables import EXPORTED_READING_SCHEMA, UPLOAD_SCHEMA
from meterloom.workspace import checkpoint


class CurrentUploads:
    """The accepted lines from each file's latest upload.

    A new upload only appends its own lines. Lines from the superseded upload are filtered out on
    read and deleted the next time their weekly partition is rewritten.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        week = week_start("uploaded_at")
        reading_schema = f"{EXPORTED_READING_SCHEMA}, uploaded_at timestamp_ntz"
        self._uploads = StoredTable(spark, f"{base_path}/uploads", UPLOAD_SCHEMA, week)
        self._readings = StoredTable(
            spark, f"{base_path}/uploaded_readings", reading_schema, week
        )

    def apply(self, files: DataFrame) -> None:
        """Ingest uploads. An upload older than its file's current upload adds no readings."""
        incoming = files.select("file_id", *FILE_KEYS, "uploaded_at")
        latest_uploads = checkpoint(
            get_latest_uploads(self._uploads.read().unionByName(incoming))
        )
        new_uploads = latest_uploads.join(incoming, "file_id", "left_semi").select(
            "file_id", "uploaded_at"
        )
        # Skip uploads whose lines are already stored, so that applying a batch is idempotent.
        loaded_ids = (
            self._readings.read(self._readings.periods_of(new_uploads))
            .select("file_id")
            .distinct()
        )
        new_uploads = checkpoint(new_uploads.join(loaded_ids, "file_id", "left_anti"))
        lines = join_summary(
            get_accepted_lines(parse_lines(files)), new_uploads, ["file_id"]
        )
        # Retain the previous uploads: readers use them until the new ones are recorded below.
        previous_uploads = get_latest_uploads(self._uploads.read())
        retained_ids = (
            latest_uploads.unionByName(previous_uploads).select("file_id").distinct()
        )
        self._readings.append(
            lines, still_needed=partial(_filter_lines_by_uploads, retained_ids)
        )
        self._uploads.append_new(incoming, ["file_id"])

    def read(self) -> DataFrame:
        return _filter_lines_by_uploads(
            get_latest_uploads(self._uploads.read()), self._readings.read()
        )

    def files(self) -> DataFrame:
        """Return each file's latest upload, upload count and statistics for its stored rows."""
        file_stats = (
            self.read()
            .groupBy("file_id")
            .agg(
                expr("count(*) AS n_rows"),
                expr("min(reading_time) AS first_time"),
                expr("max(reading_time) AS last_time"),
                stable_mean("active_power").alias("mean_power"),
            )
        )
        return (
            get_latest_uploads(self._uploads.read())
            .join(file_stats, "file_id", "left")
            .fillna({"n_rows": 0})
            .select(
                *FILE_KEYS, "file_id", "n_uploads", *file_stats.drop("file_id").columns
            )
        )


def _filter_lines_by_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    return join_summary(lines, checkpoint(uploads.select("file_id")), ["file_id"])
