"""Per-plant machine panels, updated incrementally as CSV exports are uploaded or replaced."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date, trunc

from meterloom.columns import MACHINE_KEYS, PLANT_KEYS
from meterloom.functions.times import hour_start
from meterloom.operators.detection import rank_machines
from meterloom.operators.exports import (
    LINE_COLUMNS,
    get_latest_uploads,
    get_quarantined_lines,
)
from meterloom.operators.joins import join_summary
from meterloom.operators.per_series import repartition_by_series
from meterloom.operators.rollup import merge_power_totals, partial_power_aggregates
from meterloom.operators.series import filter_before
from meterloom.operators.zscore import with_zscores
from meterloom.sources.export_folder import list_uploads, read_export_lines
from meterloom.sources.filesystem import Folder
from meterloom.sources.results import Results
from meterloom.sources.skipping import SeriesSortOrder
from meterloom.sources.stored_table import StoredTable
from meterloom.sources.tables import UPLOAD_SCHEMA
from meterloom.stores.hourly import MACHINE_HOUR
from meterloom.workspace import checkpoint, run_concurrently, get_shared_folder

# An overwritten file may keep its ID, so the upload key also includes the upload time.
_UPLOAD_KEYS = ["file_id", "uploaded_at"]

_REJECTED_LINE_SCHEMA = (
    "file_id bigint, line_no bigint, plant_id bigint, reason string, raw_line string, "
    "uploaded_at timestamp_ntz"
)
_UPLOAD_HOUR_SCHEMA = (
    f"{MACHINE_HOUR}, file_id bigint, n_lines bigint, n_values bigint, power_high double, "
    "power_low double"
)
_PANEL_ROW_SCHEMA = (
    f"{MACHINE_HOUR}, n_lines bigint, hourly_pow double, z_score double, zscore_anomaly boolean, "
    "anomaly_count bigint, place int"
)


class MachinePanels:
    """Scored hourly machine data from each file's latest upload, partitioned by plant.

    Each upload is parsed once and stored as totals per machine and hour. When a plant uploads
    again, its panels are rebuilt from the totals of its current uploads, without reading or writing
    other plants' files. Machines are ranked by their number of anomalous hours before ``until``.
    """

    def __init__(self, spark: SparkSession, base_path: str, until: datetime):
        def make_table(name: str, schema: str, **layout) -> StoredTable:
            return StoredTable(spark, f"{base_path}/{name}", schema, **layout)

        month = trunc(to_date("uploaded_at"), "month")
        by_month = {
            "period": month,
            "order": SeriesSortOrder(PLANT_KEYS, "uploaded_at"),
        }
        by_plant = {
            "period": col("plant_id"),
            "order": SeriesSortOrder(MACHINE_KEYS, "dt"),
        }
        self._spark, self._until = spark, until
        self._uploads = make_table("uploads", UPLOAD_SCHEMA, **by_month)
        self._quarantine = make_table("quarantine", _REJECTED_LINE_SCHEMA, **by_month)
        self._totals = make_table(
            "upload_hours", _UPLOAD_HOUR_SCHEMA, **by_plant, many_periods=True
        )
        self._panels = make_table(
            "panels", _PANEL_ROW_SCHEMA, **by_plant, many_periods=True
        )

    def apply(self, exports_dir: str) -> None:
        """Ingest the unprocessed uploads under a path or URI.

        Every step is idempotent, and uploads are marked as processed last. Reapplying a completed
        batch is therefore a no-op, and reapplying an interrupted batch completes it.
        """
        listed_uploads = checkpoint(list_uploads(self._spark, exports_dir))
        known_uploads = self._uploads.read(like=listed_uploads.select(*PLANT_KEYS))
        new_uploads = checkpoint(
            listed_uploads.join(known_uploads, _UPLOAD_KEYS, "left_anti")
        )
        if not (plants := self._panels.periods_of(new_uploads)):
            return
        latest_ids = checkpoint(
            get_latest_uploads(known_uploads.unionByName(new_uploads)).select("file_id")
        )
        existing_totals = join_summary(
            self._totals.read(plants),
            _exclude_uploads(latest_ids, new_uploads),
            ["file_id"],
        )
        new_totals = join_summary(
            self._load(exports_dir, new_uploads), latest_ids, ["file_id"]
        )
        totals = checkpoint(existing_totals.unionByName(new_totals))
        run_concurrently(
            self._spark,
            partial(self._totals.replace, plants, totals),
            lambda: self._panels.replace(plants, self._score(totals)),
        )
        self._uploads.append(new_uploads)

    def read(self, plant_id: int | None = None) -> DataFrame:
        """Return the hourly rows for one plant (scanning only its partition) or for all plants."""
        return self._panels.read(None if plant_id is None else [str(plant_id)])

    def ranking(self, plant_id: int) -> DataFrame:
        """Return a plant's machines that have anomalies, by descending anomaly count."""
        ranked = self.read(plant_id).filter("place IS NOT NULL")
        return (
            ranked.select(*MACHINE_KEYS, "anomaly_count", "place")
            .distinct()
            .orderBy("place")
        )

    def timeline(self, plant_id: int, equipment: str | None = None) -> DataFrame:
        """Return a machine's hourly rows, defaulting to the plant's top-ranked machine."""
        machine_filter = (
            col("place") == 1 if equipment is None else col("equipment") == equipment
        )
        return (
            self.read(plant_id)
            .filter(machine_filter)
            .drop("anomaly_count", "place")
            .orderBy("dt")
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines from all uploads, with line numbers and rejection reasons."""
        return self._quarantine.read()

    def _load(self, exports_dir: str, new_uploads: DataFrame) -> DataFrame:
        """Parse the new uploads once, quarantine rejected lines, and return hourly totals."""
        columns = (
            *LINE_COLUMNS,
            "equipment",
            "reading_time",
            "active_power",
            "reason",
            "raw_line",
        )
        lines = read_export_lines(self._spark, exports_dir).select(*columns)
        lines = join_summary(lines, new_uploads.select(_UPLOAD_KEYS), ["file_id"])
        with Folder(self._spark, get_shared_folder(self._spark)).scratch(
            "parsed"
        ) as temp_dir:
            lines = Results(self._spark, temp_dir).keep("lines", lines)
            self._quarantine.append_new(
                get_quarantined_lines(lines, "uploaded_at"), [*_UPLOAD_KEYS, "line_no"]
            )
            group_keys = (
                "file_id",
                *MACHINE_KEYS,
                hour_start("reading_time").alias("dt"),
            )
            aggregates = {"n_lines": count("*")} | partial_power_aggregates()
            grouped = lines.filter("reason IS NULL").groupBy(*group_keys)
            return checkpoint(
                grouped.agg(*(expr.alias(name) for name, expr in aggregates.items()))
            )

    def _score(self, totals: DataFrame) -> DataFrame:
        hourly = merge_power_totals(totals, MACHINE_KEYS, n_lines=F.sum("n_lines"))
        scored = checkpoint(
            with_zscores(repartition_by_series(hourly, MACHINE_KEYS, 0), MACHINE_KEYS)
        )
        ranking = rank_machines(
            filter_before(scored, self._until).filter("zscore_anomaly")
        )
        return join_summary(scored, checkpoint(ranking), MACHINE_KEYS, "left").fillna(
            {"anomaly_count": 0}
        )


def _exclude_uploads(uploads: DataFrame, excluded: DataFrame) -> DataFrame:
    return checkpoint(uploads.join(excluded, "file_id", "left_anti"))
