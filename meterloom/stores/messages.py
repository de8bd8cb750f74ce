"""Stores for raw meter messages that deduplicate replays and drop superseded versions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_date, xxhash64

from meterloom.columns import MACHINE_KEYS, MEASURES
from meterloom.functions.numbers import finite_or_null
from meterloom.functions.times import pack_time, unpack_valid_time
from meterloom.operators.joins import bloom_prefilter, bloom_rejected_rows
from meterloom.operators.rollup import is_usable
from meterloom.sources.skipping import SeriesSortOrder
from meterloom.sources.stored_table import StoredTable
from meterloom.sources.tables import MEASURE_SCHEMA, SCHEMAS
from meterloom.workspace import checkpoint

_MEASUREMENT_KEYS = [*MACHINE_KEYS, "reading_time"]


class MessageLog:
    """A deduplicated message log, with no limit on how late a duplicate can arrive.

    A replay duplicates the entire row, including its arrival time, so a batch is checked only
    against the message IDs in its own arrival-date partitions.
    """

    columns = ("*",)

    def __init__(self, spark: SparkSession, base_path: str):
        arrival_date = to_date("received_at")
        self._table = StoredTable(
            spark, f"{base_path}/messages", SCHEMAS["readings"], arrival_date
        )

    def apply(self, readings: DataFrame, position: int | None = None) -> None:
        self._table.append_new(readings, ["reading_id"], position)

    def read(self) -> DataFrame:
        return self._table.read()


class CurrentReadings:
    """The most recently received reading and the version count for each machine and second.

    Most keys occur only once and are appended directly. Versions are compared only for duplicate
    keys, and a narrow ledger of their message IDs keeps replays from inflating the count. A batch
    writes only the keys that it contains.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        version_schema = "plant_id bigint, equipment string, reading_time timestamp_ntz, reading_id bigint"
        day = to_date("reading_time")
        sort_order = SeriesSortOrder(MACHINE_KEYS, "reading_time")
        self._ledger = StoredTable(
            spark,
            f"{base_path}/reading_versions",
            version_schema,
            day,
            order=sort_order,
        )
        self._table = StoredTable(
            spark,
            f"{base_path}/current_readings",
            f"{version_schema}, received_at timestamp_ntz, operation int, {MEASURE_SCHEMA}, "
            "n_versions bigint",
            day,
            _MEASUREMENT_KEYS,
            sort_order,
        )

    def apply(self, readings: DataFrame) -> None:
        usable = readings.filter(is_usable())
        versions = usable.withColumn("second", _hash_measurement_key(col("local_time")))
        key_hashes = versions.selectExpr("second", "true AS is_new")
        days, scan_filter = None, lit(True)
        # Building the scan filter costs a pass over the batch, so skip it if the table is empty.
        if self._table.periods:
            machine_days = checkpoint(_get_first_daily_reading_times(usable))
            days = self._table.periods_of(machine_days)
            scan_filter = self._table.order.scan_filter(machine_days)
            key_hashes = key_hashes.union(
                self._stored_seconds(machine_days, days, scan_filter)
            )
        duplicate_hashes = checkpoint(self._repeated_seconds(key_hashes))
        possible_duplicates = checkpoint(
            _parse_readings(bloom_prefilter(versions, duplicate_hashes, ["second"]))
        )
        latest = self._winners(possible_duplicates, days, scan_filter)
        unique = _parse_readings(
            bloom_rejected_rows(versions, duplicate_hashes, ["second"])
        )
        unique = unique.withColumn("n_versions", lit(1))
        self._table.append(latest.unionByName(unique.select(latest.columns)))

    def read(self) -> DataFrame:
        """Return the current readings, shuffling only partitions written by multiple batches."""
        revised_days = self._table.revised_periods
        unrevised_days = sorted(set(self._table.periods).difference(revised_days))
        return self._table.read(unrevised_days).unionByName(
            self._table.read(revised_days)
        )

    def _stored_seconds(
        self, machine_days: DataFrame, days: list[str], scan_filter: Column
    ) -> DataFrame:
        """Return hashes of stored keys that may overlap a batch with these machines and days."""
        stored, batch_days = (
            df.withColumn("day", to_date("reading_time"))
            for df in (self._table.all_versions(days, scan_filter), machine_days)
        )
        candidates = bloom_prefilter(stored, batch_days, [*MACHINE_KEYS, "day"])
        return candidates.select(
            _hash_measurement_key(pack_time("reading_time")), lit(False).alias("is_new")
        )

    @staticmethod
    def _repeated_seconds(key_hashes: DataFrame) -> DataFrame:
        """Return the batch's key hashes that are duplicated within it or already stored.

        Hash collisions are harmless: those rows take the slower path, which compares full keys.
        """
        return (
            key_hashes.groupBy("second")
            .agg(expr("count(*) > 1 AND bool_or(is_new) AS is_repeated"))
            .filter("is_repeated")
            .select("second")
        )

    def _winners(
        self, versions: DataFrame, days: list[str] | None, scan_filter: Column
    ) -> DataFrame:
        """Add incoming and matching stored versions to the ledger; return the latest per key."""
        affected_keys = versions.select(_MEASUREMENT_KEYS)
        stored = checkpoint(self._table.read(days, affected_keys, scan_filter))
        candidates = stored.unionByName(versions, allowMissingColumns=True)
        self._ledger.append_new(
            candidates.select(*_MEASUREMENT_KEYS, "reading_id"), ["reading_id"]
        )
        struct_fields = ", ".join(["received_at", "reading_id", "operation", *MEASURES])
        # Ledger rows have a null arrival time, so they are counted but never selected as latest.
        return (
            candidates.unionByName(
                self._ledger.read(days, affected_keys, scan_filter),
                allowMissingColumns=True,
            )
            .groupBy(*_MEASUREMENT_KEYS)
            .agg(
                expr(f"max(struct({struct_fields})) AS winner"),
                expr("count_if(received_at IS NULL) AS n_versions"),
            )
            .select(*_MEASUREMENT_KEYS, "winner.*", "n_versions")
        )


def _hash_measurement_key(packed_time: Column) -> Column:
    """Hash the machine keys and packed time, so rows can be filtered before timestamp parsing."""
    return xxhash64(*MACHINE_KEYS, packed_time.cast("bigint")).alias("second")


def _parse_readings(readings: DataFrame) -> DataFrame:
    """Add ``reading_time`` to usable readings and replace non-finite measures with null."""
    measures = {measure: finite_or_null(measure) for measure in MEASURES}
    return readings.withColumns(
        {"reading_time": unpack_valid_time("local_time"), **measures}
    )


def _get_first_daily_reading_times(readings: DataFrame) -> DataFrame:
    """Return the earliest ``reading_time`` per machine and day, parsing only once per group."""
    grouped = readings.groupBy(*MACHINE_KEYS, expr("local_time div 1000000"))
    earliest = grouped.agg(F.min("local_time").alias("earliest"))
    return earliest.select(
        *MACHINE_KEYS, unpack_valid_time("earliest").alias("reading_time")
    )
