"""Incrementally updated Parquet tables with atomic, crash-safe commits.

Plain Parquet has no MERGE, and overwriting partitions in place loses rows if the job fails midway.
So each batch writes to a new directory, partitioned by period, and then writes a small commit file
listing every partition's current directories. The batch is not visible until that file exists.
A table supports one writer at a time and any number of readers.
"""

import json
import uuid
from bisect import bisect
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, isnull, lit, when
from pyspark.sql.types import StructType

from meterloom.columns import Keys
from meterloom.operators.joins import semi_join, bloom_prefilter
from meterloom.operators.per_series import get_partition_count
from meterloom.sources.bucketed_table import old_generations
from meterloom.sources.filesystem import NO_CHECKSUM_OPTIONS, Folder
from meterloom.sources.skipping import SMALL_PAGE_OPTIONS, SeriesSortOrder
from meterloom.sources.tables import create_small_dataframe
from meterloom.workspace import checkpoint, run_concurrently

# Once a partition spans this many directories, the next append compacts it into one.
MAX_FOLDERS_PER_PERIOD = 64

_VERSION_RANGE = range(1, 10**8)


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    position: int | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    changed_in: dict[str, int] = field(default_factory=dict)

    def locations(self, partitions: Iterable[str], after_version: int = 0) -> list[str]:
        return [
            f"{batch_dir}/period={period}"
            for period in partitions
            for batch_dir in self.folders.get(period, [])
            if batch_dir > _batch_prefix(after_version + 1)
        ]


class StoredTable:
    """A table partitioned by the ``period`` expression: each row's day, week, month or plant.

    A write may include a ``position``: an increasing offset, such as a streaming batch ID, that
    tracks how much of the input has been applied. It is committed atomically with the rows.

    With ``keys``, an appended row supersedes the stored row with the same key. A key must not span
    partitions. Batches write only changed keys, and reads return the latest row per key
    (merge-on-read).

    With ``order``, files are sorted so that key lookups can skip unrelated pages.

    Set ``many_periods`` for a sorted table where opening files costs more than writing the data, so
    even small writes are spread across tasks. The input is then read twice; checkpoint it first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        period: Column,
        keys: Keys = (),
        order: SeriesSortOrder | None = None,
        many_periods: bool = False,
    ):
        self.period = period.cast("string")
        self.order = order
        self._spark = spark
        self._many_periods = many_periods
        self._keys = list(keys)
        self._folder = Folder(spark, path)
        self._fields = StructType.fromDDL(f"{schema}, written_in bigint, hour_no int")
        self._columns = self._fields.names[:-1]
        self._commit = _read_latest_commit(self._folder)

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._commit.version

    @property
    def position(self) -> int | None:
        """The last committed input position, if any."""
        return self._commit.position

    @property
    def periods(self) -> list[str]:
        """The non-empty partitions."""
        return list(self._commit.folders)

    @property
    def revised_periods(self) -> list[str]:
        """The partitions with rows from multiple writes. Only these can contain superseded rows."""
        return [
            name
            for name, batch_dirs in self._commit.folders.items()
            if len(batch_dirs) > 1
        ]

    def has_reached(self, position: int | None) -> bool:
        """Return whether the batch at this position has already been applied."""
        return None not in (position, self.position) and position <= self.position

    def changed_since(self, version: int | None) -> list[str]:
        """Return the partitions modified after ``version``."""
        return [
            name
            for name, last_version in self._commit.changed_in.items()
            if last_version > (version or 0)
        ]

    def periods_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values that ``df`` would be written to."""
        return [row[0] for row in df.select(self.period).distinct().collect()]

    def read(
        self,
        partitions: Sequence[str] | None = None,
        like: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default.

        ``like`` has a subset of the key columns and filters the rows with a semi join.
        ``where`` is a predicate on the keys that is pushed down to the scan.
        """
        partitions = self.periods if partitions is None else partitions
        return self._current(self._commit.locations(partitions), like, where)

    def all_versions(
        self, partitions: Sequence[str], where: Column | None = None
    ) -> DataFrame:
        """Read the partitions' rows, including superseded ones, without a shuffle."""
        return self._scan(self._commit.locations(partitions), where).drop("written_in")

    def written_since(self, version: int) -> DataFrame:
        """Read the current rows written after ``version``, skipping older batch directories."""
        locations = self._commit.locations(self.periods, version)
        return self._current(locations, where=col("written_in") > version)

    def highest(self, column: str) -> object:
        """Return a column's maximum without shuffling rows. Updates must never lower its value."""
        return (
            self._scan(self._commit.locations(self.periods))
            .agg(F.max(column))
            .first()[0]
        )

    def replace(
        self, partitions: Sequence[str], df: DataFrame, position: int | None = None
    ) -> None:
        """Atomically drop the given partitions and append ``df``. Other partitions are not read."""
        version = self.version + 1
        batch_dir = f"{_batch_prefix(version)}-{uuid.uuid4().hex}"
        written_partitions = self._write(batch_dir, self._stamped(df))
        dropped_partitions = set(partitions)
        retained_dirs = {
            name: dirs
            for name, dirs in self._commit.folders.items()
            if name not in dropped_partitions
        }
        commit = _Commit(
            version=version,
            position=self.position if position is None else position,
            folders=retained_dirs
            | {
                name: [*retained_dirs.get(name, []), batch_dir]
                for name in written_partitions
            },
            changed_in=self._commit.changed_in
            | dict.fromkeys([*partitions, *written_partitions], version),
        )
        temp_commit_path = f"_commits/{batch_dir}.draft"
        self._folder.write_text(temp_commit_path, json.dumps(asdict(commit)))
        self._folder.rename(temp_commit_path, _commit_path(version))
        self._commit = commit

    def append(
        self,
        df: DataFrame,
        position: int | None = None,
        still_needed: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append rows. On compaction, ``still_needed`` selects the stored rows to retain."""
        partition_dirs = self._commit.folders
        to_compact = [
            name
            for name in partition_dirs
            if len(partition_dirs[name]) >= MAX_FOLDERS_PER_PERIOD
        ]
        if to_compact:
            retained_df = still_needed(self._scan(self._commit.locations(to_compact)))
            df = self._newest(retained_df.unionByName(self._stamped(df)))
        self.replace(to_compact, df, position)

    def append_new(
        self, df: DataFrame, keys: Keys, position: int | None = None
    ) -> None:
        """Insert one row for each key not already in the table. A key must not span partitions."""
        if not self.has_reached(position):
            new_df = _deduplicate_by_key(df, keys)
            existing_partitions = set(self.periods)
            # Listing the input's partitions costs a full pass, so skip it when the table is empty.
            if existing_partitions and (
                partitions := sorted(
                    existing_partitions.intersection(self.periods_of(df))
                )
            ):
                new_df = new_df.join(
                    bloom_prefilter(self.read(partitions), df, keys),
                    list(keys),
                    "left_anti",
                )
            self.append(new_df, position)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        position: int | None = None,
    ) -> None:
        """Upsert ``changes``, using ``combine`` to merge them with stored rows of the same keys."""
        if not self.has_reached(position):
            df = self._with_stored(checkpoint(changes)) if self.periods else changes
            empty_df = self._scan([]).drop("written_in")
            self.append(
                combine(empty_df.unionByName(df, allowMissingColumns=True)), position
            )

    def follow(
        self,
        source: "StoredTable",
        group_keys: Keys,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Incrementally recompute the groups that changed in ``source`` since the last call.

        Both tables must have the same partitioning. If the job fails between the two tables'
        writes, the next call catches up, even if it is for a different batch.
        """
        if not self.has_reached(source.version):
            partitions = source.changed_since(self.position)
            changed_keys = None
            if self.position:
                changed_keys = source.written_since(self.position).select(*group_keys)
            self.append(
                transform(source.read(partitions, like=changed_keys)), source.version
            )

    def _scan(self, locations: Sequence[str], where: Column | None = None) -> DataFrame:
        """Read the given directories, including superseded rows."""
        paths = [self._folder / location for location in locations]
        reader = self._spark.read.schema(self._fields)
        df = (
            reader.parquet(*paths)
            if paths
            else create_small_dataframe(self._spark, [], self._fields)
        )
        return (df if where is None else df.filter(where)).select(self._columns)

    def _current(
        self,
        locations: Sequence[str],
        like: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        has_key_filter = like is not None and bool(locations)
        if has_key_filter and self.order and where is None:
            where = self.order.scan_filter(like)
        df = self._scan(locations, where)
        if has_key_filter:
            df = semi_join(df, like).select(self._columns)
        n_partitions = len({location.partition("/")[2] for location in locations})
        return (self._newest(df) if len(locations) > n_partitions else df).drop(
            "written_in"
        )

    def _with_stored(self, changes: DataFrame) -> DataFrame:
        """Union the changes with the current rows for their keys, using a single shuffle."""
        partitions, pushdown_filter = run_concurrently(
            self._spark,
            lambda: self.periods_of(changes),
            lambda: self.order and self.order.scan_filter(changes),
        )
        stored_df = bloom_prefilter(
            self._scan(self._commit.locations(partitions), pushdown_filter),
            changes,
            self._keys,
        )
        key_window = Window.partitionBy(self._keys)
        is_changed = bool_or(isnull("written_in")).over(key_window)
        df = stored_df.unionByName(changes, allowMissingColumns=True)
        df = df.withColumn(
            "newest", when(is_changed, F.max("written_in").over(key_window))
        )
        return df.filter("written_in IS NULL OR written_in = newest").drop(
            "written_in", "newest"
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        if not self._keys:
            return df
        version_rank = F.row_number().over(
            Window.partitionBy(self._keys).orderBy(desc("written_in"))
        )
        return df.withColumn("age", version_rank).filter("age = 1").drop("age")

    def _stamped(self, df: DataFrame) -> DataFrame:
        """Select the table's columns, setting ``written_in`` to the next version if absent."""
        if "written_in" not in df.columns:
            df = df.withColumn("written_in", lit(self.version + 1).cast("bigint"))
        return df.select(self._columns)

    def _write(self, batch_dir: str, df: DataFrame) -> list[str]:
        """Write a new batch directory and return its partitions. Large ones use multiple tasks."""
        partitioned_df = df.withColumn("period", self.period)
        if self.order and self._many_periods:
            n_tasks = get_partition_count(self._spark, 0)
            partitioned_df = partitioned_df.repartitionByRange(
                n_tasks, "period", *self.order.series
            )
        else:
            partitioned_df = partitioned_df.hint("rebalance", "period")
        writer = partitioned_df.write
        if self.order:
            writer = self.order.arrange(partitioned_df, "period").write.options(
                **SMALL_PAGE_OPTIONS
            )
        # Skip checksum files, since Parquet pages have their own checksums.
        writer.options(**NO_CHECKSUM_OPTIONS).parquet(
            self._folder / batch_dir, partitionBy="period"
        )
        return _list_periods(self._folder, batch_dir)


def find_unreferenced_folders(spark: SparkSession, store_dir: str) -> Iterator[str]:
    """Yield directories from past batches that the store's tables no longer reference.

    Intended for a retention job. In-progress batches are never listed.
    """
    store = Folder(spark, store_dir)
    for name in store.names_in(""):
        table = Folder(spark, store / name)
        if not table.exists(_commit_path(1)):
            yield from old_generations(table)
            continue
        commit = _read_latest_commit(table)
        referenced_locations = set(commit.locations(commit.folders))
        for batch_dir in table.names_in(""):
            if _batch_prefix(0) < batch_dir < _batch_prefix(commit.version + 1):
                batch_locations = {
                    f"{batch_dir}/period={period}"
                    for period in _list_periods(table, batch_dir)
                }
                yield from (
                    table / location
                    for location in sorted(batch_locations - referenced_locations)
                )


def _deduplicate_by_key(df: DataFrame, keys: Keys) -> DataFrame:
    """Keep one arbitrary row per key. Each task deduplicates locally before the shuffle.

    ``dropDuplicates`` would rebuild each row from one aggregate per column, on both sides of the
    shuffle, which is slow for wide rows with string columns.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return df.withColumn("copy_no", row_number).filter("copy_no = 1").drop("copy_no")


def _read_latest_commit(table: Folder) -> _Commit:
    # Versions are contiguous, so a binary search finds the latest in a few existence checks.
    version = bisect(
        _VERSION_RANGE, False, key=lambda v: not table.exists(_commit_path(v))
    )
    return (
        _Commit(**json.loads(table.read_text(_commit_path(version))))
        if version
        else _Commit()
    )


def _list_periods(table: Folder, batch_dir: str) -> list[str]:
    return [
        name.removeprefix("period=") for name in table.names_in(batch_dir, "period=")
    ]


def _batch_prefix(version: int) -> str:
    return f"batch-{version:08d}"


def _commit_path(version: int) -> str:
    return f"_commits/{version:08d}.json"
