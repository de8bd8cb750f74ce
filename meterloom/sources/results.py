"""Publish all results of a run atomically to the job's output directory.

<output>/current/<result>/             output of the last completed run
<output>/superseded/<time>/<result>/   output of earlier runs; never deleted by a job
<output>/superseded/<time>-unfinished/ partial output of a killed run
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from meterloom.columns import Keys
from meterloom.functions.times import TIME_FORMAT
from meterloom.sources.filesystem import STAGING_PREFIX, Folder
from meterloom.workspace import new_temp_path

CURRENT_DIR = "current"
SUPERSEDED_DIR = "superseded"

# Temporary location of completed results while they are swapped with the previous ones.
_FINISHED_DIR = "_finished"

# Labels can contain line breaks, so the CSV files are not splittable on read.
_MAX_ROWS_PER_CSV_FILE = 1_000_000

# Plain RFC 4180 files. Nothing is trimmed, because whitespace is significant in machine labels.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": TIME_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With a null marker that never occurs, an empty field reads as null and "" as an empty string.
_CSV_READ_OPTIONS = CSV_OPTIONS | {
    "multiLine": True,
    "nullValue": uuid4().hex,
    "mode": "FAILFAST",
}


class Results:
    """Reader and writer for the named output datasets of one run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def location(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return Folder(self.spark, self.path).exists(name)

    def write_csv(
        self, name: str, df: DataFrame, divide_by: Keys = (), order_by: Keys = ()
    ) -> None:
        """Write sorted CSV files with a header, partitioned by ``divide_by``."""
        writer = _create_partitioned_writer(df, divide_by, order_by).options(
            **CSV_OPTIONS
        )
        writer.option("maxRecordsPerFile", _MAX_ROWS_PER_CSV_FILE).csv(
            self.location(name)
        )

    def read_csv(
        self, name: str, schema: StructType | str, partition_dir: str = ""
    ) -> DataFrame:
        """Read a CSV result, or one of its partitions without listing the others."""
        reader = self.spark.read.format("csv").options(**_CSV_READ_OPTIONS)
        reader = reader.option("basePath", self.location(name))
        return self._read(reader, f"{name}/{partition_dir}", schema)

    def write_table(self, name: str, df: DataFrame, divide_by: Keys = ()) -> None:
        """Write a Parquet table, partitioned by ``divide_by``."""
        _create_partitioned_writer(df, divide_by).parquet(self.location(name))

    def read_table(self, name: str, schema: StructType | str) -> DataFrame:
        return self._read(self.spark.read.format("parquet"), name, schema)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize a table and read it back for later steps in the same ``publish`` block."""
        self.write_table(name, df)
        return self.read_table(name, df.schema)

    def _read(
        self, reader: DataFrameReader, name: str, schema: StructType | str
    ) -> DataFrame:
        spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return (
            reader.schema(spark_schema)
            .load(self.location(name))
            .select(spark_schema.names)
        )


def read_current_results(spark: SparkSession, output_dir: str) -> Results:
    """Return the results of the last completed run in an output directory."""
    folder = Folder(spark, output_dir)
    return Results(
        spark, folder / (_FINISHED_DIR if folder.exists(_FINISHED_DIR) else CURRENT_DIR)
    )


@contextmanager
def publish(spark: SparkSession, output_dir: str | None) -> Iterator[Results]:
    """Stage results and promote them to current when the block exits without error.

    The yielded object's path is updated on promotion, so it stays readable after the block. Without
    ``output_dir``, results go to a new directory on the cluster's shared storage. Output left by a
    killed run is recovered first: promoted if complete, otherwise archived as unfinished.
    """
    folder = Folder(spark, output_dir or new_temp_path(spark, "results"))
    for name in folder.names_in(""):
        if name == _FINISHED_DIR:
            _promote_finished_results(folder)
        elif name.startswith(STAGING_PREFIX):
            _archive_results(folder, name, "-unfinished")
    with folder.staging() as staging_name:
        results = Results(spark, folder / staging_name)
        yield results
        folder.rename(staging_name, _FINISHED_DIR)
    _promote_finished_results(folder)
    results.path = folder / CURRENT_DIR


def _promote_finished_results(folder: Folder) -> None:
    if folder.exists(CURRENT_DIR):
        _archive_results(folder, CURRENT_DIR)
    folder.rename(_FINISHED_DIR, CURRENT_DIR)


def _archive_results(folder: Folder, name: str, suffix: str = "") -> None:
    folder.create(SUPERSEDED_DIR)
    folder.rename(
        name, f"{SUPERSEDED_DIR}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}{suffix}"
    )


def _create_partitioned_writer(
    df: DataFrame, divide_by: Keys, order_by: Keys = ()
) -> DataFrameWriter:
    if divide_by:
        # Rebalance to write few files per partition and split large partitions across tasks.
        df = df.hint("rebalance", *divide_by)
    if order_by:
        df = df.sortWithinPartitions(*divide_by, *order_by)
    return df.write.partitionBy(list(divide_by))
