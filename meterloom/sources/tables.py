"""Schemas and readers for the Parquet tables in a data directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterloom.columns import MEASURES

MEASURE_SCHEMA = ", ".join(f"{name} double" for name in MEASURES)

_BASE_NODE_SCHEMA = "tree_no int, node_no int, feature string, threshold double, left_node int, right_node int"
FORECASTER_NODE_SCHEMA = (
    f"{_BASE_NODE_SCHEMA}, missing_left boolean, gain double, leaf_value double"
)
FOREST_NODE_SCHEMA = f"{_BASE_NODE_SCHEMA}, n_rows int"
NODE_COLUMNS = {
    column.split()[0]
    for column in f"{FORECASTER_NODE_SCHEMA}, {FOREST_NODE_SCHEMA}".split(", ")
}

UPLOAD_SCHEMA = (
    "file_id bigint, plant_id bigint, file_name string, uploaded_at timestamp_ntz"
)
EXPORTED_READING_SCHEMA = (
    "file_id bigint, line_no bigint, plant_id bigint, equipment string, "
    f"reading_time timestamp_ntz, operation int, {MEASURE_SCHEMA}"
)
EXPORT_LINE_SCHEMA = (
    f"{EXPORTED_READING_SCHEMA}, reason string, raw_line string, destination string"
)

SCHEMAS = {
    "readings": (
        "reading_id bigint, plant_id bigint, equipment string, local_time bigint, operation int, "
        f"{MEASURE_SCHEMA}, received_at timestamp_ntz"
    ),
    "export_files": f"{UPLOAD_SCHEMA}, body string",
    "training_runs": (
        "run_id bigint, parent_run_id bigint, plant_id bigint, run_name string, status string, "
        "started_at timestamp_ntz, params array<struct<name:string,value:string>>, "
        "metrics array<struct<name:string,value:double>>"
    ),
    "issued_forecasts": (
        "run_id bigint, plant_id bigint, issued_at timestamp_ntz, hour_id string, hourly_pow double"
    ),
    "forecaster_nodes": f"run_id bigint, plant_id bigint, {FORECASTER_NODE_SCHEMA}",
    "forest_nodes": f"run_id bigint, plant_id bigint, {FOREST_NODE_SCHEMA}",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw meter messages."""
    return read_table(spark, data_dir, "readings")


def create_small_dataframe(
    spark: SparkSession, records: Sequence[dict], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
