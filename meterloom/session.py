"""Spark session builder with the default configuration the jobs are tuned for."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming jobs checkpoint every micro-batch, so have Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A streaming micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("meterloom").config(
        map=DEFAULT_SPARK_CONF | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
