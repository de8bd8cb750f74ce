"""Helper for inspecting Spark task counts."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def task_counts(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list filled on exit with the final-stage task count of each job run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job_id in sorted(tracker.getJobIdsForGroup(job_group)):
        counts.append(
            tracker.getStageInfo(max(tracker.getJobInfo(job_id).stageIds)).numTasks
        )
