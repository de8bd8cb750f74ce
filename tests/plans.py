"""Helpers for inspecting scans and shuffles in a job's executed plans."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame

from meterloom.workspace import checkpoint


@contextmanager
def checkpoints_of(module: str) -> Iterator[list[DataFrame]]:
    """Yield a list that records each DataFrame the module checkpoints."""
    recorded_dfs = []

    def record_checkpoint(df: DataFrame) -> DataFrame:
        recorded_dfs.append(df)
        return checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(f"{module}.checkpoint", record_checkpoint)
        yield recorded_dfs


def get_scan_metrics(df: DataFrame, directory: str) -> list[tuple[int, int]]:
    """Return (output rows, downstream shuffles) per scan of a directory in an executed query."""

    def walk(node, n_shuffles: int) -> Iterator[tuple[int, int]]:
        node_type = node.getClass().getSimpleName()
        java_children = node.children()
        children = [java_children.apply(i) for i in range(java_children.size())]
        if (
            node_type == "FileSourceScanExec"
            and directory in node.relation().inputFiles()[0]
        ):
            yield node.metrics().apply("numOutputRows").value(), n_shuffles
        elif node_type == "AdaptiveSparkPlanExec":
            children = [node.executedPlan()]
        elif node_type.endswith("QueryStageExec"):
            children = [node.plan()]
        for child in children:
            yield from walk(child, n_shuffles + (node_type == "ShuffleExchangeExec"))

    return list(walk(df._jdf.queryExecution().executedPlan(), 0))


def count_scanned_rows(df: DataFrame, directory: str) -> int:
    """Return the number of rows an executed query read from files in a directory."""
    return sum(n_rows for n_rows, _ in get_scan_metrics(df, directory))
