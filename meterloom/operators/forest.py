"""Isolation forest anomaly detection, with one forest and one score cutoff per series."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, percentile

from meterloom.columns import Keys
from meterloom.operators.features import DETECTOR_FEATURES, has_all_features
from meterloom.operators.per_series import (
    non_key_schema,
    map_series,
    map_series_with_model,
)
from meterloom.sources.tables import FOREST_NODE_SCHEMA
from meterloom.trees.ensemble import build_feature_matrix
from meterloom.trees.isolation import FittedIsolationForest, compute_isolation_scores

CONTAMINATION = 0.01


@dataclass(frozen=True)
class IsolationForest:
    """Per-series anomaly detector. Fitting a series requires at least ``min_rows`` complete rows.

    Each forest depends only on its own series and the seed, not on other series or on partitioning.
    """

    features: Sequence[str] = DETECTOR_FEATURES
    n_trees: int = 100
    max_samples: int = 256
    min_rows: int = 1
    seed: int = 42

    def fit(
        self, df: DataFrame, keys: Keys, contamination: float = CONTAMINATION
    ) -> DataFrame:
        """Fit a forest per series and return it in the ``forest_nodes`` schema with ``cutoff``."""

        def fit_series(series: pa.Table) -> pa.Table | None:
            forest, cutoff = self.fit_points(
                build_feature_matrix(series, self.features), contamination
            )
            return forest and forest.append_column(
                "cutoff", pa.repeat(cutoff, forest.num_rows)
            )

        complete_df = df.filter(has_all_features(self.features)).select(
            *keys, "dt", *self.features
        )
        return map_series(
            complete_df, keys, fit_series, f"{FOREST_NODE_SCHEMA}, cutoff double"
        )

    def score(self, df: DataFrame, nodes_df: DataFrame, keys: Keys) -> DataFrame:
        """Add ``iso_score``, dropping incomplete rows and series with no forest in ``nodes_df``."""

        def add_scores(series: pa.Table, forest: pa.Table) -> pa.Table:
            scores = compute_isolation_scores(
                build_feature_matrix(series, self.features), forest, self.features
            )
            return series.append_column("iso_score", pa.array(scores))

        complete_df = df.filter(has_all_features(self.features))
        return map_series_with_model(
            complete_df, nodes_df, keys, add_scores, _scored_schema(df, keys)
        )

    def fit_and_score(self, df: DataFrame, keys: Keys) -> DataFrame:
        """Fit a forest per series and add ``iso_score``, which is null for unscorable rows.

        A forest is larger than its training series, so it stays local to its task.
        """

        def add_scores(series: pa.Table) -> pa.Table:
            feature_matrix = build_feature_matrix(series, self.features)
            is_complete = ~np.isnan(feature_matrix).any(axis=1)
            scores = np.full(len(feature_matrix), np.nan)
            forest = self.grow(feature_matrix[is_complete])
            if forest is not None:
                scores[is_complete] = forest.scores(feature_matrix[is_complete])
            return series.append_column(
                "iso_score", pa.array(scores, mask=np.isnan(scores))
            )

        return map_series(df, keys, add_scores, _scored_schema(df, keys))

    def fit_points(
        self, feature_matrix: np.ndarray, contamination: float = CONTAMINATION
    ) -> tuple[pa.Table, float] | tuple[None, None]:
        """Fit a forest on one series' complete rows and return its nodes and score cutoff.

        Runs on executors. Returns ``(None, None)`` if there are too few rows.
        """
        forest = self.grow(feature_matrix)
        if forest is None:
            return None, None
        return forest.nodes(self.features), np.quantile(
            forest.scores(feature_matrix), 1 - contamination
        )

    def grow(self, feature_matrix: np.ndarray) -> FittedIsolationForest | None:
        """Fit a forest on one series' complete rows.

        Runs on executors. Returns None if there are too few rows.
        """
        if len(feature_matrix) < max(1, self.min_rows):
            return None
        return FittedIsolationForest(
            feature_matrix, self.n_trees, self.max_samples, self.seed
        )


def flag_highest_scores(
    scored_df: DataFrame, keys: Keys, contamination: float = CONTAMINATION
) -> DataFrame:
    """Add each series' ``cutoff`` and the ``iso_anomaly`` flag, which is null for unscored rows.

    The cutoff is the interpolated ``1 - contamination`` quantile of the series' scores.
    """
    cutoff = percentile("iso_score", 1 - contamination).over(Window.partitionBy(*keys))
    is_anomaly = expr("iso_score > cutoff")
    return scored_df.withColumn("cutoff", cutoff).withColumn("iso_anomaly", is_anomaly)


def _scored_schema(df: DataFrame, keys: Keys) -> str:
    return f"{non_key_schema(df, keys)}, iso_score double"
