"""Tests for a machine's nightly isolation forests within a single task, using synthetic data."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from meterloom.trees.isolation import FittedIsolationForest, compute_isolation_scores


def test_fitted_forest_scores_match_node_table_scores():
    points = np.random.default_rng(0).integers(0, 6, (500, 3)) * 0.5
    feature_names = ["a", "b", "c"]
    forest = FittedIsolationForest(points, n_trees=30, max_samples=256, seed=1)
    expected = compute_isolation_scores(
        points, forest.nodes(feature_names), feature_names
    )
    np.testing.assert_array_equal(forest.scores(points), expected)
