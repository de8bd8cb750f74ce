"""Fit a ``GBTRegressor`` at scale, building the same trees from arrays instead of row objects.

MLlib builds and caches several objects per row for every tree, and does not support warm starts.
Here each partition is binned once into a block of arrays. A draft tree is built level by level
from small approximate histograms, which need no shuffle. Tasks then compute exact histograms for
all levels at once, and one shuffle merges them to select the splits. The draft only determines
which nodes to aggregate: wherever it was wrong, the process repeats from that node.

Two features often split a node's rows identically, so floating-point rounding breaks the tie.
Exact sums and gains are therefore computed in MLlib's order: by row, by partition, then by bin.
"""

import json
import math
import re
import time
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from meterloom.trees.histograms import (
    Block,
    LevelwiseTreeConfig,
    Tree,
    add_tree,
    merge_blocks,
    rough_sum,
    variance,
)
from meterloom.workspace import run_concurrently, new_temp_path, get_shared_folder

# Below this size task startup overhead dominates, and MLlib's tasks start faster.
_FEWEST_ROWS_PER_CORE = 150_000

# Each tree extends the RDD lineage, which is serialized with every task.
_TREES_PER_CHECKPOINT = 40

# Re-caching the blocks costs more than reapplying one or two trees on every read.
_TREES_PER_CACHE = 3

# Maximum fan-in when merging approximate histograms with treeReduce.
_TASKS_PER_SUM = 64

# Maximum blocks per task. Starting a task costs as much as aggregating a block.
_BLOCKS_PER_TASK = 8

# Number of blocks per histogram merge task.
_BLOCKS_PER_MERGER = 200

# Threshold searches cache their input, so limit the partitions in flight per core.
_SEARCHED_PER_CORE = 4

# All histograms of a level are held in memory at once, and a bin index must fit in one byte.
_MOST_LEVELS, _MOST_BINS = 10, 255

_SAVED_NODE = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)


class PooledBooster:
    """Incrementally trains the squared-error trees of ``regressor`` on continuous features.

    ``train_df`` is read several times and must have deterministic partitioning and row order.
    Small datasets, very large trees, and row or feature subsampling fall back to MLlib; then
    ``can_go_on`` is false and every ``model`` call refits. ``close`` unpersists the cached data.
    """

    def __init__(self, regressor: GBTRegressor, train_df: DataFrame):
        self._regressor = regressor
        self._rows = train_df
        self._spark = train_df.sparkSession
        self._n_cores = self._spark.sparkContext.defaultParallelism
        self.can_go_on = (
            regressor.getSubsamplingRate() == 1
            and regressor.getFeatureSubsetStrategy() in ("all", "1.0")
            and 0 < regressor.getMaxDepth() <= _MOST_LEVELS
            and regressor.getMaxBins() <= _MOST_BINS
            and train_df.count() > _FEWEST_ROWS_PER_CORE * self._n_cores
        )
        self._trees: list[Tree] = []
        self._cached: list[DataFrame | RDD] = []

    def grow(self, n_trees: int) -> None:
        """Extend the ensemble to ``n_trees`` for a later ``model``. No-op unless ``can_go_on``."""
        while self.can_go_on and len(self._trees) < n_trees:
            if self._trees:
                weight = self._weight(len(self._trees) - 1)
                self._blocks = self._blocks.map(
                    partial(add_tree, self._trees[-1], weight)
                )
            else:
                self._blocks = self._bin()
            trees_since_checkpoint = len(self._trees) % _TREES_PER_CHECKPOINT
            if trees_since_checkpoint % _TREES_PER_CACHE == 0:
                self._cached.append(self._blocks.persist(StorageLevel.MEMORY_AND_DISK))
            if trees_since_checkpoint == 0:
                get_shared_folder(self._spark)
                self._blocks.checkpoint()
            self._trees.append(self._next_tree(self._blocks))
            while len(self._cached) > 1:
                self._cached.pop(0).unpersist()

    def model(self, n_trees: int) -> GBTRegressionModel:
        """Return a model with the first ``n_trees`` trees, training them if needed."""
        if not self.can_go_on or n_trees < 1:
            return self._regressor.fit(self._rows, {self._regressor.maxIter: n_trees})
        self.grow(n_trees)
        path = new_temp_path(self._spark, "trees")
        self._save(n_trees, path)
        return GBTRegressionModel.load(path)

    def close(self) -> None:
        while self._cached:
            self._cached.pop().unpersist()

    def _weight(self, tree_no: int) -> float:
        return self._regressor.getStepSize() if tree_no else 1.0

    def _bin(self) -> RDD:
        features = range(len(self._rows.first()[self._regressor.getFeaturesCol()]))
        feature_array = vector_to_array(self._regressor.getFeaturesCol())
        label = col(self._regressor.getLabelCol()).cast("double").alias("label")
        # Cache one column per feature so that each threshold search reads only its own column.
        points = self._rows.select(
            *(feature_array[i].alias(f"x{i}") for i in features), label
        ).persist()
        self._cached.append(points)
        n_blocks = points.rdd.getNumPartitions()
        n_cores = self._n_cores
        self._thresholds = []
        for feature_batch in batched(
            features, max(1, _SEARCHED_PER_CORE * n_cores // n_blocks)
        ):
            searches = (
                partial(self._find_thresholds, points, feature)
                for feature in feature_batch
            )
            self._thresholds += run_concurrently(self._spark, *searches)
        schema = "number int, bins binary, label binary"
        blocks = points.mapInArrow(
            partial(_pack_partition, self._thresholds), schema
        ).rdd.map(_unpack_block)
        n_tasks = min(
            n_blocks, n_cores * math.ceil(n_blocks / (n_cores * _BLOCKS_PER_TASK))
        )
        self._n_mergers = math.ceil(n_blocks / _BLOCKS_PER_MERGER)
        partitioned = blocks.keyBy(lambda block: block.number).partitionBy(n_tasks, int)
        return partitioned.values().flatMap(Block.pieces)

    def _find_thresholds(self, points: DataFrame, feature: int) -> np.ndarray:
        """Extract MLlib's candidate split thresholds for a feature.

        A tree fitted to predict the feature from itself splits on every candidate.
        """
        value = col(f"x{feature}")
        # Add jitter to separate values that differ only by rounding error.
        label = (value + F.hash(value) / 2.0**40).alias("label")
        train_df = points.select(array_to_vector(array(value)).alias("features"), label)
        seed = self._regressor.getSeed()
        n_bins = self._regressor.getMaxBins()
        tree = DecisionTreeRegressor(maxDepth=30, maxBins=n_bins, seed=seed).fit(
            train_df
        )
        return np.unique(
            [float(text) for text in re.findall(r"<= (\S+)\)", tree.toDebugString)]
        )

    def _next_tree(self, blocks: RDD) -> Tree:
        config = LevelwiseTreeConfig(
            n_cuts=list(map(len, self._thresholds)),
            max_depth=self._regressor.getMaxDepth(),
            min_rows=self._regressor.getMinInstancesPerNode(),
            # The first tree fits the label; later trees fit twice the residual.
            factor=2.0 if self._trees else 1.0,
        )
        reduce_depth = max(
            1, math.ceil(math.log(blocks.getNumPartitions(), _TASKS_PER_SUM))
        )

        def estimate_histograms(draft: Tree, node_ids: list[int]) -> bytes:
            approx_histograms = blocks.mapPartitions(
                partial(config.add_up_roughly, draft, node_ids)
            )
            return approx_histograms.treeReduce(rough_sum, reduce_depth)

        tree, frontier = {}, [1]
        while frontier:
            draft = config.draft(tree, frontier, estimate_histograms)
            histograms = blocks.mapPartitions(partial(config.add_up, draft, frontier))
            merged = histograms.partitionBy(self._n_mergers, int).mapPartitions(
                merge_blocks
            )
            if self._n_mergers > 1:
                merged = merged.partitionBy(1, int)
            split_results = merged.mapPartitions(
                partial(config.choose_cuts, tree, frontier)
            )
            [(tree, frontier)] = split_results.collect()
        return tree

    def _save(self, n_trees: int, path: str) -> None:
        """Write the trees in MLlib's model persistence format."""
        params = {
            param.name: value
            for param, value in self._regressor.extractParamMap().items()
        }

        def build_metadata(class_name: str, params: dict, **sizes: int) -> str:
            provenance = {
                "timestamp": time.time_ns() // 10**6,
                "sparkVersion": self._spark.version,
            }
            identity = {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "uid": self._regressor.uid,
            }
            return json.dumps(
                identity
                | provenance
                | {"paramMap": params, "defaultParamMap": {}}
                | sizes
            )

        sizes = {"numFeatures": len(self._thresholds), "numTrees": n_trees}
        model_metadata = build_metadata(
            "GBTRegressionModel", params | {"maxIter": n_trees}, **sizes
        )
        tree_metadata = build_metadata("DecisionTreeRegressionModel", {})
        weights = [
            (tree_no, tree_metadata, self._weight(tree_no))
            for tree_no in range(n_trees)
        ]
        trees = enumerate(self._trees[:n_trees])
        nodes = [
            (tree_no, node)
            for tree_no, tree in trees
            for node in self._saved_nodes(tree)
        ]
        create_df = self._spark.createDataFrame
        create_df([(model_metadata,)], "value string").coalesce(1).write.text(
            f"{path}/metadata"
        )
        weights = create_df(weights, "_1 int, _2 string, _3 double")
        weights.coalesce(1).write.parquet(f"{path}/treesMetadata")
        create_df(nodes, _SAVED_NODE).coalesce(1).write.parquet(f"{path}/data")

    def _saved_nodes(self, tree: Tree) -> Iterator[tuple]:
        # A node ID's bits encode its path, so sorting by binary string gives a preorder traversal.
        preorder_ids = {
            node_id: index for index, node_id in enumerate(sorted(tree, key=bin))
        }
        for node_id, preorder_id in preorder_ids.items():
            node = tree[node_id]
            split_fields = (-1.0, -1, -1, (-1, [], -1))
            if node.is_cut:
                split = (
                    node.feature,
                    [self._thresholds[node.feature].item(node.last_left_bin)],
                    -1,
                )
                split_fields = (
                    node.gain,
                    preorder_ids[2 * node_id],
                    preorder_ids[2 * node_id + 1],
                    split,
                )
            yield preorder_id, node.mean, variance(*node.totals), node.totals, int(
                node.totals[0]
            ), *split_fields


def _pack_partition(
    thresholds: list[np.ndarray], record_batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin a partition and pack it into one row, at one byte per feature value. Runs on executors."""
    bins, labels = [], []
    for record_batch in filter(len, record_batches):
        columns = (column.to_numpy() for column in record_batch.columns[:-1])
        bins.append(
            np.array(list(map(np.searchsorted, thresholds, columns)), dtype=np.uint8)
        )
        labels.append(record_batch["label"].to_numpy(zero_copy_only=False))
        if not np.isfinite(labels[-1]).all():
            raise ValueError("Labels must be finite")
    if labels:
        packed = {
            "bins": np.hstack(bins).tobytes(),
            "label": np.hstack(labels).tobytes(),
        }
        columns = {name: pa.array([data]) for name, data in packed.items()}
        partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
        yield pa.record_batch({"number": partition_id, **columns})


def _unpack_block(row: Row) -> Block:
    label = np.frombuffer(row.label)
    bins = np.frombuffer(row.bins, np.uint8).reshape(-1, len(label))
    return Block(row.number, bins, label, np.zeros(len(label)))
