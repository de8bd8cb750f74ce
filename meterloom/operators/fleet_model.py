"""A global forecaster for all series, trained across the cluster as an MLlib pipeline.

A new plant has too little history for its own model but can use the fleet model. To make plants of
any size comparable, loads are normalized against each series' previous week.

A fitted model predicts one step ahead with ``transform``. Multi-step forecasts are recursive, so
the model's trees are broadcast as a table and evaluated inside each series' task.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, percent_rank

from meterloom.columns import PLANT_KEYS, Keys
from meterloom.operators.features import FORECAST_FEATURES, HOUR_FEATURES
from meterloom.operators.per_series import map_series_batches
from meterloom.operators.pooled_boosting import PooledBooster
from meterloom.operators.recursion import (
    HORIZON_HOURS,
    STEP_WITH_FEATURES_SCHEMA,
    select_lookback_window,
    forecast_series_with_features,
)
from meterloom.operators.series import ordered_series_window
from meterloom.sources.filesystem import Folder
from meterloom.trees.boosting import BoostingSettings
from meterloom.trees.ensemble import LEAF_MARKER, Ensemble
from meterloom.workspace import checkpoint, run_concurrently

# The model's load features, each with its fallbacks for missing values in order of preference.
_LEVELS = {
    "lag_1": ("lag_24", "lag_168", "rolling_mean_24"),
    "lag_24": ("lag_168", "lag_1", "rolling_mean_24"),
    "lag_168": ("lag_24", "lag_1", "rolling_mean_24"),
    "rolling_mean_24": (),
}
_INPUTS = (*HOUR_FEATURES, *(f"relative_{name}" for name in _LEVELS), "relative_spread")

# Add 1 kW so that an idle series still has a non-zero scale.
_SCALE = "(abs(rolling_mean_168) + ifnull(rolling_std_24, 0) + 1)"

# The most recent fraction of each series, held out to choose the number of trees.
_VALIDATION_SHARE = 0.2

# Training runs many jobs that each scan every partition, so none should be nearly empty. A small
# fleet is still spread over a few partitions to avoid a single-core bottleneck.
_FEWEST_ROWS, _MOST_ROWS = 16_000, 250_000
_FEW_PARTITIONS = 8


@dataclass(frozen=True)
class FleetTrainer:
    """Trains a fleet model.

    If ``patience`` is set, a tuning run holds out the end of each series and stops after that many
    rounds without a lower validation error. Its best round sets the final model's tree count.
    """

    settings: BoostingSettings = BoostingSettings()
    patience: int | None = None
    seed: int = 42

    def fit(self, features: DataFrame, keys: Keys = PLANT_KEYS) -> PipelineModel:
        """Fit on all ``build_feature_table`` rows. The model's ``transform`` adds ``prediction``."""
        input_exprs = {
            f"relative_{name}": _normalized_load_sql(name, *fallbacks)
            for name, fallbacks in _LEVELS.items()
        }
        input_exprs["relative_spread"] = f"ifnull(rolling_std_24, 0) / {_SCALE}"
        stages = [
            _make_column_transformer(input_exprs),
            VectorAssembler(inputCols=_INPUTS, outputCol="features"),
        ]
        is_validation = (
            percent_rank().over(ordered_series_window(keys)) > 1 - _VALIDATION_SHARE
        )
        labelled_df = features.withColumns(
            {
                "relative_load": expr(_normalized_load_sql("hourly_pow")),
                "is_newest": is_validation,
            }
        )
        # MLlib samples by partition and row position, so both must depend only on the data.
        n_partitions = count_partitions(features.count())
        if not n_partitions:
            raise ValueError("No series has the week of history that training needs")
        labelled_df = labelled_df.repartition(
            n_partitions, *keys, "dt"
        ).sortWithinPartitions(*keys, "dt")
        assembled_df = checkpoint(PipelineModel(stages).transform(labelled_df))
        with closing(PooledBooster(self._regressor(), assembled_df)) as booster:
            gbt_model = booster.model(self._count_useful_trees(assembled_df, booster))
        denormalizer = _make_column_transformer(
            {"prediction": f"rolling_mean_168 + relative_prediction * {_SCALE}"}
        )
        return PipelineModel([*stages, gbt_model, denormalizer])

    def _count_useful_trees(self, df: DataFrame, final_booster: PooledBooster) -> int:
        """Choose the number of trees by early stopping.

        ``final_booster`` is trained concurrently up to the best round found so far.
        """
        train_df = df.filter("NOT is_newest")
        validation_df = df.filter("is_newest")
        max_trees = self.settings.n_estimators
        if not self.patience or validation_df.isEmpty():
            return max_trees
        n_trees = min(2 * self.patience, max_trees)
        best_n_trees = 1
        with closing(PooledBooster(self._regressor(), train_df)) as tuning_booster:
            while True:
                jobs = partial(tuning_booster.model, n_trees), partial(
                    final_booster.grow, best_n_trees
                )
                model, _ = run_concurrently(df.sparkSession, *jobs)
                best_n_trees = best_round(
                    model.evaluateEachIteration(validation_df, "squared"), self.patience
                )
                if n_trees == max_trees or n_trees - best_n_trees >= self.patience:
                    return best_n_trees
                n_trees = (
                    min(2 * n_trees, max_trees)
                    if tuning_booster.can_go_on
                    else max_trees
                )

    def _regressor(self) -> GBTRegressor:
        return GBTRegressor(
            labelCol="relative_load",
            predictionCol="relative_prediction",
            # Halve the learning rate because MLlib fits each tree to twice the residual.
            stepSize=self.settings.learning_rate / 2,
            maxDepth=math.ceil(math.log2(self.settings.num_leaves)),
            minInstancesPerNode=self.settings.min_child_samples,
            subsamplingRate=self.settings.subsample,
            featureSubsetStrategy=str(float(self.settings.colsample_bytree)),
            seed=self.seed,
        )


def count_partitions(n_rows: int) -> int:
    """Return the partition count for ``n_rows`` training rows, independent of cluster size."""
    min_partitions = min(math.ceil(n_rows / _FEWEST_ROWS), _FEW_PARTITIONS)
    return max(math.ceil(n_rows / _MOST_ROWS), min_partitions)


def best_round(errors: Sequence[float], patience: int) -> int:
    """Return the 1-based round with the lowest error.

    The search stops after ``patience`` rounds without improvement.
    """
    best_index = 0
    for index, error in enumerate(errors):
        if error < errors[best_index]:
            best_index = index
        elif index - best_index >= patience:
            break
    return best_index + 1


def count_trees(model: PipelineModel) -> int:
    """Return the number of trees in a fleet model."""
    return model.stages[-2].getNumTrees


def fleet_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved fleet model as a table of nodes, with leaf values scaled by tree weight.

    MLlib saves nodes and weights as Parquet tables, so they are read without instantiating a model.
    """
    stages_dir = Folder(spark, f"{path}/stages")
    [gbt_path] = (
        stages_dir / name for name in stages_dir.names_in("") if "GBTRegressor" in name
    )
    weights_df = spark.read.parquet(f"{gbt_path}/treesMetadata").toDF(
        "treeID", "metadata", "weight"
    )
    nodes_df = spark.read.parquet(f"{gbt_path}/data").select("treeID", "nodeData.*")
    names_sql = ", ".join(f"'{name}'" for name in (LEAF_MARKER, *_INPUTS))
    return nodes_df.join(weights_df, "treeID").selectExpr(
        *(
            "treeID AS tree_no",
            "id AS node_no",
            f"elt(split.featureIndex + 2, {names_sql}) AS feature",
        ),
        "ifnull(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        *("leftChild AS left_node", "rightChild AS right_node", "true AS missing_left"),
        "IF(leftChild < 0, 0, gain * rawCount) AS gain",
        "IF(leftChild < 0, prediction * weight, 0) AS leaf_value",
    )


def forecast_with_fleet_model(
    history_df: DataFrame,
    nodes: DataFrame,
    keys: Keys,
    start: datetime,
    n_hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Forecast ``n_hours`` steps from ``start`` for every series with earlier history.

    The output includes each step's features. ``nodes`` is the ``fleet_nodes`` output of one model.
    Its size is bounded by the settings regardless of fleet size: 31,500 nodes for the baseline.
    """
    broadcast_nodes = history_df.sparkSession.sparkContext.broadcast(
        nodes.toArrow().sort_by("tree_no")
    )

    def forecast_batch(batch: list[pa.Table]) -> Iterator[tuple[pa.Table, pa.Table]]:
        leaf_values = broadcast_nodes.value["leaf_value"].to_numpy()
        predict = partial(
            _predict, Ensemble(broadcast_nodes.value, _INPUTS), leaf_values
        )
        return forecast_series_with_features(batch, predict, start, n_hours)

    return map_series_batches(
        select_lookback_window(history_df, keys, start),
        keys,
        forecast_batch,
        STEP_WITH_FEATURES_SCHEMA,
    )


def _predict(
    trees: Ensemble, leaf_values: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Reproduce the pipeline's predictions for rows of ``FORECAST_FEATURES``. Runs on executors."""
    by_name = dict(zip(FORECAST_FEATURES, features.T))
    mean = by_name["rolling_mean_168"]
    std = _fill_nan(by_name["rolling_std_24"], 0)
    scale = np.abs(mean) + std + 1
    loads = (
        reduce(_fill_nan, map(by_name.get, (name, *fallbacks)))
        for name, fallbacks in _LEVELS.items()
    )
    normalized_loads = [(load - mean) / scale for load in loads]
    inputs = [
        *(by_name[name] for name in HOUR_FEATURES),
        *normalized_loads,
        std / scale,
    ]
    return mean + trees.total(np.column_stack(inputs), leaf_values) * scale


def _fill_nan(values: np.ndarray, fallback: np.ndarray | float) -> np.ndarray:
    return np.where(np.isnan(values), fallback, values)


def _normalized_load_sql(*choices: str) -> str:
    return f"(coalesce({', '.join(choices)}) - rolling_mean_168) / {_SCALE}"


def _make_column_transformer(columns: dict[str, str]) -> SQLTransformer:
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
