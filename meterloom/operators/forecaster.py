"""Boosted-tree load forecasters, one per series.

Plants and machines differ in load level and seasonality, so each gets its own model. All models are
fitted in parallel in one Spark stage. Adding ``fold`` or ``trial`` to the keys runs a whole
cross-validation or hyperparameter search in that same stage. A model is a DataFrame of tree nodes
with the schema of the ``forecaster_nodes`` table.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, inline, isnotnull
from pyspark.sql.types import StructType

from meterloom.columns import Keys
from meterloom.functions.numbers import stable_mean
from meterloom.operators.features import FORECAST_FEATURES
from meterloom.operators.per_series import (
    non_key_schema,
    map_series_batches,
    map_series_with_model,
    pack_outputs,
    repartition_for_batches,
    stack_outputs,
)
from meterloom.operators.recursion import HORIZON_HOURS, STEP_SCHEMA, forecast_series
from meterloom.sources.tables import FORECASTER_NODE_SCHEMA
from meterloom.trees.boosting import (
    N_BINS,
    Booster,
    BoostingSettings,
    Tree,
    train_jointly,
)
from meterloom.trees.ensemble import Ensemble, build_feature_matrix
from meterloom.workspace import checkpoint

EARLY_STOPPING_ROUNDS = 50

# More tasks would improve load balancing, but leave each too few models to batch training steps.
TASKS_PER_CORE = 2

# Validation discards trees, which frees memory to queue series that replace early-stopped ones.
_VALIDATION_BATCH_FACTOR = 8

_VALIDATION_CURVE_SCHEMA = (
    "round_no int, n_train bigint, n_holdout bigint, squared_error double"
)

_SeriesResults = Iterator[tuple[pa.Table, pa.Table]]


class BoostingResult(NamedTuple):
    """Holdout errors, tree nodes and ``rows`` with predictions from a block of boosting rounds."""

    curves: DataFrame
    nodes: DataFrame
    rows: DataFrame


@dataclass
class _SeriesFit:
    """Training state of a series: trees, holdout errors and the retained trees' predictions."""

    series: pa.Table
    holdout: pa.Table
    booster: Booster
    trees: list[Tree] = field(default_factory=list)
    errors: list[float] = field(default_factory=list)
    n_kept: int = 0
    prediction: np.ndarray | None = None

    def nodes(self, features: Sequence[str]) -> pa.Table:
        return self.booster.nodes(self.trees[: self.n_kept], features)


@dataclass(frozen=True)
class Forecaster:
    """Fits per-series models that predict ``hourly_pow`` from ``features``.

    ``settings`` may name a struct column holding per-series settings. Rows marked ``is_holdout``
    must come last in their series and are never used to fit a tree. If ``patience`` is set,
    boosting stops after that many rounds without a lower holdout error, and the model is truncated
    to its best round. Each feature is discretized into at most ``n_bins`` bins.
    """

    features: Sequence[str] = FORECAST_FEATURES
    settings: BoostingSettings | str = BoostingSettings()
    patience: int | None = None
    seed: int = 42
    n_bins: int = N_BINS

    def with_trees(self, n_estimators: int) -> "Forecaster":
        """Return a copy of this forecaster limited to ``n_estimators`` rounds."""
        return replace(self, settings=replace(self.settings, n_estimators=n_estimators))

    def fit(self, df: DataFrame, keys: Keys) -> DataFrame:
        """Fit a model for every series that has training rows and return the tree nodes."""

        def fit_batch(batch: list[pa.Table]) -> _SeriesResults:
            for fit in self._train(batch, self.patience):
                yield fit.series, fit.nodes(self.features)

        input_df = self._inputs(df, keys)
        return map_series_batches(
            input_df, keys, fit_batch, FORECASTER_NODE_SCHEMA, TASKS_PER_CORE
        )

    def predict(self, df: DataFrame, nodes_df: DataFrame, keys: Keys) -> DataFrame:
        """Add a one-step ``prediction``, dropping series that have no model in ``nodes_df``."""

        def add_predictions(series: pa.Table, model: pa.Table) -> pa.Table:
            feature_matrix = build_feature_matrix(series, self.features)
            predictions = Ensemble(model, self.features).total(
                feature_matrix, model["leaf_value"].to_numpy()
            )
            return series.append_column("prediction", pa.array(predictions))

        schema = f"{non_key_schema(df, keys)}, prediction double"
        return map_series_with_model(df, nodes_df, keys, add_predictions, schema)

    def validate(
        self, df: DataFrame, keys: Keys, tasks_per_core: int = TASKS_PER_CORE
    ) -> DataFrame:
        """Return the holdout rows with ``n_train``, ``baseline`` and ``prediction``.

        Equivalent to ``fit`` followed by ``predict``, but avoids shuffling the models.
        """
        output_cols = ["dt", "hourly_pow", "n_train", "baseline"]

        def predict_holdout(batch: list[pa.Table]) -> _SeriesResults:
            series_with_holdout = [
                series for series in batch if series["is_holdout"].to_numpy().any()
            ]
            for fit in self._train(
                series_with_holdout, self.patience, keeps_trees=False
            ):
                holdout = fit.holdout.select(output_cols)
                yield fit.series, holdout.append_column(
                    "prediction", pa.array(fit.prediction)
                )

        input_df = repartition_for_batches(self._inputs(df, keys), keys, tasks_per_core)
        input_df = with_baseline(input_df, keys)
        schema = (
            f"{non_key_schema(input_df.select(output_cols), keys)}, prediction double"
        )
        return map_series_batches(
            input_df,
            keys,
            predict_holdout,
            schema,
            tasks_per_core,
            _VALIDATION_BATCH_FACTOR,
        )

    def fit_and_forecast(
        self, df: DataFrame, keys: Keys, start: Column, n_hours: int = HORIZON_HOURS
    ) -> tuple[DataFrame, DataFrame]:
        """Fit on the rows before ``start`` and return the tree nodes and recursive forecast steps.

        Both are computed in the same task, so no nodes are shuffled. They are checkpointed as one
        row per series, so reading the steps does not iterate over the far more numerous nodes.
        ``start`` may differ between series. The steps include ``n_history``, the training row count.
        """

        def fit_and_forecast_batch(batch: list[pa.Table]) -> _SeriesResults:
            for fit in self._train(batch, self.patience):
                series = fit.series
                model = fit.nodes(self.features)
                steps = forecast_series(
                    series, model, series["start"][0].as_py(), n_hours
                )
                steps = steps.append_column(
                    "n_history", pa.repeat(len(series), n_hours)
                )
                yield series, pack_outputs(nodes=model, steps=steps)

        history_df = (
            df.drop("is_holdout").withColumn("start", start).filter("dt < start")
        )
        step_schema = f"{STEP_SCHEMA}, n_history bigint"
        input_df = self._inputs(history_df, keys, "start")
        schema = f"nodes array<struct<{FORECASTER_NODE_SCHEMA}>>, steps array<struct<{step_schema}>>"
        packed_df = checkpoint(
            map_series_batches(
                input_df, keys, fit_and_forecast_batch, schema, TASKS_PER_CORE
            )
        )
        return packed_df.select(*keys, inline("nodes")), packed_df.select(
            *keys, inline("steps")
        )

    def holdout_curves(self, df: DataFrame, keys: Keys) -> DataFrame:
        """Return the holdout sum of squared errors per round for each series with training rows."""
        return self.boost(df, keys).curves

    def boost(self, df: DataFrame, keys: Keys, n_completed: int = 0) -> BoostingResult:
        """Run the boosting rounds after ``n_completed``.

        To resume training, pass the previous result's ``rows`` as ``df``.
        """

        def boost_batch(batch: list[pa.Table]) -> _SeriesResults:
            for fit in self._train(batch, None, n_completed):
                series, n_rounds = fit.series, len(fit.errors)
                curve = {
                    "round_no": n_completed
                    + np.arange(1, n_rounds + 1, dtype=np.int32),
                    "n_train": np.full(
                        n_rounds, series.num_rows - fit.holdout.num_rows
                    ),
                    "n_holdout": np.full(n_rounds, fit.holdout.num_rows),
                    "squared_error": fit.errors,
                }
                updated_rows = series.drop_columns(
                    [*keys, "prediction"] if n_completed else keys
                )
                updated_rows = updated_rows.append_column(
                    "prediction", [fit.booster.prediction]
                )
                yield series, stack_outputs(
                    pa.table(curve), fit.nodes(self.features), updated_rows
                )

        input_df = self._inputs(df, keys)
        row_schema = f"{non_key_schema(input_df, keys)}, prediction double"
        stacked_schema = (
            f"{_VALIDATION_CURVE_SCHEMA}, {FORECASTER_NODE_SCHEMA}, {row_schema}"
        )
        input_df = df if n_completed else input_df
        stacked_df = checkpoint(
            map_series_batches(
                input_df, keys, boost_batch, stacked_schema, TASKS_PER_CORE
            )
        )
        stacked_df = stacked_df.withColumn("tree_no", col("tree_no") + n_completed)
        return BoostingResult(
            *(
                _extract_output(stacked_df, keys, schema)
                for schema in (
                    _VALIDATION_CURVE_SCHEMA,
                    FORECASTER_NODE_SCHEMA,
                    row_schema,
                )
            )
        )

    def _inputs(self, df: DataFrame, keys: Keys, *extra_cols: str) -> DataFrame:
        holdout_sql = (
            "is_holdout" if "is_holdout" in df.columns else "false AS is_holdout"
        )
        extra_cols += (self.settings,) if isinstance(self.settings, str) else ()
        return df.selectExpr(
            *keys, "dt", "hourly_pow", *self.features, holdout_sql, *extra_cols
        )

    def _prepare(self, series: pa.Table) -> tuple[Booster | None, pa.Table]:
        """Return a booster for the series (None if it has no training rows) and its holdout."""
        holdout = series.filter(series["is_holdout"])
        target = series["hourly_pow"].to_numpy()[: series.num_rows - holdout.num_rows]
        if not len(target):
            return None, holdout
        settings = self.settings
        if isinstance(settings, str):
            settings = BoostingSettings(**series[settings][0].as_py())
        feature_matrix = build_feature_matrix(series, self.features)
        return (
            Booster(feature_matrix, target, settings, self.seed, self.n_bins),
            holdout,
        )

    def _train(
        self,
        batch: list[pa.Table],
        patience: int | None,
        n_completed: int = 0,
        keeps_trees: bool = True,
    ) -> list[_SeriesFit]:
        """Jointly fit the series that have training rows, with per-series early stopping."""
        fits, holdout_targets = {}, {}
        for series in batch:
            booster, holdout = self._prepare(series)
            if booster:
                fits[booster] = _SeriesFit(series, holdout, booster)
                holdout_targets[booster] = holdout["hourly_pow"].to_numpy()
                if n_completed:
                    booster.prediction = series["prediction"].to_numpy()
        for booster, tree, prediction in train_jointly(list(fits), n_completed):
            fit = fits[booster]
            error = np.add.reduce(np.square(prediction - holdout_targets[booster]))
            if keeps_trees:
                fit.trees.append(tree)
            fit.errors.append(error)
            use_early_stopping = patience is not None and len(prediction) > 0
            if (
                not use_early_stopping
                or not fit.n_kept
                or error < fit.errors[fit.n_kept - 1]
            ):
                fit.n_kept, fit.prediction = len(fit.errors), prediction
            elif len(fit.errors) - fit.n_kept >= patience:
                booster.is_stopped = True
        return list(fits.values())


BASELINE_FORECASTER = Forecaster()
EARLY_STOPPING_FORECASTER = Forecaster(
    settings=BoostingSettings(n_estimators=1000), patience=EARLY_STOPPING_ROUNDS
)


def with_baseline(df: DataFrame, keys: Keys) -> DataFrame:
    """Add ``n_train`` and ``baseline``, the mean training load that models are compared against."""
    train_load_sql = (
        "IF(is_holdout, NULL, hourly_pow)"
        if "is_holdout" in df.columns
        else "hourly_pow"
    )
    window = Window.partitionBy(*keys)
    return df.withColumns(
        {
            "n_train": expr(f"count({train_load_sql})").over(window),
            "baseline": stable_mean(train_load_sql, window),
        }
    )


def _extract_output(stacked_df: DataFrame, keys: Keys, schema: str) -> DataFrame:
    """Extract one table from a ``stack_outputs`` result, identified by a non-null first column."""
    columns = StructType.fromDDL(schema).names
    return stacked_df.filter(isnotnull(columns[0])).select(*keys, *columns)
