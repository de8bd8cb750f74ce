"""Forecast error metrics, cross-validation and the early-stopping curve."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, struct, try_divide

from meterloom.columns import Keys
from meterloom.functions.numbers import stable_sum
from meterloom.operators.forecaster import (
    BASELINE_FORECASTER,
    EARLY_STOPPING_FORECASTER,
    TASKS_PER_CORE,
    Forecaster,
)
from meterloom.operators.ranking import with_rank
from meterloom.operators.splits import with_folds
from meterloom.workspace import checkpoint

_ERROR = "(prediction - hourly_pow)"
_BASELINE_ERROR = "(baseline - hourly_pow)"

_METRICS = {
    "mae": f"avg(abs({_ERROR}))",
    "rmse": f"sqrt(avg({_ERROR} * {_ERROR}))",
    "smape": f"100 * avg(try_divide(2 * abs({_ERROR}), abs(prediction) + abs(hourly_pow)))",
    "bias": f"avg({_ERROR})",
    "baseline_mae": f"avg(abs({_BASELINE_ERROR}))",
    "baseline_rmse": f"sqrt(avg({_BASELINE_ERROR} * {_BASELINE_ERROR}))",
}


def metrics(*names: str) -> list[Column]:
    """Return aggregates comparing ``prediction`` with ``hourly_pow``: mae, rmse, smape or bias.

    SMAPE ranges from 0 to 200 and ignores rows where both values are zero. The two ``baseline_``
    metrics evaluate the ``baseline`` column instead of ``prediction``.
    """
    return [expr(f"{_METRICS[name]} AS {name}") for name in names]


def compute_fold_errors(
    features_df: DataFrame,
    keys: Keys,
    forecaster: Forecaster = BASELINE_FORECASTER,
    tasks_per_core: int = TASKS_PER_CORE,
) -> DataFrame:
    """Compute one-step errors per series and chronological fold.

    ``val_mae`` is each series' mean MAE across its folds.
    """
    fold_keys = [*keys, "fold"]
    all_folds_window = (
        Window.partitionBy(*keys)
        .orderBy("fold")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        forecaster.validate(with_folds(features_df, keys), fold_keys, tasks_per_core)
        .groupBy(*fold_keys, "n_train")
        .agg(expr("count(*) AS n_valid"), *metrics("baseline_mae", "mae"))
        .withColumn("val_mae", avg("mae").over(all_folds_window))
    )


def aggregate_fold_errors(errors_df: DataFrame) -> tuple[int, list[float]]:
    """Aggregate the output of ``compute_fold_errors`` across all series.

    Returns the validation row count of one fold and the row-weighted MAE of each fold.
    """
    totals = (
        errors_df.groupBy("fold")
        .agg(F.sum("n_valid"), stable_sum("mae * n_valid"))
        .collect()
    )
    return totals[0][1] if totals else 0, [
        error / n_rows for _, n_rows, error in sorted(totals)
    ]


def early_stopping_curve(
    df: DataFrame, keys: Keys, forecaster: Forecaster = EARLY_STOPPING_FORECASTER
) -> DataFrame:
    """Return the holdout MSE across all series for each round, up to the stopping round."""
    return train_with_early_stopping(df, keys, forecaster)[0]


def train_with_early_stopping(
    df: DataFrame, keys: Keys, forecaster: Forecaster = EARLY_STOPPING_FORECASTER
) -> tuple[DataFrame, DataFrame]:
    """Train the models and return the ``early_stopping_curve`` and the nodes of all trained trees.

    The stopping criterion depends on all series, so no single task can evaluate it. Rounds
    therefore run in blocks of increasing size, each resuming from the previous block's predictions.
    """
    max_rounds = forecaster.settings.n_estimators
    patience = forecaster.patience
    blocks, n_completed, stop_round = [], 0, None
    while not stop_round and n_completed < max_rounds:
        n_rounds = min(max(2 * n_completed, 4 * patience), max_rounds)
        blocks.append(forecaster.with_trees(n_rounds).boost(df, keys, n_completed))
        df, n_completed = blocks[-1].rows, n_rounds
        curve_df = checkpoint(
            _aggregate_curves(reduce(DataFrame.union, (b.curves for b in blocks)))
        )
        stop_df = curve_df.selectExpr(
            f"min(IF(round_no - best_round = {patience}, round_no, NULL))"
        )
        stop_round = stop_df.first()[0]
    best_round = F.max("best_round").over(Window.partitionBy("n_holdout"))
    curve_df = curve_df.filter(col("round_no") <= (stop_round or max_rounds))
    curve_df = curve_df.withColumn("is_best", col("round_no") == best_round).drop(
        "best_round"
    )
    return curve_df, reduce(DataFrame.union, (block.nodes for block in blocks))


def rank_features(nodes_df: DataFrame, model_keys: Keys, top_n: int = 10) -> DataFrame:
    """Return each model's ``top_n`` features by total split gain (reduction in squared error)."""
    gains_df = (
        nodes_df.filter("left_node != -1")
        .groupBy(*model_keys, "feature")
        .agg(stable_sum("gain").alias("total_gain"), expr("count(*) AS n_splits"))
        .filter("total_gain > 0")
    )
    share = col("total_gain") / F.sum("total_gain").over(
        Window.partitionBy(*model_keys)
    )
    ranked_df = with_rank(
        gains_df.withColumn("gain_share", share),
        model_keys,
        "total_gain",
        ties="feature",
    )
    return ranked_df.filter(col("place") <= top_n)


def _aggregate_curves(curves_df: DataFrame) -> DataFrame:
    """Aggregate the per-series curves to one row per round, with the running best round.

    The row count is bounded by the number of trees in a model.
    """
    running_window = Window.partitionBy("n_holdout").orderBy("round_no")
    return (
        curves_df.groupBy("round_no")
        .agg(
            expr("sum(n_train) AS n_train"),
            expr("sum(n_holdout) AS n_holdout"),
            try_divide(stable_sum("squared_error"), F.sum("n_holdout")).alias(
                "holdout_mse"
            ),
        )
        .filter("n_holdout > 0")
        .withColumn(
            "best_round",
            F.min(struct("holdout_mse", "round_no")).over(running_window).round_no,
        )
    )
