"""Modelling experiments that evaluate forecasters on holdout data."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from meterloom.columns import COVARIATES, MACHINE_KEYS, PLANT_KEYS
from meterloom.functions.numbers import stable_mean, stable_sum
from meterloom.operators.energy import priced_report
from meterloom.operators.evaluation import metrics, rank_features
from meterloom.operators.features import (
    FORECAST_FEATURES,
    HOUR_FEATURES,
    build_feature_table,
    has_all_features,
    with_forecast_features,
)
from meterloom.operators.fleet_model import FleetTrainer, count_trees
from meterloom.operators.forecaster import (
    BASELINE_FORECASTER,
    EARLY_STOPPING_FORECASTER,
    EARLY_STOPPING_ROUNDS,
    Forecaster,
    with_baseline,
)
from meterloom.operators.per_series import repartition_by_series
from meterloom.operators.recursion import forecast_recursively
from meterloom.operators.rollup import aggregate_plant_sensors, roll_up_to_plant
from meterloom.operators.series import filter_before, full_series_window
from meterloom.operators.splits import having_holdout, split_at
from meterloom.plans.inputs import (
    FORECAST_START,
    HOLDOUT_START,
    machine_series,
    read_plant_features,
)
from meterloom.sources.results import Results, publish
from meterloom.sources.tables import read_readings
from meterloom.trees.boosting import BoostingSettings
from meterloom.workspace import checkpoint, run_concurrently

# Each MLlib boosting round runs several Spark jobs, so use a high rate to stop in fewer rounds.
FLEET_LEARNING_RATE = 0.4

SENSOR_FEATURES = (*HOUR_FEATURES, *COVARIATES)
SENSOR_AND_LAG_FEATURES = (
    *SENSOR_FEATURES,
    *("lag_1", "lag_24", "lag_168", "rolling_mean_24", "rolling_std_24"),
)


def sensor_covariate_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = FORECAST_START,
) -> DataFrame:
    """Compare forecasters on calendar and sensor features with and without lags, per plant.

    Writes the holdout predictions, the feature rankings, and the priced report for the feature set
    without lags. That feature set keeps every hour, including those with missing sensor values.
    """
    sensor_features = with_forecast_features(
        aggregate_plant_sensors(read_readings(spark, data_dir)), PLANT_KEYS
    )
    split_df = checkpoint(split_at(sensor_features, cutoff))

    def evaluate(
        feature_set: str, df: DataFrame, features: tuple[str, ...]
    ) -> list[DataFrame]:
        forecaster = replace(EARLY_STOPPING_FORECASTER, features=features)
        nodes = checkpoint(forecaster.fit(having_holdout(df, PLANT_KEYS), PLANT_KEYS))
        outputs = _predict_holdout(df, nodes, forecaster), rank_features(
            nodes, PLANT_KEYS
        )
        return [
            output.withColumn("feature_set", lit(feature_set)) for output in outputs
        ]

    complete_df = split_df.filter(has_all_features(SENSOR_AND_LAG_FEATURES))
    without_lags, with_lags = run_concurrently(
        spark,
        partial(evaluate, "sensors", split_df, SENSOR_FEATURES),
        partial(evaluate, "sensors_lags", complete_df, SENSOR_AND_LAG_FEATURES),
    )
    predictions, rankings = (a.unionByName(b) for a, b in zip(without_lags, with_lags))
    with publish(spark, output_dir) as results:
        sensor_predictions = results.keep("holdout_predictions", predictions).filter(
            "feature_set = 'sensors'"
        )
        predicted_load = sensor_predictions.withColumn("hourly_pow", col("prediction"))
        _write_report(results, predicted_load)
        results.write_csv("feature_ranking", rankings)
    return (
        results.read_table("holdout_predictions", predictions.schema)
        .groupBy("plant_id", "feature_set", "n_train")
        .agg(
            expr("count(*) AS n_holdout"),
            *metrics("baseline_mae", "mae", "rmse", "smape"),
        )
    )


def lag_holdout_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = HOLDOUT_START,
    start: datetime = FORECAST_START,
) -> DataFrame:
    """Train with early stopping on data before ``cutoff`` and score one-step holdout predictions.

    Writes each plant's feature ranking and the trained model's priced forecast from ``start``.
    """
    split_df = checkpoint(split_at(read_plant_features(spark, data_dir), cutoff))
    nodes = checkpoint(EARLY_STOPPING_FORECASTER.fit(split_df, PLANT_KEYS))
    with publish(spark, output_dir) as results:
        predictions, *_ = run_concurrently(
            spark,
            partial(
                checkpoint, _predict_holdout(split_df, nodes, EARLY_STOPPING_FORECASTER)
            ),
            partial(
                results.write_csv, "feature_ranking", rank_features(nodes, PLANT_KEYS)
            ),
            partial(
                _write_report,
                results,
                forecast_recursively(split_df, nodes, PLANT_KEYS, start),
            ),
        )
    errors = predictions.groupBy("plant_id").agg(*metrics("mae", "rmse", "smape"))
    return predictions.drop("n_train").join(errors, "plant_id")


def recursive_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Backtest a recursive forecast to measure how far its errors exceed one-step errors.

    Writes each plant's mean absolute error for both kinds of prediction.
    """
    split_df = checkpoint(split_at(read_plant_features(spark, data_dir), start))
    nodes = checkpoint(
        BASELINE_FORECASTER.fit(
            filter_before(having_holdout(split_df, PLANT_KEYS), start), PLANT_KEYS
        )
    )
    forecast = forecast_recursively(split_df, nodes, PLANT_KEYS, start)
    recursive_predictions = forecast.withColumnRenamed("hourly_pow", "recursive_pred")
    comparison = checkpoint(
        BASELINE_FORECASTER.predict(split_df.filter("is_holdout"), nodes, PLANT_KEYS)
        .join(recursive_predictions, ["plant_id", "dt"])
        .selectExpr(
            "plant_id",
            "dt",
            "step",
            "hourly_pow",
            "recursive_pred",
            "prediction AS one_step_pred",
        )
    )
    errors = comparison.groupBy("plant_id").agg(
        expr("avg(abs(recursive_pred - hourly_pow)) AS recursive_mae"),
        expr("avg(abs(one_step_pred - hourly_pow)) AS one_step_mae"),
    )
    with publish(spark, output_dir) as results:
        results.write_csv("backtest_errors", errors)
    return comparison


def bottom_up_forecast_comparison(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Compare summed machine-level predictions with direct plant-level predictions.

    During a machine's first week, its previous load is used as the prediction. After that, a
    machine with no training rows falls back to its plant's model.
    """
    machine_load = checkpoint(machine_series(spark, data_dir))
    plant_features = checkpoint(
        split_at(
            build_feature_table(roll_up_to_plant(machine_load), PLANT_KEYS), cutoff
        )
    )
    plant_nodes = checkpoint(
        BASELINE_FORECASTER.fit(having_holdout(plant_features, PLANT_KEYS), PLANT_KEYS)
    )
    machine_features = split_at(
        with_forecast_features(
            repartition_by_series(machine_load, MACHINE_KEYS), MACHINE_KEYS
        ),
        cutoff,
    )
    machine_features = checkpoint(machine_features)
    machine_predictions = predict_machines(
        machine_features.filter("is_warm"), plant_features, plant_nodes
    )
    bottom_up_predictions = (
        machine_features.filter("is_holdout")
        .select(*MACHINE_KEYS, "dt", "lag_1")
        .join(machine_predictions, [*MACHINE_KEYS, "dt"], "left")
        .groupBy("plant_id", "dt")
        .agg(stable_sum("ifnull(prediction, lag_1)").alias("machine_sum"))
    )
    unpivot_expr = "stack(2, 'direct', prediction, 'bottom_up', ifnull(machine_sum, 0))"
    return (
        _predict_holdout(plant_features, plant_nodes, BASELINE_FORECASTER)
        .join(bottom_up_predictions, ["plant_id", "dt"], "left")
        .selectExpr(
            "plant_id",
            "hourly_pow",
            "baseline",
            f"{unpivot_expr} AS (approach, prediction)",
        )
        .groupBy("plant_id", "approach")
        .agg(expr("count(*) AS n_holdout"), *metrics("baseline_mae", "mae", "rmse"))
    )


def predict_machines(
    machine_features: DataFrame, plant_features: DataFrame, plant_nodes: DataFrame
) -> DataFrame:
    """Predict each machine's holdout rows with its own model, falling back to its plant's model.

    For the fallback, the machine's load features are scaled to the plant's mean load and the
    prediction is scaled back.
    """
    is_untrained = F.min("is_holdout").over(full_series_window(MACHINE_KEYS))
    cold_start_df = checkpoint(
        machine_features.withColumn("is_untrained", is_untrained).filter("is_untrained")
    )
    train_df = plant_features.filter("NOT is_holdout")
    plant_means = train_df.groupBy(*PLANT_KEYS).agg(
        stable_mean("hourly_pow").alias("level")
    )
    load_cols = [name for name in FORECAST_FEATURES if name not in HOUR_FEATURES]
    # Floor both means at one watt so that idle series still get a finite, nonzero scale factor.
    scale_expr = "greatest(abs(level), 1e-3) / greatest(abs(rolling_mean_168), 1e-3)"
    scaled_df = (
        cold_start_df.join(plant_means, "plant_id")
        .withColumn("scale", expr(scale_expr))
        .withColumns({name: col(name) * col("scale") for name in load_cols})
    )
    fallback_nodes = plant_nodes.join(
        cold_start_df.select(*MACHINE_KEYS).distinct(), "plant_id"
    )
    fallback_predictions = BASELINE_FORECASTER.predict(
        scaled_df, fallback_nodes, MACHINE_KEYS
    )
    machine_predictions = BASELINE_FORECASTER.validate(
        machine_features, MACHINE_KEYS
    ).select(*MACHINE_KEYS, "dt", "prediction")
    return machine_predictions.union(
        fallback_predictions.selectExpr(*MACHINE_KEYS, "dt", "prediction / scale")
    )


def fleet_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = HOLDOUT_START,
    max_trees: int = BASELINE_FORECASTER.settings.n_estimators,
) -> DataFrame:
    """Compare per-plant models with a single model trained on the whole fleet.

    For each plant with holdout rows, returns one row per ``model``: 'fleet', plus 'own' if it has
    training rows. Per-plant models have ``max_trees`` trees. The fleet model stops early after 50
    rounds without improvement on its latest training rows, and is saved as an MLlib pipeline.
    """
    split_df = checkpoint(split_at(read_plant_features(spark, data_dir), cutoff))
    prediction_cols = ("plant_id", "hourly_pow", "prediction")
    plant_predictions = BASELINE_FORECASTER.with_trees(max_trees).validate(
        split_df, PLANT_KEYS
    )
    predictions = plant_predictions.selectExpr(
        *prediction_cols, "'own' AS model", f"{max_trees} AS n_trees"
    )
    train_df = split_df.filter("NOT is_holdout")
    if train_df.count():
        model = FleetTrainer(
            BoostingSettings(max_trees, FLEET_LEARNING_RATE), EARLY_STOPPING_ROUNDS
        ).fit(train_df)
        with publish(spark, output_dir) as results:
            model.save(results.location("fleet_model"))
        fleet_predictions = model.transform(split_df.filter("is_holdout"))
        fleet_predictions = fleet_predictions.select(
            *prediction_cols, lit("fleet"), lit(count_trees(model))
        )
        predictions = predictions.union(fleet_predictions)
    metric_exprs = (expr("count(*) AS n_holdout"), *metrics("mae", "rmse", "smape"))
    tree_count_expr = expr("max(n_trees) AS n_trees")
    return predictions.groupBy("plant_id", "model").agg(*metric_exprs, tree_count_expr)


def _write_report(results: Results, predicted_load: DataFrame) -> None:
    report = priced_report(predicted_load, PLANT_KEYS)
    results.write_csv("forecast_report", report, divide_by=PLANT_KEYS, order_by=["id"])


def _predict_holdout(
    df: DataFrame, nodes: DataFrame, forecaster: Forecaster
) -> DataFrame:
    holdout_df = with_baseline(
        repartition_by_series(df, PLANT_KEYS), PLANT_KEYS
    ).filter("is_holdout")
    predictions = forecaster.predict(holdout_df, nodes, PLANT_KEYS)
    return predictions.select(
        "plant_id", "dt", "hourly_pow", "n_train", "baseline", "prediction"
    )
