"""Train and save a fleet-wide model, and use it to forecast plants with any length of history."""

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from meterloom.columns import PLANT_KEYS
from meterloom.functions.numbers import stable_mean
from meterloom.functions.pricing import STANDARD_TARIFF, Tariff
from meterloom.operators.energy import priced_report
from meterloom.operators.features import (
    FORECAST_FEATURES,
    HISTORY_FEATURES,
    build_feature_table,
)
from meterloom.operators.fleet_model import (
    FleetTrainer,
    fleet_nodes,
    forecast_with_fleet_model,
)
from meterloom.operators.issued import RUN
from meterloom.operators.recursion import HORIZON_HOURS, STEP_WITH_FEATURES_SCHEMA
from meterloom.plans.inputs import FORECAST_START, read_plant_series
from meterloom.plans.training import training_run
from meterloom.sources.reports import FORECAST_REPORT
from meterloom.sources.results import Results, read_current_results, publish
from meterloom.sources.tables import FORECASTER_NODE_SCHEMA, create_small_dataframe
from meterloom.stores.run_log import DEFAULT_EXPERIMENT
from meterloom.workspace import checkpoint, new_temp_path

FLEET_MODEL = "fleet_model"
FLEET_NODES = "fleet_nodes"


def train_fleet_model(
    features: DataFrame,
    model_dir: str,
    trainer: FleetTrainer = FleetTrainer(),
    experiment: str = DEFAULT_EXPERIMENT,
) -> Results:
    """Fit on all plants' feature rows, log the run, and publish the pipeline and its trees."""
    with training_run(features.sparkSession, "fleet", model_dir, experiment) as (
        run,
        results,
    ):
        run.params |= asdict(trainer.settings)
        run.params |= {"seed": trainer.seed, "features": list(FORECAST_FEATURES)}
        trainer.fit(features).save(results.location(FLEET_MODEL))
        nodes = fleet_nodes(results.spark, results.location(FLEET_MODEL))
        results.write_table(FLEET_NODES, nodes.withColumn("run_id", lit(run.run_id)))
    return results


def forecast_from_saved_model(
    plant_load: DataFrame,
    model_dir: str,
    output_dir: str,
    start: datetime,
    n_hours: int = HORIZON_HOURS,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Forecast every plant with load history before ``start`` and publish the priced reports.

    Runs inference only, and supports plants that were not in the training data.
    """
    model_artifacts = read_current_results(plant_load.sparkSession, model_dir)
    nodes = model_artifacts.read_table(
        FLEET_NODES, f"{FORECASTER_NODE_SCHEMA}, run_id bigint"
    )
    forecast = checkpoint(
        forecast_with_fleet_model(plant_load, nodes, PLANT_KEYS, start, n_hours)
    )
    with publish(plant_load.sparkSession, output_dir) as results:
        forecast_with_run_id = forecast.withColumn("run_id", lit(nodes.first().run_id))
        FORECAST_REPORT.write(results, priced_report(forecast_with_run_id, RUN, tariff))
    return forecast


def fleet_model_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime = FORECAST_START,
    trainer: FleetTrainer = FleetTrainer(),
) -> DataFrame:
    """Train and save the fleet model, then use it to forecast four weeks for every plant.

    Each forecast step includes its input features. ``n_train`` is 0 for a plant with too little
    history to have feature rows. If no plant has feature rows, no model or forecast is produced.
    """
    output_dir = output_dir or new_temp_path(spark, "results")
    plant_load = checkpoint(read_plant_series(spark, data_dir, until=start))
    features = checkpoint(build_feature_table(plant_load, PLANT_KEYS))
    forecast = create_small_dataframe(
        spark, [], f"plant_id bigint, {STEP_WITH_FEATURES_SCHEMA}"
    )
    if not features.isEmpty():
        model_dir = f"{output_dir}/model"
        train_fleet_model(features, model_dir, trainer)
        forecast = forecast_from_saved_model(
            plant_load, model_dir, f"{output_dir}/forecast", start
        )
    train_counts = features.groupBy(*PLANT_KEYS).agg(expr("count(*) AS n_train"))
    history_stats = plant_load.groupBy(*PLANT_KEYS).agg(
        expr("count(*) AS n_history"), stable_mean("hourly_pow").alias("history_mean")
    )
    plant_stats = history_stats.join(train_counts, "plant_id", "left").fillna(
        {"n_train": 0}
    )
    stat_cols = ("n_train", "n_history", "history_mean")
    forecast_with_stats = forecast.join(plant_stats, "plant_id")
    return forecast_with_stats.select(
        "plant_id", "step", "dt", *stat_cols, *HISTORY_FEATURES, "hourly_pow"
    )
