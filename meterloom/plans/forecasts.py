"""Jobs that use artifacts from earlier runs: saved models, logged studies and issued forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterloom.columns import PLANT_KEYS
from meterloom.functions.pricing import STANDARD_TARIFF, Tariff
from meterloom.operators import issued
from meterloom.operators.energy import priced_report
from meterloom.operators.evaluation import rank_features
from meterloom.operators.forecaster import BASELINE_FORECASTER
from meterloom.operators.joins import filter_latest_run
from meterloom.operators.recursion import HORIZON_HOURS, forecast_recursively
from meterloom.operators.runs import select_best_trials, compare_runs
from meterloom.plans.inputs import (
    FORECAST_START,
    read_plant_features,
    read_plant_series,
)
from meterloom.sources.reports import FORECAST_REPORT
from meterloom.sources.results import publish
from meterloom.sources.tables import read_table
from meterloom.workspace import checkpoint


def best_trial_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial of each logged study, with its hyperparameters."""
    return select_best_trials(read_table(spark, data_dir, "training_runs"))


def feature_gain_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of each saved forecaster by total split gain."""
    return rank_features(
        read_table(spark, data_dir, "forecaster_nodes"), ["run_id", "plant_id"]
    )


def saved_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly actuals and one-step predictions from each plant's latest saved model."""
    models = _read_latest_models(spark, data_dir)
    predictions = BASELINE_FORECASTER.predict(
        read_plant_features(spark, data_dir), models, PLANT_KEYS
    )
    residual_expr = "hourly_pow - prediction AS residual"
    return predictions.selectExpr(
        "plant_id", "dt", "run_id", "hourly_pow", "prediction", residual_expr
    )


def saved_model_recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = FORECAST_START,
    n_hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Forecast each plant from ``start`` using its latest saved model, without retraining."""
    models = _read_latest_models(spark, data_dir)
    forecast = forecast_recursively(
        read_plant_features(spark, data_dir, until=start),
        models,
        PLANT_KEYS,
        start,
        n_hours,
    )
    return forecast.select("plant_id", "step", "dt", "run_id", "hourly_pow")


def forecast_report_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Export each plant's latest forecast to a report file and return the exported rows."""
    latest_forecasts = issued.newest_forecasts(_read_issued_forecasts(spark, data_dir))
    with publish(spark, output_dir) as results:
        FORECAST_REPORT.write(
            results, priced_report(latest_forecasts, issued.RUN, tariff)
        )
    return FORECAST_REPORT.read(results).drop("run_id")


def forecast_cost_summary(
    spark: SparkSession, data_dir: str, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Summarize each issued forecast's range, energy, cost, carbon emissions and missing hours."""
    return issued.summarise_forecasts(
        issued.forecast_rows(_read_issued_forecasts(spark, data_dir)), tariff
    )


def issued_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each issued forecast against the actual load."""
    forecasts = issued.forecast_rows(_read_issued_forecasts(spark, data_dir))
    return issued.accuracy_by_run(forecasts, read_plant_series(spark, data_dir))


def experiment_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plant's baseline runs and studies, including forecast errors against actuals."""
    runs = read_table(spark, data_dir, "training_runs")
    nodes = read_table(spark, data_dir, "forecaster_nodes")
    return compare_runs(runs, nodes, issued_forecast_accuracy(spark, data_dir))


def forecast_error_by_lead_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's forecast error by lead time in days."""
    forecasts = issued.forecast_rows(_read_issued_forecasts(spark, data_dir))
    return issued.accuracy_by_lead_day(forecasts, read_plant_series(spark, data_dir))


def forecast_skill_over_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each issued forecast with a seasonal naive baseline that repeats the prior week."""
    forecasts = issued.forecast_rows(_read_issued_forecasts(spark, data_dir))
    return issued.skill_by_run(
        forecasts, checkpoint(read_plant_series(spark, data_dir))
    )


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each plant's actual load and latest forecast into a single timeline."""
    latest_forecasts = issued.newest_forecasts(_read_issued_forecasts(spark, data_dir))
    return issued.on_one_timeline(
        read_plant_series(spark, data_dir), latest_forecasts, PLANT_KEYS
    )


def _read_issued_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "issued_forecasts")


def _read_latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_latest_run(
        read_table(spark, data_dir, "forecaster_nodes"), PLANT_KEYS
    )
