"""End-to-end job: aggregate, train, forecast and price four weeks, detect anomalies, publish."""

from contextlib import ExitStack
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterloom.columns import MACHINE_KEYS, PLANT_KEYS
from meterloom.functions.pricing import STANDARD_TARIFF, Tariff
from meterloom.operators.detection import (
    DEFAULT_DETECTOR_SETTINGS,
    DetectorSettings,
    detector_counts,
)
from meterloom.operators.energy import priced_report
from meterloom.operators.features import build_feature_table
from meterloom.operators.forecaster import BASELINE_FORECASTER, Forecaster
from meterloom.operators.issued import RUN
from meterloom.operators.per_series import repartition_by_series
from meterloom.operators.recursion import HORIZON_HOURS, forecast_recursively
from meterloom.operators.rollup import compute_machine_load, roll_up_to_plant
from meterloom.operators.series import filter_before
from meterloom.operators.tuning import N_RANDOM_TRIALS, study_identity
from meterloom.plans.anomalies import deliver_anomalies
from meterloom.plans.inputs import FORECAST_START
from meterloom.plans.loading import parsed_once, set_aside_rejects
from meterloom.plans.training import cross_validate, save_model, training_run, tune
from meterloom.sources.reports import FORECAST_REPORT, Report
from meterloom.sources.results import Results
from meterloom.sources.tables import read_readings
from meterloom.stores.run_log import DEFAULT_EXPERIMENT
from meterloom.workspace import checkpoint, run_concurrently

RUN_SUMMARY = Report(
    "run_summary",
    "plant_id bigint, n_machines bigint, n_machine_hours bigint, n_feature_rows bigint, "
    "n_history bigint, n_forecast bigint, agg_pow double, val_mae double, plant_z_flags bigint, "
    "plant_forest_flags bigint, plant_both bigint, machine_z_flags bigint, machine_both bigint",
)


def forecast_and_detect(
    readings: DataFrame,
    start: datetime,
    output_dir: str | None = None,
    baseline: bool = False,
    n_trials: int = N_RANDOM_TRIALS,
    n_hours: int = HORIZON_HOURS,
    tariff: Tariff = STANDARD_TARIFF,
    detectors: DetectorSettings = DEFAULT_DETECTOR_SETTINGS,
    experiment: str = DEFAULT_EXPERIMENT,
) -> Results:
    """Run the end-to-end job and publish all results together, replacing the previous run's.

    Hyperparameters are tuned over ``n_trials`` trials, or fixed and only cross-validated if
    ``baseline`` is set. Readings from ``start`` onward feed the detectors but never the forecast.
    An interrupted search in the same output directory resumes if the history is unchanged.
    """
    spark = readings.sparkSession
    with ExitStack() as stack:
        readings, suspect_records = stack.enter_context(parsed_once(readings))
        machine_load = checkpoint(compute_machine_load(readings))
        features = checkpoint(
            build_feature_table(
                repartition_by_series(roll_up_to_plant(machine_load), PLANT_KEYS),
                PLANT_KEYS,
            )
        )
        history = filter_before(features, start)
        run_name, fingerprint = (
            ("baseline", None)
            if baseline
            else ("study", study_identity(history, PLANT_KEYS))
        )
        run, results = stack.enter_context(
            training_run(spark, run_name, output_dir, experiment, fingerprint)
        )

        def train(forecaster: Forecaster) -> DataFrame:
            return save_model(results, run, forecaster.fit(history, PLANT_KEYS))

        def train_and_write_forecast() -> DataFrame:
            if baseline:
                validate = partial(cross_validate, run, history)
                errors, nodes = run_concurrently(
                    spark, validate, partial(train, BASELINE_FORECASTER)
                )
            else:
                study, forecaster = tune(run, history, n_trials)
                errors = study.best_errors()
                nodes = train(forecaster)
            forecast = forecast_recursively(history, nodes, PLANT_KEYS, start, n_hours)
            FORECAST_REPORT.write(results, priced_report(forecast, RUN, tariff))
            return _summarize_forecasts(history, errors, FORECAST_REPORT.read(results))

        forecast_summary, (plant_scores, machine_scores), _ = run_concurrently(
            spark,
            train_and_write_forecast,
            partial(deliver_anomalies, results, machine_load, features, detectors),
            partial(set_aside_rejects, results, suspect_records),
        )
        machine_counts = results.keep(
            "machine_detector_counts", detector_counts(machine_scores, MACHINE_KEYS)
        )
        summary = _summarize_machine_anomalies(machine_counts).join(
            _summarize_plant_anomalies(plant_scores), "plant_id", "left"
        )
        summary = summary.join(forecast_summary, "plant_id", "left")
        count_cols = [name for name, dtype in summary.dtypes if dtype == "bigint"]
        RUN_SUMMARY.write(results, summary.fillna(0, count_cols))
    return results


def forecast_and_detect_tuned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end job with hyperparameter tuning and return the priced forecast."""
    results = forecast_and_detect(
        read_readings(spark, data_dir), FORECAST_START, output_dir
    )
    return FORECAST_REPORT.read(results).drop("run_id")


def forecast_and_detect_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end job with baseline hyperparameters and return the per-plant summary."""
    readings = read_readings(spark, data_dir)
    results = forecast_and_detect(readings, FORECAST_START, output_dir, baseline=True)
    return RUN_SUMMARY.read(results)


def _summarize_plant_anomalies(plant_scores: DataFrame) -> DataFrame:
    return detector_counts(plant_scores, PLANT_KEYS).selectExpr(
        "plant_id",
        "n_hours AS n_feature_rows",
        "z_count AS plant_z_flags",
        "forest_count AS plant_forest_flags",
        "both_count AS plant_both",
    )


def _summarize_machine_anomalies(counts: DataFrame) -> DataFrame:
    return counts.groupBy("plant_id").agg(
        expr("count(*) AS n_machines"),
        expr("sum(n_hours) AS n_machine_hours"),
        expr("sum(z_count) AS machine_z_flags"),
        expr("sum(both_count) AS machine_both"),
    )


def _summarize_forecasts(
    history: DataFrame, errors: DataFrame, report: DataFrame
) -> DataFrame:
    history_counts = history.groupBy("plant_id").agg(expr("count(*) AS n_history"))
    totals = report.groupBy("plant_id", "agg_pow").agg(expr("count(*) AS n_forecast"))
    validation_mae = errors.select("plant_id", "val_mae").distinct()
    return history_counts.join(totals, "plant_id", "left").join(
        validation_mae, "plant_id", "left"
    )
