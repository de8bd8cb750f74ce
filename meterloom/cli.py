"""Command-line interface. Run ``python -m meterloom <command>`` or ``spark-submit`` this file."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from meterloom.columns import PLANT_KEYS
from meterloom.functions.pricing import STANDARD_TARIFF, Tariff
from meterloom.operators.detection import DEFAULT_DETECTOR_SETTINGS, DetectorSettings
from meterloom.operators.features import build_feature_table
from meterloom.operators.fleet_model import FleetTrainer
from meterloom.operators.recursion import HORIZON_HOURS
from meterloom.operators.rollup import (
    filter_readings_before,
    compute_machine_load,
    roll_up_to_plant,
)
from meterloom.operators.tuning import N_RANDOM_TRIALS
from meterloom.plans.anomalies import run_anomaly_detection
from meterloom.plans.dashboard import Dashboard
from meterloom.plans.end_to_end import RUN_SUMMARY, forecast_and_detect
from meterloom.plans.exploration import profile_readings
from meterloom.plans.fleet import forecast_from_saved_model, train_fleet_model
from meterloom.plans.inputs import FORECAST_START
from meterloom.plans.loading import (
    prepare_large_csv,
    roll_up_folder,
    write_partitioned_by_date,
)
from meterloom.plans.tracking import Experiment
from meterloom.session import build_session
from meterloom.sources.arrivals import land_readings, open_arrivals
from meterloom.sources.readings_csv import open_readings
from meterloom.sources.results import read_current_results
from meterloom.sources.stored_table import find_unreferenced_folders
from meterloom.sources.tables import SCHEMAS
from meterloom.stores.hourly import ForecastTracker, MachineHours, PlantHours
from meterloom.stores.machine_panels import MachinePanels
from meterloom.stores.messages import MessageLog
from meterloom.stores.monitors import ForestMonitor, ZScoreMonitor
from meterloom.stores.nightly_forecasts import NightlyForecasts
from meterloom.stores.run_log import DEFAULT_EXPERIMENT
from meterloom.streaming.feeds import follow_exports, follow_readings
from meterloom.trees.boosting import BoostingSettings
from meterloom.workspace import checkpoint

STREAMING_TABLES = {
    "messages": MessageLog,
    "machine-hours": MachineHours,
    "plant-hours": PlantHours,
    "zscore-alerts": ZScoreMonitor,
    "forest-alerts": ForestMonitor,
}

PANELS = {
    "headline": Dashboard.headline,
    "forecast": Dashboard.forecast_curve,
    "plant-timeline": Dashboard.plant_timeline,
    "zscore-alerts": Dashboard.zscore_alerts,
    "forest-alerts": Dashboard.forest_alerts,
    "directions": Dashboard.direction_matrix,
    "machine-ranking": Dashboard.machine_ranking,
    "machine-timeline": Dashboard.machine_timeline,
    "consensus-ranking": Dashboard.consensus_ranking,
    "consensus-timeline": Dashboard.consensus_timeline,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if result is not None:
        result.show(args.show, truncate=False)


def _run_forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, forecast and price the coming weeks, detect anomalies and write the results."""
    results = forecast_and_detect(
        open_readings(spark, args.data, args.format),
        args.start,
        args.output,
        baseline=args.baseline,
        n_trials=args.trials,
        n_hours=args.hours,
        tariff=_build_tariff(args),
        detectors=DetectorSettings(args.window, args.threshold, args.contamination),
        experiment=args.experiment,
    )
    return RUN_SUMMARY.read(results)


def _run_baseline(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cross-validate the baseline hyperparameters and log the run to an experiment."""
    Experiment(spark, args.output, args.experiment).log_baseline(_features(spark, args))
    return _compare_runs(spark, args)


def _tune_hyperparameters(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start or resume a hyperparameter search for the forecaster."""
    experiment = Experiment(spark, args.output, args.experiment)
    experiment.study(_features(spark, args), args.trials, args.pause_after)
    return _compare_runs(spark, args)


def _compare_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the logged runs of an experiment, best first."""
    runs = Experiment(spark, args.output, args.experiment).leaderboard()
    return runs.orderBy(runs.place.asc_nulls_last(), "run_id")


def _refit(spark: SparkSession, args: Namespace) -> None:
    """Fit and save each plant's model with the best logged hyperparameters, without tuning."""
    Experiment(spark, args.output, args.experiment).refit_winner(_features(spark, args))


def _train_fleet(spark: SparkSession, args: Namespace) -> None:
    """Train and save one model for all plants."""
    trainer = FleetTrainer(BoostingSettings(args.trees), args.patience)
    train_fleet_model(_features(spark, args), args.output, trainer, args.experiment)


def _fleet_forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast load and cost for every plant, including new ones, from a saved fleet model."""
    loads = _read_plant_loads(spark, args, args.start)
    tariff = _build_tariff(args)
    forecast_from_saved_model(
        loads, args.model, args.output, args.start, args.hours, tariff
    )


def _detect_anomalies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run both anomaly detectors for plants and machines, and show the hours flagged by both."""
    settings = DetectorSettings(args.window, args.threshold, args.contamination)
    readings = open_readings(spark, args.data, args.format)
    return run_anomaly_detection(
        readings, args.output, settings, args.alert_rate
    ).filter("both_anomaly")


def _run_nightly(spark: SparkSession, args: Namespace) -> None:
    """Retrain and append a forecast to the archive for every unprocessed night."""
    store = NightlyForecasts(spark, args.output, args.experiment)
    readings = open_arrivals(
        spark, args.data, store.done_through(args.first), args.format
    )
    store.catch_up(readings, args.first, args.through)


def _profile_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write profiles of the readings: seasonality, correlations, outliers and missing values."""
    return profile_readings(open_readings(spark, args.data, args.format), args.output)


def _write_partitioned_by_date(spark: SparkSession, args: Namespace) -> None:
    """Write the readings with calendar columns, partitioned by date."""
    write_partitioned_by_date(
        open_readings(spark, args.data, args.format), args.output, args.strict
    )


def _land_readings(spark: SparkSession, args: Namespace) -> None:
    """Append readings to a table partitioned by arrival date, for incremental nightly reads."""
    land_readings(
        open_readings(spark, args.data, args.format), args.output, args.through
    )


def _refresh_hourly_tables(spark: SparkSession, args: Namespace) -> None:
    """Merge newly arrived readings into the hourly machine and plant tables."""
    store = PlantHours(spark, args.output)
    store.catch_up(
        open_arrivals(spark, args.data, store.done_through, args.format), args.through
    )


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest CSV uploads or one large CSV file into the hourly series, quarantining bad records."""
    if args.data:
        return prepare_large_csv(spark, args.data, args.output)
    return roll_up_folder(spark, args.exports, args.output)


def _show_dashboard_panel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one dashboard panel from the results of the latest forecast run."""
    results = read_current_results(spark, args.output)
    return PANELS[args.panel](
        Dashboard(results, args.until, args.equipment, args.plant)
    )


def _publish_uploads(spark: SparkSession, args: Namespace) -> None:
    """Refresh the machine panels for plants with new or replaced CSV uploads."""
    MachinePanels(spark, args.output, args.until).apply(args.exports)


def _show_machine_panel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a plant's ranking or a machine's timeline, as published from its uploads."""
    panels = MachinePanels(spark, args.output, FORECAST_START)
    if args.panel == "ranking":
        return panels.ranking(args.plant)
    return panels.timeline(args.plant, args.equipment)


def _stream_readings(spark: SparkSession, args: Namespace) -> None:
    """Stream Parquet readings from a landing directory into a table."""
    store = STREAMING_TABLES[args.table](spark, args.output)
    follow_readings(
        spark, args.landing, args.output, store, args.interval
    ).awaitTermination()


def _track_forecasts(spark: SparkSession, args: Namespace) -> None:
    """Compare the streaming plant load with the issued forecasts."""
    forecasts_df = spark.read.schema(SCHEMAS["issued_forecasts"]).parquet(
        args.forecasts
    )
    store = ForecastTracker(spark, args.output, forecasts_df)
    follow_readings(
        spark, args.landing, args.output, store, args.interval
    ).awaitTermination()


def _stream_exports(spark: SparkSession, args: Namespace) -> None:
    """Ingest CSV uploads as they arrive in a landing directory."""
    follow_exports(spark, args.landing, args.output, args.interval).awaitTermination()


def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List table directories that are no longer referenced and can be expired."""
    for path in find_unreferenced_folders(spark, args.output):
        print(path)


def _read_plant_loads(
    spark: SparkSession, args: Namespace, until: datetime | None
) -> DataFrame:
    readings = open_readings(spark, args.data, args.format)
    return roll_up_to_plant(
        compute_machine_load(
            filter_readings_before(readings, until) if until else readings
        )
    )


def _features(spark: SparkSession, args: Namespace) -> DataFrame:
    return checkpoint(
        build_feature_table(_read_plant_loads(spark, args, args.until), PLANT_KEYS)
    )


def _build_tariff(args: Namespace) -> Tariff:
    return Tariff(args.won_per_kwh, args.kg_co2_per_kwh)


def _parse_hour(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp != datetime.combine(timestamp.date(), time(timestamp.hour)):
        raise ArgumentTypeError("must be a full hour without a time zone")
    return timestamp


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="meterloom", description="Power meter analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    input_args = ArgumentParser(add_help=False)
    input_args.add_argument("--data", required=True, help="path or URI of the readings")
    input_args.add_argument(
        "--format", choices=["csv", "parquet"], help="default: by file name"
    )

    stream_args = ArgumentParser(add_help=False)
    stream_args.add_argument("--landing", required=True, help="the folder to watch")
    stream_args.add_argument(
        "--interval", help="such as '1 minute'; default: catch up and end"
    )

    detector_args = ArgumentParser(add_help=False)
    detector_args.add_argument(
        "--window", type=int, default=DEFAULT_DETECTOR_SETTINGS.window_rows
    )
    detector_args.add_argument(
        "--threshold", type=float, default=DEFAULT_DETECTOR_SETTINGS.threshold
    )
    detector_args.add_argument(
        "--contamination", type=float, default=DEFAULT_DETECTOR_SETTINGS.contamination
    )

    experiment_args = ArgumentParser(add_help=False)
    experiment_args.add_argument(
        "--experiment", default=DEFAULT_EXPERIMENT, help="the name to log under"
    )

    hour_kwargs = {"type": _parse_hour, "default": FORECAST_START}

    horizon_args = ArgumentParser(add_help=False)
    horizon_args.add_argument(
        "--start", **hour_kwargs, help="the first forecast hour; default: %(default)s"
    )
    horizon_args.add_argument("--hours", type=int, default=HORIZON_HOURS)
    horizon_args.add_argument(
        "--won-per-kwh", type=float, default=STANDARD_TARIFF.won_per_kwh
    )
    horizon_args.add_argument(
        "--kg-co2-per-kwh", type=float, default=STANDARD_TARIFF.kg_co2_per_kwh
    )

    training_args = ArgumentParser(
        add_help=False, parents=[input_args, experiment_args]
    )
    training_args.add_argument(
        "--until", type=_parse_hour, help="train on earlier hours; default: all"
    )

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.add_argument(
            "--output", required=True, help="the folder of the results or tables"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        subparser.set_defaults(run=handler)
        return subparser

    forecast_parser = add_command(
        "forecast",
        _run_forecast,
        input_args,
        horizon_args,
        detector_args,
        experiment_args,
    )
    forecast_parser.add_argument(
        "--baseline", action="store_true", help="fixed settings, no search"
    )
    forecast_parser.add_argument("--trials", type=int, default=N_RANDOM_TRIALS)

    add_command("baseline", _run_baseline, training_args)
    add_command("runs", _compare_runs, experiment_args)
    add_command("refit", _refit, training_args)
    study_parser = add_command("study", _tune_hyperparameters, training_args)
    study_parser.add_argument("--trials", type=int, default=N_RANDOM_TRIALS)
    study_parser.add_argument(
        "--pause-after", type=int, help="leave the study open at so many trials"
    )

    fleet_parser = add_command("train-fleet", _train_fleet, training_args)
    fleet_parser.add_argument(
        "--trees", type=int, default=BoostingSettings.n_estimators
    )
    fleet_parser.add_argument(
        "--patience", type=int, help="stop after so many rounds without a gain"
    )
    add_command(
        "fleet-forecast", _fleet_forecast, input_args, horizon_args
    ).add_argument("--model", required=True, help="the output folder of train-fleet")

    dashboard_parser = add_command("dashboard", _show_dashboard_panel)
    dashboard_parser.add_argument("panel", choices=PANELS)
    dashboard_parser.add_argument("--plant", type=int, help="default: all plants")

    uploads_parser = add_command("publish-uploads", _publish_uploads)
    uploads_parser.add_argument(
        "--exports", required=True, help="path or URI of a folder of uploads"
    )

    panel_parser = add_command("machine-panel", _show_machine_panel)
    panel_parser.add_argument("panel", choices=["ranking", "timeline"])
    panel_parser.add_argument("--plant", type=int, required=True)

    for subparser in (dashboard_parser, panel_parser):
        subparser.add_argument(
            "--equipment", help="the timeline's machine; default: the most flagged"
        )
    for subparser in (dashboard_parser, uploads_parser):
        subparser.add_argument(
            "--until", **hour_kwargs, help="end of machine panels; default: %(default)s"
        )

    nightly_parser = add_command("nightly", _run_nightly, input_args, experiment_args)
    nightly_parser.add_argument(
        "--first", type=date.fromisoformat, default=FORECAST_START.date()
    )
    nightly_parser.add_argument(
        "--through", required=True, type=date.fromisoformat, help="the last night"
    )

    source_group = add_command("ingest", _ingest).add_mutually_exclusive_group(
        required=True
    )
    source_group.add_argument(
        "--exports", help="a folder of uploads, whose headers may differ"
    )
    source_group.add_argument(
        "--data", help="a CSV file of any size, or several with one header"
    )

    add_command("detect", _detect_anomalies, input_args, detector_args).add_argument(
        "--alert-rate",
        type=float,
        help="choose each plant's settings for this share of alerts",
    )
    add_command("explore", _profile_readings, input_args)
    add_command("store-by-date", _write_partitioned_by_date, input_args).add_argument(
        "--strict", action="store_true", help="fail on a malformed time"
    )
    for name, handler in (
        ("land", _land_readings),
        ("refresh", _refresh_hourly_tables),
    ):
        add_command(name, handler, input_args).add_argument(
            "--through",
            required=True,
            type=date.fromisoformat,
            help="last complete arrival date",
        )
    add_command("stream-readings", _stream_readings, stream_args).add_argument(
        "table", choices=STREAMING_TABLES
    )
    add_command("stream-exports", _stream_exports, stream_args)
    add_command("track-forecasts", _track_forecasts, stream_args).add_argument(
        "--forecasts", required=True, help="path or URI of the issued forecasts"
    )
    add_command("unused-folders", _list_unused_folders)
    return parser


if __name__ == "__main__":
    main()
