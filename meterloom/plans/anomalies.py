"""Unusual hours of plants and machines, by rolling z-score, by isolation forest and by both."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterloom.columns import MACHINE_KEYS, PLANT_KEYS, Keys
from meterloom.operators import detection, zscore
from meterloom.operators.detection import DEFAULT_DETECTOR_SETTINGS, DetectorSettings
from meterloom.operators.features import build_feature_table
from meterloom.operators.per_series import repartition_by_series
from meterloom.operators.rollup import (
    compute_machine_load,
    aggregate_plant_sensors,
    roll_up_to_plant,
)
from meterloom.plans.inputs import (
    FORECAST_START,
    machine_series,
    read_plant_features,
    read_plant_series,
)
from meterloom.sources.reports import (
    DETECTOR_SETTINGS,
    MACHINE_ANOMALIES,
    MACHINE_CONSENSUS,
    PLANT_ANOMALIES,
    PLANT_CONSENSUS,
    Report,
)
from meterloom.sources.results import Results, publish
from meterloom.sources.tables import read_readings, read_table
from meterloom.workspace import checkpoint, run_concurrently

ALERT_RATE = 0.02

_IS_SCORED_SQL = "iso_score IS NOT NULL AS is_scored"
_FOREST_SCORE_COLUMNS = ("dt", "hourly_pow", _IS_SCORED_SQL, "iso_score", "iso_anomaly")


def deliver_anomalies(
    results: Results,
    machines: DataFrame,
    features: DataFrame,
    settings: DetectorSettings = DEFAULT_DETECTOR_SETTINGS,
) -> tuple[DataFrame, DataFrame]:
    """The detection job on a checkpointed machine series and the plants' feature rows.

    Writes each level's scores and the hours on which the detectors agree, and each plant's
    settings. Returns the scored rows of plants and of machines.
    """

    def deliver(
        scored: DataFrame, keys: Keys, scores: Report, agreed: Report
    ) -> DataFrame:
        scored = checkpoint(scored)
        scores.write(results, scored)
        agreed.write(results, detection.get_consensus_anomalies(scored, keys))
        return scored

    plant_rows = detection.detect_plant_anomalies(features, settings)
    machine_rows = detection.detect_machine_anomalies(machines, settings)
    used = settings.beside(machines.select("plant_id").distinct())
    used = used.withColumn("contamination", lit(settings.contamination))
    machine_rows, plant_rows, _ = run_concurrently(
        results.spark,
        partial(
            deliver, machine_rows, MACHINE_KEYS, MACHINE_ANOMALIES, MACHINE_CONSENSUS
        ),
        partial(deliver, plant_rows, PLANT_KEYS, PLANT_ANOMALIES, PLANT_CONSENSUS),
        partial(DETECTOR_SETTINGS.write, results, used),
    )
    return plant_rows, machine_rows


def run_anomaly_detection(
    readings: DataFrame,
    output_dir: str | None = None,
    settings: DetectorSettings = DEFAULT_DETECTOR_SETTINGS,
    alert_rate: float | None = None,
) -> DataFrame:
    """Publish ``deliver_anomalies`` and return the scored hours of both levels in one table.

    An ``alert_rate`` replaces ``settings``. Forests then flag that share, and each plant gets the
    z-score settings under which its machines come nearest to it.
    """
    machines = checkpoint(compute_machine_load(readings))
    if alert_rate is not None:
        sweep = zscore.sweep_settings(machines, in_arrays=True)
        chosen = checkpoint(zscore.choose_settings(sweep, alert_rate))
        settings = DetectorSettings(contamination=alert_rate, per_plant=chosen)
    features = build_feature_table(
        repartition_by_series(roll_up_to_plant(machines), PLANT_KEYS), PLANT_KEYS
    )
    with publish(readings.sparkSession, output_dir) as results:
        plant_rows, machine_rows = deliver_anomalies(
            results, machines, features, settings
        )
    verdicts = (
        *("dt", "window_rows", "threshold", "hourly_pow", "z_score", "zscore_anomaly"),
        *("iso_score", "iso_anomaly", "zscore_anomaly AND iso_anomaly AS both_anomaly"),
    )
    plant_rows = plant_rows.selectExpr(
        "plant_id", "'plant' AS level", "'' AS equipment", *verdicts
    )
    return plant_rows.union(
        machine_rows.selectExpr("plant_id", "'machine'", "equipment", *verdicts)
    )


def calibrate_and_detect(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alert_rate: float = ALERT_RATE,
) -> DataFrame:
    """Run ``detect`` with the settings that give each plant about the wished share of alerts."""
    return run_anomaly_detection(
        read_readings(spark, data_dir), output_dir, alert_rate=alert_rate
    )


def plant_zscore_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plant hour, first week included, with its rolling z-score."""
    return zscore.with_zscores(read_plant_series(spark, data_dir), PLANT_KEYS)


def plant_zscore_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surges and drops in the plants' feature rows, as the forecasting job finds them."""
    return zscore.zscore_alerts(
        zscore.with_zscores(read_plant_features(spark, data_dir), PLANT_KEYS),
        PLANT_KEYS,
    )


def plant_anomaly_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run both detectors over each plant's feature rows and write the result as CSV."""
    scored = checkpoint(
        detection.detect_plant_anomalies(read_plant_features(spark, data_dir))
    )
    with publish(spark, output_dir) as results:
        PLANT_ANOMALIES.write(results, scored)
    verdicts = ("z_score", "zscore_anomaly", "iso_score", "iso_anomaly")
    return scored.select("plant_id", "dt", "hourly_pow", *verdicts)


def plant_detector_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plant hours that both the z-score and a freshly fitted forest flag."""
    scored = detection.detect_plant_anomalies(read_plant_features(spark, data_dir))
    return detection.get_consensus_anomalies(scored, PLANT_KEYS)


def plant_detector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant, the hours seen, the hours each detector flags and the hours they agree on."""
    scored = detection.detect_plant_anomalies(read_plant_features(spark, data_dir))
    return detection.detector_counts(scored, PLANT_KEYS)


def plant_alert_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plant alert with the machine that moved most in the same direction."""
    machines = checkpoint(machine_series(spark, data_dir))
    plants = zscore.with_zscores(
        build_feature_table(roll_up_to_plant(machines), PLANT_KEYS), PLANT_KEYS
    )
    alerts = zscore.zscore_alerts(plants, PLANT_KEYS)
    return zscore.attribute_alerts(alerts, zscore.with_zscores(machines, MACHINE_KEYS))


def multisensor_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each plant hour's mix of power, currents and reactive power is."""
    scored = detection.score_sensor_hours(
        aggregate_plant_sensors(read_readings(spark, data_dir))
    )
    return scored.selectExpr(*PLANT_KEYS, *_FOREST_SCORE_COLUMNS)


def saved_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plant's feature rows scored by its newest stored forest, without fitting again."""
    scored = _score_with_saved_forests(spark, data_dir)
    return scored.select(
        "plant_id", "dt", "run_id", "hourly_pow", "iso_score", "iso_anomaly"
    )


def forest_alert_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hours that the stored forests flag, as surges or drops against the plant's mean load."""
    return detection.forest_alerts(
        _score_with_saved_forests(spark, data_dir), PLANT_KEYS
    )


def anomaly_direction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant, the surges, drops and totals of the z-score, the stored forest and both."""
    scored = zscore.with_zscores(_score_with_saved_forests(spark, data_dir), PLANT_KEYS)
    return detection.direction_matrix(scored, PLANT_KEYS)


def machine_anomaly_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every machine hour against the machine's own last day and write the result as CSV."""
    with publish(spark, output_dir) as results:
        MACHINE_ANOMALIES.write(results, _compute_machine_zscores(spark, data_dir))
    return MACHINE_ANOMALIES.read(results)


def machine_anomaly_ranking(
    spark: SparkSession, data_dir: str, until: datetime = FORECAST_START
) -> DataFrame:
    """Each plant's machines ranked by how often they drew abnormal power before ``until``."""
    return detection.rank_machines(
        _compute_machine_zscores(spark, data_dir, until).filter("zscore_anomaly")
    )


def top_machine_timeline(
    spark: SparkSession,
    data_dir: str,
    equipment: str | None = None,
    until: datetime = FORECAST_START,
) -> DataFrame:
    """The hours before ``until`` of each plant's most anomalous machine, or of the named one."""
    return detection.machine_timeline(
        _compute_machine_zscores(spark, data_dir, until), equipment
    )


def machine_anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The machines' runs of consecutive flagged hours, so that one fault raises one alert."""
    alerts = zscore.zscore_alerts(
        _compute_machine_zscores(spark, data_dir), MACHINE_KEYS
    )
    return zscore.group_alert_episodes(alerts, MACHINE_KEYS)


def zscore_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many machine alerts other window lengths and thresholds would raise in each plant."""
    return zscore.sweep_settings(machine_series(spark, data_dir))


def machine_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every machine hour scored by an isolation forest fitted for that machine."""
    scored = detection.score_machine_hours(machine_series(spark, data_dir))
    return scored.selectExpr(*MACHINE_KEYS, *_FOREST_SCORE_COLUMNS)


def machine_detector_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The machine hours that both the z-score and the machine's own forest flag."""
    scored = detection.detect_machine_anomalies(machine_series(spark, data_dir))
    return detection.get_consensus_anomalies(scored, MACHINE_KEYS)


def machine_detector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine, the hours seen, the hours each detector flags and the hours they agree on."""
    scored = detection.detect_machine_anomalies(machine_series(spark, data_dir))
    return detection.detector_counts(scored, MACHINE_KEYS)


def machine_consensus_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plant's machines ranked by the number of hours that both detectors flag."""
    return detection.rank_machines(machine_detector_consensus(spark, data_dir))


def _compute_machine_zscores(
    spark: SparkSession, data_dir: str, until: datetime | None = None
) -> DataFrame:
    return zscore.with_zscores(
        repartition_by_series(machine_series(spark, data_dir, until), MACHINE_KEYS),
        MACHINE_KEYS,
    )


def _score_with_saved_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    forests = read_table(spark, data_dir, "forest_nodes")
    return detection.apply_saved_forests(read_plant_features(spark, data_dir), forests)
