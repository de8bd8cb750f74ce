"""Z-score and isolation forest anomaly detection, and views that compare the two detectors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit, when

from meterloom.columns import COVARIATES, MACHINE_KEYS, PLANT_KEYS, Keys
from meterloom.functions.numbers import stable_mean
from meterloom.operators.features import DETECTOR_FEATURES, with_detector_features
from meterloom.operators.forest import (
    CONTAMINATION,
    IsolationForest,
    flag_highest_scores,
)
from meterloom.operators.joins import join_summary, filter_latest_run
from meterloom.operators.per_series import repartition_by_series
from meterloom.operators.ranking import with_rank
from meterloom.operators.zscore import (
    THRESHOLD,
    WINDOW_ROWS,
    with_per_row_zscores,
    with_zscores,
    zscore_direction,
)
from meterloom.workspace import checkpoint

PLANT_FOREST = IsolationForest()
MACHINE_FOREST = IsolationForest(min_rows=10)
SENSOR_FOREST = IsolationForest(features=("hourly_pow", *COVARIATES))

FLAG_COLUMNS = ("zscore_anomaly", "iso_anomaly")

_HAS_FOREST_SCORES = "count(iso_anomaly) > 0"
_MATRIX_ROW_DIRECTIONS = {
    "surge": "('surge')",
    "drop": "('drop')",
    "total": "('surge', 'drop')",
}


@dataclass(frozen=True)
class DetectorSettings:
    """The z-score window and threshold, and the fraction of each series that the forest flags.

    ``per_plant``, a checkpointed result of ``choose_settings``, overrides the window and threshold.
    """

    window_rows: int = WINDOW_ROWS
    threshold: float = THRESHOLD
    contamination: float = CONTAMINATION
    per_plant: DataFrame | None = None

    def __post_init__(self):
        if self.window_rows < 2 or not 0 <= self.contamination <= 1:
            raise ValueError(
                "A window needs two rows, and the contamination is a share"
            )

    def beside(self, df: DataFrame) -> DataFrame:
        """Add the ``window_rows`` and ``threshold`` that apply to each row's plant."""
        if self.per_plant is not None:
            return join_summary(df, self.per_plant, PLANT_KEYS)
        fixed = {
            "window_rows": lit(self.window_rows),
            "threshold": lit(float(self.threshold)),
        }
        return df.withColumns(fixed)

    def with_zscores(self, df: DataFrame, keys: Keys) -> DataFrame:
        """Add z-scores to a DataFrame that already has the settings columns from ``beside``."""
        if self.per_plant is not None:
            return with_per_row_zscores(df, keys)
        return with_zscores(df, keys, self.window_rows, self.threshold)


DEFAULT_DETECTOR_SETTINGS = DetectorSettings()


def detect_plant_anomalies(
    features: DataFrame, settings: DetectorSettings = DEFAULT_DETECTOR_SETTINGS
) -> DataFrame:
    """Return the plant feature rows with the scores and flags of both detectors."""
    df = settings.beside(features.select(*PLANT_KEYS, "dt", *DETECTOR_FEATURES))
    scored = PLANT_FOREST.fit_and_score(
        settings.with_zscores(df, PLANT_KEYS), PLANT_KEYS
    )
    return flag_highest_scores(scored, PLANT_KEYS, settings.contamination)


def score_machine_hours(
    machine_series: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Add a forest score and flag to each machine hour. Unscored hours are not flagged."""
    df = with_detector_features(
        repartition_by_series(machine_series, MACHINE_KEYS), MACHINE_KEYS
    )
    scored = MACHINE_FOREST.fit_and_score(df, MACHINE_KEYS)
    return flag_highest_scores(scored, MACHINE_KEYS, contamination).fillna(
        {"iso_anomaly": False}
    )


def detect_machine_anomalies(
    machine_series: DataFrame, settings: DetectorSettings = DEFAULT_DETECTOR_SETTINGS
) -> DataFrame:
    """Run both detectors on each machine hour. Their results share a row, so no join is needed."""
    forest_scored = score_machine_hours(
        settings.beside(machine_series), settings.contamination
    )
    return settings.with_zscores(forest_scored, MACHINE_KEYS)


def score_sensor_hours(plant_sensors: DataFrame) -> DataFrame:
    """Add a forest score and flag to each plant hour, using power and covariates as features."""
    return flag_highest_scores(
        SENSOR_FOREST.fit_and_score(plant_sensors, PLANT_KEYS), PLANT_KEYS
    )


def apply_saved_forests(features: DataFrame, forest_nodes: DataFrame) -> DataFrame:
    """Score and flag the plant feature rows with each plant's latest saved forest.

    Scores are rounded to nine decimals first, so that equal path lengths always get the same flag.
    """
    df = features.select(*PLANT_KEYS, "dt", *DETECTOR_FEATURES)
    scored = PLANT_FOREST.score(
        df, filter_latest_run(forest_nodes, PLANT_KEYS), PLANT_KEYS
    )
    return flag_highest_scores(
        scored.withColumn("iso_score", F.round("iso_score", 9)), PLANT_KEYS
    )


def get_consensus_anomalies(scored: DataFrame, keys: Keys) -> DataFrame:
    """Return the hours flagged by both detectors, with both scores."""
    _require_flag_columns(scored)
    consensus = scored.filter("zscore_anomaly AND iso_anomaly")
    return consensus.select(*keys, "dt", "hourly_pow", "z_score", "iso_score", "cutoff")


def detector_counts(scored: DataFrame, keys: Keys) -> DataFrame:
    """Count hours per series: total, forest-scored, and flagged by each detector and by both."""
    _require_flag_columns(scored)
    return scored.groupBy(*keys).agg(
        expr("count(*) AS n_hours"),
        expr("count_if(zscore_anomaly) AS z_count"),
        expr("count(iso_score) AS n_scored"),
        expr("count_if(iso_anomaly) AS forest_count"),
        expr("count_if(zscore_anomaly AND iso_anomaly) AS both_count"),
    )


def forest_alerts(scored: DataFrame, keys: Keys) -> DataFrame:
    """Return forest-flagged hours, as 'surge' if above the series' ``mean_load``, else 'drop'."""
    flagged = _with_forest_direction(scored, keys).filter("iso_anomaly")
    return flagged.select(*keys, "dt", "hourly_pow", "mean_load", "direction")


def with_directions(scored: DataFrame, keys: Keys) -> DataFrame:
    """Add ``mean_load`` and a direction column for each detector and for their consensus.

    A direction is 'surge' or 'drop' for flagged hours and null otherwise. Hours flagged by both
    detectors use the z-score direction as the consensus.
    """
    _require_flag_columns(scored)
    directions = {
        "z_direction": when(col("zscore_anomaly"), zscore_direction()),
        "forest_direction": when(col("iso_anomaly"), col("direction")),
        "both_direction": when(
            expr("zscore_anomaly AND iso_anomaly"), zscore_direction()
        ),
    }
    return (
        _with_forest_direction(scored, keys).withColumns(directions).drop("direction")
    )


def direction_matrix(scored: DataFrame, keys: Keys) -> DataFrame:
    """Count surges, drops and their total per series, as labelled by ``with_directions``.

    ``forest_count`` and ``both_count`` are null for series without forest scores.
    """
    row_structs = ", ".join(
        f"""struct('{label}' AS direction,
            count_if(z_direction IN {in_list}) AS z_count,
            IF({_HAS_FOREST_SCORES}, count_if(forest_direction IN {in_list}), NULL) AS forest_count,
            IF({_HAS_FOREST_SCORES}, count_if(both_direction IN {in_list}), NULL) AS both_count)"""
        for label, in_list in _MATRIX_ROW_DIRECTIONS.items()
    )
    counts = (
        with_directions(scored, keys)
        .groupBy(*keys)
        .agg(expr(f"array({row_structs}) AS lines"))
    )
    return counts.select(*keys, inline("lines"))


def rank_machines(flagged_hours: DataFrame) -> DataFrame:
    """Rank the machines with flagged hours by anomaly count within each plant."""
    counts = flagged_hours.groupBy(*MACHINE_KEYS).agg(expr("count(*) AS anomaly_count"))
    return with_rank(counts, PLANT_KEYS, by="anomaly_count", ties="equipment")


def machine_timeline(
    machine_scores: DataFrame,
    equipment: str | None = None,
    flag: str = "zscore_anomaly",
) -> DataFrame:
    """Return all hours for ``equipment``, or by default for each plant's most flagged machine."""
    hours = machine_scores.select(*MACHINE_KEYS, "dt", "hourly_pow", "z_score", flag)
    if equipment is not None:
        return hours.filter(col("equipment") == equipment)
    hours = checkpoint(hours)
    top_machines = rank_machines(hours.filter(flag)).filter("place = 1")
    return hours.join(top_machines.select(*MACHINE_KEYS), list(MACHINE_KEYS))


def _with_forest_direction(scored: DataFrame, keys: Keys) -> DataFrame:
    mean = stable_mean("hourly_pow", Window.partitionBy(*keys))
    direction = expr("IF(hourly_pow > mean_load, 'surge', 'drop')")
    return scored.withColumn("mean_load", mean).withColumn("direction", direction)


def _require_flag_columns(scored: DataFrame) -> None:
    missing = [flag for flag in FLAG_COLUMNS if flag not in scored.columns]
    if missing:
        raise ValueError(
            f"Run both detectors first; the input lacks {' and '.join(missing)}"
        )
