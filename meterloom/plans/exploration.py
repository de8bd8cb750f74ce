"""Exploratory analysis job: profile the readings and summarize the results per plant."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from meterloom.columns import MACHINE_KEYS, PLANT_KEYS
from meterloom.operators import correlation, outliers, profile, seasonality
from meterloom.operators.joins import combine_summaries
from meterloom.operators.quantiles import build_histogram, exact_quantiles
from meterloom.operators.ranking import with_rank
from meterloom.operators.rollup import compute_machine_load, roll_up_to_plant
from meterloom.sources.results import publish
from meterloom.sources.tables import read_readings
from meterloom.workspace import checkpoint, run_concurrently


def profile_readings(readings: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write the profiles and return per-plant statistics for feature and detector selection.

    The readings are scanned six times: once each for the load, the partial aggregates, the
    correlation matrix and the outliers, and twice for the exact quartiles.
    """
    spark = readings.sparkSession
    machine_load, partial_aggregates, (quartiles, fences) = run_concurrently(
        spark,
        partial(checkpoint, compute_machine_load(readings)),
        partial(checkpoint, _totals(readings)),
        partial(_compute_quartiles_and_fences, readings),
    )
    profiles = _build_load_profiles(machine_load) | _build_reading_profiles(
        partial_aggregates
    )
    profiles |= {
        "power_distribution": combine_summaries(
            profile.merge_power_statistics(partial_aggregates, []), quartiles
        ),
        "outlier_counts": outliers.count_outliers(readings, fences),
        "sensor_correlations": correlation.correlation_matrix(readings),
    }
    with publish(spark, output_dir) as results:
        run_concurrently(
            spark, *(partial(results.write_table, *item) for item in profiles.items())
        )
    saved_profiles = {
        name: results.read_table(name, df.schema) for name, df in profiles.items()
    }
    return _summarize_profiles(saved_profiles)


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``profile_readings`` on the readings in ``data_dir``."""
    return profile_readings(read_readings(spark, data_dir), output_dir)


def _totals(readings: DataFrame) -> DataFrame:
    """Compute mergeable partial aggregates per machine and operating state."""
    return readings.groupBy(*MACHINE_KEYS, "operation").agg(
        *profile.non_missing_count_aggregates(readings),
        *profile.power_aggregates(),
        count_if(outliers.is_idle_consumption()).alias("n_idle"),
        correlation.aggregate_moments("active_power"),
    )


def _compute_quartiles_and_fences(
    readings: DataFrame,
) -> tuple[DataFrame, outliers.Fences]:
    """Compute fleet quartiles and per-machine IQR fences, treating the fleet as an extra group."""
    keys = ["is_fleet", *MACHINE_KEYS]
    stack_expr = (
        f"stack(2, false, plant_id, equipment, true, 0L, '') AS ({', '.join(keys)})"
    )
    power_df = readings.selectExpr("active_power", stack_expr)
    histogram = checkpoint(build_histogram(power_df, keys, "active_power"))
    quartiles = checkpoint(
        exact_quantiles(power_df, keys, "active_power", grid=histogram)
    )
    fences = outliers.compute_fences_from_histogram(
        histogram.filter("NOT is_fleet"), quartiles.filter("NOT is_fleet")
    )
    return quartiles.filter("is_fleet").drop(*keys), fences


def _build_reading_profiles(partial_aggregates: DataFrame) -> dict[str, DataFrame]:
    machine_stats = profile.merge_power_statistics(
        partial_aggregates.filter("equipment IS NOT NULL"), MACHINE_KEYS
    )
    return {
        "power_correlations": correlation.rank_from_moments(
            partial_aggregates, PLANT_KEYS
        ),
        "missing_values": profile.merge_missing_counts(partial_aggregates),
        "operation_counts": profile.value_counts(
            partial_aggregates, "operation", weight="n_rows"
        ),
        "machine_statistics": with_rank(
            machine_stats, PLANT_KEYS, by="mean_power", ties="equipment"
        ),
        "idle_counts": partial_aggregates.filter("n_idle > 0").select(
            *MACHINE_KEYS, "n_idle"
        ),
    }


def _build_load_profiles(machine_load: DataFrame) -> dict[str, DataFrame]:
    plant_load = checkpoint(roll_up_to_plant(machine_load))
    return {
        "machine_hour_counts": machine_load.groupBy(*MACHINE_KEYS).count(),
        "load_by_hour": seasonality.mean_load_by_hour(plant_load, PLANT_KEYS),
        "load_by_weekday": seasonality.mean_load_by_weekday(plant_load, PLANT_KEYS),
        "load_by_weekend": seasonality.mean_load_by_day_type(plant_load, PLANT_KEYS),
        "weekday_hour_matrix": seasonality.weekday_hour_matrix(plant_load, PLANT_KEYS),
        "autocorrelation": seasonality.autocorrelation(plant_load, PLANT_KEYS),
        "partial_autocorrelation": seasonality.partial_autocorrelation(
            plant_load, PLANT_KEYS
        ),
    }


def _summarize_profiles(profiles: dict[str, DataFrame]) -> DataFrame:
    def aggregate_by_plant(name: str, *aggregates: str) -> DataFrame:
        return profiles[name].groupBy("plant_id").agg(*map(expr, aggregates))

    sensor_filter = (
        "FILTER (WHERE measure != 'active_power' AND correlation IS NOT NULL)"
    )
    summary = aggregate_by_plant(
        "load_by_weekend",
        "sum(n_hours) AS n_hours",
        "sum(mean_load * n_hours) / sum(n_hours) AS mean_load",
        "max(mean_load) FILTER (WHERE is_weekend = 1) "
        "- max(mean_load) FILTER (WHERE is_weekend = 0) AS weekend_gap",
    )
    for plant_stats in (
        aggregate_by_plant("machine_hour_counts", "count(*) AS n_machines"),
        aggregate_by_plant(
            "load_by_hour", "max(mean_load) - min(mean_load) AS hour_swing"
        ),
        aggregate_by_plant(
            "autocorrelation",
            "max(acf) FILTER (WHERE lag_rows = 24) AS acf_24",
            "max(acf) FILTER (WHERE lag_rows = 168) AS acf_168",
        ),
        aggregate_by_plant("idle_counts", "sum(n_idle) AS n_idle"),
        aggregate_by_plant("outlier_counts", "sum(n_outliers) AS n_iqr_outliers"),
        aggregate_by_plant(
            "power_correlations",
            f"min_by(measure, place) {sensor_filter} AS top_sensor",
            f"min_by(correlation, place) {sensor_filter} AS top_corr",
        ),
    ):
        summary = summary.join(plant_stats, "plant_id", "left")
    return summary.fillna({"n_idle": 0, "n_iqr_outliers": 0}).select(
        *(
            "plant_id",
            "n_hours",
            "mean_load",
            "n_machines",
            "hour_swing",
            "weekend_gap",
        ),
        *("acf_24", "acf_168", "n_idle", "n_iqr_outliers", "top_sensor", "top_corr"),
    )
