"""Jobs that profile the readings: counts, distributions, seasonality, correlations and outliers."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.columns import MACHINE_KEYS, PLANT_KEYS
from meterloom.functions.pricing import STANDARD_TARIFF, Tariff
from meterloom.operators import correlation, outliers, profile, seasonality
from meterloom.operators.energy import monthly_cost
from meterloom.operators.series import find_reporting_gaps
from meterloom.plans.inputs import machine_series, read_plant_series
from meterloom.sources.results import publish
from meterloom.sources.tables import read_readings, create_small_dataframe, table_path


def readings_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rows, messages, plants and machines, and write the source schema to CSV."""
    readings = spark.read.parquet(table_path(data_dir, "readings"))
    fields = [{"name": name, "type": dtype} for name, dtype in readings.dtypes]
    schema_df = create_small_dataframe(spark, fields, "name string, type string")
    with publish(spark, output_dir) as results:
        results.write_csv("columns", schema_df.coalesce(1))
    return profile.summarize_readings(readings)


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the readings."""
    return profile.count_missing_values(read_readings(spark, data_dir)).drop(
        "data_type"
    )


def operation_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per operating state to check whether the column is informative."""
    return profile.value_counts(read_readings(spark, data_dir), "operation")


def power_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of raw power over all readings, with exact quartiles."""
    return profile.describe_power(read_readings(spark, data_dir))


def machine_power_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw power statistics per machine, ranked by descending mean within each plant."""
    return profile.describe_machines(read_readings(spark, data_dir))


def approx_sensor_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of every measure per plant in a single pass."""
    return profile.sketch_quartiles(read_readings(spark, data_dir), PLANT_KEYS)


def approx_daily_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct counts of reporting machines and measurements."""
    return profile.estimate_daily_distinct_counts(read_readings(spark, data_dir))


def sensor_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measures over all readings."""
    return correlation.correlation_matrix(read_readings(spark, data_dir))


def power_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each plant's measures by correlation with power, for feature selection."""
    return correlation.rank_by_correlation(read_readings(spark, data_dir), PLANT_KEYS)


def machine_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each machine's load, which lower the plant total and shift row-based lags."""
    return find_reporting_gaps(machine_series(spark, data_dir), MACHINE_KEYS)


def load_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's mean load by hour of day."""
    return seasonality.mean_load_by_hour(read_plant_series(spark, data_dir), PLANT_KEYS)


def load_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's mean load by day of week."""
    return seasonality.mean_load_by_weekday(
        read_plant_series(spark, data_dir), PLANT_KEYS
    )


def load_weekend_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's mean load on weekdays and on weekends."""
    return seasonality.mean_load_by_day_type(
        read_plant_series(spark, data_dir), PLANT_KEYS
    )


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each plant's mean load into a weekday-by-hour matrix."""
    return seasonality.weekday_hour_matrix(
        read_plant_series(spark, data_dir), PLANT_KEYS
    )


def machine_daily_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's daily load profile to assess the need for per-machine forecasts."""
    return seasonality.normalized_daily_profile(
        machine_series(spark, data_dir), MACHINE_KEYS
    )


def plant_load_acf(spark: SparkSession, data_dir: str, max_lag: int = 200) -> DataFrame:
    """Compute each plant's autocorrelation and confidence band to evaluate lag features."""
    acf = seasonality.autocorrelation(
        read_plant_series(spark, data_dir), PLANT_KEYS, max_lag
    )
    return acf.drop("n_hours")


def plant_load_pacf(spark: SparkSession, data_dir: str, max_lag: int = 50) -> DataFrame:
    """Compute each plant's partial autocorrelation to isolate the contribution of each lag."""
    return seasonality.partial_autocorrelation(
        read_plant_series(spark, data_dir), PLANT_KEYS, max_lag
    )


def machine_seasonality_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's autocorrelation at the forecaster's hourly, daily and weekly lags."""
    return seasonality.screen_lags(machine_series(spark, data_dir), MACHINE_KEYS)


def monthly_energy_cost(
    spark: SparkSession, data_dir: str, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute each machine's monthly energy, cost, carbon emissions and share of plant energy."""
    return monthly_cost(machine_series(spark, data_dir), tariff)


def idle_consumption_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings where a machine drew power while reporting an idle state."""
    return outliers.filter_idle_consumption(read_readings(spark, data_dir))


def iqr_outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose power falls outside their machine's IQR fences."""
    readings = read_readings(spark, data_dir)
    return outliers.filter_outlier_readings(readings, outliers.exact_fences(readings))


def iqr_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count IQR outliers per machine to prioritize machines for anomaly detection."""
    readings = read_readings(spark, data_dir)
    return outliers.count_outliers(readings, outliers.exact_fences(readings))


def approx_iqr_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers like ``iqr_outlier_counts``, using approximate quartiles to reduce shuffle."""
    readings = read_readings(spark, data_dir)
    counts = outliers.count_outliers(readings, outliers.approximate_fences(readings))
    return counts.filter("n_values > 0").drop("n_missing")
