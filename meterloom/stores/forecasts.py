"""Upsert overlapping forecasts to maintain one current value per plant and hour."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import dense_rank, desc, expr

from meterloom.columns import PLANT_KEYS
from meterloom.operators.issued import forecast_rows
from meterloom.stores.hourly import PLANT_HOUR, weekly_table


class CurrentForecasts:
    """Forecasts from the two latest runs per plant and hour, regardless of arrival order."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self._table = weekly_table(
            spark,
            f"{store_dir}/current_forecasts",
            f"{PLANT_HOUR}, run_id bigint, hourly_pow double, "
            "previous_run_id bigint, previous_pow double",
            PLANT_KEYS,
        )

    def apply(self, issued_forecasts: DataFrame) -> None:
        self._table.merge(
            forecast_rows(issued_forecasts).drop("issued_at"), _get_latest_two_runs
        )

    def read(self) -> DataFrame:
        return self._table.read()


def _get_latest_two_runs(df: DataFrame) -> DataFrame:
    latest_run_window = Window.partitionBy("plant_id", "dt").orderBy(desc("run"))
    unpivot_sql = (
        "stack(2, run_id, hourly_pow, previous_run_id, previous_pow) AS (run, value)"
    )
    return (
        df.selectExpr("plant_id", "dt", unpivot_sql)
        .filter("run IS NOT NULL")
        .withColumn("place", dense_rank().over(latest_run_window))
        .filter("place <= 2")
        .groupBy("plant_id", "dt")
        .agg(
            expr("max(run) AS run_id"),
            expr("max_by(value, run) AS hourly_pow"),
            expr("max(run) FILTER (WHERE place = 2) AS previous_run_id"),
            expr("max(value) FILTER (WHERE place = 2) AS previous_pow"),
        )
    )
