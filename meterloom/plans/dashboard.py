"""The tables behind a monitoring page, computed from the CSV results alone."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from meterloom.columns import MACHINE_KEYS, PLANT_KEYS
from meterloom.functions.pricing import headline_texts
from meterloom.functions.times import parse_time, timestamp_ntz_literal
from meterloom.operators import detection
from meterloom.operators.energy import priced_report
from meterloom.operators.features import build_feature_table
from meterloom.operators.issued import RUN, newest_forecasts
from meterloom.operators.per_series import repartition_by_series
from meterloom.operators.rollup import roll_up_to_plant
from meterloom.operators.series import filter_before
from meterloom.operators.zscore import with_zscores, zscore_alerts
from meterloom.plans.anomalies import deliver_anomalies
from meterloom.plans.inputs import FORECAST_START, machine_series
from meterloom.sources.export_folder import add_to_catalogue, deliver_exports
from meterloom.sources.reports import (
    FORECAST_REPORT,
    MACHINE_ANOMALIES,
    MACHINE_CONSENSUS,
    PLANT_ANOMALIES,
    Report,
)
from meterloom.sources.results import Results, publish
from meterloom.sources.tables import read_table
from meterloom.stores.machine_panels import MachinePanels
from meterloom.streaming.replay import N_DELIVERIES, in_batches
from meterloom.workspace import checkpoint, run_concurrently, new_temp_path


class Dashboard:
    """One method per panel.

    The machine panels cover the hours before ``until``. A timeline shows the machines labelled
    ``equipment``, or else each plant's most flagged one. If no forest was run for the results,
    its counts are null and the panels that list its alerts raise ``ValueError``. With a
    ``plant_id`` the panels show that plant, and read only its files.
    """

    def __init__(
        self,
        results: Results,
        until: datetime = FORECAST_START,
        equipment: str | None = None,
        plant_id: int | None = None,
    ):
        self._until, self._equipment = until, equipment
        self._read = partial(Report.read, results=results, plant_id=plant_id)
        self._plants = self._read(PLANT_ANOMALIES)
        self._machines = filter_before(self._read(MACHINE_ANOMALIES), until)
        self._agreed = filter_before(self._read(MACHINE_CONSENSUS), until).select(
            *MACHINE_KEYS, "dt"
        )

    def headline(self) -> DataFrame:
        """Per plant with a forecast: its totals, its z-score alert count, and display texts."""
        totals = ("agg_pow", "may_bill", "may_carbon")
        alerts = (
            self.zscore_alerts()
            .groupBy("plant_id")
            .agg(expr("count(*) AS anomaly_count"))
        )
        return (
            self._read(FORECAST_REPORT)
            .select(*RUN, *totals)
            .distinct()
            .join(alerts, "plant_id", "left")
            .fillna({"anomaly_count": 0})
            .withColumns(headline_texts(*totals))
        )

    def forecast_curve(self) -> DataFrame:
        """Each plant's forecast load by hour."""
        report = self._read(FORECAST_REPORT)
        return report.select("plant_id", parse_time("id").alias("dt"), "hourly_pow")

    def plant_timeline(self) -> DataFrame:
        """Every plant hour with both flags, their directions, and the machines that both flag."""
        agreed = self._agreed.groupBy("plant_id", "dt").agg(
            expr("count(*) AS n_machines_both")
        )
        is_covered = (col("dt") < timestamp_ntz_literal(self._until)) & isnotnull(
            "iso_anomaly"
        )
        return (
            detection.with_directions(self._plants, PLANT_KEYS)
            .join(agreed, ["plant_id", "dt"], "left")
            .withColumn(
                "n_machines_both", when(is_covered, expr("ifnull(n_machines_both, 0)"))
            )
        )

    def zscore_alerts(self) -> DataFrame:
        """The plant hours that the z-score flags, as surges and drops."""
        return zscore_alerts(self._plants, PLANT_KEYS)

    def forest_alerts(self) -> DataFrame:
        """The plant hours that the forest flags, as surges and drops."""
        self._require_forests()
        return detection.forest_alerts(self._plants, PLANT_KEYS)

    def direction_matrix(self) -> DataFrame:
        """Each plant's surges and drops, counted by detector."""
        status = "IF(forest_count IS NULL, 'not run', 'run') AS forest_status"
        return detection.direction_matrix(self._plants, PLANT_KEYS).selectExpr(
            "*", status
        )

    def machine_ranking(self) -> DataFrame:
        """Each plant's machines by their number of z-score alerts."""
        return detection.rank_machines(self._machines.filter("zscore_anomaly"))

    def machine_timeline(self) -> DataFrame:
        """The chosen machine's hours with their flags."""
        return detection.machine_timeline(self._machines, self._equipment)

    def consensus_ranking(self) -> DataFrame:
        """Each plant's machines by the number of hours on which the detectors agree."""
        self._require_forests()
        return detection.rank_machines(self._agreed)

    def consensus_timeline(self) -> DataFrame:
        """The chosen machine's hours, with ``both_anomaly`` where the detectors agree."""
        self._require_forests()
        marks = self._agreed.withColumn("both_anomaly", lit(True))
        hours = self._machines.join(marks, [*MACHINE_KEYS, "dt"], "left").fillna(
            {"both_anomaly": False}
        )
        return detection.machine_timeline(hours, self._equipment, flag="both_anomaly")

    def _require_forests(self) -> None:
        if (
            self._plants.filter("iso_anomaly IS NOT NULL").isEmpty()
            and not self._plants.isEmpty()
        ):
            raise ValueError("The isolation forests were not run for these results")


def dashboard_anomaly_panels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    equipment: str | None = None,
) -> DataFrame:
    """Run both detectors, deliver all anomaly panels, and return the plants' timelines."""
    machines = checkpoint(machine_series(spark, data_dir))
    features = build_feature_table(
        repartition_by_series(roll_up_to_plant(machines), PLANT_KEYS), PLANT_KEYS
    )
    with publish(spark, output_dir) as results:
        deliver_anomalies(results, machines, features)
        dashboard = Dashboard(results, equipment=equipment)

        def deliver(panel: Callable[[], DataFrame], order: str) -> None:
            results.write_csv(panel.__name__, panel(), order_by=["plant_id", order])

        run_concurrently(
            spark,
            partial(deliver, dashboard.direction_matrix, "direction"),
            partial(deliver, dashboard.zscore_alerts, "dt"),
            partial(deliver, dashboard.forest_alerts, "dt"),
            partial(deliver, dashboard.consensus_ranking, "place"),
            partial(deliver, dashboard.consensus_timeline, "dt"),
        )
    return Dashboard(results).plant_timeline()


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Renew the dashboard between forecasting runs, and return each plant's headline figures.

    Nothing is fitted: the three results are written from the newest issued forecasts and from the
    z-scores of all readings. The machine ranking and the plant alert list are delivered with them.
    """
    report = priced_report(
        newest_forecasts(read_table(spark, data_dir, "issued_forecasts")), RUN
    )
    machines = checkpoint(machine_series(spark, data_dir))
    plants = with_zscores(
        build_feature_table(roll_up_to_plant(machines), PLANT_KEYS), PLANT_KEYS
    )
    plants = plants.withColumn("iso_anomaly", expr("boolean(NULL)"))
    with publish(spark, output_dir) as results:
        run_concurrently(
            spark,
            partial(FORECAST_REPORT.write, results, report),
            partial(PLANT_ANOMALIES.write, results, plants),
            partial(
                MACHINE_ANOMALIES.write, results, with_zscores(machines, MACHINE_KEYS)
            ),
        )
        dashboard = Dashboard(results)
        results.write_csv("machine_ranking", dashboard.machine_ranking())
        results.write_csv("plant_alerts", dashboard.zscore_alerts())
    return Dashboard(results).headline()


def uploads_to_machine_panels(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    n_deliveries: int = N_DELIVERIES,
) -> DataFrame:
    """Unpack the archived uploads into CSV files in several deliveries, bring the machine panels
    up to date after each, and return what is published in the end.
    """
    panels = MachinePanels(
        spark, store_dir or new_temp_path(spark, "store"), FORECAST_START
    )
    archive = read_table(spark, data_dir, "export_files")
    for delivery in in_batches(archive, col("file_id"), n_deliveries):
        exports_dir = new_temp_path(spark, "exports")
        deliver_exports(delivery, exports_dir)
        add_to_catalogue(delivery, exports_dir)
        panels.apply(exports_dir)
    return panels.read()
