"""DuckDB batch queries for the final state of the streaming tables after all input is processed."""

from meterloom.plans.inputs_sql import (
    FORECASTS_CTE,
    PLANT_LOAD_CTES,
    TIMED_READINGS_CTES,
    ZSCORES_CTES,
)
from meterloom.plans.loading_sql import PARSED_LINES_CTES
from meterloom.plans.preparation_sql import PLANT_HOURLY_LOAD

STREAM_MACHINE_HOURLY_LOAD = f"""
WITH {TIMED_READINGS_CTES}
SELECT plant_id, equipment, dt, avg(power) AS hourly_pow, count(*) AS n_readings,
       max(power) AS peak_power
FROM usable GROUP BY ALL"""

STREAM_PLANT_HOURLY_LOAD = PLANT_HOURLY_LOAD

STREAM_FORECAST_TRACKING = f"""
WITH {PLANT_LOAD_CTES}, {FORECASTS_CTE},
in_force AS (
    SELECT plant_id, dt, run_id, hourly_pow AS forecast_pow FROM forecasts WHERE issued_at <= dt
    QUALIFY run_id = max(run_id) OVER (PARTITION BY plant_id, dt))
SELECT *, hourly_pow - forecast_pow AS deviation
FROM plant_load LEFT JOIN in_force USING (plant_id, dt)"""

STREAM_MACHINE_ZSCORE_ALERTS = f"""
WITH {ZSCORES_CTES}
SELECT plant_id, equipment, dt, hourly_pow, z_score,
       CASE WHEN z_score > 0 THEN 'surge' ELSE 'drop' END AS direction
FROM machine_z WHERE zscore_anomaly"""

STREAM_READING_DEDUP = f"""
WITH {TIMED_READINGS_CTES}
SELECT plant_id, received_at::DATE AS arrival_date, count(*) AS n_messages,
       count(power) AS n_values, sum(power) AS power_sum
FROM (SELECT DISTINCT reading_id, plant_id, received_at, power FROM timed) GROUP BY ALL"""

STREAM_EXPORT_INGEST = f"""
WITH {PARSED_LINES_CTES}
SELECT plant_id, coalesce(reason, 'accepted') AS outcome, count(*) AS n_lines,
       count(DISTINCT file_id) AS n_files, sum(active_power) FILTER (reason IS NULL) AS power_sum
FROM parsed GROUP BY ALL"""
