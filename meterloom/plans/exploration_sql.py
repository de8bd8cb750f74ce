"""DuckDB SQL for the exploratory analysis job's per-plant summary."""

from meterloom.plans.inputs_sql import PLANT_LOAD_CTES
from meterloom.plans.profiling_sql import (
    IDLE_CONSUMPTION_READINGS,
    IQR_OUTLIER_READINGS,
    LOAD_BY_HOUR_OF_DAY,
    PLANT_LOAD_ACF,
    POWER_CORRELATION_RANKING,
)

EXPLORATION_REPORT = f"""
WITH {PLANT_LOAD_CTES},
loads AS (
    SELECT plant_id, count(*) AS n_hours, avg(hourly_pow) AS mean_load,
           avg(hourly_pow) FILTER (isodow(dt) > 5) - avg(hourly_pow) FILTER (isodow(dt) <= 5)
               AS weekend_gap
    FROM plant_load GROUP BY ALL),
machines AS (
    SELECT plant_id, count(DISTINCT equipment) AS n_machines FROM machine_load GROUP BY ALL),
swings AS (
    SELECT plant_id, max(mean_load) - min(mean_load) AS hour_swing
    FROM ({LOAD_BY_HOUR_OF_DAY}) GROUP BY ALL),
cycles AS (
    SELECT plant_id, max(acf) FILTER (lag_rows = 24) AS acf_24,
           max(acf) FILTER (lag_rows = 168) AS acf_168
    FROM ({PLANT_LOAD_ACF}) GROUP BY ALL),
idle AS (SELECT plant_id, count(*) AS n_idle FROM ({IDLE_CONSUMPTION_READINGS}) GROUP BY ALL),
outliers AS (SELECT plant_id, count(*) AS n_outliers FROM ({IQR_OUTLIER_READINGS}) GROUP BY ALL),
sensors AS (
    SELECT plant_id, arg_min(measure, place) AS top_sensor, arg_min(correlation, place) AS top_corr
    FROM ({POWER_CORRELATION_RANKING})
    WHERE measure != 'active_power' AND correlation IS NOT NULL GROUP BY ALL)
SELECT plant_id, n_hours, mean_load, n_machines, hour_swing, weekend_gap, acf_24, acf_168,
       coalesce(n_idle, 0) AS n_idle, coalesce(n_outliers, 0) AS n_iqr_outliers,
       top_sensor, top_corr
FROM loads JOIN machines USING (plant_id) JOIN swings USING (plant_id)
LEFT JOIN cycles USING (plant_id) LEFT JOIN idle USING (plant_id)
LEFT JOIN outliers USING (plant_id) LEFT JOIN sensors USING (plant_id)"""
