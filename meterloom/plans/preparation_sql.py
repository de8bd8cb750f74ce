"""DuckDB SQL equivalents of the preparation jobs."""

from meterloom.columns import COVARIATES
from meterloom.plans.inputs_sql import (
    CYCLICAL_HOUR_SQL,
    FEATURES_CTES,
    MACHINE_LOAD_CTES,
    PLANT_LOAD_CTES,
    TIMED_READINGS_CTES,
    finite_sql,
)

MACHINE_HOURLY_LOAD = f"""
WITH {TIMED_READINGS_CTES}
SELECT plant_id, equipment, dt, avg(power) AS hourly_pow,
       count(*) AS n_readings, count(power) AS n_values
FROM usable GROUP BY ALL"""

PLANT_HOURLY_LOAD = f"""
WITH {MACHINE_LOAD_CTES}
SELECT plant_id, dt, coalesce(sum(hourly_pow), 0) AS hourly_pow, count(hourly_pow) AS n_machines
FROM machine_load GROUP BY ALL"""

_COVARIATE_MEANS_SQL = ", ".join(
    f"avg({finite_sql(name)}) AS {name}" for name in COVARIATES
)

MACHINE_HOURLY_SENSORS = f"""
WITH {TIMED_READINGS_CTES}
SELECT plant_id, equipment, dt, avg(power) AS hourly_pow, {_COVARIATE_MEANS_SQL}
FROM usable GROUP BY ALL"""

PLANT_HOURLY_SENSORS = f"""
SELECT plant_id, dt, coalesce(sum(hourly_pow), 0) AS hourly_pow, {_COVARIATE_MEANS_SQL}, {CYCLICAL_HOUR_SQL}
FROM ({MACHINE_HOURLY_SENSORS}) GROUP BY plant_id, dt"""

PLANT_LOAD_PREVIEW = f"""
WITH {PLANT_LOAD_CTES}
SELECT plant_id, (row_number() OVER (PARTITION BY plant_id ORDER BY dt))::INTEGER AS row_no,
       dt, hourly_pow
FROM plant_load QUALIFY row_no <= 10"""

PLANT_FEATURE_TABLE = f"WITH {FEATURES_CTES} SELECT * FROM features"

MACHINE_FEATURE_TABLE = f"""
WITH {MACHINE_LOAD_CTES}
SELECT *, lag(hourly_pow, 1) OVER series AS lag_1, lag(hourly_pow, 24) OVER series AS lag_24,
       CASE WHEN count(hourly_pow) OVER last_day = 24
            THEN avg(hourly_pow) OVER last_day END AS rolling_mean_24,
       hourly_pow + lag_1 + lag_24 + rolling_mean_24 IS NOT NULL AS is_complete
FROM machine_load
WINDOW series AS (PARTITION BY plant_id, equipment ORDER BY dt),
       last_day AS (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)"""


def _lagged_load_sql(hours: int) -> str:
    return f"""(
        SELECT past.hourly_pow FROM machine_load past
        WHERE past.plant_id = m.plant_id AND past.equipment = m.equipment
          AND past.dt = m.dt - INTERVAL {hours} HOUR) AS load_{hours}h"""


CLOCK_LAG_LOOKUP = f"""
WITH {MACHINE_LOAD_CTES}
SELECT *, {_lagged_load_sql(1)}, {_lagged_load_sql(24)}, {_lagged_load_sql(168)} FROM machine_load m"""

FORECAST_START_FEATURES = f"""
WITH {FEATURES_CTES},
history AS (
    SELECT plant_id, TIMESTAMP '2025-05-01' AS dt, hourly_pow,
           date_diff('hour', features.dt, TIMESTAMP '2025-05-01') AS age,
           row_number() OVER (PARTITION BY plant_id ORDER BY features.dt DESC) AS back
    FROM features WHERE features.dt < TIMESTAMP '2025-05-01')
SELECT plant_id, dt, count(*) AS n_history, {CYCLICAL_HOUR_SQL},
       max(hourly_pow) FILTER (age = 1) AS lag_1,
       max(hourly_pow) FILTER (age = 24) AS lag_24,
       max(hourly_pow) FILTER (age = 168) AS lag_168,
       avg(hourly_pow) FILTER (back <= 24) AS rolling_mean_24,
       stddev_samp(hourly_pow) FILTER (back <= 24) AS rolling_std_24,
       avg(hourly_pow) FILTER (back <= 168) AS rolling_mean_168
FROM history GROUP BY plant_id, dt"""

TRAIN_HOLDOUT_SPLIT = f"""
WITH {FEATURES_CTES}
SELECT plant_id, CASE WHEN dt < TIMESTAMP '2025-04-01' THEN 'train' ELSE 'holdout' END AS split,
       count(*) AS n_rows, min(dt) AS first_dt, max(dt) AS last_dt, avg(hourly_pow) AS mean_load
FROM features GROUP BY ALL"""

EXPANDING_FOLDS = f"""
WITH {FEATURES_CTES},
numbered AS (
    SELECT plant_id, dt, hourly_pow, count(*) OVER (PARTITION BY plant_id) AS n,
           row_number() OVER (PARTITION BY plant_id ORDER BY dt) - 1 AS row_no
    FROM features)
SELECT plant_id, fold, dt, row_no,
       CASE WHEN row_no < n - (3 - fold) * (n // 4) THEN 'train' ELSE 'validate' END AS role,
       hourly_pow
FROM (SELECT *, unnest([0, 1, 2]) AS fold FROM numbered)
WHERE n >= 4 AND row_no < n - (2 - fold) * (n // 4)"""
