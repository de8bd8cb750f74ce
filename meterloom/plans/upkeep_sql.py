"""Single-pass DuckDB SQL for the expected contents of the stored tables after a backfill."""

from meterloom.plans.inputs_sql import FORECASTS_CTE, TIMED_READINGS_CTES, finite_sql
from meterloom.plans.loading_sql import PARSED_LINES_CTES
from meterloom.plans.preparation_sql import PLANT_HOURLY_LOAD

NIGHTLY_HOURLY_REFRESH = f"""
WITH {TIMED_READINGS_CTES}
SELECT plant_id, equipment, dt, avg(power) AS hourly_pow, count(*) AS n_readings,
       max(received_at) AS last_received_at
FROM usable GROUP BY ALL"""

NIGHTLY_LOAD_FROM_ARRIVALS = PLANT_HOURLY_LOAD

READINGS_CORRECTION_UPSERT = f"""
WITH {TIMED_READINGS_CTES}
SELECT plant_id, equipment, reading_time, reading_id, received_at, operation,
       power AS active_power, count(DISTINCT reading_id) OVER measurement AS n_versions
FROM usable
WINDOW measurement AS (PARTITION BY plant_id, equipment, reading_time)
QUALIFY row_number() OVER (measurement ORDER BY received_at DESC, reading_id DESC) = 1"""

EXPORT_REUPLOAD_MERGE = f"""
WITH {PARSED_LINES_CTES},
current_uploads AS (
    SELECT plant_id, file_name, file_id, count(*) OVER same_file AS n_uploads
    FROM export_files
    WINDOW same_file AS (PARTITION BY plant_id, file_name)
    QUALIFY row_number() OVER (same_file ORDER BY uploaded_at DESC, file_id DESC) = 1)
SELECT plant_id, file_name, file_id, n_uploads, count(line_no) AS n_rows,
       min(reading_time) AS first_time, max(reading_time) AS last_time,
       avg(active_power) AS mean_power
FROM current_uploads LEFT JOIN accepted USING (plant_id, file_id) GROUP BY ALL"""

NEWEST_FORECAST_UPSERT = f"""
WITH {FORECASTS_CTE}
SELECT plant_id, dt, run_id, hourly_pow, lead(hourly_pow) OVER newest_first AS previous_pow
FROM forecasts
WINDOW newest_first AS (PARTITION BY plant_id, dt ORDER BY run_id DESC)
QUALIFY row_number() OVER newest_first = 1"""

RUN_LOG_APPEND = f"""
WITH entries AS (
    SELECT run_id, 'param' AS kind, entry.name AS name, position,
           entry.value AS text_value, NULL AS number_value
    FROM (SELECT run_id, unnest(params) AS entry, generate_subscripts(params, 1) AS position
          FROM training_runs)
    UNION ALL
    SELECT run_id, 'metric', entry.name, position, NULL, {finite_sql("entry.value")}
    FROM (SELECT run_id, unnest(metrics) AS entry, generate_subscripts(metrics, 1) AS position
          FROM training_runs))
SELECT run_id, kind, name, parent_run_id, plant_id, status, text_value, number_value
FROM entries JOIN training_runs USING (run_id)
WHERE name IS NOT NULL
QUALIFY position = max(position) OVER (PARTITION BY run_id, kind, name)"""
