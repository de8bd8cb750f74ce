"""DuckDB SQL equivalents of the profiling jobs."""

from meterloom.columns import MEASURES
from meterloom.plans.inputs_sql import (
    MACHINE_LOAD_CTES,
    PLANT_LOAD_CTES,
    TIMED_READINGS_CTES,
    finite_sql,
)

READINGS_OVERVIEW = f"""
WITH {TIMED_READINGS_CTES}
SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE readings))::INTEGER AS n_columns,
       count(DISTINCT reading_id) AS n_messages, count(DISTINCT plant_id) AS n_plants,
       count(DISTINCT (plant_id, equipment)) FILTER (equipment IS NOT NULL) AS n_machines,
       count(DISTINCT equipment) AS n_labels, count(*) - count(reading_time) AS n_invalid_times,
       min(reading_time) AS first_time, max(reading_time) AS last_time
FROM timed"""

MISSING_VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name,
               count(*) - count({finite_sql(name) if name in MEASURES else name}) AS n_missing,
               count(*) AS n_rows
        FROM readings"""
    for name in (
        "reading_id",
        "plant_id",
        "equipment",
        "local_time",
        "operation",
        "received_at",
    )
    + MEASURES
)

OPERATION_VALUE_COUNTS = """
SELECT operation, count(*) AS n_rows,
       (row_number() OVER (ORDER BY count(*) DESC, operation))::INTEGER AS place
FROM readings WHERE operation IS NOT NULL GROUP BY operation"""

POWER_DISTRIBUTION = f"""
WITH {TIMED_READINGS_CTES}
SELECT count(power) AS n_values, avg(power) AS mean_power, stddev_samp(power) AS std_power,
       min(power) AS min_power, quantile_cont(power, 0.25) AS q1, quantile_cont(power, 0.5) AS q2,
       quantile_cont(power, 0.75) AS q3, max(power) AS max_power
FROM timed"""

MACHINE_POWER_STATS = f"""
WITH {TIMED_READINGS_CTES}
SELECT plant_id, equipment, count(power) AS n_values, avg(power) AS mean_power,
       stddev_samp(power) AS std_power, min(power) AS min_power, max(power) AS max_power,
       (row_number() OVER (
           PARTITION BY plant_id ORDER BY avg(power) DESC NULLS LAST, equipment))::INTEGER AS place
FROM timed WHERE equipment IS NOT NULL GROUP BY plant_id, equipment"""


def _correlation_sql(a: str, b: str) -> str:
    finite_filter = f"FILTER (isfinite({a}) AND isfinite({b}))"
    return f"count(*) {finite_filter} AS n_pairs, {finite_sql(f'corr({a}, {b}) {finite_filter}')} AS correlation"


SENSOR_CORRELATION_MATRIX = " UNION ALL ".join(
    f"SELECT '{a}' AS measure_a, '{b}' AS measure_b, {_correlation_sql(a, b)} FROM readings"
    for a in MEASURES
    for b in MEASURES
)

_POWER_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT plant_id, '{name}' AS measure, {_correlation_sql(name, "active_power")}
        FROM readings GROUP BY plant_id""" for name in MEASURES
)

POWER_CORRELATION_RANKING = f"""
SELECT *, (row_number() OVER (
    PARTITION BY plant_id
    ORDER BY round(correlation, 9) DESC NULLS LAST, measure))::INTEGER AS place
FROM ({_POWER_CORRELATIONS_SQL})"""

MACHINE_REPORTING_GAPS = f"""
WITH {MACHINE_LOAD_CTES},
gaps AS (
    SELECT plant_id, equipment,
           lag(dt) OVER (PARTITION BY plant_id, equipment ORDER BY dt) + INTERVAL 1 HOUR
               AS gap_start,
           dt - INTERVAL 1 HOUR AS gap_end
    FROM machine_load WHERE hourly_pow IS NOT NULL)
SELECT *, date_diff('hour', gap_start, gap_end) + 1 AS n_hours,
       (SELECT count(*) FROM machine_load m
        WHERE m.plant_id = gaps.plant_id AND m.equipment = gaps.equipment
          AND m.dt BETWEEN gap_start AND gap_end) AS n_null_hours
FROM gaps WHERE gap_start <= gap_end"""


def _seasonal_profile_sql(group_expr: str) -> str:
    return f"""
    WITH {PLANT_LOAD_CTES}
    SELECT plant_id, {group_expr}, count(*) AS n_hours, avg(hourly_pow) AS mean_load
    FROM plant_load GROUP BY ALL"""


LOAD_BY_HOUR_OF_DAY = _seasonal_profile_sql("hour(dt)::INTEGER AS hour")
LOAD_BY_WEEKDAY = _seasonal_profile_sql("(isodow(dt) - 1)::INTEGER AS dow")
LOAD_WEEKEND_CONTRAST = _seasonal_profile_sql("(isodow(dt) > 5)::INTEGER AS is_weekend")

WEEKDAY_HOUR_HEATMAP = f"""
WITH {PLANT_LOAD_CTES}
SELECT plant_id, (isodow(dt) - 1)::INTEGER AS dow,
       {", ".join(f"avg(hourly_pow) FILTER (hour(dt) = {h}) AS h{h:02d}" for h in range(24))}
FROM plant_load GROUP BY ALL"""

MACHINE_DAILY_SHAPE = f"""
WITH {MACHINE_LOAD_CTES},
loads AS (
    SELECT *, avg(hourly_pow) OVER (PARTITION BY plant_id, equipment) AS overall
    FROM machine_load WHERE hourly_pow IS NOT NULL)
SELECT plant_id, equipment, hour(dt)::INTEGER AS hour, count(*) AS n_hours,
       avg(hourly_pow) AS mean_load, avg(hourly_pow) / nullif(max(overall), 0) AS relative_load
FROM loads GROUP BY ALL"""

_ACF_CTES = f"""{PLANT_LOAD_CTES},
centred AS (
    SELECT plant_id, count(*) OVER plant AS n, row_number() OVER (plant ORDER BY dt) AS t,
           hourly_pow - avg(hourly_pow) OVER plant AS d
    FROM plant_load WINDOW plant AS (PARTITION BY plant_id)
    QUALIFY min(hourly_pow) OVER plant < max(hourly_pow) OVER plant),
products AS (
    SELECT a.plant_id, a.n, a.k::INTEGER AS lag_rows, sum(a.d * b.d) AS product
    FROM (SELECT *, unnest(range(201)) AS k FROM centred) a
    JOIN centred b ON b.plant_id = a.plant_id AND b.t = a.t - a.k
    GROUP BY ALL),
acf AS (
    SELECT *, product / first(product) OVER (PARTITION BY plant_id ORDER BY lag_rows) AS acf
    FROM products)"""

PLANT_LOAD_ACF = f"""
WITH {_ACF_CTES}
SELECT plant_id, lag_rows, acf,
       CASE WHEN lag_rows = 0 THEN 0 ELSE 1.96 * sqrt(
           (1 + 2 * coalesce(sum(acf * acf) FILTER (lag_rows > 0) OVER earlier, 0)) / n) END AS band
FROM acf
WINDOW earlier AS (
    PARTITION BY plant_id ORDER BY lag_rows ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

MACHINE_SEASONALITY_SCREEN = f"""
WITH {MACHINE_LOAD_CTES},
centred AS (
    SELECT *, hourly_pow - avg(hourly_pow) OVER (PARTITION BY plant_id, equipment) AS d
    FROM machine_load WHERE hourly_pow IS NOT NULL),
lagged AS (
    SELECT *, d * lag(d, 1) OVER series AS p1, d * lag(d, 24) OVER series AS p24,
           d * lag(d, 168) OVER series AS p168
    FROM centred WINDOW series AS (PARTITION BY plant_id, equipment ORDER BY dt)),
sums AS (
    SELECT plant_id, equipment, count(*) AS n_hours, sum(p1) AS p1, sum(p24) AS p24,
           sum(p168) AS p168, CASE WHEN min(hourly_pow) < max(hourly_pow) THEN sum(d * d) END AS p0
    FROM lagged GROUP BY ALL)
SELECT plant_id, equipment, n_hours, p1 / p0 AS acf_1, p24 / p0 AS acf_24, p168 / p0 AS acf_168,
       1.96 / sqrt(n_hours) AS band
FROM sums"""

MONTHLY_ENERGY_COST = f"""
WITH {MACHINE_LOAD_CTES},
months AS (
    SELECT plant_id, equipment, date_trunc('month', dt)::DATE AS month_start,
           count(*) AS n_hours, sum(hourly_pow) AS energy_kwh
    FROM machine_load WHERE hourly_pow IS NOT NULL GROUP BY ALL)
SELECT *, energy_kwh * 180 AS bill, energy_kwh * 0.424 AS carbon_kg,
       energy_kwh / nullif(sum(energy_kwh) OVER (PARTITION BY plant_id, month_start), 0)
           AS plant_share
FROM months"""

IDLE_CONSUMPTION_READINGS = f"""
WITH {TIMED_READINGS_CTES}
SELECT reading_id, plant_id, equipment, reading_time, active_power
FROM timed WHERE operation = 0 AND power > 0"""

_FENCES_CTES = f"""{TIMED_READINGS_CTES},
fences AS (
    SELECT plant_id, equipment, quantile_cont(power, 0.25) AS q1, quantile_cont(power, 0.75) AS q3,
           q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
    FROM timed GROUP BY plant_id, equipment),
fenced AS (
    SELECT *, power < lower_fence OR power > upper_fence AS is_outlier
    FROM timed JOIN fences USING (plant_id, equipment))"""

IQR_OUTLIER_READINGS = f"""
WITH {_FENCES_CTES}
SELECT reading_id, plant_id, equipment, reading_time, active_power, lower_fence, upper_fence
FROM fenced WHERE is_outlier"""

IQR_OUTLIER_COUNTS = f"""
WITH {_FENCES_CTES}
SELECT plant_id, equipment, count(power) AS n_values, count(*) - count(power) AS n_missing,
       q1, q3, lower_fence, upper_fence, count(*) FILTER (is_outlier) AS n_outliers
FROM fenced GROUP BY ALL"""
