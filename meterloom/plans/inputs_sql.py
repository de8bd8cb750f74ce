"""Common table expressions and helpers shared by the DuckDB queries."""


def parse_packed_time_sql(expr: str) -> str:
    """Build SQL that parses a yyyyMMddHHmmss string, yielding null unless it round-trips."""
    parsed = f"try_strptime({expr}, '%Y%m%d%H%M%S')"
    return f"CASE WHEN strftime({parsed}, '%Y%m%d%H%M%S') = {expr} THEN {parsed} END"


def finite_sql(expr: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def zscores_sql(table: str, keys: str, window_size: int = 24) -> str:
    """Build a query that adds rolling statistics, a z-score and an anomaly flag to each series."""
    return f"""
    SELECT *, coalesce(abs(z_score) > 2.5, false) AS zscore_anomaly
    FROM (
        SELECT {keys}, dt, hourly_pow,
               avg(hourly_pow) OVER frame AS rolling_mean,
               CASE WHEN count(hourly_pow) OVER frame < 2 THEN NULL
                    WHEN min(hourly_pow) OVER frame = max(hourly_pow) OVER frame THEN 0
                    ELSE stddev_samp(hourly_pow) OVER frame END AS rolling_std,
               (hourly_pow - rolling_mean) / nullif(rolling_std, 0) AS z_score
        FROM {table}
        WINDOW frame AS (PARTITION BY {keys} ORDER BY dt ROWS {window_size - 1} PRECEDING))"""


TIMED_READINGS_CTES = f"""
timed AS (
    SELECT *, {parse_packed_time_sql("local_time::VARCHAR")} AS reading_time,
           {finite_sql("active_power")} AS power
    FROM readings),
usable AS (
    SELECT *, date_trunc('hour', reading_time) AS dt
    FROM timed WHERE equipment IS NOT NULL AND reading_time IS NOT NULL)"""

MACHINE_LOAD_CTES = f"""{TIMED_READINGS_CTES},
machine_load AS (
    SELECT plant_id, equipment, dt, avg(power) AS hourly_pow FROM usable GROUP BY ALL)"""

PLANT_LOAD_CTES = f"""{MACHINE_LOAD_CTES},
plant_load AS (
    SELECT plant_id, dt, coalesce(fsum(hourly_pow), 0) AS hourly_pow
    FROM machine_load GROUP BY ALL)"""

CYCLICAL_HOUR_SQL = """hour(dt)::INTEGER AS hour,
    sin(2 * pi() * hour(dt) / 24) AS hour_sin, cos(2 * pi() * hour(dt) / 24) AS hour_cos"""

FEATURES_CTES = f"""{PLANT_LOAD_CTES},
features AS (
    SELECT plant_id, dt, hourly_pow, {CYCLICAL_HOUR_SQL},
           lag(hourly_pow, 1) OVER series AS lag_1,
           lag(hourly_pow, 24) OVER series AS lag_24,
           lag(hourly_pow, 168) OVER series AS lag_168,
           avg(hourly_pow) OVER last_day AS rolling_mean_24,
           stddev_samp(hourly_pow) OVER last_day AS rolling_std_24,
           avg(hourly_pow) OVER last_week AS rolling_mean_168
    FROM plant_load
    WINDOW series AS (PARTITION BY plant_id ORDER BY dt),
           last_day AS (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
           last_week AS (series ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
    QUALIFY row_number() OVER series > 168)"""

ZSCORES_CTES = f"""{FEATURES_CTES},
plant_z AS ({zscores_sql("features", "plant_id")}),
machine_z AS ({zscores_sql("machine_load", "plant_id, equipment")})"""

FORECASTS_CTE = """
forecasts AS (
    SELECT DISTINCT *, try_strptime(hour_id, '%Y-%m-%d %H:%M:%S') AS dt
    FROM issued_forecasts
    WHERE isfinite(hourly_pow) AND strftime(dt, '%Y-%m-%d %H:%M:%S') = hour_id),
newest AS (SELECT * FROM forecasts QUALIFY run_id = max(run_id) OVER (PARTITION BY plant_id))"""
