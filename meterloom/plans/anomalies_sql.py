"""DuckDB reference queries for the anomaly jobs that do not fit a model."""

from meterloom.plans.inputs_sql import (
    MACHINE_LOAD_CTES,
    PLANT_LOAD_CTES,
    ZSCORES_CTES,
    zscores_sql,
)

_DIRECTION_SQL = "CASE WHEN z_score > 0 THEN 'surge' ELSE 'drop' END"

PLANT_ZSCORE_FLAGS = f"WITH {PLANT_LOAD_CTES} {zscores_sql('plant_load', 'plant_id')}"

PLANT_ZSCORE_ALERTS = f"""
WITH {ZSCORES_CTES}
SELECT plant_id, dt, hourly_pow, z_score, {_DIRECTION_SQL} AS direction
FROM plant_z WHERE zscore_anomaly"""

MACHINE_ANOMALY_REPORT = f"WITH {ZSCORES_CTES} SELECT * FROM machine_z"

_RANKING_CTES = f"""{ZSCORES_CTES},
shown AS (SELECT * FROM machine_z WHERE dt < TIMESTAMP '2025-05-01'),
ranking AS (
    SELECT plant_id, equipment, count(*) AS anomaly_count,
           (row_number() OVER (PARTITION BY plant_id ORDER BY count(*) DESC, equipment))::INTEGER
               AS place
    FROM shown WHERE zscore_anomaly GROUP BY plant_id, equipment)"""

MACHINE_ANOMALY_RANKING = f"WITH {_RANKING_CTES} SELECT * FROM ranking"

TOP_MACHINE_TIMELINE = f"""
WITH {_RANKING_CTES}
SELECT plant_id, equipment, dt, hourly_pow, z_score, zscore_anomaly
FROM shown JOIN ranking USING (plant_id, equipment) WHERE place = 1"""

MACHINE_ANOMALY_EPISODES = f"""
WITH {ZSCORES_CTES},
alerts AS (SELECT *, {_DIRECTION_SQL} AS direction FROM machine_z WHERE zscore_anomaly),
starts AS (
    SELECT *, CASE WHEN lag(dt) OVER series = dt - INTERVAL 1 HOUR
                    AND lag(direction) OVER series = direction THEN NULL ELSE dt END AS begins
    FROM alerts WINDOW series AS (PARTITION BY plant_id, equipment ORDER BY dt))
SELECT plant_id, equipment, start_dt, max(dt) AS end_dt, direction, count(*) AS n_hours,
       arg_max(z_score, abs(z_score)) AS peak_z
FROM (SELECT *, max(begins) OVER (PARTITION BY plant_id, equipment ORDER BY dt) AS start_dt
      FROM starts)
GROUP BY ALL"""

_WINDOW_SWEEP_SQL = " UNION ALL ".join(
    f"SELECT *, {n} AS window_rows FROM ({zscores_sql('machine_load', 'plant_id, equipment', n)})"
    for n in (12, 24, 168)
)

ZSCORE_SETTING_SWEEP = f"""
WITH {MACHINE_LOAD_CTES}
SELECT plant_id, window_rows, threshold, count(*) AS n_hours,
       count(*) FILTER (abs(z_score) > threshold) AS n_flagged,
       count(DISTINCT equipment) FILTER (abs(z_score) > threshold) AS n_machines_flagged
FROM (SELECT *, unnest([2, 2.5, 3]::DOUBLE[]) AS threshold FROM ({_WINDOW_SWEEP_SQL}))
GROUP BY plant_id, window_rows, threshold"""

PLANT_ALERT_ATTRIBUTION = f"""
WITH {ZSCORES_CTES}
SELECT p.plant_id, p.dt, p.z_score,
       CASE WHEN p.z_score > 0 THEN 'surge' ELSE 'drop' END AS direction,
       m.equipment, m.hourly_pow - m.rolling_mean AS deviation,
       count(m.equipment) OVER alert AS n_candidates,
       count(*) FILTER (m.zscore_anomaly) OVER alert AS n_flagged
FROM plant_z p
LEFT JOIN machine_z m ON m.plant_id = p.plant_id AND m.dt = p.dt AND m.hourly_pow IS NOT NULL
WHERE p.zscore_anomaly
WINDOW alert AS (PARTITION BY p.plant_id, p.dt)
QUALIFY row_number() OVER (
    alert ORDER BY round(sign(p.z_score) * deviation, 6) DESC, m.equipment) = 1"""


def _expected_path_length_sql(n: str) -> str:
    return f"""CASE WHEN {n} <= 2 THEN {n} - 1
        ELSE 2 * (ln({n} - 1) + 0.5772156649015329) - 2 * ({n} - 1) / {n} END"""


_FOREST_FLAGS_CTES = f"""RECURSIVE {ZSCORES_CTES},
nodes AS (SELECT * FROM forest_nodes QUALIFY run_id = max(run_id) OVER (PARTITION BY plant_id)),
walk AS (
    SELECT plant_id, dt, tree_no, 0 AS node_no, 0 AS moves, n_rows AS sample_size
    FROM features JOIN nodes USING (plant_id) WHERE nodes.node_no = 0
    UNION ALL
    SELECT plant_id, dt, tree_no,
           CASE WHEN CASE feature WHEN 'hourly_pow' THEN hourly_pow WHEN 'lag_1' THEN lag_1
                                  WHEN 'lag_24' THEN lag_24 ELSE rolling_mean_24 END <= threshold
                THEN left_node ELSE right_node END,
           moves + 1, sample_size
    FROM walk JOIN nodes USING (plant_id, tree_no, node_no) JOIN features USING (plant_id, dt)
    WHERE left_node != -1),
scores AS (
    SELECT plant_id, dt, run_id,
           round(pow(2, -avg(moves + {_expected_path_length_sql("n_rows")})
                        / max({_expected_path_length_sql("sample_size")})), 9) AS iso_score
    FROM walk JOIN nodes USING (plant_id, tree_no, node_no) WHERE left_node = -1 GROUP BY ALL),
flags AS (
    SELECT *, iso_score > quantile_cont(iso_score, 0.99) OVER plant + 1e-13 AS iso_anomaly,
           avg(hourly_pow) OVER plant AS mean_load,
           CASE WHEN hourly_pow > mean_load THEN 'surge' ELSE 'drop' END AS forest_direction
    FROM scores JOIN plant_z USING (plant_id, dt) WINDOW plant AS (PARTITION BY plant_id))"""

SAVED_FOREST_SCORES = f"""
WITH {_FOREST_FLAGS_CTES}
SELECT plant_id, dt, run_id, hourly_pow, iso_score, iso_anomaly FROM flags"""

FOREST_ALERT_DIRECTIONS = f"""
WITH {_FOREST_FLAGS_CTES}
SELECT plant_id, dt, hourly_pow, mean_load, forest_direction AS direction
FROM flags WHERE iso_anomaly"""

ANOMALY_DIRECTION_MATRIX = f"""
WITH {_FOREST_FLAGS_CTES}
SELECT plant_id, direction,
       count(*) FILTER (zscore_anomaly AND direction IN ({_DIRECTION_SQL}, 'total')) AS z_count,
       count(*) FILTER (iso_anomaly AND direction IN (forest_direction, 'total')) AS forest_count,
       count(*) FILTER (zscore_anomaly AND iso_anomaly AND direction IN ({_DIRECTION_SQL}, 'total'))
           AS both_count
FROM (SELECT *, unnest(['surge', 'drop', 'total']) AS direction FROM flags)
GROUP BY plant_id, direction"""
