"""DuckDB SQL equivalents of the jobs on saved models, tuning studies and issued forecasts."""

from meterloom.operators.features import FORECAST_FEATURES
from meterloom.plans.inputs_sql import (
    FEATURES_CTES,
    FORECASTS_CTE,
    PLANT_LOAD_CTES,
    finite_sql,
)
from meterloom.plans.loading_sql import DECIMAL_PATTERN, number


def _last_value_sql(entries: str, name: str) -> str:
    return f"([e.value FOR e IN {entries} IF e.name = '{name}'])[-1]"


def _int_param_sql(name: str) -> str:
    return f"{number(_last_value_sql('params', name), '[0-9]+', 'INTEGER')} AS {name}"


def _double_param_sql(name: str) -> str:
    return f"{number(_last_value_sql('params', name), DECIMAL_PATTERN, 'DOUBLE')} AS {name}"


BEST_TRIAL_PER_STUDY = f"""
WITH trials AS (
    SELECT *, {_last_value_sql("metrics", "val_mae")} AS val_mae,
           count(*) OVER (PARTITION BY parent_run_id) AS n_trials
    FROM training_runs WHERE parent_run_id IS NOT NULL)
SELECT parent_run_id AS study_id, run_id, plant_id, val_mae, n_trials,
       count(*) OVER study AS n_qualified,
       {_int_param_sql("n_estimators")}, {_double_param_sql("learning_rate")}, {_int_param_sql("num_leaves")},
       {_int_param_sql("min_child_samples")}, {_double_param_sql("subsample")}, {_double_param_sql("colsample_bytree")}
FROM trials WHERE status = 'FINISHED' AND isfinite(val_mae)
WINDOW study AS (PARTITION BY parent_run_id)
QUALIFY row_number() OVER (study ORDER BY val_mae, run_id) = 1"""

FEATURE_GAIN_RANKING = """
WITH gains AS (
    SELECT run_id, plant_id, feature, sum(gain) AS total_gain, count(*) AS n_splits
    FROM forecaster_nodes WHERE left_node != -1 GROUP BY ALL HAVING total_gain > 0)
SELECT *, total_gain / sum(total_gain) OVER model AS gain_share,
       (row_number() OVER (model ORDER BY total_gain DESC, feature))::INTEGER AS place
FROM gains WINDOW model AS (PARTITION BY run_id) QUALIFY place <= 10"""

_SPLIT_FEATURE_CASES = " ".join(
    f"WHEN '{name}' THEN features.{name}" for name in FORECAST_FEATURES
)

SAVED_MODEL_PREDICTIONS = f"""
WITH RECURSIVE {FEATURES_CTES},
nodes AS (SELECT * FROM forecaster_nodes QUALIFY run_id = max(run_id) OVER (PARTITION BY plant_id)),
walk AS (
    SELECT plant_id, dt, tree_no, node_no
    FROM features JOIN nodes USING (plant_id) WHERE node_no = 0
    UNION ALL
    SELECT plant_id, dt, tree_no,
           if(CASE feature {_SPLIT_FEATURE_CASES} END <= threshold, left_node, right_node)
    FROM walk JOIN nodes USING (plant_id, tree_no, node_no) JOIN features USING (plant_id, dt)
    WHERE left_node != -1)
SELECT plant_id, dt, run_id, hourly_pow, sum(leaf_value) AS prediction,
       hourly_pow - sum(leaf_value) AS residual
FROM walk JOIN nodes USING (plant_id, tree_no, node_no) JOIN features USING (plant_id, dt)
WHERE left_node = -1 GROUP BY plant_id, dt, run_id, hourly_pow"""

FORECAST_REPORT_EXPORT = f"""
WITH {FORECASTS_CTE}
SELECT plant_id, hour_id AS id, hourly_pow, sum(hourly_pow) OVER (PARTITION BY plant_id) AS agg_pow,
       agg_pow * 180 AS may_bill, agg_pow * 0.424 AS may_carbon
FROM newest"""

FORECAST_COST_SUMMARY = f"""
WITH {FORECASTS_CTE},
timed AS (
    SELECT *, date_diff('second', min(issued_at::DATE) OVER (PARTITION BY plant_id, run_id), dt)
               AS lead_seconds
    FROM forecasts)
SELECT plant_id, run_id, count(*) AS n_hours, min(dt) AS first_dt, max(dt) AS last_dt,
       min(hourly_pow) AS min_pow, max(hourly_pow) AS max_pow, sum(hourly_pow) AS agg_pow,
       agg_pow * 180 AS bill, agg_pow * 0.424 AS carbon_kg,
       672 - count(*) FILTER (lead_seconds BETWEEN 0 AND 671 * 3600 AND lead_seconds % 3600 = 0)
           AS n_missing
FROM timed GROUP BY plant_id, run_id"""

_FORECAST_ACTUAL_CTES = f"""{PLANT_LOAD_CTES}, {FORECASTS_CTE},
pairs AS (
    SELECT plant_id, run_id, dt, issued_at, forecasts.hourly_pow AS p, plant_load.hourly_pow AS y
    FROM forecasts JOIN plant_load USING (plant_id, dt))"""

ISSUED_FORECAST_ACCURACY = f"""
WITH {_FORECAST_ACTUAL_CTES}
SELECT plant_id, run_id, count(*) AS n_hours, avg(abs(p - y)) AS mae,
       sqrt(avg(pow(p - y, 2))) AS rmse,
       100 * avg(2 * abs(p - y) / nullif(abs(p) + abs(y), 0)) AS smape
FROM pairs GROUP BY ALL"""

EXPERIMENT_RUN_COMPARISON = f"""
WITH children AS (SELECT parent_run_id AS study, count(*) AS n FROM training_runs GROUP BY ALL),
runs AS (
    SELECT run.run_id, run.plant_id, run_name, status, coalesce(n, 0) AS n_children,
           if(n_children > 0, best.val_mae, {finite_sql(_last_value_sql("metrics", "val_mae"))}) AS val_mae
    FROM training_runs run LEFT JOIN children ON study = run.run_id
    LEFT JOIN ({BEST_TRIAL_PER_STUDY}) best ON study_id = run.run_id
    WHERE parent_run_id IS NULL),
places AS (
    SELECT run_id, row_number() OVER (PARTITION BY plant_id ORDER BY val_mae, run_id) AS place
    FROM runs WHERE status = 'FINISHED' AND val_mae IS NOT NULL)
SELECT run_id, plant_id, run_name, status, n_children AS n_trials, val_mae, place::INTEGER AS place,
       (SELECT count(DISTINCT tree_no) FROM forecaster_nodes WHERE run_id = runs.run_id) AS n_trees,
       coalesce(n_hours, 0) AS n_hours, mae AS forecast_mae, mae / nullif(val_mae, 0) AS error_ratio
FROM runs LEFT JOIN places USING (run_id)
LEFT JOIN ({ISSUED_FORECAST_ACCURACY}) USING (plant_id, run_id)"""

FORECAST_ERROR_BY_LEAD_DAY = f"""
WITH {_FORECAST_ACTUAL_CTES}
SELECT plant_id, (dt::DATE - issued_at::DATE)::INTEGER AS lead_day, count(*) AS n_pairs,
       count(DISTINCT run_id) AS n_runs, avg(abs(p - y)) AS mae,
       sqrt(avg(pow(p - y, 2))) AS rmse, avg(p - y) AS bias
FROM pairs GROUP BY ALL"""

FORECAST_SKILL_OVER_LAST_WEEK = f"""
WITH {_FORECAST_ACTUAL_CTES},
known AS (
    SELECT plant_id, isodow(dt) AS dow, hour(dt) AS hour, dt + INTERVAL 1 HOUR AS ended, hourly_pow
    FROM plant_load)
SELECT pairs.plant_id, run_id, count(*) AS n_hours, avg(abs(hourly_pow - y)) AS baseline_mae,
       avg(abs(p - y)) AS mae, 1 - mae / nullif(baseline_mae, 0) AS skill
FROM pairs JOIN known ON known.plant_id = pairs.plant_id AND dow = isodow(dt) AND hour = hour(dt)
WHERE dt > issued_at AND ended <= issued_at AND ended > issued_at - INTERVAL 7 DAY
GROUP BY pairs.plant_id, run_id"""

HISTORY_WITH_FORECAST = f"""
WITH {PLANT_LOAD_CTES}, {FORECASTS_CTE}
SELECT plant_id, dt, 'actual' AS source, NULL::BIGINT AS run_id, hourly_pow FROM plant_load
UNION ALL
SELECT plant_id, dt, 'forecast', run_id, hourly_pow FROM newest"""
