"""DuckDB SQL equivalent of the run leaderboard, computed directly from the archived runs."""

from meterloom.plans.inputs_sql import finite_sql
from meterloom.plans.loading_sql import DECIMAL_PATTERN, number


def _last_value_sql(entries: str, name: str) -> str:
    return f"[e FOR e IN {entries} IF e.name = '{name}'][-1].value"


def _setting_sql(
    name: str, pattern: str = DECIMAL_PATTERN, sql_type: str = "DOUBLE"
) -> str:
    value_sql = f"coalesce({_last_value_sql('run.params', name)}, {_last_value_sql('run.params', f'best_{name}')})"
    return f"{number(value_sql, pattern, sql_type)} AS {name}"


def _metric_sql(name: str) -> str:
    value_sql, best_sql = (
        finite_sql(_last_value_sql("run.metrics", key))
        for key in (name, f"best_{name}")
    )
    return f"coalesce({value_sql}, {best_sql})"


RUN_LEADERBOARD = f"""
WITH runs AS (
    SELECT run.run_id, run.plant_id, run.run_name, parent.run_name AS parent_name, run.status,
           {_setting_sql("n_estimators", "[0-9]+", "INTEGER")}, {_setting_sql("learning_rate")},
           {_setting_sql("num_leaves", "[0-9]+", "INTEGER")},
           {_setting_sql("min_child_samples", "[0-9]+", "INTEGER")},
           {_setting_sql("subsample")}, {_setting_sql("colsample_bytree")},
           try_cast(trunc({_metric_sql("n_valid")}) AS BIGINT) AS n_valid,
           {_metric_sql("val_mae")} AS val_mae,
           run.status = 'FINISHED' AND {finite_sql(_last_value_sql("run.metrics", "val_mae"))} IS NOT NULL
               AND {_last_value_sql("run.params", "source_run_id")} IS NULL AS is_candidate
    FROM training_runs run LEFT JOIN training_runs parent ON parent.run_id = run.parent_run_id)
SELECT * EXCLUDE (is_candidate),
       if(is_candidate, row_number() OVER (
           PARTITION BY plant_id, is_candidate ORDER BY val_mae, run_name NULLS FIRST, run_id
       ), NULL)::INTEGER AS place
FROM runs"""
