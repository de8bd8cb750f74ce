"""Params and metrics of logged training runs, and best-trial selection for tuning studies."""

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, max_by, row_number, when

from meterloom.functions.numbers import finite_or_null, parse_decimal, parse_integer
from meterloom.trees.boosting import BoostingSettings

RUN_COLUMNS = (
    "run_id",
    "parent_run_id",
    "plant_id",
    "run_name",
    "status",
    "started_at",
)

_DEFAULT_SETTINGS = asdict(BoostingSettings())
SETTING_NAMES = tuple(_DEFAULT_SETTINGS)


def explode_run_entries(runs: DataFrame) -> DataFrame:
    """Return one row per run, ``kind`` ('param' or 'metric') and name, keeping the last entry.

    Each run also gets a placeholder row of kind 'run', so runs without entries are preserved.
    """
    placeholder_sql = "struct('run' AS kind, '' AS name, string(NULL) AS text, double(NULL) AS number)"
    params_sql = """transform(ifnull(params, array()),
        e -> struct('param' AS kind, e.name, e.value AS text, double(NULL) AS number))"""
    metrics_sql = """transform(ifnull(metrics, array()),
        e -> struct('metric' AS kind, e.name, string(NULL) AS text, e.value AS number))"""
    entries_sql = f"array({placeholder_sql}) || {params_sql} || {metrics_sql}"
    return (
        runs.selectExpr(*RUN_COLUMNS, f"posexplode({entries_sql}) AS (position, entry)")
        .filter("entry.name IS NOT NULL")
        .groupBy(*RUN_COLUMNS, "entry.kind", "entry.name")
        .agg(
            expr("max_by(entry.text, position) AS text_value"),
            max_by(finite_or_null("entry.number"), "position").alias("number_value"),
        )
    )


def runs_from_entries(entries: DataFrame) -> DataFrame:
    """Invert ``explode_run_entries``, returning one row per run with entry arrays sorted by name."""

    def collect_entries(kind: str, value_col: str) -> Column:
        entry_sql = f"IF(kind = '{kind}', struct(name, {value_col} AS value), NULL)"
        return expr(f"sort_array(collect_list({entry_sql})) AS {kind}s")

    entry_arrays = collect_entries("param", "text_value"), collect_entries(
        "metric", "number_value"
    )
    return entries.groupBy(*RUN_COLUMNS).agg(*entry_arrays)


def leaderboard(runs: DataFrame) -> DataFrame:
    """Return every run with ``parent_name``, its settings, ``n_valid``, ``val_mae`` and ``place``.

    The setting columns are those in ``SETTING_NAMES``. A study reports the values it logged for its
    best trial. Only finished runs with a finite validation error of their own are ranked, which
    excludes refits. ``place`` ranks them per plant, with fleet-wide runs as a separate group, by
    ascending error. Ties are broken by run name, then run ID.
    """

    def get_own_or_best(get_value: Callable[[str], Column], name: str) -> Column:
        return coalesce(get_value(name), get_value(f"best_{name}"))

    def get_param(name: str) -> Column:
        return expr(_last_value_sql("params", name))

    def get_metric(name: str) -> Column:
        return finite_or_null(_last_value_sql("metrics", name))

    has_own_mae = (
        get_metric("val_mae").isNotNull() & get_param("source_run_id").isNull()
    )
    candidate_window = Window.partitionBy("plant_id", "is_candidate")
    rank_window = candidate_window.orderBy("val_mae", "run_name", "run_id")
    parents = runs.selectExpr(
        "run_id AS parent_run_id", "run_name AS parent_name"
    ).distinct()
    return (
        runs.join(parents, "parent_run_id", "left")
        .withColumns({name: get_own_or_best(get_param, name) for name in SETTING_NAMES})
        .select(
            *("run_id", "plant_id", "run_name", "parent_name", "status"),
            *(setting.alias(name) for name, setting in _parse_settings().items()),
            get_own_or_best(get_metric, "n_valid").try_cast("bigint").alias("n_valid"),
            get_own_or_best(get_metric, "val_mae").alias("val_mae"),
            (has_own_mae & (col("status") == "FINISHED")).alias("is_candidate"),
        )
        .withColumn("place", when(col("is_candidate"), row_number().over(rank_window)))
        .drop("is_candidate")
    )


def select_best_trials(runs: DataFrame) -> DataFrame:
    """Return each study's finished trial with the lowest finite ``val_mae``, and its settings.

    Ties go to the earliest run. Missing or unparsable settings are null.
    """
    parsed_settings = _parse_settings()
    is_qualified_sql = "status = 'FINISHED' AND val_mae IS NOT NULL"
    candidate_sql = f"struct(val_mae, run_id, plant_id, {', '.join(parsed_settings)})"
    return (
        runs.filter("parent_run_id IS NOT NULL")
        .selectExpr(
            *RUN_COLUMNS,
            _last_entry_sql("metrics", "val_mae"),
            *(_last_entry_sql("params", name) for name in parsed_settings),
        )
        .withColumns({"val_mae": finite_or_null("val_mae"), **parsed_settings})
        .groupBy(expr("parent_run_id AS study_id"))
        .agg(
            expr(f"min({candidate_sql}) FILTER (WHERE {is_qualified_sql}) AS best"),
            expr("count(*) AS n_trials"),
            expr(f"count_if({is_qualified_sql}) AS n_qualified"),
        )
        .filter("n_qualified > 0")
        .select("*", "best.*")
        .select(
            "study_id",
            "run_id",
            "plant_id",
            "val_mae",
            "n_trials",
            "n_qualified",
            *parsed_settings,
        )
    )


def get_latest_best_settings(runs: DataFrame) -> DataFrame:
    """Return the ``run_id`` and ``settings`` of the best trial in each plant's latest study.

    Null or non-positive settings fall back to the baseline defaults.
    """
    settings_sql = ", ".join(
        f"IF({name} > 0, {name}, {default}) AS {name}"
        for name, default in _DEFAULT_SETTINGS.items()
    )
    latest_sql = f"max_by(struct(run_id, struct({settings_sql}) AS settings), study_id) AS newest"
    return (
        select_best_trials(runs)
        .groupBy("plant_id")
        .agg(expr(latest_sql))
        .select("plant_id", "newest.*")
    )


def resolve_plant_settings(runs: DataFrame, plants: DataFrame) -> DataFrame:
    """Return ``get_latest_best_settings`` for these plants, falling back to the fleet-wide study."""
    lookup_keys = plants.selectExpr(
        "plant_id", "explode(array(plant_id, NULL)) AS source"
    )
    best_settings = get_latest_best_settings(runs).withColumnRenamed(
        "plant_id", "studied"
    )
    preferred_settings = expr(
        "max_by(struct(run_id, settings), studied IS NOT NULL) AS chosen"
    )
    candidates = lookup_keys.join(best_settings, expr("source <=> studied"))
    return (
        candidates.groupBy("plant_id")
        .agg(preferred_settings)
        .select("plant_id", "chosen.*")
    )


def compare_runs(runs: DataFrame, nodes: DataFrame, accuracy: DataFrame) -> DataFrame:
    """Return every top-level run with its validation error, model size and forecast error.

    A run with trials takes the ``val_mae`` of its best trial. ``place`` ranks a plant's finished
    runs by that error, with ties going to the earliest run. ``accuracy`` is the output of
    ``accuracy_by_run``, and ``error_ratio`` is the forecast MAE divided by the validation MAE.
    """
    trials_by_study = runs.filter("parent_run_id IS NOT NULL").groupBy(
        expr("parent_run_id AS run_id")
    )
    best_trials = select_best_trials(runs).selectExpr(
        "study_id AS run_id", "val_mae AS best_mae"
    )
    tree_counts = nodes.groupBy("run_id").agg(
        expr("count(DISTINCT tree_no) AS n_trees")
    )
    rank_window = Window.partitionBy("plant_id", "is_ranked").orderBy(
        "val_mae", "run_id"
    )
    return (
        runs.filter("parent_run_id IS NULL")
        .selectExpr(*RUN_COLUMNS, _last_entry_sql("metrics", "val_mae"))
        .join(trials_by_study.agg(expr("count(*) AS n_trials")), "run_id", "left")
        .join(best_trials, "run_id", "left")
        .join(tree_counts, "run_id", "left")
        .join(accuracy, ["plant_id", "run_id"], "left")
        .fillna(0, ["n_trials", "n_trees", "n_hours"])
        .withColumn("val_mae", finite_or_null("IF(n_trials > 0, best_mae, val_mae)"))
        .withColumn("is_ranked", expr("status = 'FINISHED' AND val_mae IS NOT NULL"))
        .withColumn("place", when(col("is_ranked"), row_number().over(rank_window)))
        .selectExpr(
            *(
                "run_id",
                "plant_id",
                "run_name",
                "status",
                "n_trials",
                "val_mae",
                "place",
            ),
            *("n_trees", "n_hours", "mae AS forecast_mae"),
            "try_divide(mae, val_mae) AS error_ratio",
        )
    )


def _parse_settings() -> dict[str, Column]:
    """Map each setting name to an expression that parses its string column as a number."""
    return {
        name: (
            parse_integer(name, signed=False)
            if isinstance(default, int)
            else parse_decimal(name)
        )
        for name, default in _DEFAULT_SETTINGS.items()
    }


def _last_entry_sql(entries_col: str, name: str) -> str:
    return f"{_last_value_sql(entries_col, name)} AS {name}"


def _last_value_sql(entries_col: str, name: str) -> str:
    return f"try_element_at(filter({entries_col}, e -> e.name = '{name}'), -1).value"
