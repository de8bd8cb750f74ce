"""DuckDB SQL equivalents of the loading jobs."""

from meterloom.columns import EXPORT_HEADERS, MEASURES, REQUIRED_HEADERS
from meterloom.plans.inputs_sql import (
    TIMED_READINGS_CTES,
    finite_sql,
    parse_packed_time_sql,
)

_REQUIRED_COLUMNS = list(REQUIRED_HEADERS)
_OPTIONAL_COLUMNS = [name for name in EXPORT_HEADERS if name not in REQUIRED_HEADERS]
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _fields(line: str) -> str:
    return f"""CASE WHEN regexp_full_match({line}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
        CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all({line} || ',', '{_CSV_FIELD_PATTERN},', 1)] END"""


def _field_sql(header: str) -> str:
    return f"fields[list_position(names, '{header}')]"


def number(expr: str, pattern: str, sql_type: str) -> str:
    """Build SQL that casts a string fully matching ``pattern`` to a finite number, else null."""
    cast_expr = finite_sql(f"try_cast({expr} AS {sql_type})")
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {cast_expr} END"


_MEASURES_SQL = ", ".join(
    f"{number(_field_sql(header), DECIMAL_PATTERN, 'DOUBLE')} AS {name}"
    for header, name in EXPORT_HEADERS.items()
    if name in MEASURES
)

PARSED_LINES_CTES = rf"""
texts AS (
    SELECT file_id, plant_id,
           regexp_split_to_array(regexp_replace(body, '^' || chr(65279), ''), '\r?\n') AS lines
    FROM export_files),
files AS (SELECT *, coalesce({_fields("nullif(lines[1], '')")}, []) AS names FROM texts),
numbered AS (
    SELECT file_id, plant_id, names, unnest(lines) AS raw_line,
           generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM files),
split AS (
    SELECT *, {_fields("raw_line")} AS fields FROM numbered WHERE line_no > 1 AND raw_line != ''),
parsed AS (
    SELECT file_id, line_no, plant_id, {_field_sql("module(equipment)")} AS equipment,
           {parse_packed_time_sql(_field_sql("localtime"))} AS reading_time,
           {number(_field_sql("operation"), "[+-]?[0-9]+", "INTEGER")} AS operation, {_MEASURES_SQL},
           CASE WHEN NOT list_has_all(names, {_REQUIRED_COLUMNS}) THEN 'missing_column'
                WHEN len(fields) IS DISTINCT FROM len(names) THEN 'bad_fields'
                WHEN equipment = '' THEN 'no_equipment'
                WHEN reading_time IS NULL THEN 'bad_time' END AS reason,
           raw_line
    FROM split),
accepted AS (SELECT * EXCLUDE (reason, raw_line) FROM parsed WHERE reason IS NULL)"""

EXPORT_INGEST = f"WITH {PARSED_LINES_CTES} SELECT * FROM accepted"

EXPORT_QUARANTINE = f"""
WITH {PARSED_LINES_CTES}
SELECT file_id, line_no, plant_id, reason, raw_line FROM parsed WHERE reason IS NOT NULL"""

EXPORT_HEADER_AUDIT = f"""
WITH {PARSED_LINES_CTES}
SELECT file_id, plant_id, len(names)::INTEGER AS n_columns,
       len([n FOR n IN names IF NOT list_contains({_REQUIRED_COLUMNS + _OPTIONAL_COLUMNS}, n)])::INTEGER
           AS n_unknown,
       len([n FOR n IN {_OPTIONAL_COLUMNS} IF NOT list_contains(names, n)])::INTEGER AS n_optional_missing,
       coalesce(array_to_string([n FOR n IN {_REQUIRED_COLUMNS} IF NOT list_contains(names, n)], ','), '')
           AS missing_required,
       len([line FOR line IN lines[2:] IF line != '']) AS n_lines,
       CASE WHEN n_lines = 0 THEN 'empty' WHEN missing_required != '' THEN 'unusable' ELSE 'ok' END
           AS status
FROM files"""

EXPORT_TO_HOURLY_LOAD = f"""
WITH {PARSED_LINES_CTES},
machines AS (
    SELECT plant_id, equipment, date_trunc('hour', reading_time) AS dt,
           avg(active_power) AS mean_power, count(*) AS n_lines
    FROM accepted GROUP BY ALL)
SELECT plant_id, dt, coalesce(sum(mean_power), 0) AS hourly_pow,
       count(mean_power) AS n_machines, sum(n_lines)::BIGINT AS n_lines
FROM machines GROUP BY ALL"""

READINGS_CALENDAR_TABLE = f"""
WITH {TIMED_READINGS_CTES}
SELECT reading_id, plant_id, equipment, reading_time, reading_time::DATE AS reading_date,
       month(reading_time)::INTEGER AS month, hour(reading_time)::INTEGER AS hour,
       (isodow(reading_time) - 1)::INTEGER AS dow,
       (isodow(reading_time) > 5)::INTEGER AS is_weekend, power AS active_power
FROM timed WHERE reading_time IS NOT NULL"""
