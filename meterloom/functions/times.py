"""Timestamp helpers. They use only time-zone-naive types, so the session time zone has no effect."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_date, unix_date, weekday, when

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_PACKED_TIME_PATTERN = r"\A(?!0000)(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\z"
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def is_packed_time(name: str) -> Column:
    """Check whether an integer is a valid 14-digit yyyyMMddHHmmss timestamp. Never returns null.

    This runs on every raw reading, so it uses integer arithmetic instead of a date parser.
    """
    year, month, day, hour, minute, second = _packed_field_exprs(name)
    return expr(
        f"""{name} IS NOT NULL AND {name} >= 10000101000000 AND {name} <= 99991231235959
        AND {second} < 60 AND {minute} < 60 AND {hour} < 24
        AND {month} >= 1 AND {month} <= 12 AND {day} >= 1
        AND {day} <= CASE
            WHEN {month} IN (4, 6, 9, 11) THEN 30
            WHEN {month} != 2 THEN 31
            WHEN {year} % 4 = 0 AND ({year} % 100 != 0 OR {year} % 400 = 0) THEN 29
            ELSE 28 END"""
    )


def unpack_time(name: str) -> Column:
    """Convert a yyyyMMddHHmmss integer to a timestamp; return null if it is invalid."""
    return when(is_packed_time(name), unpack_valid_time(name))


def unpack_valid_time(name: str) -> Column:
    """Like ``unpack_time``, for values that have already passed ``is_packed_time``."""
    return expr(f"try_make_timestamp_ntz({', '.join(_packed_field_exprs(name))})")


def pack_time(name: str) -> Column:
    """Encode a timestamp as a yyyyMMddHHmmss integer."""
    date_part = f"year({name}) * 10000L + month({name}) * 100 + day({name})"
    time_part = f"hour({name}) * 10000 + minute({name}) * 100 + second({name})"
    return expr(f"({date_part}) * 1000000 + {time_part}")


def truncate_packed_to_hour(name: str) -> Column:
    """Truncate a yyyyMMddHHmmss integer to the hour."""
    return expr(f"{name} - {name} % 10000")


def parse_packed_text(name: str) -> Column:
    """Parse a 14-digit yyyyMMddHHmmss string as a timestamp; return null for any other string."""
    formatted = (
        f"regexp_replace({name}, r'{_PACKED_TIME_PATTERN}', '$1-$2-$3 $4:$5:$6')"
    )
    return expr(
        f"IF({name} RLIKE r'{_PACKED_TIME_PATTERN}', try_cast({formatted} AS TIMESTAMP_NTZ), NULL)"
    )


def parse_time(name: str) -> Column:
    """Parse a timestamp that exactly matches ``TIME_FORMAT``; return null for any other string."""
    return expr(
        f"IF({name} RLIKE r'{_TIME_PATTERN}', try_cast({name} AS TIMESTAMP_NTZ), NULL)"
    )


def format_time(name: str) -> Column:
    """Format a timestamp as ``TIME_FORMAT``."""
    return expr(f"left(CAST({name} AS STRING), {len(TIME_FORMAT)})")


def epoch_hours(timestamp: Column | str) -> Column:
    """Return whole hours since the Unix epoch, for arithmetic on wall-clock hours."""
    return unix_date(to_date(timestamp)) * 24 + F.hour(timestamp)


def add_hours(timestamp: Column, hours: Column) -> Column:
    """Add wall-clock hours to a timestamp."""
    return timestamp + expr("INTERVAL 1 HOUR") * hours


def hour_start(name: str) -> Column:
    """Truncate a timestamp to the hour."""
    return expr(
        f"CAST(CAST({name} AS DATE) AS TIMESTAMP_NTZ) + INTERVAL 1 HOUR * hour({name})"
    )


def week_start(name: str) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return expr(f"trunc(CAST({name} AS DATE), 'week')")


def is_weekend(name: str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return expr(f"CAST(weekday({name}) >= 5 AS INT)")


def calendar(name: str) -> dict[str, Column]:
    """Return date, month, hour, day of week (Monday is 0) and weekend flag, for ``withColumns``."""
    return {
        "reading_date": to_date(name),
        "month": F.month(name),
        "hour": F.hour(name),
        "dow": weekday(name),
        "is_weekend": is_weekend(name),
    }


def cyclical_hour_columns(name: str) -> dict[str, Column]:
    """Return the hour and its sin/cos encoding (23:00 is adjacent to 00:00), for ``withColumns``."""
    angle = f"2 * pi() * hour({name}) / 24"
    return {
        "hour": F.hour(name),
        "hour_sin": expr(f"sin({angle})"),
        "hour_cos": expr(f"cos({angle})"),
    }


def _packed_field_exprs(name: str) -> list[str]:
    year = f"CAST({name} div {10**10} AS INT)"
    return [
        year,
        *(f"CAST({name} div {10**power} % 100 AS INT)" for power in (8, 6, 4, 2, 0)),
    ]
