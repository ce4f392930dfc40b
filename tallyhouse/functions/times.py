"""Vendor timestamp parsing and date/time arithmetic. Timestamps without a time zone are treated as UTC."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr, timestamp_diff, trunc, unix_micros

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_MINUTES = r"[T ]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d{1,6})?"
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d\z"

# Supported timestamp formats.
ISO = rf"^{_DATE}(?:{_MINUTES}(?:{_SECONDS}Z?)?)?\z"
ISO_ZONED = rf"^({_DATE}{_MINUTES}(?:{_SECONDS})?)(?:Z\z|{_OFFSET})"
SLASHED = r"^(?!0000)\d{4}/\d\d/\d\d \d\d:\d\d:\d\d\z"
EPOCH_SECONDS = r"^\d{9,10}\z"

_MICROS_PER_HOUR = timedelta(hours=1) // timedelta(microseconds=1)


def parse_timestamp(col_name: str) -> Column:
    """Parse a string column as a timestamp. Whitespace-padded, invalid or unsupported values yield null."""
    return expr(parse_timestamp_sql(col_name))


def parse_timestamp_sql(text: str) -> str:
    """Return the SQL expression for :func:`parse_timestamp`.

    Spark's cast is lenient (it accepts ``2023`` as a timestamp), so the format is validated first.
    """
    # Subtract the UTC offset manually because the cast only supports offsets of up to 18 hours.
    offset = (
        f"try_cast(regexp_extract({text}, r'{_OFFSET}', 0) AS INTERVAL HOUR TO MINUTE)"
    )
    local_time = f"try_cast(regexp_extract({text}, r'{ISO_ZONED}', 1) AS TIMESTAMP)"
    return f"""CASE
        WHEN {text} RLIKE r'{ISO}' THEN try_cast({text} AS TIMESTAMP)
        WHEN {text} RLIKE r'{SLASHED}' THEN try_cast(replace({text}, '/', '-') AS TIMESTAMP)
        WHEN {text} RLIKE r'{EPOCH_SECONDS}' THEN timestamp_seconds(try_cast({text} AS BIGINT))
        WHEN {text} RLIKE r'{ISO_ZONED}' THEN {local_time} - coalesce({offset}, INTERVAL '0:00' HOUR TO MINUTE)
    END"""


def iso_seconds(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ISO 8601 with second precision, e.g. ``2025-01-31T09:05:00Z``."""
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def month_of(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the first day of the month."""
    return trunc(timestamp, "month")


def week_of(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the first day of the week (Monday)."""
    return trunc(timestamp, "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to a later ``end``."""
    return timestamp_diff("SECOND", start, end)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_HOUR


def duration(**kwargs: float) -> Column:
    """Build an interval literal from ``timedelta`` keyword arguments, e.g. ``duration(minutes=15)``."""
    return expr(f"INTERVAL '{timedelta(**kwargs).total_seconds():f}' SECOND")
