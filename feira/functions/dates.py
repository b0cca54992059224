"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

# JSON writer options for ISO 8601 timestamps with microsecond precision.
JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def utc(year: int, month: int = 1, day: int = 1) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime(year, month, day, tzinfo=UTC)


def utc_date(timestamp_col: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_year(timestamp_col: Column | str) -> Column:
    return F.year(utc_date(timestamp_col))


def utc_month(timestamp_col: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp_col), "month")


def utc_hour(timestamp_col: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (
        F.pmod(F.unix_seconds(timestamp_col), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def hour_start(timestamp_col: Column | str) -> Column:
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", F.year(date_col), F.month(date_col))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def fractional_days(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MICROS_PER_DAY


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Return the days between two timestamps, truncated toward zero (-12 hours gives 0)."""
    return F.call_function("div", micros_between(start, end), F.lit(MICROS_PER_DAY))


def floored_days(start: Column | str, end: Column | str) -> Column:
    """Return the days between two timestamps, rounded down (-12 hours gives -1)."""
    micros = micros_between(start, end)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_DAY)
    )


def parse_utc(text_col: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp. Other formats and invalid timestamps yield null."""
    return F.when(
        F.col(text_col).rlike(_TIMESTAMP_PATTERN),
        F.concat(text_col, F.lit("Z")).try_cast("timestamp"),
    )


def format_utc_sql(timestamp_expr: str) -> str:
    """Return SQL that formats a timestamp as the UTC string :func:`parse_utc` expects."""
    return f"CAST(timestampadd(SECOND, unix_seconds({timestamp_expr}), TIMESTAMP_NTZ '1970-01-01') AS string)"
