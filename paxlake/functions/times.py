"""Timestamp parsing and date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The feed uses three formats for event times and one for departure and arrival times.
_ISO_MILLIS_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,3}Z\z"
_MINUTE_T_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d\z"
_MINUTE_SPACE_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d\z"
_FLIGHT_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def parse_day(text: str) -> date:
    """Parse a ``YYYY-MM-DD`` parameter, raising ``ValueError`` for anything else."""
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {text!r}")
    return date.fromisoformat(text)


def parse_event_time(text: Column) -> Column:
    """Parse an envelope's event time string as a UTC timestamp, or null if it is not in a supported format."""
    has_minute_precision = text.rlike(f"{_MINUTE_T_PATTERN}|{_MINUTE_SPACE_PATTERN}")
    normalized = F.when(text.rlike(_ISO_MILLIS_PATTERN), text).when(
        has_minute_precision, F.concat(text, F.lit(":00Z"))
    )
    return normalized.try_cast("timestamp")


def detect_event_time_format(text: Column) -> Column:
    """Return the format name of an event time string, or ``missing`` or ``unreadable``."""
    return (
        F.when(text.isNull(), "missing")
        .when(parse_event_time(text).isNull(), "unreadable")
        .when(text.rlike(_ISO_MILLIS_PATTERN), "millis")
        .when(text.rlike(_MINUTE_T_PATTERN), "minute_t")
        .otherwise("minute_space")
    )


def parse_flight_time(text: Column) -> Column:
    """Parse a departure or arrival string as a timestamp, or null unless it matches ``yyyy-MM-ddTHH:mm:ssZ``."""
    return F.when(text.rlike(_FLIGHT_TIME_PATTERN), text).try_cast("timestamp")


def utc_midnight(day: date | Column) -> Column:
    """Return the timestamp at the start of a UTC day."""
    return F.timestamp_micros(F.unix_date(F.lit(day)) * to_micros(DAY))


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to UTC wall-clock time, as a ``timestamp_ntz``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as ``yyyy-MM``."""
    return F.date_format(utc_date(timestamp), "yyyy-MM")


def list_months(start: date, end: date) -> list[str]:
    """List the months from ``start`` to ``end`` inclusive, as ``yyyy-MM``."""
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [f"{index // 12:04d}-{index % 12 + 1:02d}" for index in month_indices]


def months_since_epoch(day: Column) -> Column:
    """Return the number of months from January 1970 to a date, for use in month arithmetic."""
    return (F.year(day) - 1970) * 12 + F.month(day) - 1


def month_label(number: Column) -> Column:
    """Format a :func:`months_since_epoch` value as ``yyyy-MM``."""
    return F.date_format(F.add_months(F.lit(date(1970, 1, 1)), number), "yyyy-MM")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def elapsed_time(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of ``unit``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(unit)


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))
