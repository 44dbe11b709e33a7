"""Date and time expressions for TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from patronlens.functions.expressions import case_by_threshold, literal

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Last hour (inclusive) of each time-of-day bucket; hour 23 falls back to night.
PARTS_OF_DAY = {5: "night", 11: "morning", 17: "afternoon", 22: "evening"}


def to_date_expr(timestamp: str) -> str:
    return f"CAST({timestamp} AS DATE)"


def truncate_to_month(timestamp: str) -> str:
    """Return the first day of the month as a date."""
    return f"trunc({to_date_expr(timestamp)}, 'month')"


def truncate_to_day(timestamp: str) -> str:
    return f"CAST({to_date_expr(timestamp)} AS TIMESTAMP_NTZ)"


def truncate_to_hour(timestamp: str) -> str:
    return f"({truncate_to_day(timestamp)} + make_dt_interval(0, hour({timestamp})))"


def day_of_week(timestamp: str) -> str:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return f"(dayofweek({timestamp}) - 1)"


def is_weekend(timestamp: str) -> str:
    return f"(weekday({timestamp}) >= 5)"


def time_of_day(timestamp: str) -> str:
    """Bucket the hour into morning (6-11), afternoon (12-17), evening (18-22) or night (23-5)."""
    return case_by_threshold(f"hour({timestamp})", "<=", PARTS_OF_DAY, "night")


def epoch_day(timestamp: str) -> str:
    return f"unix_date({to_date_expr(timestamp)})"


def epoch_hour(timestamp: str) -> str:
    return f"({epoch_day(timestamp)} * 24L + hour({timestamp}))"


def epoch_second(timestamp: str) -> str:
    """Return seconds since the Unix epoch, rounded down."""
    return f"CAST(floor({_epoch_seconds(timestamp)}) AS BIGINT)"


def epoch_micros(timestamp: str) -> str:
    return f"CAST({_epoch_seconds(timestamp)} * {MICROS_PER_SECOND} AS BIGINT)"


def _epoch_seconds(timestamp: str) -> str:
    return f"CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(18, 6))"


def boundaries_between(unit: str, start: str, end: str) -> str:
    """Count the year, day, hour or second boundaries crossed between two timestamps.

    Unlike ``timestampdiff``, 10:59 to 11:01 counts as one hour, while 10:01 to 10:59 is zero.
    """
    to_units = {
        "year": "year({})".format,
        "day": epoch_day,
        "hour": epoch_hour,
        "second": epoch_second,
    }[unit]
    return f"({to_units(end)} - {to_units(start)})"


def days_until(timestamp: str, as_of: datetime) -> str:
    """Count calendar days from the timestamp to ``as_of``; negative for future dates."""
    return boundaries_between("day", timestamp, literal(as_of))


def in_last_days(timestamp: str, days: int, as_of: datetime) -> str:
    """Check that the timestamp is at most ``days`` days before ``as_of``. Future times match."""
    return f"({timestamp} >= {literal(as_of - timedelta(days=days))})"
