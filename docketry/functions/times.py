"""Date and time arithmetic in UTC. All types are timezone-naive, so the session time zone has no effect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    datediff,
    format_string,
    least,
    lit,
    month,
    pmod,
    substring,
    try_add,
    weekday,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_literal(iso_text: str) -> Column:
    """Build a ``timestamp_ntz`` literal from an ISO string."""
    return lit(iso_text).cast("timestamp_ntz")


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add seconds to a timestamp, returning null on overflow."""
    return try_add(timestamp, lit(seconds).try_cast("interval second"))


def from_epoch(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC timestamp."""
    return add_seconds(timestamp_literal("1970-01-01"), _to_column(seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated towards zero."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (_to_column(end) - _to_column(start)).cast("decimal(24,6)").cast(
        "double"
    ) / SECONDS_PER_HOUR


def to_epoch(timestamp: Column | str) -> Column:
    """Convert a UTC timestamp to whole epoch seconds."""
    return seconds_between(timestamp_literal("1970-01-01"), timestamp)


def time_bucket(seconds: Column | str, width: int) -> Column:
    """Return the index of the ``width``-second bucket containing ``seconds``, using exact floor division."""
    seconds = _to_column(seconds)
    return call_function("div", seconds, lit(width)) - (seconds % width < 0).cast(
        "bigint"
    )


def whole_days(seconds: Column | str) -> Column:
    """Return the number of complete 24-hour periods in a duration."""
    return time_bucket(seconds, SECONDS_PER_DAY).try_cast("int")


def day_of(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Format a timestamp as 'yyyy-MM'."""
    return substring(day_of(timestamp).cast("string"), 1, 7)


def month_number(timestamp: Column | str) -> Column:
    """Return the number of months since year 0, for month arithmetic and ranges."""
    date = day_of(timestamp)
    return year(date) * 12 + month(date) - 1


def month_label(month_index: Column | str) -> Column:
    """Format a ``month_number`` as 'yyyy-MM'."""
    return format_string(
        "%04d-%02d", time_bucket(month_index, 12), pmod(month_index, lit(12)) + 1
    )


def business_days_between(start: Column | str, end: Column | str) -> Column:
    """Count weekdays (Monday to Friday) from the ``start`` date (exclusive) to the ``end`` date (inclusive)."""
    start_date, end_date = day_of(start), day_of(end)
    weeks = (
        datediff(end_date, start_date) - weekday(end_date) + weekday(start_date)
    ) / 7
    friday = lit(4)
    return (
        (weeks * 5).cast("int")
        + least(weekday(end_date), friday)
        - least(weekday(start_date), friday)
    )
