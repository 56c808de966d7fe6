"""Time arithmetic on epoch microseconds, exact and independent of the session's time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    current_timestamp,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    try_multiply,
    unix_micros,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# A rule's reference time: a fixed datetime, a per-row timestamp column, or None for the current time.
Clock = datetime | Column | None


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the epoch, treating naive datetimes as UTC."""
    return to_micros((dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)) - EPOCH)


def epoch_millis(dt: datetime) -> int:
    return epoch_micros(dt) // 1000


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    seconds, remainder = divmod(duration, SECOND)
    return (
        f"{seconds} seconds {to_micros(remainder)} microseconds"
        if remainder
        else f"{seconds} seconds"
    )


def to_timestamp_column(clock: Clock) -> Column:
    if clock is None:
        return current_timestamp()
    return (
        clock
        if isinstance(clock, Column)
        else timestamp_micros(lit(epoch_micros(clock)))
    )


def micros_to_timestamp(epoch_microseconds: Column) -> Column:
    """Convert epoch microseconds to a timestamp, or null outside the supported years 1 to 9999."""
    in_range = epoch_microseconds.between(
        epoch_micros(datetime.min), epoch_micros(datetime.max)
    )
    return timestamp_micros(when(in_range, epoch_microseconds))


def millis_to_timestamp(epoch_milliseconds: Column) -> Column:
    return micros_to_timestamp(try_multiply(epoch_milliseconds, lit(1000)))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def is_older_than(timestamp_col: str, age: timedelta, clock: Clock) -> Column:
    """Check whether ``timestamp_col`` is strictly more than ``age`` before ``clock``."""
    return col(timestamp_col) < add_duration(to_timestamp_column(clock), -age)


def count_whole_periods(microseconds: Column, width: timedelta) -> Column:
    """Floor-divide a number of microseconds by ``width``."""
    width_micros = lit(to_micros(width))
    return call_function(
        "div", microseconds - pmod(microseconds, width_micros), width_micros
    )


def period_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned period containing ``timestamp``."""
    return count_whole_periods(unix_micros(timestamp), width)


def period_start(timestamp: Column | str, width: timedelta) -> Column:
    """Return the start of the epoch-aligned period containing ``timestamp``."""
    return timestamp_micros(period_index(timestamp, width) * to_micros(width))


def hour_of_day(timestamp: Column | str) -> Column:
    return pmod(period_index(timestamp, HOUR), lit(DAY // HOUR))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))
