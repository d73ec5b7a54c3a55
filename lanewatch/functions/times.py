"""UTC timestamp arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_millis,
    unix_seconds,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned ``interval``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def shift_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    epoch_days = unix_seconds(floor_time(timestamp, DAY)) / DAY.total_seconds()
    return date_from_unix_date(epoch_days.cast("int"))


def utc_hour_label(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``YYYY-MM-DD HH`` in UTC."""
    hour = pmod(floor(unix_seconds(timestamp) / HOUR.total_seconds()), lit(24))
    return format_string("%s %02d", utc_date(timestamp).cast("string"), hour)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, after truncating each to whole milliseconds."""
    return unix_millis(end) - unix_millis(start)
