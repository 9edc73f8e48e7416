"""Date and timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# The platform's local time is UTC+7, with no daylight saving time.
LOCAL_OFFSET_HOURS = 7

# Epoch seconds from the start of year 1 to the end of year 9999, inclusive.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside years 1 to 9999."""
    return F.when(seconds.between(*_EPOCH_RANGE), F.timestamp_seconds(seconds))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start`, with each first truncated to whole epoch seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def period(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the index of the timestamp's tumbling window, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / window_seconds)


def period_start(timestamp: Column | str, window_seconds: int) -> Column:
    return F.timestamp_seconds(period(timestamp, window_seconds) * window_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period(timestamp, DAY))


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(period(timestamp, HOUR), F.lit(24)).cast("int")


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * DAY)


def utc_start_of(unit: str, timestamp: Column | str) -> Column:
    """Return the first date of the timestamp's UTC 'week' (Monday), 'month' or 'quarter'."""
    return F.trunc(utc_date(timestamp), unit)


def to_local_time(timestamp: Column | str) -> Column:
    """Shift a timestamp so that, read in UTC, it shows the platform's local wall-clock time."""
    return add_seconds(timestamp, LOCAL_OFFSET_HOURS * HOUR)
