"""UTC time arithmetic.

Spark's calendar functions use the session time zone, while its event-time windows are aligned to the epoch.
These helpers are all epoch-based, so partitions, windows and reports are consistent on any cluster.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration // SECOND} seconds"


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal for a timezone-aware datetime."""
    return F.timestamp_micros(F.lit(to_micros(dt - EPOCH)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned, half-open bucket of size ``width`` that contains the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / (width // SECOND))


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the bucket with the given index."""
    return F.timestamp_seconds(bucket_index.cast("long") * (width // SECOND))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return time_bucket_start(time_bucket(timestamp, HOUR), HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(time_bucket(timestamp, HOUR), F.lit(24)).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_day_start(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return time_bucket_start(F.unix_date(date), DAY)


def hour_partition_columns(timestamp: Column | str) -> dict[str, Column]:
    """Return the UTC year, month, day and hour partition columns as a mapping for ``withColumns``."""
    date = utc_date(timestamp)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": hour_of_day(timestamp),
    }
