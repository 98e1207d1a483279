"""Timestamp arithmetic that is independent of the session time zone.

The tables store UTC times as ``timestamp_ntz``, while refined rows store instants as ``timestamp``.
Spark casts between the two in the session time zone, so every conversion here uses offsets from the epoch.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a UTC ``timestamp_ntz`` literal. A naive ``dt`` is treated as UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two ``timestamp_ntz`` values, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two ``timestamp_ntz`` values, rounded down."""
    return floor(seconds_between(start, end)).cast("bigint")


def to_instant(timestamp_ntz: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp``."""
    return timestamp_seconds(
        seconds_between(timestamp_ntz_literal(_EPOCH), timestamp_ntz)
    )


def to_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_ntz_literal(_EPOCH)
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a ``timestamp``."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def end_of_day(day: Column) -> Column:
    """Return the ``timestamp`` for 23:59:59 UTC on the given date."""
    return timestamp_seconds((unix_date(day).cast("bigint") + 1) * DAY - 1)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return trunc(day, "month").alias("month_start")


def time_bucket_index(timestamp_ntz: Column, bucket_seconds: int) -> Column:
    """Return the index of the midnight-aligned bucket of ``bucket_seconds`` that contains ``timestamp_ntz``."""
    return floor(
        (timestamp_ntz - timestamp_ntz_literal(datetime.min)).cast("bigint")
        / bucket_seconds
    )


def time_bucket_start(bucket_index: Column, bucket_seconds: int) -> Column:
    """Return the start of a time bucket as a ``timestamp_ntz``."""
    return timestamp_add(
        "SECOND", bucket_index * bucket_seconds, timestamp_ntz_literal(datetime.min)
    )


def parse_iso_time(text: Column) -> Column:
    """Parse ISO 8601 text as a UTC ``timestamp_ntz``, or null if invalid. Assume UTC when there is no offset."""
    datetime_pattern = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
    return when(
        text.rlike(datetime_pattern + r"(Z|[+-]\d\d:?\d\d)\z"),
        to_timestamp_ntz(text.try_cast("timestamp")),
    ).when(text.rlike(datetime_pattern + r"\z"), text.try_cast("timestamp_ntz"))
