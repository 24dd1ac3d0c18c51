"""Date and time helpers for UTC values stored as ``TIMESTAMP_NTZ``.

Spark's ``date_trunc``, ``date_format`` and ``unix_timestamp`` convert through the session time zone
and return wrong results in its daylight-saving gaps. These helpers do not depend on that time zone.
"""

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_MICROSECOND = timedelta(microseconds=1)


def to_naive_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def to_timestamp_ntz_utc(moment: Column) -> Column:
    """Convert a time-zone-aware Spark timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    return instant(datetime(1970, 1, 1)) + F.unix_micros(moment) * interval_literal(
        ONE_MICROSECOND
    )


def instant(moment: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal in UTC."""
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(moment).isoformat(' ')}'")


def timestamp_array_literal(timestamps: Iterable[datetime]) -> Column:
    """Return an array literal of ``TIMESTAMP_NTZ`` values."""
    return F.array(*map(instant, timestamps)).cast("array<timestamp_ntz>")


def interval_literal(duration: timedelta) -> Column:
    """Return an interval literal with microsecond precision."""
    return F.expr(f"INTERVAL {duration // ONE_MICROSECOND} MICROSECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to a later ``end``, rounded down."""
    return (end - start).cast("bigint")


def periods_between(start: Column, end: Column, period: timedelta) -> Column:
    """Return the number of full periods from ``start`` to a later ``end``."""
    return F.call_function("div", end - start, interval_literal(period))


def period_number(moment: Column, period: timedelta) -> Column:
    """Return the index of a timestamp's fixed-length period. Indices never decrease over time."""
    return periods_between(instant(datetime.min), moment, period)


def start_of_hour(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = moment.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.hour(moment))


def start_of_week(moment: Column) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    day = moment.cast("date")
    return F.date_sub(day, F.weekday(day))


def format_timestamp(moment: Column) -> Column:
    """Format a timestamp as ``yyyy-mm-dd hh:mm:ss``, for clients that cannot handle year 9999."""
    return F.substring(moment.cast("string"), 1, len("yyyy-mm-dd hh:mm:ss"))
