"""Helpers for scheduled times and UTC timestamps, all independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import floor_div

MINUTES_PER_DAY = 24 * 60


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def scheduled_hour() -> Column:
    """Return the scheduled departure hour (0 to 23); ``2400`` maps to 0."""
    return (F.floor(F.col("crs_dep_time") / 100) % 24).cast("int")


def scheduled_minute() -> Column:
    """Return minutes from the start of ``fl_date`` to scheduled departure; ``2400`` maps to 1440."""
    hhmm = F.col("crs_dep_time")
    return F.floor(hhmm / 100) * 60 + hhmm % 100


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the timestamp's tumbling window, counted from the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)
