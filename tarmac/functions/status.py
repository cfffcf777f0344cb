"""Flight status predicates and expressions.

A flag is set only when it equals 1; null and any other value count as unset. Cancellation takes
precedence over diversion, so every flight has exactly one status. The predicates never return null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum delay, in minutes, for a flight to count as late.
LATE_MINUTES = 15


def is_flag_set(flag_column: str) -> Column:
    """Return whether the flag column equals 1."""
    return F.col(flag_column).eqNullSafe(1.0)


def is_cancelled() -> Column:
    """Return whether the flight was cancelled."""
    return is_flag_set("cancelled")


def is_diverted() -> Column:
    """Return whether the flight was diverted and not cancelled."""
    return is_flag_set("diverted") & ~is_flag_set("cancelled")


def is_completed() -> Column:
    """Return whether the flight was neither cancelled nor diverted."""
    return ~is_flag_set("cancelled") & ~is_flag_set("diverted")


def has_arrival() -> Column:
    """Return whether the flight was completed and has a non-null arrival delay."""
    return is_completed() & F.col("arr_delay").isNotNull()


def has_departure() -> Column:
    """Return whether the flight was not cancelled and has a non-null departure delay."""
    return ~is_cancelled() & F.col("dep_delay").isNotNull()


def has_delay_causes() -> Column:
    """Return whether the flight was completed and has a delay breakdown by cause.

    The five causes are reported together, so checking ``weather_delay`` is sufficient.
    """
    return is_completed() & F.col("weather_delay").isNotNull()


def is_late(delay_column: str) -> Column:
    """Return whether the delay column is non-null and at least ``LATE_MINUTES``."""
    return F.col(delay_column).isNotNull() & (F.col(delay_column) >= LATE_MINUTES)


def flight_status() -> Column:
    """Classify the flight as ``cancelled``, ``diverted`` or ``completed``."""
    return (
        F.when(is_flag_set("cancelled"), "cancelled")
        .when(is_flag_set("diverted"), "diverted")
        .otherwise("completed")
    )


def cause_minutes(cause: str) -> Column:
    """Return the delay minutes attributed to a cause, treating null and negative values as 0."""
    return F.greatest(F.col(cause), F.lit(0.0))
