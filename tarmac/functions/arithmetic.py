"""Safe division and small helpers for building lists of columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null when the denominator is zero."""
    return F.try_divide(numerator, denominator)


def guarded_ratio(
    numerator: Column, denominator: Column, default: float = 0.0
) -> Column:
    """Return the quotient, or ``default`` when the denominator is not positive."""
    return F.when(denominator > 0, ratio(numerator, denominator)).otherwise(default)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null when ``total`` is zero."""
    return ratio(as_column(part) * 100.0, total)


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide by an integer. Unlike ``floor(a / b)``, this is exact for any bigint."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def clamp(value: Column, lowest: float, highest: float) -> Column:
    """Clamp a value to the bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return (
        F.when(value < lowest, lowest).when(value > highest, highest).otherwise(value)
    )


def bin_start(value: Column, width: int, lowest: int, highest: int) -> Column:
    """Round down to a multiple of ``width``; out-of-range values go in the first or last bin."""
    return (F.floor(clamp(value, lowest, highest) / width) * width).cast("int")


def sum_of(columns: Iterable[Column | str]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, map(as_column, columns))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)
