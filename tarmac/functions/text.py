"""Column expressions for handling CSV lines and parsing numeric strings."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the following field. An escaped quote ("") parses as two adjacent quoted
# segments. Possessive quantifiers prevent backtracking and stack overflow on very long fields.
_CSV_FIELD = r',((?:"[^"]*+")*+[^,]*+)'

# Spark's casts also accept ``nan``, ``inf``, ``1d``, hexadecimal and tabs. These patterns allow
# only plain numeric characters and leave syntax validation to the cast.
_INTEGER_CHARACTERS = r"\A[-+0-9 ]++\z"
_DECIMAL_CHARACTERS = r"\A[-+0-9.eE ]++\z"


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or all spaces."""
    return text.isNull() | (F.trim(text) == "")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer with optional sign and surrounding spaces; return null if invalid."""
    return F.when(text.rlike(_INTEGER_CHARACTERS), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite number with optional sign, fraction, exponent and spaces; null if invalid.

    Non-finite values are rejected because a single one would put its carrier at the top of every
    ranking.
    """
    number = F.when(text.rlike(_DECIMAL_CHARACTERS), text.try_cast("double"))
    # ``1e999`` overflows to infinity. Modulo infinity maps that to NaN and preserves finite values,
    # which avoids parsing the text twice (once for the check and again for the value).
    return F.nanvl(number % math.inf, F.lit(None))


def split_at_commas(line: Column) -> Column:
    """Split on every comma, even inside quotes, and keep empty fields."""
    return F.split(line, ",", -1)


def join_with_commas(values: Iterable[Column]) -> Column:
    """Join values into an unquoted comma-separated line, writing nulls as empty fields."""
    return F.concat_ws(
        ",", *[F.coalesce(value.cast("string"), F.lit("")) for value in values]
    )


def csv_fields(line: Column) -> Column:
    """Split a CSV record into any number of fields, preserving their quotes (see ``unquote``)."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(split_at_commas(line))


def has_min_commas(line: Column, min_count: int) -> Column:
    """Return whether the line has at least ``min_count`` commas, without splitting it."""
    prefix = F.substring_index(line, ",", min_count)
    return F.octet_length(prefix) < F.octet_length(line) if min_count else F.lit(True)


def has_min_csv_fields(line: Column, min_count: int) -> Column:
    """Return whether the CSV record has at least ``min_count`` fields."""
    has_enough_fields = F.array_size(csv_fields(line)) >= min_count
    return has_min_commas(line, min_count - 1) & (
        ~line.contains('"') | has_enough_fields
    )


def unquote(field: Column) -> Column:
    """Strip a CSV field's enclosing quotes and unescape doubled quotes; return null if empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
