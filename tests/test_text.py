"""Tests for CSV line splitting and numeric parsing. Malformed inputs are synthetic."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tarmac.functions import text
from tarmac.operators import curation
from tarmac.schema import RAW_COLUMNS, TABLE_SCHEMAS, build_string_schema
from tarmac.sources.raw_files import split_records
from tests.builders import make_df


def apply(spark, function, values):
    df = make_df(
        spark, [{"value": value} for value in values], build_string_schema(["value"])
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_parse_decimal_accepts_sign_exponent_and_spaces(spark):
    cases = {
        "-4.00": -4,
        " +7 ": 7,
        "1.2E2": 120,
        ".5": 0.5,
        "5.": 5,
        "007": 7,
        "1e308": 1e308,
    }
    assert apply(spark, text.parse_decimal, cases) == list(cases.values())


def test_parse_decimal_returns_null_for_invalid_input(spark):
    invalid = [
        None,
        "",
        " ",
        "nan",
        "Infinity",
        "1e999",
        "-1e999",
        "1d",
        "0x1p3",
        "\t1",
        "1 2",
    ]
    invalid += ["\N{ARABIC-INDIC DIGIT ONE}", "1\n", "e", "1e", "+-1"]
    assert apply(spark, text.parse_decimal, invalid) == [None] * len(invalid)


def test_parse_integer_accepts_only_32_bit_integers(spark):
    cases = {"03": 3, " +2 ": 2, "-2147483648": -(2**31)}
    cases |= dict.fromkeys(["2147483648", "1.0", "+"])
    assert apply(spark, text.parse_integer, cases) == list(cases.values())


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('",a é\\', max_size=5), min_size=27, max_size=27), min_size=5
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_field_splitting_and_counting_round_trip_with_csv_writer(
    spark, records, quoting
):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines = buffer.getvalue().splitlines()
    expected = [[value or None for value in record] for record in records]

    fields = apply(
        spark, lambda line: F.transform(text.csv_fields(line), text.unquote), lines
    )
    assert fields == expected
    lines_df = make_df(
        spark, [{"line": line} for line in lines], build_string_schema(["line"])
    )
    parsed = split_records(lines_df, "line", RAW_COLUMNS).collect()
    assert [[record[name] for name in RAW_COLUMNS] for record in parsed] == expected
    assert all(apply(spark, lambda line: text.has_min_csv_fields(line, 27), lines))
    assert not any(apply(spark, lambda line: text.has_min_csv_fields(line, 28), lines))


def test_csv_fields_does_not_split_long_quoted_field(spark):
    line = 'a,"' + 'x,""' * 50_000 + '",b'
    assert apply(spark, lambda value: F.size(text.csv_fields(value)), [line]) == [3]


def test_strict_cast_reports_malformed_value_and_allows_blanks(spark):
    schema = TABLE_SCHEMAS["curated_strings"]
    blanks_df = make_df(spark, [{"month": " ", "dep_delay": ""}], schema)
    assert set(curation.cast_measures(blanks_df, strict=True).first()) == {None}
    with pytest.raises(PySparkException, match="Malformed arr_delay: nan"):
        curation.cast_measures(
            make_df(spark, [{"arr_delay": "nan"}], schema), strict=True
        ).collect()
