"""Tests for monthly delay and carrier ranking against hand-computed values on a small dataset."""

from dataclasses import replace
from math import inf

import pytest

from tarmac.functions.measures import OPERATED, REPORTED
from tarmac.operators import delays
from tests.builders import make_causes, make_flight, make_df
from tests.comparing import assert_rows_equal

NULL_DELAY_CAUSES = [None] * 5


@pytest.fixture(scope="module")
def flights(spark):
    def make_row(carrier, dep_delay=None, arr_delay=None, **overrides):
        return make_flight(
            op_unique_carrier=carrier,
            dep_delay=dep_delay,
            arr_delay=arr_delay,
            **overrides
        )

    rows = [
        make_row("AA", -27, -30),
        make_row("AA", -1, 5),
        make_row("AA", 99, 100, **make_causes(50, 0, 10, 0, 40)),
        make_row("AA", 3403, 3400, **make_causes(3000, 100, 0, 0, 300)),
        make_row("AA", 26, cancelled=1),
        make_row("AA", cancelled=1),
        make_row("DL", 10, 3, diverted=1),
        make_row("DL", 2, 8),
        make_row("DL", 0, 4),
        make_row("DL", month=2, cancelled=1, diverted=1),
        make_row("UA", 20, 30, **make_causes(10, None, 0, 0, 20)),
        make_row("UA", 40, 50, **make_causes(20, 10, 0, 0, 20)),
        make_row("HA", cancelled=1),
    ]
    return make_df(spark, rows)


def test_reported_monthly_delay_includes_cancelled_flight_delays(flights):
    assert_rows_equal(
        delays.monthly_delay(flights, REPORTED),
        [
            (1, "AA", 700, -27, 3403, 100 / 3),
            (1, "DL", 4, 0, 10, 0),
            (2, "DL", None, None, None, 100),
        ],
    )


def test_operated_monthly_delay_excludes_cancelled_flight_delays_and_fills_empty_groups(
    flights,
):
    assert_rows_equal(
        delays.monthly_delay(flights, OPERATED),
        [
            (1, "AA", 868.5, -27, 3403, 100 / 3),
            (1, "DL", 4, 0, 10, 0),
            (2, "DL", 0, inf, -inf, 100),
        ],
    )


def test_monthly_delay_filters_by_given_carriers(flights):
    assert_rows_equal(
        delays.monthly_delay(flights, carriers=["UA", "dl"]), [(1, "UA", 30, 20, 40, 0)]
    )


def test_reported_ranking_subtracts_cancelled_and_diverted_and_sorts_nulls_last(
    flights,
):
    assert [
        tuple(row) for row in delays.carrier_ranking(flights, REPORTED).collect()
    ] == [
        ("AA", 4, 868.75, 1525, 50, 5, 0, 170),
        ("UA", 2, 40, 15, 5, 0, 0, 20),
        ("DL", 1, 15, *NULL_DELAY_CAUSES),
        ("HA", 0, None, *NULL_DELAY_CAUSES),
    ]


def test_operated_ranking_zero_fills_carriers_without_causes_unless_disabled(flights):
    population = replace(OPERATED, min_flights=None)
    assert [
        tuple(row) for row in delays.carrier_ranking(flights, population).collect()
    ] == [
        ("AA", 4, 868.75, 1525, 50, 5, 0, 170),
        ("UA", 2, 40, 20, 10, 0, 0, 20),
        ("DL", 2, 0, 0, 0, 0, 0, 0),
        ("HA", 0, 0, 0, 0, 0, 0, 0),
    ]
    unfilled_df = delays.carrier_ranking(flights, replace(population, fill_empty=False))
    assert tuple(unfilled_df.collect()[2]) == ("DL", 2, 6, *NULL_DELAY_CAUSES)


def test_operated_ranking_requires_more_than_500_completed_flights(spark):
    rows = [make_flight(op_unique_carrier="AA")] * 500 + [
        make_flight(op_unique_carrier="AA", diverted=1)
    ]
    rows += [make_flight(op_unique_carrier="DL", cancelled=2, diverted=None)] * 501
    ranking_df = delays.carrier_ranking(make_df(spark, rows), OPERATED)
    assert_rows_equal(
        ranking_df.select("op_unique_carrier", "n_flights"), [("DL", 501)]
    )


def test_ranking_breaks_ties_by_ascending_carrier_code(spark):
    rows = [
        make_flight(op_unique_carrier=code, arr_delay=5)
        for code in ("aa", "ZZ", "AA ", "AA")
    ]
    ranking_df = delays.carrier_ranking(make_df(spark, rows), k=3)
    assert [row.op_unique_carrier for row in ranking_df.collect()] == [
        "AA",
        "AA ",
        "ZZ",
    ]
