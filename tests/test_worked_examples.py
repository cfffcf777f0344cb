"""Test analyses on small synthetic flight datasets against hand-calculated results."""

from datetime import date

from tarmac.operators import airports, rotations, routes
from tarmac.plans.cleaning import write_deduplicated
from tarmac.queries.measures import sort_by_month
from tarmac.schema import FLIGHTS_SCHEMA, TABLE_SCHEMAS
from tests.builders import DAY, make_causes, day, make_flight, make_df, write_parquet
from tests.comparing import assert_rows_equal, to_tuples


def make_flight_leg(crs_dep_time, origin, dest, **overrides):
    return make_flight(
        **{"tail_num": "N1", **overrides},
        crs_dep_time=crs_dep_time,
        origin=origin,
        dest=dest
    )


# One aircraft's daily rotation. The first leg's delay propagates through the next two legs,
# and the fourth leg starts a new delay chain.
ROTATION = [
    make_flight_leg(
        600, "A", "B", dep_delay=35, arr_delay=40, **make_causes(30, 10, 0, 0, 0)
    ),
    *[
        make_flight_leg(
            900, "B", "C", dep_delay=25, arr_delay=40, **make_causes(0, 0, 20, 0, 20)
        )
    ]
    * 2,
    make_flight_leg(1000, "C", "X", cancelled=1, dep_delay=500, arr_delay=500),
    make_flight_leg(
        1200, "C", "D", dep_delay=5, arr_delay=16, **make_causes(0, None, -3, 0, 16)
    ),
    make_flight_leg(1500, "D", "E", dep_delay=0, arr_delay=-5),
    make_flight_leg(
        1800, "E", "F", op_unique_carrier="DL", dep_delay=20, late_aircraft_delay=18
    ),
    make_flight_leg(
        600,
        "F",
        "A",
        fl_date=day(1),
        dep_delay=50,
        arr_delay=50,
        late_aircraft_delay=50,
    ),
    make_flight_leg(700, "A", "B", tail_num=None, late_aircraft_delay=99),
]


def test_delay_chains_trace_back_to_root_leg(spark):
    assert_rows_equal(
        rotations.delay_chains(make_df(spark, ROTATION)),
        [("N1", DAY, 600, "A", 40, 2, 36, "D"), ("N1", DAY, 1500, "D", -5, 1, 18, "F")],
    )


def test_propagated_delay_is_attributed_to_previous_leg_causes(spark):
    # The first three legs' attributed minutes are (30, 10, 0), (15, 5, 20) and (6, 2, 8).
    assert_rows_equal(
        rotations.root_cause_minutes(make_df(spark, ROTATION)),
        [("AA", 51, 17, 28, 0, 50), ("DL", 0, 0, 0, 0, 18)],
    )


def test_departures_are_binned_by_inbound_delay(spark):
    assert_rows_equal(
        rotations.inbound_delay_effect(make_df(spark, ROTATION)),
        [("AA", 30, 2, 40, 15, 50), ("AA", 15, 1, 16, 0, 0), ("DL", 0, 1, -5, 20, 100)],
    )


def test_congestion_window_spans_thirty_minutes_each_side_and_crosses_midnight(spark):
    rows = [
        make_flight(crs_dep_time=2330, dep_delay=10),
        make_flight(crs_dep_time=2400, dep_delay=20),
        make_flight(fl_date=day(1), crs_dep_time=30, cancelled=1),
        make_flight(fl_date=day(1), crs_dep_time=101, dep_delay=7),
        *[make_flight(origin="CCC", crs_dep_time=2400)] * 2,
        make_flight(dep_delay=99),
    ]
    assert_rows_equal(
        airports.departure_congestion(make_df(spark, rows)),
        [("AAA", 1, 2, 10), ("AAA", 2, 1, 20), ("AAA", 0, 1, 7), ("CCC", 1, 2, None)],
    )


def test_route_adjusted_delay_compares_carriers_on_same_route_and_month(spark):
    carrier_delays = [("AA", 10), ("AA", 30), ("DL", 20), ("UA", 0)]
    rows = [
        make_flight(op_unique_carrier=carrier, arr_delay=delay)
        for carrier, delay in carrier_delays
    ]
    rows += [make_flight(month=2, arr_delay=90), make_flight(arr_delay=90, diverted=1)]
    rows += [make_flight(op_unique_carrier="WN", origin="BBB", dest="AAA", arr_delay=5)]
    assert_rows_equal(
        routes.route_adjusted_delay(make_df(spark, rows)),
        [
            ("AA", 3, 2, 20, 10, 50),
            ("DL", 1, 1, 20, 40 / 3, 100),
            ("UA", 1, 1, 0, 20, 0),
            ("WN", 1, 0, None, None, None),
        ],
    )


def test_worst_routes_excludes_low_volume_routes_and_breaks_ties_by_airport(spark):
    delays = {"C": [10, 30], "B": [20, 20], "D": [0, 1], "E": [500]}
    rows = [
        make_flight(dest=dest, arr_delay=delay)
        for dest in delays
        for delay in delays[dest]
    ]
    assert_rows_equal(
        routes.worst_routes(make_df(spark, rows), k=2, min_flights=2),
        [("AA", 1, "AAA", "B", 2, 20, 100), ("AA", 2, "AAA", "C", 2, 20, 50)],
    )


def test_chronic_delay_streak_crosses_year_boundary_and_resets_on_non_chronic_or_missing_month(
    spark,
):
    months = [date(2024, 12, 1), *(date(2025, month, 1) for month in (1, 2, 3, 4, 6))]
    n_late = dict(zip(months, [6, 10, 7, 5, 6, 6]))
    rows = [
        make_flight(
            fl_date=month.replace(day=n + 1), arr_delay=15 if n < n_late[month] else 14
        )
        for month in months
        for n in range(10)
    ]
    chronic_df = routes.find_chronically_late_services(make_df(spark, rows))
    expected_streaks = zip(months, [1, 2, 3, None, 1, 1])
    assert_rows_equal(
        chronic_df.select("month_start", "n_bad", "months_running"),
        [
            (month, n_late[month], length)
            for month, length in expected_streaks
            if length
        ],
    )


def test_airports_are_ranked_overall_and_within_their_state(spark):
    mean_delays = {"B": 20, "A": 20, "C": 30, "D": 10, "unlisted": 15}
    rows = [
        make_flight(origin=code, dep_delay=mean_delays[code] + n)
        for code in mean_delays
        for n in (-1, 1)
    ]
    rows += [
        make_flight(origin="E", dep_delay=99),
        make_flight(origin="E", dep_delay=99, cancelled=1),
    ]
    states = {"A": "TX", "B": "TX", "C": "NY", "D": "NY", "E": "TX"}
    airport_rows = [
        {"airport_code": code, "state_abr": state} for code, state in states.items()
    ]
    airports_df = make_df(spark, airport_rows, TABLE_SCHEMAS["airports"])
    ranking_df = airports.delay_ranking(
        make_df(spark, rows), airports_df, min_departures=2
    )
    assert_rows_equal(
        ranking_df.select("origin", "cancellation_rate", "rank", "state_rank"),
        [
            ("C", 0, 1, 1),
            ("A", 0, 2, 1),
            ("B", 0, 3, 2),
            ("unlisted", 0, 4, None),
            ("D", 0, 5, 2),
            ("E", 50, None, None),
        ],
    )


def test_sort_by_month_orders_numerically_within_carrier(spark, tmp_path):
    unsorted_keys = [("DL", 2), ("AA", 10), ("AA", 2), ("DL", 1), ("AA", 12), ("AA", 1)]
    rows = [
        make_flight(op_unique_carrier=carrier, month=month)
        for carrier, month in unsorted_keys
    ]
    write_parquet(tmp_path / "flights.parquet", rows, FLIGHTS_SCHEMA)
    sorted_keys = to_tuples(
        sort_by_month(spark, str(tmp_path)).select("op_unique_carrier", "month")
    )
    assert sorted_keys == [
        ("AA", 1),
        ("AA", 2),
        ("AA", 10),
        ("AA", 12),
        ("DL", 1),
        ("DL", 2),
    ]


def test_write_deduplicated_overwrites_existing_table(spark, tmp_path):
    write_deduplicated(
        make_df(spark, [make_flight(origin="OLD")]), str(tmp_path / "out")
    )
    versions = [make_flight(dep_delay=9), *[make_flight(dep_delay=1, arr_delay=2)] * 2]
    write_deduplicated(make_df(spark, versions), str(tmp_path / "out"))
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_rows_equal(
        output_df.select("origin", "dep_delay", "n_copies", "n_versions"),
        [("AAA", 1, 3, 2)],
    )
