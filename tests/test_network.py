"""Tests comparing the graph algorithms with single-machine reference implementations."""

import random
from collections import Counter

import pytest

from tarmac.operators import network
from tarmac.queries.airports import airport_delay_influence
from tests.builders import make_flight, make_df
from tests.comparing import assert_rows_equal, to_tuples, run_sql


def compute_reference_pagerank(late_flights, damping=0.85):
    airports = {code for origin, dest, _ in late_flights for code in (origin, dest)}
    inbound_delay = Counter()
    outbound_delay = Counter()
    for origin, dest, minutes in late_flights:
        inbound_delay[dest] += minutes
        outbound_delay[origin] += minutes
    scores = dict.fromkeys(airports, 1 / len(airports))
    for _ in range(250):
        dangling_mass = sum(
            scores[code] for code in airports if code not in inbound_delay
        )
        next_scores = dict.fromkeys(
            airports, (1 - damping + damping * dangling_mass) / len(airports)
        )
        for origin, dest, minutes in late_flights:
            next_scores[origin] += (
                damping * scores[dest] * minutes / inbound_delay[dest]
            )
        scores = next_scores
    return [(code, outbound_delay[code], score) for code, score in scores.items()]


def test_influence_matches_reference_pagerank_on_sample_data(spark, sample_dir):
    sql = """
        SELECT origin, dest, arr_delay FROM flights
        WHERE cancelled IS DISTINCT FROM 1 AND diverted IS DISTINCT FROM 1
          AND arr_delay >= 15 AND origin <> dest
    """
    expected = compute_reference_pagerank(to_tuples(run_sql(sql, sample_dir)))
    assert_rows_equal(airport_delay_influence(spark, sample_dir), expected)


def test_influence_converges_with_hub_and_dangling_nodes(spark):
    rng = random.Random(0)
    codes = ["A", "a", "A ", "", "B", "C", "D"]
    late_flights = [(*rng.sample(codes, 2), rng.randint(15, 99)) for _ in range(12)]
    late_flights += [(f"only sends {n}", "HUB", 20 + n) for n in range(5)]
    late_flights += [
        (*edge, 30) for code in codes for edge in ((code, "HUB"), ("HUB", code))
    ]
    rows = [
        make_flight(origin=origin, dest=dest, arr_delay=minutes)
        for origin, dest, minutes in late_flights
    ]
    rows += [make_flight(dest="AAA", arr_delay=50), make_flight(arr_delay=14)]
    rows += [make_flight(arr_delay=50, diverted=1)]
    assert_rows_equal(
        network.delay_influence(make_df(spark, rows)),
        compute_reference_pagerank(late_flights),
    )


@pytest.mark.parametrize("analysis", [network.delay_influence, network.fewest_legs])
def test_graph_without_edges_returns_no_rows(spark, analysis):
    assert_rows_equal(analysis(make_df(spark, [make_flight(cancelled=1)])), [])


def test_fewest_legs_handles_more_spokes_than_bitmask_word_size(spark):
    spokes = [f"S{n}" for n in range(130)]
    rows = [make_flight(origin=spoke, dest="HUB") for spoke in spokes]
    rows += [make_flight(origin="HUB", dest="S0")]
    rows += [make_flight(op_unique_carrier="DL", origin="S0", dest="END")]
    assert_rows_equal(
        network.fewest_legs(make_df(spark, rows)),
        [
            *[("AA", spoke, "HUB", 1) for spoke in spokes],
            *[("AA", spoke, "S0", 2) for spoke in spokes[1:]],
            ("AA", "HUB", "S0", 1),
            ("DL", "S0", "END", 1),
        ],
    )


@pytest.mark.parametrize("n_airports", [5, 11])
def test_fewest_legs_finds_all_pairs_in_directed_cycle(spark, n_airports):
    nodes = range(n_airports)
    rows = [make_flight(origin=str(n), dest=str((n + 1) % n_airports)) for n in nodes]
    expected = [
        ("AA", str(a), str(b), (b - a) % n_airports)
        for a in nodes
        for b in nodes
        if a != b
    ]
    assert_rows_equal(network.fewest_legs(make_df(spark, rows + rows)), expected)
