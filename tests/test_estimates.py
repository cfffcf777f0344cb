"""Tests for sketches and confidence intervals against exact results and bootstrap resampling."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tarmac.operators import distributions, sketches
from tarmac.queries import estimates
from tarmac.queries.sql_fragments import ARRIVALS
from tests.builders import day, make_flight, make_df
from tests.comparing import assert_rows_equal, to_tuples, run_sql


@pytest.fixture(scope="module")
def arrivals(sample_dir) -> pd.DataFrame:
    return run_sql(f"SELECT * FROM {ARRIVALS}", sample_dir).to_pandas()


def generate_flights_df(spark, n_rows, **column_exprs):
    """Generate ``n_rows`` default flights, overriding columns with SQL expressions on the row ``id``."""
    constants = {
        name: F.lit(value)
        for name, value in make_flight(dep_delay=20, arr_delay=20).items()
    }
    computed = {name: F.expr(expression) for name, expression in column_exprs.items()}
    return spark.range(n_rows, numPartitions=4).withColumns({**constants, **computed})


def test_percentiles_are_within_rank_error_bound(spark, sample_dir, arrivals):
    actual = estimates.approx_delay_percentiles(spark, sample_dir).collect()
    groups = {
        key: group for key, group in arrivals.groupby(["op_unique_carrier", "month"])
    }
    groups |= {
        (carrier, None): group
        for carrier, group in arrivals.groupby("op_unique_carrier")
    }
    assert len(actual) == len(groups)
    for row in actual:
        delays = groups[row.op_unique_carrier, row.month].arr_delay
        assert row.n_flights == len(delays)
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.arange((delays < value).sum() + 1, (delays <= value).sum() + 1)
            assert (
                np.abs(ranks - quantile * len(delays)).min() <= 0.002 * len(delays) + 1
            )


def test_percentiles_count_duplicates_and_skip_flights_without_arrival(spark):
    rows = [make_flight(arr_delay=-5, cancelled=None)] * 8 + [
        make_flight(month=2, arr_delay=70, diverted=2)
    ]
    rows += [make_flight(arr_delay=900, diverted=1), make_flight(month=3)]
    assert_rows_equal(
        sketches.delay_percentiles(make_df(spark, rows)),
        [
            ("AA", 1, 8, -5, -5, -5),
            ("AA", 2, 1, 70, 70, 70),
            ("AA", None, 9, -5, 70, 70),
        ],
    )


def test_percentiles_are_accurate_at_high_cardinality(spark):
    flights_df = generate_flights_df(
        spark, 400_000, arr_delay="double(id * 7919 % 400000)"
    )
    for row in sketches.delay_percentiles(flights_df).collect():
        assert [row.p50, row.p90, row.p99] == pytest.approx(
            [200_000, 360_000, 396_000], abs=800
        )


def test_distinct_aircraft_estimates_are_within_tolerance_on_sample(spark, sample_dir):
    statement = """
        SELECT origin, month, count(*), count(DISTINCT tail_num),
               count(DISTINCT tail_num) FILTER (dep_delay >= 15)
        FROM flights GROUP BY origin, ROLLUP (month)
    """
    expected = {row[:2]: row[2:] for row in to_tuples(run_sql(statement, sample_dir))}
    actual = to_tuples(estimates.approx_distinct_aircraft(spark, sample_dir))
    assert len(actual) == len(expected)
    for origin, month, n_rows, *approx_counts in actual:
        expected_n_rows, *exact_counts = expected[origin, month]
        assert n_rows == expected_n_rows and approx_counts == pytest.approx(
            exact_counts, rel=0.05, abs=3
        )
        assert [n == 0 for n in approx_counts] == [n == 0 for n in exact_counts]


def test_high_cardinality_aircraft_estimates_ignore_duplicates_and_row_order(spark):
    flights_df = generate_flights_df(spark, 60_000, tail_num="string(id)")
    baseline = to_tuples(
        sketches.distinct_aircraft(flights_df.coalesce(1)).drop("n_rows")
    )
    assert baseline[0][2] == pytest.approx(60_000, rel=0.03)
    result_df = sketches.distinct_aircraft(flights_df.union(flights_df).repartition(7))
    assert_rows_equal(result_df.drop("n_rows"), baseline)


def test_distinct_aircraft_counts_empty_tail_number_but_not_null(spark):
    rows = [make_flight(tail_num=""), make_flight(tail_num=None, dep_delay=99)]
    expected = [("AAA", 1, 2, 1, 0), ("AAA", None, 2, 1, 0)]
    assert_rows_equal(sketches.distinct_aircraft(make_df(spark, rows)), expected)


def test_frequent_routes_are_within_error_bounds_on_sample(spark, sample_dir, arrivals):
    exact_counts = arrivals[arrivals.arr_delay >= 15].groupby(["origin", "dest"]).size()
    total = exact_counts.sum()
    actual = estimates.approx_frequent_late_routes(spark, sample_dir).collect()
    assert {(row.origin, row.dest) for row in actual} >= set(
        exact_counts[exact_counts > 0.002 * total].index
    )
    for row in actual:
        exact_count = exact_counts[row.origin, row.dest]
        assert (
            exact_count >= 0.001 * total
            and abs(row.n_late - exact_count) <= 0.001 * total
        )
        assert row.n_late_total == total


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    origin = """CASE WHEN id % 450 = 0 THEN 'just, "over"' WHEN id % 1100 = 1 THEN 'under'
                     ELSE string(id) END"""
    (row,) = sketches.frequent_late_routes(
        generate_flights_df(spark, 200_000, origin=origin)
    ).collect()
    assert row.origin == 'just, "over"' and row.n_late == pytest.approx(445, abs=200)


def test_confidence_intervals_match_cluster_bootstrap_by_day(
    spark, sample_dir, arrivals
):
    rng = np.random.default_rng(0)
    actual = estimates.carrier_delay_confidence(spark, sample_dir).collect()
    assert len(actual) == arrivals.op_unique_carrier.nunique()
    for row in actual:
        carrier_arrivals = arrivals[arrivals.op_unique_carrier == row.op_unique_carrier]
        daily_totals = (
            carrier_arrivals.groupby("fl_date")
            .arr_delay.agg(["sum", "count"])
            .to_numpy()
        )
        assert (row.n_flights, row.n_days) == (len(carrier_arrivals), len(daily_totals))
        assert row.arr_delay_mean == pytest.approx(carrier_arrivals.arr_delay.mean())
        if len(daily_totals) < 30:
            assert (row.std_error, row.ci_low, row.ci_high) == (None, None, None)
            continue
        delay_sums, flight_counts = (
            rng.choice(daily_totals, size=(20_000, len(daily_totals))).sum(axis=1).T
        )
        bootstrap_means = delay_sums / flight_counts
        assert row.std_error == pytest.approx(bootstrap_means.std(), rel=0.05)
        bootstrap_ci = np.percentile(bootstrap_means, [2.5, 97.5])
        assert [row.ci_low, row.ci_high] == pytest.approx(
            bootstrap_ci, abs=0.2 * row.std_error
        )


def test_confidence_interval_has_zero_width_for_identical_days(spark):
    flights_df = make_df(
        spark, [make_flight(fl_date=day(n), arr_delay=7) for n in range(30)]
    )
    assert_rows_equal(
        distributions.mean_confidence(flights_df), [("AA", 30, 30, 7, 0, 7, 7)]
    )
