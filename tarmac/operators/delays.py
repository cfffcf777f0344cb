"""Aggregations for the two published results: monthly departure delay and the carrier ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import alias_columns
from tarmac.functions.measures import (
    ARRIVAL_SUMS,
    OPERATED,
    POPULATIONS,
    REPORTED,
    Population,
    Totals,
    arrival_metrics,
    merged_totals,
    departure_metrics,
    flight_totals,
    net_flights,
)
from tarmac.functions.status import flight_status, has_delay_causes
from tarmac.operators.ordering import descending_order, top_k
from tarmac.schema import CARRIER, CARRIER_MONTH, FLIGHT_KEY

# Default carriers for the monthly result, and default number of carriers in the ranking.
DEFAULT_CARRIERS = ("AA", "DL")
DEFAULT_TOP_K = 10

# Grouping keys for each grain of ``delay_rollup``.
_GRAINS = {
    "carrier_month": (CARRIER, "year", "month"),
    "carrier_year": (CARRIER, "year"),
    "carrier": (CARRIER,),
    "month": ("year", "month"),
    "year": ("year",),
    "all": (),
}


def of_carriers(
    df: DataFrame, carriers: Sequence[str] | None = DEFAULT_CARRIERS
) -> DataFrame:
    """Filter to rows that exactly match one of ``carriers``, or keep all rows if it is ``None``."""
    return df if carriers is None else df.filter(F.col(CARRIER).isin(*carriers))


def aggregate_totals(
    flights: DataFrame, keys: Sequence[str], population: Population
) -> DataFrame:
    """Aggregate flights to one row of totals per group. Spark prunes any unused totals."""
    return flights.groupBy(*keys).agg(*alias_columns(flight_totals(population)))


def merge_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial totals into one row per group of ``keys``."""
    return totals.groupBy(*keys).agg(*alias_columns(merged_totals()))


def _columns_by_name(totals: DataFrame) -> Totals:
    return {name: F.col(name) for name in totals.columns}


def monthly_metrics(
    totals: DataFrame, population: Population, with_row_count: bool = False
) -> DataFrame:
    """Compute monthly departure metrics from totals per month and carrier."""
    metrics = departure_metrics(_columns_by_name(totals), population.fill_empty)
    return totals.select(
        *CARRIER_MONTH, *(["n_rows"] if with_row_count else []), *alias_columns(metrics)
    )


def carrier_metrics(totals: DataFrame, population: Population) -> DataFrame:
    """Compute each carrier's flight count and mean delays from its totals."""
    return totals.select(
        CARRIER,
        *alias_columns(
            arrival_metrics(_columns_by_name(totals), population.fill_empty)
        ),
    )


def filter_by_min_flights(metrics: DataFrame, min_flights: int | None) -> DataFrame:
    """Keep groups with ``n_flights >= min_flights``, or all groups if the minimum is ``None``."""
    return (
        metrics
        if min_flights is None
        else metrics.filter(F.col("n_flights") >= min_flights)
    )


def ranking_order() -> list[Column]:
    """Return the sort order: mean arrival delay descending, then carrier code ascending."""
    return descending_order("arr_delay_mean", CARRIER)


def top_delayed_carriers(
    metrics: DataFrame, population: Population, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` rows of ``carrier_metrics`` that meet the minimum flight count."""
    return top_k(
        filter_by_min_flights(metrics, population.min_flights), ranking_order(), k
    )


def monthly_delay(
    flights: DataFrame,
    population: Population = REPORTED,
    carriers: Sequence[str] | None = DEFAULT_CARRIERS,
    with_row_count: bool = False,
) -> DataFrame:
    """Compute departure delay and cancellation rate per month and carrier (batch or streaming).

    The same month number is combined across years; use ``delay_rollup`` to keep years separate.
    """
    totals = aggregate_totals(of_carriers(flights, carriers), CARRIER_MONTH, population)
    return monthly_metrics(totals, population, with_row_count)


def sort_by_carrier_and_month(monthly: DataFrame) -> DataFrame:
    """Coalesce a monthly result to one partition and sort it by carrier, then month."""
    return monthly.coalesce(1).sortWithinPartitions(CARRIER, F.asc_nulls_last("month"))


def carrier_delay(flights: DataFrame, population: Population = REPORTED) -> DataFrame:
    """Compute flight count and mean arrival and cause delays per carrier (batch or streaming)."""
    return carrier_metrics(aggregate_totals(flights, [CARRIER], population), population)


def carrier_ranking(
    flights: DataFrame, population: Population = REPORTED, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` carriers by mean arrival delay, with the means of the five causes."""
    return top_delayed_carriers(carrier_delay(flights, population), population, k)


def classify_flights(flights: DataFrame) -> DataFrame:
    """Return each flight's key and arrival delay, with its ``status`` and ``cause_attributed``."""
    return flights.select(
        *FLIGHT_KEY,
        "arr_delay",
        flight_status().alias("status"),
        has_delay_causes().alias("cause_attributed"),
    )


def status_counts(flights: DataFrame) -> DataFrame:
    """Count flights by status per month and carrier, alongside the reported population's net count.

    ``net_flights`` differs from ``n_completed`` where flags are missing, invalid or both set.
    """
    operated = flight_totals(OPERATED)
    return flights.groupBy(*CARRIER_MONTH).agg(
        operated["n_rows"].alias("n_rows"),
        operated["cancellations"].alias("n_cancelled"),
        operated["diversions"].alias("n_diverted"),
        net_flights(operated).alias("n_completed"),
        net_flights(flight_totals(REPORTED)).alias("net_flights"),
    )


def delay_totals(flights: DataFrame) -> DataFrame:
    """Sum arrival and per-cause delay minutes by carrier and population in a single scan."""
    structs = []
    for population in POPULATIONS.values():
        totals = flight_totals(population)
        sums = {name: totals[name] for name in ("n_attributed", *ARRIVAL_SUMS)}
        structs.append(
            F.struct(F.lit(population.name).alias("population"), *alias_columns(sums))
        )
    per_carrier = flights.groupBy(CARRIER).agg(F.array(*structs).alias("populations"))
    return per_carrier.select(CARRIER, F.inline("populations"))


def compare_monthly_populations(flights: DataFrame) -> DataFrame:
    """Compare monthly mean departure delay and cancellation rate between the two populations.

    ``n_cancelled_with_delay`` counts the flights included in the reported mean only.
    """
    reported_totals = flight_totals(REPORTED)
    operated_totals = flight_totals(OPERATED)
    reported = departure_metrics(reported_totals)
    operated = departure_metrics(operated_totals)
    n_excluded = reported_totals["n_dep_delays"] - operated_totals["n_dep_delays"]
    return flights.groupBy(*CARRIER_MONTH).agg(
        reported["dep_delay_mean"].alias("mean_reported"),
        operated["dep_delay_mean"].alias("mean_operated"),
        reported["cancellation_rate"].alias("rate_reported"),
        operated["cancellation_rate"].alias("rate_operated"),
        n_excluded.alias("n_cancelled_with_delay"),
    )


def compare_ranking_populations(
    flights: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return reported and operated ranks for carriers in the top ``k`` of either population."""
    reported = arrival_metrics(flight_totals(REPORTED), REPORTED.fill_empty)
    operated = arrival_metrics(flight_totals(OPERATED), OPERATED.fill_empty)
    per_carrier = flights.groupBy(CARRIER).agg(
        operated["n_flights"].alias("n_completed"),
        reported["arr_delay_mean"].alias("mean_reported"),
        operated["arr_delay_mean"].alias("mean_operated"),
    )
    # These windows process one row per carrier, regardless of flight volume.
    is_eligible = F.col("n_completed") >= OPERATED.min_flights
    reported_window = Window.orderBy(*descending_order("mean_reported", CARRIER))
    operated_window = Window.partitionBy(is_eligible).orderBy(
        *descending_order("mean_operated", CARRIER)
    )
    return per_carrier.withColumns(
        {
            "rank_reported": F.row_number().over(reported_window),
            "rank_operated": F.when(is_eligible, F.row_number().over(operated_window)),
        }
    ).filter(F.least("rank_reported", "rank_operated") <= k)


def delay_rollup(flights: DataFrame) -> DataFrame:
    """Roll up reported departure metrics by carrier, year and month of ``fl_date``.

    Subtotals are re-aggregated from the finest grain, so flights are neither replicated per
    grouping set nor weighted unequally. ``grain`` identifies each row's aggregation level.
    """
    keys = _GRAINS["carrier_month"]
    with_date_parts = flights.withColumns(
        {"year": F.year("fl_date"), "month": F.month("fl_date")}
    )
    is_grouped = F.array(*[F.grouping(key) == 0 for key in keys])
    rollup = (
        aggregate_totals(with_date_parts, keys, REPORTED)
        .groupingSets(list(_GRAINS.values()), *keys)
        .agg(is_grouped.alias("is_grouped"), *alias_columns(merged_totals()))
    )
    grain_labels = [
        F.when(F.col("is_grouped") == F.lit([key in grain_keys for key in keys]), grain)
        for grain, grain_keys in _GRAINS.items()
    ]
    metrics = departure_metrics(_columns_by_name(rollup))
    return rollup.select(
        F.coalesce(*grain_labels).alias("grain"),
        *keys,
        "n_rows",
        *alias_columns(metrics),
    )
