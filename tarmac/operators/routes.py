"""Delay metrics for routes and scheduled services. Routes are directional."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import bin_start, percent, ratio
from tarmac.functions.status import has_arrival, is_completed, is_late
from tarmac.operators.ordering import (
    descending_order,
    previous_month_value,
    consecutive_run_id,
    top_k_per_group,
)
from tarmac.schema import CARRIER, ROUTE

SERVICE_KEY = (CARRIER, "op_carrier_fl_num", *ROUTE)


def worst_routes(flights: DataFrame, k: int = 10, min_flights: int = 10) -> DataFrame:
    """Return each carrier's top ``k`` routes by mean arrival delay, subject to ``min_flights``."""
    metric_columns = ["n_flights", "arr_delay_mean", "late_pct"]
    routes = (
        flights.filter(has_arrival())
        .groupBy(CARRIER, *ROUTE)
        .agg(
            F.count("*").alias("n_flights"),
            F.avg("arr_delay").alias("arr_delay_mean"),
            percent(F.count_if(is_late("arr_delay")), F.count("*")).alias("late_pct"),
        )
        .filter(F.col("n_flights") >= min_flights)
    )
    ranked_routes = top_k_per_group(
        routes, [CARRIER], descending_order("arr_delay_mean", *ROUTE), k
    )
    return ranked_routes.select(CARRIER, "rank", *ROUTE, *metric_columns)


def route_adjusted_delay(flights: DataFrame) -> DataFrame:
    """Compare each carrier's arrival delay with its peers on the same route in the same month.

    The peer mean is derived from the market totals minus the carrier's own, avoiding a self-join.
    Flights are pre-aggregated by delay, so even the busiest market has only one row per carrier
    and whole minute of delay.
    """
    market_key = [*ROUTE, "month"]
    delay_counts = (
        flights.filter(has_arrival())
        .groupBy(*market_key, CARRIER, "arr_delay")
        .agg(F.count("*").alias("n"))
    )
    n = F.col("n")
    delay = F.col("arr_delay")
    peer_delay = F.col("peer_delay")

    def sum_over_peers(value: Column) -> Column:
        carrier_total = F.sum(value).over(Window.partitionBy(*market_key, CARRIER))
        return F.sum(value).over(Window.partitionBy(*market_key)) - carrier_total

    weight = F.when(peer_delay.isNotNull(), n).otherwise(0)
    n_compared = F.sum(weight)
    n_worse = F.sum(F.when(delay > peer_delay, n).otherwise(0))
    return (
        delay_counts.withColumn(
            "peer_delay", ratio(sum_over_peers(n * delay), sum_over_peers(n))
        )
        .groupBy(CARRIER)
        .agg(
            F.sum(n).alias("n_flights"),
            n_compared.alias("n_compared"),
            ratio(F.sum(weight * delay), n_compared).alias("own_delay_mean"),
            ratio(F.sum(weight * peer_delay), n_compared).alias("peer_delay_mean"),
            percent(n_worse, n_compared).alias("worse_pct"),
        )
    )


def decompose_delay_change(flights: DataFrame) -> DataFrame:
    """Decompose each carrier's month-over-month change in mean arrival delay into two effects.

    ``performance_effect`` is the change in delay on routes flown in both months, weighted by the
    current month's volumes. ``mix_effect`` is the remainder, caused by changes in which routes
    are flown and in their relative volumes.
    """
    route_change = F.col("route_mean") - previous_month_value(
        "route_mean", [CARRIER, *ROUTE]
    )
    mean_change = F.col("arr_delay_mean") - previous_month_value(
        "arr_delay_mean", [CARRIER]
    )
    n_flights = F.sum("n")
    return (
        flights.filter(has_arrival())
        .groupBy(CARRIER, *ROUTE, F.trunc("fl_date", "month").alias("month_start"))
        .agg(F.count("*").alias("n"), F.sum("arr_delay").alias("minutes"))
        .withColumn("route_mean", F.col("minutes") / F.col("n"))
        .withColumn("added", F.col("n") * route_change)
        .groupBy(CARRIER, "month_start")
        .agg(
            n_flights.alias("n_flights"),
            (F.sum("minutes") / n_flights).alias("arr_delay_mean"),
            (F.zeroifnull(F.sum("added")) / n_flights).alias("performance_effect"),
        )
        .withColumn("mean_change", mean_change)
        .filter(F.col("mean_change").isNotNull())
        .withColumn("mix_effect", F.col("mean_change") - F.col("performance_effect"))
    )


def airborne_recovery(flights: DataFrame) -> DataFrame:
    """Measure the delay recovered en route, per carrier and 250-mile distance bin.

    Large gains suggest schedule padding. ``recovered_pct`` is the percentage of late departures
    that still arrived on time.
    """
    distance_bin = bin_start(F.col("distance"), width=250, lowest=0, highest=2500)
    is_late_departure = is_late("dep_delay")
    n_recovered = F.count_if(is_late_departure & ~is_late("arr_delay"))
    return (
        flights.filter(has_arrival() & F.col("dep_delay").isNotNull())
        .groupBy(CARRIER, distance_bin.alias("distance_band"))
        .agg(
            F.count("*").alias("n_flights"),
            F.avg(F.col("dep_delay") - F.col("arr_delay")).alias("minutes_gained_mean"),
            F.count_if(is_late_departure).alias("n_left_late"),
            percent(n_recovered, F.count_if(is_late_departure)).alias("recovered_pct"),
        )
    )


def find_chronically_late_services(
    flights: DataFrame, min_flights: int = 10
) -> DataFrame:
    """Find the months in which over half of a service's flights were late, cancelled or diverted.

    ``months_running`` is the service's streak of such months, up to and including this one.
    """
    chronic_months = (
        flights.groupBy(*SERVICE_KEY, F.trunc("fl_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~is_completed() | is_late("arr_delay")).alias("n_bad"),
        )
        .filter(
            (F.col("n_rows") >= min_flights) & (F.col("n_bad") * 2 > F.col("n_rows"))
        )
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    run_window = Window.partitionBy(*SERVICE_KEY, "run").orderBy("month_start")
    return (
        chronic_months.withColumn("run", consecutive_run_id(month_index, SERVICE_KEY))
        .withColumn("months_running", F.row_number().over(run_window))
        .drop("run")
    )
