"""Carrier performance metrics, trends and rankings.

Every analysis first reduces flights to a few rows per carrier and period, using map-side partial
aggregation. Window functions run only on those rows, so large carriers do not cause skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import alias_columns, percent, ratio, sum_of
from tarmac.functions.status import (
    has_arrival,
    has_delay_causes,
    is_cancelled,
    is_completed,
    is_diverted,
    is_late,
)
from tarmac.operators.ordering import (
    descending_order,
    previous_month_value,
    top_k_per_group,
)
from tarmac.schema import CARRIER, CARRIER_MONTH, CAUSES, ROUTE
from tarmac.sources.scratch import materialize

# Maps each cancellation code to its reason.
CANCELLATION_REASONS = {"A": "carrier", "B": "weather", "C": "nas", "D": "security"}

# Large enough for a few hundred thousand (month, carrier) pairs.
_THRESHOLD_BROADCAST_BYTES = 8 * 2**20


def scorecard(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return each carrier's name, volume, punctuality, cancellations, diversions and delay stats."""
    arr_delay = F.when(is_completed(), F.col("arr_delay"))
    n_rows = F.count("*")
    metrics = {
        "n_rows": n_rows,
        "n_routes": F.count_distinct(*ROUTE),
        "n_aircraft": F.count_distinct("tail_num"),
        "on_time_pct": percent(
            F.count_if(has_arrival() & ~is_late("arr_delay")), n_rows
        ),
        "cancellation_rate": percent(F.count_if(is_cancelled()), n_rows),
        "diversion_rate": percent(F.count_if(is_diverted()), n_rows),
        "arr_delay_mean": F.avg(arr_delay),
        "arr_delay_stddev": F.stddev_samp(arr_delay),
    }
    return (
        flights.groupBy(CARRIER)
        .agg(*alias_columns(metrics))
        .join(carriers, CARRIER, "left")
        .select(CARRIER, "carrier_name", "carrier_kind", *metrics)
    )


def monthly_ranking(flights: DataFrame) -> DataFrame:
    """Rank carriers by mean arrival delay per calendar month, with month-over-month rank change.

    Previous values come from the preceding month, and are null if the carrier had no arrivals then.
    """
    month_window = Window.partitionBy("month_start").orderBy(
        *descending_order("arr_delay_mean", CARRIER)
    )
    ranked = (
        flights.filter(has_arrival())
        .groupBy(F.trunc("fl_date", "month").alias("month_start"), CARRIER)
        .agg(
            F.count("*").alias("n_flights"), F.avg("arr_delay").alias("arr_delay_mean")
        )
        .withColumn("rank", F.row_number().over(month_window))
    )
    return ranked.withColumns(
        {
            "previous_rank": previous_month_value("rank", [CARRIER]),
            "previous_mean": previous_month_value("arr_delay_mean", [CARRIER]),
        }
    ).withColumn("rank_change", F.col("previous_rank") - F.col("rank"))


def cause_shares(flights: DataFrame) -> DataFrame:
    """Compute each cause's share of delay minutes per carrier and month, and flag the main cause."""
    cause_totals = (
        flights.filter(has_delay_causes())
        .groupBy(*CARRIER_MONTH)
        .agg(
            F.array(*[F.zeroifnull(F.sum(cause)) for cause in CAUSES]).alias("sums"),
            F.array(*[F.count_if(F.col(cause) > 0) for cause in CAUSES]).alias(
                "counts"
            ),
        )
    )
    sums, index = F.col("sums"), F.col("index")
    total_minutes = sum_of(sums[i] for i in range(len(CAUSES)))
    return cause_totals.select(
        "*", F.posexplode(F.lit(list(CAUSES))).alias("index", "cause")
    ).select(
        *CARRIER_MONTH,
        "cause",
        sums[index].alias("minutes"),
        F.col("counts")[index].alias("n_flights"),
        percent(sums[index], total_minutes).alias("share_pct"),
        (F.array_position(sums, F.array_max(sums)) == index + 1).alias("is_main"),
    )


def cancellation_reasons(flights: DataFrame) -> DataFrame:
    """Count cancellations per month and carrier, with a column for each reason."""
    n_cancelled = F.count_if(is_cancelled())
    reason_counts = {
        f"n_{reason}": F.count_if(is_cancelled() & (F.col("cancellation_code") == code))
        for code, reason in CANCELLATION_REASONS.items()
    }
    return flights.groupBy(*CARRIER_MONTH).agg(
        F.count("*").alias("n_rows"),
        n_cancelled.alias("n_cancelled"),
        *alias_columns(reason_counts),
        (n_cancelled - sum_of(reason_counts.values())).alias("n_unknown"),
    )


def worst_departures(flights: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` longest departure delays per carrier and month, deduplicated by flight.

    Deduplicating up front would shuffle the whole table, so a first pass computes a lower bound to
    filter on. Flights on different days are distinct, so at least ``k`` flights reach the ``k``-th
    highest daily maximum, and no row below it can be in the top ``k``.
    """
    departures = flights.filter(F.col("dep_delay").isNotNull())
    daily_max = departures.groupBy(*CARRIER_MONTH, "fl_date").agg(
        F.max("dep_delay").alias("worst")
    )
    thresholds = (
        top_k_per_group(daily_max, CARRIER_MONTH, descending_order("worst"), k)
        .filter(F.col("rank") == k)
        .select(*CARRIER_MONTH, F.col("worst").alias("threshold"))
    )
    dedup_keys = ["fl_date", "op_carrier_fl_num", "origin"]
    threshold_lookup = materialize(thresholds, _THRESHOLD_BROADCAST_BYTES)
    candidates = (
        departures.join(threshold_lookup, list(CARRIER_MONTH), "left")
        .filter(
            F.col("threshold").isNull() | (F.col("dep_delay") >= F.col("threshold"))
        )
        .groupBy(*CARRIER_MONTH, *dedup_keys)
        .agg(F.max("dep_delay").alias("dep_delay"))
    )
    ranked = top_k_per_group(
        candidates, CARRIER_MONTH, descending_order("dep_delay", *dedup_keys), k
    )
    return ranked.select(*CARRIER_MONTH, "rank", *dedup_keys, "dep_delay")


def daily_trend(flights: DataFrame, window_days: int = 7) -> DataFrame:
    """Build a gap-filled daily series per carrier, with flight-weighted rolling metrics."""
    totals = {
        "n_rows": F.count("*"),
        "n_cancelled": F.count_if(is_cancelled()),
        "n_delays": F.count("dep_delay"),
        "delay_sum": F.sum("dep_delay"),
    }
    daily = flights.groupBy(CARRIER, F.col("fl_date").alias("flown_on")).agg(
        *alias_columns(totals)
    )

    # Fill date gaps by exploding each row up to the day before the carrier's next flight date.
    next_date = F.lead("flown_on").over(Window.partitionBy(CARRIER).orderBy("flown_on"))
    filled = (
        daily.withColumn("until", F.coalesce(F.date_sub(next_date, 1), "flown_on"))
        .withColumn(
            "fl_date",
            F.explode(F.sequence(F.unix_date("flown_on"), F.unix_date("until"))),
        )
        .withColumn("fl_date", F.date_from_unix_date("fl_date"))
    )
    has_flights = F.col("fl_date") == F.col("flown_on")
    filled = filled.withColumns(
        {c: F.when(has_flights, F.col(c)).otherwise(0) for c in totals}
    )

    rolling_window = (
        Window.partitionBy(CARRIER).orderBy("fl_date").rowsBetween(1 - window_days, 0)
    )
    rolling = {name: F.sum(name).over(rolling_window) for name in totals}
    return filled.select(
        CARRIER,
        "fl_date",
        "n_rows",
        ratio("delay_sum", "n_delays").alias("dep_delay_mean"),
        percent("n_cancelled", "n_rows").alias("cancellation_rate"),
        ratio(rolling["delay_sum"], rolling["n_delays"]).alias(
            f"dep_delay_mean_{window_days}d"
        ),
        percent(rolling["n_cancelled"], rolling["n_rows"]).alias(
            f"cancellation_rate_{window_days}d"
        ),
    )
