"""Airport departure performance. Flights are aggregated before the shuffle to limit hub skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import floor_div, alias_columns, ratio
from tarmac.functions.clock import MINUTES_PER_DAY, scheduled_minute
from tarmac.functions.measures import OPERATED, departure_metrics, flight_totals
from tarmac.functions.status import is_cancelled, is_late
from tarmac.operators.ordering import descending_order, consecutive_run_id


def delay_ranking(
    flights: DataFrame, airports: DataFrame, min_departures: int = 501
) -> DataFrame:
    """Rank airports by mean departure delay, overall and by state, with names and cancellation rates.

    Airports with fewer than ``min_departures`` departures are kept with null ranks.
    """
    totals = flight_totals(OPERATED)
    dep_metrics = departure_metrics(totals)
    metrics = {
        "n_rows": totals["n_rows"],
        "n_departures": totals["n_dep_delays"],
        "dep_delay_mean": dep_metrics["dep_delay_mean"],
        "cancellation_rate": dep_metrics["cancellation_rate"],
    }
    per_airport = flights.groupBy("origin").agg(*alias_columns(metrics))

    # These windows process one row per airport, regardless of flight volume.
    is_ranked = F.col("n_departures") >= min_departures
    order = descending_order("dep_delay_mean", "origin")
    rank = F.row_number().over(Window.partitionBy(is_ranked).orderBy(*order))
    state_rank = F.row_number().over(
        Window.partitionBy(is_ranked, "state_abr").orderBy(*order)
    )
    return per_airport.join(
        airports, F.col("origin") == F.col("airport_code"), "left"
    ).select(
        "origin",
        "airport_name",
        "state_abr",
        *metrics,
        F.when(is_ranked, rank).alias("rank"),
        F.when(is_ranked & F.col("state_abr").isNotNull(), state_rank).alias(
            "state_rank"
        ),
    )


def disruption_spells(
    flights: DataFrame, min_affected: int = 3, baseline_factor: int = 2
) -> DataFrame:
    """Find runs of consecutive disrupted days at each airport.

    A flight is affected (``n_troubled``) if it is cancelled or departs late. A day is disrupted if
    it has at least ``min_affected`` such flights, and their rate is at least ``baseline_factor``
    times the airport's rate over all days.
    """
    daily = flights.groupBy("origin", "fl_date").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_cancelled() | is_late("dep_delay")).alias("n_troubled"),
        F.zeroifnull(F.sum("weather_delay")).alias("weather_minutes"),
    )
    # Cross-multiply the rates as decimals: doubles would round and bigints could overflow.
    airport_totals = {
        name: F.sum(name).over(Window.partitionBy("origin")).cast("decimal(38, 0)")
        for name in ("n_rows", "n_troubled")
    }
    margin = (
        F.col("n_troubled") * airport_totals["n_rows"]
        - F.col("n_rows") * airport_totals["n_troubled"] * baseline_factor
    )
    return (
        daily.withColumn("margin", margin)
        .filter((F.col("n_troubled") >= min_affected) & (F.col("margin") >= 0))
        .withColumn("spell", consecutive_run_id(F.unix_date("fl_date"), ["origin"]))
        .groupBy("origin", "spell")
        .agg(
            F.min("fl_date").alias("start_date"),
            F.max("fl_date").alias("end_date"),
            F.count("*").cast("int").alias("n_days"),
            *[
                F.sum(name).alias(name)
                for name in ("n_rows", "n_troubled", "weather_minutes")
            ],
        )
        .drop("spell")
    )


def departure_congestion(flights: DataFrame, radius_minutes: int = 30) -> DataFrame:
    """Aggregate departure delay by the number of other departures within ``radius_minutes``.

    Departures are counted per airport and scheduled minute, then summed over a sliding window,
    which avoids a self-join. The window is partitioned into time blocks of about a day, with rows
    near a boundary replicated to the adjacent block, so partitions stay small even for hubs.
    """
    epoch_minute = (
        F.unix_date("fl_date").cast("bigint") * MINUTES_PER_DAY + scheduled_minute()
    )
    per_minute = (
        flights.filter(F.col("crs_dep_time").isNotNull())
        .groupBy("origin", epoch_minute.alias("minute"))
        .agg(
            F.count("*").alias("n_flights"),
            F.count("dep_delay").alias("n_delays"),
            F.sum("dep_delay").alias("delay_sum"),
        )
    )
    block_minutes = max(MINUTES_PER_DAY, radius_minutes)
    first_block, source_block, last_block = (
        floor_div(F.col("minute") + offset, block_minutes)
        for offset in (-radius_minutes, 0, radius_minutes)
    )
    sliding_window = (
        Window.partitionBy("origin", "block")
        .orderBy("minute")
        .rangeBetween(-radius_minutes, radius_minutes)
    )
    return (
        per_minute.withColumn("block", F.explode(F.sequence(first_block, last_block)))
        .withColumn("n_nearby", F.sum("n_flights").over(sliding_window) - 1)
        .filter(F.col("block") == source_block)
        .groupBy("origin", "n_nearby")
        .agg(
            F.sum("n_flights").alias("n_flights"),
            ratio(F.sum("delay_sum"), F.sum("n_delays")).alias("dep_delay_mean"),
        )
    )
