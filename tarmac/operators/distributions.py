"""Delay distribution statistics: percentiles, histograms and confidence intervals."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import bin_start, percent, ratio
from tarmac.functions.clock import scheduled_hour
from tarmac.functions.status import has_arrival, has_departure
from tarmac.schema import CARRIER


def hourly_percentiles(
    flights: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of departure delay per carrier and scheduled hour.

    Delays are whole minutes, so any group reduces to a frequency table of a few thousand values.
    Percentiles are derived from the cumulative counts, which avoids sorting individual flights.
    """
    group_keys = [CARRIER, "dep_hour"]
    counts = (
        flights.filter(has_departure() & F.col("crs_dep_time").isNotNull())
        .groupBy(CARRIER, scheduled_hour().alias("dep_hour"), "dep_delay")
        .agg(F.count("*").alias("n"))
    )
    window = Window.partitionBy(*group_keys)
    cumulative = counts.withColumns(
        {
            "n_up_to": F.sum("n").over(window.orderBy("dep_delay")),
            "n_all": F.sum("n").over(window),
        }
    )
    meets_rank = {p: F.col("n_up_to") * 100 >= F.col("n_all") * p for p in percentiles}
    return cumulative.groupBy(*group_keys).agg(
        F.sum("n").alias("n_flights"),
        *[
            F.min(F.when(meets_rank[p], F.col("dep_delay"))).alias(f"p{p}")
            for p in percentiles
        ],
    )


def arrival_histogram(
    flights: DataFrame,
    bin_width: int = 15,
    lower_bound: int = -60,
    upper_bound: int = 300,
) -> DataFrame:
    """Build an arrival delay histogram per carrier, with per-bin and cumulative percentages."""
    delay_bin = bin_start(
        F.col("arr_delay"), bin_width, lower_bound, upper_bound
    ).alias("band_start")
    arrivals = flights.filter(has_arrival())
    counts = arrivals.groupBy(CARRIER, delay_bin).agg(F.count("*").alias("n_flights"))
    carrier_window = Window.partitionBy(CARRIER)
    n_total = F.sum("n_flights").over(carrier_window)
    n_cumulative = F.sum("n_flights").over(carrier_window.orderBy("band_start"))
    return counts.withColumns(
        {
            "share_pct": percent("n_flights", n_total),
            "cumulative_pct": percent(n_cumulative, n_total),
        }
    )


def mean_confidence(
    flights: DataFrame, confidence: float = 0.95, min_days: int = 30
) -> DataFrame:
    """Compute each carrier's mean arrival delay, standard error and confidence interval.

    Flights on the same day are correlated through weather, so the sampling unit is the day. The
    estimates approximate a cluster bootstrap over the carrier's days without resampling: the mean
    varies with the sum of the sampled days' residuals, whose variance and skewness are known
    exactly, and the Cornish-Fisher expansion converts those into percentiles. The interval is
    skewed towards high-delay days like a bootstrap interval, but needs one scan and no random seed.

    The standard error and interval are null for carriers with fewer than ``min_days`` days.
    """
    daily = (
        flights.filter(has_arrival())
        .groupBy(CARRIER, "fl_date")
        .agg(F.count("*").alias("n"), F.sum("arr_delay").alias("minutes"))
    )
    # Sorting by date fixes the summation order below, so results are bit-for-bit reproducible.
    carrier_window = (
        Window.partitionBy(CARRIER)
        .orderBy("fl_date")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    expected = (
        F.col("n")
        * F.sum("minutes").over(carrier_window)
        / F.sum("n").over(carrier_window)
    )
    moments = (
        daily.withColumn("residual", F.col("minutes") - expected)
        .groupBy(CARRIER)
        .agg(
            F.sum("n").alias("n_flights"),
            F.count("*").alias("n_days"),
            (F.sum("minutes") / F.sum("n")).alias("arr_delay_mean"),
            F.sum(F.col("residual") ** 2).alias("squares"),
            F.sum(F.col("residual") ** 3).alias("cubes"),
        )
    )
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    std_error = F.when(
        F.col("n_days") >= min_days, F.sqrt("squares") / F.col("n_flights")
    )
    skewness = F.zeroifnull(ratio("cubes", F.col("squares") ** 1.5))
    skewness_correction = skewness * ((z * z - 1) / 6)
    return moments.withColumns(
        {
            "std_error": std_error,
            "ci_low": F.col("arr_delay_mean") + std_error * (skewness_correction - z),
            "ci_high": F.col("arr_delay_mean") + std_error * (skewness_correction + z),
        }
    ).drop("squares", "cubes")
