"""Forecasting each airport's mean departure delay one day ahead."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.clock import scheduled_hour
from tarmac.functions.status import has_departure
from tarmac.sources.scratch import materialize

# Lookback windows for the delay history features, in days. None means unbounded.
_LOOKBACK_DAYS = (1, 7, None)

# The mean delay of a window with this many flights is shrunk by half.
_SHRINKAGE_PRIOR_FLIGHTS = 100
_NOON = 12


def forecast_daily_delay(flights: DataFrame, cutoff: date) -> DataFrame:
    """Return the mean departure delay and its ``forecast`` per airport and day from ``cutoff`` on.

    A single linear model for all airports is fitted to the days before ``cutoff``, weighted by
    flight count. Its features are the weekday, the mean scheduled departure hour and the airport's
    delays on previous days. An airport with no history gets the forecast for an average airport.
    """
    features_df = materialize(_build_airport_day_features(flights)).withColumn(
        "features", array_to_vector("features")
    )
    train_df = features_df.filter(F.col("fl_date") < cutoff)
    scoring_df = features_df.filter(F.col("fl_date") >= cutoff)
    if train_df.isEmpty():
        return scoring_df.drop("features").withColumn("forecast", F.lit(0.0))
    model = LinearRegression(
        labelCol="dep_delay_mean",
        weightCol="n_flights",
        predictionCol="forecast",
        regParam=0.1,
    ).fit(train_df)
    return model.transform(scoring_df).drop("features")


def _build_airport_day_features(flights: DataFrame) -> DataFrame:
    """Build the label and point-in-time features for each airport and day with departures."""
    delay = F.when(has_departure(), F.col("dep_delay"))
    daily = flights.groupBy("origin", "fl_date").agg(
        F.count(delay).alias("n_flights"),
        F.sum(delay).alias("minutes"),
        # Average over all scheduled flights, since cancellations are not known in advance.
        F.zeroifnull(F.avg(scheduled_hour() - _NOON)).alias("hours_past_noon"),
    )
    features = [
        F.col("hours_past_noon"),
        *[(F.weekday("fl_date") == weekday).cast("double") for weekday in range(7)],
        *[
            feature
            for days in _LOOKBACK_DAYS
            for feature in _delay_history_features(days)
        ],
    ]
    return (
        daily.withColumn("features", F.array(*features))
        .filter(F.col("n_flights") > 0)
        .withColumn("dep_delay_mean", F.col("minutes") / F.col("n_flights"))
        .select("origin", "fl_date", "n_flights", "dep_delay_mean", "features")
    )


def _delay_history_features(lookback_days: int | None) -> tuple[Column, Column]:
    """Return the airport's trailing mean delay scaled by a shrinkage weight, and that weight.

    With both features, a linear model can shrink a sparse history towards a learned baseline.
    """
    start = Window.unboundedPreceding if lookback_days is None else -lookback_days
    window = (
        Window.partitionBy("origin")
        .orderBy(F.unix_date("fl_date"))
        .rangeBetween(start, -1)
    )
    n_flights = F.zeroifnull(F.sum("n_flights").over(window))
    delay_minutes = F.zeroifnull(F.sum("minutes").over(window))
    smoothed_count = n_flights + _SHRINKAGE_PRIOR_FLIGHTS
    return delay_minutes / smoothed_count, n_flights / smoothed_count
