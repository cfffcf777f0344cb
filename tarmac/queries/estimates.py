"""Approximate aggregates, confidence intervals and ML models.

Results are checked against error bounds or evaluation metrics rather than exact values.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.models import daily_forecast, flight_outcomes, route_profiles
from tarmac.operators import distributions, sketches
from tarmac.plans import outlook
from tarmac.sources.scratch import scratch_path
from tarmac.sources.tables import read_flights

# Default train/test split: models train on flights before this date and score the rest.
CUTOFF = date(2025, 4, 1)


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of arrival delay per carrier, by month and overall."""
    return sketches.delay_percentiles(read_flights(spark, data_dir))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft counts (all and delayed) per origin, by month and overall."""
    return sketches.distinct_aircraft(read_flights(spark, data_dir))


def approx_frequent_late_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes with the most late arrivals, with approximate counts."""
    return sketches.frequent_late_routes(read_flights(spark, data_dir))


def carrier_delay_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confidence interval for each carrier's mean arrival delay.

    The intervals show which differences between carriers could be due to chance.
    """
    return distributions.mean_confidence(read_flights(spark, data_dir))


def predict_late_arrival(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each scheduled flight arrives at least 15 minutes late."""
    return flight_outcomes.predict_late_arrival(read_flights(spark, data_dir), cutoff)


def predict_arrival_delay(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each flight's arrival delay from features available at departure."""
    return flight_outcomes.predict_arrival_delay(read_flights(spark, data_dir), cutoff)


def predict_cancellation(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the cancellation probability of each scheduled flight."""
    return flight_outcomes.predict_cancellation(read_flights(spark, data_dir), cutoff)


def estimate_delay_causes(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Estimate the five-cause breakdown for late arrivals, including those that report none."""
    return flight_outcomes.estimate_delay_causes(read_flights(spark, data_dir), cutoff)


def cluster_routes_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes into four clusters by each cause's share of their delay minutes."""
    return route_profiles.cluster_routes(read_flights(spark, data_dir))


def forecast_daily_delay(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each airport's mean departure delay one day ahead."""
    return daily_forecast.forecast_daily_delay(read_flights(spark, data_dir), cutoff)


def daily_outlook(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Train and save models, then predict cancellations and late arrivals per carrier and day."""
    flights = read_flights(spark, data_dir)
    model_dir = scratch_path(spark, "models")
    is_training_row = F.col("fl_date") < cutoff
    outlook.train_schedule_models(flights.filter(is_training_row), model_dir)
    return outlook.daily_outlook(flights.filter(~is_training_row), model_dir)
