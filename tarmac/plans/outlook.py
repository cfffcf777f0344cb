"""Train the schedule models once and use them to score upcoming timetables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.models import flight_outcomes
from tarmac.models.training import CellModel
from tarmac.schema import CARRIER

_MODEL_TRAINERS = {
    "p_cancelled": flight_outcomes.fit_cancellation,
    "p_late": flight_outcomes.fit_late_arrival,
}


def train_schedule_models(history: DataFrame, model_dir: str) -> None:
    """Train and save the cancellation and late-arrival models, overwriting existing ones."""
    for name, fit in _MODEL_TRAINERS.items():
        fit(history).save(f"{model_dir}/{name}")


def score_timetable(timetable: DataFrame, model_dir: str) -> DataFrame:
    """Add ``p_cancelled`` and ``p_late`` to scheduled flights. Outcome columns are not required."""
    for name in _MODEL_TRAINERS:
        model = CellModel.load(
            f"{model_dir}/{name}", flight_outcomes.schedule_features()
        )
        timetable = flight_outcomes.with_probability(timetable, model, name)
    return timetable


def daily_outlook(timetable: DataFrame, model_dir: str) -> DataFrame:
    """Forecast the number of cancellations and late arrivals per carrier and day."""
    p_operated_and_late = (1 - F.col("p_cancelled")) * F.col("p_late")
    return (
        score_timetable(timetable, model_dir)
        .groupBy(CARRIER, "fl_date")
        .agg(
            F.count("*").alias("n_scheduled"),
            F.sum("p_cancelled").alias("expected_cancellations"),
            F.sum(p_operated_and_late).alias("expected_late_arrivals"),
        )
    )
