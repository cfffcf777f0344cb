"""Flight-level predictions. Each model is trained only on flights before ``cutoff``."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import bin_start, clamp, sum_of
from tarmac.functions.clock import scheduled_hour
from tarmac.functions.status import (
    cause_minutes,
    has_arrival,
    is_cancelled,
    is_completed,
    is_late,
)
from tarmac.models.training import (
    CellModel,
    Features,
    StoppingCriteria,
    fit_classifier,
    fit_regression,
)
from tarmac.schema import CARRIER, CAUSE_SHARES, CAUSES, FLIGHT_KEY

# Time gained or lost en route is clipped to this many minutes for training. Outliers from rare long
# holds would otherwise bias the least-squares fit away from the typical flight.
_TYPICAL_MINUTES = 20.0


def schedule_features() -> Features:
    """Return features derived only from the schedule, which avoids target leakage."""
    return {
        "carrier": F.col(CARRIER),
        "origin": F.col("origin"),
        "dest": F.col("dest"),
        "hour": scheduled_hour(),
        "part_of_day": F.floor(scheduled_hour() / 4),
        "weekday": F.weekday("fl_date"),
    }


def _fit_event_classifier(
    history: DataFrame, label: Column, stopping: StoppingCriteria, shrinkage: float
) -> CellModel:
    one_hot_labels = [(~label).cast("int"), label.cast("int")]
    return fit_classifier(
        history, schedule_features(), one_hot_labels, shrinkage, stopping=stopping
    )


def fit_late_arrival(
    history: DataFrame, stopping: StoppingCriteria = StoppingCriteria()
) -> CellModel:
    """Fit a late-arrival classifier on the schedule features of completed flights."""
    return _fit_event_classifier(
        history.filter(has_arrival()), is_late("arr_delay"), stopping, shrinkage=20.0
    )


def fit_cancellation(
    history: DataFrame, stopping: StoppingCriteria = StoppingCriteria()
) -> CellModel:
    """Fit a cancellation classifier on schedule features.

    The minority class is not reweighted, so the probabilities can be summed into expected counts.
    """
    return _fit_event_classifier(history, is_cancelled(), stopping, shrinkage=50.0)


def with_probability(
    flights: DataFrame, model: CellModel, output_col: str
) -> DataFrame:
    """Score the flights and add the positive-class probability as ``output_col``."""
    return (
        model.score(flights)
        .withColumn(output_col, F.col("prediction")[1])
        .drop("prediction")
    )


def predict_late_arrival(
    flights: DataFrame, cutoff: date, stopping: StoppingCriteria = StoppingCriteria()
) -> DataFrame:
    """Return ``is_late`` and a schedule-based ``p_late`` for arrivals from ``cutoff`` on."""
    is_train = F.col("fl_date") < cutoff
    model = fit_late_arrival(flights.filter(is_train), stopping)
    scored = with_probability(
        flights.filter(~is_train & has_arrival()), model, "p_late"
    )
    return scored.select(*FLIGHT_KEY, is_late("arr_delay").alias("is_late"), "p_late")


def predict_cancellation(
    flights: DataFrame, cutoff: date, stopping: StoppingCriteria = StoppingCriteria()
) -> DataFrame:
    """Return ``is_cancelled`` and a schedule-based ``p_cancelled`` for flights from ``cutoff`` on."""
    is_train = F.col("fl_date") < cutoff
    model = fit_cancellation(flights.filter(is_train), stopping)
    scored = with_probability(flights.filter(~is_train), model, "p_cancelled")
    return scored.select(
        *FLIGHT_KEY, is_cancelled().alias("is_cancelled"), "p_cancelled"
    )


def predict_arrival_delay(
    flights: DataFrame, cutoff: date, stopping: StoppingCriteria = StoppingCriteria()
) -> DataFrame:
    """Return ``predicted_arr_delay``, as of departure time, for arrivals from ``cutoff`` on.

    The model predicts only the minutes gained or lost en route, which depend mostly on the
    scheduled duration. That prediction is added to the departure delay.
    """
    is_train = F.col("fl_date") < cutoff
    arrivals = flights.filter(has_arrival() & F.col("dep_delay").isNotNull())
    features = {
        "carrier": F.col(CARRIER),
        "dest": F.col("dest"),
        "duration": bin_start(
            F.col("crs_elapsed_time"), width=20, lowest=0, highest=600
        ),
        "dep_delay": bin_start(F.col("dep_delay"), width=10, lowest=-20, highest=60),
    }
    en_route_delay = clamp(
        F.col("arr_delay") - F.col("dep_delay"), -_TYPICAL_MINUTES, _TYPICAL_MINUTES
    )
    train_df = arrivals.filter(is_train)
    model = fit_regression(
        train_df, features, en_route_delay, shrinkage=100.0, stopping=stopping
    )
    predicted_delay = (F.col("dep_delay") + F.col("prediction")).alias(
        "predicted_arr_delay"
    )
    scored = model.score(arrivals.filter(~is_train))
    return scored.select(*FLIGHT_KEY, "dep_delay", "arr_delay", predicted_delay)


def estimate_delay_causes(
    flights: DataFrame, cutoff: date, stopping: StoppingCriteria = StoppingCriteria()
) -> DataFrame:
    """Estimate each cause's share of a late arrival's delay, without using its reported causes.

    An arrival ``is_explained`` if all five causes are non-null and sum to its delay. Explained
    arrivals before ``cutoff`` form the training set, and every other late arrival gets five shares
    that sum to 1. The strongest predictor is the fraction of the delay already present at
    departure: delay accrued afterwards is nearly always attributed to the airspace system (NAS).
    """
    late_arrivals = flights.filter(is_completed() & is_late("arr_delay")).withColumn(
        "is_explained", sum_of(CAUSES).eqNullSafe(F.col("arr_delay"))
    )
    is_train = F.col("is_explained") & (F.col("fl_date") < cutoff)
    features = {
        "carrier": F.col(CARRIER),
        "origin": F.col("origin"),
        "hour": scheduled_hour(),
        "size": F.floor(F.log2("arr_delay")),
        "on_leaving": bin_start(
            F.col("dep_delay") * 100 / F.col("arr_delay"), 10, 0, 100
        ),
    }
    shares = [cause_minutes(cause) / F.col("arr_delay") for cause in CAUSES]
    model = fit_classifier(
        late_arrivals.filter(is_train),
        features,
        shares,
        shrinkage=5.0,
        hash_bits=13,
        stopping=stopping,
    )
    return model.score(late_arrivals.filter(~is_train)).select(
        *FLIGHT_KEY,
        "arr_delay",
        "is_explained",
        *[F.col("prediction")[i].alias(name) for i, name in enumerate(CAUSE_SHARES)],
    )
