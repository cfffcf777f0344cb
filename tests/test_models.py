"""Tests for model quality on held-out flights and for target leakage."""

import numpy as np
import pandas as pd
import pytest

from tarmac.models.daily_forecast import forecast_daily_delay
from tarmac.models.flight_outcomes import (
    estimate_delay_causes,
    fit_late_arrival,
    predict_arrival_delay,
    predict_cancellation,
    predict_late_arrival,
)
from tarmac.models.route_profiles import cluster_routes
from tarmac.models.training import StoppingCriteria
from tarmac.plans import outlook
from tarmac.queries import estimates
from tarmac.queries.sql_fragments import COMPLETED
from tarmac.schema import CAUSE_SHARES, CAUSES, FLIGHT_KEY
from tarmac.sources.tables import read_flights
from tests.builders import make_causes, day, make_flight, make_df
from tests.comparing import assert_rows_equal, to_tuples, run_sql

CAUSE_COLUMNS = list(CAUSES)
SHARE_COLUMNS = list(CAUSE_SHARES)

MODELS = [
    (predict_late_arrival, ["p_late"]),
    (predict_cancellation, ["p_cancelled"]),
    (predict_arrival_delay, ["predicted_arr_delay"]),
    (estimate_delay_causes, SHARE_COLUMNS),
    (forecast_daily_delay, ["forecast"]),
]


@pytest.fixture(autouse=True)
def every_fit_settles_before_its_limit(caplog):
    yield
    assert not [
        record for record in caplog.get_records("call") if "its limit" in record.message
    ]


@pytest.fixture(scope="module")
def flights(sample_dir) -> pd.DataFrame:
    return run_sql(
        f"SELECT *, {COMPLETED} AS completed FROM flights", sample_dir
    ).to_pandas()


@pytest.fixture(scope="module")
def history(flights) -> pd.DataFrame:
    return flights[flights.fl_date < estimates.CUTOFF]


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    u_statistic = scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2
    return u_statistic / (n_positive * (~labels).sum())


def test_late_arrival_model_beats_baseline_auc_and_brier_score(
    spark, sample_dir, history
):
    scored = estimates.predict_late_arrival(spark, sample_dir).toPandas()
    base_rate = (history[history.completed].arr_delay.dropna() >= 15).mean()
    assert compute_roc_auc(scored.is_late, scored.p_late) >= 0.60
    assert ((scored.is_late - scored.p_late) ** 2).mean() < (
        (scored.is_late - base_rate) ** 2
    ).mean()


def test_cancellation_probabilities_match_base_rate(
    spark, sample_dir, flights, history
):
    scored = estimates.predict_cancellation(spark, sample_dir).toPandas()
    assert len(scored) == len(flights) - len(history)
    assert compute_roc_auc(scored.is_cancelled, scored.p_cancelled) >= 0.55
    assert scored.p_cancelled.mean() == pytest.approx(
        (history.cancelled == 1).mean(), rel=0.25
    )


def test_arrival_delay_model_beats_departure_delay_baseline(spark, sample_dir):
    scored = estimates.predict_arrival_delay(spark, sample_dir).toPandas()
    mae = (scored.arr_delay - scored.predicted_arr_delay).abs().mean()
    assert mae <= 0.95 * (scored.arr_delay - scored.dep_delay).abs().mean()


def test_cause_share_model_beats_mean_baseline(spark, sample_dir, flights):
    scored = estimates.estimate_delay_causes(spark, sample_dir).toPandas()
    shares = scored[SHARE_COLUMNS].to_numpy()
    assert np.allclose(shares.sum(axis=1), 1) and shares.min() >= 0

    late = flights[flights.completed & (flights.arr_delay >= 15)]
    labeled = late[late[CAUSE_COLUMNS].sum(axis=1, skipna=False) == late.arr_delay]
    training = labeled[labeled.fl_date < estimates.CUTOFF]
    assert len(scored) == len(late) - len(training)

    held_out = scored[scored.is_explained].merge(labeled, on=[*FLIGHT_KEY, "arr_delay"])
    actual_shares = held_out[CAUSE_COLUMNS].div(held_out.arr_delay, axis=0).to_numpy()
    mean_shares = (
        training[CAUSE_COLUMNS].div(training.arr_delay, axis=0).mean().to_numpy()
    )
    squared_error = ((actual_shares - held_out[SHARE_COLUMNS].to_numpy()) ** 2).sum()
    assert squared_error <= 0.9 * ((actual_shares - mean_shares) ** 2).sum()


def test_daily_forecast_beats_global_mean_baseline(spark, sample_dir, history):
    scored = estimates.forecast_daily_delay(spark, sample_dir).toPandas()

    def weighted_sse(forecast):
        return (scored.n_flights * (scored.dep_delay_mean - forecast) ** 2).sum()

    assert weighted_sse(scored.forecast) <= 0.97 * weighted_sse(
        history[history.cancelled != 1].dep_delay.mean()
    )


def test_outlook_from_saved_models_approximates_actual_counts(
    spark, sample_dir, flights
):
    predicted = estimates.daily_outlook(spark, sample_dir).toPandas()
    held_out = flights[flights.fl_date >= estimates.CUTOFF]
    assert predicted.n_scheduled.sum() == len(held_out)
    n_cancelled = (held_out.cancelled == 1).sum()
    assert predicted.expected_cancellations.sum() == pytest.approx(n_cancelled, rel=0.3)
    n_late = (held_out.completed & (held_out.arr_delay >= 15)).sum()
    assert predicted.expected_late_arrivals.sum() == pytest.approx(n_late, rel=0.1)


def test_route_clusters_are_compact_and_converged(spark, sample_dir):
    routes = estimates.cluster_routes_by_cause(spark, sample_dir).toPandas()
    points = routes[SHARE_COLUMNS].to_numpy()
    centroids = routes.groupby("cluster")[SHARE_COLUMNS].mean()
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(routes)), routes.cluster]
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_fit_logs_when_max_passes_is_reached(spark, sample_dir, caplog):
    model = fit_late_arrival(
        read_flights(spark, sample_dir), StoppingCriteria(max_passes=2)
    )
    assert model.passes == 2 and "its limit of 2 passes" in caplog.text
    caplog.clear()


def test_clustering_handles_fewer_routes_than_clusters(spark):
    no_cause_flight = make_flight(dest="CCC", **make_causes(0, 0, -3, None, 0))
    assert_rows_equal(cluster_routes(make_df(spark, [no_cause_flight])), [])
    routes_df = cluster_routes(
        make_df(
            spark, [no_cause_flight, make_flight(**make_causes(30, 10, -5, None, 0))]
        )
    )
    assert_rows_equal(routes_df, [("AAA", "BBB", 0.75, 0.25, 0, 0, 0, 0)])


def test_models_learn_synthetic_pattern_despite_edge_case_rows(spark):
    def make_scheduled_flight(n, carrier, **outcome):
        schedule = {
            "fl_date": day(-(n % 20)),
            "crs_dep_time": None if n % 7 == 0 else 2400,
        }
        return make_flight(op_unique_carrier=carrier, **schedule, **outcome)

    weather_causes = make_causes(0, 60, 0, 0, 0)
    carrier_causes = make_causes(15, 0, 0, 0, 0)
    rows = [
        make_scheduled_flight(n, "DL ", dep_delay=50, arr_delay=60, **weather_causes)
        for n in range(600)
    ]
    rows += [
        make_scheduled_flight(n, "DL ", cancelled=1, diverted=1) for n in range(600)
    ]
    rows += [
        make_scheduled_flight(n, "DL", dep_delay=50, arr_delay=15, **carrier_causes)
        for n in range(100)
    ]
    rows += [
        make_scheduled_flight(n, "DL", dep_delay=0, arr_delay=-9, cancelled=None)
        for n in range(900)
    ]
    flights = make_df(spark, rows)

    def median_by_carrier(model, output_col):
        scored = model(flights, day(0)).toPandas()
        return list(
            scored.groupby("op_unique_carrier")[output_col].median()[["DL", "DL "]]
        )

    def approx(*expected, tolerance):
        return pytest.approx(list(expected), abs=tolerance)

    assert median_by_carrier(predict_late_arrival, "p_late") == approx(
        0.1, 1, tolerance=0.15
    )
    assert median_by_carrier(predict_cancellation, "p_cancelled") == approx(
        0, 0.5, tolerance=0.1
    )
    assert median_by_carrier(estimate_delay_causes, "weather_share") == approx(
        0, 1, tolerance=0.1
    )
    arrival_delays = median_by_carrier(predict_arrival_delay, "predicted_arr_delay")
    assert arrival_delays == approx(-9, 60, tolerance=2)


def make_historical_flights():
    return [
        make_flight(
            fl_date=day(-1 - n % 9),
            crs_dep_time=600 + 100 * (n % 5),
            cancelled=int(n % 7 == 0),
            dep_delay=n,
            arr_delay=2 * n,
            **make_causes(n, 0, n, 0, 0),
        )
        for n in range(40)
    ]


@pytest.mark.parametrize(("model", "outputs"), MODELS)
def test_predictions_have_no_target_leakage(spark, model, outputs):
    def predict(**outcome):
        test_rows = [
            make_flight(
                **{"crs_dep_time": 700, "dep_delay": 20, "arr_delay": 30, **outcome}
            )
        ]
        return model(
            make_df(spark, make_historical_flights() + test_rows), day(0)
        ).select(*outputs)

    outcome_overrides = {
        predict_cancellation: {"cancelled": 1, "cancellation_code": "B"},
        predict_arrival_delay: {"arr_delay": 500},
        estimate_delay_causes: make_causes(0, 30, 0, 0, 0),
    }.get(model, {"dep_delay": 500, "arr_delay": -20})
    assert_rows_equal(predict(**outcome_overrides), to_tuples(predict()))


@pytest.mark.parametrize("n_past", [0, 1])
@pytest.mark.parametrize(("model", "outputs"), MODELS)
def test_unseen_codes_and_nulls_are_scored_even_without_history(
    spark, model, outputs, n_past
):
    unseen_flight = make_flight(
        op_unique_carrier="??", origin="NEW", dest="", dep_delay=20, arr_delay=30
    )
    scored_df = model(
        make_df(spark, [*make_historical_flights()[30 : 30 + n_past], unseen_flight]),
        day(0),
    )
    (predictions,) = to_tuples(scored_df.select(*outputs))
    assert np.isfinite(predictions).all()


def test_saved_model_matches_fresh_model_using_only_timetable_columns(spark, tmp_path):
    flights = make_df(
        spark,
        [
            *make_historical_flights(),
            make_flight(crs_dep_time=700),
            make_flight(origin="NEW"),
        ],
    )
    outlook.train_schedule_models(
        flights.where(flights.fl_date < day(0)), str(tmp_path)
    )
    timetable = flights.where(flights.fl_date >= day(0)).select(
        *FLIGHT_KEY, "dest", "crs_dep_time"
    )
    assert_rows_equal(
        outlook.score_timetable(timetable, str(tmp_path)).select(
            "origin", "p_cancelled"
        ),
        to_tuples(
            predict_cancellation(flights, day(0)).select("origin", "p_cancelled")
        ),
    )
