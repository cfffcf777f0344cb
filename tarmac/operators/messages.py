"""Flight and airport metrics derived from the live status feed.

Messages can be duplicated, out of order or days late. Each live view is therefore defined by a
*state* that can be built from any batch of messages and merged with other states in any order.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import floor_div, percent, ratio
from tarmac.functions.clock import to_micros, micros_between, period_index, utc_date
from tarmac.functions.status import is_late
from tarmac.operators.lookup import prefilter_flights_by_keys
from tarmac.schema import FLIGHT_KEY

EVENT_TYPES = ("departed", "arrived", "cancelled", "diverted")

# Messages sent more than this long after their event are too late for live metrics.
LATENESS_THRESHOLD = timedelta(hours=2)
WINDOW_DURATION = timedelta(hours=1)
SLIDE_DURATION = timedelta(minutes=15)
SESSION_GAP = timedelta(minutes=30)

_WINDOW_KEY = ("origin", "window_start", "window_end", "window_date")
_SESSION_SUM_COLUMNS = ("n_incidents", "n_cancelled", "delay_minutes_sum")


def _is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def _payload_struct() -> Column:
    """Return the payload as a struct whose max is the latest sent message, then the highest ID."""
    return F.struct("sent_at", "message_id", "event_time", "delay_minutes")


def is_sent_late(late_after: timedelta = LATENESS_THRESHOLD) -> Column:
    """Return whether a message was sent more than ``late_after`` after its event."""
    return micros_between("event_time", "sent_at") > to_micros(late_after)


def with_lag_columns(
    messages: DataFrame, late_after: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Add ``lag_seconds`` (event time to send time, rounded down) and ``is_late``."""
    lag = floor_div(
        micros_between("event_time", "sent_at"), to_micros(timedelta(seconds=1))
    )
    return messages.withColumns(
        {"lag_seconds": lag, "is_late": is_sent_late(late_after)}
    )


def feed_health(
    messages: DataFrame, late_after: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Compute message counts, duplicate counts and lag metrics per event date and type."""
    distinct_messages = messages.groupBy(
        "message_id", "event_type", "event_time", "sent_at"
    ).count()
    return (
        with_lag_columns(distinct_messages, late_after)
        .groupBy(utc_date("event_time").alias("event_date"), "event_type")
        .agg(
            F.count("*").alias("n_messages"),
            (F.sum("count") - F.count("*")).alias("n_repeats"),
            F.avg("lag_seconds").alias("lag_seconds_mean"),
            F.max("lag_seconds").alias("lag_seconds_max"),
            percent(F.count_if("is_late"), F.count("*")).alias("late_pct"),
        )
    )


def reconcile_arrivals(messages: DataFrame, flights: DataFrame) -> DataFrame:
    """Reconcile each flight's latest arrival message with the monthly records.

    ``outcome`` is ``unreported``, ``incomplete``, ``match`` or ``differs``. The records are
    prefiltered to the flights in the feed, and both sides are aggregated to one row per flight
    before the join.
    """
    arrivals = messages.filter(_is_event_type("arrived"))
    feed = arrivals.groupBy(*FLIGHT_KEY).agg(
        F.max(_payload_struct())["delay_minutes"].alias("feed_delay")
    )
    records = (
        prefilter_flights_by_keys(flights, arrivals)
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.max("arr_delay").alias("recorded_delay"), F.count("*").alias("n_records")
        )
    )
    outcome = (
        F.when(F.col("n_records").isNull(), "unreported")
        .when(
            F.col("feed_delay").isNull() | F.col("recorded_delay").isNull(),
            "incomplete",
        )
        .when(F.col("feed_delay") == F.col("recorded_delay"), "match")
        .otherwise("differs")
    )
    return feed.join(records, list(FLIGHT_KEY), "left").withColumns(
        {"n_records": F.zeroifnull("n_records"), "outcome": outcome}
    )


def pivot_flight_events(messages: DataFrame) -> DataFrame:
    """Build the flight state by placing each message's payload in the column for its event type."""
    event_columns = [
        F.when(_is_event_type(event), _payload_struct()).alias(event)
        for event in EVENT_TYPES
    ]
    return messages.filter(F.col("event_type").isin(*EVENT_TYPES)).select(
        *FLIGHT_KEY, *event_columns
    )


def merge_flight_events(states: DataFrame) -> DataFrame:
    """Merge states into one row per flight, keeping the latest payload for each event type."""
    return states.groupBy(*FLIGHT_KEY).agg(
        *[F.max(event).alias(event) for event in EVENT_TYPES]
    )


def build_provisional_flights(state: DataFrame) -> DataFrame:
    """Derive each flight's status, times and delays from the events received so far."""
    status = (
        F.when(F.col("cancelled").isNotNull(), "cancelled")
        .when(F.col("diverted").isNotNull(), "diverted")
        .when(F.col("arrived").isNotNull(), "completed")
        .otherwise("en_route")
    )
    return state.select(
        *FLIGHT_KEY,
        status.alias("status"),
        F.col("departed.event_time").alias("departed_at"),
        F.col("departed.delay_minutes").alias("dep_delay"),
        F.col("arrived.event_time").alias("arrived_at"),
        F.col("arrived.delay_minutes").alias("arr_delay"),
    )


def filter_live_departures(
    messages: DataFrame, late_after: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Return the departure messages sent within the lateness threshold."""
    return messages.filter(_is_event_type("departed") & ~is_sent_late(late_after))


def aggregate_window_totals(
    departures: DataFrame,
    duration: timedelta = WINDOW_DURATION,
    slide: timedelta = SLIDE_DURATION,
) -> DataFrame:
    """Aggregate already deduplicated departures into sliding-window state per airport."""
    window = F.window(
        "event_time",
        *[f"{to_micros(interval)} microseconds" for interval in (duration, slide)],
    )
    return (
        departures.groupBy("origin", window)
        .agg(
            F.count("*").alias("n_departures"),
            F.count_if(is_late("delay_minutes")).alias("n_late"),
            F.count("delay_minutes").alias("n_delays"),
            F.sum("delay_minutes").alias("delay_sum"),
            F.max("delay_minutes").alias("dep_delay_max"),
        )
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "window_end": F.col("window.end"),
                "window_date": utc_date("window.start"),
            }
        )
        .drop("window")
    )


def merge_window_totals(states: DataFrame) -> DataFrame:
    """Merge partial totals into one row per airport and window."""
    sums = [
        F.sum(name).alias(name)
        for name in ("n_departures", "n_late", "n_delays", "delay_sum")
    ]
    return states.groupBy(*_WINDOW_KEY).agg(
        *sums, F.max("dep_delay_max").alias("dep_delay_max")
    )


def compute_window_metrics(state: DataFrame) -> DataFrame:
    """Return total and late departure counts, and mean and max delay, per airport and window."""
    mean_delay = ratio("delay_sum", "n_delays").alias("dep_delay_mean")
    key_columns = ["origin", "window_start", "window_end"]
    return state.select(
        *key_columns, "n_departures", "n_late", mean_delay, "dep_delay_max"
    )


def filter_incidents(messages: DataFrame) -> DataFrame:
    """Return the messages that report a cancellation or a late departure."""
    return messages.filter(
        _is_event_type("cancelled")
        | (_is_event_type("departed") & is_late("delay_minutes"))
    )


def build_partial_sessions(
    distinct_incidents: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate incidents per airport and time bucket of length ``gap``.

    Incidents in the same bucket are less than ``gap`` apart, so they belong to the same session.
    Pre-aggregating limits skew: even a disrupted hub has at most one row per bucket to sort.
    """
    bucket = period_index("event_time", gap).alias("slot")
    partial_sessions = distinct_incidents.groupBy("origin", bucket).agg(
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count("*").alias("n_incidents"),
        F.count_if(_is_event_type("cancelled")).alias("n_cancelled"),
        F.sum(
            F.when(_is_event_type("departed"), F.col("delay_minutes")).otherwise(0.0)
        ).alias("delay_minutes_sum"),
    )
    return partial_sessions.drop("slot")


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each airport's partial or full sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy("origin").orderBy("first_event", "last_event")
    previous_end = F.max("last_event").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "opens_session",
            micros_between(previous_end, "first_event") > to_micros(gap),
        )
        .withColumn("session", F.count_if("opens_session").over(window))
        .groupBy("origin", "session")
        .agg(
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
            *[F.sum(name).alias(name) for name in _SESSION_SUM_COLUMNS],
        )
        .drop("session")
    )
