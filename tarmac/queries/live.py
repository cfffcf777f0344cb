"""Queries that run each streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.corrections import FlightStore
from tarmac.queries import sql_fragments as sql
from tarmac.queries.inputs import download_folder
from tarmac.sources.scratch import scratch_path
from tarmac.sources.tables import read_flights, stream_table
from tarmac.streaming import corrections, downloads, feed, results

STREAM_INGEST_FILES_SQL = (
    f"SELECT file_name, {sql.TYPED_COLUMNS_SQL} FROM {sql.RAW_RECORDS}"
)


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the download folder and ingest each monthly file into the curated table exactly once."""
    input_dir = download_folder(spark, data_dir)
    table_dir = scratch_path(spark, "curated")
    downloads.start_file_ingest(spark, input_dir, table_dir).awaitTermination()
    return downloads.read_ingested_flights(spark, table_dir)


STREAM_MONTHLY_DELAY_SQL = f"""
SELECT month, op_unique_carrier, count(*) AS n_rows, {sql.DEPARTURE_METRICS}
FROM flights WHERE op_unique_carrier IN ('AA', 'DL') GROUP BY ALL
"""


def stream_monthly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly metrics for AA and DL as flight records arrive."""
    flights = stream_table(spark, data_dir, "flights")
    result_dir = scratch_path(spark, "monthly")
    results.start_monthly_delay(flights, result_dir).awaitTermination()
    return results.read_current_result(spark, result_dir)


STREAM_CARRIER_RANKING_SQL = sql.with_rank(
    sql.top_ten(sql.carriers_operated("flights"))
)


def stream_carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the ranking of the ten most delayed large carriers as flight records arrive."""
    flights = stream_table(spark, data_dir, "flights")
    result_dir = scratch_path(spark, "ranking")
    results.start_carrier_ranking(flights, result_dir).awaitTermination()
    return results.read_current_result(spark, result_dir)


STREAM_APPLY_CORRECTIONS_SQL = f"SELECT * FROM {sql.CORRECTED_FLIGHTS}"


def stream_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stream of corrections into a stored copy of the flight table."""
    store = FlightStore(spark, scratch_path(spark, "flight_store"))
    store.create_if_missing(read_flights(spark, data_dir))
    corrections_stream = stream_table(spark, data_dir, "flight_corrections")
    corrections.start_corrections(corrections_stream, store).awaitTermination()
    return store.read()


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "flight_messages")


STREAM_ARCHIVE_MESSAGES_SQL = f"""
SELECT DISTINCT message_id, event_type, {sql.EVENT_DATE} AS event_date,
       {sql.LAG_SECONDS} AS lag_seconds, {sql.SENT_LATE} AS is_late
FROM flight_messages
"""


def stream_archive_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and archive the live feed, flagging late messages."""
    archive_dir = scratch_path(spark, "archive")
    feed.start_archive(
        _read_message_stream(spark, data_dir), archive_dir
    ).awaitTermination()
    archive = feed.read_archive(spark, archive_dir)
    return archive.select(
        "message_id", "event_type", "event_date", "lag_seconds", "is_late"
    )


STREAM_ASSEMBLE_FLIGHTS_SQL = f"""
WITH standing AS (
    SELECT * FROM flight_messages
    WHERE event_type IN ('departed', 'arrived', 'cancelled', 'diverted')
    QUALIFY row_number() OVER (PARTITION BY {sql.KEY_COLUMNS_SQL}, event_type
                               ORDER BY sent_at DESC, message_id DESC) = 1
)
SELECT {sql.KEY_COLUMNS_SQL},
       CASE WHEN bool_or(event_type = 'cancelled') THEN 'cancelled'
            WHEN bool_or(event_type = 'diverted') THEN 'diverted'
            WHEN bool_or(event_type = 'arrived') THEN 'completed' ELSE 'en_route' END AS status,
       max(event_time) FILTER (event_type = 'departed') AS departed_at,
       max(delay_minutes) FILTER (event_type = 'departed') AS dep_delay,
       max(event_time) FILTER (event_type = 'arrived') AS arrived_at,
       max(delay_minutes) FILTER (event_type = 'arrived') AS arr_delay
FROM standing GROUP BY ALL
"""


def stream_assemble_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each flight's provisional record from its messages as they arrive."""
    table_dir = scratch_path(spark, "flight_records")
    feed.start_flight_records(
        _read_message_stream(spark, data_dir), table_dir
    ).awaitTermination()
    return feed.read_flight_records(spark, table_dir)


STREAM_AIRPORT_DELAY_WINDOWS_SQL = f"""
WITH windowed AS (
    SELECT *, to_timestamp((floor(epoch(event_time) / 900) - unnest([0, 1, 2, 3])) * 900)
                  AS window_start
    FROM (SELECT DISTINCT * FROM flight_messages)
    WHERE event_type = 'departed' AND NOT {sql.SENT_LATE}
)
SELECT origin, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_departures,
       count(*) FILTER (delay_minutes >= 15) AS n_late,
       avg(delay_minutes) AS dep_delay_mean, max(delay_minutes) AS dep_delay_max
FROM windowed GROUP BY ALL
"""


def stream_airport_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure delay per airport over one-hour windows sliding every 15 minutes."""
    table_dir = scratch_path(spark, "delay_windows")
    feed.start_delay_windows(
        _read_message_stream(spark, data_dir), table_dir
    ).awaitTermination()
    return feed.read_delay_windows(spark, table_dir)


STREAM_DISRUPTION_SESSIONS_SQL = """
WITH incidents AS (
    SELECT *, lag(event_time) OVER (PARTITION BY origin ORDER BY event_time) AS previous
    FROM (SELECT DISTINCT * FROM flight_messages)
    WHERE event_type = 'cancelled' OR (event_type = 'departed' AND delay_minutes >= 15)
),
numbered AS (
    SELECT *, count(*) FILTER (event_time > previous + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY origin ORDER BY event_time) AS session
    FROM incidents
)
SELECT origin, min(event_time) AS first_event, max(event_time) AS last_event,
       count(*) AS n_incidents, count(*) FILTER (event_type = 'cancelled') AS n_cancelled,
       coalesce(sum(delay_minutes) FILTER (event_type = 'departed'), 0) AS delay_minutes_sum
FROM numbered GROUP BY origin, session
"""


def stream_disruption_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cancellations and late departures into session windows per airport."""
    table_dir = scratch_path(spark, "disruption_sessions")
    feed.start_disruption_sessions(
        _read_message_stream(spark, data_dir), table_dir
    ).awaitTermination()
    return feed.read_disruption_sessions(spark, table_dir)
