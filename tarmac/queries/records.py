"""Queries that audit, deduplicate, correct and reconcile the flight records."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import corrections as changes
from tarmac.operators import messages, quality
from tarmac.plans import cleaning, corrections
from tarmac.queries import sql_fragments as sql
from tarmac.schema import CAUSES, FLIGHTS_SCHEMA
from tarmac.sources.scratch import scratch_path
from tarmac.sources.tables import read_flights, read_table

AUDIT_FLIGHT_RULES_SQL = f"""
WITH rows AS (
    SELECT *, list_count([{", ".join(CAUSES)}]) AS n_causes,
           count(*) OVER (PARTITION BY month, op_unique_carrier) AS n_rows
    FROM flights
),
breaches AS (
    SELECT month, op_unique_carrier, n_rows, unnest([
        if(cancelled = 1 AND diverted = 1, 'both_flags', NULL),
        if(cancelled IN (0, 1) AND diverted IN (0, 1), NULL, 'odd_flag'),
        if({sql.CANCELLED} AND dep_delay IS NOT NULL, 'cancelled_with_dep_delay', NULL),
        if(NOT {sql.CANCELLED} AND dep_delay IS NULL, 'missing_dep_delay', NULL),
        if(NOT {sql.COMPLETED} AND arr_delay IS NOT NULL, 'unexpected_arr_delay', NULL),
        if({sql.COMPLETED} AND arr_delay IS NULL, 'missing_arr_delay', NULL),
        if(n_causes BETWEEN 1 AND 4, 'incomplete_causes', NULL),
        if({" + ".join(CAUSES)} <> arr_delay, 'causes_mismatch', NULL),
        if({sql.COMPLETED} AND arr_delay >= 15 AND n_causes = 0, 'late_without_causes', NULL)
    ]) AS rule
    FROM rows
)
SELECT month, op_unique_carrier, rule, count(*) AS n_broken,
       100 * count(*) / any_value(n_rows) AS broken_pct
FROM breaches WHERE rule IS NOT NULL GROUP BY ALL
"""


def audit_flight_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the data quality rules the delay metrics rely on, per month and carrier."""
    return quality.audit_rules(read_flights(spark, data_dir))


UNMATCHED_CODES_SQL = """
WITH uses AS (
    SELECT 'carrier' AS kind, op_unique_carrier AS code FROM flights
    UNION ALL SELECT 'airport', unnest([origin, dest]) FROM flights
),
listed AS (
    SELECT 'carrier' AS kind, op_unique_carrier AS code FROM carriers
    UNION ALL SELECT 'airport', airport_code FROM airports
)
SELECT kind, code, 'unlisted' AS problem, count(*) AS n_uses
FROM uses ANTI JOIN listed USING (kind, code) GROUP BY kind, code
UNION ALL
SELECT kind, code, 'unused', 0 FROM listed ANTI JOIN uses USING (kind, code)
"""


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carrier and airport codes missing from the lookup tables or unused by any flight."""
    lookups = [read_table(spark, data_dir, name) for name in ("carriers", "airports")]
    return quality.find_unmatched_codes(read_flights(spark, data_dir), *lookups)


DEDUPLICATE_FLIGHTS_SQL = f"""
SELECT *, count(*) OVER flight AS n_copies, count(DISTINCT flights) OVER flight AS n_versions
FROM flights
WINDOW flight AS (PARTITION BY {sql.KEY_COLUMNS_SQL})
QUALIFY row_number() OVER (
    PARTITION BY {sql.KEY_COLUMNS_SQL}
    ORDER BY {sql.expand_template("({c} IS NULL)::INTEGER", FLIGHTS_SCHEMA.names, " + ")},
             {sql.expand_template("{c} DESC NULLS LAST", FLIGHTS_SCHEMA.names)}
) = 1
"""


def deduplicate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by flight key and write the result, with counts of copies and distinct versions."""
    output_dir = scratch_path(spark, "flights")
    return cleaning.write_deduplicated(read_flights(spark, data_dir), output_dir)


CORRECTION_EFFECTS_SQL = f"""
WITH filed AS (
    SELECT DISTINCT *, coalesce(change_type, '') IN ('upsert', 'delete') AS accepted
    FROM flight_corrections
),
classified AS (
    SELECT filed.*, reported IS NOT NULL AS known,
           accepted AND row_number() OVER (PARTITION BY {sql.KEY_COLUMNS_SQL}, accepted
                                           ORDER BY filed_at DESC, correction_id DESC) = 1 AS stands
    FROM filed
    LEFT JOIN (SELECT DISTINCT {sql.KEY_COLUMNS_SQL}, true AS reported FROM flights) USING ({sql.KEY_COLUMNS_SQL})
)
SELECT op_unique_carrier, count(*) AS n_filed, count(*) FILTER (NOT accepted) AS n_rejected,
       count(*) FILTER (accepted AND NOT stands) AS n_superseded,
       count(*) FILTER (stands AND change_type = 'upsert' AND known) AS n_updates,
       count(*) FILTER (stands AND change_type = 'upsert' AND NOT known) AS n_inserts,
       count(*) FILTER (stands AND change_type = 'delete' AND known) AS n_deletes,
       count(*) FILTER (stands AND change_type = 'delete' AND NOT known) AS n_void
FROM classified GROUP BY ALL
"""


def correction_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the corrections merge, counting updates, inserts and deletes per carrier."""
    flight_corrections = read_table(spark, data_dir, "flight_corrections")
    return changes.summarize_merge_effects(
        flight_corrections, read_flights(spark, data_dir)
    )


MERGE_FLIGHT_CORRECTIONS_SQL = (
    f"SELECT {sql.FLIGHT_COLUMNS_SQL} FROM {sql.CORRECTED_FLIGHTS}"
)


def merge_flight_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections (upserts and deletes) into a stored copy of the flight table."""
    store = corrections.FlightStore(spark, scratch_path(spark, "flight_store"))
    store.create_if_missing(read_flights(spark, data_dir))
    corrections.merge_corrections(
        store, read_table(spark, data_dir, "flight_corrections")
    )
    return store.read().drop("correction_id")


RESTATE_MONTHLY_DELAY_SQL = f"""
WITH before AS (
    SELECT month, op_unique_carrier, count(*) AS n_rows, {sql.DEPARTURE_METRICS}
    FROM flights GROUP BY ALL
),
after AS (
    SELECT month, op_unique_carrier, count(*) AS n_rows, {sql.DEPARTURE_METRICS}
    FROM {sql.CORRECTED_FLIGHTS} GROUP BY ALL
)
SELECT month, op_unique_carrier, coalesce(after.n_rows, 0) AS n_rows,
       after.dep_delay_mean, after.dep_delay_min, after.dep_delay_max, after.cancellation_rate,
       coalesce(before.n_rows, 0) AS old_n_rows, before.dep_delay_mean AS old_dep_delay_mean,
       before.cancellation_rate AS old_cancellation_rate
FROM before FULL JOIN after USING (month, op_unique_carrier)
WHERE op_unique_carrier IN ('AA', 'DL')
"""


def restate_monthly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored monthly result after corrections and return the old and new metrics."""
    flights = read_flights(spark, data_dir)
    result_dir = scratch_path(spark, "monthly_delay")
    corrections.write_monthly_delay(flights, result_dir)
    flight_corrections = read_table(spark, data_dir, "flight_corrections")
    return corrections.restate_monthly_delay(flights, flight_corrections, result_dir)


RECONCILE_MESSAGES_SQL = f"""
WITH feed AS (
    SELECT {sql.KEY_COLUMNS_SQL}, delay_minutes AS feed_delay FROM flight_messages WHERE event_type = 'arrived'
    QUALIFY row_number() OVER (PARTITION BY {sql.KEY_COLUMNS_SQL} ORDER BY sent_at DESC, message_id DESC) = 1
),
records AS (
    SELECT {sql.KEY_COLUMNS_SQL}, max(arr_delay) AS recorded_delay, count(*) AS n FROM flights GROUP BY ALL
)
SELECT {sql.KEY_COLUMNS_SQL}, feed_delay, recorded_delay, coalesce(n, 0) AS n_records,
       CASE WHEN n IS NULL THEN 'unreported' WHEN feed_delay = recorded_delay THEN 'match'
            WHEN feed_delay <> recorded_delay THEN 'differs' ELSE 'incomplete' END AS outcome
FROM feed LEFT JOIN records USING ({sql.KEY_COLUMNS_SQL})
"""


def reconcile_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the live feed's arrival delays with the flight records and flag unreported flights."""
    feed = read_table(spark, data_dir, "flight_messages")
    return messages.reconcile_arrivals(feed, read_flights(spark, data_dir))


FEED_HEALTH_SQL = f"""
SELECT {sql.EVENT_DATE} AS event_date, event_type, count(*) AS n_messages,
       sum(n_deliveries - 1)::BIGINT AS n_repeats,
       avg({sql.LAG_SECONDS}) AS lag_seconds_mean, max({sql.LAG_SECONDS}) AS lag_seconds_max,
       avg(if({sql.SENT_LATE}, 100, 0)) AS late_pct
FROM (SELECT *, count(*) AS n_deliveries FROM flight_messages GROUP BY ALL) GROUP BY ALL
"""


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the live feed's lag and duplicate deliveries per day and event type."""
    return messages.feed_health(read_table(spark, data_dir, "flight_messages"))
