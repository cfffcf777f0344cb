"""Queries comparing carriers over time and by delay cause, delay distribution and route."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import carriers, distributions, routes
from tarmac.queries import sql_fragments as sql
from tarmac.schema import CAUSES
from tarmac.sources.tables import read_flights, read_table

CARRIER_SCORECARD_SQL = f"""
SELECT op_unique_carrier, carrier_name, carrier_kind, count(*) AS n_rows,
       count(DISTINCT (origin, dest)) AS n_routes, count(DISTINCT tail_num) AS n_aircraft,
       100 * count(*) FILTER ({sql.COMPLETED} AND arr_delay < 15) / count(*) AS on_time_pct,
       100 * count(*) FILTER ({sql.CANCELLED}) / count(*) AS cancellation_rate,
       100 * count(*) FILTER (NOT {sql.CANCELLED} AND diverted = 1) / count(*) AS diversion_rate,
       avg(arr_delay) FILTER ({sql.COMPLETED}) AS arr_delay_mean,
       stddev_samp(arr_delay) FILTER ({sql.COMPLETED}) AS arr_delay_stddev
FROM flights LEFT JOIN carriers USING (op_unique_carrier) GROUP BY ALL
"""


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's name, size, and on-time, cancellation, diversion and delay metrics."""
    carrier_lookup = read_table(spark, data_dir, "carriers")
    return carriers.scorecard(read_flights(spark, data_dir), carrier_lookup)


MONTHLY_CARRIER_RANKING_SQL = f"""
WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY month_start {sql.RANKING_ORDER}))::INTEGER AS rank
    FROM (SELECT date_trunc('month', fl_date)::DATE AS month_start, op_unique_carrier,
                 count(*) AS n_flights, avg(arr_delay) AS arr_delay_mean
          FROM {sql.ARRIVALS} GROUP BY ALL)
)
SELECT this.*, before.rank AS previous_rank, before.arr_delay_mean AS previous_mean,
       before.rank - this.rank AS rank_change
FROM ranked this
LEFT JOIN ranked before ON before.op_unique_carrier = this.op_unique_carrier
                       AND before.month_start + INTERVAL 1 MONTH = this.month_start
"""


def monthly_carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all carriers by monthly mean arrival delay, with the month-over-month rank change."""
    return carriers.monthly_ranking(read_flights(spark, data_dir))


_CAUSE = """
    SELECT month, op_unique_carrier, '{c}' AS cause, {i} AS position,
           coalesce(sum({c}), 0) AS minutes, count(*) FILTER ({c} > 0) AS n_flights
    FROM attributed GROUP BY month, op_unique_carrier
"""
CAUSE_SHARES_SQL = f"""
WITH attributed AS (SELECT * FROM flights WHERE {sql.ATTRIBUTED})
SELECT * EXCLUDE (position),
       100 * minutes / nullif(sum(minutes) OVER (PARTITION BY month, op_unique_carrier), 0)
           AS share_pct,
       row_number() OVER (PARTITION BY month, op_unique_carrier ORDER BY minutes DESC, position) = 1
           AS is_main
FROM ({sql.expand_template(_CAUSE, CAUSES, " UNION ALL ")})
"""


def cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cause's share of a carrier's monthly delay minutes and flag the top cause."""
    return carriers.cause_shares(read_flights(spark, data_dir))


CANCELLATION_REASONS_SQL = f"""
SELECT month, op_unique_carrier, count(*) AS n_rows, count(code) AS n_cancelled,
       count(*) FILTER (code = 'A') AS n_carrier, count(*) FILTER (code = 'B') AS n_weather,
       count(*) FILTER (code = 'C') AS n_nas, count(*) FILTER (code = 'D') AS n_security,
       count(*) FILTER (code NOT IN ('A', 'B', 'C', 'D')) AS n_unknown
FROM (SELECT *, if({sql.CANCELLED}, coalesce(cancellation_code, '?'), NULL) AS code FROM flights)
GROUP BY ALL
"""


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each carrier's monthly cancellations, pivoted by reason."""
    return carriers.cancellation_reasons(read_flights(spark, data_dir))


WORST_DEPARTURES_SQL = f"""
SELECT month, op_unique_carrier,
       (row_number() OVER (PARTITION BY month, op_unique_carrier
                           ORDER BY dep_delay DESC, {sql.KEY_COLUMNS_SQL}))::INTEGER AS rank,
       fl_date, op_carrier_fl_num, origin, dep_delay
FROM (SELECT month, {sql.KEY_COLUMNS_SQL}, max(dep_delay) AS dep_delay FROM flights GROUP BY ALL)
WHERE dep_delay IS NOT NULL QUALIFY rank <= 10
"""


def worst_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten flights with the longest departure delays per carrier and month."""
    return carriers.worst_departures(read_flights(spark, data_dir))


DAILY_DELAY_TREND_SQL = """
WITH calendar AS (
    SELECT op_unique_carrier AS carrier,
           unnest(generate_series(min(fl_date), max(fl_date), INTERVAL 1 DAY))::DATE AS day
    FROM flights GROUP BY op_unique_carrier
)
SELECT carrier AS op_unique_carrier, day AS fl_date, count(*) FILTER (f.fl_date = day) AS n_rows,
       avg(dep_delay) FILTER (f.fl_date = day) AS dep_delay_mean,
       100 * count(*) FILTER (f.fl_date = day AND cancelled = 1) / nullif(n_rows, 0)
           AS cancellation_rate,
       avg(dep_delay) AS dep_delay_mean_7d,
       100 * count(*) FILTER (cancelled = 1) / nullif(count(f.fl_date), 0) AS cancellation_rate_7d
FROM calendar
LEFT JOIN flights f ON f.op_unique_carrier = carrier AND f.fl_date BETWEEN day - 6 AND day
GROUP BY carrier, day
"""


def daily_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily and rolling seven-day delay and cancellation metrics per carrier."""
    return carriers.daily_trend(read_flights(spark, data_dir))


HOURLY_DELAY_PERCENTILES_SQL = f"""
SELECT op_unique_carrier, dep_hour, len(delays) AS n_flights,
       {sql.expand_template("delays[({c} * len(delays) + 99) // 100] AS p{c}", ["25", "50", "75", "90"])}
FROM (SELECT op_unique_carrier, crs_dep_time // 100 % 24 AS dep_hour,
             list(dep_delay ORDER BY dep_delay) AS delays
      FROM flights WHERE NOT {sql.CANCELLED} AND dep_delay IS NOT NULL AND crs_dep_time IS NOT NULL
      GROUP BY ALL)
"""


def hourly_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact departure delay percentiles per carrier and scheduled hour."""
    return distributions.hourly_percentiles(read_flights(spark, data_dir))


ARRIVAL_DELAY_HISTOGRAM_SQL = f"""
SELECT *, 100 * n_flights / sum(n_flights) OVER carrier AS share_pct,
       100 * sum(n_flights) OVER (carrier ORDER BY band_start) / sum(n_flights) OVER carrier
           AS cumulative_pct
FROM (SELECT op_unique_carrier,
             least(greatest(floor(arr_delay / 15) * 15, -60), 300)::INTEGER AS band_start,
             count(*) AS n_flights
      FROM {sql.ARRIVALS} GROUP BY ALL)
WINDOW carrier AS (PARTITION BY op_unique_carrier)
"""


def arrival_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's arrival delay histogram in 15-minute bins, with cumulative shares."""
    return distributions.arrival_histogram(read_flights(spark, data_dir))


ROUTE_ADJUSTED_DELAY_SQL = f"""
WITH arrivals AS {sql.ARRIVALS},
compared AS (
    SELECT *, (SELECT avg(peer.arr_delay) FROM arrivals peer
               WHERE peer.origin = own.origin AND peer.dest = own.dest AND peer.month = own.month
                 AND peer.op_unique_carrier <> own.op_unique_carrier) AS peer_delay
    FROM arrivals own
)
SELECT op_unique_carrier, count(*) AS n_flights, count(peer_delay) AS n_compared,
       avg(arr_delay) FILTER (peer_delay IS NOT NULL) AS own_delay_mean,
       avg(peer_delay) AS peer_delay_mean,
       100 * count(*) FILTER (arr_delay > peer_delay) / nullif(n_compared, 0) AS worse_pct
FROM compared GROUP BY op_unique_carrier
"""


def route_adjusted_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's arrival delay with other carriers' on the same routes and months."""
    return routes.route_adjusted_delay(read_flights(spark, data_dir))


WORST_ROUTES_PER_CARRIER_SQL = f"""
SELECT op_unique_carrier,
       (row_number() OVER (PARTITION BY op_unique_carrier
                           ORDER BY arr_delay_mean DESC, origin, dest))::INTEGER AS rank,
       origin, dest, n_flights, arr_delay_mean, late_pct
FROM (SELECT op_unique_carrier, origin, dest, count(*) AS n_flights,
             avg(arr_delay) AS arr_delay_mean,
             100 * count(*) FILTER (arr_delay >= 15) / count(*) AS late_pct
      FROM {sql.ARRIVALS} GROUP BY ALL HAVING count(*) >= 10)
QUALIFY rank <= 10
"""


def worst_routes_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's ten routes with the highest mean arrival delay."""
    return routes.worst_routes(read_flights(spark, data_dir))


DELAY_CHANGE_SPLIT_SQL = f"""
WITH arrivals AS (SELECT *, date_trunc('month', fl_date)::DATE AS month_start FROM {sql.ARRIVALS}),
shifted AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM arrivals
),
by_route AS (
    SELECT op_unique_carrier, month_start, origin, dest, avg(arr_delay) AS route_before
    FROM shifted GROUP BY ALL
),
by_carrier AS (
    SELECT op_unique_carrier, month_start, avg(arr_delay) AS carrier_before
    FROM shifted GROUP BY ALL
)
SELECT op_unique_carrier, month_start, count(*) AS n_flights, avg(arr_delay) AS arr_delay_mean,
       avg(coalesce(arr_delay - route_before, 0)) AS performance_effect,
       avg(arr_delay - carrier_before) AS mean_change,
       avg(coalesce(route_before, arr_delay) - carrier_before) AS mix_effect
FROM arrivals
JOIN by_carrier USING (op_unique_carrier, month_start)
LEFT JOIN by_route USING (op_unique_carrier, month_start, origin, dest)
GROUP BY ALL
"""


def delay_change_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each carrier's monthly mean delay change into performance and route mix effects."""
    return routes.decompose_delay_change(read_flights(spark, data_dir))


AIRBORNE_RECOVERY_SQL = f"""
SELECT op_unique_carrier,
       if(distance IS NULL, NULL, least(greatest(floor(distance / 250) * 250, 0), 2500))::INTEGER
           AS distance_band,
       count(*) AS n_flights, avg(dep_delay - arr_delay) AS minutes_gained_mean,
       count(*) FILTER (dep_delay >= 15) AS n_left_late,
       avg(if(arr_delay < 15, 100, 0)) FILTER (dep_delay >= 15) AS recovered_pct
FROM {sql.ARRIVALS} WHERE dep_delay IS NOT NULL GROUP BY ALL
"""


def airborne_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay minutes recovered between departure and arrival, by carrier and distance."""
    return routes.airborne_recovery(read_flights(spark, data_dir))


CHRONICALLY_LATE_FLIGHTS_SQL = """
WITH chronic AS (
    SELECT op_unique_carrier, op_carrier_fl_num, origin, dest,
           date_trunc('month', fl_date)::DATE AS month_start, count(*) AS n_rows,
           count(*) FILTER (cancelled = 1 OR diverted = 1 OR arr_delay >= 15) AS n_bad
    FROM flights GROUP BY ALL HAVING n_rows >= 10 AND 2 * n_bad > n_rows
),
marked AS (
    SELECT *, if(lag(month_start) OVER service + INTERVAL 1 MONTH = month_start, NULL, month_start)
                  AS run_start
    FROM chronic
    WINDOW service AS (PARTITION BY op_unique_carrier, op_carrier_fl_num, origin, dest
                       ORDER BY month_start)
)
SELECT * EXCLUDE (run_start),
       (date_diff('month', max(run_start) OVER so_far, month_start) + 1)::INTEGER AS months_running
FROM marked
WINDOW so_far AS (PARTITION BY op_unique_carrier, op_carrier_fl_num, origin, dest
                  ORDER BY month_start)
"""


def chronically_late_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services with over half of a month's flights late, cancelled or diverted.

    Each row includes the length of the streak so far, in consecutive months.
    """
    return routes.find_chronically_late_services(read_flights(spark, data_dir))
