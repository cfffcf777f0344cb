"""Queries for airport performance and route network analysis."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import airports, network
from tarmac.queries import sql_fragments as sql
from tarmac.sources.tables import read_flights, read_table

AIRPORT_DELAY_RANKING_SQL = f"""
WITH figures AS (
    SELECT origin, airport_name, state_abr, count(*) AS n_rows,
           count(dep_delay) FILTER (NOT {sql.CANCELLED}) AS n_departures,
           avg(dep_delay) FILTER (NOT {sql.CANCELLED}) AS dep_delay_mean,
           100 * count(*) FILTER ({sql.CANCELLED}) / count(*) AS cancellation_rate
    FROM flights LEFT JOIN airports ON origin = airport_code GROUP BY ALL
),
ranks AS (
    SELECT origin, row_number() OVER (ORDER BY dep_delay_mean DESC, origin) AS overall,
           row_number() OVER (PARTITION BY state_abr ORDER BY dep_delay_mean DESC, origin)
               AS in_state
    FROM figures WHERE n_departures > 500
)
SELECT figures.*, overall::INTEGER AS rank,
       if(state_abr IS NULL, NULL, in_state)::INTEGER AS state_rank
FROM figures LEFT JOIN ranks USING (origin)
"""


def airport_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by departure delay, overall and by state, with names and cancellation rates."""
    airport_lookup = read_table(spark, data_dir, "airports")
    return airports.delay_ranking(read_flights(spark, data_dir), airport_lookup)


AIRPORT_DISRUPTION_SPELLS_SQL = """
WITH days AS (
    SELECT origin, fl_date, count(*) AS n,
           count(*) FILTER (cancelled = 1 OR dep_delay >= 15) AS bad,
           coalesce(sum(weather_delay), 0) AS weather
    FROM flights GROUP BY ALL
),
disrupted AS (
    SELECT * FROM days WINDOW airport AS (PARTITION BY origin)
    QUALIFY bad >= 3 AND bad * sum(n) OVER airport >= 2 * n * sum(bad) OVER airport
),
starts AS (
    SELECT origin, fl_date AS start_date FROM disrupted
    EXCEPT SELECT origin, fl_date + 1 FROM disrupted
)
SELECT disrupted.origin, start_date, max(fl_date) AS end_date, count(*)::INTEGER AS n_days,
       sum(n)::BIGINT AS n_rows, sum(bad)::BIGINT AS n_troubled, sum(weather) AS weather_minutes
FROM disrupted ASOF JOIN starts ON disrupted.origin = starts.origin AND fl_date >= start_date
GROUP BY ALL
"""


def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of days when an airport's disruption rate was well above its baseline."""
    return airports.disruption_spells(read_flights(spark, data_dir))


DEPARTURE_CONGESTION_SQL = """
WITH scheduled AS (
    SELECT origin, dep_delay,
           fl_date + to_minutes(crs_dep_time // 100 * 60 + crs_dep_time % 100) AS instant
    FROM flights WHERE crs_dep_time IS NOT NULL
)
SELECT origin, n_nearby, count(*) AS n_flights, avg(dep_delay) AS dep_delay_mean
FROM (SELECT *, count(*) OVER (
          PARTITION BY origin ORDER BY instant
          RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 30 MINUTE FOLLOWING
      ) - 1 AS n_nearby FROM scheduled)
GROUP BY ALL
"""


def departure_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean departure delay by airport and number of other departures within 30 minutes."""
    return airports.departure_congestion(read_flights(spark, data_dir))


def airport_delay_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by the delay they propagate through the network, directly and indirectly."""
    return network.delay_influence(read_flights(spark, data_dir))


FEWEST_LEGS_SQL = f"""
WITH RECURSIVE routes AS (
    SELECT DISTINCT op_unique_carrier, origin, dest FROM flights
    WHERE {sql.COMPLETED} AND origin <> dest
),
journeys (op_unique_carrier, origin, dest, n_legs) USING KEY (op_unique_carrier, origin, dest) AS (
    SELECT *, 1 FROM routes
    UNION ALL
    SELECT DISTINCT so_far.op_unique_carrier, so_far.origin, onward.dest, so_far.n_legs + 1
    FROM journeys so_far
    JOIN routes onward ON onward.op_unique_carrier = so_far.op_unique_carrier
                      AND onward.origin = so_far.dest AND onward.dest <> so_far.origin
    ANTI JOIN recurring.journeys known ON known.op_unique_carrier = so_far.op_unique_carrier
                                      AND known.origin = so_far.origin AND known.dest = onward.dest
)
SELECT * FROM journeys
"""


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest path length, in legs, between each carrier's connected airports."""
    return network.fewest_legs(read_flights(spark, data_dir))
