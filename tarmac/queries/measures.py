"""Intermediate counts, sums and filters for tracing how the published metrics are derived."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import arithmetic
from tarmac.functions.measures import ARRIVAL_SUMS, OPERATED, REPORTED, Population
from tarmac.functions.status import has_delay_causes
from tarmac.operators import delays, ordering
from tarmac.queries import sql_fragments as sql
from tarmac.schema import CARRIER, CARRIER_MONTH, CAUSES, CURATED_COLUMNS
from tarmac.sources.tables import read_flights

HEAD_ROWS_SQL = f"""
SELECT (row_number() OVER (ORDER BY {sql.KEY_COLUMNS_SQL}, dep_delay, arr_delay))::INTEGER AS row_no,
       {sql.KEY_COLUMNS_SQL}, dep_delay, arr_delay
FROM flights QUALIFY row_no <= 5
"""


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable preview: the first five flights by flight key and delays."""
    return ordering.preview(read_flights(spark, data_dir))


ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM flights"


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the flight table."""
    return _compute_delay_totals(spark, data_dir, [], REPORTED).select("n_rows")


def _compute_delay_totals(
    spark: SparkSession, data_dir: str, keys: Sequence[str], population: Population
) -> DataFrame:
    return delays.aggregate_totals(read_flights(spark, data_dir), keys, population)


FILTER_CARRIERS_SQL = f"SELECT {sql.CURATED_COLUMNS_SQL} FROM flights WHERE op_unique_carrier IN ('AA', 'DL')"


def filter_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights used in the monthly result: those whose carrier is exactly AA or DL."""
    return delays.of_carriers(read_flights(spark, data_dir)).select(*CURATED_COLUMNS)


FILTER_CAUSE_ATTRIBUTED_SQL = (
    f"SELECT {sql.CURATED_COLUMNS_SQL} FROM flights WHERE {sql.ATTRIBUTED}"
)


def filter_cause_attributed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed flights with a cause breakdown, the input to the operated cause means."""
    return (
        read_flights(spark, data_dir)
        .filter(has_delay_causes())
        .select(*CURATED_COLUMNS)
    )


CLASSIFY_FLIGHT_STATUS_SQL = f"""
SELECT {sql.KEY_COLUMNS_SQL}, arr_delay,
       CASE WHEN cancelled = 1 THEN 'cancelled' WHEN diverted = 1 THEN 'diverted'
            ELSE 'completed' END AS status,
       {sql.ATTRIBUTED} AS cause_attributed
FROM flights
"""


def classify_flight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify flights as cancelled, diverted or completed, and flag those with a cause breakdown."""
    return delays.classify_flights(read_flights(spark, data_dir))


STATUS_COUNTS_SQL = f"""
SELECT month, op_unique_carrier, count(*) AS n_rows,
       count(*) FILTER ({sql.CANCELLED}) AS n_cancelled,
       count(*) FILTER (NOT {sql.CANCELLED} AND diverted = 1) AS n_diverted,
       count(*) FILTER ({sql.COMPLETED}) AS n_completed,
       (count(*) - sum(cancelled) - sum(diverted))::BIGINT AS net_flights
FROM flights GROUP BY ALL
"""


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights by status per month and carrier, along with the reported ranking's net count."""
    return delays.status_counts(read_flights(spark, data_dir))


NET_FLIGHT_COUNT_SQL = f"""
SELECT op_unique_carrier, n_flights FROM ({sql.carriers_reported("flights")})
"""


def net_flight_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's row count minus the sums of the cancelled and diverted flags.

    This is the denominator of the carrier's reported mean.
    """
    return delays.carrier_delay(read_flights(spark, data_dir)).select(
        CARRIER, "n_flights"
    )


DELAY_STATS_REPORTED_SQL = """
SELECT month, op_unique_carrier, avg(dep_delay) AS dep_delay_mean,
       min(dep_delay) AS dep_delay_min, max(dep_delay) AS dep_delay_max
FROM flights GROUP BY ALL
"""


def delay_stats_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min and max reported departure delay per month and carrier."""
    monthly = delays.monthly_delay(
        read_flights(spark, data_dir), REPORTED, carriers=None
    )
    return monthly.drop("cancellation_rate")


DELAY_STATS_OPERATED_SQL = f"""
SELECT month, op_unique_carrier, avg(delay) AS dep_delay_mean,
       min(delay) AS dep_delay_min, max(delay) AS dep_delay_max
FROM (SELECT *, if({sql.CANCELLED}, NULL, dep_delay) AS delay FROM flights) GROUP BY ALL
"""


def delay_stats_operated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min and max departure delay of non-cancelled flights per month and carrier.

    The statistics are null for groups with no such flights.
    """
    operated_no_fill = Population(OPERATED.name, flown_only=True)
    monthly = delays.monthly_delay(
        read_flights(spark, data_dir), operated_no_fill, carriers=None
    )
    return monthly.drop("cancellation_rate")


CANCELLATION_RATE_SQL = """
SELECT month, op_unique_carrier, 100 * sum(cancelled) / count(*) AS cancellation_rate
FROM flights GROUP BY ALL
"""


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reported percentage of cancelled flights per month and carrier."""
    monthly = delays.monthly_delay(
        read_flights(spark, data_dir), REPORTED, carriers=None
    )
    return monthly.select(*CARRIER_MONTH, "cancellation_rate")


SORT_BY_MONTH_SQL = (
    f"{sql.monthly_reported('flights')} ORDER BY op_unique_carrier, month"
)


def sort_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported monthly result sorted by carrier and month."""
    return delays.sort_by_carrier_and_month(
        delays.monthly_delay(read_flights(spark, data_dir))
    )


DELAY_TOTALS_SQL = f"""
SELECT op_unique_carrier, 'reported' AS population, count(late_aircraft_delay) AS n_attributed,
       sum(arr_delay) AS arr_delay_sum, {sql.expand_template("sum({c}) AS {c}_sum", CAUSES)}
FROM flights GROUP BY op_unique_carrier
UNION ALL
SELECT op_unique_carrier, 'operated', count(*) FILTER (attributed),
       sum(arr_delay) FILTER ({sql.COMPLETED}), {sql.expand_template("sum({c}) FILTER (attributed)", CAUSES)}
FROM (SELECT *, {sql.ATTRIBUTED} AS attributed FROM flights) GROUP BY op_unique_carrier
"""


def delay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum arrival delay and per-cause delay minutes by carrier for both populations."""
    return delays.delay_totals(read_flights(spark, data_dir))


DELAY_TOTALS_REPORTED_SQL = f"""
SELECT * EXCLUDE (population, n_attributed) FROM ({DELAY_TOTALS_SQL}) WHERE population = 'reported'
"""


def delay_totals_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum arrival delay and per-cause delay minutes by carrier over all rows."""
    return _compute_delay_totals(spark, data_dir, [CARRIER], REPORTED).select(
        CARRIER, *ARRIVAL_SUMS
    )


DELAY_TOTALS_OPERATED_SQL = f"""
SELECT * EXCLUDE (population, n_attributed) FROM ({DELAY_TOTALS_SQL}) WHERE population = 'operated'
"""


def delay_totals_operated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum arrival delay and per-cause delay minutes by carrier over completed flights."""
    return _compute_delay_totals(spark, data_dir, [CARRIER], OPERATED).select(
        CARRIER, *ARRIVAL_SUMS
    )


ATTRIBUTED_FLIGHT_COUNT_SQL = f"""
SELECT op_unique_carrier, population, n_attributed FROM ({DELAY_TOTALS_SQL})
"""


def attributed_flight_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denominator of each carrier's cause means for both populations."""
    totals = delays.delay_totals(read_flights(spark, data_dir))
    return totals.select(CARRIER, "population", "n_attributed")


DERIVE_MEANS_SQL = sql.carriers_reported("flights")


def derive_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reported ranking's six means for all carriers, not just the top ten."""
    return delays.carrier_delay(read_flights(spark, data_dir))


GUARDED_RATIO_SQL = f"""
SELECT month, op_unique_carrier, {sql.FILLED_CAUSE_MEANS}
FROM (SELECT *, {sql.ATTRIBUTED} AS given FROM flights) GROUP BY ALL
"""


def guarded_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the operated cause means per month and carrier, or 0 if no flight has a breakdown."""
    means = {
        f"{cause}_mean": arithmetic.guarded_ratio(
            F.col(f"{cause}_sum"), F.col("n_attributed")
        )
        for cause in CAUSES
    }
    totals = _compute_delay_totals(spark, data_dir, CARRIER_MONTH, OPERATED)
    return totals.select(*CARRIER_MONTH, *arithmetic.alias_columns(means))


HAVING_MIN_FLIGHTS_SQL = f"""
SELECT op_unique_carrier, n_flights FROM ({sql.carriers_operated("flights")})
"""


def having_min_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carriers that qualify for the operated ranking, with completed flight counts."""
    carrier_metrics = delays.carrier_delay(read_flights(spark, data_dir), OPERATED)
    return delays.filter_by_min_flights(carrier_metrics, OPERATED.min_flights).select(
        CARRIER, "n_flights"
    )


TOP_K_SQL = sql.top_ten(sql.carriers_reported("flights"))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reported ranking without writing it to storage."""
    return delays.carrier_ranking(read_flights(spark, data_dir))


COMPARE_MONTHLY_POPULATIONS_SQL = f"""
SELECT month, op_unique_carrier, avg(dep_delay) AS mean_reported,
       avg(dep_delay) FILTER (NOT {sql.CANCELLED}) AS mean_operated,
       100 * sum(cancelled) / count(*) AS rate_reported,
       100 * count(*) FILTER ({sql.CANCELLED}) / count(*) AS rate_operated,
       count(dep_delay) FILTER ({sql.CANCELLED}) AS n_cancelled_with_delay
FROM flights GROUP BY ALL
"""


def compare_monthly_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reported and operated monthly metrics for every carrier."""
    return delays.compare_monthly_populations(read_flights(spark, data_dir))


COMPARE_RANKING_POPULATIONS_SQL = f"""
WITH completed AS (
    SELECT op_unique_carrier, count(*) FILTER ({sql.COMPLETED}) AS n_completed,
           if(bool_or({sql.ATTRIBUTED}), sum(arr_delay) FILTER ({sql.COMPLETED}) / n_completed, 0)
               AS mean_operated
    FROM flights GROUP BY op_unique_carrier
)
SELECT op_unique_carrier, n_completed, reported.arr_delay_mean AS mean_reported, mean_operated,
       reported.rank AS rank_reported, operated.rank AS rank_operated
FROM completed
JOIN ({sql.with_rank(sql.carriers_reported("flights"))}) reported USING (op_unique_carrier)
LEFT JOIN ({sql.with_rank(sql.carriers_operated("flights"))}) operated USING (op_unique_carrier)
WHERE reported.rank <= 10 OR operated.rank <= 10
"""


def compare_ranking_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top ten carriers in the reported and operated rankings."""
    return delays.compare_ranking_populations(read_flights(spark, data_dir))


DELAY_ROLLUP_SQL = f"""
SELECT CASE grouping(op_unique_carrier, year, month)
           WHEN 0 THEN 'carrier_month' WHEN 1 THEN 'carrier_year' WHEN 3 THEN 'carrier'
           WHEN 4 THEN 'month' WHEN 5 THEN 'year' ELSE 'all' END AS grain,
       op_unique_carrier, year, month, count(*) AS n_rows, {sql.DEPARTURE_METRICS}
FROM (SELECT * REPLACE (month(fl_date)::INTEGER AS month), year(fl_date)::INTEGER AS year
      FROM flights)
GROUP BY ROLLUP (op_unique_carrier), ROLLUP (year, month) HAVING count(*) > 0
"""


def delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up departure metrics by carrier, year and month, with subtotals."""
    return delays.delay_rollup(read_flights(spark, data_dir))
