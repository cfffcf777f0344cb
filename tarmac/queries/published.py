"""Queries for the two published results, the jobs that produce them, and their chart data."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.functions.measures import OPERATED, REPORTED
from tarmac.operators import charts
from tarmac.plans import publish
from tarmac.plans.end_to_end import run_end_to_end
from tarmac.plans.publish import OPERATED_EDITION, REPORTED_EDITION
from tarmac.queries import sql_fragments as sql
from tarmac.queries.inputs import download_folder, text_store_folder
from tarmac.schema import CAUSE_MEANS
from tarmac.sources.curated import StoreFormat
from tarmac.sources.results import read_result_inferred
from tarmac.sources.scratch import scratch_path
from tarmac.sources.tables import read_flights, table_path

MONTHLY_DELAY_REPORTED_SQL = sql.monthly_reported("flights")


def monthly_delay_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly departure delay and cancellation rate for AA and DL.

    Delay statistics include every reported delay.
    """
    flights = read_flights(spark, data_dir)
    output_dir = scratch_path(spark, "monthly_delay")
    return publish.publish_monthly_delay(flights, output_dir, REPORTED_EDITION)


MONTHLY_DELAY_OPERATED_SQL = sql.monthly_operated("flights")


def monthly_delay_operated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly departure delay and cancellation rate for AA and DL.

    Delay statistics exclude cancelled flights.
    """
    flights = read_flights(spark, data_dir)
    output_dir = scratch_path(spark, "monthly_delay")
    return publish.publish_monthly_delay(flights, output_dir, OPERATED_EDITION)


CARRIER_RANKING_REPORTED_SQL = sql.top_ten(sql.carriers_reported("flights"))


def carrier_ranking_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten most delayed carriers and their cause means, using all reported values."""
    flights = read_flights(spark, data_dir)
    output_dir = scratch_path(spark, "carrier_ranking")
    return publish.publish_carrier_ranking(flights, output_dir, REPORTED_EDITION)


CARRIER_RANKING_OPERATED_SQL = sql.top_ten(sql.carriers_operated("flights"))


def carrier_ranking_operated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten most delayed carriers among those with over 500 completed flights."""
    flights = read_flights(spark, data_dir)
    output_dir = scratch_path(spark, "carrier_ranking")
    return publish.publish_carrier_ranking(flights, output_dir, OPERATED_EDITION)


def _reported_results_sql(flights: str) -> str:
    return _combined_results_sql(
        flights, sql.monthly_reported("store"), sql.carriers_reported("store")
    )


def _operated_results_sql(flights: str) -> str:
    return _combined_results_sql(
        flights, sql.monthly_operated("store"), sql.carriers_operated("store")
    )


def _combined_results_sql(flights: str, monthly: str, carriers: str) -> str:
    return f"""
    WITH store AS {flights}
    SELECT 'monthly' AS result, * FROM ({monthly})
    UNION ALL BY NAME
    SELECT 'ranking' AS result, * FROM ({sql.top_ten(carriers)})
    """


SHARED_CACHE_SQL = _reported_results_sql("(SELECT * FROM flights)")


def shared_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both reported results from a single scan of the flight table."""
    flights = read_flights(spark, data_dir)
    return publish.publish_results(flights, scratch_path(spark, "results")).combined()


PROCESS_CURATED_TABLE_SQL = _reported_results_sql(f"""(
    SELECT * REPLACE (nullif(op_unique_carrier, '') AS op_unique_carrier)
    FROM (SELECT {sql.TYPED_COLUMNS_SQL} FROM curated_strings)
)""")


def process_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both reported results from a single read of the untyped curated table."""
    table_dir = table_path(data_dir, "curated_strings")
    return publish.process_table(
        spark, table_dir, scratch_path(spark, "results")
    ).combined()


PROCESS_CURATED_TEXT_SQL = _operated_results_sql(sql.FLIGHTS_FROM_TEXT_STORE)


def process_curated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both operated results from a single read of the headerless text store."""
    store_dir = text_store_folder(spark, data_dir)
    return publish.process_text_store(
        spark, store_dir, scratch_path(spark, "results")
    ).combined()


RUN_END_TO_END_REPORTED_SQL = _reported_results_sql(sql.FLIGHTS_BY_NAME)


def run_end_to_end_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw files into a Parquet store and publish both reported results."""
    download_dir = download_folder(spark, data_dir)
    output_dir = scratch_path(spark, "run")
    return run_end_to_end(
        spark, download_dir, output_dir, StoreFormat.PARQUET, REPORTED
    ).combined()


RUN_END_TO_END_OPERATED_SQL = _operated_results_sql(sql.FLIGHTS_BY_POSITION)


def run_end_to_end_operated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw files into a text store and publish both operated results."""
    download_dir = download_folder(spark, data_dir)
    output_dir = scratch_path(spark, "run")
    return run_end_to_end(
        spark, download_dir, output_dir, StoreFormat.TEXT, OPERATED
    ).combined()


REPORT_MONTHLY_TREND_SQL = f"""
WITH points AS (
    SELECT *,
           (row_number() OVER (PARTITION BY op_unique_carrier ORDER BY month))::INTEGER AS point_no
    FROM ({MONTHLY_DELAY_REPORTED_SQL})
)
SELECT 'dep_delay_mean' AS metric, op_unique_carrier, month, point_no, dep_delay_mean AS value
FROM points
UNION ALL
SELECT 'cancellation_rate', op_unique_carrier, month, point_no, cancellation_rate FROM points
"""


def report_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trend chart series from the stored monthly result."""
    result_dir = scratch_path(spark, "monthly_delay")
    publish.publish_monthly_delay(read_flights(spark, data_dir), result_dir)
    return charts.monthly_trend(read_result_inferred(spark, result_dir))


def _write_and_reload_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    result_dir = scratch_path(spark, "carrier_ranking")
    publish.publish_carrier_ranking(read_flights(spark, data_dir), result_dir)
    return read_result_inferred(spark, result_dir)


REPORT_DELAY_RANKING_SQL = f"""
SELECT rank, op_unique_carrier, arr_delay_mean FROM ({sql.with_rank(CARRIER_RANKING_REPORTED_SQL)})
"""


def report_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bar chart data for mean arrival delay from the stored ranking result."""
    return charts.delay_ranking(_write_and_reload_ranking(spark, data_dir))


_SEGMENT = """
    SELECT rank, op_unique_carrier, '{c}' AS cause, {i} AS cause_order, {c} AS mean FROM bars
"""
REPORT_CAUSE_BREAKDOWN_SQL = f"""
WITH bars AS ({sql.with_rank(CARRIER_RANKING_REPORTED_SQL)})
SELECT *, sum(coalesce(mean, 0)) OVER (PARTITION BY rank ORDER BY cause_order) AS stack_end
FROM ({sql.expand_template(_SEGMENT, CAUSE_MEANS, " UNION ALL ")})
"""


def report_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stacked bar chart data for delay causes from the stored ranking result."""
    return charts.cause_breakdown(_write_and_reload_ranking(spark, data_dir))
