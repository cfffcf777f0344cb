"""Queries that cast, convert and export the curated store, and write results."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.functions.measures import OPERATED
from tarmac.operators import curation, delays
from tarmac.plans import ingest as jobs
from tarmac.queries import sql_fragments as sql
from tarmac.queries.inputs import text_store_folder
from tarmac.schema import CURATED_COLUMNS, MEASURES
from tarmac.sources import curated, raw_files, results
from tarmac.sources.curated import StoreFormat
from tarmac.sources.scratch import scratch_path
from tarmac.sources.tables import read_flights, read_table, table_path

_MALFORMED = (
    "if(trim({c}, ' ') <> '' AND ("
    + sql.try_cast_double("{c}")
    + ") IS NULL, ['{c}'], [])"
)
CAST_MEASURES_SQL = f"""
SELECT {sql.TYPED_COLUMNS_SQL}, malformed_columns
FROM (SELECT *, if(trim(month, ' ') <> '' AND ({sql.try_cast_integer("month")}) IS NULL, ['month'], [])
                || {sql.expand_template(_MALFORMED, MEASURES, " || ")} AS malformed_columns
      FROM curated_strings)
"""


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the curated string columns to their types and list each row's malformed columns."""
    return curation.cast_and_list_malformed(
        read_table(spark, data_dir, "curated_strings")
    )


FORMAT_CSV_LINE_SQL = f"""
SELECT concat_ws(',', {sql.expand_template("coalesce({c}, '')", CURATED_COLUMNS)}) AS line FROM curated_strings
"""


def format_csv_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the untyped curated table as headerless text, one line per flight."""
    untyped = read_table(spark, data_dir, "curated_strings")
    return jobs.export_text(untyped, scratch_path(spark, "text_store"))


CONVERT_TEXT_STORE_SQL = f"SELECT * FROM {sql.FLIGHTS_FROM_TEXT_STORE}"


def convert_text_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the headerless text store to a typed Parquet store of evenly sized files."""
    text_store_dir = text_store_folder(spark, data_dir)
    return jobs.convert_text_store(
        spark, text_store_dir, scratch_path(spark, "curated")
    )


SCAN_CSV_HEADERLESS_SQL = CONVERT_TEXT_STORE_SQL


def scan_csv_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the headerless text store in place as typed rows, mapping columns by position."""
    lines = raw_files.read_lines(spark, text_store_folder(spark, data_dir), pattern="*")
    parsed = curation.parse_curated_lines(lines.select("line"))
    return curation.cast_measures(curation.drop_short_lines(parsed))


SCAN_PARQUET_SQL = f"SELECT {sql.CURATED_COLUMNS_SQL} FROM flights"


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flights table as a Parquet store, pruned to the eleven curated columns."""
    return curated.read_store(
        spark, table_path(data_dir, "flights"), StoreFormat.PARQUET
    )


def _write_and_reload_flights(
    spark: SparkSession,
    data_dir: str,
    store_format: StoreFormat,
    n_files: int | None = None,
) -> DataFrame:
    store_dir = scratch_path(spark, "curated")
    curated.write_store(read_flights(spark, data_dir), store_dir, store_format, n_files)
    return curated.read_store(spark, store_dir, store_format)


SINK_PARQUET_SQL = SCAN_PARQUET_SQL


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flights' curated columns as Parquet, without a shuffle."""
    return _write_and_reload_flights(spark, data_dir, StoreFormat.PARQUET)


SINK_CSV_HEADERLESS_SQL = SCAN_PARQUET_SQL


def sink_csv_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flights' curated columns as headerless CSV, without a shuffle."""
    return _write_and_reload_flights(spark, data_dir, StoreFormat.TEXT)


REBALANCE_SQL = SCAN_PARQUET_SQL


def rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flights' curated columns as sixteen evenly sized files."""
    return _write_and_reload_flights(
        spark, data_dir, StoreFormat.PARQUET, curated.DEFAULT_FILE_COUNT
    )


def _write_scratch_result(result: DataFrame, header: bool) -> str:
    result_dir = scratch_path(result.sparkSession, "result")
    results.write_result(result, result_dir, header)
    return result_dir


SINK_CSV_HEADER_SQL = f"""
SELECT month, op_unique_carrier, {sql.DEPARTURE_METRICS} FROM flights GROUP BY ALL
"""


def sink_csv_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly metrics for all carriers as CSV with a header."""
    monthly = delays.monthly_delay(read_flights(spark, data_dir), carriers=None)
    return results.read_result(
        spark, _write_scratch_result(monthly, header=True), monthly.schema
    )


SCAN_CSV_INFERRED_SQL = SINK_CSV_HEADER_SQL


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly metrics for all carriers as CSV and reload them with schema inference."""
    monthly = delays.monthly_delay(read_flights(spark, data_dir), carriers=None)
    return results.read_result_inferred(
        spark, _write_scratch_result(monthly, header=True)
    )


SINK_SINGLE_FILE_SQL = sql.carriers_operated("flights")


def sink_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the operated-flight metrics for all large carriers as a single headerless CSV file."""
    metrics = delays.carrier_delay(read_flights(spark, data_dir), OPERATED)
    large_carriers = delays.filter_by_min_flights(metrics, OPERATED.min_flights)
    result_dir = _write_scratch_result(large_carriers, header=False)
    return results.read_result(spark, result_dir, large_carriers.schema, header=False)
