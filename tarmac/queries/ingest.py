"""Queries that read, validate and ingest the raw monthly files."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import curation, quality
from tarmac.plans import cleaning
from tarmac.plans import ingest as jobs
from tarmac.queries import sql_fragments as sql
from tarmac.queries.inputs import download_folder
from tarmac.schema import CURATED_COLUMNS, MEASURES, RAW_COLUMNS
from tarmac.sources import raw_files
from tarmac.sources.line_archive import archive_folder, filter_csv_record_lines
from tarmac.sources.scratch import scratch_path
from tarmac.sources.tables import read_table

INGEST_FLIGHTS_BY_NAME_SQL = f"SELECT * FROM {sql.FLIGHTS_BY_NAME}"


def ingest_flights_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files into the typed Parquet store, resolving columns by header name."""
    download_dir = download_folder(spark, data_dir)
    return jobs.ingest_by_name(spark, download_dir, scratch_path(spark, "curated"))


INGEST_FLIGHTS_BY_POSITION_SQL = f"SELECT * FROM {sql.FLIGHTS_BY_POSITION}"


def ingest_flights_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files into the headerless text store, resolving columns by position."""
    download_dir = download_folder(spark, data_dir)
    return jobs.ingest_by_position(spark, download_dir, scratch_path(spark, "curated"))


SCAN_CSV_DIRECTORY_SQL = (
    f"SELECT file_name, {', '.join(RAW_COLUMNS)} FROM {sql.RAW_RECORDS}"
)


def scan_csv_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw files into one DataFrame of 27 string columns plus the source file name."""
    records = raw_files.read_records(spark, download_folder(spark, data_dir))
    return records.drop(raw_files.RAW_LINE)


SCAN_TEXT_GLOB_SQL = (
    "SELECT file_name, line FROM ontime_lines WHERE ends_with(file_name, '.csv')"
)


def scan_text_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the download folder's ``*.csv`` files, ignoring other files."""
    return raw_files.read_lines(
        spark, download_folder(spark, data_dir, repeat_header=False)
    )


ARCHIVE_RAW_FILES_SQL = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_no, line
FROM ontime_lines
"""


def archive_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the download folder to its archive format, a table of numbered lines."""
    return archive_folder(spark, download_folder(spark, data_dir, repeat_header=False))


PROJECT_BY_NAME_SQL = f"SELECT {sql.CURATED_COLUMNS_SQL} FROM {sql.RAW_RECORDS}"


def project_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eleven curated columns from the raw records by name, as strings."""
    records = raw_files.read_records(spark, download_folder(spark, data_dir))
    return curation.project_by_name(records).drop("file_name")


PROJECT_BY_POSITION_SQL = (
    f"SELECT {sql.CURATED_COLUMNS_SQL} FROM {sql.RAW_RECORDS} WHERE len(fields) >= 27"
)


def project_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eleven curated columns from complete raw records by position, as strings."""
    records = raw_files.read_records(
        spark, download_folder(spark, data_dir), by_name=False
    )
    return curation.drop_short_lines(curation.project_by_position(records)).drop(
        "file_name"
    )


DROP_HEADER_ROWS_SQL = f"SELECT file_name, line_no, line FROM {sql.RAW_RECORDS}"


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop blank lines and header rows wherever they occur in the raw files."""
    return filter_csv_record_lines(read_table(spark, data_dir, "ontime_lines"))


UNION_MONTHLY_FILES_SQL = f"""
SELECT file_name, {sql.TYPED_COLUMNS_SQL}
FROM (SELECT file_name, {sql.expand_template("fields[list_position(names, '{c}')] AS {c}", CURATED_COLUMNS)}
      FROM (SELECT *, {sql.parse_csv_line("lower(header)")} AS names
            FROM {sql.record_lines("extract_lines")}))
"""


def union_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union monthly files with different schemas by column name into one typed table."""
    return jobs.union_monthly_files(
        spark, download_folder(spark, data_dir, "extract_lines")
    )


SPLIT_FIELDS_SQL = """
SELECT file_name, line_no, len(string_split(line, ','))::INTEGER AS n_fields,
       string_split(line, ',') AS fields
FROM ontime_lines
"""


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw lines on every comma to show where ignoring CSV quoting would misalign columns."""
    return curation.split_lines(read_table(spark, data_dir, "ontime_lines")).drop(
        "line"
    )


_MISSING = "WHEN coalesce(trim({c}, ' '), '') = '' THEN ['missing_value', '{c}']"
_MALFORMED = (
    "WHEN trim({c}, ' ') <> '' AND (" + sql.try_cast_double("{c}") + ") IS NULL "
    "THEN ['malformed_number', '{c}']"
)
VALIDATE_RAW_FILES_SQL = f"""
SELECT file_name, line_no, fault[1] AS reason, fault[2] AS column_name
FROM (SELECT *, CASE
          WHEN len(fields) < 27 THEN ['short_line', NULL]
          {sql.expand_template(_MISSING, ["month", "op_unique_carrier", "cancelled", "diverted"], " ")}
          WHEN ({sql.try_cast_integer("month")}) IS NULL THEN ['malformed_number', 'month']
          {sql.expand_template(_MALFORMED, MEASURES, " ")}
          WHEN ({sql.try_cast_integer("month")}) NOT BETWEEN 1 AND 12 THEN ['out_of_range', 'month']
          WHEN ({sql.try_cast_double("cancelled")}) NOT IN (0, 1) THEN ['out_of_range', 'cancelled']
          WHEN ({sql.try_cast_double("diverted")}) NOT IN (0, 1) THEN ['out_of_range', 'diverted']
      END AS fault
      FROM {sql.RAW_RECORDS})
WHERE fault IS NOT NULL
"""


def validate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw lines before loading and return each quarantined line's location and reason."""
    lines = read_table(spark, data_dir, "ontime_lines")
    return cleaning.validate_lines(
        lines, scratch_path(spark, "validated")
    ).quarantine.drop("line")


PROFILE_RAW_COLUMNS_SQL = f"""
WITH records AS {sql.RAW_RECORDS},
names (field_no, column_name) AS (VALUES {sql.expand_template("({i} - 1, '{c}')", RAW_COLUMNS)}),
cells AS (
    SELECT generate_subscripts(fields, 1) - 1 AS field_no, unnest(fields) AS cell FROM records
)
SELECT names.field_no, column_name, count(cell) AS n_filled,
       (SELECT count(*) FROM records) - count(cell) AS n_empty,
       count(DISTINCT cell) AS n_distinct, max(length(cell))::INTEGER AS max_length,
       count(number) AS n_numeric, min(number) AS min_number, max(number) AS max_number
FROM names LEFT JOIN (SELECT *, {sql.try_cast_double("cell")} AS number FROM cells) USING (field_no)
GROUP BY names.field_no, column_name
"""


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and numeric values of each of the 27 raw columns."""
    return quality.profile_columns(
        filter_csv_record_lines(read_table(spark, data_dir, "ontime_lines"))
    )
