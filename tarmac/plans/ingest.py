"""Jobs that load the curated store from raw monthly files or from a legacy text store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import curation
from tarmac.schema import CURATED_COLUMNS
from tarmac.sources import curated, raw_files
from tarmac.sources.curated import DEFAULT_FILE_COUNT, FileCount, StoreFormat
from tarmac.sources.filesystem import require_absent, require_disjoint_paths
from tarmac.sources.tables import save_mode


def ingest_by_name(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    n_files: FileCount = DEFAULT_FILE_COUNT,
    *,
    strict: bool = False,
    mixed_headers: bool = False,
) -> DataFrame:
    """Load a directory's ``*.csv`` files into a typed Parquet store and return the stored rows.

    Curated columns are matched by name, and the job fails if a header is missing one. Fields
    missing from a short line are null. Existing output is overwritten.

    Args:
        n_files: Number of evenly sized files to write, or "auto" for one per GiB of input.
        strict: Fail on a malformed number instead of storing null.
        mixed_headers: Allow the set and order of columns to differ between files.
    """
    require_disjoint_paths(spark, input_dir, output_dir)
    if mixed_headers:
        raw_flights = raw_files.read_aligned(
            spark, input_dir, CURATED_COLUMNS, allow_missing=False
        )
    else:
        raw_flights = curation.project_by_name(raw_files.read_records(spark, input_dir))
    n_files = curated.resolve_file_count(spark, input_dir, n_files)
    flights = curation.cast_measures(raw_flights, strict)
    curated.write_store(
        flights, output_dir, StoreFormat.PARQUET, n_files, overwrite=True
    )
    return curated.read_store(spark, output_dir, StoreFormat.PARQUET)


def ingest_by_position(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    n_files: FileCount = DEFAULT_FILE_COUNT,
    *,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Load a directory's ``*.csv`` files into a headerless text store and return the stored rows.

    Curated columns are read from their standard positions, regardless of header names. Lines with
    too few fields are quarantined (see ``curated.read_short_lines``).

    Args:
        n_files: Number of evenly sized files to write, or "auto" for one per GiB of input.
        strict: Fail on a short line or a malformed number.
        overwrite: Overwrite an existing output directory instead of failing.
    """
    require_disjoint_paths(spark, input_dir, output_dir)
    if not overwrite:
        require_absent(spark, output_dir)
    raw_flights = curation.project_by_position(
        raw_files.read_records(spark, input_dir, by_name=False)
    )
    n_files = curated.resolve_file_count(spark, input_dir, n_files)
    return _write_store_and_short_lines(
        raw_flights, output_dir, StoreFormat.TEXT, n_files, strict, overwrite
    )


def convert_text_store(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    n_files: FileCount = DEFAULT_FILE_COUNT,
    *,
    strict: bool = False,
) -> DataFrame:
    """Migrate a text store (see ``read_text_store``) to typed Parquet and return the stored rows.

    Lines with fewer than eleven fields are quarantined. Existing output is overwritten.
    """
    require_disjoint_paths(spark, input_dir, output_dir)
    raw_flights = read_text_store(spark, input_dir)
    n_files = curated.resolve_file_count(spark, input_dir, n_files)
    return _write_store_and_short_lines(
        raw_flights, output_dir, StoreFormat.PARQUET, n_files, strict, True
    )


def read_text_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read a headerless text store as the curated columns plus ``curation.SHORT_LINE``.

    Stores written by this library are parsed as CSV. Any other store is treated as unquoted,
    unvalidated lines and split on every comma.
    """
    if curated.is_quoted_text_store(spark, store_dir):
        stored = curated.read_store(spark, store_dir, StoreFormat.TEXT)
        return stored.withColumn(curation.SHORT_LINE, F.lit(None).cast("string"))
    return curation.parse_curated_lines(
        raw_files.read_lines(spark, store_dir, pattern="*")
    )


def _write_store_and_short_lines(
    raw_flights: DataFrame,
    output_dir: str,
    store_format: StoreFormat,
    n_files: int,
    strict: bool,
    overwrite: bool,
) -> DataFrame:
    """Write the store, then quarantine short lines in a scan that skips splitting and casting."""
    if strict:
        raw_flights = curation.fail_on_short_lines(raw_flights)
    flights = curation.cast_measures(curation.drop_short_lines(raw_flights), strict)
    curated.write_store(flights, output_dir, store_format, n_files, overwrite)
    curated.write_short_lines(curation.count_short_lines(raw_flights), output_dir)
    return curated.read_store(raw_flights.sparkSession, output_dir, store_format)


def union_monthly_files(
    spark: SparkSession, input_dir: str, pattern: str = "*"
) -> DataFrame:
    """Union files with different column sets and orders into one typed table with ``file_name``."""
    raw_flights = raw_files.read_aligned(spark, input_dir, CURATED_COLUMNS, pattern)
    return curation.cast_measures(raw_flights)


def export_text(
    df: DataFrame, output_dir: str, *, overwrite: bool = False
) -> DataFrame:
    """Write the curated values unchanged as headerless, unquoted lines and return the lines."""
    curation.format_curated_lines(df).write.mode(save_mode(overwrite)).text(output_dir)
    return raw_files.read_lines(df.sparkSession, output_dir, pattern="*").select("line")
