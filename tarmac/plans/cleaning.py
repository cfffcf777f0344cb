"""Validation and deduplication jobs. Rerunning a job overwrites its output."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import quality
from tarmac.sources import curated
from tarmac.sources.curated import StoreFormat
from tarmac.sources.filesystem import require_disjoint_paths
from tarmac.sources.line_archive import archive_folder, filter_csv_record_lines
from tarmac.sources.raw_files import CSV_GLOB
from tarmac.sources.tables import write_and_reload

CLEAN_FOLDER = "curated"
QUARANTINE_FOLDER = "quarantine"


@dataclass(frozen=True)
class ValidationResult:
    """The two output tables of a validation run. Every checked line is in exactly one of them."""

    clean: DataFrame
    quarantine: DataFrame


def validate_lines(lines: DataFrame, output_dir: str) -> ValidationResult:
    """Split an archived download into a typed curated table and a quarantine of invalid lines.

    Each quarantined row has the file name, line number and raw text, plus the ``reason`` and
    ``column_name`` of its first error. Each output scans the input separately; nothing is cached.
    """
    clean_dir = f"{output_dir}/{CLEAN_FOLDER}"
    is_invalid = F.col("reason").isNotNull()
    validated = quality.with_validation_columns(filter_csv_record_lines(lines))
    curated.write_store(
        validated.filter(~is_invalid), clean_dir, StoreFormat.PARQUET, overwrite=True
    )
    invalid_lines = validated.filter(is_invalid).select(
        "file_name", "line_no", "reason", "column_name", "line"
    )
    quarantine = write_and_reload(
        invalid_lines, f"{output_dir}/{QUARANTINE_FOLDER}", overwrite=True
    )
    clean = curated.read_store(lines.sparkSession, clean_dir, StoreFormat.PARQUET)
    return ValidationResult(clean, quarantine)


def validate_folder(
    spark: SparkSession, input_dir: str, output_dir: str
) -> ValidationResult:
    """Run ``validate_lines`` on the ``*.csv`` files in a download directory."""
    require_disjoint_paths(spark, input_dir, output_dir)
    return validate_lines(archive_folder(spark, input_dir, CSV_GLOB), output_dir)


def write_deduplicated(flights: DataFrame, output_dir: str) -> DataFrame:
    """Write one record per flight (see ``quality.deduplicate``) and return the written table."""
    return write_and_reload(quality.deduplicate(flights), output_dir, overwrite=True)
