"""The curated store: eleven columns per flight, as typed Parquet or as headerless CSV."""

import math
from enum import StrEnum
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tarmac.schema import CURATED_SCHEMA, CURATED_COLUMNS
from tarmac.sources.csv_dialect import READ_OPTIONS, WRITE_OPTIONS
from tarmac.sources.filesystem import Location
from tarmac.sources.tables import save_mode

# An output file count, or "auto" for one file per ``INPUT_BYTES_PER_FILE`` of input.
FileCount = int | Literal["auto"]
DEFAULT_FILE_COUNT = 16
INPUT_BYTES_PER_FILE = 2**30

# The leading underscore hides this directory from readers of the enclosing store.
SHORT_LINES_FOLDER = "_set_aside/short_lines"
# Marker file for text stores that use CSV quoting. In legacy stores, quotes are literal data.
_QUOTED_MARK = "_QUOTED_CSV"


class StoreFormat(StrEnum):
    """File format of the curated store."""

    PARQUET = "parquet"
    TEXT = "text"


def resolve_file_count(spark: SparkSession, input_dir: str, asked: FileCount) -> int:
    """Return the requested file count, or derive it from the input size for "auto".

    Use "auto" where sixteen write tasks would bottleneck a cluster.
    """
    if asked != "auto":
        return asked
    return max(
        1, math.ceil(Location(spark, input_dir).total_bytes() / INPUT_BYTES_PER_FILE)
    )


def rebalance(df: DataFrame, n_files: int | None) -> DataFrame:
    """Repartition round-robin into ``n_files`` partitions; ``None`` keeps the partitioning."""
    return df if n_files is None else df.repartition(n_files)


def write_store(
    flights: DataFrame,
    path: str,
    store_format: StoreFormat,
    n_files: int | None = None,
    overwrite: bool = False,
) -> None:
    """Write the curated columns as ``n_files`` evenly sized files; ``None`` skips the shuffle."""
    writer = rebalance(flights.select(*CURATED_COLUMNS), n_files).write.mode(
        save_mode(overwrite)
    )
    if store_format == StoreFormat.PARQUET:
        writer.parquet(path)
    else:
        writer.options(**WRITE_OPTIONS).csv(path)
        (Location(flights.sparkSession, path) / _QUOTED_MARK).write_text("")


def is_quoted_text_store(spark: SparkSession, path: str) -> bool:
    """Return whether ``write_store`` wrote this text store. If so, it requires ``read_store``."""
    return bool((Location(spark, path) / _QUOTED_MARK).matches())


def read_store(spark: SparkSession, path: str, store_format: StoreFormat) -> DataFrame:
    """Read a store written by ``write_store``, using the curated schema."""
    reader = spark.read.schema(CURATED_SCHEMA)
    if store_format == StoreFormat.PARQUET:
        return reader.parquet(path)
    return reader.options(**READ_OPTIONS).csv(path)


def write_short_lines(short_lines: DataFrame, output_dir: str) -> None:
    """Quarantine lines with too few fields, stored as ``line`` and ``n_copies``."""
    short_lines.write.parquet(f"{output_dir}/{SHORT_LINES_FOLDER}", mode="overwrite")


def read_short_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the lines quarantined by the job that wrote ``output_dir``."""
    return spark.read.parquet(f"{output_dir}/{SHORT_LINES_FOLDER}")
