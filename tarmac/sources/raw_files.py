"""Readers for directories of raw monthly CSV files.

Each line is one record, and double-quoted fields may contain commas. A file's first line is its
header. Concatenated downloads repeat it mid-file; repeated headers and blank lines are not
records. A *folder* may also be a glob pattern of directories, or a list of files.

Files are read as text and split by ``split_records``. Spark's CSV reader is not used, because it
skips some non-blank lines and truncates others.
"""

import csv
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tarmac.functions.arithmetic import all_of
from tarmac.functions.text import csv_fields, is_blank, unquote
from tarmac.schema import RAW_COLUMNS
from tarmac.sources.filesystem import Location
from tarmac.sources.scratch import materialize
from tarmac.sources.tables import MAX_FILES_PER_BATCH, file_stream

InputPaths = str | list[str]

CSV_GLOB = "*.csv"
STANDARD_HEADER = ",".join(RAW_COLUMNS).upper()

# Column that holds a record's unparsed text.
RAW_LINE = "raw_line"

# Broadcast per-file metadata up to this size to avoid shuffling all the lines.
PER_FILE_BROADCAST_BYTES = 256 * 2**20


def source_file_name() -> Column:
    """Return the base name of each row's source file."""
    escaped = F.col("_metadata.file_name")
    unescaped = F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))
    return (
        F.when(escaped.contains("%"), unescaped).otherwise(escaped).alias("file_name")
    )


def header_fingerprint(header: Column) -> Column:
    """Return a header's byte length and SHA-256, small enough to broadcast for millions of files."""
    digest = F.unhex(F.sha2(header, 256)).alias("digest")
    return F.struct(F.octet_length(header).alias("length"), digest).alias("header")


def matches_header_fingerprint(line: Column) -> Column:
    """Check a line against the row's ``header_fingerprint``, hashing only if the lengths match."""
    length_matches = F.octet_length(line) == F.col("header.length")
    return length_matches & (
        header_fingerprint(line)["digest"] == F.col("header.digest")
    )


def require_no_hidden_files(spark: SparkSession, folder: InputPaths) -> None:
    """Raise if a CSV file name starts with ``_`` or ``.``, since Spark would silently skip it."""
    if isinstance(folder, str):
        hidden = (Location(spark, folder) / f"[_.]{CSV_GLOB}").matches()
        if hidden:
            raise ValueError(
                f"Rename {hidden[0]}: Spark reads no file that starts with _ or ."
            )


def list_files(spark: SparkSession, folder: InputPaths) -> DataFrame:
    """List ``file_name``, ``path`` and ``n_bytes`` for the CSV files without opening them."""
    require_no_hidden_files(spark, folder)
    files = spark.read.load(folder, format="binaryFile", pathGlobFilter=CSV_GLOB)
    return files.select(source_file_name(), "path", F.col("length").alias("n_bytes"))


def read_lines(
    spark: SparkSession, folder: InputPaths, pattern: str = CSV_GLOB
) -> DataFrame:
    """Return ``file_name`` and ``line`` for every line of the files matching the pattern."""
    require_no_hidden_files(spark, folder)
    lines = spark.read.text(folder, pathGlobFilter=pattern)
    return lines.select(source_file_name(), F.col("value").alias("line"))


def _read_non_blank_lines(
    reader: DataFrameReader | DataStreamReader,
    folder: InputPaths,
    pattern: str = CSV_GLOB,
) -> DataFrame:
    """Read non-blank lines as ``RAW_LINE``, with their source file and block offset."""
    lines = reader.text(folder, pathGlobFilter=pattern).filter(
        ~is_blank(F.col("value"))
    )
    metadata_columns = [
        source_file_name(),
        "_metadata.file_path",
        "_metadata.file_block_start",
    ]
    return lines.select(*metadata_columns, F.col("value").alias(RAW_LINE))


def _first_line_value(lines: DataFrame, value: Column, alias: str) -> DataFrame:
    """Return ``value`` from the first line of each ``file_path``."""
    return (
        lines.filter(F.col("file_block_start") == 0)
        .withColumn("read_order", F.monotonically_increasing_id())
        .groupBy("file_path")
        .agg(F.min_by(value, "read_order").alias(alias))
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_fingerprint`` and lowercased column ``names``."""
    names = F.transform(csv_fields(F.lower("first")), unquote).alias("names")
    first_lines = _first_line_value(lines, F.col(RAW_LINE), "first")
    return first_lines.select("file_path", header_fingerprint(F.col("first")), names)


@cache
def _csv_field_at(place: int) -> Column:
    """Return the unquoted CSV field at a 0-based index.

    Cached because building the expression takes many JVM calls and every micro-batch needs it.
    """
    return unquote(F.get("fields", place))


def split_records(lines: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Add a string column for each CSV field in ``column``. Empty and missing fields are null."""
    fields = [_csv_field_at(index).alias(name) for index, name in enumerate(names)]
    return lines.withColumn("fields", csv_fields(F.col(column))).select(
        *lines.columns, *fields
    )


def read_records(
    spark: SparkSession, folder: InputPaths, by_name: bool = True
) -> DataFrame:
    """Read records from CSV files that share the same columns (see ``parse_records``)."""
    require_no_hidden_files(spark, folder)
    lines = _read_non_blank_lines(spark.read, folder)
    first_row = lines.filter(F.col("file_block_start") == 0).first()
    return parse_records(
        lines, first_row[RAW_LINE] if first_row else STANDARD_HEADER, by_name
    )


def stream_lines(
    spark: SparkSession, folder: str, max_files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from CSV files as they arrive, in micro-batches for ``parse_records``."""
    if not Location(spark, folder).is_folder():
        raise FileNotFoundError(folder)
    require_no_hidden_files(spark, folder)
    # If one file name has a bracket or brace, Spark's default lookup reads the batch's other files
    # twice. Recursive lookup avoids this, and the glob pattern excludes subdirectories.
    reader = file_stream(spark, max_files_per_batch).option("recursiveFileLookup", True)
    return _read_non_blank_lines(reader, f"{folder}/{CSV_GLOB}")


def parse_records(
    lines: DataFrame, header: str = STANDARD_HEADER, by_name: bool = True
) -> DataFrame:
    """Parse lines into ``file_name``, ``RAW_LINE`` and a string column per lowercased header name.

    A first pass compares every file's first line with the header, without parsing. A file with
    different column names raises an error rather than being read into the wrong columns. If
    ``by_name`` is false, only the column count has to match.
    """
    names = next(csv.reader([header.lower()]))
    is_header = F.col(RAW_LINE) == header
    if (
        not _first_line_value(lines, is_header, "agrees")
        .filter(~F.col("agrees"))
        .isEmpty()
    ):
        expected = F.lit([name or None for name in names])
        columns_match = (
            F.col("names") == expected if by_name else F.size("names") == len(names)
        )
        header_checks = _extract_headers(lines).select(
            "file_path", "header", columns_match.alias("fits")
        )
        headers = materialize(header_checks, PER_FILE_BROADCAST_BYTES)
        if mismatch := headers.filter(~F.col("fits")).first():
            raise ValueError(
                f"The headers differ: {mismatch['file_path']} does not have {header}"
            )
        lines = lines.join(headers, "file_path")
        is_header = matches_header_fingerprint(F.col(RAW_LINE))
    return split_records(
        lines.filter(~is_header).select("file_name", RAW_LINE), RAW_LINE, names
    )


def read_aligned(
    spark: SparkSession,
    folder: InputPaths,
    columns: Sequence[str],
    pattern: str = CSV_GLOB,
    allow_missing: bool = True,
) -> DataFrame:
    """Read ``file_name`` and the given string columns from files whose headers may differ.

    Columns are matched by name, ignoring case. A missing column is null, or an error if
    ``allow_missing`` is false. A first pass resolves each file's column positions and a second
    extracts the fields, so the plan is the same for any number of layouts, and large files stay
    split across tasks.
    """
    require_no_hidden_files(spark, folder)
    lines = _read_non_blank_lines(spark.read, folder, pattern)
    layouts = materialize(
        _resolve_column_positions(lines, columns), PER_FILE_BROADCAST_BYTES
    )
    if not allow_missing:
        _require_columns(layouts, columns)
    records = (
        lines.join(layouts, "file_path")
        .filter(~matches_header_fingerprint(F.col(RAW_LINE)))
        .select("file_name", "positions", csv_fields(F.col(RAW_LINE)).alias("fields"))
    )
    values = [
        unquote(F.get("fields", F.col("positions")[name])).alias(name)
        for name in columns
    ]
    return records.select("file_name", *values)


def _resolve_column_positions(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's header fingerprint and a struct of 0-based positions (null if missing)."""
    positions = [
        (F.nullifzero(F.array_position("names", name.lower())) - 1)
        .cast("int")
        .alias(name)
        for name in columns
    ]
    return _extract_headers(lines).select(
        "file_path", "header", F.struct(*positions).alias("positions")
    )


def _require_columns(layouts: DataFrame, columns: Sequence[str]) -> None:
    has_all_columns = all_of(F.col("positions")[name].isNotNull() for name in columns)
    invalid_layout = layouts.filter(~has_all_columns).first()
    if invalid_layout:
        missing = [
            name for name in columns if invalid_layout["positions"][name] is None
        ]
        raise ValueError(
            f"The header of {invalid_layout['file_path']} lacks {', '.join(missing)}"
        )
