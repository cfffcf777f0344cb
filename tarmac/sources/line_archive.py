"""Download directories archived as a table of ``file_name``, ``line_no`` and ``line``.

The table compresses well and gives every line a key that quarantine reports can reference.
``archive_folder`` builds it from files, and ``restore_folder`` converts it back to files so that an
archived delivery can be reloaded.
"""

import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import floor_div
from tarmac.functions.text import is_blank
from tarmac.sources.filesystem import Location, ManagedFolder, require_absent
from tarmac.sources.raw_files import (
    PER_FILE_BROADCAST_BYTES,
    header_fingerprint,
    matches_header_fingerprint,
    require_no_hidden_files,
    source_file_name,
)
from tarmac.sources.scratch import materialize, scratch_path
from tarmac.sources.tables import write_and_reload

# These bounds keep volumes of raw lines between about 2 and 250 MB.
_MIN_LINES_PER_VOLUME = 20_000
_MAX_LINES_PER_VOLUME = 2_000_000
_VOLUMES_PER_CORE = 2
_RENAME_THREADS = 16


def archive_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return the lines of a directory's files, numbered from 1 within each file.

    Each task numbers the block it reads, and only per-block line counts are combined, so no file
    has to pass through a single task. Numbering is continuous across the volumes of a file.
    """
    require_no_hidden_files(spark, folder)
    block_key = ["file_name", "file_path", "file_block_start"]
    raw_lines = spark.read.text(folder, pathGlobFilter=pattern).select(
        source_file_name(),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line"),
    )
    # Materialize so that both uses see the same read_order, even if tasks are retried.
    lines = write_and_reload(raw_lines, scratch_path(spark, "lines"))
    # Sort by path length first, so that volume 9 comes before volume 10.
    block_window = Window.partitionBy("file_name").orderBy(
        F.length("file_path"), *block_key
    )
    cumulative_lines = F.sum("n_lines").over(block_window)
    offsets = (
        lines.groupBy(*block_key)
        .agg(F.count("*").alias("n_lines"), F.max("read_order").alias("last_read"))
        .select(*block_key, (cumulative_lines - F.col("last_read")).alias("offset"))
    )
    return lines.join(materialize(offsets, PER_FILE_BROADCAST_BYTES), block_key).select(
        "file_name", (F.col("read_order") + F.col("offset")).alias("line_no"), "line"
    )


def filter_csv_record_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of ``.csv`` files that are neither blank nor equal to the file's header."""
    lines = lines.filter(F.col("file_name").endswith(".csv"))
    headers = lines.groupBy("file_name").agg(
        header_fingerprint(F.min_by("line", "line_no"))
    )
    return (
        lines.join(materialize(headers, PER_FILE_BROADCAST_BYTES), "file_name")
        .filter(~is_blank(F.col("line")) & ~matches_header_fingerprint(F.col("line")))
        .drop("header")
    )


def restore_folder(
    lines: DataFrame,
    folder: str,
    lines_per_volume: int | None = None,
    repeat_header: bool = True,
) -> str:
    """Restore the files to a new directory under their original names and return a glob for them.

    A large file is split into volumes, ``volume=0/<name>``, ``volume=1/<name>`` and so on, so that
    it can be written in parallel. With ``repeat_header``, each volume starts with the file's first
    line and is a standalone CSV file.
    """
    spark = lines.sparkSession
    require_absent(spark, folder)
    target = Location(spark, folder)
    (target / "volume=0").make_folder()

    n_lines, min_line_no, max_line_no = lines.agg(
        F.count("*"), F.min("line_no"), F.max("line_no")
    ).first()
    volume_size = lines_per_volume or _choose_lines_per_volume(spark, n_lines)
    lines = lines.withColumn("volume", floor_div(F.col("line_no"), volume_size))
    if (
        repeat_header
        and n_lines
        and min_line_no // volume_size != max_line_no // volume_size
    ):
        lines = lines.unionByName(
            _replicate_volume_headers(lines), allowMissingColumns=True
        )

    staging = ManagedFolder(spark, f"{folder}/_staging-{uuid.uuid4().hex}")
    try:
        parts_dir = staging / "parts"
        (
            lines.repartition("volume", "file_name")
            .sortWithinPartitions("volume", "file_name", F.asc_nulls_first("line_no"))
            .drop("line_no")
            .write.partitionBy("volume", "file_name")
            .options(maxRecordsPerFile=0, compression="none")
            .text(parts_dir.uri)
        )
        _rename_part_files(spark, parts_dir, target)
    finally:
        staging.remove()
    return f"{folder}/volume=*"


def _choose_lines_per_volume(spark: SparkSession, n_lines: int) -> int:
    """Choose a volume size that keeps all cores busy even if one file has most of the lines."""
    n_volumes = _VOLUMES_PER_CORE * spark.sparkContext.defaultParallelism
    return min(max(n_lines // n_volumes, _MIN_LINES_PER_VOLUME), _MAX_LINES_PER_VOLUME)


def _replicate_volume_headers(lines: DataFrame) -> DataFrame:
    headers = lines.groupBy("file_name").agg(
        F.min_by("line", "line_no").alias("line"),
        F.array_remove(F.collect_set("volume"), F.min("volume")).alias("volumes"),
    )
    return headers.select("file_name", "line", F.explode("volumes").alias("volume"))


def _rename_part_files(
    spark: SparkSession, parts_dir: Location, target: Location
) -> None:
    """Move each ``<volume>/file_name=<name>/part-...`` that Spark wrote to ``<volume>/<name>``."""

    def rename(part_path: str) -> None:
        *_, volume, partition, _ = part_path.split("/")
        volume_dir = target / volume
        volume_dir.make_folder()
        Location(spark, part_path).move_to(
            volume_dir / unquote(partition.removeprefix("file_name="))
        )

    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        list(pool.map(rename, (parts_dir / "volume=*/file_name=*/part-*").matches()))
