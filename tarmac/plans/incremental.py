"""Incrementally load new monthly files into a curated table, each exactly once.

The table directory contains the data, partitioned by run and month, and a manifest of the files
loaded by each run::

    flights/load_run=2/month=3/part-....parquet
    manifest/load_run=2/part-....parquet

A run is committed only when its manifest, which is written last, is complete. Partial output from
an interrupted run is invisible to readers and is overwritten by the next run, which reuses the run
ID. Files are identified by path, so they must be complete on arrival and immutable afterwards.
"""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from tarmac.operators import curation
from tarmac.schema import CURATED_SCHEMA, build_schema
from tarmac.sources import raw_files
from tarmac.sources.filesystem import Location, require_disjoint_paths
from tarmac.sources.tables import read_folders

_SOURCE_SCHEMA = build_schema(file_name=StringType(), load_run=IntegerType())
_ROW_SCHEMA = StructType([*_SOURCE_SCHEMA, *CURATED_SCHEMA])
_MANIFEST_SCHEMA = StructType(
    [*_SOURCE_SCHEMA, *build_schema(path=StringType(), n_bytes=LongType())]
)

_log = logging.getLogger(__name__)


def load_new_files(
    spark: SparkSession, input_dir: str, table_dir: str, *, strict: bool = False
) -> int:
    """Append the input ``*.csv`` files that are not in the manifest and return the file count.

    Files with the same name in different directories are distinct. However, a new file that shares
    its name with a loaded file that is now missing fails the load, as it may have been moved.
    """
    require_disjoint_paths(spark, input_dir, table_dir)
    run_id = _count_completed_runs(spark, table_dir) + 1
    files = raw_files.list_files(spark, input_dir)
    manifest = read_manifest(spark, table_dir)
    new_files = files.join(manifest, "path", "left_anti")
    # Snapshot the listing so that files arriving mid-run are neither loaded nor recorded. The
    # collected list is no larger than the one Spark holds to plan any scan of the directory.
    paths = [_escape_glob(row["path"]) for row in new_files.select("path").collect()]
    if not paths:
        return 0
    missing_files = manifest.join(files, "path", "left_anti")
    if moved_file := new_files.join(missing_files, "file_name", "left_semi").first():
        raise ValueError(
            f"{moved_file['path']} may be a loaded file that was moved; rename it if not"
        )

    raw_flights = curation.project_by_name(raw_files.read_records(spark, paths))
    # The input files are already monthly, so partitioning by month needs no shuffle.
    (
        curation.cast_measures(raw_flights, strict)
        .write.partitionBy("month")
        .option("partitionOverwriteMode", "static")
        .parquet(f"{table_dir}/flights/load_run={run_id}", mode="overwrite")
    )

    manifest_dir = f"{table_dir}/manifest/load_run={run_id}"
    raw_files.list_files(spark, paths).write.parquet(manifest_dir, mode="overwrite")
    _completion_marker(spark, table_dir, run_id).write_text("")

    _log.info("Run %d loaded %d files", run_id, len(paths))
    return len(paths)


def read_loaded_flights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the curated rows from all completed runs, with ``file_name`` and ``load_run``."""
    return _read_completed_runs(spark, table_dir, "flights", _ROW_SCHEMA)


def read_manifest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return ``file_name``, ``load_run``, ``path`` and ``n_bytes`` for every loaded file."""
    return _read_completed_runs(spark, table_dir, "manifest", _MANIFEST_SCHEMA)


def control_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the stored row count and total departure delay for each loaded file.

    Reconcile these totals against the source files to detect missing or duplicate loads. Files with
    the same name in the same run, such as the parts of a split file, are aggregated into one row.
    """
    key_columns = list(_SOURCE_SCHEMA.names)
    file_totals = (
        read_loaded_flights(spark, table_dir)
        .groupBy(key_columns)
        .agg(F.count("*").alias("n_rows"), F.sum("dep_delay").alias("dep_delay_sum"))
    )
    return (
        read_manifest(spark, table_dir)
        .select(key_columns)
        .distinct()
        .join(file_totals, key_columns, "left")
        .select(
            "file_name",
            "load_run",
            F.zeroifnull("n_rows").alias("n_rows"),
            "dep_delay_sum",
        )
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _completion_marker(spark: SparkSession, table_dir: str, run_id: int) -> Location:
    return Location(spark, f"{table_dir}/manifest/load_run={run_id}/_COMPLETE")


def _count_completed_runs(spark: SparkSession, table_dir: str) -> int:
    n_started = len(Location(spark, f"{table_dir}/manifest").partition_names())
    return (
        n_started
        if not n_started or _completion_marker(spark, table_dir, n_started).exists()
        else n_started - 1
    )


def _read_completed_runs(
    spark: SparkSession, table_dir: str, subdir: str, schema: StructType
) -> DataFrame:
    run_ids = range(1, _count_completed_runs(spark, table_dir) + 1)
    return read_folders(
        spark,
        f"{table_dir}/{subdir}",
        [f"load_run={run_id}" for run_id in run_ids],
        schema,
    )
