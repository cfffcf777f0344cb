"""Helpers that restore input folders from the archive tables in a data directory."""

from pyspark.sql import SparkSession

from tarmac.sources.line_archive import restore_folder
from tarmac.sources.scratch import scratch_path
from tarmac.sources.tables import read_table


def download_folder(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "ontime_lines",
    repeat_header: bool = True,
) -> str:
    """Restore a download folder from its archive table and return the path (see ``restore_folder``)."""
    lines = read_table(spark, data_dir, table_name)
    download_dir = scratch_path(spark, "downloads")
    return restore_folder(lines, download_dir, repeat_header=repeat_header)


def text_store_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the headerless text store from ``curated_lines`` and return the path."""
    store_dir = scratch_path(spark, "text_store")
    read_table(spark, data_dir, "curated_lines").write.text(store_dir)
    return store_dir
