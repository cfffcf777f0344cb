"""Ingest monthly files as they land in the download directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tarmac.operators import curation
from tarmac.schema import CURATED_SCHEMA, build_string_schema
from tarmac.sources import raw_files
from tarmac.sources.filesystem import require_disjoint_paths
from tarmac.sources.tables import MAX_FILES_PER_BATCH
from tarmac.sources.versioned import VersionedTable
from tarmac.streaming.running import open_table, start_foreach_batch

_ROW_SCHEMA = StructType([*build_string_schema(["file_name"]), *CURATED_SCHEMA])


def start_file_ingest(
    spark: SparkSession,
    input_dir: str,
    table_dir: str,
    trigger_interval: str | None = None,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> StreamingQuery:
    """Append each ``*.csv`` file in ``input_dir`` to a typed curated table, exactly once.

    Files must arrive atomically, for example by being renamed into place, and have the standard 27
    columns. A file with different columns fails the query.
    """
    require_disjoint_paths(spark, input_dir, table_dir)
    lines = raw_files.stream_lines(spark, input_dir, max_files_per_batch)
    table = open_table(spark, table_dir, _ROW_SCHEMA)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            projected = curation.project_by_name(raw_files.parse_records(batch))
            table.append(curation.cast_measures(projected), batch_id)

    return start_foreach_batch(lines, append_batch, table_dir, trigger_interval)


def read_ingested_flights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read ``file_name`` and the curated columns from all committed batches."""
    return VersionedTable(spark, table_dir).read()
