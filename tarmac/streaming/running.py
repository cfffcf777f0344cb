"""Shared helpers for starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tarmac.sources.filesystem import Location
from tarmac.sources.versioned import VersionedTable

CHECKPOINT_FOLDER = "_checkpoint"


def open_table(
    spark: SparkSession,
    output_dir: str,
    schema: StructType,
    day_column: str | None = None,
) -> VersionedTable:
    """Open a stream's output table, creating an empty one on the first run.

    Raises ``FileNotFoundError`` if the table has committed batches but no checkpoint. Batch IDs
    would restart at 0, and the table would treat new batches as already committed.
    """
    table = VersionedTable(spark, output_dir, day_column)
    table.create_if_missing(schema)
    checkpoint = Location(spark, f"{output_dir}/{CHECKPOINT_FOLDER}")
    if table.last_batch is not None and not checkpoint.exists():
        raise FileNotFoundError(
            f"{checkpoint.uri} is missing; restore it or use a new folder"
        )
    return table


def start(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query, storing its checkpoint with its output so both move or are deleted together."""
    writer = writer.option("checkpointLocation", f"{output_dir}/{CHECKPOINT_FOLDER}")
    if trigger_interval is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger_interval).start()


def start_foreach_batch(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. The last batch may be replayed after a restart."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    return start(writer, output_dir, trigger_interval)
