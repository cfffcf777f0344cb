"""Apply a stream of corrections to the stored flight table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarmac.plans.corrections import FlightStore
from tarmac.streaming.running import start_foreach_batch


def start_corrections(
    corrections: DataFrame, store: FlightStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Merge corrections into a flight store, tolerating duplicate and out-of-order delivery.

    Each batch commits its upserts and deletes before it completes. This rewrites every file with a
    corrected flight, so a longer ``trigger_interval`` amortizes the cost over more corrections.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        store.file(batch, label=f"batch-{batch_id}")
        store.merge()

    return start_foreach_batch(corrections, merge_batch, store.path, trigger_interval)
