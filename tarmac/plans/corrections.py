"""Apply corrections to the stored flight table and the published monthly metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.measures import REPORTED
from tarmac.operators import corrections as changes
from tarmac.operators import delays
from tarmac.schema import CARRIER_MONTH, CORRECTIONS_SCHEMA, FLIGHT_KEY
from tarmac.sources.filesystem import Location
from tarmac.sources.scratch import materialize, materialized
from tarmac.sources.tables import read_folders
from tarmac.sources.versioned import VersionedTable, collect_distinct_dates

_OLD_METRIC_COLUMNS = {
    f"old_{name}": name for name in ("n_rows", "dep_delay_mean", "cancellation_rate")
}

# Broadcast threshold for joining corrected keys to the stored flights (about a million keys).
_KEYS_BROADCAST_BYTES = 32 * 2**20


class FlightStore:
    """A stored flight table, organized by day, that accepts corrections in numbered batches.

    Each batch (a ``delivery`` partition) is first *staged* by ``file``: accepted and rejected
    corrections are written to separate directories without touching the table. ``merge`` then
    rewrites the files containing the corrected flights and commits them atomically. Every job runs
    both steps; if it is interrupted between them, readers still see the staged corrections.

    The table stays readable after a failure at any point. Corrections are idempotent, so a
    restarted job can safely resubmit the same batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._table = VersionedTable(spark, f"{path}/flights", day_column="fl_date")
        self._accepted = Location(spark, f"{path}/accepted")
        self._rejected = Location(spark, f"{path}/rejected")

    def create_if_missing(self, flights: DataFrame) -> None:
        """Initialize the store from ``flights`` if it does not exist."""
        if not self._table.version:
            self._table.replace(changes.add_provenance_columns(flights))

    def file(self, corrections: DataFrame, label: str | None = None) -> None:
        """Stage a batch, rejecting corrections that are neither upserts nor deletes.

        Reusing a ``label`` overwrites the rejected rows written under it by an earlier attempt.
        """
        batch_id = max(self._deliveries(), default=0) + 1
        rejected_dir = f"{self._rejected.uri}/delivery={label or batch_id}"
        changes.filter_rejected(corrections).write.parquet(
            rejected_dir, mode="overwrite"
        )
        changes.filter_accepted(corrections).write.parquet(
            f"{self._accepted.uri}/delivery={batch_id}"
        )

    def merge(self) -> None:
        """Apply the upserts and deletes from all unmerged batches to the table."""
        batch_ids = self.unmerged()
        if not batch_ids:
            return
        corrections = self._read_accepted(batch_ids)
        with materialized(
            corrections.select(*FLIGHT_KEY), _KEYS_BROADCAST_BYTES
        ) as keys:
            files = self._table.files_holding(
                keys, collect_distinct_dates(corrections, "fl_date")
            )
        stored = self._table.read_files(files)
        with materialized(
            changes.standing_after(stored, corrections)
        ) as latest_corrections:
            self._table.replace_files(
                changes.overlay_corrections(stored, latest_corrections),
                files,
                max(batch_ids),
            )

    def read(self) -> DataFrame:
        """Return the corrected flights, with ``correction_id`` set on upserted rows."""
        # List batches before reading the table, so that a concurrent merge is at worst applied
        # twice and never missed.
        batch_ids = self.unmerged()
        flights = self._table.read()
        if batch_ids:
            latest_corrections = changes.standing_after(
                flights, self._read_accepted(batch_ids)
            )
            flights = changes.overlay_corrections(
                flights, materialize(latest_corrections)
            )
        return changes.drop_tombstones(flights)

    def read_rejected(self) -> DataFrame:
        """Return the rejected corrections, deduplicated by ``correction_id``."""
        partitions = self._rejected.partition_names()
        rejected = read_folders(
            self._spark, self._rejected.uri, partitions, CORRECTIONS_SCHEMA
        )
        return rejected.dropDuplicates(["correction_id"])

    def unmerged(self) -> list[int]:
        """Return the IDs of batches that are staged but not merged, e.g. after a failed run."""
        last_merged_id = self._table.last_batch or 0
        return [
            batch_id for batch_id in self._deliveries() if batch_id > last_merged_id
        ]

    def _deliveries(self) -> list[int]:
        return sorted(
            int(name.partition("=")[2]) for name in self._accepted.partition_names()
        )

    def _read_accepted(self, batch_ids: list[int]) -> DataFrame:
        partitions = [f"delivery={batch_id}" for batch_id in batch_ids]
        return read_folders(
            self._spark, self._accepted.uri, partitions, CORRECTIONS_SCHEMA
        )


def merge_corrections(store: FlightStore, corrections: DataFrame) -> None:
    """Stage and merge corrections, including any left unmerged by an interrupted run."""
    store.file(corrections)
    store.merge()


def write_monthly_delay(
    flights: DataFrame,
    result_dir: str,
    carriers: Sequence[str] | None = delays.DEFAULT_CARRIERS,
) -> None:
    """Write monthly metrics for uncorrected reported flights as the baseline for restatement."""
    metrics = delays.monthly_delay(flights, REPORTED, carriers, with_row_count=True)
    baseline_columns = {
        old_name: F.col(name) for old_name, name in _OLD_METRIC_COLUMNS.items()
    }
    VersionedTable(flights.sparkSession, result_dir).replace(
        metrics.withColumns(baseline_columns)
    )


def restate_monthly_delay(
    flights: DataFrame,
    corrections: DataFrame,
    result_dir: str,
    carriers: Sequence[str] | None = delays.DEFAULT_CARRIERS,
) -> DataFrame:
    """Recompute the stored metrics per month and carrier using all corrections to date.

    The ``old_`` columns preserve the original metrics, and the refresh is idempotent. Minimums and
    maximums cannot be updated incrementally when a row is removed, so the carriers' flights are
    rescanned. The corrected flight table is never written.
    """
    table = VersionedTable(flights.sparkSession, result_dir)
    baseline = (
        table.read()
        .select(*CARRIER_MONTH, *_OLD_METRIC_COLUMNS)
        .filter(F.col("old_n_rows") > 0)
    )
    with materialized(
        changes.get_latest_corrections(delays.of_carriers(corrections, carriers))
    ) as latest_corrections:
        corrected = changes.drop_tombstones(
            changes.overlay_corrections(
                changes.add_provenance_columns(flights), latest_corrections
            )
        )
        metrics = delays.monthly_delay(
            corrected, REPORTED, carriers, with_row_count=True
        )
        restated = metrics.join(baseline, list(CARRIER_MONTH), "full")
        table.replace(restated.fillna(0, ["n_rows", "old_n_rows"]))
    return table.read()
