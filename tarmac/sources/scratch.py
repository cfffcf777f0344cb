"""Scratch space for intermediate results, on storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.filesystem import Location, ManagedFolder
from tarmac.sources.tables import write_and_reload

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Compression can make a gigabyte of repetitive rows look small enough to broadcast.
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    If none is set, fall back to a temporary directory in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir


def _create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(
        spark, f"{get_checkpoint_dir(spark)}/tarmac-{uuid.uuid4().hex}"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the checkpoint directory that is deleted on application exit."""
    scratch_dir = _create_scratch_folder(spark)
    scratch_dir.remove_at_exit()
    return f"{scratch_dir.uri}/{name}"


def materialize(rows: DataFrame, broadcast_bytes: int = 0) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch storage and reading it back.

    Also used to prepare the smaller side of a join. Spark plans the join from the copy's actual
    size: within ``spark.sql.autoBroadcastJoinThreshold`` or ``broadcast_bytes``, whichever is
    larger, it is broadcast and the large side is never shuffled. Above that, both sides start from
    a plain shuffle, which lets adaptive query execution split skewed keys.
    """
    return _materialize_to_path(
        rows, scratch_path(rows.sparkSession, "rows"), broadcast_bytes
    )


@contextmanager
def materialized(rows: DataFrame, broadcast_bytes: int = 0) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the copy when the ``with`` block exits."""
    scratch_dir = _create_scratch_folder(rows.sparkSession)
    try:
        yield _materialize_to_path(rows, f"{scratch_dir.uri}/rows", broadcast_bytes)
    finally:
        scratch_dir.remove()


def _materialize_to_path(rows: DataFrame, path: str, broadcast_bytes: int) -> DataFrame:
    reloaded = write_and_reload(rows, path, **_UNCOMPRESSED_WRITE_OPTIONS)
    if (
        broadcast_bytes
        and Location(rows.sparkSession, path).total_bytes() <= broadcast_bytes
    ):
        return F.broadcast(reloaded)
    return reloaded


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the actions in a ``with`` block, then unpersist it.

    Lineage is preserved, so cached partitions lost with an executor are recomputed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
