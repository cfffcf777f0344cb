"""Helpers for running vectorised Python over Spark partitions in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tarmac.llm.words import lengths_to_offsets

# Process text in slices of about this size so that the working arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Sequence | np.ndarray | pa.Array]


def _limit_arrow_batch_size(rows: DataFrame) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, and text data fills the default 64 MB.
    """
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _release_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain each pool's peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def utf8(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return (
        F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary").alias(column)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries into slices with about ``size`` bytes of ``column`` each."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + 1
        )[:-1]
        slice_starts = np.flatnonzero(
            np.diff(byte_offsets // size, prepend=-1)
        ).tolist()
        for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_partitions(
    rows: DataFrame, work: Callable[[Batches], Iterable[Columns]], schema: pa.Schema
) -> DataFrame:
    """Apply ``work`` to each partition's batches. It must yield column lists matching ``schema``."""

    def run(batches: Batches) -> Batches:
        _release_memory()
        for columns in work(batches):
            yield pa.record_batch(list(columns), schema=schema)

    _limit_arrow_batch_size(rows)
    return rows.mapInArrow(run, from_arrow_schema(schema))


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``work`` to each group of rows. Groups must be small and keys must be non-null.

    Unlike ``applyInArrow``, this batches many groups into each transfer to and from Python.
    """

    def run(batches: Batches) -> Batches:
        _release_memory()
        buffer, buffered_bytes = [], 0
        for group in _iter_groups(batches, keys):
            for columns in work(group):
                buffer.append(pa.record_batch(list(columns), schema=schema))
                buffered_bytes += buffer[-1].nbytes
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    _limit_arrow_batch_size(rows)
    sorted_df = rows.repartition(*keys).sortWithinPartitions(*keys)
    return sorted_df.mapInArrow(run, from_arrow_schema(schema))


def _iter_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    group_slices, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        starts = [
            0,
            *np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1,
        ]
        for start, end, key in zip(
            starts, [*starts[1:], len(batch)], key_values[starts].tolist()
        ):
            if group_slices and key != current_key:
                yield pa.concat_batches(group_slices)
                group_slices = []
            group_slices.append(batch.slice(start, end - start))
            current_key = key
    if group_slices:
        yield pa.concat_batches(group_slices)


def derive_struct(
    column: str,
    compute_fields: Callable[[list[bytes]], Columns],
    schema: pa.Schema,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Build a struct column by applying ``compute_fields`` to a text column, one slice at a time."""

    @F.arrow_udf(from_arrow_schema(schema))
    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_memory()
        batches = (pa.record_batch({column: array}) for array in arrays)
        for batch in slice_batches(batches, column, slice_bytes):
            columns = list(compute_fields(batch[column].to_pylist()))
            yield pa.record_batch(columns, schema=schema).to_struct_array()

    return run(utf8(column))


def columns_except(rows: DataFrame, names: Iterable[str] = ()) -> list[Column]:
    """Return all columns except those in ``names``, compared case-insensitively."""
    excluded_names = {name.lower() for name in names}
    selected_names = [
        name for name in rows.columns if name.lower() not in excluded_names
    ]
    return [rows["`" + name.replace("`", "``") + "`"] for name in selected_names]


def with_struct_fields(rows: DataFrame, struct: Column, schema: pa.Schema) -> DataFrame:
    """Add a struct's fields as columns, evaluating it only once even with a downstream filter."""
    _limit_arrow_batch_size(rows)
    fields = F.inline(F.array(struct)).alias(*schema.names)
    return rows.select(*columns_except(rows, schema.names), fields)


def doc_join_condition(docs: DataFrame, annotations: DataFrame) -> Column:
    """Build a join condition on ``doc_id`` and ``text_key``, as ids may be null or duplicated."""
    text_matches = F.xxhash64(docs["text"]) == annotations["text_key"]
    return docs["doc_id"].eqNullSafe(annotations["doc_id"]) & text_matches


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each text as UTF-8 bytes, along with the join keys used by ``doc_join_condition``."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, F.xxhash64("text").alias("text_key"), utf8("text"))


WEIGHTED_VECTOR = pa.schema({"index": pa.int32(), "value": pa.float64()})


def weighted_vector(vector: np.ndarray, weight: float) -> Columns:
    """Return a task's sparse partial sum for ``mean_vector``, with the weight as an extra element."""
    values = np.append(vector.astype(np.float64), 1.0) * weight
    indices = np.flatnonzero(values)
    return [indices, values[indices]]


def mean_vector(partial_sums: DataFrame, size: int) -> np.ndarray:
    """Sum the per-task vectors in Spark and return their weighted mean, or zeros for empty input."""
    sums = partial_sums.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
    totals = np.zeros(size + 1)
    totals[sums["index"].to_numpy()] = sums["value"].to_numpy()
    return totals[:-1] / (totals[-1] or 1.0)
