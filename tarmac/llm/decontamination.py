"""Detect and remove benchmark contamination in training documents.

Each task indexes its documents one shard at a time and searches the index for the benchmark's
windows (word n-grams), so the corpus is never shuffled. The benchmark is sent to tasks in blocks of
bounded size, with one corpus pass per block. Words are lowercased runs of letters and digits.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm import tasks
from tarmac.llm.fm_index import NO_SYMBOL, FMIndex
from tarmac.llm.words import ALPHANUMERIC, Words, expand_runs
from tarmac.sources.scratch import materialize

_SPAN = pa.struct({"first_word": pa.int64(), "end_word": pa.int64()})
_MATCHES_SCHEMA = pa.schema(
    {"n_words": pa.int64(), "spans": pa.list_(_SPAN), "item_ids": pa.list_(pa.string())}
)
_CLEANED_SCHEMA = pa.schema({"text": pa.binary(), "n_removed": pa.int64()})
# Separates documents and encodes words outside the benchmark vocabulary. Never occurs in a window.
_UNKNOWN_SYMBOL = 1


@dataclass(frozen=True)
class Settings:
    """Window size in words, and corpus shard and benchmark block sizes in bytes of text."""

    window: int = 10
    shard_bytes: int = 2 << 20
    block_bytes: int = 8 << 20


class _BenchmarkWindows:
    """The distinct windows in one block of benchmark items, encoded as rows of word symbols."""

    def __init__(self, items: pa.Table, size: int):
        words = Words(items["text"].to_pylist(), ALPHANUMERIC)
        self._vocabulary = words.strings().unique()
        self.alphabet = len(self._vocabulary) + _UNKNOWN_SYMBOL + 1
        padded, positions = words.spaced(self.symbols(words), size, NO_SYMBOL)
        item_indices, offsets = expand_runs(
            np.minimum(words.counts, np.maximum(words.counts - size + 1, 1))
        )
        windows = padded[
            positions[words.bounds[item_indices] + offsets, None] + np.arange(size)
        ]
        self.phrases, phrase_ids = np.unique(windows, axis=0, return_inverse=True)
        order = np.argsort(phrase_ids)
        self._items = np.array(items["item_id"].to_pylist(), object)[
            item_indices[order]
        ]
        self._bounds = np.searchsorted(
            phrase_ids[order], np.arange(len(self.phrases) + 1)
        )

    def symbols(self, words: Words) -> np.ndarray:
        vocab_indices = pc.index_in(words.strings(), self._vocabulary)
        return vocab_indices.fill_null(-1).to_numpy() + _UNKNOWN_SYMBOL + 1

    def items_with(self, phrase_ids: set[int]) -> list[str]:
        item_id_groups = (
            self._items[self._bounds[i] : self._bounds[i + 1]] for i in phrase_ids
        )
        return sorted(set().union(*item_id_groups))


class _ShardMatches:
    """Benchmark window matches in one shard, and the merged word spans they cover."""

    def __init__(self, windows: _BenchmarkWindows, texts: list[bytes]):
        self.words = words = Words(texts, ALPHANUMERIC)
        symbols, positions = words.spaced(windows.symbols(words), 1, _UNKNOWN_SYMBOL)
        self.phrases, starts = FMIndex(symbols, windows.alphabet).find(windows.phrases)
        self.phrase_owners = words.owners[np.searchsorted(positions, starts)]
        ends = starts + (windows.phrases[self.phrases] != NO_SYMBOL).sum(axis=1)
        coverage_delta = np.bincount(starts, None, len(symbols)) - np.bincount(
            ends, None, len(symbols)
        )
        span_bounds = np.searchsorted(
            positions, np.flatnonzero(np.diff(np.cumsum(coverage_delta) > 0)) + 1
        )
        self.firsts = span_bounds[0::2]
        self.ends = span_bounds[1::2]
        self.owners = words.owners[self.firsts]
        self.bounds = np.searchsorted(self.owners, np.arange(len(texts) + 1))


def _find_matches(windows: _BenchmarkWindows, texts: list[bytes]) -> tasks.Columns:
    matches = _ShardMatches(windows, texts)
    word_offsets = matches.words.bounds[matches.owners]
    spans = pa.StructArray.from_arrays(
        [matches.firsts - word_offsets, matches.ends - word_offsets], type=_SPAN
    )
    phrases_by_doc = defaultdict(set)
    for doc_idx, phrase_id in zip(
        matches.phrase_owners.tolist(), matches.phrases.tolist()
    ):
        phrases_by_doc[doc_idx].add(phrase_id)
    item_ids = [
        windows.items_with(phrases_by_doc[doc_idx]) for doc_idx in range(len(texts))
    ]
    return (
        matches.words.counts,
        pa.ListArray.from_arrays(matches.bounds, spans),
        item_ids,
    )


def _remove_byte_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b"".join(text[start:end] for start, end in zip([0, *ends], [*starts, None]))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned = []
    for text, doc_spans in zip(texts.to_pylist(), spans):
        words = Words([text], ALPHANUMERIC)
        starts, ends = (field.to_numpy() for field in doc_spans.values.flatten())
        offset = words.text_starts[0]
        cleaned.append(
            _remove_byte_ranges(
                text, words.starts[starts] - offset, words.ends[ends - 1] - offset
            )
        )
    return pa.array(cleaned, pa.binary())


def _remove_matches(windows: _BenchmarkWindows, texts: list[bytes]) -> tasks.Columns:
    """Remove matches and rescan changed texts, since joining the remainder can form a new match."""
    cleaned = [None] * len(texts)
    n_removed = np.zeros(len(texts), np.int64)
    pending_rows = np.arange(len(texts))
    while len(pending_rows):
        matches = _ShardMatches(windows, texts)
        byte_offsets = matches.words.text_starts[matches.owners]
        starts = matches.words.starts[matches.firsts] - byte_offsets
        ends = matches.words.ends[matches.ends - 1] - byte_offsets
        np.add.at(
            n_removed, pending_rows[matches.owners], matches.ends - matches.firsts
        )
        changed_indices = np.unique(matches.owners)
        for doc_idx in changed_indices:
            span_slice = slice(matches.bounds[doc_idx], matches.bounds[doc_idx + 1])
            cleaned[pending_rows[doc_idx]] = _remove_byte_ranges(
                texts[doc_idx], starts[span_slice], ends[span_slice]
            )
        pending_rows = pending_rows[changed_indices]
        texts = [cleaned[row] for row in pending_rows]
    return cleaned, n_removed


def _split_benchmark(benchmark: DataFrame, settings: Settings) -> list[DataFrame]:
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.select(item_id, tasks.utf8("text")).distinct()
    total_size = items.agg(F.sum(F.length("text") + F.length("item_id"))).first()[0]
    n_blocks = math.ceil((total_size or 1) / settings.block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [items.filter(block_id == i) for i in range(n_blocks)]


def count_span_words(spans: str) -> Column:
    """Count the words covered by each row's spans."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda acc, span: acc + span.end_word - span.first_word
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently; a start greater than the previous end marks a gap.
    """
    starts = F.array_sort(spans["first_word"])
    ends = F.array_sort(spans["end_word"])
    prev_ends = F.array_prepend(ends, F.lit(-1).cast("long"))
    merged_starts = F.zip_with(
        starts, prev_ends, lambda start, end: F.when(start > end, start)
    )
    merged_ends = F.zip_with(
        starts,
        prev_ends,
        lambda start, end: F.when((end >= 0) & (start.isNull() | (start > end)), end),
    )
    return F.zip_with(
        F.array_compact(merged_starts),
        F.array_compact(merged_ends),
        lambda start, end: F.struct(start.alias("first_word"), end.alias("end_word")),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Add ``n_words``, the word ``spans`` that match benchmark windows, and their ``item_ids``.

    A window is any ``settings.window`` consecutive words of an item's ``text``. A shorter item
    forms a single window, and an item with null text or no words has none. Overlapping or adjacent
    spans are merged. Word offsets are zero-based and ``end_word`` is exclusive. Item IDs are
    distinct sorted strings, with a null ID mapped to "".

    Each row is searched in full and independently, so duplicate rows get the same result. Null
    text has zero words, and an empty benchmark produces no matches.
    """
    for block_idx, block in enumerate(_split_benchmark(benchmark, settings)):
        windows = _BenchmarkWindows(block.toArrow(), settings.window)
        matches = tasks.derive_struct(
            "text",
            partial(_find_matches, windows),
            _MATCHES_SCHEMA,
            settings.shard_bytes,
        )
        if block_idx:
            docs = materialize(docs)
            item_ids = F.array_sort(F.array_union("item_ids", matches["item_ids"]))
            matches = F.struct(
                matches["n_words"],
                _merge_spans(F.concat("spans", matches["spans"])),
                item_ids,
            )
        docs = tasks.with_struct_fields(docs, matches, _MATCHES_SCHEMA)
    return docs


def _remove_matches_across_blocks(
    docs: DataFrame, benchmark: DataFrame, settings: Settings
) -> DataFrame:
    """Remove matches only after searching all blocks, since a removal hides overlapping matches."""
    zero_removed = F.lit(0).cast("long").alias("n_removed")
    pending = docs.select(
        F.struct(*tasks.columns_except(docs, _CLEANED_SCHEMA.names), zero_removed),
        "text",
    )
    clean_dfs = []
    while not clean_dfs or not pending.isEmpty():
        scanned = materialize(
            find_contamination(pending.toDF("row", "text"), benchmark, settings)
        )
        clean_dfs.append(scanned.filter(F.size("spans") == 0).select("row.*", "text"))
        pending = scanned.filter(F.size("spans") > 0).select(
            F.col("row").withField(
                "n_removed", F.col("row.n_removed") + count_span_words("spans")
            ),
            F.arrow_udf(_remove_spans, "binary")(tasks.utf8("text"), "spans").cast(
                "string"
            ),
        )
    cleaned = reduce(DataFrame.union, clean_dfs)
    return cleaned.select(
        *tasks.columns_except(cleaned, _CLEANED_SCHEMA.names), *_CLEANED_SCHEMA.names
    )


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Remove the ``find_contamination`` spans from ``text`` and count their words in ``n_removed``.

    Search and removal repeat until no window matches. If the benchmark fits in one block, each task
    does this locally in a single corpus pass. The result does not depend on the number of blocks.

    No rows are dropped. Text outside the spans is preserved byte for byte, and null text stays null.
    """
    blocks = _split_benchmark(benchmark, settings)
    if len(blocks) > 1:
        return _remove_matches_across_blocks(docs, benchmark, settings)
    windows = _BenchmarkWindows(blocks[0].toArrow(), settings.window)
    cleaned = tasks.derive_struct(
        "text", partial(_remove_matches, windows), _CLEANED_SCHEMA, settings.shard_bytes
    )
    text = F.coalesce(cleaned["text"].cast("string"), F.col("text"))
    return tasks.with_struct_fields(
        docs, F.struct(text, cleaned["n_removed"]), _CLEANED_SCHEMA
    )
