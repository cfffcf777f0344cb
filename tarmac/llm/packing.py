"""Pack documents into training sequences using online sum-of-squares bin packing.

Each task tokenizes and packs its own partition in a streaming pass, so no shuffle is needed.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import tasks
from tarmac.llm.tokens import Encoder

_ID_TYPE = np.dtype("<u4")
_PIECE = pa.struct(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens", "offset"), pa.int64())
)
_SEQUENCES_SCHEMA = pa.schema(
    {"sequence_id": pa.int64(), "ids": pa.binary(), "pieces": pa.list_(_PIECE)}
)
# Larger tokenization batches need fewer word lookups overall.
_TOKENIZE_BYTES = 2 << 20


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


Window = list[Piece]


class SumOfSquaresPacker:
    """Bin packer that tracks open windows by fill level, with ``counts[level]`` at each level.

    Minimizing the sum of squared counts keeps gaps of every size available, so later pieces are
    likely to find an exact fit.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open = 0
        self._windows: list[list[Window]] = [[] for _ in range(capacity)]

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding ``size`` tokens minimizes the sum of squares.

        Level 0 means a new window. Ties go to the highest level.
        """
        source_counts = self.counts[: self.capacity - size + 1]
        removal_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        removal_delta[0] = 0
        insertion_delta = 2 * self.counts[size:] + 1
        insertion_delta[-1] = 0
        return (
            self.capacity
            - size
            - int(np.argmin((removal_delta + insertion_delta)[::-1]))
        )

    def place(self, piece: Piece) -> Iterator[Window]:
        """Add a piece to the best window, and yield that window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            window = self._windows[level].pop()
            self.counts[level] -= 1
            self.open -= 1
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self._windows[level].append(window)
            self.counts[level] += 1
            self.open += 1

    def close(self, max_gap: int) -> Iterator[Window]:
        """Flush all open windows, filling gaps larger than ``max_gap`` from the emptiest ones."""
        pending = [window for level in self._windows for window in level]
        self._windows, self.counts[:], self.open = [[] for _ in self._windows], 0, 0
        source_idx = 0
        while source_idx < len(pending):
            window = pending.pop()
            gap = self.capacity - sum(len(piece.ids) for piece in window)
            while gap > max_gap and source_idx < len(pending):
                head, remainder = pending[source_idx].pop().cut(gap)
                window.append(head)
                gap -= len(head.ids)
                if len(remainder.ids):
                    pending[source_idx].append(remainder)
                elif not pending[source_idx]:
                    source_idx += 1
            yield window


def pack_pieces(
    documents: Iterable[Piece], capacity: int, max_gap: int, max_open: int
) -> Iterator[Window]:
    """Split long documents into full windows, and bin-pack the remainders and short documents."""
    packer = SumOfSquaresPacker(capacity)
    for piece in documents:
        while len(piece.ids) > capacity:
            head, piece = piece.cut(capacity)
            yield [head]
        # Copy the slice so a buffered remainder does not keep the whole document in memory.
        yield from packer.place(piece._replace(ids=piece.ids.copy()))
        if packer.open >= max_open:
            yield from packer.close(max_gap)
    yield from packer.close(max_gap)


def _iter_piece_metadata(window: Window) -> Iterator[tuple]:
    offset = 0
    for piece in window:
        yield piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset
        offset += len(piece.ids)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 1024,
    end_id: int = 0,
    max_gap: int = 8,
    max_open: int = 8192,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per sequence with ``sequence_id``, ``ids`` and ``pieces``. ``ids`` holds the
    unpadded token ids as little-endian uint32.

    ``tokenizer`` is a definition from ``tokens.read_tokenizer``. Each document is encoded as the
    tokens of its ``text`` followed by ``end_id``, and every token belongs to exactly one piece. A
    task flushes its windows at the end of the partition or when ``max_open`` are open. At most one
    window per flush has more than ``max_gap`` unused positions. With ``max_gap=capacity``,
    documents that fit in a window are never split.

    Null or empty text is encoded as just ``end_id``. All rows are packed, including duplicates and
    rows with a null ``doc_id``. Empty input produces no sequences, and other columns are ignored.
    Sequence ids are unique, but both they and the layout depend on the input partitioning.
    """

    def tokenize(batches: tasks.Batches) -> Iterator[Piece]:
        encoder = Encoder(tokenizer)
        end_token = np.array([end_id], _ID_TYPE)
        for chunk in tasks.slice_batches(batches, "text", _TOKENIZE_BYTES):
            doc_ids = chunk["doc_id"].to_pylist()
            for doc_id, ids in zip(doc_ids, encoder.encode(chunk["text"].to_pylist())):
                yield Piece(
                    doc_id,
                    len(ids) + 1,
                    0,
                    np.concatenate([ids, end_token], dtype=_ID_TYPE),
                )

    def pack_partition(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for windows in batched(
            pack_pieces(tokenize(batches), capacity, max_gap, max_open), 1024
        ):
            yield (
                [next(sequence_ids) for _ in windows],
                [b"".join(piece.ids for piece in window) for window in windows],
                [list(_iter_piece_metadata(window)) for window in windows],
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return tasks.map_partitions(
        texts.select("doc_id", tasks.utf8("text")), pack_partition, _SEQUENCES_SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with the piece's token ``ids`` and their CRC-32."""
    id_bytes = _ID_TYPE.itemsize
    piece_ids = F.substring(
        "ids", F.col("offset") * id_bytes + 1, F.col("length") * id_bytes
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", piece_ids
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
