"""Splitting and hashing the words of many texts at once, for use inside tasks."""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def build_byte_class_table(pattern: str) -> bytes:
    """A translation table that turns the bytes that fit the pattern into 1 and others into 0."""
    return bytes(bool(re.fullmatch(pattern, chr(byte))) for byte in range(256))


# What words are made of: all but ASCII white space, or letters, digits and all beyond ASCII.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

_BYTE_CLASS_TABLES = {
    pattern: build_byte_class_table(pattern) for pattern in (NON_SPACE, ALPHANUMERIC)
}
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def hash64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Well-spread 64-bit hashes of integers; each salt gives another one-to-one mapping."""
    salts = np.atleast_1d(salt).astype(np.uint64, copy=False)
    mixed = values.astype(np.uint64, copy=False) + (salts + 1) * _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _FIRST_MIX
    mixed ^= mixed >> 27
    mixed *= _SECOND_MIX
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive runs of these lengths, its run and its place in the run."""
    runs = np.repeat(np.arange(len(lengths)), lengths)
    return runs, np.arange(len(runs)) - lengths_to_offsets(lengths)[runs]


def run_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of each ``values[start:end]`` modulo 2**64; 0 for an empty run."""
    totals = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, dtype=np.uint64, out=totals[1:])
    return totals[ends] - totals[starts]


class Words:
    """The words of some UTF-8 texts, laid end to end. Lower-casing changes A-Z only.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owners[i]``. Text ``t`` begins
    at byte ``text_starts[t]`` and has the ``counts[t]`` words from ``bounds[t]`` on.
    """

    def __init__(
        self, texts: Sequence[bytes], made_of: str = NON_SPACE, lower: bool = True
    ):
        # The padding lets every word be read eight bytes at a time.
        joined = b"\n".join([b"", *texts, b" " * 8])
        self.data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        self._inside = np.frombuffer(
            joined.translate(_BYTE_CLASS_TABLES[made_of]), bool
        )
        edges = np.flatnonzero(self._inside[1:] != self._inside[:-1])
        self.starts = edges[0::2] + 1
        self.ends = edges[1::2] + 1
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def strings(self) -> pa.Array:
        """The words themselves."""
        offsets = lengths_to_offsets(self.ends - self.starts)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data[self._inside])]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word."""
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = hash64(
            eights[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
        )
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        word, place = expand_runs(further)
        starts = self.starts[long][word] + 8 * (place + 1)
        chunks = (
            eights[starts]
            & _LOW_BYTE_MASKS[np.minimum(self.ends[long][word] - starts, 8)]
        )
        hashes[long] += np.add.reduceat(
            hash64(chunks, ~place), lengths_to_offsets(further)[:-1]
        )
        return hashes

    def spaced(
        self, values: np.ndarray, gap: int, filler: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """One value per word with ``gap`` fillers around each text, and where the words are."""
        places = np.arange(len(values)) + gap * (self.owners + 1)
        laid_out = np.full(
            len(values) + gap * (len(self.counts) + 1), filler, values.dtype
        )
        laid_out[places] = values
        return laid_out, places

    def ngrams(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash and the text of each run of ``size`` words; a shorter text is a single run."""
        padded, places = self.spaced(hashes, size - 1, 0)
        runs = padded.copy()
        for step in range(1, size):
            runs ^= runs >> 29
            runs *= _FIRST_MIX
            runs[:-step] += padded[step:]
        last_starts = np.maximum(self.bounds[1:] - size, self.bounds[:-1])
        whole = np.arange(len(hashes)) <= last_starts[self.owners]
        return hash64(runs[places[whole]], size), self.owners[whole]
