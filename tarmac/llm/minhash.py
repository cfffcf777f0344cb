"""Executor-side steps of the near-duplicate join: signatures, collision counts and verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa

from tarmac.llm import tasks
from tarmac.llm.words import Words, hash64, lengths_to_offsets, run_sums

SKETCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_key": pa.int64(),
        "n_shingles": pa.int64(),
        "set_high": pa.int64(),
        "set_low": pa.int64(),
        "signature": pa.list_(pa.int64()),
    }
)
EDGES_SCHEMA = pa.schema(
    {"node": pa.int64(), "other": pa.int64(), "is_guest": pa.bool_()}
)
PROBES_SCHEMA = pa.schema({"node": pa.int64(), "block": pa.int64()})


@dataclass(frozen=True)
class Settings:
    """MinHash options. Texts match if their shingle sets have Jaccard similarity >= ``percent``.

    ``miss_chance`` bounds the false negative rate: the probability that a pair at the threshold has
    too few matching coordinates to be compared. That probability drops sharply as similarity rises.
    """

    percent: int = 80
    shingle_words: int = 5
    coordinates: int = 64
    miss_chance: float = 1e-6
    # Limits on the average number of shingles and documents per block, and postings per tile side.
    block_shingles: int = 1 << 18
    block_documents: int = 512
    tile_postings: int = 2048

    @cached_property
    def min_collisions(self) -> int:
        """Minimum matching coordinates for a candidate pair, from the binomial distribution."""
        n, p = self.coordinates, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(cdf <= self.miss_chance for cdf in accumulate(pmf)))

    @property
    def prefix_length(self) -> int:
        """Number of rarest postings within which signatures meeting the threshold must collide."""
        return self.coordinates - self.min_collisions + 1

    def sizes_agree(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Apply the length filter: check whether sets of these sizes can meet the threshold."""
        return 100 * np.minimum(size, other_sizes) >= self.percent * np.maximum(
            size, other_sizes
        )


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array, with per-text offsets."""
    words = Words(texts)
    shingles, text_indices = words.ngrams(words.hashes(), size)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = (shingles[1:] != shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def compute_signatures(
    shingles: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    """Compute a MinHash signature of length ``size`` per run of shingles. Runs must be non-empty.

    Each value is hashed with its coordinate so that it can be used as an inverted index key.
    """
    coordinates = np.arange(size)
    min_hashes = [
        np.minimum.reduceat(shingles * multiplier, starts)
        for multiplier in hash64(coordinates) | 1
    ]
    return hash64(np.column_stack(min_hashes), coordinates).view(np.int64)


def sketch(settings: Settings, batches: tasks.Batches) -> Iterator[tasks.Columns]:
    """Yield each text's shingle count, 128-bit set digest and signature (empty for an empty set)."""
    for batch in tasks.slice_batches(batches, "text"):
        shingles, offsets = shingle_sets(
            batch["text"].to_pylist(), settings.shingle_words
        )
        sizes, starts, ends = np.diff(offsets), offsets[:-1], offsets[1:]
        digest = [
            run_sums(hashes, starts, ends).view(np.int64)
            for hashes in (shingles, hash64(shingles))
        ]
        postings = compute_signatures(
            shingles, starts[sizes > 0], settings.coordinates
        ).ravel()
        signatures = pa.ListArray.from_arrays(
            lengths_to_offsets(sizes > 0) * settings.coordinates, postings
        )
        yield batch["doc_id"], batch["text_key"], sizes, *digest, signatures


def _columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _signature_matrix(batch: pa.RecordBatch, settings: Settings) -> np.ndarray:
    return batch["signature"].flatten().to_numpy().reshape(-1, settings.coordinates)


def merge_tile(settings: Settings, tile: pa.RecordBatch) -> Iterator[tasks.Columns]:
    """Count collisions in one tile of a posting list and yield each probe's candidate blocks.

    A probe skips nodes it is already connected to or was compared with, and nodes that share one of
    its rarer postings. For the remaining nodes, collisions are counted directly from the
    signatures, which avoids scanning the longer posting lists.
    """
    nodes, sizes, labels, blocks = _columns_to_numpy(
        tile, "node", "n_shingles", "label", "block"
    )
    is_probe, is_unconnected = _columns_to_numpy(tile, "is_probe", "is_stray")
    signatures = _signature_matrix(tile, settings)
    indexed = np.flatnonzero(~is_probe)
    probe_nodes, target_blocks = [], []
    for probe in np.flatnonzero(is_probe):
        candidates = indexed[
            (labels[indexed] != labels[probe]) & (blocks[indexed] != blocks[probe])
        ]
        # Nodes not connected to the list's anchor probe each other, so check only one direction.
        candidates = candidates[
            ~is_unconnected[candidates] | (nodes[candidates] < nodes[probe])
        ]
        candidates = candidates[settings.sizes_agree(sizes[probe], sizes[candidates])]
        if len(candidates):
            rarer_coords = tile["rarer"][probe].values.to_numpy()
            candidates = candidates[
                (
                    signatures[candidates[:, None], rarer_coords]
                    != signatures[probe, rarer_coords]
                ).all(axis=1)
            ]
            collisions = np.count_nonzero(
                signatures[candidates] == signatures[probe], axis=1
            )
            matched_blocks = set(
                blocks[candidates[collisions >= settings.min_collisions]].tolist()
            )
            probe_nodes += [nodes[probe]] * len(matched_blocks)
            target_blocks += matched_blocks
    if probe_nodes:
        yield probe_nodes, target_blocks


def confirm_block(settings: Settings, block: pa.RecordBatch) -> Iterator[tasks.Columns]:
    """Find connected components in one block, linking each row to its component's first row.

    Pairs meeting the collision threshold are verified on their full shingle sets, unless already
    connected. Replicas (``is_guest``) are compared only with block members. Any anchor sorts first.
    """
    block = block.sort_by([("is_anchor", "descending"), ("node", "ascending")])
    nodes, is_replica = _columns_to_numpy(block, "node", "is_guest")
    signatures = _signature_matrix(block, settings)
    shingles, offsets = shingle_sets(block["text"].to_pylist(), settings.shingle_words)
    shingles, unique_shingles = pd.factorize(shingles)
    sizes = np.diff(offsets)
    roots = np.arange(len(block))
    for row in range(1, len(block)):
        candidates = np.flatnonzero(settings.sizes_agree(sizes[row], sizes[:row]))
        candidates = candidates[~(is_replica[candidates] & is_replica[row])]
        collisions = np.count_nonzero(signatures[candidates] == signatures[row], axis=1)
        candidates = candidates[collisions >= settings.min_collisions]
        if len(candidates):
            in_current_set = np.zeros(len(unique_shingles), bool)
            in_current_set[shingles[offsets[row] : offsets[row + 1]]] = True
            overlaps = np.add.reduceat(
                in_current_set[shingles[: offsets[row]]], offsets[:row], dtype=int
            )[candidates]
            candidates = candidates[
                100 * overlaps
                >= settings.percent * (sizes[row] + sizes[candidates] - overlaps)
            ]
            should_merge = np.zeros(len(block), bool)
            should_merge[roots[candidates]] = should_merge[row] = True
            roots[should_merge[roots]] = should_merge.argmax()
    yield nodes, nodes[roots], is_replica
