"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Features are word n-grams (preserving case and punctuation) and word shape n-grams. Shapes capture
vocabulary-independent signals of low quality: all-caps text, symbols and repeated words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import tasks
from tarmac.llm.words import Words, hash64
from tarmac.llm.workspace import Workspace

ACCEPT_THRESHOLD = 0.3

_SCORES_SCHEMA = pa.schema({"score": pa.float64(), "predicted": pa.int32()})
_EXAMPLES_PER_SHARD = 2_500
_BYTES_PER_SHARD = 16 << 20


def _char_class(byte: int) -> int:
    """Map lowercase and non-ASCII to ``a``, uppercase to ``A`` and digits to ``0``; keep the rest."""
    char = chr(byte)
    if byte > 127 or char.islower():
        return ord("a")
    return ord("A") if char.isupper() else ord("0") if char.isdigit() else byte


_CHAR_CLASSES = np.array([_char_class(byte) for byte in range(256)], np.uint64)


@dataclass(frozen=True)
class Settings:
    """Settings for feature hashing (``2**bits`` slots) and FTRL learning rate and regularization."""

    bits: int = 18
    longest_ngram: int = 2
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.1


class Features(NamedTuple):
    """A sparse matrix in COO format with one row per text, sorted by row and slot."""

    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray


def hashed_features(texts: list[bytes], settings: Settings) -> Features:
    """Hash n-grams into features valued ``sqrt(count / word count)``. Slot 0 is the intercept."""
    words = Words(texts, lower=False)
    hashes = words.hashes()
    padded, positions = words.spaced(hashes, 1, 0)
    first_class = _CHAR_CLASSES[words.data[words.starts]]
    last_class = _CHAR_CLASSES[words.data[words.ends - 1]]
    shapes = hash64(
        first_class << 9 | last_class << 1 | (padded[positions - 1] == hashes), -1
    )
    flat_indices = [np.arange(len(texts)) << settings.bits]
    for tokens in (hashes, shapes):
        for size in range(1, settings.longest_ngram + 1):
            ngrams, text_idx = words.ngrams(tokens, size)
            slots = np.maximum(ngrams >> (64 - settings.bits), 1).view(np.int64)
            flat_indices.append(text_idx << settings.bits | slots)
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows = unique_indices >> settings.bits
    slots = unique_indices & ((1 << settings.bits) - 1)
    values = np.sqrt(counts / np.maximum(words.counts, 1)[rows])
    values[slots == 0] = 1.0
    return Features(rows, slots, values)


def _sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _weights(
    linear: np.ndarray, squared_grads: np.ndarray, settings: Settings
) -> np.ndarray:
    """Compute FTRL weights: the closed-form minimizer of the regularized, linearized past losses."""
    thresholded = np.clip(linear, -settings.l1, settings.l1) - linear
    return thresholded / (
        (settings.beta + np.sqrt(squared_grads)) / settings.alpha + settings.l2
    )


def _train_shard(
    start: np.ndarray, settings: Settings, shard: pa.RecordBatch
) -> Iterator[tasks.Columns]:
    state = start.copy()
    linear, squared_grads = state
    for chunk in tasks.slice_batches([shard.sort_by("turn")], "text"):
        features = hashed_features(chunk["text"].to_pylist(), settings)
        offsets = np.searchsorted(features.rows, np.arange(len(chunk) + 1))
        for label, begin, end in zip(chunk["label"].to_pylist(), offsets, offsets[1:]):
            slots = features.slots[begin:end]
            values = features.values[begin:end]
            old_sq_sum = squared_grads[slots]
            weights = _weights(linear[slots], old_sq_sum, settings)
            gradient = (_sigmoid(weights @ values) - label) * values
            new_sq_sum = old_sq_sum + gradient**2
            linear[slots] += (
                gradient
                - (new_sq_sum**0.5 - old_sq_sum**0.5) / settings.alpha * weights
            )
            squared_grads[slots] = new_sq_sum
    yield tasks.weighted_vector((state - start).ravel(), len(shard))


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per slot. The L1 penalty zeroes out uninformative n-grams."""

    settings: Settings
    weights: np.ndarray

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text, using a sparse dot product."""
        rows, slots, values = hashed_features(texts, self.settings)
        return _sigmoid(np.bincount(rows, self.weights[slots] * values, len(texts)))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    epochs: int = 3,
    settings: Settings = Settings(),
) -> QualityModel:
    """Train a model to predict the binary ``label_col`` from ``text``, joining on ``doc_id``.

    Training samples at most ``max_examples`` labelled ids, taking those with the smallest hash.
    Each epoch trains the shards online, one example at a time, and then averages their states.

    Rows with a null id or label are ignored. Duplicate rows count once, and conflicting labels are
    averaged. With no training examples, every text scores 0.5.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isNotNull()
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(
        F.avg(F.col(label_col).cast("double")).alias("label")
    )
    sampled_labels = mean_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    labelled = docs.select("doc_id", tasks.utf8("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    state = np.zeros((2, 1 << settings.bits))
    with Workspace() as workspace:
        examples = workspace.store(labelled.distinct())
        n_examples, n_bytes = examples.agg(
            F.count("*"), F.sum(F.length("text"))
        ).first()
        n_shards = math.ceil(
            max(1, n_examples / _EXAMPLES_PER_SHARD, (n_bytes or 0) / _BYTES_PER_SHARD)
        )
        for epoch in range(epochs):
            shuffle_key = F.xxhash64(F.lit(epoch), "doc_id", "text")
            sharded = examples.withColumns(
                {"turn": shuffle_key, "shard": F.pmod(shuffle_key, F.lit(n_shards))}
            )
            train = partial(_train_shard, state, settings)
            deltas = tasks.map_groups(sharded, ["shard"], train, tasks.WEIGHTED_VECTOR)
            state = state + tasks.mean_vector(deltas, state.size).reshape(state.shape)
    return QualityModel(settings, _weights(*state, settings))


def classify_quality(
    docs: DataFrame, model: QualityModel, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted``, which is 1 if the score is at least ``threshold``.

    Scores depend only on the full ``text``, so duplicate rows get the same score. Text that is null
    or has no words is scored from the intercept alone.
    """

    def classify_batch(texts: list[bytes]) -> tasks.Columns:
        scores = model.probabilities(texts)
        return scores, (scores >= threshold).astype(np.int32)

    return tasks.with_struct_fields(
        docs,
        tasks.derive_struct("text", classify_batch, _SCORES_SCHEMA),
        _SCORES_SCHEMA,
    )
