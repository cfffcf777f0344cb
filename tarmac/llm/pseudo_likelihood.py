"""Score documents by pseudo-likelihood, predicting each word from its left and right context.

A word's probability is factored as P(class | context), learned by a small network, times
P(word | class), estimated from counts. This keeps the softmax small enough to train on and score
every word in the corpus. Words are lowercased, whitespace-delimited tokens.

Tasks hold the network and the frequent words in memory. Rare word counts grow with the corpus, so
they stay in a table that is joined to the texts. No rare word is common enough to be a hot key.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import tasks
from tarmac.llm.window_network import Adam, Shape, WindowNetwork
from tarmac.llm.words import Words
from tarmac.llm.workspace import Workspace, persistent_lookup

_COUNTS_SCHEMA = pa.schema({"word": pa.int64(), "n": pa.int64()})
_RARE_WORD_COUNTS_SCHEMA = pa.schema(
    {"text_key": pa.int64(), "word": pa.int64(), "uses": pa.int64()}
)
_SCORES_SCHEMA = pa.schema({"n_tokens": pa.int64(), "log_likelihood": pa.float64()})
# Word counting and example shuffling both benefit from large batches of documents.
_POOL_BYTES = 4 << 20
_BATCH_WORDS = 2048


class Vocabulary:
    """Word hashes in descending order of frequency, plus a final entry shared by all rare words.

    Entries are binned into classes of roughly equal probability mass. In a context window, the most
    frequent words have their own symbols, other words use their class's symbol, and the last symbol
    pads text boundaries.

    The final entry has the within-class probability of a singleton or unseen word. For a rare word
    seen more than once, this is multiplied by its count ``n`` in the ``rare_counts`` table.
    """

    def __init__(
        self,
        words: np.ndarray,
        counts: np.ndarray,
        rare_stats: tuple[DataFrame, int],
        shape: Shape,
    ):
        self.rare_counts, rare_total = rare_stats
        # Add one to the rare word total to reserve mass for unseen words.
        mass = np.append(counts, rare_total + 1).astype(np.float64)
        self.words = pd.Index(words.view(np.uint64))
        self.classes = _equal_mass_classes(mass, shape.classes)
        self.class_mass = np.bincount(self.classes, mass, shape.classes)
        self.log_shares = np.log(mass / self.class_mass[self.classes])
        self.log_shares[-1] -= np.log(mass[-1])
        n_word_symbols = shape.symbols - shape.classes - 1
        word_ids = np.arange(len(mass))
        self._symbols = np.where(
            word_ids < n_word_symbols, word_ids, n_word_symbols + self.classes
        ).astype(np.int32)
        self._shape = shape

    def __getstate__(self) -> dict:
        """Exclude the ``rare_counts`` DataFrame when pickling for executors."""
        return {
            name: value for name, value in vars(self).items() if name != "rare_counts"
        }

    def examples(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's vocabulary index and context symbols, with the word itself masked."""
        word_ids = self.words.get_indexer(words.hashes())
        radius = self._shape.reach
        symbols, positions = words.spaced(
            self._symbols[word_ids], radius, self._shape.symbols - 1
        )
        context_columns = [
            symbols[positions + offset]
            for offset in range(-radius, radius + 1)
            if offset
        ]
        return word_ids, np.column_stack(context_columns)


def _equal_mass_classes(mass: np.ndarray, n_classes: int) -> np.ndarray:
    """Bin entries into classes, each taking an equal share of the remaining mass.

    The most frequent entries end up in singleton classes.
    """
    cumulative = np.cumsum(mass)
    class_ids = np.full(len(mass), n_classes - 1)
    start, assigned_mass = 0, 0.0
    for class_id in range(n_classes - 1):
        if start < len(mass):
            last = np.searchsorted(
                cumulative,
                assigned_mass
                + (cumulative[-1] - assigned_mass) / (n_classes - class_id),
            )
            class_ids[start : last + 1] = class_id
            start, assigned_mass = last + 1, cumulative[last]
    return class_ids


@dataclass(frozen=True)
class MaskedModel:
    """A trained masked language model: a fixed-size network and counts that grow with the corpus."""

    vocabulary: Vocabulary
    network: WindowNetwork

    def log_probabilities(self, words: Words) -> np.ndarray:
        """Return the natural log of each word's probability given its context.

        Each call runs a Spark job to look up rare words. For many texts, use ``score_documents``.
        """
        hashes = words.hashes().view(np.int64)
        rare_counts = self.vocabulary.rare_counts
        lookup_keys = rare_counts.sparkSession.createDataFrame(
            pa.table({"word": np.unique(hashes)})
        )
        matches = rare_counts.join(F.broadcast(lookup_keys), "word").toArrow()
        counts = pd.Series(matches["n"].to_numpy(), matches["word"].to_numpy())
        return self._base_scores(words) + np.log(
            counts.reindex(hashes, fill_value=1).to_numpy()
        )

    def _base_scores(self, words: Words) -> np.ndarray:
        """Compute ``log_probabilities`` without the rare word counts, so it can run on executors."""
        word_ids, contexts = self.vocabulary.examples(words)
        classes = self.vocabulary.classes[word_ids]
        scores = self.vocabulary.log_shares[word_ids]
        for start in range(0, len(word_ids), _BATCH_WORDS):
            batch = slice(start, start + _BATCH_WORDS)
            scores[batch] += self.network.log_probabilities(
                contexts[batch], classes[batch]
            )
        return scores


def build_vocabulary(docs: DataFrame, shape: Shape, max_words: int) -> Vocabulary:
    """Build a vocabulary from word counts over the whole corpus.

    A word gets its own entry if it occurs more than once and its relative frequency exceeds
    ``1 / max_words``, so fewer than ``max_words`` words qualify. The remaining words share a class
    but keep their individual counts.
    """

    def count_words(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        for chunk in tasks.slice_batches(batches, "text", _POOL_BYTES):
            hashes = Words(chunk["text"].to_pylist()).hashes()
            yield np.unique(hashes.view(np.int64), return_counts=True)

    partial_counts = tasks.map_partitions(
        docs.select(tasks.utf8("text")), count_words, _COUNTS_SCHEMA
    )
    with Workspace() as workspace:
        counts = workspace.store(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
        )
        total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        repeated = counts.where(F.col("n") > 1)
        is_frequent = F.col("n") > total / max_words
        frequent = repeated.where(is_frequent).toArrow()
        rare_counts = persistent_lookup(repeated.where(~is_frequent))
    ordered = frequent.sort_by([("n", "descending"), ("word", "ascending")])
    words = ordered["word"].to_numpy()
    word_counts = ordered["n"].to_numpy()
    return Vocabulary(
        words, word_counts, (rare_counts, total - word_counts.sum()), shape
    )


def _train_partition(
    model: MaskedModel, learning_rate: float, seed: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    network = WindowNetwork(model.network.shape, model.network.weights.copy())
    optimizer = Adam(network.weights, learning_rate)
    rng = np.random.default_rng(seed)
    n_examples = 0
    for chunk in tasks.slice_batches(batches, "text", _POOL_BYTES):
        word_ids, contexts = model.vocabulary.examples(Words(chunk["text"].to_pylist()))
        order = rng.permutation(len(word_ids))
        contexts = contexts.take(order, axis=0)
        classes = model.vocabulary.classes[word_ids[order]]
        for start in range(0, len(order), _BATCH_WORDS):
            batch = slice(start, start + _BATCH_WORDS)
            optimizer.step(network.gradient(contexts[batch], classes[batch]))
        n_examples += len(word_ids)
    yield tasks.weighted_vector(network.weights - model.network.weights, n_examples)


def train_masked_model(
    docs: DataFrame,
    shape: Shape = Shape(),
    max_words: int = 1 << 20,
    epochs: int = 1,
    merges: int = 3,
    learning_rate: float = 0.01,
    seed: int = 0,
) -> MaskedModel:
    """Train on every word of ``text`` for ``epochs`` epochs by averaging per-partition models.

    Each epoch hashes the documents into ``merges`` splits, each twice the size of the previous one,
    so tasks synchronize early before training independently for longer. The learning rate halves
    with each split. An empty corpus produces a model that treats all words as equally unknown.
    """
    vocabulary = build_vocabulary(docs, shape, max_words)
    model = MaskedModel(
        vocabulary, WindowNetwork.untrained(shape, vocabulary.class_mass, seed)
    )
    for epoch in range(epochs):
        bucket = (
            F.pmod(F.xxhash64("text", F.lit(seed + epoch)), F.lit(2**merges - 1)) + 1
        )
        for split_idx in range(merges):
            split_docs = docs.where(F.shiftright(bucket, split_idx) == 1).select(
                tasks.utf8("text")
            )
            train = partial(
                _train_partition, model, learning_rate / 2**split_idx, seed + epoch
            )
            deltas = tasks.map_partitions(split_docs, train, tasks.WEIGHTED_VECTOR)
            weights = model.network.weights + tasks.mean_vector(deltas, shape.size)
            model = MaskedModel(
                vocabulary, WindowNetwork(shape, weights.astype(np.float32))
            )
    return model


def _rare_word_gains(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute the log-likelihood ``gain`` from rare word counts for each ``text_key``."""

    def count_rare_words(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        for chunk in tasks.slice_batches(batches, "text"):
            words = Words(chunk["text"].to_pylist())
            hashes = words.hashes()
            is_rare = vocabulary.words.get_indexer(hashes) < 0
            rare_words = pa.table(
                {"row": words.owners[is_rare], "word": hashes[is_rare].view(np.int64)}
            )
            counts = rare_words.group_by(["row", "word"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            keys = chunk["text_key"].take(counts["row"].to_numpy())
            yield keys, counts["word"].to_numpy(), counts["count_all"].to_numpy()

    texts = docs.select(F.xxhash64("text").alias("text_key"), tasks.utf8("text"))
    term_counts = tasks.map_partitions(
        texts, count_rare_words, _RARE_WORD_COUNTS_SCHEMA
    ).distinct()
    gain = F.sum(F.col("uses") * F.log("n")).alias("gain")
    return (
        term_counts.join(vocabulary.rare_counts, "word").groupBy("text_key").agg(gain)
    )


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` (summed over all words) and per-word ``perplexity``.

    Scores depend only on the full ``text``, so duplicate rows get the same score and nulls in other
    columns have no effect. Text that is null or has no words gets a log-likelihood of 0 and a null
    perplexity.
    """

    def score_batch(texts: list[bytes]) -> tasks.Columns:
        words = Words(texts)
        return words.counts, np.bincount(
            words.owners, model._base_scores(words), len(texts)
        )

    # Compute the join key up front so the text column is shuffled only if the caller reads it.
    join_key = f"text_key_{uuid.uuid4().hex}"
    keyed = docs.select(
        *tasks.columns_except(docs, ["perplexity"]), F.xxhash64("text").alias(join_key)
    )
    scored = tasks.with_struct_fields(
        keyed, tasks.derive_struct("text", score_batch, _SCORES_SCHEMA), _SCORES_SCHEMA
    )
    gains = persistent_lookup(_rare_word_gains(docs, model.vocabulary))
    log_likelihood = scored["log_likelihood"] + F.coalesce(gains["gain"], F.lit(0.0))
    return scored.join(gains, scored[join_key] == gains["text_key"], "left").select(
        *tasks.columns_except(scored, [join_key, "log_likelihood"]),
        log_likelihood.alias("log_likelihood"),
        F.exp(F.try_divide(-log_likelihood, scored["n_tokens"])).alias("perplexity"),
    )
