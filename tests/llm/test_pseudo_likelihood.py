"""Test the masked language model's gradients, probabilities and training."""

import math
from random import Random

import numpy as np
import pytest

from tarmac.llm.pseudo_likelihood import (
    build_vocabulary,
    score_documents,
    train_masked_model,
)
from tarmac.llm.window_network import Shape, WindowNetwork
from tarmac.llm.words import Words
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df

MODEL_SHAPE = Shape(symbols=64, hidden=16, classes=16)


def generate_cyclic_sequence(rng, length=60):
    """Generate a sequence that cycles through a 12-word vocabulary from a random offset."""
    start = rng.randrange(12)
    return [f"w{(start + step) % 12}" for step in range(length)]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (n, " ".join(generate_cyclic_sequence(rng, 40 + n % 50))) for n in range(4000)
    ]
    return train_masked_model(
        create_documents_df(spark, rows), MODEL_SHAPE, learning_rate=0.1
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shape = Shape(reach=2, symbols=7, width=3, hidden=5, classes=4)
    weights = rng.normal(size=shape.size)
    contexts = rng.integers(0, 7, (9, 4))
    classes = rng.integers(0, 4, 9)

    def compute_loss(params):
        return -WindowNetwork(shape, params).log_probabilities(contexts, classes).sum()

    steps = 1e-6 * np.eye(shape.size)
    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in steps
    ]
    gradient = WindowNetwork(shape, weights).gradient(contexts, classes)
    assert np.allclose(gradient, numerical_gradient, atol=1e-5)


def test_vocabulary_counts_all_words_and_rare_words_share_probability_mass(spark):
    docs_df = create_documents_df(
        spark, [(1, "A a a b"), (2, "b c"), (2, "d"), (3, None)]
    )
    vocabulary = build_vocabulary(docs_df, Shape(classes=1), max_words=100)
    assert np.allclose(np.exp(vocabulary.log_shares), [3 / 8, 2 / 8, 1 / 8])


@pytest.mark.parametrize("max_words", [4, 1000])
def test_scores_use_exact_counts_even_for_rare_words(spark, max_words):
    counts = {"a": 80, "b": 12, "c": 4, "d": 2, "e": 1}
    corpus_df = create_documents_df(
        spark, enumerate(f"{word} " * n for word, n in counts.items())
    )
    # With a single class, a word's probability is its relative frequency in the corpus.
    unigram_model = train_masked_model(corpus_df, Shape(classes=1), max_words, merges=1)
    texts = [*counts, "unseen", "b a b d", "b a b d"]
    docs_df = create_documents_df(spark, enumerate(texts), "text_key", "gain")
    rows = score_documents(docs_df, unigram_model).collect()
    assert sorted(row.text for row in rows) == sorted(texts)
    for row in rows:
        expected = [math.log(counts.get(word, 1) / 100) for word in row.text.split()]
        assert row.log_likelihood == pytest.approx(sum(expected))
        assert unigram_model.log_probabilities(
            Words([row.text.encode()])
        ) == pytest.approx(expected)


def test_masked_word_probabilities_sum_to_one(model):
    candidates = [*(f"w{n}" for n in range(12)), "unseen"]
    texts = [f"w1 w2 {word} w4 w5".encode() for word in candidates]
    probabilities = np.exp(model.log_probabilities(Words(texts))[2::5])
    assert probabilities.sum() == pytest.approx(1, abs=1e-4) and probabilities[3] > 0.9


def test_context_is_bidirectional_and_does_not_cross_documents(model):
    first_prob, *_, last_prob = np.exp(
        model.log_probabilities(Words([b"w1 w2 w3 w4 w5"]))
    )
    assert min(first_prob, last_prob) > 0.3
    batch_log_probs = model.log_probabilities(Words([b"w7 w8", b"w1 w2 w3", b"w9"]))
    assert np.allclose(
        batch_log_probs[2:5], model.log_probabilities(Words([b"w1 w2 w3"])), atol=1e-5
    )


def test_unseen_ordered_texts_have_lower_perplexity_than_shuffled_texts(spark, model):
    rng = Random(1)
    ordered_texts = [generate_cyclic_sequence(rng, 30) for _ in range(10)]
    texts = [
        *ordered_texts,
        *(rng.sample(words, len(words)) for words in ordered_texts),
    ]
    scored_df = score_documents(
        create_documents_df(spark, enumerate(map(" ".join, texts))), model
    )
    perplexities = [row.perplexity for row in scored_df.orderBy("doc_id").collect()]
    assert max(perplexities[:10]) < 2 < 12 < min(perplexities[10:])


def test_log_likelihood_sums_over_all_tokens_for_edge_case_rows(spark, model):
    scored_df = score_documents(
        create_documents_df(spark, EDGE_CASE_ROWS, "Perplexity", "a.b"), model
    )
    assert scored_df.columns == [
        "doc_id",
        "text",
        "a.b",
        "n_tokens",
        "log_likelihood",
        "perplexity",
    ]
    rows = to_tuples(scored_df)
    assert len(rows) == len(EDGE_CASE_ROWS)
    for _, text, _, n_tokens, log_likelihood, perplexity in rows:
        text_bytes = (text or "").encode()
        assert n_tokens == len(text_bytes.split())
        assert log_likelihood == pytest.approx(
            model.log_probabilities(Words([text_bytes])).sum(), rel=1e-5
        )
        assert perplexity == (
            pytest.approx(math.exp(-log_likelihood / n_tokens)) if n_tokens else None
        )


def test_training_on_empty_corpus_returns_usable_model(spark):
    untrained_model = train_masked_model(
        create_documents_df(spark, []), MODEL_SHAPE, merges=1
    )
    assert_rows_equal(
        score_documents(create_documents_df(spark, []), untrained_model), []
    )
    assert (
        score_documents(create_documents_df(spark, [(1, "a b")]), untrained_model)
        .first()
        .n_tokens
        == 2
    )
