"""Tests for the quality classifier on unseen synthetic high- and low-quality text."""

from random import Random

import numpy as np
import pytest

from tarmac.llm import quality
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, random_words, table

SMALL_SETTINGS = quality.Settings(bits=14)
LOW_QUALITY_TRANSFORMS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:4] for _ in range(10)),
]


def examples(seed, count):
    rng = Random(seed)
    for n in range(count):
        words = random_words(rng, rng.randint(10, 80))
        yield (
            (n, LOW_QUALITY_TRANSFORMS[n // 2 % 3](words), 0)
            if n % 2
            else (n, " ".join(words).capitalize(), 1)
        )


def create_labels_df(spark, rows):
    return table(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    rows = list(examples(0, 200))
    docs_df = create_documents_df(
        spark, [row[:2] for row in rows] + EDGE_CASE_ROWS, "label", "shard"
    )
    labels = [(doc_id, label) for doc_id, _, label in rows] + [
        (None, 1),
        (9000, 0),
        (9003, None),
        (9100, 1),
    ]
    return quality.train_quality_model(
        docs_df, create_labels_df(spark, labels * 2), settings=SMALL_SETTINGS
    )


def test_classifies_unseen_texts_correctly(spark, model):
    rows = list(examples(1, 120))
    classified_df = quality.classify_quality(
        create_documents_df(spark, [row[:2] for row in rows]), model
    )
    assert_rows_equal(
        classified_df.select("doc_id", "predicted"),
        [(doc_id, label) for doc_id, _, label in rows],
    )


def test_l1_penalty_zeroes_most_training_ngram_weights(model):
    texts = [text.encode() for _, text, _ in examples(0, 200)]
    feature_indices = np.unique(quality.hashed_features(texts, SMALL_SETTINGS).slots)
    assert (
        0 < np.count_nonzero(model.weights[feature_indices]) < len(feature_indices) / 2
    )


def test_training_on_one_example_matches_first_ftrl_update(spark):
    docs_df = create_documents_df(spark, [(1, "a"), (2, "a")])
    labels_df = create_labels_df(spark, [(1, 1), (2, 1)])
    model = quality.train_quality_model(
        docs_df, labels_df, max_examples=1, epochs=1, settings=SMALL_SETTINGS
    )
    # Every feature is 1, so its gradient is -0.5.
    step = (0.5 - SMALL_SETTINGS.l1) / (
        (SMALL_SETTINGS.beta + 0.5) / SMALL_SETTINGS.alpha + SMALL_SETTINGS.l2
    )
    assert model.weights[model.weights != 0] == pytest.approx([step] * 5)


def test_edge_case_rows_are_scored_on_text_only(spark, model):
    classified_df = quality.classify_quality(
        create_documents_df(spark, EDGE_CASE_ROWS, "score", "lang"), model
    )
    assert classified_df.columns == ["doc_id", "text", "lang", "score", "predicted"]
    rows = to_tuples(classified_df)
    assert len(rows) == len(EDGE_CASE_ROWS)
    for _, text, _, score, predicted in rows:
        assert score == pytest.approx(model.probabilities([(text or "").encode()])[0])
        assert 0 <= score <= 1 and predicted == (score >= 0.3)


def test_long_text_is_scored_without_truncation(model):
    (_, good_text, _), (_, bad_text, _) = examples(2, 2)
    prefix_score, full_score = model.probabilities(
        [(good_text * 500).encode(), (good_text * 500 + bad_text * 5000).encode()]
    )
    assert prefix_score > 0.7 > 0.3 > full_score


def test_empty_training_set_scores_every_text_one_half(spark):
    empty_df = create_documents_df(spark, [])
    model = quality.train_quality_model(
        empty_df, create_labels_df(spark, []), epochs=1, settings=SMALL_SETTINGS
    )
    assert model.probabilities([b"anything", b""]).tolist() == [0.5, 0.5]
    assert_rows_equal(quality.classify_quality(empty_df, model), [])
