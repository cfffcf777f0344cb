"""Tests for vectorised word splitting against a regex reference, and for task code serialisation."""

import re
import subprocess
import sys

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from tarmac.llm import minhash
from tarmac.llm.words import ALPHANUMERIC, NON_SPACE, Words

TEXTS_STRATEGY = st.lists(
    st.text("aAb1.é \n\t\0", max_size=60).map(str.encode), min_size=1, max_size=6
)


def is_same_grouping(left, right):
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.sampled_from([NON_SPACE, ALPHANUMERIC]), st.integers(1, 5))
def test_word_and_ngram_hashes_match_iff_values_are_equal(
    texts, char_class, ngram_size
):
    expected = [re.findall(f"{char_class}+".encode(), text.lower()) for text in texts]
    words = Words(texts, char_class)
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == sum(expected, [])
    assert is_same_grouping(words.hashes().tolist(), sum(expected, []))

    expected_ngrams = [
        (text_index, tuple(tokens[start : start + ngram_size]))
        for text_index, tokens in enumerate(expected)
        for start in range(max(len(tokens) - ngram_size + 1, bool(tokens)))
    ]
    hashes, text_indices = words.ngrams(words.hashes(), ngram_size)
    assert text_indices.tolist() == [text_index for text_index, _ in expected_ngrams]
    assert is_same_grouping(hashes.tolist(), [ngram for _, ngram in expected_ngrams])


def test_long_word_hash_depends_on_every_byte():
    variants = [
        b"a" * position + b"b" + b"a" * (40 - position) for position in range(41)
    ]
    assert len(np.unique(Words(variants).hashes())) == len(variants)


def test_pickled_task_runs_without_package_installed():
    pickled_task = cloudpickle.dumps(minhash.shingle_sets)
    script = (
        "import pickle, sys; sys.modules['tarmac'] = None;"
        "print(len(pickle.load(sys.stdin.buffer)([b'a b c'], 2)[0]))"
    )
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=pickled_task
        ).strip()
        == b"2"
    )
