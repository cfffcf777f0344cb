"""Test the FM-index and contamination spans against a sliding-window reference implementation."""

import re
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.llm.decontamination import (
    Settings,
    find_contamination,
    remove_contamination,
)
from tarmac.llm.fm_index import NO_SYMBOL, FMIndex
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_words,
    random_text,
    table,
)


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def find_reference_overlaps(text, items, ngram_size):
    ngram_index = {}
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        for start in range(max(len(item_words) - ngram_size + 1, bool(item_words))):
            item_key = "" if item_id is None else str(item_id)
            ngram_index.setdefault(
                tuple(item_words[start : start + ngram_size]), set()
            ).add(item_key)
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + length])):
                matched_positions.update(range(start, start + length))
                matched_ids |= item_ids
    runs = [
        list(run)
        for is_match, run in groupby(range(len(words)), matched_positions.__contains__)
        if is_match
    ]
    spans = [{"first_word": run[0], "end_word": run[-1] + 1} for run in runs]
    return len(words), spans, sorted(matched_ids)


def create_benchmark_df(spark, items):
    return table(spark, items, "item_id long, text string")


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=60),
    st.integers(1, 6),
    st.lists(
        st.lists(st.integers(1, 4), min_size=1, max_size=4), min_size=1, max_size=5
    ),
    st.sampled_from([4, 255, 256, 70_000]),
)
def test_fm_index_finds_all_occurrences(symbols, repeats, phrases, alphabet_size):
    text = symbols * repeats
    padded_phrases = np.array(
        [phrase + [NO_SYMBOL] * (4 - len(phrase)) for phrase in phrases]
    )
    matches = FMIndex(np.array(text, int), alphabet_size, sample_every=5).find(
        padded_phrases
    )
    assert sorted(zip(*matches)) == [
        (phrase_idx, start)
        for phrase_idx, phrase in enumerate(phrases)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize(
    "sizes",
    [Settings(), Settings(shard_bytes=2000, block_bytes=700)],
    ids=["whole", "in parts"],
)
def test_spans_and_item_ids_match_sliding_window_reference(spark, sizes):
    rng = Random(0)
    passages = [random_words(rng, 25) for _ in range(8)]
    items = [(i * 3, " ".join(words)) for i, words in enumerate(passages)]
    items += [
        (30, " ".join(passages[0][5:17])),
        (31, "Same, ROW!"),
        (32, "?"),
        (33, None),
    ]
    items += [
        (None, "école\N{NO-BREAK SPACE}naïve"),
        items[0],
        (34, EDGE_CASE_ROWS[6][1][-90:]),
    ]
    rows = list(EDGE_CASE_ROWS)
    for i in range(60):
        excerpts = [rng.choice(passages)[rng.randint(0, 18) :] for _ in range(3)]
        parts = [rng.choice([" ", ",\n"]).join(words).upper() for words in excerpts]
        rows.append((i, f" {random_text(rng, rng.randint(0, 2))} ".join(parts)))
    rows += [(100, " ".join(passages[1][:5])), (101, " ".join(passages[1][5:10]))]

    result_df = find_contamination(
        create_documents_df(spark, rows, "spans"),
        create_benchmark_df(spark, items),
        sizes,
    )
    expected = [
        (doc_id, *find_reference_overlaps(text, items, 10)) for doc_id, text in rows
    ]
    assert_rows_equal(result_df.drop("text"), expected)


def test_preserves_clean_text_and_removes_matches_created_by_removal(spark):
    benchmark_df = create_benchmark_df(spark, [(1, "red green blue"), (2, "één twee")])
    rows = [(1, "É: Red, GREEN blue. één twee!"), (2, "a red één twee green blue z")]
    rows += [(3, "red blue"), (4, None), (5, "één twee")]
    assert_rows_equal(
        remove_contamination(
            create_documents_df(spark, rows, "n_removed"), benchmark_df
        ),
        [(1, "É: !", 5), (2, "a  z", 5), (3, "red blue", 0), (4, None, 0), (5, "", 2)],
    )


def test_empty_benchmark_or_corpus_has_no_contamination(spark):
    result_df = find_contamination(
        create_documents_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
    )
    assert_rows_equal(result_df, [(1, "a b", 2, [], [])])
    assert_rows_equal(
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ),
        [],
    )


@pytest.mark.parametrize("block_bytes", [8, 1 << 20])
def test_removal_is_independent_of_benchmark_block_size(spark, block_bytes):
    benchmark_df = create_benchmark_df(
        spark, enumerate(["a b c", "c d e", "e f g", "g h"])
    )
    overlapping = (1, "É: a b c d e f g h!")
    nested = (2, "x a (c e f g d e) b c, g c d e h y")
    docs_df = create_documents_df(
        spark, [overlapping, overlapping, nested, (None, None), (3, "a b")], "spans"
    )
    cleaned_df = remove_contamination(
        docs_df, benchmark_df, Settings(block_bytes=block_bytes)
    )
    assert cleaned_df.columns == ["doc_id", "spans", "text", "n_removed"]
    assert_rows_equal(
        cleaned_df.filter("spans = 'extra'").drop("spans"),
        [*[(1, "É: !", 8)] * 2, (2, "x ,  y", 14), (None, None, 0), (3, "a b", 0)],
    )
