"""Test that tokenization and packing preserve all token IDs and follow the sum-of-squares rule."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarmac.llm import packing, tokens
from tarmac.llm.tokens import Encoder, read_tokenizer
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, random_text

TEXT_FRAGMENTS = [
    *"aB1 \n\t.,!'é×日🙂\x85\xa0 \x1c",
    "'s",
    " the",
    "\r\n",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = read_tokenizer(request.param)
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in encoder.encode([text.encode() for text in texts])
    ] == expected


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_IDS", 10)
    encoder, tokenizer = encoders
    for text in [random_text(Random(seed % 2), 20) for seed in range(4)]:
        [ids] = encoder.encode([text.encode()])
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def make_pieces(sizes):
    return [
        packing.Piece(doc_id, size, 0, np.arange(size))
        for doc_id, size in enumerate(sizes)
    ]


def test_each_placement_minimizes_sum_of_squared_bin_counts():
    rng = Random(0)
    packer = packing.SumOfSquaresPacker(12)
    for piece in make_pieces(rng.choices(range(1, 13), k=500)):
        size, candidate_costs = len(piece.ids), []
        for level in range(12 - size + 1):
            if level == 0 or packer.counts[level]:
                counts = packer.counts.copy()
                counts[[level, level + size]] += [-1, 1]
                candidate_costs.append(np.square(counts[1:12]).sum())
        list(packer.place(piece))
        assert np.square(packer.counts).sum() == min(candidate_costs)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70), max_size=60), st.integers(0, 32))
def test_packs_all_tokens_and_at_most_one_window_exceeds_max_gap(sizes, max_gap):
    windows = list(packing.pack_pieces(make_pieces(sizes), 32, max_gap, max_open=100))
    packed_pieces = [
        (piece.doc_id, piece.start, piece.ids) for window in windows for piece in window
    ]
    assert all(ids[0] == start for _, start, ids in packed_pieces)
    assert sorted(
        (doc_id, token_id) for doc_id, _, ids in packed_pieces for token_id in ids
    ) == [
        (doc_id, token_id)
        for doc_id, size in enumerate(sizes)
        for token_id in range(size)
    ]
    gaps = [32 - sum(len(piece.ids) for piece in window) for window in windows]
    assert min(gaps, default=0) >= 0 and sum(gap > max_gap for gap in gaps) <= 1
    assert max_gap < 32 or len(packed_pieces) == sum(-(-size // 32) for size in sizes)


def test_flushes_partial_windows_at_max_open():
    pieces = iter(make_pieces([20] * 1000))
    next(packing.pack_pieces(pieces, 32, max_gap=0, max_open=10))
    assert len(list(pieces)) == 990


def test_packing_preserves_all_tokens_including_edge_case_rows(spark):
    rng, tokenizer_json = Random(0), read_tokenizer()
    rows = [
        *EDGE_CASE_ROWS,
        *((n, random_text(rng, rng.randint(1, 500))) for n in range(100)),
    ]
    sequences_df = packing.pack_documents(
        create_documents_df(spark, rows, "ids", "length"), tokenizer_json
    )
    pieces = packing.explode_pieces(sequences_df).toArrow().to_pylist()

    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = Counter()
    actual = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        ids = np.frombuffer(piece["ids"], "<u4").tolist()
        doc_key = piece["doc_id"], piece["doc_tokens"]
        actual.update(
            (*doc_key, *indexed_token)
            for indexed_token in enumerate(ids, piece["start"])
        )
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]] and piece[
            "length"
        ] == len(ids)
        sequence_lengths[piece["sequence_id"]] += len(ids)
    assert actual == expected
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.98 * 1024 * len(sequence_lengths)


def test_empty_corpus_returns_no_sequences(spark):
    assert_rows_equal(
        packing.pack_documents(create_documents_df(spark, []), read_tokenizer()), []
    )
