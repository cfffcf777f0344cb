"""Test near-duplicate clustering against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tarmac.llm import minhash, tasks
from tarmac.llm.components import connected_components
from tarmac.llm.near_duplicates import (
    Settings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tarmac.llm.workspace import Workspace
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, random_words, table


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def cluster_brute_force(rows, threshold_percent):
    shingle_sets = [get_shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, cluster_label in zip(rows, shingle_sets, labels):
        member_ids = [
            row[0] for row, label in zip(rows, labels) if label == cluster_label
        ]
        canonical_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield doc_id, len(
            shingles
        ), canonical_id, doc_id is not None and doc_id == canonical_id


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = random_words(rng, 1)[0]
    return words


def generate_near_duplicates(seed):
    """Generate variants above and below the similarity threshold, plus a chain of cumulative edits."""
    rng, texts = Random(seed), []
    for n_variants, n_words in ((70, 150), (30, 90), (3, 400), (2, 60)):
        base_words = random_words(rng, n_words)
        footer = random_words(rng, 20)
        for _ in range(n_variants):
            texts.append(
                apply_random_edits(rng, base_words, rng.randint(0, 3))
                + footer * rng.randint(0, 1)
            )
    texts.append(random_words(rng, 100))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [random_words(rng, rng.randint(1, 30)) for _ in range(20)]
    return list(zip(rng.sample(range(-50, 500), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "settings",
    [Settings(percent=85), Settings(percent=80, block_documents=4, tile_postings=16)],
    ids=["whole groups", "groups cut into blocks and tiles"],
)
def test_clusters_match_brute_force(spark, settings):
    rows = [
        *generate_near_duplicates(settings.percent),
        *EDGE_CASE_ROWS,
        (9200, "ONE"),
        (None, "one"),
        (9201, ""),
    ]
    docs_df = create_documents_df(spark, rows, "node", "kept", "signature", "text_key")
    assert_rows_equal(
        near_duplicate_classes(docs_df, settings),
        cluster_brute_force(rows, settings.percent),
    )


def test_links_pair_at_similarity_threshold_but_not_below():
    words = random_words(Random(0), 104)
    texts = [" ".join(variant).encode() for variant in (words, words[:89], words[16:])]
    batch = pa.record_batch({"doc_id": [0, 1, 2], "text_key": [0, 1, 2], "text": texts})
    [(*_, signatures)] = minhash.sketch(Settings(85), [batch])
    flags = dict.fromkeys(["is_anchor", "is_guest"], [False] * 3)
    block = pa.record_batch(
        {"node": [0, 1, 2], "text": texts, "signature": signatures, **flags}
    )
    [(_, root_ids, _)] = minhash.confirm_block(Settings(85), block)
    assert root_ids.tolist() == [0, 0, 2]


def test_minhash_collision_distribution_matches_threshold_assumptions():
    rng, settings, texts = Random(0), Settings(85), []
    for _ in range(2000):
        words = random_words(rng, 44)
        texts += [" ".join(words).encode(), " ".join(words[:38]).encode()]
    doc_ids = np.arange(len(texts))
    batch = pa.record_batch({"doc_id": doc_ids, "text_key": doc_ids, "text": texts})
    signature_chunks = [
        columns[-1].flatten() for columns in minhash.sketch(settings, [batch])
    ]
    signatures = np.concatenate(signature_chunks).reshape(-1, 2, settings.coordinates)
    collisions = (signatures[:, 0] == signatures[:, 1]).sum(axis=1)
    assert collisions.mean() == pytest.approx(64 * 0.85, abs=0.3)
    assert collisions.var() == pytest.approx(64 * 0.85 * 0.15, rel=0.15)
    assert collisions.min() >= settings.min_collisions


def test_keeps_one_row_per_cluster_and_splits_skewed_groups(spark, monkeypatch):
    rng = Random(0)
    max_group_sizes = []
    original_map_groups = tasks.map_groups

    def map_groups_spy(df, keys, *args):
        max_group_sizes.append(
            max([0, *(row["count"] for row in df.groupBy(keys).count().collect())])
        )
        return original_map_groups(df, keys, *args)

    monkeypatch.setattr(tasks, "map_groups", map_groups_spy)
    base_words = random_words(rng, 200)
    duplicates = [
        (n, " ".join(apply_random_edits(rng, base_words, n % 2))) for n in range(600)
    ]
    docs_df = create_documents_df(
        spark, [*duplicates, *EDGE_CASE_ROWS], "stays", "count", "row"
    )
    deduplicated_df = drop_near_duplicates(
        docs_df, Settings(block_documents=20, tile_postings=20)
    )
    assert_rows_equal(
        deduplicated_df,
        [(*row, *["extra"] * 3) for row in {duplicates[0], *EDGE_CASE_ROWS}],
    )
    assert 0 < max(max_group_sizes) <= 60


def test_empty_corpus_returns_no_clusters(spark):
    assert_rows_equal(near_duplicate_classes(create_documents_df(spark, [])), [])


def test_shuffled_chain_and_star_form_two_connected_components(spark):
    chain = Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (300, 300),
    ]
    with Workspace() as workspace:
        components_df = connected_components(
            table(spark, edges, "node long, other long"), workspace
        )
        expected = [(node, 100) for node in (*range(101, 150), 200)]
        assert_rows_equal(
            components_df, [*((node, 0) for node in range(1, 40)), *expected]
        )
