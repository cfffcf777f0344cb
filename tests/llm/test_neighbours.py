"""Test cross-polytope hashing and measure nearest-neighbour recall against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm.cross_polytope import HashTable, hadamard
from tarmac.llm.neighbours import Settings, nearest_neighbours
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.corpora import table


def create_embeddings_df(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<double>")


def compute_recall(neighbours, vectors, query_ids):
    """Return recall@10, asserting that every score is the exact Euclidean distance."""
    hits = 0
    for query_id in query_ids:
        query_results = sorted(row[1:] for row in neighbours if row[0] == query_id)
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        ranks, ids, scores = zip(*query_results)
        assert (
            ranks == tuple(range(1, 11))
            and query_id not in ids
            and list(scores) == sorted(scores)
        )
        assert np.allclose(scores, distances[list(ids)], rtol=1e-12)
        hits += len({*ids} & {*np.argsort(distances)[1:11]})
    return hits / (10 * len(query_ids))


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard(np.eye(16)), np.array(signs) / 4)


@pytest.mark.parametrize(("dimension", "bits"), [(1, 2), (5, 4), (5, 9), (64, 8)])
def test_probes_start_at_query_bucket_and_cover_all_buckets(dimension, bits):
    rng = np.random.default_rng(0)
    hash_table = HashTable.draw(np.zeros(dimension), bits, rng)
    vectors = rng.normal(size=(20, dimension))
    probes = hash_table.probes(vectors, 2**bits)
    assert (probes[:, 0] == hash_table.buckets(7 * vectors)).all()
    assert (np.sort(probes) == np.arange(hash_table.size)).all()
    assert dimension == 1 or (hash_table.probes(vectors, 3) == probes[:, :3]).all()


@pytest.mark.parametrize("shape", ["clustered", "shapeless"])
def test_recall_is_high_and_clustered_data_needs_few_probes(spark, shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24))
    if shape == "clustered":
        vectors = (
            0.1 * vectors + rng.normal(size=(40, 24))[rng.integers(0, 40, 3000)] + 5
        )
    else:
        vectors *= rng.uniform(0.5, 2, (3000, 1))
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    settings = Settings(sample_queries=30, bucket_rows=50, tile_rows=40)
    result = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 25 = 0"), settings
    )
    assert (
        compute_recall(to_tuples(result.neighbours), vectors, range(0, 3000, 25)) >= 0.9
    )
    assert result.probes <= (2 if shape == "clustered" else result.buckets / 2)


def test_smaller_query_batch_reaches_target_recall_with_fewer_hash_tables(spark):
    vectors = np.random.default_rng(1).normal(size=(2000, 24))
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    settings = Settings(bucket_rows=8)
    small_batch_result = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 100 = 0"), settings
    )
    large_batch_result = nearest_neighbours(embeddings_df, embeddings_df, settings)
    assert (
        settings.min_tables
        <= small_batch_result.tables
        < large_batch_result.tables
        <= settings.max_tables
    )
    assert small_batch_result.probes > large_batch_result.probes
    for result in (small_batch_result, large_batch_result):
        assert result.sample_recall >= settings.target_recall
        assert (
            compute_recall(to_tuples(result.neighbours), vectors, range(0, 2000, 100))
            >= 0.9
        )


def test_breaks_ties_by_lowest_id_and_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 0, 0],
    ]
    duplicates = [(n, [1, 0]) for n in range(10, 60)]
    other_rows = [*[(1, [4, 4])] * 2, (2, [4, 5]), (2, [4, 6]), (None, [4, 4])]
    embeddings_df = create_embeddings_df(
        spark, [*duplicates, *other_rows, *enumerate(invalid_vectors, start=100)]
    )
    embeddings_df = embeddings_df.withColumns({"score": F.lit(0), "bucket": F.lit(0)})
    queries_df = embeddings_df.filter(
        "vec_id IN (1, 11, 50) OR vec_id >= 100 OR vec_id IS NULL"
    )
    expected = {
        1: [(2, 1), (10, 5), (11, 5)],
        11: [(10, 0), (12, 0), (13, 0)],
        50: [(10, 0), (11, 0), (12, 0)],
    }
    assert_rows_equal(
        nearest_neighbours(embeddings_df, queries_df, Settings(k=3)).neighbours,
        [
            (query_id, rank, *row)
            for query_id in expected
            for rank, row in enumerate(expected[query_id], 1)
        ],
    )


def test_returns_all_neighbours_including_opposite_vectors_when_fewer_than_k(spark):
    embeddings_df = create_embeddings_df(spark, [(0, [1, 0]), (1, [-1, 0])])
    assert_rows_equal(
        nearest_neighbours(embeddings_df, embeddings_df).neighbours,
        [(0, 1, 1, 2), (1, 1, 0, 2)],
    )
    assert_rows_equal(
        nearest_neighbours(embeddings_df.limit(0), embeddings_df).neighbours, []
    )
