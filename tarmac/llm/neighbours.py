"""Approximate nearest neighbour search by Euclidean distance, using multiprobe cross-polytope LSH.

Rows and queries are shuffled by bucket, and the candidates in each bucket are reranked by exact
distance. The number of hash tables and of probes per table is tuned automatically: the search uses
the cheapest combination that reaches the target recall on a sample of the queries. This makes it
fast on clustered data while maintaining recall on any distribution.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm import tasks
from tarmac.llm.cross_polytope import HashTable
from tarmac.llm.workspace import Workspace
from tarmac.sources.scratch import materialize

_PAIRS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 256
_PROBE_BATCH_SIZE = 4096
# Approximate number of query-row comparisons that cost as much as shuffling one vector.
_COMPARISONS_PER_SHUFFLED_ROW = 256


@dataclass(frozen=True)
class Settings:
    """Settings for finding ``k`` neighbours at ``target_recall``.

    The table count (``min_tables`` to ``max_tables``) and probe count are tuned on at most
    ``sample_queries`` queries against all rows. Buckets average at most ``bucket_rows`` rows, and
    oversized buckets are split into tiles of about ``tile_rows`` rows.
    """

    k: int = 10
    min_tables: int = 2
    max_tables: int = 8
    target_recall: float = 0.97
    sample_queries: int = 200
    bucket_rows: int = 512
    tile_rows: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` found, the tuned LSH parameters and their recall on the query sample."""

    neighbours: DataFrame
    tables: int
    probes: int
    buckets: int
    sample_recall: float


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a non-zero vector whose values are all finite."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_valid)
    return valid_df.select(F.col("vec_id").cast("long"), "embedding")


def _filter_to_common_dimension(
    rows: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Keep the valid rows and queries that match the most common dimension in ``rows``."""
    rows = _filter_valid_vectors(rows)
    queries = _filter_valid_vectors(queries)
    length = F.size("embedding")
    dimension = rows.agg(F.mode(length, deterministic=True)).first()[0]
    return (
        rows.filter(length == dimension),
        queries.filter(length == dimension).distinct(),
    )


def _limit_duplicate_vectors(
    rows: DataFrame, k: int, workspace: Workspace
) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector, since one may be the query's own id.

    Hashes are counted first, so only heavily duplicated vectors are shuffled and ranked.
    """
    hashed = rows.withColumn("hash", F.xxhash64("embedding"))
    counts = hashed.groupBy("hash").count()
    hot_hashes = workspace.lookup(counts.filter(F.col("count") > k + 1).select("hash"))
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    duplicates = (
        hashed.join(hot_hashes, "hash", "semi")
        .distinct()
        .withColumn("place", duplicate_rank)
    )
    capped = duplicates.filter(F.col("place") <= k + 1).select(rows.columns)
    return hashed.join(hot_hashes, "hash", "anti").select(rows.columns).union(capped)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def _rerank(
    k: int, queries: pa.RecordBatch, rows: pa.RecordBatch
) -> Iterator[tasks.Columns]:
    """Yield each query's k nearest rows, shortlisted by matrix product and then scored exactly."""
    if not len(rows):
        return
    ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows["embedding"])
    squared_norms = np.square(vectors).sum(axis=1)
    # Keep extra candidates, because vectors that share an id are deduplicated later.
    top_n = min(k + len(ids) - len(np.unique(ids)), len(ids))
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_ids = batch["vec_id"].to_numpy()
        query_vectors = _to_matrix(batch["embedding"])
        is_self_match = query_ids[:, None] == ids
        approx_scores = np.where(
            is_self_match, np.inf, squared_norms - 2 * query_vectors @ vectors.T
        )
        tolerance = 1e-12 * (squared_norms.max() + np.square(query_vectors).sum(axis=1))
        cutoffs = (
            np.partition(approx_scores, top_n - 1, axis=1)[:, top_n - 1] + tolerance
        )
        query_idx, row_idx = np.nonzero(
            (approx_scores <= cutoffs[:, None]) & ~is_self_match
        )
        scores = np.zeros(len(query_idx))
        for query_values, row_values in zip(query_vectors.T, vectors.T):
            scores += np.square(query_values[query_idx] - row_values[row_idx])
        scores = np.sqrt(scores)
        order = np.lexsort((ids[row_idx], scores, query_idx))
        best = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < top_n
        ]
        yield query_ids[query_idx[best]], ids[row_idx[best]], scores[best]


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    deduplicated = pairs.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _brute_force_search(rows: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact neighbours of a small set of queries in one full scan of ``rows``."""

    def search_partition(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        for batch in batches:
            yield from _rerank(k, queries, batch)

    return _top_k_per_query(
        tasks.map_partitions(rows, search_partition, _PAIRS_SCHEMA), k
    )


def _probes_needed(
    table: HashTable,
    query_vectors: np.ndarray,
    query_idx: np.ndarray,
    neighbours: np.ndarray,
    max_probes: int,
) -> np.ndarray:
    """Count the probes that ``query_vectors[query_idx[i]]`` needs to find ``neighbours[i]``.

    Neighbours not found within ``max_probes`` are reported as ``max_probes + 1``.
    """
    neighbour_buckets = table.buckets(neighbours)
    needed = np.full(len(query_idx), max_probes + 1)
    batch_size = max(1, _PROBE_BATCH_SIZE // max_probes)
    for start in range(0, len(query_vectors), batch_size):
        pair_idx = np.flatnonzero(
            (start <= query_idx) & (query_idx < start + batch_size)
        )
        probed = table.probes(query_vectors[start : start + batch_size], max_probes)[
            query_idx[pair_idx] - start
        ]
        hit_idx, probe_idx = np.nonzero(probed == neighbour_buckets[pair_idx, None])
        needed[pair_idx[hit_idx]] = probe_idx + 1
    return needed


def _tune_lsh(
    tables: list[HashTable],
    rows: DataFrame,
    sample: pa.Table,
    probe_cost: float,
    settings: Settings,
) -> tuple[list[HashTable], int, float]:
    """Find the cheapest LSH configuration that reaches the target recall on the sample.

    Returns the tables, the probes per table and the recall achieved. Each table costs 1 for
    shuffling all rows, plus ``probe_cost`` per probe.
    """
    ground_truth = F.broadcast(_brute_force_search(rows, sample, settings.k))
    pairs = (
        rows.join(ground_truth, "vec_id")
        .dropDuplicates(["query_id", "vec_id"])
        .toArrow()
    )
    if not len(pairs):
        return tables[: settings.min_tables], 1, 1.0
    query_idx = np.searchsorted(
        sample["vec_id"].to_numpy(), pairs["query_id"].to_numpy()
    )
    query_vectors = _to_matrix(sample["embedding"])
    neighbours = _to_matrix(pairs["embedding"])
    table_counts, max_probes = np.arange(settings.min_tables, len(tables) + 1), 4
    while True:
        per_table = [
            _probes_needed(table, query_vectors, query_idx, neighbours, max_probes)
            for table in tables
        ]
        needed = np.minimum.accumulate(per_table)[table_counts - 1]
        # For table counts still below the target recall, this is a lower bound on probes and cost.
        probes = np.quantile(
            needed, settings.target_recall, axis=1, method="inverted_cdf"
        )
        best = np.argmin(table_counts * (1 + probe_cost * probes))
        if probes[best] <= max_probes:
            recall = np.mean(needed[best] <= probes[best])
            return tables[: table_counts[best]], int(probes[best]), float(recall)
        max_probes *= 4


def _probe_cost(n_rows: int, n_queries: int, n_buckets: int) -> float:
    """Estimate a probe's relative cost: shuffling queries, scanning buckets and shuffling results."""
    return n_queries * (2 + n_rows / n_buckets / _COMPARISONS_PER_SHUFFLED_ROW) / n_rows


def _with_buckets(df: DataFrame, tables: list[HashTable], n_probes: int) -> DataFrame:
    """Add ``buckets``: each row's closest buckets in every table, with ids unique across tables."""

    @F.arrow_udf("array<long>")
    def assign_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_size = max(1, _PROBE_BATCH_SIZE // n_probes)
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                vectors = _to_matrix(batch.slice(start, batch_size))
                local_ids = [
                    (
                        table.probes(vectors, n_probes)
                        if n_probes > 1
                        else table.buckets(vectors)
                    )
                    for table in tables
                ]
                global_ids = np.column_stack(
                    [ids * len(tables) + i for i, ids in enumerate(local_ids)]
                )
                offsets = np.arange(0, global_ids.size + 1, global_ids.shape[1])
                yield pa.ListArray.from_arrays(offsets, global_ids.ravel())

    return df.withColumn("buckets", assign_buckets("embedding"))


def _find_candidates(
    index: DataFrame,
    bucketed_queries: DataFrame,
    settings: Settings,
    workspace: Workspace,
) -> DataFrame:
    """Find each query's nearest rows within every tile of the buckets it probes."""

    def explode_buckets(df: DataFrame) -> DataFrame:
        return df.select("vec_id", "embedding", F.explode("buckets").alias("bucket"))

    def count_splits(df: DataFrame, col_name: str) -> DataFrame:
        return df.groupBy("bucket").agg(
            F.ceil(F.count("*") / settings.tile_rows).alias(col_name)
        )

    def salt_and_replicate(
        df: DataFrame, salt_col: str, replica_col: str, is_query: bool
    ) -> DataFrame:
        salt = F.pmod(F.xxhash64("vec_id", "embedding"), F.col(salt_col))
        replica_id = F.explode(
            F.sequence(F.lit(0).cast("long"), F.col(replica_col) - 1)
        )
        replicated = df.join(split_counts, "bucket").withColumn(replica_col, replica_id)
        return replicated.withColumns({salt_col: salt, "is_query": F.lit(is_query)})

    def rerank_tile(tile: pa.RecordBatch) -> Iterator[tasks.Columns]:
        is_query = tile["is_query"].to_numpy(zero_copy_only=False)
        return _rerank(settings.k, tile.filter(is_query), tile.filter(~is_query))

    rows = explode_buckets(index)
    queries = explode_buckets(bucketed_queries)
    split_counts = workspace.lookup(
        count_splits(rows, "row_part").join(
            count_splits(queries, "query_part"), "bucket"
        )
    )
    tiles = salt_and_replicate(rows, "row_part", "query_part", False).unionByName(
        salt_and_replicate(queries, "query_part", "row_part", True)
    )
    return tasks.map_groups(
        tiles, ["bucket", "row_part", "query_part"], rerank_tile, _PAIRS_SCHEMA
    )


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, settings: Settings = Settings()
) -> SearchResult:
    """Find the approximate ``k`` nearest rows for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The output has
    ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the exact distance in double
    precision, with ties broken by the smaller id. A query never matches its own id, and returns
    fewer than ``k`` rows only if no more exist.

    Rows and queries are dropped if their id is null, or their vector is null, zero, has non-finite
    values, or differs from the most common dimension in ``rows``. A duplicate id is counted once,
    at its minimum distance.
    """
    rows, queries = _filter_to_common_dimension(rows, queries)
    with Workspace() as workspace:
        rows = workspace.store(_limit_duplicate_vectors(rows, settings.k, workspace))
        queries = workspace.store(queries)
        id_hash = F.xxhash64("vec_id", F.lit(settings.seed))
        query_sample = (
            queries.orderBy(id_hash)
            .limit(settings.sample_queries)
            .toArrow()
            .sort_by("vec_id")
        )
        if not len(query_sample):
            return SearchResult(
                materialize(_brute_force_search(rows, query_sample, settings.k)),
                0,
                0,
                0,
                1.0,
            )

        row_sample = rows.orderBy(id_hash).limit(settings.sample_queries).toArrow()
        centroid = _to_matrix(row_sample["embedding"]).mean(axis=0)
        rng = np.random.default_rng(settings.seed)
        n_rows = rows.count()
        bits = math.ceil(math.log2(n_rows / settings.bucket_rows))
        candidate_tables = [
            HashTable.draw(centroid, bits, rng) for _ in range(settings.max_tables)
        ]
        probe_cost = _probe_cost(n_rows, queries.count(), candidate_tables[0].size)
        tables, n_probes, recall = _tune_lsh(
            candidate_tables, rows, query_sample, probe_cost, settings
        )
        index = workspace.store(_with_buckets(rows, tables, 1))
        pairs = _search(index, queries, tables, n_probes, settings, workspace)
        return SearchResult(
            materialize(pairs), len(tables), n_probes, tables[0].size, recall
        )


def _search(
    index: DataFrame,
    queries: DataFrame,
    tables: list[HashTable],
    n_probes: int,
    settings: Settings,
    workspace: Workspace,
) -> DataFrame:
    """Search the index, retrying with more probes for queries with fewer than ``k`` results."""
    bucketed_queries = workspace.store(_with_buckets(queries, tables, n_probes))
    results = workspace.store(
        _top_k_per_query(
            _find_candidates(index, bucketed_queries, settings, workspace), settings.k
        )
    )
    complete_ids = results.filter(F.col("rank") == settings.k).select("query_id")
    incomplete_queries = queries.join(complete_ids.toDF("vec_id"), "vec_id", "anti")
    if n_probes >= tables[0].size or incomplete_queries.isEmpty():
        return results
    retry_results = _search(
        index, incomplete_queries, tables, n_probes * 8, settings, workspace
    )
    return results.join(complete_ids, "query_id", "semi").union(retry_results)
