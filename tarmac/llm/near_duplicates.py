"""Detect near-duplicate documents with an inverted index join on MinHash signature coordinates.

1. Documents with identical shingle sets are collapsed into one node, which is indexed by each
   coordinate-value pair of its signature.
2. Prefix filter: only a node's rarest postings are needed to generate its candidate pairs.
3. Each node is first compared with its anchor, the most representative node in its posting lists,
   in bounded-size blocks. This connects any number of an anchor's near-duplicates in linear time.
4. Skip merging: posting lists are merged in bounded-size tiles for nodes that are still unconnected,
   skipping connected pairs. Those nodes are replicated to the blocks of their candidate matches.
5. The edges, each verified on the full shingle sets, are grouped into connected components.

A pair above the threshold is skipped only if already connected, and pairs are never materialized.
Step 4 costs O(unconnected nodes * posting list length), distributed across the cluster.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm import minhash, tasks
from tarmac.llm.components import connected_components
from tarmac.llm.minhash import Settings
from tarmac.llm.workspace import Workspace, persistent_lookup
from tarmac.sources.scratch import materialize

_SET_KEY = ["set_high", "set_low"]


def _partition_id(num_partitions: Column | str) -> Column:
    """Hash a node into one of ``num_partitions`` partitions."""
    return F.pmod(F.xxhash64("node"), num_partitions)


def _explode_partition_ids(num_partitions_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(num_partitions_col) - 1))


def _node_weight(settings: Settings) -> Column:
    """Return the fraction of a block's capacity that a node uses."""
    shingle_weight = F.col("n_shingles") / settings.block_shingles
    return F.greatest(shingle_weight, F.lit(1 / settings.block_documents))


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Build one node per distinct non-empty shingle set, using the row with the smallest id."""
    row = F.struct("doc_id", "text_key", "n_shingles", "signature")
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    by_set = sketches.filter(F.col("n_shingles") > 0).groupBy(*_SET_KEY)
    deduplicated = by_set.agg(
        F.min_by(row, sort_key).alias("row"), F.count("*").alias("rows")
    )
    return deduplicated.select(
        F.monotonically_increasing_id().alias("node"), *_SET_KEY, "rows", "row.*"
    )


def _find_candidates(
    nodes: DataFrame, settings: Settings, workspace: Workspace
) -> DataFrame:
    """Return the nodes that share enough postings to match, with their prefix coordinates.

    Postings unique to a node are the rarest, so they count toward the prefix length.
    """
    postings = nodes.select(
        "node", F.posexplode("signature").alias("coordinate", "posting")
    )
    posting_counts = postings.groupBy("posting").agg(F.count("*").alias("length"))
    shared_postings = postings.join(
        workspace.store(posting_counts.filter(F.col("length") > 1)), "posting"
    )
    sorted_postings = F.sort_array(F.collect_list(F.struct("length", "coordinate")))
    ranked = shared_postings.groupBy("node").agg(sorted_postings.alias("shared"))
    shared_count = F.size("shared")
    prefixes = ranked.filter(shared_count >= settings.min_collisions).select(
        "node",
        F.slice(
            "shared.coordinate", 1, shared_count - settings.min_collisions + 1
        ).alias("prefix"),
        # Score nodes by number of shared postings, breaking ties by the frequency of the rarest.
        (shared_count - 1 / F.col("shared.length")[0]).alias("typicality"),
    )
    return workspace.store(prefixes.join(nodes, "node"))


def _build_inverted_index(candidates: DataFrame) -> DataFrame:
    """Return one row per node and prefix posting, where ``rank`` is its position in the prefix."""
    entries = candidates.select("*", F.posexplode("prefix").alias("rank", "coordinate"))
    return entries.withColumn("posting", F.col("signature")[F.col("coordinate")])


def _select_anchors(candidates: DataFrame, workspace: Workspace) -> DataFrame:
    """For each node sharing a posting list, select the node of highest ``typicality`` in its lists."""
    entries = _build_inverted_index(candidates)
    anchor_aggs = F.max_by("node", "typicality").alias("anchor"), F.max(
        "typicality"
    ).alias("best")
    posting_anchors = entries.groupBy("posting").agg(
        *anchor_aggs, F.count("*").alias("length")
    )
    anchor_candidates = entries.join(
        workspace.lookup(posting_anchors.filter(F.col("length") > 1)), "posting"
    )
    best_anchor = F.max(F.struct("best", "anchor"))["anchor"].alias("anchor")
    return anchor_candidates.groupBy("node", "n_shingles").agg(best_anchor)


def _assign_blocks(
    docs: DataFrame, candidates: DataFrame, settings: Settings, workspace: Workspace
) -> DataFrame:
    """Assign candidates to blocks and join their texts. ``own_blocks`` is an anchor's block count."""
    anchors = workspace.store(_select_anchors(candidates, workspace))
    num_blocks = F.ceil(F.sum(_node_weight(settings))).alias("blocks")
    block_counts = workspace.lookup(anchors.groupBy("anchor").agg(num_blocks))
    block = F.xxhash64("anchor", _partition_id("blocks")).alias("block")
    is_anchor = (F.col("node") == F.col("anchor")).alias("is_anchor")
    assignments = anchors.join(block_counts, "anchor").select("node", block, is_anchor)
    assignments = assignments.join(
        block_counts.toDF("node", "own_blocks"), "node", "left"
    ).join(candidates, "node")

    node_keys = workspace.lookup(candidates.select("node", "doc_id", "text_key"))
    texts = docs.select("doc_id", "text")
    node_texts = texts.join(
        node_keys, tasks.doc_join_condition(texts, node_keys)
    ).select("node", tasks.utf8("text"))
    return workspace.store(
        node_texts.dropDuplicates(["node"]).join(assignments, "node")
    )


def _verify_edges(
    block_members: DataFrame, replicas: DataFrame, settings: Settings
) -> DataFrame:
    """Return the verified edges within each (``block``, ``shift``) group."""
    columns = ["block", "shift", "node", "is_anchor", "signature", "text"]
    member_rows = block_members.select(*columns, F.lit(False).alias("is_guest"))
    rows = member_rows.union(replicas.select(*columns, F.lit(True)))
    verify_block = partial(minhash.confirm_block, settings)
    return tasks.map_groups(
        rows, ["block", "shift"], verify_block, minhash.EDGES_SCHEMA
    )


def _find_anchor_edges(block_members: DataFrame, settings: Settings) -> DataFrame:
    """Find edges within each block, replicating each anchor to all of its other blocks."""
    block_members = block_members.withColumn("shift", F.lit(0))
    anchors = block_members.withColumn("own", _explode_partition_ids("own_blocks"))
    target_block = F.xxhash64("node", "own")
    anchors_to_replicate = anchors.filter(target_block != F.col("block"))
    replicas = anchors_to_replicate.withColumns(
        {"block": target_block, "is_anchor": F.lit(True)}
    )
    return _verify_edges(block_members, replicas, settings)


def _find_cross_block_probes(
    labelled_nodes: DataFrame, settings: Settings, workspace: Workspace
) -> DataFrame:
    """Return (node, block) pairs where another block holds a candidate match not yet connected.

    Posting lists with a single label or block are skipped. The rest are probed by the nodes not
    connected to the list's most representative node. Long lists are tiled on both sides of the join.
    """
    entries = _build_inverted_index(labelled_nodes)
    needs_probing = (F.min("label") != F.max("label")) & (
        F.min("block") != F.max("block")
    )
    posting_stats = entries.groupBy("posting").agg(
        F.max_by("label", "typicality").alias("main"),
        F.ceil(F.count("*") / settings.tile_postings).alias("parts"),
        needs_probing.alias("is_open"),
    )
    entries = entries.join(
        workspace.lookup(posting_stats.filter("is_open")), "posting"
    ).select(
        *("posting", "parts", "node", "n_shingles", "label", "block", "signature"),
        F.slice("prefix", 1, F.col("rank")).alias("rarer"),
        (F.col("label") != F.col("main")).alias("is_stray"),
    )
    unconnected = entries.filter("is_stray")
    num_probe_partitions = F.ceil(F.count("*") / settings.tile_postings).alias(
        "stray_parts"
    )
    entries = entries.join(
        workspace.lookup(unconnected.groupBy("posting").agg(num_probe_partitions)),
        "posting",
    )

    indexed = entries.withColumn("row", _explode_partition_ids("stray_parts"))
    indexed = indexed.withColumns(
        {"column": _partition_id("parts"), "is_probe": F.lit(False)}
    )
    probes = entries.filter("is_stray").withColumn(
        "column", _explode_partition_ids("parts")
    )
    probes = probes.withColumns(
        {"row": _partition_id("stray_parts"), "is_probe": F.lit(True)}
    )
    merge_tile = partial(minhash.merge_tile, settings)
    tile_key = ["posting", "row", "column"]
    return tasks.map_groups(
        indexed.unionByName(probes), tile_key, merge_tile, minhash.PROBES_SCHEMA
    ).distinct()


def _find_cross_block_edges(
    block_members: DataFrame,
    probes: DataFrame,
    settings: Settings,
    workspace: Workspace,
) -> DataFrame:
    """Verify cross-block candidates, salting heavily probed blocks by ``shift`` to limit skew."""
    replicas = workspace.store(
        block_members.drop("block").join(workspace.lookup(probes), "node")
    )
    num_salts = F.ceil(F.sum(_node_weight(settings))).alias("shifts")
    salt_counts = workspace.lookup(replicas.groupBy("block").agg(num_salts))
    salted_members = block_members.join(salt_counts, "block").withColumn(
        "shift", _explode_partition_ids("shifts")
    )
    salted_replicas = replicas.join(salt_counts, "block").withColumn(
        "shift", _partition_id("shifts")
    )
    return _verify_edges(salted_members, salted_replicas, settings)


def _links(
    docs: DataFrame, nodes: DataFrame, settings: Settings, workspace: Workspace
) -> DataFrame:
    """Return enough edges to connect every pair of similar nodes, directly or transitively."""
    block_members = _assign_blocks(
        docs, _find_candidates(nodes, settings, workspace), settings, workspace
    )
    anchor_edges = workspace.store(_find_anchor_edges(block_members, settings))
    labels = anchor_edges.filter(~F.col("is_guest")).select(
        "node", F.col("other").alias("label")
    )
    labelled_nodes = block_members.drop("text").join(workspace.lookup(labels), "node")
    probes = _find_cross_block_probes(labelled_nodes, settings, workspace)
    cross_block_edges = _find_cross_block_edges(
        block_members, probes, settings, workspace
    )
    return anchor_edges.union(
        workspace.store(cross_block_edges.filter(F.col("node") != F.col("other")))
    )


def _assign_duplicate_classes(
    docs: DataFrame, settings: Settings, workspace: Workspace
) -> DataFrame:
    """Return each row's key, shingle count and, for duplicates, the canonical row as ``first``."""
    texts = tasks.select_keyed_texts(docs)
    sketch = partial(minhash.sketch, settings)
    sketches = workspace.store(
        tasks.map_partitions(texts, sketch, minhash.SKETCHES_SCHEMA)
    )
    nodes = workspace.store(_build_nodes(sketches))
    roots = connected_components(_links(docs, nodes, settings, workspace), workspace)
    nodes_with_roots = nodes.join(workspace.lookup(roots), "node", "left")
    nodes_with_roots = nodes_with_roots.withColumn("root", F.coalesce("root", "node"))
    canonical_row = F.min(
        F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    )
    components = nodes_with_roots.groupBy("root").agg(
        canonical_row.alias("first"), F.sum("rows").alias("members")
    )
    duplicate_nodes = nodes_with_roots.join(
        workspace.lookup(components.filter(F.col("members") > 1)), "root"
    )
    return sketches.join(
        workspace.lookup(duplicate_nodes.select(*_SET_KEY, "first")), _SET_KEY, "left"
    )


def near_duplicate_classes(
    docs: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` lower-cased words, with no
    length limit; a shorter text is a single shingle. ``component_id`` is the smallest id in the
    connected component, and the document with that id is kept.

    Texts that are null or have no words have an empty set and match nothing. Duplicate rows each
    produce an identical result row. Rows with a null id are matched as usual, but never supply the
    component id and are not kept. Other columns are ignored, and empty input gives empty output.
    """
    with Workspace() as workspace:
        component_id = F.coalesce("first.doc_id", "doc_id").alias("component_id")
        classes = _assign_duplicate_classes(docs, settings, workspace).select(
            "doc_id", "n_shingles", component_id
        )
        is_kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
        return materialize(classes.withColumn("kept", is_kept))


def drop_near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Deduplicate documents to one row per near-duplicate class, preserving all columns.

    Keeps a single copy of the row with the smallest ``doc_id``. Texts with no words are always kept.
    """
    with Workspace() as workspace:
        duplicates = _assign_duplicate_classes(docs, settings, workspace).filter(
            F.col("first").isNotNull()
        )
        has_canonical_id = F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
        is_canonical = (
            has_canonical_id & (F.col("text_key") == F.col("first.text_key"))
        ).alias("stays")
        key_counts = duplicates.groupBy("doc_id", "text_key", is_canonical).count()
        duplicate_keys = persistent_lookup(
            key_counts.filter(~F.col("stays") | (F.col("count") > 1))
        )
    unique_docs = docs.join(
        duplicate_keys, tasks.doc_join_condition(docs, duplicate_keys), "anti"
    )
    repeated_canonical_keys = duplicate_keys.filter("stays")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        repeated_canonical_keys,
        tasks.doc_join_condition(docs, repeated_canonical_keys),
        "semi",
    )
    deduplicated = repeated_docs.groupBy("doc_id", "text").agg(
        F.first(F.struct("*")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
