"""Graph algorithms on the route network: delay influence and carrier reachability.

Both scan the flights once to build an edge list, then iterate by joining on the edges. Results are
checkpointed to the shared directory, so losing an executor costs at most a few iterations.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import floor_div
from tarmac.functions.status import is_completed, is_late
from tarmac.schema import CARRIER, ROUTE
from tarmac.sources.scratch import materialize

# Virtual node that redistributes score uniformly across airports. Airport node IDs are prefixed,
# so no airport code can collide with it.
_TELEPORT_NODE = ""
# Fraction of its score that an airport retains in each iteration. This preserves the fixed point
# and prevents scores from oscillating between hubs and their spokes.
_SELF_LOOP_WEIGHT = 0.2
_INFLUENCE_STEPS_PER_JOB = 6

_WORD_BITS = 64
_BITSET_WORD_KEY = (CARRIER, "word", "dest")
_STEPS_PER_JOB = 4


def delay_influence(
    flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Score airports by the delay they propagate through the network, directly and indirectly.

    ``influence`` is the PageRank over edges from each airport back to the origins of its late
    arrivals, weighted by delay minutes. An airport without late arrivals (a dangling node)
    distributes its score uniformly across all airports. The scores sum to 1.

    Uses power iteration, with one join and one aggregation per iteration, until a job of several
    iterations changes the scores by at most ``tolerance`` in L1 norm.
    """
    late_flights = flights.filter(
        is_completed() & is_late("arr_delay") & (F.col("origin") != F.col("dest"))
    )
    routes = materialize(
        late_flights.groupBy(*ROUTE).agg(F.sum("arr_delay").alias("minutes"))
    )
    outbound = routes.select(
        F.col("origin").alias("code"), F.col("minutes").alias("exported")
    )
    inbound = routes.select(
        F.col("dest").alias("code"), F.col("minutes").alias("imported")
    )
    airports = materialize(
        outbound.unionByName(inbound, allowMissingColumns=True)
        .groupBy("code")
        .agg(F.sum("exported").alias("exported"), F.sum("imported").alias("imported"))
    )
    uniform_weight = F.lit(1 / max(airports.count(), 1))
    edges = materialize(
        _build_transition_edges(routes, airports, damping, uniform_weight)
    )
    scores = airports.select(
        _node_id("code").alias("node"), uniform_weight.alias("score")
    )
    while True:
        scores = materialize(_propagate_scores(scores, edges))
        airport_score_sum = F.sum(
            F.when(F.col("node") != _TELEPORT_NODE, F.col("score"))
        )
        l1_distance = F.sum(F.abs(F.col("score") - F.col("earlier")))
        total, delta = scores.agg(airport_score_sum, F.zeroifnull(l1_distance)).first()
        if delta <= tolerance:
            break
    return airports.join(scores, _node_id("code") == F.col("node")).select(
        F.col("code").alias("airport_code"),
        F.zeroifnull("exported").alias("exported_minutes"),
        (F.col("score") / F.lit(total)).alias("influence"),
    )


def _node_id(code_column: str) -> Column:
    return F.concat(F.lit("@"), code_column)


def _build_transition_edges(
    routes: DataFrame, airports: DataFrame, damping: float, uniform_weight: Column
) -> DataFrame:
    """Build ``sender``-to-``receiver`` edges whose ``share`` weights sum to 1 per sender."""

    def build_edge(src: Column, dst: Column, weight: Column) -> Column:
        return F.struct(
            src.alias("sender"), dst.alias("receiver"), weight.alias("share")
        )

    outgoing_weight = 1 - _SELF_LOOP_WEIGHT
    airport_node = _node_id("code")
    teleport_node = F.lit(_TELEPORT_NODE)
    route_weight = outgoing_weight * damping * F.col("minutes") / F.col("imported")
    route_edges = F.array(
        build_edge(_node_id("dest"), _node_id("origin"), route_weight)
    )
    virtual_edges = F.array(
        build_edge(airport_node, airport_node, F.lit(_SELF_LOOP_WEIGHT)),
        build_edge(
            airport_node,
            teleport_node,
            outgoing_weight * F.nvl2("imported", F.lit(1 - damping), F.lit(1.0)),
        ),
        build_edge(teleport_node, airport_node, uniform_weight),
    )
    arrivals = routes.join(airports, F.col("dest") == F.col("code"))
    return arrivals.select(F.inline(route_edges)).union(
        airports.select(F.inline(virtual_edges))
    )


def _propagate_scores(scores: DataFrame, edges: DataFrame) -> DataFrame:
    """Run one job's iterations. Self-loops preserve each airport's starting score in ``earlier``."""
    scores = scores.withColumn("earlier", F.col("score"))
    starting_score = F.when(F.col("sender") == F.col("receiver"), F.col("earlier"))
    for _ in range(_INFLUENCE_STEPS_PER_JOB):
        scores = (
            scores.withColumnRenamed("node", "sender")
            .join(edges, "sender")
            .groupBy(F.col("receiver").alias("node"))
            .agg(
                F.sum(F.col("score") * F.col("share")).alias("score"),
                F.max(starting_score).alias("earlier"),
            )
        )
    return scores


def fewest_legs(flights: DataFrame) -> DataFrame:
    """Compute the shortest path length, in legs, for each reachable airport pair per carrier.

    This is a multi-source breadth-first search (Then et al., "The More the Merrier", VLDB 2014).
    Each source airport is one bit of a 64-bit word. Each iteration propagates every airport's words
    along its routes and ORs them together. This avoids joining a hub's inbound and outbound routes;
    airport pairs are only expanded in the result. The search ends when an iteration sets no new bit.
    """
    routes = flights.filter(is_completed()).select(CARRIER, *ROUTE).distinct()
    # Self-loops let each airport retain the bits that are already set.
    endpoints = [("origin", "dest"), ("origin", "origin"), ("dest", "dest")]
    edge_structs = F.array(
        *[
            F.struct(F.col(src).alias("via"), F.col(dst).alias("dest"))
            for src, dst in endpoints
        ]
    )
    edges = materialize(routes.select(CARRIER, F.inline(edge_structs)).distinct())

    source_index = F.row_number().over(Window.partitionBy(CARRIER).orderBy("dest")) - 1
    sources = edges.filter(F.col("via") == F.col("dest")).select(
        CARRIER,
        F.col("dest").alias("origin"),
        floor_div(source_index, _WORD_BITS).alias("word"),
        (source_index % _WORD_BITS).alias("bit"),
    )
    source_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit"))
    reachability = sources.select(
        CARRIER, "word", F.col("origin").alias("dest"), source_mask.alias("bits")
    )

    frontiers = []
    for start_depth in count(1, _STEPS_PER_JOB):
        depth_columns = [
            str(n_legs) for n_legs in range(start_depth, start_depth + _STEPS_PER_JOB)
        ]
        reachability = materialize(
            _propagate_reachability(
                reachability.select(*_BITSET_WORD_KEY, "bits"), edges, depth_columns
            )
        )
        frontiers.append(
            reachability.unpivot(
                list(_BITSET_WORD_KEY), depth_columns, "n_legs", "new_bits"
            )
        )
        if reachability.filter(F.col(depth_columns[-1]) != 0).isEmpty():
            break

    return (
        reduce(DataFrame.unionByName, frontiers)
        .filter(F.col("new_bits") != 0)
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))))
        .filter(F.bit_get("new_bits", "bit") == 1)
        .join(sources, [CARRIER, "word", "bit"])
        .select(CARRIER, *ROUTE, F.col("n_legs").cast("int"))
    )


def _propagate_reachability(
    reachability: DataFrame, edges: DataFrame, depth_columns: list[str]
) -> DataFrame:
    """Propagate ``bits`` one hop per depth, adding a column of the bits newly set at each depth."""

    def self_loop_bits(column: str) -> Column:
        return F.bit_or(
            F.when(F.col("via") == F.col("dest"), F.col(column)).otherwise(0)
        )

    for i, depth_column in enumerate(depth_columns):
        reachability = (
            reachability.withColumnRenamed("dest", "via")
            .join(edges, [CARRIER, "via"])
            .groupBy(*_BITSET_WORD_KEY)
            .agg(
                F.bit_or("bits").alias("bits"),
                *[self_loop_bits(name).alias(name) for name in depth_columns[:i]],
                F.bit_or("bits").bitwiseXOR(self_loop_bits("bits")).alias(depth_column),
            )
        )
    return reachability
