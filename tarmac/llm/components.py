"""Distributed connected components using hooking and pointer jumping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.workspace import Workspace


def _orient_edge(source: Column | str, target: Column | str) -> list[Column]:
    return [
        F.greatest(source, target).alias("high"),
        F.least(source, target).alias("low"),
    ]


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has the columns ``node`` and ``other``. In each iteration a node hooks to its
    smallest neighbour as parent, then jumps to its grandparent, and its remaining edges are
    reattached to the parents. Path lengths halve each iteration, and a node's adjacency list is
    never collected in one place.
    """
    edges = input_edges.select(*_orient_edge("node", "other")).filter(
        F.col("high") != F.col("low")
    )
    while True:
        parents = workspace.lookup(
            edges.groupBy("high").agg(F.min("low").alias("parent"))
        )
        with_parents = edges.join(parents, "high").join(
            parents.toDF("low", "next"), "low", "left"
        )
        is_parent_edge = F.col("low") == F.col("parent")
        source = F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent"))
        is_changed = ~is_parent_edge | F.col("next").isNotNull()
        next_edges = with_parents.select(
            *_orient_edge(source, F.coalesce("next", "low")), is_changed.alias("moved")
        )
        grouped_edges = next_edges.filter(F.col("high") != F.col("low")).groupBy(
            "high", "low"
        )
        edges = workspace.store(grouped_edges.agg(F.bool_or("moved").alias("moved")))
        if edges.filter("moved").isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
