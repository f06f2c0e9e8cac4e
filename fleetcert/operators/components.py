"""Connected components of a large undirected graph, on DataFrames.

Implements the alternating *large-star* / *small-star* algorithm of Kiveris,
Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in
MapReduce and Beyond" (SoCC 2014). Each round is two grouped minimums and two
joins; the graph converges to one star per component, centred on the
component's smallest node, in O(log^2 n) rounds however long its chains are.

Edges come from shared attributes (a device number, an account). Linking every
holder to the smallest holder of the attribute (``star_edges``) gives the same
components as linking all pairs, with one edge per holder instead of a number
quadratic in the group size.

Each round's edge set is checkpointed to the shared checkpoint folder, which
cuts the lineage and lets the loop survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_edges(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Edges ``lo, hi`` linking every member of a group to its smallest member."""
    members = memberships.select(F.col(node).alias("_node"), F.col(group).alias("_group")).where(
        F.col("_node").isNotNull() & F.col("_group").isNotNull()
    )
    smallest = members.groupBy("_group").agg(F.min("_node").alias("_centre"))
    return (
        members.join(smallest, "_group")
        .where(F.col("_node") != F.col("_centre"))
        .select(F.col("_centre").alias("lo"), F.col("_node").alias("hi"))
        .distinct()
    )


def _canonical(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        edges.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's neighbourhood."""
    adj = _both_ways(edges)
    smallest = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = adj.join(smallest, "u").where(F.col("v") > F.col("u"))
    return _canonical(linked.select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    adj = _both_ways(edges).where(F.col("v") < F.col("u"))
    smallest = adj.groupBy("u").agg(F.min("v").alias("m"))
    neighbours = adj.join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centres = smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _canonical(neighbours.unionByName(centres))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star centred on its smallest node.

    With edges stored as ``lo < hi``, that holds exactly when no node is both
    the smaller end of one edge and the larger end of another, and every larger
    end has a single edge (one centre per leaf). Both are checked in one grouped
    count over node ids instead of comparing whole edge sets.
    """
    roles = edges.select(F.col("lo").alias("node"), F.lit(1).alias("_as_lo"), F.lit(0).alias("_as_hi")).unionByName(
        edges.select(F.col("hi").alias("node"), F.lit(0).alias("_as_lo"), F.lit(1).alias("_as_hi"))
    )
    counts = roles.groupBy("node").agg(F.sum("_as_lo").alias("_lo"), F.sum("_as_hi").alias("_hi"))
    return counts.where(((F.col("_lo") > 0) & (F.col("_hi") > 0)) | (F.col("_hi") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: every node on an edge and the smallest node of its component.

    ``edges`` has two columns of node ids (any names); direction, duplicates and
    self-loops do not matter. Isolated nodes do not appear.
    """
    first, second = edges.columns[:2]
    current = _canonical(edges.select(F.col(first).alias("a"), F.col(second).alias("b"))).checkpoint()
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint()
    # At convergence every component is a star whose centre is its smallest node.
    leaves = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    centres = current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return leaves.unionByName(centres)
