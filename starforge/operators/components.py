"""Connected components of large graphs.

The alternating large-star / small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014): every round is two grouped
minima, each joined back to the edges. No component is gathered into one
task. The minima are written as a table before they are joined, so both sides
of the join are dealt out anew and adaptive execution can split the edges of
a node that has very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.materialize import materialize


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with m, the smallest v of its u."""
    smallest = materialize(edges.groupBy("u").agg(F.min("v").alias("m")), "cc_minima")
    return edges.join(smallest, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    joined = _with_smallest(both).filter(F.col("v") > F.col("u"))
    return joined.select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # The large star leaves only edges that point from a node to a smaller one.
    joined = _with_smallest(edges)
    out = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        joined.select("u", F.col("m").alias("v")))
    return out.filter(F.col("u") != F.col("v")).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """(u, v) for every node u that has an edge to a smaller component member: v is the smallest.

    `edges` has columns `u` and `v` of any ordered type, in any direction.
    """
    current = materialize(edges.filter(F.col("u") != F.col("v")).select("u", "v").distinct(), "cc_edges")
    now, before = _checksum(current), None
    while now != before:
        large = materialize(_large_star(current), "cc_edges")
        current = materialize(_small_star(large), "cc_edges")
        now, before = _checksum(current), now
    return current


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node of its component.

    `nodes` has a column `node`; `edges` has columns `u` and `v`.
    """
    roots = component_roots(edges)
    labelled = nodes.join(roots, nodes["node"] == roots["u"], "left")
    return labelled.select("node", F.coalesce("v", "node").alias("component"))
