"""Connected components of an edge table, with hubs and components of any size.

Alternating large-star and small-star rounds (Kiveris et al., 2014): each node
links its neighbours to the smallest node it knows, until nothing changes.  A
round stores its edges in the shared folder, so lineage stays short and a lost
executor costs one round.  The smallest neighbours are stored before they are
joined back, so that both sides of the join are shuffled for it and Spark can
split the partition of a hub that a large part of all edges meet in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest of its neighbourhood (itself included)."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    larger = both.where(F.col("v") > F.col("u"))
    return larger.join(written(smallest, "smallest"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = written(oriented.groupBy("u").agg(F.min("v").alias("m")), "smallest")
    linked = oriented.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = smallest.select("u", F.col("m").alias("v"))
    return linked.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def _differ(a: DataFrame, b: DataFrame) -> bool:
    """Whether two distinct edge sets differ: one grouped +1/-1 sum, one shuffle, at most one row back."""
    signed = a.select("u", "v", F.lit(1).alias("s")).unionByName(b.select("u", "v", F.lit(-1).alias("s")))
    return bool(signed.groupBy("u", "v").agg(F.sum("s").alias("s")).where(F.col("s") != 0).take(1))


def component_labels(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v) that is not its component's smallest node."""
    ordered = edges.where(F.col("u") != F.col("v")).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    current = written(ordered.distinct(), "edges")
    for _ in range(max_rounds):
        after = written(_small_star(_large_star(current)), "edges")
        changed = _differ(current, after)
        current = after
        if not changed:
            # Every edge now points from a node to its component's smallest.
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    raise RuntimeError("connected components did not converge")


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, component) with component = the smallest node of its connected component.

    ``nodes`` has one column ``node``; ``edges`` has ``u, v``.  Nodes without
    edges are their own component.
    """
    labels = component_labels(edges, max_rounds)
    return nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
