"""Connected components of an undirected graph, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webhealth.operators.util import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (edges have v < u)."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = (edges.join(least, "u").where("v <> m")
             .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``edges`` has two columns of one orderable type; direction, repeats,
    self-links and null ends do not matter.  Returns ``node, root`` for every
    node that has a link to another one, roots included.

    Each round is two aggregations and two joins over the remaining edges and
    needs no node's neighbours in one place; the number of rounds grows with
    the logarithm of the longest chain.  Rounds are checkpointed to the shared
    folder, so a lost executor repeats one round at most.
    """
    edges = materialize(
        edges.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct())
    signature = None
    while True:
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if tuple(row) == signature or not row[0]:
            break
        signature = tuple(row)
        edges = materialize(_small_star(_large_star(edges)))
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return members.union(edges.select(F.col("v"), F.col("v")).distinct())
