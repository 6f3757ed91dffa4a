"""How near a site is to all others: harmonic centrality from mergeable counts.

Each vertex keeps a sketch of the set of vertices that reach it (HyperLogLog).  In a
round it takes in the sketches of those that link to it, so after ``t`` rounds the sketch
estimates how many vertices are at most ``t`` clicks away.  No set and no path is stored,
and a round is one join of the edges, whatever the distances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webhealth.operators.graph import Graph, SplitEdges
from webhealth.operators.util import KeyedTable, bucket_count, shuffle_partitions

#: Sketches of 2 ** 12 cells: the error of a count is about 1.6 %.  Small sets are exact.
PRECISION = 12


def _size(sketch: Column) -> Column:
    """The estimate; merging a sketch with itself makes it independent of the order of merges."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def harmonic_centrality(graph: Graph) -> DataFrame:
    """``id, name, n_reaching, centrality`` of each vertex, both estimated.

    ``n_reaching`` counts the other vertices from which a path leads to it, ``centrality``
    adds up 1 / distance over them.  A vertex without incoming edges has 0 in both.
    """
    spark = graph.edges.sparkSession
    n_edges = graph.edges.count()
    n = bucket_count(spark, n_edges)
    with shuffle_partitions(spark, n):
        incoming = SplitEdges(graph.edges.select("src", "dst"), "src", "dst", "incoming", n, total=n_edges)
        start = (graph.vertices.groupBy("id").agg(F.hll_sketch_agg("id", PRECISION).alias("sketch"))
                 .select("id", "sketch", F.lit(1).cast("bigint").alias("size"),
                         F.lit(0.0).alias("centrality"), F.lit(True).alias("grew")))
        state = KeyedTable(start, "id", "reach", n)
        clicks = 0
        try:
            while not state.df.where("grew").isEmpty():
                clicks += 1
                # Only what grew in the last round can bring anything new.
                news = (incoming.join_state(state.df.where("grew"), "id", ["sketch"])
                        .groupBy(F.col("dst").alias("id")).agg(F.hll_union_agg("sketch").alias("news")))
                merged = (state.df.join(news, "id", "left")
                          .withColumn("merged", F.when(F.col("news").isNull(), F.col("sketch"))
                                      .otherwise(F.hll_union("sketch", "news")))
                          .withColumn("total", F.when(F.col("news").isNull(), F.col("size"))
                                      .otherwise(F.greatest("size", _size(F.col("merged"))))))
                nxt = KeyedTable(merged.select(
                    "id", F.col("merged").alias("sketch"), F.col("total").alias("size"),
                    (F.col("centrality") + (F.col("total") - F.col("size")) / clicks).alias("centrality"),
                    (F.col("total") > F.col("size")).alias("grew")), "id", "reach", n)
                state.drop()
                state = nxt
        finally:
            incoming.drop()
    reach = state.release()
    return graph.vertices.join(reach, "id").select(
        "id", "name", (F.col("size") - 1).cast("double").alias("n_reaching"), "centrality")
