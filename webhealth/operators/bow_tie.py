"""The bow tie of a link graph: its core, what leads in, what it leads to, and the rest.

The core is the largest strongly connected component.  It is found from a pivot: the sites
that it reaches and that reach it are its component, and every other component lies whole
among those only reached, those only reaching, or neither.  Such a region is searched again,
side by side with the others, only while it is large enough to hold a larger component.  In a
web graph the pivot with most links nearly always lies in the core, and one search is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webhealth.operators.graph import Graph, SplitEdges
from webhealth.operators.modularity import connected_parts
from webhealth.operators.util import KeyedTable, bucket_count, materialize, shuffle_partitions


def reached(vertices: DataFrame, edges: DataFrame, starts: DataFrame) -> DataFrame:
    """``id, after, before``: whether a start leads to each vertex, and whether it leads to a start.

    Both directions go on together.  Only vertices found in the last round send anything.
    """
    spark = edges.sparkSession
    total = 2 * edges.count()
    n = bucket_count(spark, total)
    both = (edges.select(F.col("src").alias("from"), F.col("dst").alias("to"), F.lit(True).alias("along"))
            .unionByName(edges.select(F.col("dst").alias("from"), F.col("src").alias("to"),
                                      F.lit(False).alias("along"))))
    begins = F.coalesce("start", F.lit(False))
    with shuffle_partitions(spark, n):
        links = SplitEdges(both, "from", "to", "reached", n, total=total)
        state = KeyedTable(
            vertices.select("id").join(starts.select("id", F.lit(True).alias("start")), "id", "left")
            .select("id", *(begins.alias(c) for c in ("after", "before", "new_after", "new_before"))),
            "id", "reached", n)
        try:
            while not (news := state.df.where("new_after or new_before")).isEmpty():
                found = (links.join_state(news, "id", ["new_after", "new_before"])
                         .groupBy(F.col("to").alias("id"))
                         .agg(F.bool_or(F.col("along") & F.col("new_after")).alias("to_after"),
                              F.bool_or(~F.col("along") & F.col("new_before")).alias("to_before")))
                came = {c: F.coalesce(f"to_{c}", F.lit(False)) for c in ("after", "before")}
                nxt = KeyedTable(state.df.join(found, "id", "left").select(
                    "id", *((F.col(c) | came[c]).alias(c) for c in came),
                    *((~F.col(c) & came[c]).alias(f"new_{c}") for c in came)), "id", "reached", n)
                state.drop()
                state = nxt
        finally:
            links.drop()
    return state.release().select("id", "after", "before")


def _inside(edges: DataFrame, regions: DataFrame) -> DataFrame:
    """``region, src, dst``: the edges whose ends share a region."""
    return (edges.join(regions.select(F.col("id").alias("src"), "region"), "src")
            .join(regions.select(F.col("id").alias("dst"), F.col("region").alias("other")), "dst")
            .where("region = other").select("region", "src", "dst"))


def _on_both_sides(edges: DataFrame) -> DataFrame:
    """``region, id, weight`` of the vertices with edges in and out; no other lies on a cycle."""
    out = edges.groupBy("region", F.col("src").alias("id")).agg(F.count("*").alias("n_out"))
    into = edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("n_in"))
    return out.join(into, "id").select("region", "id", (F.col("n_out") * F.col("n_in")).alias("weight"))


def _with_core(graph: Graph) -> tuple[str, DataFrame] | None:
    """The smallest id of the core, and what the core reaches and is reached by."""
    first = graph.vertices.agg(F.min("id")).first()[0]
    if first is None:
        return None
    best, best_reach, current = (1, first), None, None  # without a cycle, any vertex is a component
    edges = materialize(graph.edges.select(F.lit("").alias("region"), "src", "dst"))
    while True:
        members = materialize(_on_both_sides(edges))
        large = (members.groupBy("region")
                 .agg(F.count("*").alias("size"), F.min("id").alias("first"),
                      F.max_by("id", F.struct("weight", F.xxhash64("id"), "id")).alias("id"))
                 .where((F.col("size") > best[0]) | ((F.col("size") == best[0]) & (F.col("first") < best[1]))))
        pivots = materialize(large.select("region", "id"))
        if pivots.isEmpty():
            break
        whole = current is None
        if whole:
            current = reached(graph.vertices, graph.edges, pivots)
            found = current.withColumn("region", F.lit(""))
        else:
            members = materialize(members.join(pivots.select("region"), "region", "left_semi"))
            edges = materialize(_inside(edges.select("src", "dst"), members))
            found = materialize(reached(members, edges, pivots).join(members.select("id", "region"), "id"))
        top = (found.where("after and before").groupBy("region")
               .agg(F.count("*").alias("size"), F.min("id").alias("first"))
               .orderBy(F.desc("size"), "first").first())
        if (-top["size"], top["first"]) < (-best[0], best[1]):
            best, best_reach = (top["size"], top["first"]), current if whole else None
        side = F.when(F.col("after"), "a").when(F.col("before"), "b").otherwise("n")
        regions = materialize(found.where("not (after and before)")
                              .select("id", F.concat("region", side).alias("region")))
        edges = materialize(_inside(edges.select("src", "dst"), regions))
    if best_reach is None:
        best_reach = reached(graph.vertices, graph.edges, graph.vertices.where(F.col("id") == best[1]))
    return best[1], best_reach


def bow_tie(graph: Graph) -> DataFrame:
    """``id, name, part`` of each vertex.

    ``core`` is the largest set whose members all reach each other (of equal ones that with
    the smallest id), ``in`` reaches it, ``out`` is reached from it, a ``tendril`` is linked
    to it only if direction is ignored, and the others stand ``apart``.
    """
    found = _with_core(graph)
    if found is None:
        return graph.vertices.select("id", "name", F.lit("core").alias("part"))
    core, reach = found
    parts = connected_parts(graph)
    root = parts.where(F.col("id") == core).first()["root"]
    part = (F.when(F.col("after") & F.col("before"), "core").when(F.col("before"), "in")
            .when(F.col("after"), "out").when(F.col("root") == root, "tendril").otherwise("apart"))
    return graph.vertices.join(reach, "id").join(parts, "id").select("id", "name", part.alias("part"))
