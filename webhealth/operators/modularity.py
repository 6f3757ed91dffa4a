"""Communities by modularity, found by merging.

Label propagation gives the start: its communities, cut into their connected parts,
which never lowers modularity.  From there on each community is one vertex of a smaller,
weighted graph.  In every round some communities propose to join their best neighbour,
and as many join as surely gain by it; then the graph is contracted.  It ends when no
merge of two communities gains anything.

Only linked communities merge, so each stays connected.  Everything a round decides
comes from sums that Spark folds before it shuffles, so a community with millions of
neighbours is no task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from webhealth.operators.graph import Graph, undirected_neighbours
from webhealth.operators.util import KeyedTable, bucket_count, materialize, shuffle_partitions

#: Gains up to this much count as none.
LEAST_GAIN = 1e-10
#: Proposals to one community queue in so many classes, each half as large as the one before.
CLASSES = 20


def connected_parts(graph: Graph) -> DataFrame:
    """``id, root``: the smallest id that each vertex is connected to, direction ignored.

    Each round takes the smallest root among a vertex's neighbours, then the root of that
    root, so distances shrink much faster than by one edge a round.
    """
    spark = graph.edges.sparkSession
    n_edges = graph.edges.count()
    n = bucket_count(spark, 2 * n_edges)
    with shuffle_partitions(spark, n):
        neighbours = undirected_neighbours(graph.edges, n, n_edges)
        state = KeyedTable(graph.vertices.select("id", F.col("id").alias("root")), "id", "parts", n)
        changed = n_edges
        try:
            while changed:
                near = (neighbours.join_state(state.df.select("id", "root"), "id", ["root"])
                        .groupBy("id").agg(F.min("root").alias("near")))
                lower = materialize(state.df.select("id", "root").join(near, "id", "left").select(
                    "id", F.col("root").alias("old"), F.least("root", "near").alias("root")))
                above = lower.select(F.col("id").alias("root"), F.col("root").alias("above"))
                nxt = KeyedTable(lower.join(above, "root").select(
                    "id", F.col("above").alias("root"), "old"), "id", "parts", n)
                state.drop()
                state = nxt
                changed = state.df.where("root != old").count()
        finally:
            neighbours.drop()
    return state.release().select("id", "root")


def modularity(edges: DataFrame, labels: DataFrame) -> float:
    """The modularity of the communities ``id, label`` over all ``edges``, direction ignored."""
    ends = _labelled(edges, labels.select("id", "label"))
    total = ends.count()
    inside = ends.where("a = b").count()
    degrees = (ends.select(F.explode(F.array("a", "b")).alias("label")).groupBy("label").count()
               .agg(F.sum((F.col("count") / (2.0 * total)) ** 2)).first()[0])
    return inside / total - degrees if total else 0.0


def _labelled(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """``a, b``: the labels of both ends of each edge."""
    return (edges.join(labels.select(F.col("id").alias("src"), F.col("label").alias("a")), "src")
            .join(labels.select(F.col("id").alias("dst"), F.col("label").alias("b")), "dst")
            .select("a", "b"))


def _gain(links: Column, degree: Column, other: Column, total: int) -> Column:
    """What modularity gains if communities of these degrees merge, with so many edges between."""
    return links / total - degree * other / (2.0 * total * total)


def merge_round(links: DataFrame, degrees: DataFrame, total: int, number: int) -> DataFrame:
    """``label, into``: communities that join another in this round.

    ``links`` holds ``a, b, n`` once for each direction, ``degrees`` is ``label, degree``.
    By a hash that changes with the ``number`` of the round, half of the communities
    propose and the others accept.  Whoever joins is held against the degrees of all that
    may join before it, so the merges together gain at least what is counted for each.
    """
    coin = lambda label: F.pmod(F.xxhash64(label, F.lit(number)), F.lit(2))
    best = F.max_by(F.struct("b", "n", "other"), F.struct("gain", F.col("b")))
    proposals = (links.where((coin("a") == 0) & (coin("b") == 1))
                 .join(degrees.select(F.col("label").alias("a"), "degree"), "a")
                 .join(degrees.select(F.col("label").alias("b"), F.col("degree").alias("other")), "b")
                 .withColumn("gain", _gain(F.col("n"), F.col("degree"), F.col("other"), total))
                 .where(F.col("gain") > LEAST_GAIN)
                 .groupBy("a", "degree").agg(best.alias("to"))
                 .select(F.col("a").alias("label"), "degree", "to.*")
                 .withColumn("class", F.least(F.lit(CLASSES), F.length(F.regexp_extract(
                     F.bin(F.xxhash64("label", F.lit(-number))), "0*$", 0)))))
    ahead = Window.partitionBy("b").orderBy(F.desc("class"))  # a row for each class
    queue = (proposals.groupBy("b", "class").agg(
                F.sum("degree").alias("sum"), F.min("label").alias("first"))
             .withColumn("ahead", F.sum("sum").over(ahead))
             .withColumn("place", F.row_number().over(ahead)))
    alone = (F.col("place") == 1) & (F.col("label") == F.col("first"))  # one can always join
    sure = _gain(F.col("n"), F.col("degree"), F.col("other") + F.col("ahead") - F.col("degree"), total)
    return (proposals.join(queue, ["b", "class"]).where(alone | (sure > 0))
            .select("label", F.col("b").alias("into")))


def modularity_communities(graph: Graph, start: DataFrame) -> DataFrame:
    """Communities ``id, name, label`` whose modularity no merge of two of them would raise.

    ``start`` gives communities to begin with as ``id, label``; the result's modularity
    is at least theirs.  A label is the smallest id in its community.
    """
    start = start.select("id", "label")
    ends = (graph.edges.join(start.select(F.col("id").alias("src"), F.col("label").alias("a")), "src")
            .join(start.select(F.col("id").alias("dst"), F.col("label").alias("b")), "dst"))
    members = connected_parts(Graph(graph.vertices, ends.where("a = b").select("src", "dst")))
    members = members.withColumnRenamed("root", "label")
    pairs = _labelled(graph.edges, members)
    total = pairs.count()
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degrees = materialize(both.groupBy(F.col("a").alias("label")).agg(F.count("*").alias("degree")))
    links = materialize(both.where("a != b").groupBy("a", "b").agg(F.count("*").alias("n")))
    number = 0
    with shuffle_partitions(graph.edges.sparkSession, bucket_count(graph.edges.sparkSession, 2 * total)):
        while total:
            number += 1
            joins = materialize(merge_round(links, degrees, total, number))
            if joins.isEmpty():
                if _can_gain(links, degrees, total):
                    continue  # the hash let no pair meet; the next one does
                break
            moved = lambda column: F.coalesce(F.col(f"{column}_into"), F.col(column)).alias(column)
            into = lambda column: joins.select(F.col("label").alias(column), F.col("into").alias(f"{column}_into"))
            links = materialize(links.join(into("a"), "a", "left").join(into("b"), "b", "left")
                                .select(moved("a"), moved("b"), "n").where("a != b")
                                .groupBy("a", "b").agg(F.sum("n").alias("n")))
            degrees = materialize(degrees.join(into("label"), "label", "left").select(moved("label"), "degree")
                                  .groupBy("label").agg(F.sum("degree").alias("degree")))
            members = materialize(members.join(into("label"), "label", "left").select("id", moved("label")))
    smallest = members.groupBy("label").agg(F.min("id").alias("smallest"))
    labels = members.join(smallest, "label").select("id", F.col("smallest").alias("label"))
    return graph.vertices.join(labels, "id").select("id", "name", "label")


def _can_gain(links: DataFrame, degrees: DataFrame, total: int) -> bool:
    """Whether any two communities would gain by merging."""
    gain = _gain(F.col("n"), F.col("degree"), F.col("other"), total)
    return not (links.where("a < b").join(degrees.select(F.col("label").alias("a"), "degree"), "a")
                .join(degrees.select(F.col("label").alias("b"), F.col("degree").alias("other")), "b")
                .where(gain > LEAST_GAIN).isEmpty())
