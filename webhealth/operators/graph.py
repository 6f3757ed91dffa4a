"""The domain graph: vertices, edges, label propagation and PageRank.

Both iterative algorithms are driver loops over DataFrames.  The edge table
is written once as a table bucketed by its join key, and every round's
per-vertex state is written as a table bucketed by vertex id (see
``KeyedTable``).  Each round therefore shuffles neither the edges nor the
state for its joins: only the votes (or rank contributions) move.  The
writes go to the shared folder, which cuts the lineage and survives the
loss of an executor.

Votes and rank contributions are aggregated in two levels with map-side
partial aggregation, so a hub linked from millions of sites never has its
neighbours collected into one array or one task's memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webhealth.functions.urls import sha1_hex
from webhealth.operators.util import KeyedTable, bucket_count, shuffle_partitions


@dataclass
class Graph:
    """A directed graph as two DataFrames: ``vertices(id, name)``, ``edges(src, dst)``."""
    vertices: DataFrame
    edges: DataFrame


def build_vertices(names: DataFrame) -> DataFrame:
    """``id, name`` with ``id`` the hex SHA-1 of the name."""
    return names.select(sha1_hex("name").alias("id"), "name")


def sorted_vertices(vertices: DataFrame) -> DataFrame:
    """Vertices in ascending name order (a range-partitioned sort)."""
    return vertices.orderBy("name")


def build_edges(pairs: DataFrame) -> DataFrame:
    """``src, dst``: both ends of each distinct domain pair hashed to vertex ids.

    Hashing names to ids needs no join against the vertex table.
    """
    return pairs.select(sha1_hex("src_domain").alias("src"), sha1_hex("dst_domain").alias("dst"))


def build_graph(pairs: DataFrame) -> Graph:
    """The graph of distinct external domain pairs."""
    names = pairs.select(F.explode(F.array("src_domain", "dst_domain")).alias("name")).distinct()
    return Graph(build_vertices(names), build_edges(pairs))


# A key is a hub when it has more rows than an average task handles; hubs
# are at most one per shuffle partition, so their list is a bounded size.
HUB_MIN_ROWS = 10_000


class SplitEdges:
    """An edge table split by the degree of its join key.

    Rows of ordinary keys go to a table bucketed by the key, joined without
    a shuffle.  Rows of hub keys (more rows than ``total / partitions`` and
    than ``HUB_MIN_ROWS``) are stored unbucketed, spread over all tasks, and
    joined to a broadcast of the hubs' state, so a key holding a third of
    all edges never lands in one task.  Hubs number at most one per
    partition, which bounds both the collected list and the broadcast.
    """

    def __init__(self, df: DataFrame, key: str, spread: str, prefix: str,
                 buckets: int | None = None, min_hub_rows: int | None = None,
                 total: int | None = None):
        spark = df.sparkSession
        self.key = key
        df = df.persist()  # read for the degrees and for both writes
        try:
            degree = df.groupBy(key).agg(F.count("*").alias("n"))
            if total is None:
                total = degree.agg(F.sum("n")).first()[0] or 0
            n = int(buckets or bucket_count(spark, total))
            floor = HUB_MIN_ROWS if min_hub_rows is None else int(min_hub_rows)
            threshold = max(floor, -(-total // n))
            self.hubs = [r[key] for r in
                         degree.where(F.col("n") > threshold).select(key).collect()]
            is_hub = F.col(key).isin(self.hubs) if self.hubs else F.lit(False)
            self.light = KeyedTable(df.where(~is_hub), key, prefix, n)
            self.heavy = None
            if self.hubs:
                # Hub rows are laid out by their other end, evenly over all tasks.
                self.heavy = KeyedTable(df.where(is_hub), spread, prefix + "hub", n)
        finally:
            df.unpersist()

    def join_state(self, state: DataFrame, state_key: str, cols: list[str]) -> DataFrame:
        """Edges joined to the state of their key (``state_key`` renamed to the key)."""
        keyed = state.select(F.col(state_key).alias(self.key), *cols)
        out = self.light.df.join(keyed, self.key)
        if self.heavy is not None:
            hub_state = keyed.where(F.col(self.key).isin(self.hubs))
            out = out.unionByName(self.heavy.df.join(F.broadcast(hub_state), self.key))
        return out

    def drop(self) -> None:
        self.light.drop()
        if self.heavy is not None:
            self.heavy.drop()


def undirected_neighbours(edges: DataFrame, buckets: int | None = None,
                          n_edges: int | None = None) -> SplitEdges:
    """``id, nbr``: each edge in both directions, reciprocal pairs kept twice.

    Split by the degree of ``nbr`` (see ``SplitEdges``): every round joins
    it to the labels of ``nbr`` without reshuffling the edges.
    """
    both = (edges.select(F.col("src").alias("id"), F.col("dst").alias("nbr"))
            .unionByName(edges.select(F.col("dst").alias("id"), F.col("src").alias("nbr"))))
    total = None if n_edges is None else 2 * n_edges
    return SplitEdges(both, "nbr", "id", "nbr", buckets, total=total)


def lpa_round(neighbours: SplitEdges, labels: DataFrame) -> DataFrame:
    """One synchronous round: ``id, label, old_label`` for every vertex.

    Each neighbour casts one vote for its label; the label with most votes
    wins, ties to the smallest label; a vertex without neighbours keeps its
    label.  Votes are counted per (vertex, label) first and the winner chosen
    per vertex second, both with partial aggregation, so a hub's millions of
    votes are folded inside each task before any shuffle.
    """
    votes = neighbours.join_state(labels, "id", ["label"])
    tally = votes.groupBy("id", "label").agg(F.count("*").alias("n"))
    best = tally.groupBy("id").agg(
        F.min_by("label", F.struct((-F.col("n")).alias("neg_n"), F.col("label"))).alias("new_label"))
    return (labels.join(best, "id", "left")
            .select("id", F.coalesce("new_label", "label").alias("label"),
                    F.col("label").alias("old_label")))


def label_propagation(graph: Graph, max_iter: int = 5, stop_early: bool = True,
                      trace: list | None = None) -> DataFrame:
    """Communities by synchronous label propagation: ``id, name, label``.

    Every vertex starts with its own id as label; edge direction is ignored.
    Runs ``max_iter`` rounds, stopping earlier only when ``stop_early`` and a
    round changes no label.  When ``trace`` is a list, one
    ``(round, n_changed, n_labels)`` tuple per round is appended to it.
    """
    spark = graph.edges.sparkSession
    n_edges = graph.edges.count()
    n = bucket_count(spark, 2 * n_edges)
    with shuffle_partitions(spark, n):
        neighbours = undirected_neighbours(graph.edges, n, n_edges)
        state = KeyedTable(graph.vertices.select("id", F.col("id").alias("label")), "id",
                           "labels", n)
        try:
            for r in range(1, int(max_iter) + 1):
                nxt = KeyedTable(lpa_round(neighbours, state.df.select("id", "label")), "id",
                                 "labels", n)
                state.drop()
                state = nxt
                measures = [F.count_if(F.col("label") != F.col("old_label")).alias("changed")]
                if trace is not None:
                    measures.append(F.count_distinct("label").alias("n_labels"))
                stats = state.df.agg(*measures).first()
                if trace is not None:
                    trace.append((r, int(stats["changed"]), int(stats["n_labels"])))
                if stop_early and stats["changed"] == 0:
                    break
        finally:
            neighbours.drop()
    labels = state.release().select("id", "label")
    return graph.vertices.join(labels, "id").select("id", "name", "label")


def pagerank(graph: Graph, reset: float = 0.15, max_iter: int = 10) -> DataFrame:
    """PageRank over the directed graph: ``id, name, rank``.

    Every vertex starts at 1; each round sets
    ``rank(v) = reset + (1 - reset) * sum(rank(u) / outdeg(u))`` over edges
    ``u -> v``.  Rank held by vertices without out-edges is not
    redistributed.  After the last round the ranks are scaled to sum to the
    number of vertices.
    """
    spark = graph.edges.sparkSession
    n_edges = graph.edges.count()
    n = bucket_count(spark, n_edges)
    with shuffle_partitions(spark, n):
        out_degree = graph.edges.groupBy("src").agg(F.count("*").alias("out_degree"))
        weighted = SplitEdges(graph.edges.join(out_degree, "src")
                              .select("src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("w")),
                              "src", "dst", "weighted", n, total=n_edges)
        ranks = KeyedTable(graph.vertices.select("id", F.lit(1.0).alias("rank")), "id", "ranks", n)
        try:
            for _ in range(int(max_iter)):
                current = ranks.df
                inflow = (weighted.join_state(current, "id", ["rank"])
                          .groupBy(F.col("dst").alias("id"))
                          .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow")))
                rank = F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("inflow", F.lit(0.0))
                nxt = KeyedTable(current.select("id").join(inflow, "id", "left")
                                 .select("id", rank.alias("rank")), "id", "ranks", n)
                ranks.drop()
                ranks = nxt
        finally:
            weighted.drop()
    final = ranks.release()
    totals = final.agg(F.sum("rank").alias("total"), F.count("*").alias("n")).first()
    factor = (totals["n"] / totals["total"]) if totals["total"] else 1.0
    return (graph.vertices.join(final, "id")
            .select("id", "name", (F.col("rank") * F.lit(factor)).alias("rank")))


def hit_risk(graph: Graph, targets: DataFrame, stop: float = 0.15, clicks: int = 10) -> DataFrame:
    """The chance that a visitor meets a target: ``id, name, is_target, risk``.

    ``targets`` lists vertex ids.  A visitor starts at a vertex; before each
    click they leave with chance ``stop``, else follow one of its outgoing
    edges, all equally likely.  They also leave where no edge goes on.  ``risk``
    counts targets met at the start or after any of the first ``clicks``.

    It is computed backwards: a vertex's risk over ``k`` clicks is the mean of
    its neighbours' risks over ``k - 1``, so a round is one join of the edges.
    """
    spark = graph.edges.sparkSession
    n_edges = graph.edges.count()
    n = bucket_count(spark, n_edges)
    marked = targets.select("id").distinct().withColumn("hit", F.lit(True))
    with shuffle_partitions(spark, n):
        out_degree = graph.edges.groupBy("src").agg(F.count("*").alias("out_degree"))
        weighted = SplitEdges(graph.edges.join(out_degree, "src")
                              .select("src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("w")),
                              "dst", "src", "onward", n, total=n_edges)
        is_target = F.coalesce("hit", F.lit(False))
        state = KeyedTable(graph.vertices.join(marked, "id", "left")
                           .select("id", is_target.alias("is_target"),
                                   is_target.cast("int").cast("double").alias("risk")), "id", "risk", n)
        try:
            for _ in range(int(clicks)):
                onward = (weighted.join_state(state.df, "id", ["risk"])
                          .groupBy(F.col("src").alias("id"))
                          .agg(F.sum(F.col("risk") * F.col("w")).alias("onward")))
                risk = F.when(F.col("is_target"), 1.0).otherwise(
                    (1.0 - stop) * F.least(F.lit(1.0), F.coalesce("onward", F.lit(0.0))))
                nxt = KeyedTable(state.df.select("id", "is_target").join(onward, "id", "left")
                                 .select("id", "is_target", risk.alias("risk")), "id", "risk", n)
                state.drop()
                state = nxt
        finally:
            weighted.drop()
    return graph.vertices.join(state.release(), "id").select("id", "name", "is_target", "risk")
