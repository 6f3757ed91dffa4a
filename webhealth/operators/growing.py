"""Communities of a link graph that grows crawl by crawl.

Label propagation gives a vertex a label in every round, and that label depends only on the
neighbours' labels one round before.  The labels of all rounds are stored.  When links are
added, a round computes only vertices with a new link or with a neighbour whose label changed;
all others keep what is stored.  The result is exactly that of a full run.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webhealth.operators.graph import SplitEdges, build_graph
from webhealth.operators.util import KeyedTable, bucket_count, materialize, shuffle_partitions
from webhealth.session import fresh_path
from webhealth.sources import store

VERTICES = "id string, name string, labels array<string>"
EDGES = "src string, dst string"


def grow_labels(old: DataFrame, edges: DataFrame, added: DataFrame, names: DataFrame,
                rounds: int) -> tuple[DataFrame, int]:
    """The vertices of the graph after ``added`` edges came to it, and how many labels were computed.

    ``old`` holds ``id, name, labels`` before, with the label at the start and after each round.
    ``edges`` are all edges, those added included, and ``names`` (``id, name``) their new ends.
    """
    spark = old.sparkSession
    both = edges.select(F.col("src").alias("id"), F.col("dst").alias("nbr")).union(
        edges.select(F.col("dst").alias("id"), F.col("src").alias("nbr")))
    # A new vertex has no stored labels but its first one; all others are computed below.
    fresh = names.join(old, "id", "left_anti").select("id", "name", F.array("id").alias("labels"))
    touched = materialize(added.select(F.explode(F.array("src", "dst")).alias("id")).distinct())
    changed = spark.createDataFrame([], "id string, label string")
    changes, computed = [], 0
    total = 2 * edges.count()
    n = bucket_count(spark, total)
    with shuffle_partitions(spark, n):
        # Both stay where they are in all rounds; only edges of active vertices move.
        links = SplitEdges(both, "id", "nbr", "growing", n, total=total)
        grown = KeyedTable(old.unionByName(fresh), "id", "grown", n)
        vertices = grown.df
        try:
            for number in range(1, rounds + 1):
                near = links.join_state(changed, "id", []).select(F.col("nbr").alias("id"))
                active = materialize(touched.union(near).distinct())
                before = (vertices.select("id", F.get("labels", F.lit(number - 1)).alias("stored"))
                          .join(changed, "id", "left")
                          .select(F.col("id").alias("nbr"), F.coalesce("label", "stored").alias("label")))
                tally = (links.join_state(active, "id", []).join(before, "nbr")
                         .groupBy("id", "label").agg(F.count("*").alias("n")))
                now = materialize(tally.groupBy("id").agg(
                    F.min_by("label", F.struct((-F.col("n")).alias("fewer"), F.col("label"))).alias("label")))
                computed += now.count()
                stored = vertices.select("id", F.get("labels", F.lit(number)).alias("stored"))
                changed = materialize(now.join(stored, "id")
                                      .where(~F.col("label").eqNullSafe(F.col("stored"))).select("id", "label"))
                changes.append(changed.select("id", F.lit(number).alias("round"), "label"))
        finally:
            links.drop()
    vertices = grown.release()
    if not changes:
        return vertices, 0
    every = changes[0]
    for part in changes[1:]:
        every = every.union(part)
    renewed = every.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("round", "label"))).alias("new"))
    labels = F.transform(F.sequence(F.lit(0), F.lit(rounds)), lambda r: F.coalesce(
        F.try_element_at("new", r), F.get("labels", r)))
    return vertices.join(renewed, "id", "left").select("id", "name", labels.alias("labels")), computed


class GrowingGraph:
    """A stored link graph with its communities, one version for each merged crawl.

    A version becomes visible by one small file, written last.  A merge that was stopped
    leaves nothing that a later one would read.
    """

    def __init__(self, spark: SparkSession, base: str, rounds: int = 5):
        self.spark, self.rounds = spark, int(rounds)
        self.base = f"{base.rstrip('/')}/rounds-{self.rounds}"

    def version(self, crawl: str) -> dict | None:
        """What is known of a merged crawl: ``merged``, ``edges``, ``vertices`` and ``computed``."""
        try:
            return json.loads(store.read_marker(self.spark, f"{self.base}/versions/{crawl}") or "null")
        except ValueError:  # cut short when its run was stopped
            return None

    def _write(self, rows: DataFrame, kind: str) -> str:
        path = fresh_path(self.spark, "growing", kind)
        rows.write.parquet(path)
        return path

    def _edges(self, paths: list[str]) -> DataFrame:
        return (self.spark.read.schema(EDGES).parquet(*paths) if paths
                else self.spark.createDataFrame([], EDGES))

    def vertices(self, version: dict | None) -> DataFrame:
        """``id, name, labels`` of a version; none before the first one."""
        if version is None:
            return self.spark.createDataFrame([], VERTICES)
        return self.spark.read.schema(VERTICES).parquet(version["vertices"])

    def merge(self, crawl: str, pairs: DataFrame, previous: dict | None) -> dict:
        """Add the site pairs (``src_domain, dst_domain``) of a crawl to the version ``previous``.

        Nothing is done if just this was merged before.
        """
        pairs = materialize(pairs.select("src_domain", "dst_domain").distinct())
        digest = pairs.agg(F.count("*"), F.sum(F.xxhash64("src_domain", "dst_domain").cast("decimal(20,0)"))).first()
        merged = (previous["merged"] if previous else []) + [[crawl, f"{digest[0]}:{digest[1]}"]]
        known = self.version(crawl)
        if known and known["merged"] == merged:
            return known
        graph = build_graph(pairs)
        paths = previous["edges"] if previous else []
        added = graph.edges.join(self._edges(paths), ["src", "dst"], "left_anti")
        path = self._write(added, "edges")
        added = self._edges([path])
        if previous and added.isEmpty():
            version = previous | {"merged": merged, "computed": 0}
        else:
            vertices, computed = grow_labels(self.vertices(previous), self._edges([*paths, path]), added,
                                             graph.vertices, self.rounds)
            version = {"merged": merged, "edges": [*paths, path], "computed": computed,
                       "vertices": self._write(vertices, "vertices")}
        store.write_marker(self.spark, f"{self.base}/versions/{crawl}", json.dumps(version))
        return version


def communities_by_crawl(graph: GrowingGraph, crawls: list[str], pairs: DataFrame) -> DataFrame:
    """``crawl, id, name, label`` of the graph after each crawl was merged, oldest first.

    ``pairs`` holds ``crawl, src_domain, dst_domain``.  Crawls merged by an earlier run are read
    back.  One that comes between two merged ones, or whose pairs changed, is merged together
    with all later ones.
    """
    version, result = None, None
    for crawl in sorted(crawls):
        version = graph.merge(crawl, pairs.where(F.col("crawl") == crawl), version)
        rows = graph.vertices(version).select(F.lit(crawl).alias("crawl"), "id", "name",
                                              F.element_at("labels", -1).alias("label"))
        result = rows if result is None else result.union(rows)
    if result is None:
        return graph.spark.createDataFrame([], "crawl string, id string, name string, label string")
    return result
