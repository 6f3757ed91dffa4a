"""Graph and community jobs over the crawl's domain graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webhealth.operators import communities as C
from webhealth.operators import domains as D
from webhealth.operators import graph as G
from webhealth.operators import records as R
from webhealth.operators.bow_tie import bow_tie as parts_of_bow_tie
from webhealth.operators.centrality import harmonic_centrality
from webhealth.operators.cohesion import community_cohesion as cohesion
from webhealth.operators.growing import GrowingGraph
from webhealth.operators.growing import communities_by_crawl as merged_by_crawl
from webhealth.operators.mirrors import mirror_sites as sites_with_mirrors
from webhealth.operators.modularity import modularity_communities as merged_communities
from webhealth.operators.topics import community_topics as telling_words
from webhealth.operators.util import materialize, top_k
from webhealth.plans.context import Pipeline
from webhealth.session import input_key, work_path
from webhealth.sources import tables


def export_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the export ``name`` of the crawl in ``data_dir`` is written."""
    return work_path(spark, "exports", input_key(data_dir), name)


def vertices_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex list sorted by name, also written as CSV ``id,name``."""
    vertices = G.sorted_vertices(Pipeline(spark, data_dir).graph.vertices)
    tables.write_vertices(vertices, export_path(spark, data_dir, "vertices"))
    return vertices


def edges_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge list of vertex ids, also written as CSV ``src,dst``."""
    edges = Pipeline(spark, data_dir).graph.edges
    tables.write_edges(edges, export_path(spark, data_dir, "edges"))
    return edges


def label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).communities


def label_propagation_dev(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir, lpa_rounds=1).communities


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities that no merge would improve, at least as modular as those of label propagation."""
    p = Pipeline(spark, data_dir)
    return merged_communities(p.graph, p.communities)


def central_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sites lead to each site, and by how few clicks, both estimated."""
    return harmonic_centrality(Pipeline(spark, data_dir).graph)


def bow_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sites are in the core of the link graph, lead to it, or can be reached from it."""
    return parts_of_bow_tie(Pipeline(spark, data_dir).graph)


def community_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, triangles and clustering of each community."""
    p = Pipeline(spark, data_dir)
    return cohesion(C.community_subgraph(p.graph.edges, p.communities), p.communities)


def community_topics(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The words that set each community's sites apart from all others."""
    p = Pipeline(spark, data_dir)
    return telling_words(p.site_texts, p.communities, k)


def mirror_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites whose pages are nearly those of another site."""
    return sites_with_mirrors(Pipeline(spark, data_dir).site_texts)


def pairs_by_crawl(p: Pipeline) -> DataFrame:
    """``crawl, src_domain, dst_domain``: the distinct links between sites in each crawl."""
    return materialize(D.external_pairs(D.domain_pairs(p.crawl_host_pairs, p.apex))
                       .select("crawl", "src_domain", "dst_domain").distinct())


def communities_by_crawl(spark: SparkSession, data_dir: str, rounds: int = 5) -> DataFrame:
    """Communities of all links known after each crawl; only crawls not merged before are computed."""
    p = Pipeline(spark, data_dir)
    crawls = [r["crawl"] for r in R.html_entries(p.index).select("crawl").distinct().collect()]
    graph = GrowingGraph(spark, work_path(spark, "growing", input_key(data_dir)), rounds)
    return merged_by_crawl(graph, crawls, pairs_by_crawl(p))


def lpa_round_changes(spark: SparkSession, data_dir: str, rounds: int = 5) -> DataFrame:
    """Labels changed and labels left after each round, without stopping early."""
    trace: list = []
    G.label_propagation(Pipeline(spark, data_dir).graph, max_iter=rounds, stop_early=False,
                        trace=trace)
    return spark.createDataFrame(trace, "round int, n_changed bigint, n_labels bigint")


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).ranks


def community_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.community_sizes(Pipeline(spark, data_dir).communities)


def community_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups largest first, also written as JSON lines."""
    groups = C.community_groups(Pipeline(spark, data_dir).communities)
    tables.write_groups(groups, export_path(spark, data_dir, "groups"))
    return groups


def size_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.size_frequency(C.community_sizes(Pipeline(spark, data_dir).communities))


def size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.size_histogram(C.community_sizes(Pipeline(spark, data_dir).communities))


def size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.size_summary(C.community_sizes(Pipeline(spark, data_dir).communities))


def largest_community(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.largest_community(C.community_sizes(Pipeline(spark, data_dir).communities))


def top_communities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return C.top_communities(Pipeline(spark, data_dir).communities, k=k)


def community_subgraph(spark: SparkSession, data_dir: str,
                       labels: list[str] | None = None) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return C.community_subgraph(p.graph.edges, p.communities, labels)


def community_hubs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return C.community_hubs(p.graph.edges, p.communities, k=k)


def largest_labels(communities: DataFrame, k: int) -> list[str]:
    """Labels of the ``k`` largest communities (a bounded list for the driver)."""
    top = top_k(C.community_sizes(communities), k, [F.desc("size"), F.asc("label")], "rank")
    return [r["label"] for r in top.select("label").collect()]


def community_targets(spark: SparkSession, data_dir: str,
                      labels: list[str] | None = None) -> DataFrame:
    """Domains of chosen communities; by default the ten largest."""
    communities = Pipeline(spark, data_dir).communities
    if labels is None:
        labels = largest_labels(communities, 10)
    return C.community_targets(communities, labels)


def communities_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignment with numeric labels, also written as CSV ``id,name,label``."""
    out = C.communities_export(Pipeline(spark, data_dir).communities)
    tables.write_communities(out, export_path(spark, data_dir, "communities"))
    return out


def community_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return C.community_pagerank(p.communities, p.ranks)


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.approx_size_quantiles(C.community_sizes(Pipeline(spark, data_dir).communities))


def stratified_probe_sample(spark: SparkSession, data_dir: str, k: int = 5,
                            seed: int = 42) -> DataFrame:
    return C.stratified_sample(Pipeline(spark, data_dir).communities, k=k, seed=seed)


def community_stability(spark: SparkSession, data_dir: str, rounds: int = 5) -> DataFrame:
    """Community purity of each crawl's graph against the previous crawl's.

    Each crawl's own links give its domain graph.  All crawl graphs run
    through one label propagation together: a vertex id is ``crawl/`` plus
    the SHA-1 of the name, so the graphs stay disconnected and, sharing a
    prefix within a crawl, keep the tie-break order of separate runs.
    Consecutive crawls (by id) are then compared with the purity measure of
    ``community_purity``, all crawl pairs in one grouped aggregation.
    """
    from webhealth.functions.urls import sha1_hex

    p = Pipeline(spark, data_dir)
    crawl_pairs = pairs_by_crawl(p)

    def vid(name_col: str):
        return F.concat(F.col("crawl"), F.lit("/"), sha1_hex(name_col))

    names = crawl_pairs.select("crawl", F.explode(F.array("src_domain", "dst_domain"))
                               .alias("name")).distinct()
    graph = G.Graph(names.select(vid("name").alias("id"), "name"),
                    crawl_pairs.select(vid("src_domain").alias("src"), vid("dst_domain").alias("dst")))
    labelled = G.label_propagation(graph, max_iter=rounds).select(
        F.substring_index("id", "/", 1).alias("crawl"), "name", "label")
    crawls = sorted(r["crawl"] for r in names.select("crawl").distinct().collect())
    order = spark.createDataFrame(list(zip(crawls[1:], crawls[:-1])),
                                  "crawl string, prev_crawl string")
    current = labelled.join(F.broadcast(order), "crawl").select(
        "crawl", "prev_crawl", "name", F.col("label").alias("cur"))
    previous = labelled.select(F.col("crawl").alias("prev_crawl"), "name",
                               F.col("label").alias("prev"))
    overlap = (current.join(previous, ["prev_crawl", "name"])
               .groupBy("crawl", "prev_crawl", "cur", "prev").agg(F.count("*").alias("n")))
    best = overlap.groupBy("crawl", "prev_crawl", "cur").agg(F.max("n").alias("kept"),
                                                            F.sum("n").alias("size"))
    return (best.groupBy("crawl", "prev_crawl")
            .agg(F.sum("size").cast("bigint").alias("n_common"),
                 F.count("*").alias("n_communities"),
                 F.try_divide(F.sum("kept").cast("double"), F.sum("size")).alias("purity"))
            .orderBy("crawl"))
