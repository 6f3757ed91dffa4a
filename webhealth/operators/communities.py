"""Community statistics over a label assignment ``communities(id, name, label)``.

Sizes are always computed with ``count`` (partial aggregation), never from
member arrays.  Member arrays are built only for the groups export and for
the few communities a top-k asks for.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webhealth.operators import util

BUCKETS = ((1, "1", 1, 1), (2, "2-5", 2, 5), (3, "6-10", 6, 10), (4, "11-20", 11, 20),
           (5, "21-50", 21, 50), (6, "51+", 51, None))


def community_sizes(communities: DataFrame) -> DataFrame:
    """``label, size``: members per label."""
    return communities.groupBy("label").agg(F.count("*").alias("size"))


def _members(communities: DataFrame) -> DataFrame:
    sorted_members = F.sort_array(F.collect_list(F.struct("name", "id")))
    return (communities.groupBy("label")
            .agg(F.count("*").alias("size"), sorted_members.alias("_m"))
            .select("label", "size",
                    F.transform("_m", lambda m: F.struct(m["id"].alias("id"),
                                                         m["name"].alias("name")))
                    .alias("members")))


def community_groups(communities: DataFrame) -> DataFrame:
    """``label, size, members`` with members sorted by name, largest first.

    A group is one record by definition, so this is an export format; the
    statistics below never build it.
    """
    return _members(communities).orderBy(F.desc("size"), F.asc("label"))


def size_frequency(sizes: DataFrame) -> DataFrame:
    """Communities of each exact size, ascending."""
    return (sizes.groupBy("size").agg(F.count("*").alias("n_communities"))
            .select(F.col("size").cast("bigint"), "n_communities").orderBy("size"))


def size_bucket() -> F.Column:
    """Bucket number 1-6 of a size; null for size 0."""
    expr = None
    for bucket, _, lo, hi in BUCKETS:
        cond = (F.col("size") >= lo) if hi is None else F.col("size").between(lo, hi)
        expr = F.when(cond, F.lit(bucket)) if expr is None else expr.when(cond, F.lit(bucket))
    return expr


def size_range() -> F.Column:
    expr = None
    for bucket, text, _, _ in BUCKETS:
        cond = F.col("bucket") == bucket
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr


def size_histogram(sizes: DataFrame) -> DataFrame:
    """Communities (not sites) per size bucket; empty buckets give no row."""
    return (sizes.select(size_bucket().alias("bucket")).where(F.col("bucket").isNotNull())
            .groupBy("bucket").agg(F.count("*").alias("n_communities"))
            .select(F.col("bucket").cast("int"), size_range().alias("size_range"), "n_communities")
            .orderBy("bucket"))


def size_summary(sizes: DataFrame) -> DataFrame:
    """One row: count, largest, mean and median size, and the singleton share.

    The exact median keeps one counter per distinct size, which stays small
    however many communities there are.
    """
    return sizes.agg(
        F.count("*").alias("n_communities"),
        F.max("size").cast("bigint").alias("max_size"),
        F.avg("size").cast("double").alias("mean_size"),
        F.median("size").cast("double").alias("median_size"),
        (F.count_if(F.col("size") == 1) / F.count("*")).cast("double").alias("singleton_share"))


def largest_community(sizes: DataFrame) -> DataFrame:
    """The largest community, ties to the smallest label."""
    return sizes.orderBy(F.desc("size"), F.asc("label")).limit(1).select("label", "size")


def top_communities(communities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest communities with their members, ranked from 1.

    The top-``k`` labels are chosen from counts; members are gathered only for
    those ``k`` labels.
    """
    order = [F.desc("size"), F.asc("label")]
    top = util.top_k(community_sizes(communities), k, order, "rank")
    chosen = communities.join(F.broadcast(top.select("label")), "label", "left_semi")
    return (top.join(_members(chosen).drop("size"), "label")
            .select("rank", "label", "size", "members").orderBy("rank"))


def community_subgraph(edges: DataFrame, communities: DataFrame,
                       labels: list[str] | None = None) -> DataFrame:
    """Edges whose two ends share a community: ``label, src, dst``."""
    ends = communities.select("id", "label")
    if labels is not None:
        ends = ends.where(F.col("label").isin(list(labels)))
    src = ends.select(F.col("id").alias("src"), F.col("label").alias("label"))
    dst = ends.select(F.col("id").alias("dst"), F.col("label").alias("dst_label"))
    return (edges.join(src, "src").join(dst, "dst")
            .where(F.col("label") == F.col("dst_label"))
            .select("label", "src", "dst"))


def community_hubs(edges: DataFrame, communities: DataFrame, k: int = 10) -> DataFrame:
    """The member with most in-community links of each of the ``k`` largest communities."""
    order = [F.desc("size"), F.asc("label")]
    top = util.top_k(community_sizes(communities), k, order, "rank").select("label", "size")
    members = communities.join(F.broadcast(top.select("label")), "label", "left_semi")
    sub = community_subgraph(edges, members)
    degree = (sub.select(F.explode(F.array("src", "dst")).alias("id"))
              .groupBy("id").agg(F.count("*").alias("degree")))
    scored = (members.join(degree, "id", "left")
              .select("label", "name", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")))
    hubs = scored.groupBy("label").agg(
        F.min_by(F.struct("name", "degree"),
                 F.struct((-F.col("degree")).alias("neg"), F.col("name"))).alias("hub"))
    return (top.join(hubs, "label")
            .select("label", "size", F.col("hub.name").alias("hub"), F.col("hub.degree").alias("degree"))
            .orderBy(*order))


def community_targets(communities: DataFrame, labels: list[str]) -> DataFrame:
    """Domains of the chosen communities, for targeted probing."""
    return (communities.where(F.col("label").isin(sorted(set(labels))))
            .select("name", "label"))


def community_nodes(status: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Plot-ready nodes: colour by liveness, evenly placed on a unit circle.

    Members are numbered in name order within their community by a
    range-partitioned index, so even a giant community is numbered in
    parallel.
    """
    chosen = status if labels is None else status.where(F.col("label").isin(list(labels)))
    colour = (F.when(F.col("is_alive"), "green").when(~F.col("is_alive"), "red")
              .otherwise("grey"))
    nodes = chosen.select("label", "name", colour.alias("color"))
    indexed = util.index_within_group(nodes, "label", "name", "i")
    sizes = nodes.groupBy("label").agg(F.count("*").alias("n"))
    angle = F.lit(2 * math.pi) * F.col("i") / F.col("n")
    return (indexed.join(sizes, "label")
            .select("label", "name", "color", F.cos(angle).alias("x"), F.sin(angle).alias("y")))


def label_number(label: F.Column | str = "label") -> F.Column:
    """The integer value of a label's first 15 hex digits (fits a signed long)."""
    col = F.col(label) if isinstance(label, str) else label
    return F.conv(F.substring(col, 1, 15), 16, 10).cast("bigint")


def communities_export(communities: DataFrame) -> DataFrame:
    """``id, name, label_num``: the assignment with numeric labels."""
    return communities.select("id", "name", label_number("label").alias("label_num"))


def community_pagerank(communities: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per community: size, total rank and its top-ranked member."""
    joined = communities.select("id", "label", "name").join(ranks.select("id", "rank"), "id")
    top = F.min_by(F.struct("name", "rank"), F.struct((-F.col("rank")).alias("neg"), F.col("name")))
    return (joined.groupBy("label")
            .agg(F.count("*").alias("size"), F.sum("rank").alias("rank_sum"), top.alias("top"))
            .select("label", "size", "rank_sum", F.col("top.name").alias("top_name"),
                    F.col("top.rank").alias("top_rank")))


def approx_size_quantiles(sizes: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate size quantiles (values that occur), rank error ~1/accuracy."""
    qs = [float(q) for q in qs]
    est = sizes.agg(F.percentile_approx("size", qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "size_q")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("size_q").cast("bigint"))


def stratified_sample(communities: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Up to ``k`` random members of every community: ``label, name``.

    A seeded hash of the id orders each community's members; the ``k``
    smallest win, so every member can be chosen, results repeat for a seed,
    and a community of at most ``k`` members is taken whole.
    """
    keyed = communities.select("label", "name",
                               F.xxhash64(F.lit(int(seed)), F.col("id")).alias("_key"),
                               "id")
    keyed = keyed.withColumn("_key", F.struct("_key", "id"))
    return util.smallest_per_group(keyed, "label", "_key", int(k)).select("label", "name")


def community_purity(current: DataFrame, previous: DataFrame) -> DataFrame:
    """How much of the previous community structure a new assignment keeps.

    Over the vertices (``name``) present in both assignments: ``n_common``,
    ``n_communities`` (current communities among them) and ``purity``, the
    share of common vertices that sit with the largest group of their
    current community that also shared one previous community.  1.0 means
    no community was split or merged from the old ones.  Two partially
    aggregated groupings; no member pairs are formed.
    """
    both = (current.select("name", F.col("label").alias("cur"))
            .join(previous.select("name", F.col("label").alias("prev")), "name"))
    overlap = both.groupBy("cur", "prev").agg(F.count("*").alias("n"))
    best = overlap.groupBy("cur").agg(F.max("n").alias("kept"), F.sum("n").alias("size"))
    return best.agg(
        F.sum("size").cast("bigint").alias("n_common"),
        F.count("*").alias("n_communities"),
        F.try_divide(F.sum("kept").cast("double"), F.sum("size")).alias("purity"))
