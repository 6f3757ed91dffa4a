"""Community health: liveness verdicts joined to communities and PageRank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webhealth.operators import util

HEALTH_COLUMNS = ("label", "size", "n_probed", "n_alive", "n_dead", "coverage", "health")


def site_status(communities: DataFrame, final: DataFrame, campaign: str = "2021-04") -> DataFrame:
    """Each vertex with its verdict in ``campaign`` for exactly its name (null if none).

    The verdict table has one row per (campaign, name), so the left join
    never repeats a vertex.
    """
    verdicts = final.where(F.col("campaign") == campaign).select("name", "is_alive")
    return communities.select("id", "name", "label").join(verdicts, "name", "left") \
        .select("id", "name", "label", "is_alive")


def community_health(status: DataFrame) -> DataFrame:
    """Per community: members, probed, alive and dead counts, coverage and health.

    ``health = n_alive / n_probed`` (null when nothing was probed) and
    ``coverage = n_probed / size``.
    """
    agg = status.groupBy("label").agg(
        F.count("*").alias("size"),
        F.count("is_alive").alias("n_probed"),
        F.count_if(F.col("is_alive")).alias("n_alive"),
        F.count_if(~F.col("is_alive")).alias("n_dead"))
    return agg.select(
        "label", "size", "n_probed", "n_alive", "n_dead",
        (F.col("n_probed") / F.col("size")).cast("double").alias("coverage"),
        F.try_divide(F.col("n_alive").cast("double"),
                     F.when(F.col("n_probed") > 0, F.col("n_probed"))).alias("health"))


def dead_communities(health: DataFrame, min_size: int = 5, min_dead_share: float = 0.8,
                     min_coverage: float = 0.8) -> DataFrame:
    """Communities made up largely of dead sites (all limits inclusive)."""
    dead_share = F.try_divide(F.col("n_dead").cast("double"), F.col("n_probed"))
    return health.where(
        (F.col("size") >= min_size)
        & (F.col("coverage") >= F.lit(float(min_coverage)))
        & (F.col("n_probed") > 0)
        & (dead_share >= F.lit(float(min_dead_share)))
    ).select(*HEALTH_COLUMNS)


def dead_community_sites(dead: DataFrame, status: DataFrame, ranks: DataFrame) -> DataFrame:
    """Every site of a dead community with its liveness and PageRank."""
    members = status.join(dead.select("label"), "label", "left_semi")
    return (members.join(ranks.select("id", "rank"), "id", "left")
            .select("name", "label", "is_alive", "rank"))


def rank_band() -> Column:
    """The band of a ``rank``: each holds ranks up to twice those of the one below."""
    return F.floor(F.log2(F.round("rank", 6))).cast("int").alias("band")


def liveness_by_rank(ranks: DataFrame, status: DataFrame) -> DataFrame:
    """Alive share per band ``floor(log2(round(rank, 6)))`` of PageRank."""
    joined = ranks.select("id", rank_band()).join(status.select("id", "is_alive"), "id")
    out = joined.groupBy("band").agg(
        F.count("*").alias("n_vertices"),
        F.count("is_alive").alias("n_probed"),
        F.count_if(F.col("is_alive")).alias("n_alive"))
    return out.withColumn(
        "alive_share",
        F.try_divide(F.col("n_alive").cast("double"), F.when(F.col("n_probed") > 0, F.col("n_probed")))
    ).orderBy("band")


def community_health_trend(first: DataFrame, last: DataFrame) -> DataFrame:
    """Health in the first and the last campaign for communities probed in both."""
    a = first.where(F.col("n_probed") > 0).select("label", "size",
                                                  F.col("health").alias("health_first"))
    b = last.where(F.col("n_probed") > 0).select("label", F.col("health").alias("health_last"),
                                                 F.col("n_probed").alias("n_probed_last"))
    return a.join(b, "label").select(
        "label", "size", "health_first", "health_last", "n_probed_last",
        (F.col("health_last") - F.col("health_first")).alias("delta"))


def top_ranked_sites(ranks: DataFrame, status: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-ranked sites with their community and liveness."""
    order = [F.desc("rank"), F.asc("name")]
    top = util.top_k(ranks.select("id", "name", "rank"), k, order, "position")
    return (top.join(status.select("id", "label", "is_alive"), "id", "left")
            .select("position", "name", "rank", "label", "is_alive").orderBy("position"))


def dead_site_inlinks(external: DataFrame, dead_sites: DataFrame) -> DataFrame:
    """Per crawl, links from sites outside dead communities into dead ones.

    These are the links a search service would demote or drop once a
    community is known to be dead: ``n_links`` links on ``n_pages`` pages
    from ``n_linking_domains`` domains, reaching ``n_dead_targets`` dead sites.
    """
    dead = dead_sites.select("name").distinct()
    into_dead = external.join(dead.select(F.col("name").alias("dst_domain")), "dst_domain",
                              "left_semi")
    from_alive = into_dead.join(dead.select(F.col("name").alias("src_domain")), "src_domain",
                                "left_anti")
    return from_alive.groupBy("crawl").agg(
        F.count("*").alias("n_links"),
        F.count_distinct("record_id").alias("n_pages"),
        F.count_distinct("src_domain").alias("n_linking_domains"),
        F.count_distinct("dst_domain").alias("n_dead_targets"))


def deciding_probe_targets(status: DataFrame, min_size: int = 5,
                           dead_percent: int = 80) -> DataFrame:
    """Unprobed members of communities whose fate still depends on them.

    A community counts as dead once ``dead_percent`` of all its members are.
    It is undecided while it has fewer dead members than that, but could get
    there if all unprobed ones turned out dead.  ``n_needed`` is the fewest
    further dead verdicts that would do.  Whole numbers keep the limit exact.
    """
    needed = F.floor((F.col("size") * dead_percent + 99) / 100)
    undecided = (status.groupBy("label").agg(
        F.count("*").alias("size"), F.count_if(~F.col("is_alive")).alias("n_dead"),
        F.count_if(F.col("is_alive").isNull()).alias("n_unprobed"))
        .withColumn("n_needed", needed - F.col("n_dead"))
        .where((F.col("size") >= min_size) & (F.col("n_needed") > 0)
               & (F.col("n_needed") <= F.col("n_unprobed"))))
    return (status.where(F.col("is_alive").isNull()).join(undecided, "label")
            .select("name", "label", "n_unprobed", "n_needed"))


def dead_community_profile(dead: DataFrame, status: DataFrame, outcomes: DataFrame,
                           captures: DataFrame) -> DataFrame:
    """How each dead community died: one row per community of ``dead``.

    ``outcomes`` has each probed site's last outcome (``name, outcome``) and
    ``captures`` the servers and dates at which sites were seen (``name,
    ip_address, captured_at``).  The main outcome is the most frequent among
    the dead sites, ties to the smallest text.
    """
    members = status.join(dead.select("label"), "label", "left_semi").select("name", "label", "is_alive")
    main = (members.where(~F.col("is_alive")).join(outcomes, "name")
            .groupBy("label", "outcome").agg(F.count("*").alias("n"))
            .groupBy("label").agg(F.min(F.struct((-F.col("n")).alias("neg"), "outcome")).alias("main")))
    seen = (captures.join(members, "name").groupBy("label")
            .agg(F.count_distinct("name").alias("n_captured"),
                 F.count_distinct("ip_address").alias("n_servers"),
                 F.max("captured_at").alias("last_captured_at")))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return (dead.select("label", "size", "n_dead").join(main, "label", "left").join(seen, "label", "left")
            .select("label", "size", "n_dead", F.col("main.outcome").alias("main_outcome"),
                    (-F.col("main.neg")).alias("n_main_outcome"), count("n_captured"),
                    count("n_servers"), "last_captured_at"))
