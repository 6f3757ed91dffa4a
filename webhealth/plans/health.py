"""Health jobs: liveness verdicts joined to communities and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webhealth.functions.urls import host_of
from webhealth.operators import communities as C
from webhealth.operators import domains as D
from webhealth.operators import health as HL
from webhealth.operators.graph import hit_risk
from webhealth.operators.liveness import FIRST_CAMPAIGN, last_outcomes
from webhealth.operators.redirects import redirect_ends, redirects, with_sites
from webhealth.operators.survival import lifetimes
from webhealth.operators.survival import site_survival as survival_by_band
from webhealth.operators.util import materialize, shuffled_joins
from webhealth.plans.context import Pipeline

LAST_CAMPAIGN = "2021-10"


def site_status(spark: SparkSession, data_dir: str, campaign: str = FIRST_CAMPAIGN) -> DataFrame:
    return Pipeline(spark, data_dir).status(campaign)


def community_health(spark: SparkSession, data_dir: str, campaign: str = FIRST_CAMPAIGN) -> DataFrame:
    return Pipeline(spark, data_dir).health(campaign)


def dead_communities(spark: SparkSession, data_dir: str, campaign: str = FIRST_CAMPAIGN,
                     min_size: int = 5, min_dead_share: float = 0.8,
                     min_coverage: float = 0.8) -> DataFrame:
    """The headline job: communities whose sites are largely dead."""
    return Pipeline(spark, data_dir).dead(campaign, min_size=min_size,
                                          min_dead_share=min_dead_share,
                                          min_coverage=min_coverage)


def dead_community_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return HL.dead_community_sites(p.dead(), p.status(), p.ranks)


def liveness_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return HL.liveness_by_rank(p.ranks, p.status())


def community_health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return HL.community_health_trend(p.health(FIRST_CAMPAIGN), p.health(LAST_CAMPAIGN))


def top_ranked_sites(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return HL.top_ranked_sites(p.ranks, p.status(), k=k)


def community_nodes(spark: SparkSession, data_dir: str,
                    labels: list[str] | None = None) -> DataFrame:
    return C.community_nodes(Pipeline(spark, data_dir).status(), labels)


def dead_site_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links per crawl that still point from live parts of the web into dead communities."""
    p = Pipeline(spark, data_dir)
    external = D.external_pairs(p.link_pairs)
    dead_sites = p.status().join(p.dead().select("label"), "label", "left_semi")
    return HL.dead_site_inlinks(external, dead_sites)


def deciding_probe_targets(spark: SparkSession, data_dir: str,
                           campaign: str = LAST_CAMPAIGN) -> DataFrame:
    """Where to probe next: sites that decide whether their community is dead."""
    return HL.deciding_probe_targets(Pipeline(spark, data_dir).status(campaign))


def dead_community_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure kind, servers and last capture of each dead community.

    Captures come from the stored index, so no payload is read.
    """
    p = Pipeline(spark, data_dir)
    hosts = p.index.select(host_of("url").alias("host"), "ip_address", F.col("ts").alias("captured_at"))
    seen = hosts.groupBy("host", "ip_address").agg(F.max("captured_at").alias("captured_at"))
    captures = D.with_apex(seen, "host", "name", D.apex_lookup(hosts.select("host"), p.rules))
    return HL.dead_community_profile(p.dead(), p.status(), last_outcomes(p.attempts, FIRST_CAMPAIGN),
                                     captures)


def dead_end_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's chance to lead a visitor into a dead community within ten clicks."""
    p = Pipeline(spark, data_dir)
    dead_sites = p.communities.join(p.dead().select("label"), "label", "left_semi")
    return hit_risk(p.graph, dead_sites).withColumnRenamed("is_target", "in_dead_community")


def redirect_targets(spark: SparkSession, data_dir: str, campaign: str = FIRST_CAMPAIGN) -> DataFrame:
    """Where each redirecting URL ends, and whether its old and new site are alive."""
    p = Pipeline(spark, data_dir)
    ends = materialize(redirect_ends(redirects(p.records))
                       .withColumns({"url_host": host_of("url"), "final_host": host_of("final_url")}))
    hosts = ends.select(F.explode(F.array("url_host", "final_host")).alias("host"))
    verdicts = p.final.where(F.col("campaign") == campaign)
    return with_sites(ends, D.apex_lookup(hosts, p.rules), verdicts)


def site_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of sites still alive after each 30 days from their first capture, by importance."""
    p = Pipeline(spark, data_dir)
    hosts = (p.index.select(host_of("url").alias("host"), "ts").groupBy("host")
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last")))
    captures = D.with_apex(hosts, "host", "name", D.apex_lookup(hosts, p.rules)).select(
        "name", F.explode(F.array("first", "last")).alias("ts"))
    verdicts = p.final.select("name", "is_alive", F.col("last_probed_at").alias("ts"))
    lives = p.ranks.select("name", HL.rank_band()).join(lifetimes(captures, verdicts), "name")
    with shuffled_joins(spark):
        lives = materialize(lives.select("band", "a", "b"))
    return survival_by_band(lives)
