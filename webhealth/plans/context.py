"""The stages of the crawl and liveness pipelines over one data directory.

``Pipeline`` builds each stage lazily and at most once per instance, so a
job that needs communities and PageRank decodes the crawl once.  Stages
that later work reads many times are checkpointed to the shared folder: the
distinct host and domain pairs of the links, every label-propagation round and
every PageRank round.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webhealth.functions.urls import host_of
from webhealth.operators import domains as D
from webhealth.operators import graph as G
from webhealth.operators import health as HL
from webhealth.operators import liveness as L
from webhealth.operators import pages as P
from webhealth.operators import records as R
from webhealth.operators.util import broadcast_if_small, materialize, shuffled_joins
from webhealth.plans.index import current_index
from webhealth.sources import store, tables
from webhealth.sources.suffix_list import bundled_rule_lines

#: Hosts with their sites that are broadcast to the pages (about 100 bytes each).
MAX_BROADCAST_HOSTS = 500_000

# Materialised stages shared by the jobs of one Spark application: a stage
# built from the same input files (same paths, sizes and modification
# times) with the same parameters is read back instead of rebuilt.  The
# stages live in the shared checkpoint folder, not in memory.
_SHARED_STAGES: dict[tuple, DataFrame] = {}


class Pipeline:
    """Lazily built stages over the tables of ``data_dir``."""

    # The input tables the crawl stages are built from.
    crawl_inputs = ("warc_records", "suffix_rules")

    def __init__(self, spark: SparkSession, data_dir: str, lpa_rounds: int = 5,
                 pagerank_rounds: int = 10):
        self.spark = spark
        self.data_dir = data_dir
        self.lpa_rounds = lpa_rounds
        self.pagerank_rounds = pagerank_rounds

    def _shared(self, stage: str, inputs: tuple[str, ...], params: tuple, build):
        """A materialised stage, reused across jobs while its inputs are unchanged."""
        key = (self.spark.sparkContext.applicationId, stage, params,
               tuple(store.signature(self.spark, tables.table_path(self.data_dir, t))
                     for t in inputs))
        if key not in _SHARED_STAGES:
            with shuffled_joins(self.spark):
                _SHARED_STAGES[key] = build()
        return _SHARED_STAGES[key]

    # --- inputs --------------------------------------------------------
    @cached_property
    def records(self) -> DataFrame:
        return tables.warc_records(self.spark, self.data_dir)

    @cached_property
    def rules(self) -> DataFrame:
        """Suffix rules of the data folder, or the list bundled with PySpark."""
        path = tables.table_path(self.data_dir, "suffix_rules")
        if store.exists(self.spark, path):
            lines = tables.suffix_rules(self.spark, self.data_dir)
        else:
            lines = bundled_rule_lines(self.spark)
        return D.parse_suffix_rules(lines)

    @cached_property
    def attempts(self) -> DataFrame:
        return tables.probe_attempts(self.spark, self.data_dir)

    # --- crawl ---------------------------------------------------------
    @cached_property
    def pages(self) -> DataFrame:
        """Distinct decoded HTML pages."""
        return P.decode_pages(self.records)

    @cached_property
    def page_copies(self) -> DataFrame:
        """Decoded pages with repeated records still present (for set-valued results)."""
        return P.decode_pages(self.records, distinct=False)

    @cached_property
    def links(self) -> DataFrame:
        """Links of every page copy with their hosts, extracted where they are read."""
        return P.link_hosts(P.extract_links(self.page_copies))

    @cached_property
    def distinct_links(self) -> DataFrame:
        """One row per (record_id, pos); copies of a record give identical links."""
        return self.links.distinct()

    @cached_property
    def apex(self) -> DataFrame:
        """Apex lookup for every host of a page URL or href, stored as both ends of a link need it."""
        def build():
            return materialize(D.link_apex_table(self.crawl_host_pairs, self.rules))
        return self._shared("apex", self.crawl_inputs, (), build)

    @cached_property
    def crawl_host_pairs(self) -> DataFrame:
        """Distinct ``crawl, src_host, dst_host`` of all links: all that the graph needs of them."""
        def build():
            return materialize(self.links.select("crawl", "src_host", "dst_host").distinct())
        return self._shared("host_pairs", self.crawl_inputs, (), build)

    @cached_property
    def host_pairs(self) -> DataFrame:
        """Distinct (page host, link host) pairs: the links with repetition folded away.

        A partially aggregated ``distinct`` collapses the many links between
        the same two hosts inside each task, so the apex joins that follow
        see one row per host pair instead of one per link.
        """
        return (self.crawl_host_pairs.select("src_host", "dst_host")
                .where(F.col("src_host").isNotNull() & F.col("dst_host").isNotNull())
                .distinct())

    @cached_property
    def pair_domains(self) -> DataFrame:
        """Apex domains of each distinct host pair (both ends resolved)."""
        return D.host_pair_domains(self.host_pairs, self.apex)

    @cached_property
    def link_pairs(self) -> DataFrame:
        """One row per link (record_id, pos) whose two ends have an apex domain."""
        return D.link_domain_pairs(self.distinct_links, self.pair_domains)

    @cached_property
    def pairs(self) -> DataFrame:
        """Distinct external domain pairs, materialised."""
        def build():
            return materialize(D.distinct_pairs(D.external_pairs(self.pair_domains)))
        return self._shared("pairs", self.crawl_inputs, (), build)

    @cached_property
    def graph(self) -> G.Graph:
        return G.build_graph(self.pairs)

    @cached_property
    def communities(self) -> DataFrame:
        return self._shared(
            "communities", self.crawl_inputs, (self.lpa_rounds,),
            lambda: materialize(G.label_propagation(self.graph, max_iter=self.lpa_rounds)))

    @cached_property
    def ranks(self) -> DataFrame:
        return self._shared(
            "ranks", self.crawl_inputs, (self.pagerank_rounds,),
            lambda: materialize(G.pagerank(self.graph, max_iter=self.pagerank_rounds)))

    @cached_property
    def index(self) -> DataFrame:
        """The stored response index of the records."""
        return current_index(self.spark, self.data_dir)

    @cached_property
    def crawled(self) -> DataFrame:
        """``crawl, name``: apex domains of crawled page URLs, found without the payloads.

        Materialised, as reports compare the crawls with one another.
        """
        def build():
            pages = R.html_entries(self.index).select("crawl", "url")
            hosts = pages.select(host_of("url").alias("host"))
            return materialize(D.crawled_domains(pages, D.apex_lookup(hosts, self.rules)))
        return self._shared("crawled", self.crawl_inputs, (), build)

    @cached_property
    def site_texts(self) -> DataFrame:
        """``name, text``: the visible text of each page with the site it belongs to.

        Copies of a record are still present.
        """
        hosts = self.index.select(host_of("url").alias("host")).distinct()
        sites = broadcast_if_small(D.apex_lookup(hosts, self.rules).where("apex is not null"), MAX_BROADCAST_HOSTS)
        texts = P.page_text(self.page_copies).select(host_of("url").alias("host"), "text")
        return texts.join(sites, "host").select(F.col("apex").alias("name"), "text")

    # --- liveness ------------------------------------------------------
    @cached_property
    def classified(self) -> DataFrame:
        return L.classify_attempts(self.attempts)

    @cached_property
    def final(self) -> DataFrame:
        return L.final_liveness(self.classified)

    def status(self, campaign: str = L.FIRST_CAMPAIGN) -> DataFrame:
        return HL.site_status(self.communities, self.final, campaign)

    def health(self, campaign: str = L.FIRST_CAMPAIGN) -> DataFrame:
        return HL.community_health(self.status(campaign))

    def dead(self, campaign: str = L.FIRST_CAMPAIGN, **limits) -> DataFrame:
        return HL.dead_communities(self.health(campaign), **limits)

    def vertex_names(self) -> DataFrame:
        return self.graph.vertices.select("name")


def select_columns(df: DataFrame, columns: str) -> DataFrame:
    """Project and cast to a ``"name type, ..."`` column list."""
    cols = []
    for part in columns.split(","):
        name, typ = part.strip().split(" ", 1)
        cols.append(F.col(name).cast(typ.strip()).alias(name))
    return df.select(*cols)
