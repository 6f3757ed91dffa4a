"""Public-suffix rules, apex domains and the domain pairs of the link graph.

A host's registrable (apex) domain is its public suffix plus one label.  The
suffix is found by exploding each distinct host into its candidate suffix
keys and joining them to the rule table, which is broadcast after its size is
checked (a rule file has thousands of lines, not millions).  Hosts are
deduplicated first, so the lookup costs one row per host, not per link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webhealth.functions.urls import host_of, is_ip_literal
from webhealth.operators import util

BEGIN_PRIVATE = "// ===BEGIN PRIVATE DOMAINS==="
END_PRIVATE = "// ===END PRIVATE DOMAINS==="

# Broadcasting the rule table is safe up to this many rules; above it the
# lookup falls back to a shuffle join.
MAX_BROADCAST_RULES = 2_000_000


def parse_suffix_rules(lines: DataFrame) -> DataFrame:
    """Rule lines to ``rule, suffix, kind, section, n_labels, line_no``.

    Blank lines and '//' comments are skipped; the rule is the first
    whitespace-delimited token, lower-cased.  Rules between the private
    section markers are 'private', others 'icann'.  A repeated rule keeps its
    first line number.
    """
    text = F.regexp_replace("line", r"^\s+|\s+$", "")
    markers = (lines.select(
        F.collect_list(F.when(text == BEGIN_PRIVATE, F.col("line_no"))).alias("begins"),
        F.collect_list(F.when(text == END_PRIVATE, F.col("line_no"))).alias("ends"))
        .first())
    begins = F.array(*[F.lit(int(b)) for b in (markers["begins"] or [])]).cast("array<int>")
    ends = F.array(*[F.lit(int(e)) for e in (markers["ends"] or [])]).cast("array<int>")
    ln = F.col("line_no")
    opened = F.size(F.filter(begins, lambda b: b < ln))
    closed = F.size(F.filter(ends, lambda e: e < ln))
    rule = F.lower(F.regexp_extract(text, r"^(\S+)", 1))
    rules = (lines.where((text != "") & ~text.startswith("//"))
             .select(rule.alias("rule"),
                     F.when(opened > closed, "private").otherwise("icann").alias("section"),
                     ln.alias("line_no")))
    suffix = F.regexp_replace("rule", r"^!", "")
    kind = (F.when(F.col("rule").startswith("!"), "exception")
            .when(F.col("rule").startswith("*."), "wildcard").otherwise("normal"))
    return (rules.groupBy("rule", "section").agg(F.min("line_no").alias("line_no"))
            .select("rule", suffix.alias("suffix"), kind.alias("kind"), "section",
                    F.size(F.split(suffix, r"\.")).cast("int").alias("n_labels"),
                    F.col("line_no").cast("int").alias("line_no")))


def _candidates(host: F.Column) -> F.Column:
    """For each suffix of a host, the rule texts that would match it.

    With ``labels = host.split('.')`` of length n, the suffix starting at
    label i (k = n - i labels) is matched by the normal rule equal to it, by
    the wildcard rule '*.' + (suffix at i + 1), and by the exception rule
    '!' + suffix; the public suffix then has k labels, or k - 1 for an
    exception.
    """
    labels = F.split(host, r"\.")
    n = F.size(labels)

    def at(i):
        suffix = F.array_join(F.slice(labels, i + 1, n - i), ".")
        parent = F.array_join(F.slice(labels, i + 2, n - i - 1), ".")
        k = n - i
        return F.array(
            F.struct(suffix.alias("key"), k.alias("ps_len"), F.lit(False).alias("exc")),
            F.struct(F.when(i + 1 < n, F.concat(F.lit("*."), parent)).alias("key"),
                     k.alias("ps_len"), F.lit(False).alias("exc")),
            F.struct(F.concat(F.lit("!"), suffix).alias("key"), (k - 1).alias("ps_len"),
                     F.lit(True).alias("exc")))

    return F.flatten(F.transform(F.sequence(F.lit(0), n - 1), at))


def apex_lookup(hosts: DataFrame, rules: DataFrame, private: bool = True) -> DataFrame:
    """``host, apex`` for each distinct host of ``hosts.host``.

    ``apex`` is null for IP literals, hosts no rule matches, and hosts that
    are themselves a public suffix.  An exception rule overrides; otherwise
    the matching rule with most labels decides.  ``private=False`` ignores
    the private section (hosted-blog providers then count as one site).

    Hosts without a match stay in the join with the rules, so they are read and shuffled once.
    """
    if not private:
        rules = rules.where(F.col("section") != "private")
    rule_keys = rules.select(F.col("rule").alias("key"), F.lit(True).alias("is_rule")).distinct()
    rule_keys = util.broadcast_if_small(rule_keys, MAX_BROADCAST_RULES)
    distinct_hosts = (hosts.select("host").where(F.col("host").isNotNull() & (F.col("host") != ""))
                      .distinct())
    possible = F.filter(_candidates(F.col("host")), lambda c: c["key"].isNotNull())
    cands = distinct_hosts.select(
        "host", F.explode_outer(F.when(~is_ip_literal("host"), possible)).alias("c"))
    matched = cands.select("host", "c.key", "c.ps_len", "c.exc").join(rule_keys, "key", "left")
    best = (matched.groupBy("host")
            .agg(F.max(F.when(F.col("is_rule") & F.col("exc"), F.col("ps_len"))).alias("exc_len"),
                 F.max(F.when(F.col("is_rule") & ~F.col("exc"), F.col("ps_len"))).alias("rule_len"))
            .select("host", F.coalesce("exc_len", "rule_len").alias("ps_len")))
    labels = F.split(F.col("host"), r"\.")
    n = F.size(labels)
    apex = F.when(n > F.col("ps_len"),
                  F.array_join(F.slice(labels, -(F.col("ps_len") + 1), F.col("ps_len") + 1), "."))
    return best.select("host", apex.alias("apex"))


def with_apex(df: DataFrame, host_col: str, apex_col: str, apex: DataFrame) -> DataFrame:
    """Attach the apex of ``host_col`` from an ``apex_lookup`` table."""
    lookup = apex.select(F.col("host").alias(host_col), F.col("apex").alias(apex_col))
    return df.join(lookup, host_col, "left")


def link_apex_table(links: DataFrame, rules: DataFrame) -> DataFrame:
    """The apex lookup for every host seen as a page or link end."""
    hosts = (links.select(F.col("src_host").alias("host"))
             .unionByName(links.select(F.col("dst_host").alias("host"))))
    return apex_lookup(hosts, rules)


def domain_pairs(links: DataFrame, apex: DataFrame) -> DataFrame:
    """Links whose two ends have an apex: adds ``src_domain``, ``dst_domain``."""
    out = with_apex(links, "src_host", "src_domain", apex)
    out = with_apex(out, "dst_host", "dst_domain", apex)
    return out.where(F.col("src_domain").isNotNull() & F.col("dst_domain").isNotNull())


def host_pair_domains(host_pairs: DataFrame, apex: DataFrame) -> DataFrame:
    """``src_host, dst_host, src_domain, dst_domain`` for distinct host pairs with two apexes."""
    return domain_pairs(host_pairs.select("src_host", "dst_host"), apex)


def link_domain_pairs(links: DataFrame, pair_domains: DataFrame) -> DataFrame:
    """Per-link domain pairs through a host-pair lookup: one join of the links.

    Resolving domains on the distinct host pairs first means the (much
    larger) link table is shuffled once, on the pair of hosts, instead of
    once per end.
    """
    return links.join(pair_domains, ["src_host", "dst_host"])


def external_pairs(pairs: DataFrame) -> DataFrame:
    """Links that cross from one apex domain to another."""
    return pairs.where(F.col("src_domain") != F.col("dst_domain"))


def distinct_pairs(external: DataFrame) -> DataFrame:
    """Distinct directed ``(src_domain, dst_domain)``: the edge list by name."""
    return external.select("src_domain", "dst_domain").distinct()


def all_domains(pairs: DataFrame) -> DataFrame:
    """Every domain that ends some distinct pair: the vertex names."""
    return (pairs.select(F.explode(F.array("src_domain", "dst_domain")).alias("name"))
            .distinct())


def host_pair_kinds(host_pairs: DataFrame, apex: DataFrame) -> DataFrame:
    """``src_host, dst_host, kind`` for each pair of a page's host (or null) and a link's host."""
    pairs = (host_pairs.where(F.col("dst_host").isNotNull()).select("src_host", "dst_host").distinct())
    out = with_apex(with_apex(pairs, "src_host", "src_domain", apex), "dst_host", "dst_domain", apex)
    kind = (F.when(F.col("dst_domain").isNull(), "no_apex")
            .when(F.col("dst_domain") == F.col("src_domain"), "internal")
            .when(F.col("src_domain").isNull(), "no_source")
            .otherwise("external"))
    return out.select("src_host", "dst_host", kind.alias("kind"))


def link_kinds(links: DataFrame, pair_kinds: DataFrame) -> DataFrame:
    """Each link with the one kind that describes its fate on the way to the graph.

    Links are joined once, on both hosts.  Those without a host match nothing;
    they get a key per record, which no host equals, and so spread over all tasks.
    """
    keyed = links.withColumns({
        "_src": F.coalesce("src_host", F.lit("")),
        "_dst": F.coalesce("dst_host", F.concat(F.lit("/"), "record_id"))})
    kinds = pair_kinds.select(F.coalesce("src_host", F.lit("")).alias("_src"),
                              F.col("dst_host").alias("_dst"), "kind")
    return (keyed.join(kinds, ["_src", "_dst"], "left").drop("_src", "_dst")
            .withColumn("kind", F.coalesce("kind", F.lit("no_host"))))


def link_kind_counts(kinds: DataFrame) -> DataFrame:
    """Links and distinct pages per crawl and link kind."""
    return (kinds.groupBy("crawl", "kind")
            .agg(F.count("*").alias("n_links"),
                 F.count_distinct("record_id").alias("n_pages")))


def crawled_domains(pages: DataFrame, apex: DataFrame) -> DataFrame:
    """``crawl, name``: apex domains of the page URLs of each crawl."""
    return (with_apex(pages.select("crawl", host_of("url").alias("host")), "host", "name", apex)
            .where(F.col("name").isNotNull()).select("crawl", "name").distinct())


def crawl_domain_trend(crawled: DataFrame) -> DataFrame:
    """Domains per crawl, and how many appeared / vanished since the previous crawl.

    The crawl order is derived from the (few) distinct crawl ids; each domain
    is then compared with the crawl before it by a self-join on
    ``(previous crawl, name)``, so no domain list is ever collected.
    """
    crawls = crawled.select("crawl").distinct()
    order = crawls.select("crawl", F.lag("crawl").over(util.global_order("crawl")).alias("prev"))
    cur = crawled.join(order, "crawl")
    prev_names = crawled.select(F.col("crawl").alias("prev"), "name", F.lit(True).alias("was"))
    nxt = order.select(F.col("prev").alias("crawl"), F.col("crawl").alias("next_crawl")) \
        .where(F.col("crawl").isNotNull())
    gone = (crawled.join(nxt, "crawl")
            .join(crawled.select(F.col("crawl").alias("next_crawl"), "name",
                                 F.lit(True).alias("still")), ["next_crawl", "name"], "left")
            .groupBy(F.col("next_crawl").alias("crawl"))
            .agg(F.count_if(F.col("still").isNull()).alias("n_gone")))
    counts = (cur.join(prev_names, ["prev", "name"], "left")
              .groupBy("crawl", "prev")
              .agg(F.count("*").alias("n_domains"),
                   F.count_if(F.col("was").isNull()).alias("n_new")))
    return (counts.join(gone, "crawl", "left")
            .select("crawl", "n_domains",
                    F.when(F.col("prev").isNotNull(), F.col("n_new")).alias("n_new"),
                    F.when(F.col("prev").isNotNull(), F.coalesce("n_gone", F.lit(0)))
                    .cast("bigint").alias("n_gone")))


def degrees(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """``name, in_degree, out_degree`` over distinct pairs (0 when absent)."""
    ins = pairs.groupBy(F.col("dst_domain").alias("name")).agg(F.count("*").alias("in_degree"))
    outs = pairs.groupBy(F.col("src_domain").alias("name")).agg(F.count("*").alias("out_degree"))
    return (names.select("name").join(ins, "name", "left").join(outs, "name", "left")
            .select("name", F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).alias("out_degree")))


def top_inlinked_domains(pairs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` domains with most distinct linking domains, ranked from 1."""
    deg = degrees(pairs, all_domains(pairs))
    return util.top_k(deg, k, [F.desc("in_degree"), F.asc("name")], "rank") \
        .select("rank", "name", "in_degree", "out_degree")


def degree_distribution(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """Vertices per ``(direction, degree)``; each direction sums to the vertex count."""
    deg = degrees(pairs, names)
    both = deg.select(F.explode(F.array(
        F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
        F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")))).alias("d"))
    return (both.groupBy("d.direction", "d.degree").agg(F.count("*").alias("n_vertices"))
            .select("direction", F.col("degree").cast("bigint"), "n_vertices"))


def dangling_domains(pairs: DataFrame, crawled_names: DataFrame) -> DataFrame:
    """Graph domains never crawled, with their number of distinct linking domains."""
    ins = pairs.groupBy(F.col("dst_domain").alias("name")).agg(F.count("*").alias("n_in"))
    names = all_domains(pairs).join(crawled_names.select("name").distinct(), "name", "left_anti")
    return names.join(ins, "name", "left").select(
        "name", F.coalesce("n_in", F.lit(0)).cast("bigint").alias("n_in"))


def approx_distinct_domains(external_with_crawl: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct domains in each crawl's external links."""
    ends = external_with_crawl.select(
        "crawl", F.explode(F.array("src_domain", "dst_domain")).alias("name"))
    return ends.groupBy("crawl").agg(
        F.approx_count_distinct("name", rsd).cast("bigint").alias("n_domains_approx"))


def approx_top_inlinked(external: DataFrame, k: int = 20) -> DataFrame:
    """Most linked-to domains by raw link count, in one pass over the links.

    Counting is a partially aggregated ``groupBy``: each task folds its links
    into one counter per domain before the shuffle, so the pass over the
    links is single and the shuffle carries one row per (task, domain).  The
    counts are exact, which is inside any error bound; the top-``k`` is then
    a per-task top-``k`` plus a merge.
    """
    counts = external.groupBy(F.col("dst_domain").alias("name")).agg(
        F.count("*").alias("n_links_approx"))
    return util.top_k(counts, k, [F.desc("n_links_approx"), F.asc("name")], "rank") \
        .select("rank", "name", "n_links_approx")
