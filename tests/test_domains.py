"""Suffix rules, hosts, apex domains and domain pairs."""

from __future__ import annotations

import bruteforce as B
import builders as T

from webhealth.functions.urls import host_of
from webhealth.operators import domains as D


def _rules(spark, lines):
    return D.parse_suffix_rules(spark.createDataFrame(lines, "line_no int, line string"))


def test_parse_suffix_rules(spark):
    lines = [(1, "// header"), (2, ""), (3, "test"), (4, "  co.test  "), (5, "*.wild.test"),
             (6, "!www.wild.test"), (7, "edu.example   some trailing text"), (8, "co.test"),
             (9, "BÜCHER.example"), (10, "// ===BEGIN PRIVATE DOMAINS==="), (11, "blogspace.test"),
             (12, "*.run.example"), (13, "// ===END PRIVATE DOMAINS==="), (14, "late.test")]
    got = {r["rule"]: (r["suffix"], r["kind"], r["section"], r["n_labels"], r["line_no"])
           for r in _rules(spark, lines).collect()}
    assert got == {
        "test": ("test", "normal", "icann", 1, 3),
        "co.test": ("co.test", "normal", "icann", 2, 4),
        "*.wild.test": ("*.wild.test", "wildcard", "icann", 3, 5),
        "!www.wild.test": ("www.wild.test", "exception", "icann", 3, 6),
        "edu.example": ("edu.example", "normal", "icann", 2, 7),
        "bücher.example": ("bücher.example", "normal", "icann", 2, 9),
        "blogspace.test": ("blogspace.test", "normal", "private", 2, 11),
        "*.run.example": ("*.run.example", "wildcard", "private", 3, 12),
        "late.test": ("late.test", "normal", "icann", 2, 14),
    }


def test_hosts_and_apex(spark):
    rules = _rules(spark, T.rule_lines("test", "co.test", "*.wild.test", "!www.wild.test"))
    cases = {
        "https://www.a.test/api/123": "a.test", "HTTP://A.TEST:80/": "a.test",
        "//cdn.a.test/x": "a.test", "http://u:p@a.test/": "a.test", "http://a.test./": "a.test",
        "http://a.test/x y": "a.test", "http://x_y.a.test/": "a.test",
        "  http://a.test/lead": "a.test", "http://a.test?q=1|2": "a.test",
        "http://shop.b.co.test/": "b.co.test", "http://x.y.z.wild.test/": "y.z.wild.test",
        "http://x.www.wild.test/": "www.wild.test", "/rel": None, "#top": None, "a.test/x": None,
        "mailto:u@a.test": None, "javascript:void(0)": None, "": None, None: None,
        "http://192.0.2.1/": None, "http://co.test/": None, "http://localhost/": None,
        "http://[::1]:80/": None, "http://wild.test/": "wild.test", "tel:+1": None,
        "http://x.unknown/": None, "https://bücher.test/": "bücher.test",
    }
    urls = spark.createDataFrame([(u,) for u in cases], "url string")
    hosts = urls.select("url", host_of("url").alias("host"))
    apex = D.apex_lookup(hosts.select("host"), rules)
    got = {r["url"]: r["apex"] for r in D.with_apex(hosts, "host", "apex", apex).collect()}
    assert got == cases
    rule_set = {"test", "co.test", "*.wild.test", "!www.wild.test"}
    assert {u: B.apex_of(B.host_of(u), rule_set) for u in cases} == cases


def test_private_section_flag(spark):
    rules = _rules(spark, T.rule_lines("test", private=("blogspace.test",)))
    hosts = spark.createDataFrame([("me.blogspace.test",), ("x.me.blogspace.test",)], "host string")
    with_private = {r["host"]: r["apex"] for r in D.apex_lookup(hosts, rules).collect()}
    without = {r["host"]: r["apex"] for r in D.apex_lookup(hosts, rules, private=False).collect()}
    assert with_private == {"me.blogspace.test": "me.blogspace.test",
                            "x.me.blogspace.test": "me.blogspace.test"}
    assert without == {"me.blogspace.test": "blogspace.test", "x.me.blogspace.test": "blogspace.test"}


def test_pairs_kinds_and_degrees(spark):
    rules = _rules(spark, T.rule_lines("test", "co.test"))
    links = spark.createDataFrame([
        ("r1", "C1", "http://www.a.test/", 0, "http://blog.a.test/"),    # internal
        ("r1", "C1", "http://www.a.test/", 1, "http://b.test/"),         # external
        ("r1", "C1", "http://www.a.test/", 2, "http://b.test/x"),        # repeated pair
        ("r1", "C1", "http://www.a.test/", 3, "/relative"),              # no host
        ("r1", "C1", "http://www.a.test/", 4, "http://10.0.0.1/"),       # no apex
        ("r2", "C2", "http://b.test/", 0, "https://a.test/"),            # reverse edge
        ("r3", "C2", "http://co.test/", 0, "http://c.test/"),            # no source apex
    ], "record_id string, crawl string, url string, pos int, href string")
    links = links.withColumn("src_host", host_of("url")).withColumn("dst_host", host_of("href"))
    apex = D.link_apex_table(links, rules)
    pairs = D.domain_pairs(links, apex)
    assert pairs.count() == 4
    ext = D.external_pairs(pairs)
    assert sorted((r["src_domain"], r["dst_domain"]) for r in D.distinct_pairs(ext).collect()) == \
        [("a.test", "b.test"), ("b.test", "a.test")]
    kinds = {(r["crawl"], r["kind"]): (r["n_links"], r["n_pages"])
             for r in D.link_kind_counts(D.link_kinds(links, D.host_pair_kinds(links, apex))).collect()}
    assert kinds == {("C1", "internal"): (1, 1), ("C1", "external"): (2, 1), ("C1", "no_host"): (1, 1),
                     ("C1", "no_apex"): (1, 1), ("C2", "external"): (1, 1), ("C2", "no_source"): (1, 1)}
    dp = D.distinct_pairs(ext)
    dist = {(r["direction"], r["degree"]): r["n_vertices"]
            for r in D.degree_distribution(dp, D.all_domains(dp)).collect()}
    assert dist == {("in", 1): 2, ("out", 1): 2}


def test_crawl_domain_trend(spark):
    crawled = spark.createDataFrame([
        ("A", "x"), ("A", "y"), ("B", "y"), ("B", "z"), ("B", "w"), ("C", "w")],
        "crawl string, name string")
    got = {r["crawl"]: (r["n_domains"], r["n_new"], r["n_gone"])
           for r in D.crawl_domain_trend(crawled).collect()}
    assert got == {"A": (2, None, None), "B": (3, 2, 1), "C": (1, 0, 2)}


def test_approx_distinct_domains_close(spark):
    rows = [("C", f"s{i % 300}.test", f"d{i % 700}.test") for i in range(5000)]
    df = spark.createDataFrame(rows, "crawl string, src_domain string, dst_domain string")
    est = D.approx_distinct_domains(df).collect()[0]["n_domains_approx"]
    assert abs(est - 1000) <= 50


def test_bundled_public_suffix_list(spark):
    from webhealth.sources.suffix_list import bundled_rule_lines

    rules = D.parse_suffix_rules(bundled_rule_lines(spark))
    assert rules.count() > 5000
    assert rules.where("section = 'private'").count() > 100
    hosts = spark.createDataFrame([("www.bbc.co.uk",), ("a.b.blogspot.com",), ("www.city.kawasaki.jp",),
                                   ("x.y.kawasaki.jp",), ("co.uk",)], "host string")
    got = {r["host"]: r["apex"] for r in D.apex_lookup(hosts, rules).collect()}
    assert got == {"www.bbc.co.uk": "bbc.co.uk", "a.b.blogspot.com": "b.blogspot.com",
                   "www.city.kawasaki.jp": "city.kawasaki.jp", "x.y.kawasaki.jp": "x.y.kawasaki.jp",
                   "co.uk": None}
