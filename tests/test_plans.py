"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import os

import builders as T
from pyspark.sql import functions as F

from webhealth.operators import domains as D
from webhealth.operators import graph as G
from webhealth.operators import pages as P
from webhealth.operators.util import KeyedTable, shuffle_partitions
from webhealth.plans import classifier, crawl, health
from webhealth.plans.context import Pipeline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _pages(spark):
    rows = [(f"r{i}", f"http://s{i % 5}.test/", "C", f"<a href='http://s{(i + 1) % 5}.test/'>x</a>")
            for i in range(20)]
    return spark.createDataFrame(rows, "record_id string, url string, crawl string, html string")


def test_no_python_from_pages_to_pairs(spark):
    rules = D.parse_suffix_rules(spark.createDataFrame(T.rule_lines("test"), "line_no int, line string"))
    links = P.link_hosts(P.extract_links(_pages(spark)))
    pairs = D.distinct_pairs(D.external_pairs(D.domain_pairs(links, D.link_apex_table(links, rules))))
    plan = _plan(pairs)
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan
    assert pairs.count() == 5


def test_suffix_rules_are_broadcast(spark):
    rules = D.parse_suffix_rules(spark.createDataFrame(T.rule_lines("test"), "line_no int, line string"))
    hosts = spark.createDataFrame([("a.b.test",)], "host string")
    assert "BroadcastExchange" in _plan(D.apex_lookup(hosts, rules))


def test_decode_scan_is_pruned_and_filtered(spark, scratch_dir):
    path = os.path.join(scratch_dir, "records")
    spark.createDataFrame([T.page("r", "http://a.test/", "<p/>")], T.RECORD_SCHEMA).write.parquet(path)
    plan = _plan(P.decode_pages(spark.read.parquet(path)))
    assert "EqualTo(warc_type,response)" in plan
    assert "ip_address" not in plan and "payload_digest" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_lpa_round_moves_only_votes(spark):
    edges = spark.createDataFrame([(f"{i:040x}", f"{(i * 7 + 1) % 50:040x}") for i in range(50)],
                                  "src string, dst string").where(F.col("src") != F.col("dst"))
    with shuffle_partitions(spark, 4):
        neighbours = G.undirected_neighbours(edges, buckets=4)
        vertices = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        state = KeyedTable(vertices.select("id", F.col("id").alias("label")), "id", "labels", 4)
        try:
            plan = _plan(G.lpa_round(neighbours, state.df))
        finally:
            neighbours.drop()
            state.drop()
    # Two exchanges: the (vertex, label) tally and the per-vertex winner.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Bucketed: true" in plan


def test_rounds_send_no_state_through_the_driver(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    small = spark.createDataFrame([("a", 1)], "id string, n int")
    with shuffle_partitions(spark, 4):
        assert "Broadcast" not in _plan(small.join(small.select("id"), "id"))
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before


def test_link_table_is_shuffled_once_for_link_pairs(spark):
    rules = D.parse_suffix_rules(spark.createDataFrame(T.rule_lines("test"), "line_no int, line string"))
    links = P.link_hosts(P.extract_links(_pages(spark)))
    host_pairs = (links.select("src_host", "dst_host")
                  .where(F.col("src_host").isNotNull() & F.col("dst_host").isNotNull()).distinct())
    pair_domains = D.host_pair_domains(host_pairs, D.link_apex_table(links, rules))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(D.link_domain_pairs(links, pair_domains))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    # The join of the links to the resolved host pairs shuffles the links once,
    # on both hosts; the link side is never shuffled by a single host.
    assert "hashpartitioning(src_host" in plan
    top_join = plan.split("SortMergeJoin")[1].split("\n")[0]
    assert "src_host" in top_join and "dst_host" in top_join


def test_hrefs_are_taken_once(spark):
    plan = _plan(P.link_hosts(P.extract_links(_pages(spark))))
    assert plan.count("^href") == 1


def test_hosts_are_shuffled_once_for_their_apex(spark):
    rules = D.parse_suffix_rules(spark.createDataFrame(T.rule_lines("test"), "line_no int, line string"))
    hosts = spark.createDataFrame([("www.a.test",), ("10.0.0.1",), ("b.nowhere",), ("test",)], "host string")
    apex = D.apex_lookup(hosts, rules)
    assert _plan(apex).count("hashpartitioning(host") == 1
    assert {tuple(r) for r in apex.collect()} == {
        ("www.a.test", "a.test"), ("10.0.0.1", None), ("b.nowhere", None), ("test", None)}


def _crawl_folder(spark, folder):
    """Tables of a small invented crawl, its probes and checked sites."""
    pages = [T.page(f"r{i}", f"http://s{i}.test/", f"<a href='http://s{(i + 1) % 6}.test/'>x</a>") for i in range(6)]
    for name, rows, schema in (
            ("warc_records", pages, T.RECORD_SCHEMA),
            ("suffix_rules", T.rule_lines("test"), "line_no int, line string"),
            ("probe_attempts", [T.attempt(i, f"s{i}.test", 200 if i % 2 else 404) for i in range(6)], T.ATTEMPT_SCHEMA),
            ("verified_sites", [(f"s{i}.test", T.T0, bool(i % 2)) for i in range(6)],
             "name string, verified_at timestamp, is_alive boolean")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_stages_and_features_are_stored_without_broadcasts(spark, scratch_dir):
    folder = _crawl_folder(spark, scratch_dir)
    setting = lambda: spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    assert Pipeline(spark, folder)._shared("setting", (), (scratch_dir,), setting) == "-1" != setting()
    scored = classifier.liveness_classifier(spark, folder)
    assert "Join" not in _plan(scored) and scored.count() == 6


def test_lifetimes_are_stored_without_broadcasts(spark, scratch_dir):
    curves = health.site_survival(spark, _crawl_folder(spark, scratch_dir))
    assert "Join" not in _plan(curves) and curves.count() > 0
