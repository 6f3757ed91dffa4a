"""Communities kept up to date as links arrive, against full runs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from webhealth.operators.graph import build_graph, label_propagation
from webhealth.operators.growing import GrowingGraph, communities_by_crawl

PAIRS = "crawl string, src_domain string, dst_domain string"


def test_every_version_equals_a_full_run(spark, scratch_dir):
    rng = random.Random(4)
    links = lambda crawl, n, sites: [(crawl, f"s{rng.randrange(sites)}", f"t{rng.randrange(sites)}") for _ in range(n)]
    # Many small rings, to which the last crawl adds one link.
    rings = [("c1", f"r{i}-{j}", f"r{i}-{(j + 1) % 4}") for i in range(30) for j in range(4)]
    first = links("c1", 40, 25) + rings
    rows = first + links("c2", 15, 30) + first[:5] + [("c4", "r0-1", "new")]
    pairs = spark.createDataFrame(rows, PAIRS)
    crawls = ["c4", "c1", "c2", "c3"]  # c3 has pages but no link to another site
    graph = GrowingGraph(spark, f"{scratch_dir}/graph")

    def labels(crawls):
        got = {}
        for r in communities_by_crawl(graph, crawls, pairs).collect():
            assert (r["crawl"], r["name"]) not in got
            got[r["crawl"], r["name"]] = (r["id"], r["label"])
        return got

    expected = {}
    for crawl in crawls:
        known = pairs.where(F.col("crawl") <= crawl).select("src_domain", "dst_domain").distinct()
        for r in label_propagation(build_graph(known), stop_early=False).collect():
            expected[crawl, r["name"]] = (r["id"], r["label"])
    assert labels(["c1", "c2", "c4"]) == {k: v for k, v in expected.items() if k[0] != "c3"}
    merged = graph.version("c2")
    assert labels(crawls) == expected  # c3 comes late, between two merged crawls
    assert graph.version("c2") == merged and graph.version("c3")["computed"] == 0
    n = sum(1 for crawl, _ in expected if crawl == "c4")
    assert 0 < graph.version("c4")["computed"] < n // 4  # five full rounds would compute 5 * n
    again = graph.version("c4")
    assert labels(crawls) == expected and graph.version("c4") == again


def test_no_crawl_gives_no_row(spark, scratch_dir):
    graph = GrowingGraph(spark, f"{scratch_dir}/graph")
    assert communities_by_crawl(graph, [], spark.createDataFrame([], PAIRS)).count() == 0
    assert communities_by_crawl(graph, ["c1"], spark.createDataFrame([], PAIRS)).count() == 0
