"""Label propagation and PageRank against plain-Python versions."""

from __future__ import annotations

import bruteforce as B
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from webhealth.operators import graph as G


def _graph(spark, pairs):
    df = spark.createDataFrame(pairs, "src_domain string, dst_domain string")
    return G.build_graph(df)


def _names(labels, spark, graph):
    ids = {r["id"]: r["name"] for r in graph.vertices.collect()}
    return {ids[k]: ids[v] for k, v in labels.items()}


def test_lpa_oscillation_table(spark):
    """Rounds of the documented example: the triangle converges, the star oscillates."""
    short = [("a", "b"), ("b", "a"), ("b", "c"), ("c", "a"), ("d", "e"), ("e", "f"), ("f", "d"),
             ("h", "x"), ("h", "y")]
    pairs = [(s + ".test", d + ".test") for s, d in short]
    graph = _graph(spark, pairs)
    by_id = {r["id"]: r["name"][0] for r in graph.vertices.collect()}
    expected = {
        1: dict(a="b", b="a", c="a", d="e", e="d", f="e", h="x", x="h", y="h"),
        2: dict(a="a", b="b", c="a", d="e", e="e", f="e", h="h", x="x", y="x"),
        3: dict(a="b", b="a", c="a", d="e", e="e", f="e", h="x", x="h", y="h"),
    }
    expected[4], expected[5] = expected[2], expected[3]
    for rounds, want in expected.items():
        got = G.label_propagation(graph, max_iter=rounds).collect()
        labels = {r["name"][0]: by_id[r["label"]] for r in got}
        assert labels == want, rounds


def test_pagerank_example(spark):
    pairs = [("1", "2"), ("1", "3"), ("2", "3"), ("3", "1"), ("3", "4")]
    graph = _graph(spark, [(a + ".t", b + ".t") for a, b in pairs])
    got = {r["name"][0]: round(r["rank"], 6) for r in G.pagerank(graph).collect()}
    assert got == {"1": 0.936891, "2": 0.743813, "3": 1.382404, "4": 0.936891}


edges_strategy = st.lists(st.tuples(st.integers(0, 14), st.integers(0, 14)), min_size=1,
                          max_size=40).map(lambda es: sorted({(a, b) for a, b in es if a != b}))


@settings(max_examples=8, deadline=None)
@given(edges_strategy)
def test_lpa_and_pagerank_match_plain_python(spark, edges):
    if not edges:
        return
    pairs = [(f"v{a}.test", f"v{b}.test") for a, b in edges]
    graph = _graph(spark, pairs)
    ids = {r["name"]: r["id"] for r in graph.vertices.collect()}
    id_edges = [(ids[a], ids[b]) for a, b in pairs]
    want, trace = B.lpa(sorted(ids.values()), id_edges, rounds=5)
    got_trace = []
    got = {r["id"]: r["label"] for r in
           G.label_propagation(graph, max_iter=5, trace=got_trace).collect()}
    assert got == want
    assert got_trace == trace
    ranks = B.pagerank(sorted(ids.values()), id_edges)
    for r in G.pagerank(graph).collect():
        assert abs(r["rank"] - ranks[r["id"]]) < 1e-9


def test_results_do_not_depend_on_partitioning(spark):
    pairs = [(f"v{i}.test", f"v{(i * 7 + 3) % 40}.test") for i in range(40) if i != (i * 7 + 3) % 40]
    df = spark.createDataFrame(pairs, "src_domain string, dst_domain string")
    a = {tuple(r) for r in G.label_propagation(G.build_graph(df.repartition(1))).collect()}
    b = {tuple(r) for r in G.label_propagation(G.build_graph(df.repartition(7, "dst_domain"))).collect()}
    assert a == b


def test_hub_votes_two_level(spark):
    """A star with many leaves: the hub's votes are counted without collecting them."""
    leaves = spark.range(2000).select(F.concat(F.lit("leaf"), F.col("id").cast("string"),
                                               F.lit(".test")).alias("src_domain"),
                                      F.lit("hub.test").alias("dst_domain"))
    graph = G.build_graph(leaves)
    labels = {r["name"]: r["label"] for r in G.label_propagation(graph, max_iter=1).collect()}
    hub_id = B.sha1_hex("hub.test")
    leaf_ids = sorted(B.sha1_hex(f"leaf{i}.test") for i in range(2000))
    assert labels["hub.test"] == leaf_ids[0]
    assert all(labels[f"leaf{i}.test"] == hub_id for i in range(2000))


def test_hub_split_matches_plain_join(spark):
    """With a low hub threshold the hub path (broadcast state) gives the same labels."""
    edges = [(f"v{i}.test", "hub.test") for i in range(60)] + \
            [(f"v{i}.test", f"v{(i + 1) % 60}.test") for i in range(60)] + [("hub.test", "v3.test")]
    graph = _graph(spark, edges)
    ids = {r["name"]: r["id"] for r in graph.vertices.collect()}
    id_edges = [(ids[a], ids[b]) for a, b in edges]
    want, _ = B.lpa(sorted(ids.values()), id_edges, rounds=3)
    from webhealth.operators import util

    old = G.HUB_MIN_ROWS, util.ROWS_PER_BUCKET
    G.HUB_MIN_ROWS, util.ROWS_PER_BUCKET = 5, 10
    try:
        split = G.undirected_neighbours(graph.edges)
        assert split.hubs == [ids["hub.test"]]
        split.drop()
        got = {r["id"]: r["label"] for r in G.label_propagation(graph, max_iter=3).collect()}
        ranks = {r["id"]: r["rank"] for r in G.pagerank(graph).collect()}
    finally:
        G.HUB_MIN_ROWS, util.ROWS_PER_BUCKET = old
    assert got == want
    expected = B.pagerank(sorted(ids.values()), id_edges)
    assert all(abs(ranks[k] - v) < 1e-9 for k, v in expected.items())


def test_risk_of_meeting_a_target(spark):
    graph = _graph(spark, [("1.t", "2.t"), ("2.t", "3.t"), ("1.t", "4.t")])
    target = graph.vertices.where("name = '3.t'")
    got = {r["name"][0]: (r["is_target"], round(r["risk"], 9)) for r in G.hit_risk(graph, target).collect()}
    assert got == {"1": (False, 0.36125), "2": (False, 0.85), "3": (True, 1.0), "4": (False, 0.0)}
    assert {r["risk"] for r in G.hit_risk(graph, target.limit(0)).collect()} == {0.0}
    # On a cycle, ten clicks and no more count.
    ring = _graph(spark, [(f"{i:02}.t", f"{(i + 1) % 12:02}.t") for i in range(12)])
    risk = {int(r["name"][:2]): r["risk"] for r in
            G.hit_risk(ring, ring.vertices.where("name = '00.t'")).collect()}
    assert risk[1] == 0 and abs(risk[2] - 0.85 ** 10) < 1e-12
