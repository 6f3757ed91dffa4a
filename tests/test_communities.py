"""Community statistics and health, on hand-made assignments."""

from __future__ import annotations

import math

import bruteforce as B
from pyspark.sql import functions as F

from webhealth.operators import communities as C
from webhealth.operators import health as HL


def _sizes(spark, sizes):
    return spark.createDataFrame([(f"l{i:03d}", s) for i, s in enumerate(sizes)], "label string, size bigint")


def test_histogram_buckets(spark):
    sizes = [0, 1, 2, 5, 6, 10, 11, 20, 21, 50, 51, 15000]
    got = [tuple(r) for r in C.size_histogram(_sizes(spark, sizes)).collect()]
    assert got == [(1, "1", 2 - 1), (2, "2-5", 2), (3, "6-10", 2), (4, "11-20", 2), (5, "21-50", 2),
                   (6, "51+", 2)]
    assert got == [(b, t, n) for b, t, n in B.histogram(sizes)]


def test_summary_and_frequency(spark):
    sizes = [1, 1, 1, 2, 5, 9]
    row = C.size_summary(_sizes(spark, sizes)).collect()[0]
    assert (row["n_communities"], row["max_size"]) == (6, 9)
    assert math.isclose(row["mean_size"], sum(sizes) / 6)
    assert row["median_size"] == B.median(sizes) == 1.5
    assert row["singleton_share"] == 0.5
    assert [tuple(r) for r in C.size_frequency(_sizes(spark, sizes)).collect()] == \
        [(1, 3), (2, 1), (5, 1), (9, 1)]
    largest = C.largest_community(_sizes(spark, [3, 9, 9])).collect()[0]
    assert (largest["label"], largest["size"]) == ("l001", 9)


def _communities(spark, members):
    rows = [(B.sha1_hex(n), n, label) for label, names in members.items() for n in names]
    return spark.createDataFrame(rows, "id string, name string, label string")


def test_groups_top_and_targets(spark):
    comm = _communities(spark, {"b": ["z.test", "y.test"], "a": ["x.test", "w.test"], "c": ["v.test"]})
    groups = [(r["label"], r["size"], [m["name"] for m in r["members"]])
              for r in C.community_groups(comm).collect()]
    assert groups == [("a", 2, ["w.test", "x.test"]), ("b", 2, ["y.test", "z.test"]), ("c", 1, ["v.test"])]
    top = [(r["rank"], r["label"]) for r in C.top_communities(comm, k=2).collect()]
    assert top == [(1, "a"), (2, "b")]
    targets = sorted(tuple(r) for r in C.community_targets(comm, ["c", "c", "zz"]).collect())
    assert targets == [("v.test", "c")]
    nums = {r["name"]: r["label_num"] for r in C.communities_export(
        _communities(spark, {"0123456789abcdef0": ["q.test"]})).collect()}
    assert nums == {"q.test": int("0123456789abcde", 16)}


def test_subgraph_hubs_and_nodes(spark):
    comm = _communities(spark, {"L1": ["a.t", "b.t", "c.t"], "L2": ["d.t", "e.t"]})
    ids = {r["name"]: r["id"] for r in comm.collect()}
    edges = spark.createDataFrame([(ids[s], ids[d]) for s, d in
                                   [("a.t", "b.t"), ("a.t", "c.t"), ("b.t", "a.t"), ("c.t", "d.t"),
                                    ("d.t", "e.t")]], "src string, dst string")
    sub = sorted((r["label"], r["src"], r["dst"]) for r in C.community_subgraph(edges, comm).collect())
    assert len(sub) == 4 and all(label in ("L1", "L2") for label, _, _ in sub)
    hubs = {r["label"]: (r["size"], r["hub"], r["degree"]) for r in C.community_hubs(edges, comm).collect()}
    assert hubs == {"L1": (3, "a.t", 3), "L2": (2, "d.t", 1)}
    status = comm.withColumn("is_alive", F.when(F.col("name") == "a.t", True)
                             .when(F.col("name") == "b.t", False))
    nodes = {r["name"]: (r["color"], round(r["x"], 9), round(r["y"], 9))
             for r in C.community_nodes(status).collect()}
    assert nodes["a.t"] == ("green", 1.0, 0.0)
    assert nodes["b.t"][0] == "red" and nodes["c.t"][0] == "grey"
    assert nodes["b.t"][1:] == (round(math.cos(2 * math.pi / 3), 9), round(math.sin(2 * math.pi / 3), 9))
    assert nodes["e.t"][1:] == (-1.0, round(math.sin(math.pi), 9))


def test_index_within_big_group(spark):
    from webhealth.operators.util import index_within_group

    df = spark.range(3000).select(F.when(F.col("id") < 2500, "big").otherwise("small").alias("g"),
                                  F.format_string("n%05d", "id").alias("name"))
    got = index_within_group(df, "g", "name", "i").collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["name"], r["i"]))
    for g, items in by_group.items():
        items.sort()
        assert [i for _, i in items] == list(range(len(items)))


def test_stratified_sample(spark):
    comm = _communities(spark, {"big": [f"m{i}.t" for i in range(40)], "small": ["s1.t", "s2.t"]})
    a = sorted(tuple(r) for r in C.stratified_sample(comm, k=5, seed=3).collect())
    b = sorted(tuple(r) for r in C.stratified_sample(comm, k=5, seed=3).collect())
    c = sorted(tuple(r) for r in C.stratified_sample(comm, k=5, seed=4).collect())
    assert a == b and a != c
    assert sum(1 for label, _ in a if label == "big") == 5
    assert [n for label, n in a if label == "small"] == ["s1.t", "s2.t"]


def test_health_and_dead_limits(spark):
    spec = {"14dead": (0, 14, 0), "limit": (1, 4, 0), "healthy": (2, 3, 0), "small": (0, 4, 0),
            "unprobed": (0, 2, 8), "none": (0, 0, 6)}
    rows = []
    for label, (alive, dead, unknown) in spec.items():
        values = [True] * alive + [False] * dead + [None] * unknown
        rows += [(f"{label}-{i}", f"{label}{i}.t", label, v) for i, v in enumerate(values)]
    status = spark.createDataFrame(rows, "id string, name string, label string, is_alive boolean")
    health = {r["label"]: r for r in HL.community_health(status).collect()}
    assert health["14dead"]["health"] == 0.0 and health["limit"]["health"] == 0.2
    assert health["none"]["health"] is None and health["none"]["coverage"] == 0.0
    dead = sorted(r["label"] for r in HL.dead_communities(HL.community_health(status)).collect())
    assert dead == ["14dead", "limit"]


def test_dead_site_inlinks(spark):
    external = spark.createDataFrame([
        ("r1", "C1", "alive.t", "dead1.t"), ("r1", "C1", "alive.t", "dead2.t"),
        ("r2", "C1", "other.t", "dead1.t"), ("r3", "C1", "dead2.t", "dead1.t"),
        ("r4", "C2", "alive.t", "live.t"), ("r5", "C2", "alive.t", "dead2.t")],
        "record_id string, crawl string, src_domain string, dst_domain string")
    dead = spark.createDataFrame([("dead1.t",), ("dead2.t",)], "name string")
    got = {r["crawl"]: tuple(r)[1:] for r in HL.dead_site_inlinks(external, dead).collect()}
    assert got == {"C1": (3, 2, 2, 2), "C2": (1, 1, 1, 1)}


def test_community_purity(spark):
    prev = spark.createDataFrame([("a", "P1"), ("b", "P1"), ("c", "P1"), ("d", "P2"), ("e", "P2"),
                                  ("gone", "P3")], "name string, label string")
    cur = spark.createDataFrame([("a", "C1"), ("b", "C1"), ("c", "C2"), ("d", "C2"), ("e", "C2"),
                                 ("new", "C3")], "name string, label string")
    row = C.community_purity(cur, prev).collect()[0]
    # C1 keeps a, b together (2 of 2); C2 holds c from P1 and d, e from P2 (2 of 3).
    assert (row["n_common"], row["n_communities"]) == (5, 2)
    assert abs(row["purity"] - 4 / 5) < 1e-12
    same = C.community_purity(prev, prev).collect()[0]
    assert same["purity"] == 1.0
