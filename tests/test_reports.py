"""Report queries on small built inputs, against plain-Python computations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import builders as T
import pytest
from pyspark.sql import functions as F

from webhealth.operators import communities as C
from webhealth.operators import domains as D
from webhealth.operators import health as HL
from webhealth.operators import liveness as L

PAIRS = [("a.t", "b.t"), ("b.t", "a.t"), ("c.t", "a.t"), ("d.t", "a.t"), ("d.t", "b.t"),
         ("e.t", "x.t"), ("x.t", "e.t"), ("f.t", "a.t")]


def _pairs(spark):
    return spark.createDataFrame(PAIRS, "src_domain string, dst_domain string")


def test_top_inlinked_and_dangling(spark):
    pairs = _pairs(spark)
    ins = Counter(d for _, d in PAIRS)
    outs = Counter(s for s, _ in PAIRS)
    names = sorted({n for p in PAIRS for n in p})
    want = sorted(names, key=lambda n: (-ins[n], n))[:3]
    got = [(r["rank"], r["name"], r["in_degree"], r["out_degree"])
           for r in D.top_inlinked_domains(pairs, k=3).collect()]
    assert got == [(i + 1, n, ins[n], outs[n]) for i, n in enumerate(want)]
    crawled = spark.createDataFrame([("a.t",), ("b.t",), ("c.t",), ("d.t",), ("q.t",)], "name string")
    dangling = {r["name"]: r["n_in"] for r in D.dangling_domains(pairs, crawled).collect()}
    assert dangling == {"e.t": 1, "x.t": 1, "f.t": 0}


def test_approx_top_inlinked_is_exact_here(spark):
    rows = [(f"r{i}", i, f"s{i % 17}.t", f"d{(i * i) % 11}.t") for i in range(400)]
    external = spark.createDataFrame(rows, "record_id string, pos int, src_domain string, dst_domain string")
    counts = Counter(r[3] for r in rows)
    want = sorted(counts, key=lambda n: (-counts[n], n))[:5]
    got = [(r["name"], r["n_links_approx"]) for r in D.approx_top_inlinked(external, k=5).collect()]
    assert got == [(n, counts[n]) for n in want]


def _graph_tables(spark):
    rows = [("id-a", "a.t", "L1", 2.0), ("id-b", "b.t", "L1", 0.5), ("id-c", "c.t", "L1", 2.0),
            ("id-d", "d.t", "L2", 1.0), ("id-e", "e.t", "L2", 0.26), ("id-f", "f.t", "L3", 4.1)]
    comm = spark.createDataFrame([r[:3] for r in rows], "id string, name string, label string")
    ranks = spark.createDataFrame([(r[0], r[1], r[3]) for r in rows], "id string, name string, rank double")
    return rows, comm, ranks


def test_community_pagerank_and_top_sites(spark):
    rows, comm, ranks = _graph_tables(spark)
    got = {r["label"]: (r["size"], r["rank_sum"], r["top_name"], r["top_rank"])
           for r in C.community_pagerank(comm, ranks).collect()}
    want = {}
    for label in {r[2] for r in rows}:
        members = [r for r in rows if r[2] == label]
        top = sorted(members, key=lambda r: (-r[3], r[1]))[0]
        want[label] = (len(members), sum(r[3] for r in members), top[1], top[3])
    assert got == want
    status = comm.withColumn("is_alive", F.when(F.col("name") == "f.t", True))
    top = [(r["position"], r["name"], r["label"], r["is_alive"])
           for r in HL.top_ranked_sites(ranks, status, k=3).collect()]
    assert top == [(1, "f.t", "L3", True), (2, "a.t", "L1", None), (3, "c.t", "L1", None)]


def test_liveness_by_rank_bands(spark):
    rows, comm, ranks = _graph_tables(spark)
    alive = {"a.t": True, "b.t": False, "c.t": None, "d.t": True, "e.t": True, "f.t": False}
    status = spark.createDataFrame([(r[0], r[1], r[2], alive[r[1]]) for r in rows],
                                   "id string, name string, label string, is_alive boolean")
    bands = defaultdict(list)
    for r in rows:
        bands[math.floor(math.log2(round(r[3], 6)))].append(alive[r[1]])
    want = []
    for band in sorted(bands):
        vals = bands[band]
        probed = [v for v in vals if v is not None]
        n_alive = sum(1 for v in probed if v)
        want.append((band, len(vals), len(probed), n_alive, n_alive / len(probed) if probed else None))
    got = [tuple(r) for r in HL.liveness_by_rank(ranks, status).collect()]
    assert got == want


def test_health_trend_and_coverage_gaps(spark):
    def health(spec):
        rows = []
        for label, values in spec.items():
            rows += [(f"{label}{i}", f"{label}{i}.t", label, v) for i, v in enumerate(values)]
        return HL.community_health(spark.createDataFrame(
            rows, "id string, name string, label string, is_alive boolean"))

    first = health({"A": [True, True, False], "B": [None, None], "C": [False, True]})
    last = health({"A": [False, False, None], "B": [True, None], "C": [None, None]})
    got = {r["label"]: tuple(r)[1:] for r in HL.community_health_trend(first, last).collect()}
    assert got == {"A": (3, 2 / 3, 0.0, 2, -2 / 3)}
    names = spark.createDataFrame([("a.t",), ("b.t",), ("c.t",)], "name string")
    attempts = spark.createDataFrame(
        [T.attempt(1, "a.t", 200), T.attempt(2, "zz.t", 404), T.attempt(3, "b.t", 200, campaign="2021-10")],
        T.ATTEMPT_SCHEMA)
    gaps = {r["name"]: r["gap"] for r in L.probe_coverage_gaps(names, attempts).collect()}
    assert gaps == {"b.t": "unprobed", "c.t": "unprobed", "zz.t": "not_in_graph"}


def _within(values, q, got, tolerance=0.01):
    """Some position of ``got`` in the sorted values is close to ceil(q * n)."""
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(s) if v == got]
    return positions and min(abs(p - target) for p in positions) <= tolerance * n


def test_approx_quantiles_within_bounds(spark):
    sizes = [1] * 500 + [2] * 200 + list(range(3, 303))
    df = spark.createDataFrame([(f"l{i}", s) for i, s in enumerate(sizes)], "label string, size bigint")
    for row in C.approx_size_quantiles(df).collect():
        assert _within(sizes, row["q"], row["size_q"])
    attempts = spark.createDataFrame(
        [T.attempt(i, f"n{i}.t", 200, elapsed_ms=(i * 37) % 1000) for i in range(1000)]
        + [T.attempt(5000, "none.t", None, "invalid_url", elapsed_ms=None)], T.ATTEMPT_SCHEMA)
    row = L.approx_latency_quantiles(attempts).collect()[0]
    values = [(i * 37) % 1000 for i in range(1000)]
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        assert _within(values, q, row[col])


def test_sites_that_decide_a_community(spark):
    cases = {"A": (0, 3, 2), "B": (1, 2, 2), "C": (0, 4, 1), "D": (2, 2, 1), "E": (0, 0, 4), "F": (2, 5, 4)}
    rows = [(f"{label}{verdict}{i}.t", label, verdict) for label, counts in cases.items()
            for verdict, n in zip((True, False, None), counts) for i in range(n)]
    status = spark.createDataFrame(rows, "name string, label string, is_alive boolean")
    got = Counter((r["label"], r["n_unprobed"], r["n_needed"])
                  for r in HL.deciding_probe_targets(status).collect())
    assert got == {("A", 2, 1): 2, ("B", 2, 2): 2, ("F", 4, 4): 4}


def test_profile_of_dead_communities(spark):
    dead = spark.createDataFrame([("L", 4, 3), ("M", 5, 0)], "label string, size long, n_dead long")
    status = spark.createDataFrame([("a", "L", False), ("b", "L", False), ("c", "L", True), ("d", "L", False),
                                    ("e", "M", None), ("f", "N", False)], "name string, label string, is_alive boolean")
    outcomes = spark.createDataFrame([("a", "timeout"), ("b", "4xx"), ("c", "2xx"), ("f", "5xx")],
                                     "name string, outcome string")
    captures = spark.createDataFrame([("a", "1.1.1.1", 5), ("a", None, 9), ("c", "1.1.1.1", 7), ("f", "2.2.2.2", 99),
                                      (None, "3.3.3.3", 99)], "name string, ip_address string, captured_at long")
    got = sorted(tuple(r) for r in HL.dead_community_profile(dead, status, outcomes, captures).collect())
    assert got == [("L", 4, 3, "4xx", 1, 2, 1, 9), ("M", 5, 0, None, None, 0, 0, None)]
