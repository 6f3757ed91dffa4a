"""Modularity communities: the promised properties, checked in plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from webhealth.operators import graph as G
from webhealth.operators import modularity as M


def plain_modularity(edges, label):
    degree = Counter(label[v] for e in edges for v in e)
    inside = sum(label[a] == label[b] for a, b in edges)
    return inside / len(edges) - sum((d / (2 * len(edges))) ** 2 for d in degree.values())


def best_merge(edges, label):
    degree = Counter(label[v] for e in edges for v in e)
    between = Counter(tuple(sorted((label[a], label[b]))) for a, b in edges if label[a] != label[b])
    w = len(edges)
    return max((n / w - degree[a] * degree[b] / (2 * w * w) for (a, b), n in between.items()), default=0)


def parts(vertices, edges):
    root = {v: v for v in vertices}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {v: find(v) for v in vertices}


def cliques(rng):
    """Dense groups with a few links between them."""
    edges = {(f"g{g}n{a}", f"g{g}n{b}") for g in range(12) for a in range(7) for b in range(7)
             if a != b and rng.random() < 0.6}
    return edges | {(f"g{rng.randrange(12)}n0", f"g{g}n3") for g in range(12) for _ in range(2)}


def star(rng):
    """A hub that a third of all edges touch, a long chain, and two vertices on their own."""
    return ({("hub", f"leaf{i}") for i in range(12)} | {(f"c{i:03}", f"c{i + 1:03}") for i in range(8)}
            | {("x", "y"), ("y", "x"), ("hub", "c000")})


@pytest.mark.parametrize("make, propagate", [(cliques, True), (star, False)])
def test_promised_properties(spark, make, propagate):
    edges = sorted({(a, b) for a, b in make(random.Random(1)) if a != b})
    graph = G.build_graph(spark.createDataFrame(edges, "src_domain string, dst_domain string"))
    start = (G.label_propagation(graph) if propagate
             else graph.vertices.withColumn("label", graph.vertices["id"]))
    rows = M.modularity_communities(graph, start).collect()
    label = {r["name"]: r["label"] for r in rows}
    names = {r["id"]: r["name"] for r in rows}
    assert len(rows) == len({v for e in edges for v in e})
    before = {r["name"]: r["label"] for r in start.collect()}
    assert plain_modularity(edges, label) >= plain_modularity(edges, before)
    assert best_merge(edges, label) <= 1e-9
    assert all(r["label"] == min(i for i in names if label[names[i]] == r["label"]) for r in rows)
    inside = parts(label, [(a, b) for a, b in edges if label[a] == label[b]])
    assert len(set(inside.values())) == len(set(label.values()))
    assert M.modularity(graph.edges, spark.createDataFrame(rows)) == pytest.approx(plain_modularity(edges, label))
    if propagate:
        assert sorted(M.modularity_communities(graph, start).collect()) == sorted(rows)


def test_connected_parts(spark):
    edges = sorted(star(None) | {("p", "q"), ("q", "r")})
    graph = G.build_graph(spark.createDataFrame(edges, "src_domain string, dst_domain string"))
    ids = {r["name"]: r["id"] for r in graph.vertices.collect()}
    expected = parts(sorted(ids.values()), [(ids[a], ids[b]) for a, b in edges])
    assert {r["id"]: r["root"] for r in M.connected_parts(graph).collect()} == expected
