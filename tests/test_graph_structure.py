"""The bow tie and the cohesion of communities, against plain Python."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from webhealth.operators.bow_tie import bow_tie
from webhealth.operators.cohesion import community_cohesion
from webhealth.operators.graph import Graph


def reach(start, edges):
    seen, todo = {start}, [start]
    while todo:
        v = todo.pop()
        for a, b in edges:
            if a == v and b not in seen:
                seen.add(b)
                todo.append(b)
    return seen


def plain_bow_tie(vertices, edges):
    back = [(b, a) for a, b in edges]
    components = {frozenset(reach(v, edges) & reach(v, back)) for v in vertices}
    core = min(components, key=lambda c: (-len(c), min(c)))
    one = min(core)
    after, before, near = reach(one, edges), reach(one, back), reach(one, edges + back)
    return {v: "core" if v in core else "in" if v in before else "out" if v in after
            else "tendril" if v in near else "apart" for v in vertices}


def ring(name, size):
    return [(f"{name}{i}", f"{name}{(i + 1) % size}") for i in range(size)]


EXAMPLE = [("1", "2"), ("2", "3"), ("3", "2"), ("3", "4"), ("1", "5"), ("6", "7")]
# A hub between two short cycles draws the first search; the longest cycle lies beyond it.
HIDDEN = (ring("a", 2) + ring("b", 6) + ring("c", 6) + [("a0", f"x{i}") for i in range(5)]
          + [(f"y{i}", "a0") for i in range(5)] + [("a1", "c0"), ("x1", "b2"), ("z", "x2")])


@pytest.mark.parametrize("edges", [EXAMPLE, HIDDEN, [("q", "p"), ("p", "o")]])
def test_bow_tie(spark, edges):
    vertices = sorted({v for e in edges for v in e})
    graph = Graph(spark.createDataFrame([(v, v) for v in vertices], "id string, name string"),
                  spark.createDataFrame(edges, "src string, dst string"))
    assert {r["id"]: r["part"] for r in bow_tie(graph).collect()} == plain_bow_tie(vertices, edges)


def test_cohesion(spark):
    rng = random.Random(4)
    members = {f"v{i:02}": "big" if i < 25 else "small" for i in range(40)} | {"lone": "lone"}
    names = [v for v in members if v != "lone"]
    edges = {(rng.choice(names), rng.choice(names)) for _ in range(300)} | {("v00", v) for v in names}
    inside = sorted((members[a], a, b) for a, b in edges if a != b and members[a] == members[b])
    got = {r["label"]: tuple(r)[1:] for r in community_cohesion(
        spark.createDataFrame(inside, "label string, src string, dst string"),
        spark.createDataFrame([(v, v, m) for v, m in members.items()], "id string, name string, label string")
    ).collect()}
    for label in ("big", "small", "lone"):
        own = [v for v in members if members[v] == label]
        links = {frozenset(e[1:]) for e in inside if e[0] == label}
        mutual = sum((label, b, a) in inside for _, a, b in inside if a < b and members[a] == label)
        triangles = sum(all(frozenset(p) in links for p in combinations(t, 2)) for t in combinations(own, 3))
        pairs = sum(len(x & y) == 1 for x, y in combinations(links, 2))
        clustering = pytest.approx(3 * triangles / pairs) if pairs else None
        assert got[label] == (len(own), len(links), mutual, triangles, clustering)
