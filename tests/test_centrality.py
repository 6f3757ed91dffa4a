"""Harmonic centrality against a breadth-first search from every vertex."""

from __future__ import annotations

import random
from collections import defaultdict

from webhealth.operators import graph as G
from webhealth.operators.centrality import harmonic_centrality


def exact(edges):
    """Number of vertices that reach each vertex, and the sum of 1 / distance."""
    into = defaultdict(list)
    for a, b in edges:
        into[b].append(a)
    out = {}
    for v in {v for e in edges for v in e}:
        seen, ring, clicks, total = {v}, [v], 0, 0.0
        while ring:
            clicks += 1
            ring = [u for u in dict.fromkeys(u for w in ring for u in into[w]) if u not in seen]
            seen.update(ring)
            total += len(ring) / clicks
        out[v] = (len(seen) - 1, total)
    return out


def found(spark, edges):
    graph = G.build_graph(spark.createDataFrame(edges, "src_domain string, dst_domain string"))
    return {r["name"]: (r["n_reaching"], r["centrality"]) for r in harmonic_centrality(graph).collect()}


def test_small_sets_are_exact(spark):
    assert found(spark, [("1", "2"), ("2", "3")]) == {"1": (0, 0), "2": (1, 1), "3": (2, 1.5)}


def test_estimates_are_close_and_repeatable(spark):
    rng = random.Random(2)
    edges = {(f"v{rng.randrange(3000)}", f"v{int(3000 * rng.random() ** 2)}") for _ in range(7000)}
    edges = sorted((a, b) for a, b in edges if a != b) + [(f"t{i}", f"t{i + 1}") for i in range(4)]
    want, have = exact(edges), found(spark, edges)
    assert want.keys() == have.keys()
    errors = sorted(abs(h - w) / w if w else abs(h) * 1e9
                    for v in want for h, w in zip(have[v], want[v]))
    assert errors[-1] < 0.3 and errors[int(0.95 * len(errors))] < 0.1
    assert found(spark, edges[::-1]) == have
