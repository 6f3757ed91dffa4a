"""Mirror sites and community topics against plain Python, on invented texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from webhealth.operators import mirrors
from webhealth.operators.mirrors import mirror_sites
from webhealth.operators.topics import community_topics

TEXTS = "name string, text string"


def phrases(pages):
    found = set()
    for page in pages:
        words = (page or "").lower().split()
        found |= {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    return found


def test_mirrors_have_exact_similarities(spark):
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(n))
    sites = {f"site{i}": [text(rng.randint(3, 80)) for _ in range(rng.randint(1, 3))] for i in range(40)}
    for i in range(0, 40, 2):  # copies cut short, from nearly whole to about a half
        sites[f"copy{i}"] = [" ".join(p.upper().split()[:len(p.split()) * (40 - i // 2) // 40]) for p in sites[f"site{i}"]]
    whole = text(60)
    sites |= {f"farm{i}": [whole, f"{text(2)}"] for i in range(60)}  # more copies than are compared at a time
    sites |= {"none": [None], "empty": [""], "short": ["a b c"], "short2": ["a b c"]}
    rows = [(name, page) for name, pages in sites.items() for page in pages]
    got = mirror_sites(spark.createDataFrame(rows + rows[:9] + [(None, whole)], TEXTS)).collect()
    known = {name: phrases(pages) for name, pages in sites.items()}
    share = lambda a, b: len(known[a] & known[b]) / max(1, len(known[a] | known[b]))
    for r in got:
        assert r["name"] != r["mirror"] and r["similarity"] >= 0.8
        assert abs(share(r["name"], r["mirror"]) - r["similarity"]) < 1e-12
    expected = {a for a in known if any(a != b and share(a, b) >= 0.8 for b in known)}
    names = [r["name"] for r in got]
    assert len(names) == len(set(names)) and set(names) <= expected
    assert len(names) >= 0.9 * len(expected) > 60
    assert mirror_sites(spark.createDataFrame([], TEXTS)).count() == 0


def test_phrases_are_shuffled_only_to_compare_pairs(spark):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    pages = mirrors.page_phrases(spark.createDataFrame([("a", "1 2 3 4 5 6"), ("b", "1 2 3 4 5 6 7")], TEXTS))
    assert "Exchange" not in plan(pages)
    similar = mirrors._similar(spark.createDataFrame([("a", "b")], "a string, b string"), pages, 0.5)
    assert len(re.findall(r"hashpartitioning\([^)]*phrase", plan(similar))) == 1
    assert [tuple(r) for r in similar.collect()] == [("a", "b", 2 / 3)]


def test_topics_equal_plain_python(spark):
    rng = random.Random(9)
    words = ["Été", "ruin", "ghost", "town", "gold", "ÄPFEL", "x1y", "don't", "the"]
    pages = [(f"s{i % 30}", " ".join(rng.sample(words[i % 3:i % 3 + 5], 3) + ["the"])) for i in range(50)]
    pages += [("s0", None), ("s1", ""), ("outside", "ghost"), ("quiet", "")]
    label = {f"s{i}": f"c{i % 4}" for i in range(30)} | {"quiet": "c9", "unseen": "c0"}
    uses = {}
    for name, text in pages:
        if name in label:
            kept = "".join(c if c.isalpha() else " " for c in (text or "").lower())
            uses.setdefault(name, set()).update(kept.split())
    sizes, total = Counter(label[n] for n in uses), len(uses)
    anywhere = Counter(w for found in uses.values() for w in found)
    inside = Counter((label[n], w) for n, found in uses.items() for w in found)
    expected = []
    for c in sizes:
        scored = [(-round(n / sizes[c] * math.log(n / sizes[c] / (anywhere[w] / total)), 9), w.encode(), n)
                  for (at, w), n in inside.items() if at == c]
        expected += [(c, rank, w.decode(), n, -s) for rank, (s, w, n) in
                     enumerate(sorted(x for x in scored if x[0] < 0)[:3], 1)]
    got = community_topics(spark.createDataFrame(pages, TEXTS),
                           spark.createDataFrame(list(label.items()), "name string, label string"), k=3)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected) and len(expected) > 6
