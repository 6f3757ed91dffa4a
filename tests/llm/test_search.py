"""Ranked search against a plain-Python ranking of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from webhealth.llm import search as S


def plain_search(docs, queries, top=20):
    """Every document scored for every query."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(
        c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    bags = [(doc, Counter(terms(text))) for doc, text in docs]
    bags = [(doc, bag, sum(bag.values())) for doc, bag in bags if bag]
    n, total = len(bags), sum(size for _, _, size in bags)
    holding = Counter(t for _, bag, _ in bags for t in bag)
    weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
    out = {}
    for query, text in queries:
        scored = []
        for doc, bag, size in bags:
            m = 100 - 25 + (25 * size * n) // total
            score = sum(weight(t) * (1000000000 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms(text) if t in bag)
            if score > 0:
                scored.append((-score, doc is None, doc or 0))
        out[query] = [(None if missing else doc, -s) for s, missing, doc in sorted(scored)[:top]]
    return out


def found(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: r["rank"]):
        out.setdefault(r["item_id"], []).append((r["doc_id"], r["score"]))
        assert r["rank"] == len(out[r["item_id"]])
    return out


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, equal bags in other orders, odd signs and empty ones."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdé") for _ in range(rng.randint(1, 3))) for _ in range(120)]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(words, range(len(words), 0, -1), k=n))
    docs = [(i, text(rng.randint(1, 80))) for i in range(300)]
    docs += [(i, docs[7][1]) for i in range(400, 460)]
    docs += [(i, " ".join(reversed(docs[9][1].split()))) for i in range(500, 505)]
    docs += [(600, None), (601, ""), (602, "?! \x00"), (603, text(30_000)), (None, docs[7][1]),
             (400, docs[7][1]), (604, "A-a_a\x7fb"), (605, "ÉCOLE école")]
    queries = [(i, text(rng.randint(1, 40))) for i in range(12)]
    queries += [(20, docs[7][1]), (21, docs[9][1]), (22, None), (23, "nowhere"), (24, "École B b b")]
    return docs, queries


@pytest.mark.parametrize("per_block", [500, 5])
def test_results_equal_a_full_ranking(spark, rows, monkeypatch, per_block):
    docs, queries = rows
    monkeypatch.setattr(S, "BLOCK_QUERIES", per_block)
    frame = S.search(spark.createDataFrame([(d, t, 1, "x") for d, t in docs], "doc_id long, text string, m int, bag string"),
                     spark.createDataFrame([(q, t, 0) for q, t in queries], "item_id long, text string, score int"))
    expected = {q: r for q, r in plain_search(docs, queries).items() if r}
    assert found(frame) == expected
    assert len(expected[20]) == 20 and expected[20][-1][0] == 416


def test_empty_tables(spark, rows):
    docs, queries = rows
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    queries = spark.createDataFrame(queries, "item_id long, text string")
    assert S.search(docs.limit(0), queries).count() == 0
    assert S.search(docs, queries.limit(0)).count() == 0


def test_sums_too_large_for_floats_stay_exact(spark):
    text = "word " * 400_000 + "rare"
    docs = [(1, "word rare"), (2, "word"), (3, "other thing"), (4, "other")]
    frame = S.search(spark.createDataFrame(docs, "doc_id long, text string"),
                     spark.createDataFrame([(1, text)], "item_id long, text string"))
    assert found(frame) == plain_search(docs, [(1, text)])
