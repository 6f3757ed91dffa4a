"""The crawl job over the shared test tables against the plain-Python version."""

from __future__ import annotations

import os

import bruteforce as B
import pyarrow.parquet as pq

from webhealth.operators.communities import size_histogram
from webhealth.plans.context import Pipeline


def _inputs(data_dir):
    records = pq.read_table(os.path.join(data_dir, "warc_records.parquet")).to_pylist()
    rules = [(r["line_no"], r["line"]) for r in
             pq.read_table(os.path.join(data_dir, "suffix_rules.parquet")).to_pylist()]
    return records, rules


def test_graph_communities_and_health_match_plain_python(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, folder)
        records, rules = _inputs(data_dir)
        pairs = B.crawl_pairs(records, rules)
        p = Pipeline(spark, data_dir)
        assert {(r[0], r[1]) for r in p.pairs.collect()} == pairs
        names = sorted({n for pair in pairs for n in pair})
        ids = {n: B.sha1_hex(n) for n in names}
        edges = [(ids[a], ids[b]) for a, b in pairs]
        labels, _ = B.lpa(list(ids.values()), edges)
        assert {r["id"]: r["label"] for r in p.communities.collect()} == labels
        ranks = B.pagerank(list(ids.values()), edges)
        assert all(abs(r["rank"] - ranks[r["id"]]) < 1e-9 for r in p.ranks.collect())
        sizes = {}
        for lab in labels.values():
            sizes[lab] = sizes.get(lab, 0) + 1
        counted = p.communities.groupBy("label").count().withColumnRenamed("count", "size")
        hist = [tuple(r) for r in size_histogram(counted).collect()]
        assert hist == B.histogram(list(sizes.values()))


def test_community_stability_matches_separate_runs(spark, scratch_dir):
    import builders as T
    from collections import Counter, defaultdict

    from webhealth.plans.graph import community_stability

    def crawl_rows(crawl, links):
        rows = []
        for i, (src, dsts) in enumerate(sorted(links.items())):
            html = "".join(f"<a href='http://www.{d}/'>x</a>" for d in dsts)
            rows.append(T.page(f"{crawl}-{i}", f"http://{src}/p", html,
                               warc_file=f"{crawl}/seg/f.warc.gz", offset=i))
        return rows

    first = {"a.test": ["b.test", "c.test"], "b.test": ["a.test"], "c.test": ["a.test"],
             "d.test": ["e.test"], "e.test": ["d.test", "f.test"], "f.test": ["e.test"]}
    second = {"a.test": ["b.test"], "b.test": ["a.test", "c.test"], "c.test": ["d.test"],
              "d.test": ["c.test", "e.test"], "e.test": ["f.test"], "f.test": ["e.test", "g.test"]}
    rows = crawl_rows("C1", first) + crawl_rows("C2", second)
    data_dir = os.path.join(scratch_dir, "data")
    spark.createDataFrame(rows, T.RECORD_SCHEMA).write.parquet(os.path.join(data_dir, "warc_records.parquet"))
    spark.createDataFrame(T.rule_lines("test"), "line_no int, line string").write.parquet(
        os.path.join(data_dir, "suffix_rules.parquet"))
    records, rules = _inputs(data_dir)
    labels = {}
    for crawl in ("C1", "C2"):
        pairs = B.crawl_pairs([r for r in records if r["warc_file"].startswith(crawl)], rules)
        names = sorted({n for pair in pairs for n in pair})
        ids = {n: B.sha1_hex(n) for n in names}
        lab, _ = B.lpa(list(ids.values()), [(ids[a], ids[b]) for a, b in pairs])
        labels[crawl] = {n: lab[ids[n]] for n in names}
    common = sorted(set(labels["C1"]) & set(labels["C2"]))
    groups = defaultdict(Counter)
    for n in common:
        groups[labels["C2"][n]][labels["C1"][n]] += 1
    purity = sum(max(c.values()) for c in groups.values()) / len(common)
    got = [tuple(r) for r in community_stability(spark, data_dir).collect()]
    assert got == [("C2", "C1", len(common), len(groups), purity)]


def test_per_link_pairs_match_plain_python(spark, data_root):
    from webhealth.plans import crawl

    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        records, rules = _inputs(data_dir)
        want = B.link_pairs(records, rules)
        got = {(r[0], r[1]): (r[2], r[3]) for r in crawl.domain_pairs(spark, data_dir).collect()}
        assert got == want
        external = {(r[0], r[1]) for r in crawl.external_pairs(spark, data_dir).collect()}
        assert external == {k for k, (s, d) in want.items() if s != d}
