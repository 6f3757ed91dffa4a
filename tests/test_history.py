"""The stored link table against plain Python, merged again and in any order."""

from __future__ import annotations

from collections import Counter

from builders import RECORD_SCHEMA, page
from pyspark.sql import functions as F

from webhealth.operators import domains as D
from webhealth.operators import records as R
from webhealth.plans import history
from webhealth.plans.context import Pipeline


def _expected(p):
    counts = Counter((r["src_domain"], r["dst_domain"], r["crawl"])
                     for r in D.external_pairs(p.link_pairs).collect())
    latest = max(r["crawl"] for r in R.html_entries(p.index).select("crawl").distinct().collect())
    crawled = {r["name"] for r in p.crawled.where(p.crawled["crawl"] == latest).collect()}
    out = {}
    for src, dst in {key[:2] for key in counts}:
        crawls = sorted(c for s, d, c in counts if (s, d) == (src, dst))
        state = "present" if crawls[-1] == latest else "gone" if src in crawled else "unknown"
        out[src, dst] = (crawls[0], crawls[-1], len(crawls), counts[src, dst, crawls[-1]], state)
    return out


def test_history_equals_plain_counts_and_merges_once(spark, sf0001, scratch_dir):
    got = {(r[0], r[1]): tuple(r)[2:] for r in history.link_history(spark, sf0001, scratch_dir).collect()}
    p = Pipeline(spark, sf0001)
    assert got == _expected(p) and got
    assert history.merge_crawls(p, scratch_dir) == []
    # A half-written marker means that its crawl was not merged.
    crawl, marker = sorted(history.merged_crawls(spark, scratch_dir).items())[0]
    name = history.input_key("/" + crawl)
    history.store.write_marker(spark, f"{scratch_dir}/crawls/{name}", '{"crawl": "')
    assert history.merge_crawls(p, scratch_dir) == [crawl]
    again = {(r[0], r[1]): tuple(r)[2:] for r in history.read_history(spark, scratch_dir).collect()}
    assert again == got


def test_all_new_crawls_are_read_in_one_pass(spark, scratch_dir, monkeypatch):
    """Pages made up for this test; each is decoded once, however many crawls are merged."""
    rows = [page(f"r{i}", f"http://s{i}.com/", f'<a href="http://t{i}.com/">x</a>',
                 warc_file=f"C-{i % 3}/seg/a.warc.gz") for i in range(9)]
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{scratch_dir}/warc_records.parquet")
    decoded = spark.sparkContext.accumulator(0)

    def counted(url):
        decoded.add(1)
        return url

    extract = history.P.extract_links
    count = F.udf(counted, "string").asNondeterministic()
    monkeypatch.setattr(history.P, "extract_links", lambda pages: extract(pages.withColumn("url", count("url"))))
    p = Pipeline(spark, scratch_dir)
    assert history.merge_crawls(p, f"{scratch_dir}/links") == ["C-0", "C-1", "C-2"]
    assert decoded.value == len(rows)
    assert history.read_history(spark, f"{scratch_dir}/links").count() == len(rows)


def test_states_of_missing_links(spark, scratch_dir):
    links = [("c1", "a.t", "b.t", 3), ("c2", "a.t", "b.t", 1), ("c1", "a.t", "x.t", 2), ("c1", "z.t", "b.t", 1)]
    for crawl in ("c2", "c1"):
        folder = f"{scratch_dir}/{crawl}"
        spark.createDataFrame([r for r in links if r[0] == crawl], history.LINKS).write.parquet(f"{folder}/links")
        spark.createDataFrame([(crawl, "a.t"), (crawl, None)], history.SITES).write.parquet(f"{folder}/sites")
        history.store.write_marker(spark, f"{scratch_dir}/crawls/{crawl}",
                                   f'{{"crawl": "{crawl}", "version": "1", "folder": "{folder}"}}')
    got = {(r[0], r[1]): tuple(r)[2:] for r in history.read_history(spark, scratch_dir).collect()}
    assert got == {("a.t", "b.t"): ("c1", "c2", 2, 1, "present"), ("a.t", "x.t"): ("c1", "c1", 1, 2, "gone"),
                   ("z.t", "b.t"): ("c1", "c1", 1, 1, "unknown")}
    assert history.read_history(spark, f"{scratch_dir}/none").count() == 0
