"""Stored outputs: index, restartable ingest, exports and their round trips."""

from __future__ import annotations

import os

import builders as T
from pyspark.sql import functions as F
from webhealth.operators import records as R
from webhealth.plans import index
from webhealth.sources import store, tables


def _records(spark):
    rows = []
    for f in range(5):
        for i in range(6):
            rows.append(T.page(f"f{f}-r{i}", f"http://s{f}.test/{i}", "<a href='http://x.test/'>x</a>",
                               warc_file=f"CRAWL-{f % 2}/seg/file{f}.warc.gz", offset=i))
    rows.append(rows[0])
    rows.append(T.record("f1-cut", T.http_block(b"<p/>"), content_length=500,
                         warc_file="CRAWL-1/seg/file1.warc.gz"))
    return spark.createDataFrame(rows, T.RECORD_SCHEMA)


def _manifest(spark, files):
    return spark.createDataFrame(
        [(f, f.split("/")[0], 1, f"store://{f}", None, 6, T.T0) for f in files],
        "warc_file string, crawl string, segment bigint, uri string, byte_size bigint, "
        "record_count int, listed_at timestamp")


def test_index_is_built_once_and_rebuilt_when_incomplete(spark, scratch_dir):
    records = _records(spark)
    path = os.path.join(scratch_dir, "index")
    assert index.build_index(spark, records, path) is True
    assert index.build_index(spark, records, path) is False
    assert index.read_index(spark, path).count() == 30
    os.remove(os.path.join(path, "_SUCCESS"))
    assert index.build_index(spark, records, path) is True
    entries = index.read_index(spark, path)
    assert {r["status"] for r in entries.collect()} == {200}
    html = R.html_responses(entries)
    assert html.count() == 30 and html.where(F.col("n_body_bytes") <= 0).count() == 0


def test_unreadable_groups_fail(spark, scratch_dir):
    import pytest
    with pytest.raises(Exception):
        tables.read_groups(spark, os.path.join(scratch_dir, "missing")).collect()
    assert not store.exists(spark, os.path.join(scratch_dir, "missing"))


def test_domains_to_liveness_round_trip(spark, scratch_dir):
    from webhealth.plans.liveness import domains_to_liveness_job, recorded_probe

    vertices = spark.createDataFrame([("id1", "a.test"), ("id2", "b.test"), ("id3", "never.test")],
                                     "id string, name string")
    vpath = os.path.join(scratch_dir, "vertices")
    tables.write_vertices(vertices, vpath)
    attempts = spark.createDataFrame([
        T.attempt(1, "a.test", None, "timeout"), T.attempt(2, "a.test", 200, pass_name="recheck"),
        T.attempt(2, "a.test", 200, pass_name="recheck"), T.attempt(3, "b.test", 404),
        T.attempt(4, "c.test", 200), T.attempt(5, "b.test", 200, campaign="2021-10")],
        T.ATTEMPT_SCHEMA)
    out = domains_to_liveness_job(spark, vpath, recorded_probe(attempts, "2021-04"),
                                  os.path.join(scratch_dir, "attempts"),
                                  os.path.join(scratch_dir, "liveness"))
    assert sorted(tuple(r) for r in out.collect()) == [("a.test", True), ("b.test", False)]
    stored = spark.read.parquet(os.path.join(scratch_dir, "attempts"))
    assert stored.count() == 4  # attempts are stored before any verdict is computed
    header = open([os.path.join(scratch_dir, "liveness", f) for f in
                   sorted(os.listdir(os.path.join(scratch_dir, "liveness")))
                   if f.startswith("part-") and f.endswith(".csv")][0]).readline().strip()
    assert header == "url,isAlive"


def test_liveness_merge_is_idempotent(spark, scratch_dir):
    from webhealth.plans.liveness import current_liveness, liveness_table, merge_liveness

    table = liveness_table(spark, os.path.join(scratch_dir, "live"))
    april = spark.createDataFrame([("a.t", True), ("b.t", False)], "name string, is_alive boolean")
    october = spark.createDataFrame([("a.t", False), ("c.t", True)], "name string, is_alive boolean")
    merge_liveness(table, april, "2021-04")
    merge_liveness(table, october, "2021-10")
    once = sorted(tuple(r) for r in current_liveness(table).collect())
    merge_liveness(table, october, "2021-10")
    merge_liveness(table, april, "2021-04")
    again = sorted(tuple(r) for r in current_liveness(table).collect())
    assert once == again == [("a.t", False, "2021-10", "2021-04", 2),
                             ("b.t", False, "2021-04", "2021-04", 1),
                             ("c.t", True, "2021-10", "2021-10", 1)]
