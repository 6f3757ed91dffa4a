"""Streaming jobs give the batch results, whatever the batching, across restarts."""

from __future__ import annotations

import os

import builders as T
from oracle import norm_rows

from webhealth.operators import health as HL
from webhealth.operators import liveness as L
from webhealth.streaming import jobs as S


def _attempt_files(spark, folder, n_files=4):
    rows = []
    pid = 0
    for i in range(40):
        name = f"s{i % 13}.test"
        status = [200, None, 404, 503, 301][i % 5]
        pid += 1
        late = 30.0 if i % 7 == 0 else 0.0
        rows.append(T.attempt(pid, name, status, None if status else "timeout", minutes=i,
                              late_hours=late, pass_name="fast" if i < 30 else "recheck"))
        if i % 9 == 0:
            rows.append(rows[-1])  # repeated log row
    df = spark.createDataFrame(rows, T.ATTEMPT_SCHEMA)
    ordered = sorted(rows, key=lambda r: r[-1])
    size = len(ordered) // n_files + 1
    for k in range(n_files):
        part = ordered[k * size:(k + 1) * size]
        spark.createDataFrame(part, T.ATTEMPT_SCHEMA).coalesce(1).write.parquet(
            os.path.join(folder, f"part{k}"))
    return df


def _cols(df, cols):
    return norm_rows(cols, [r.asDict() for r in df.select(*cols).collect()])


def test_stream_liveness_and_rate_match_batch(spark, scratch_dir):
    src = os.path.join(scratch_dir, "log")
    batch = _attempt_files(spark, src)
    glob = os.path.join(src, "*")
    final = L.final_liveness(L.classify_attempts(batch))
    streamed = S.stream_liveness_job(spark, glob, os.path.join(scratch_dir, "live"),
                                     max_files_per_trigger=1)
    cols = final.columns
    assert _cols(streamed, cols) == _cols(final, cols)
    rate = L.probe_rate_per_minute(batch)
    srate = S.stream_probe_rate_job(spark, glob, os.path.join(scratch_dir, "rate"),
                                    max_files_per_trigger=1)
    assert _cols(srate, rate.columns) == _cols(rate, rate.columns)


def test_stream_restarts_from_checkpoint(spark, scratch_dir):
    src = os.path.join(scratch_dir, "log")
    batch = _attempt_files(spark, src)
    staged = os.path.join(scratch_dir, "incoming")
    os.makedirs(staged)
    out = os.path.join(scratch_dir, "live")
    parts = sorted(os.listdir(src))
    for k, part in enumerate(parts):
        # Files arrive one at a time; the job is stopped and restarted after each.
        os.rename(os.path.join(src, part), os.path.join(staged, part))
        result = S.stream_liveness_job(spark, os.path.join(staged, "*"), out)
    final = L.final_liveness(L.classify_attempts(batch))
    assert _cols(result, final.columns) == _cols(final, final.columns)


def test_stream_dead_alerts_follow_revivals(spark, scratch_dir):
    members = spark.createDataFrame(
        [(f"id{i}", f"s{i}.test", "L") for i in range(5)], "id string, name string, label string")
    src = os.path.join(scratch_dir, "log")
    first = [T.attempt(i, f"s{i}.test", 503, minutes=i) for i in range(5)]
    later = [T.attempt(10 + i, f"s{i}.test", 200, pass_name="recheck", minutes=20 + i) for i in range(2)]
    spark.createDataFrame(first, T.ATTEMPT_SCHEMA).write.parquet(os.path.join(src, "a"))
    out = os.path.join(scratch_dir, "alerts")
    dead = S.stream_dead_community_alerts_job(spark, os.path.join(src, "*"), members, out)
    assert [r["label"] for r in dead.collect()] == ["L"]
    spark.createDataFrame(later, T.ATTEMPT_SCHEMA).write.parquet(os.path.join(src, "b"))
    dead = S.stream_dead_community_alerts_job(spark, os.path.join(src, "*"), members, out)
    assert dead.collect() == []
    status = HL.site_status(members, L.final_liveness(L.classify_attempts(
        spark.createDataFrame(first + later, T.ATTEMPT_SCHEMA))))
    assert HL.dead_communities(HL.community_health(status)).collect() == []


def test_stream_domain_pairs_matches_batch(spark, scratch_dir):
    from webhealth.operators import domains as D
    from webhealth.operators import pages as P

    rules = D.parse_suffix_rules(spark.createDataFrame(T.rule_lines("test"), "line_no int, line string"))
    rows = [T.page(f"r{i}", f"http://s{i % 4}.test/", f"<a href='http://s{(i + 1) % 4}.test/'>"
                   f"<a href='http://s{(i * 3) % 5}.test/x'>") for i in range(12)]
    rows.append(rows[0])
    src = os.path.join(scratch_dir, "records")
    for k in range(3):
        spark.createDataFrame(rows[k::3], T.RECORD_SCHEMA).coalesce(1).write.parquet(
            os.path.join(src, f"p{k}"))
    records = spark.createDataFrame(rows, T.RECORD_SCHEMA)
    links = P.link_hosts(P.extract_links(P.decode_pages(records, distinct=False)))
    expected = D.distinct_pairs(D.external_pairs(D.domain_pairs(links, D.link_apex_table(links, rules))))
    got = S.stream_domain_pairs_job(spark, os.path.join(src, "*"), rules,
                                    os.path.join(scratch_dir, "pairs"), max_files_per_trigger=1)
    rows_got = sorted(tuple(r) for r in got.collect())
    assert rows_got == sorted(tuple(r) for r in expected.collect())
    assert len(rows_got) == len(set(rows_got))
