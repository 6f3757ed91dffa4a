"""Probe-log queries against their DuckDB SQL, and liveness expressions."""

from __future__ import annotations

import os

import builders as T
import pytest
from oracle import duck_rows, norm_rows, spark_rows

from webhealth.functions.liveness import attempt_alive
from webhealth.operators import liveness as L
from webhealth.plans import crawl, liveness

CASES = [
    ("classify_attempts", liveness.classify_attempts, liveness.CLASSIFY_ATTEMPTS_SQL),
    ("final_liveness", liveness.final_liveness, liveness.FINAL_LIVENESS_SQL),
    ("recheck_recovery", liveness.recheck_recovery, liveness.RECHECK_RECOVERY_SQL),
    ("recheck_candidates", liveness.recheck_candidates, liveness.RECHECK_CANDIDATES_SQL),
    ("probe_error_breakdown", liveness.probe_error_breakdown, liveness.PROBE_ERROR_BREAKDOWN_SQL),
    ("probe_retry_policy", liveness.probe_retry_policy, liveness.PROBE_RETRY_POLICY_SQL),
    ("probe_rate_per_minute", liveness.probe_rate_per_minute, liveness.PROBE_RATE_PER_MINUTE_SQL),
    ("liveness_change", liveness.liveness_change, liveness.LIVENESS_CHANGE_SQL),
    ("probe_accuracy", liveness.probe_accuracy, liveness.PROBE_ACCURACY_SQL),
    ("liveness_upsert", liveness.liveness_upsert, liveness.LIVENESS_UPSERT_SQL),
    ("record_count", crawl.record_count, crawl.RECORD_COUNT_SQL),
    ("manifest_reconcile", crawl.manifest_reconcile, crawl.MANIFEST_RECONCILE_SQL),
    ("suffix_rule_parse", crawl.suffix_rule_parse, crawl.SUFFIX_RULE_PARSE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_duckdb_sql(spark, data_root, folder, name, query, sql):
    data_dir = os.path.join(data_root, folder)
    cols, rows = duck_rows(data_dir, sql)
    assert spark_rows(query(spark, data_dir), cols) == norm_rows(cols, rows)


def test_attempt_alive_statuses(spark):
    alive = [200, 204, 301, 399, 600, 999, 100]
    dead = [400, 403, 404, 405, 429, 500, 599, None]
    df = spark.createDataFrame([(s,) for s in alive + dead], "status int")
    got = {r["status"]: r["a"] for r in df.select("status", attempt_alive("status").alias("a")).collect()}
    assert got == {**{s: True for s in alive}, **{s: False for s in dead}}


def test_repaired_name(spark):
    # Made-up names: one read as Latin-1 by mistake, the others correct.
    names = {"bÃ¼cher.test": "bücher.test", "bücher.test": "bücher.test", "例え.test": "例え.test",
             "plain.test": "plain.test", "Ã(.test": "Ã(.test"}
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r["name"]: r["target"] for r in L.probe_targets(df).collect()}
    assert got == names
    urls = {r["name"]: r["probe_url"] for r in L.probe_targets(df).collect()}
    assert urls["bÃ¼cher.test"] == "http://bücher.test"


def test_final_liveness_late_and_repeated_rows(spark):
    rows = [T.attempt(1, "a.test", None, "timeout"), T.attempt(2, "a.test", 200, pass_name="recheck",
                                                                 minutes=30, late_hours=5),
            T.attempt(2, "a.test", 200, pass_name="recheck", minutes=30, late_hours=5),
            T.attempt(3, "b.test", 404), T.attempt(4, "b.test", 503, pass_name="recheck", minutes=40),
            T.attempt(5, "c.test", 301)]
    df = spark.createDataFrame(rows, T.ATTEMPT_SCHEMA)
    got = {r["name"]: (r["is_alive"], r["n_attempts"])
           for r in L.final_liveness(L.classify_attempts(df)).collect()}
    assert got == {"a.test": (True, 2), "b.test": (False, 2), "c.test": (True, 1)}
    rec = L.recheck_recovery(L.classify_attempts(df)).collect()[0]
    assert (rec["n_first_dead"], rec["n_rechecked"], rec["n_recovered"]) == (2, 2, 1)
    assert rec["recovered_share"] == 0.5


def test_recheck_candidates_skip_done_and_invalid(spark):
    rows = [T.attempt(1, "a.test", None, "timeout", minutes=1),
            T.attempt(2, "a.test", 503, minutes=2),
            T.attempt(3, "b.test", None, "dns_failure"),
            T.attempt(4, "b.test", None, "dns_failure", pass_name="recheck", minutes=9),
            T.attempt(5, "bad name", None, "invalid_url", elapsed_ms=None),
            T.attempt(6, "ok.test", 200)]
    df = spark.createDataFrame(rows, T.ATTEMPT_SCHEMA)
    got = [tuple(r) for r in L.recheck_candidates(L.classify_attempts(df), "2021-04").collect()]
    assert got == [("a.test", 503, None)]
