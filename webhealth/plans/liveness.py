"""Liveness jobs over the checker's probe log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webhealth.operators import liveness as L
from webhealth.operators.util import materialize
from webhealth.plans.context import Pipeline, select_columns
from webhealth.session import fresh_path, input_key, work_path
from webhealth.sources import store, tables
from webhealth.sources.store import PartitionedTable


def _attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.probe_attempts(spark, data_dir)


def probe_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.probe_targets(_attempts(spark, data_dir))


def classify_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.classify_attempts(_attempts(spark, data_dir)).select(
        "probe_id", "campaign", "pass_name", "name", "status", "error", "is_alive")


def final_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.final_liveness(L.classify_attempts(_attempts(spark, data_dir)))


def recheck_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.recheck_recovery(L.classify_attempts(_attempts(spark, data_dir)))


def recheck_candidates(spark: SparkSession, data_dir: str, campaign: str = "2021-10") -> DataFrame:
    """Names of ``campaign`` whose slow recheck is still owed (the stopped run by default)."""
    return L.recheck_candidates(L.classify_attempts(_attempts(spark, data_dir)), campaign)


def probe_retry_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fast-pass failure classes a slow recheck tends to overturn, per campaign."""
    return L.recheck_by_failure(L.classify_attempts(_attempts(spark, data_dir)))


def probe_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.probe_error_breakdown(_attempts(spark, data_dir))


def probe_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.probe_rate_per_minute(_attempts(spark, data_dir))


def approx_probe_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.approx_latency_quantiles(_attempts(spark, data_dir))


def liveness_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.liveness_change(L.final_liveness(L.classify_attempts(_attempts(spark, data_dir))))


def probe_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    attempts = _attempts(spark, data_dir)
    final = L.final_liveness(L.classify_attempts(attempts))
    return L.probe_accuracy(final, attempts, tables.verified_sites(spark, data_dir))


def probe_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return L.probe_coverage_gaps(p.vertex_names(), p.attempts)


# --- merging campaigns into one current table ---------------------------------

LIVENESS_TABLE = ("name string, is_alive boolean, campaign string, first_seen_campaign string, "
                  "campaigns array<string>")


def liveness_table(spark: SparkSession, path: str) -> PartitionedTable:
    """The stored table of current verdicts, by name."""
    return PartitionedTable(spark, path, ["name"], LIVENESS_TABLE)


def merge_liveness(table: PartitionedTable, verdicts: DataFrame, campaign: str) -> None:
    """Merge one campaign's ``(name, is_alive)`` verdicts into the table by name.

    The newest campaign's verdict replaces older ones; the set of merged
    campaigns is kept per name, so merging a campaign again changes nothing.
    """
    def combine(current: DataFrame, new: DataFrame) -> DataFrame:
        both = current.join(new, "name", "full_outer")
        has_new = F.col("new_campaign").isNotNull()
        take_new = has_new & (F.col("campaign").isNull() | (F.col("new_campaign") >= F.col("campaign")))
        none = F.array().cast("array<string>")
        return both.select(
            "name",
            F.when(take_new, F.col("new_alive")).otherwise(F.col("is_alive")).alias("is_alive"),
            F.when(take_new, F.col("new_campaign")).otherwise(F.col("campaign")).alias("campaign"),
            F.least("first_seen_campaign", "new_campaign").alias("first_seen_campaign"),
            F.array_sort(F.array_union(F.coalesce("campaigns", none),
                                       F.when(has_new, F.array("new_campaign")).otherwise(none)))
            .alias("campaigns"))

    table.merge(verdicts.select("name", F.col("is_alive").alias("new_alive"),
                                F.lit(campaign).alias("new_campaign")), combine)


def current_liveness(table: PartitionedTable) -> DataFrame:
    """The merged table: ``name, is_alive, campaign, first_seen_campaign, n_campaigns``."""
    return table.read().select("name", "is_alive", "campaign", "first_seen_campaign",
                               F.size("campaigns").cast("bigint").alias("n_campaigns"))


def liveness_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge every campaign of the log, oldest first, into a liveness table."""
    final = L.final_liveness(L.classify_attempts(_attempts(spark, data_dir)))
    table = liveness_table(spark, table_path or work_path(spark, "liveness_table", input_key(data_dir)))
    campaigns = sorted(r["campaign"] for r in final.select("campaign").distinct().collect())
    for campaign in campaigns:
        merge_liveness(table, final.where(F.col("campaign") == campaign), campaign)
    return current_liveness(table)


# --- the liveness job end to end ---------------------------------------------

def domains_to_liveness_job(spark: SparkSession, vertices_csv: str,
                            probe: Callable[[DataFrame], DataFrame],
                            attempts_path: str, out_path: str) -> DataFrame:
    """Read the vertex CSV, probe every domain, store the attempts, write verdicts.

    ``probe`` maps probe targets (``name, target, probe_url``) to probe-log
    rows.  The log is written before any analysis, so the verdicts come from
    the stored attempts and never from re-sending requests.
    """
    names = tables.read_vertex_names(spark, vertices_csv).distinct()
    targets = L.probe_targets(names)
    probe(targets).write.mode("overwrite").parquet(attempts_path)
    stored = spark.read.parquet(attempts_path)
    verdicts = L.final_liveness(L.classify_attempts(stored))
    out = (verdicts.join(names, "name", "left_semi")
           .groupBy("name").agg(F.bool_or("is_alive").alias("is_alive"))
           .select(F.col("name").alias("url"), F.col("is_alive").alias("isAlive")))
    tables.write_liveness(out, out_path)
    return tables.read_csv(spark, out_path, "url string, isAlive boolean")


def recorded_probe(attempts: DataFrame, campaign: str) -> Callable[[DataFrame], DataFrame]:
    """A probe that answers from a stored probe log instead of the network.

    Returns every logged attempt of ``campaign`` whose name is exactly a
    target name, so a verdict job can be re-run from a log.
    """
    def probe(targets: DataFrame) -> DataFrame:
        return (attempts.where(F.col("campaign") == campaign)
                .join(targets.select("name"), "name", "left_semi"))
    return probe


def domains_to_liveness(spark: SparkSession, data_dir: str, campaign: str = "2021-04") -> DataFrame:
    """Verdicts for the exported vertices, from the recorded ``campaign`` log."""
    from webhealth.plans.graph import vertices_export, export_path

    vertices_export(spark, data_dir)
    run = fresh_path(spark, "domains_to_liveness")
    out = domains_to_liveness_job(
        spark, export_path(spark, data_dir, "vertices"),
        recorded_probe(_attempts(spark, data_dir), campaign),
        attempts_path=f"{run}/attempts", out_path=f"{run}/liveness")
    return select_columns(out, "url string, isAlive boolean")


def ask_listed_names(spark: SparkSession, names: DataFrame, probe: Callable[[DataFrame], DataFrame],
                     log_path: str, per_batch: int = 600) -> int:
    """Probe every name that the log at ``log_path`` lacks; returns the number of batches sent.

    Names are sent in batches of about ``per_batch``, and a batch is logged before the
    next one starts.  After a stop, a new call asks only for names without a logged
    attempt: at most one batch of requests is sent again.
    """
    names = names.where("name is not null").distinct()
    if store.exists(spark, log_path):
        names = names.join(spark.read.parquet(log_path).select("name"), "name", "left_anti")
    pending = materialize(names)
    batches = -(-pending.count() // per_batch)
    if not batches:
        return 0
    # Sorted by batch, so that each one reads little more than its own rows.
    batch = F.pmod(F.xxhash64("name"), F.lit(batches)).alias("batch")
    pending = materialize(L.probe_targets(pending).select("*", batch).orderBy("batch"))
    for number in range(batches):
        probe(pending.where(F.col("batch") == number).drop("batch")).write.mode("append").parquet(log_path)
    return batches


def listed_names_job(spark: SparkSession, vertices_csv: str, probe: Callable[[DataFrame], DataFrame],
                     log_path: str, out_path: str, per_batch: int = 600) -> DataFrame:
    """Ask for every name of a vertex CSV once and write ``url, isAlive`` for each.

    ``probe`` sends the requests (see ``operators.probing.probe_domains``).  A name is
    alive if its latest attempt got a status outside 400 to 599.  The job can be stopped
    and called again with the same ``log_path``; use a new one to ask all names anew.
    """
    names = tables.read_vertex_names(spark, vertices_csv).where("name is not null").distinct()
    ask_listed_names(spark, names, probe, log_path, per_batch)
    asked = (L.classify_attempts(spark.read.parquet(log_path)).groupBy("name")
             .agg(F.max_by("is_alive", F.struct("probed_at", "probe_id")).alias("is_alive"))
             if store.exists(spark, log_path) else spark.createDataFrame([], "name string, is_alive boolean"))
    tables.write_liveness(names.join(asked, "name", "left").select(
        F.col("name").alias("url"), F.coalesce("is_alive", F.lit(False)).alias("isAlive")), out_path)
    return tables.read_csv(spark, out_path, "url string, isAlive boolean")


# --- slow recheck of the names the fast pass found dead ----------------------

def recheck_dead(attempts: DataFrame, targets: DataFrame, transport, campaign: str,
                 timeout_s: int = 60, concurrency: int = 3, rate_per_s: float | None = None,
                 log_path: str | None = None) -> DataFrame:
    """Probe ``targets`` again slowly and add the attempts to the log.

    ``targets`` should come from ``recheck_candidates``, so a resumed run
    probes only names that still lack a recheck.  With ``log_path`` the new
    attempts are appended to the stored log; the log with them is returned.
    """
    from webhealth.operators.probing import probe_domains

    new = probe_domains(targets, transport=transport, campaign=campaign, pass_name="recheck",
                        attempt=2, timeout_s=timeout_s, concurrency=concurrency,
                        rate_per_s=rate_per_s)
    if log_path is not None:
        new.write.mode("append").parquet(log_path)
        new = new.sparkSession.read.parquet(log_path)
    columns = [f.name for f in attempts.schema.fields]
    return attempts.unionByName(new.select(*[F.col(c).cast(attempts.schema[c].dataType)
                                             for c in columns]))


# --- the same results in DuckDB SQL over the raw tables, used by the tests ------

_DISTINCT_ATTEMPTS = "a AS (SELECT DISTINCT * FROM probe_attempts)"
_ALIVE = "(status IS NOT NULL AND NOT (status BETWEEN 400 AND 599))"
_FINAL = f"""f AS (
    SELECT campaign, name, bool_or({_ALIVE}) AS is_alive,
           CAST(count(*) AS BIGINT) AS n_attempts,
           min(probed_at) AS first_probed_at, max(probed_at) AS last_probed_at
    FROM a GROUP BY campaign, name)"""

CLASSIFY_ATTEMPTS_SQL = f"""
WITH {_DISTINCT_ATTEMPTS}
SELECT probe_id, campaign, pass_name, name, status, error, {_ALIVE} AS is_alive FROM a
"""

FINAL_LIVENESS_SQL = f"""
WITH {_DISTINCT_ATTEMPTS}, {_FINAL}
SELECT * FROM f
"""

RECHECK_RECOVERY_SQL = f"""
WITH {_DISTINCT_ATTEMPTS},
per AS (
    SELECT campaign, name,
           count(*) FILTER (WHERE pass_name = 'fast') AS n_fast,
           count(*) FILTER (WHERE pass_name = 'fast' AND {_ALIVE}) AS n_fast_alive,
           count(*) FILTER (WHERE pass_name = 'recheck') AS n_recheck,
           count(*) FILTER (WHERE pass_name = 'recheck' AND {_ALIVE}) AS n_recheck_alive
    FROM a GROUP BY campaign, name),
c AS (
    SELECT campaign,
           CAST(count(*) FILTER (WHERE n_fast > 0 AND n_fast_alive = 0) AS BIGINT) AS n_first_dead,
           CAST(count(*) FILTER (WHERE n_fast > 0 AND n_fast_alive = 0 AND n_recheck > 0)
                AS BIGINT) AS n_rechecked,
           CAST(count(*) FILTER (WHERE n_fast > 0 AND n_fast_alive = 0 AND n_recheck_alive > 0)
                AS BIGINT) AS n_recovered,
           count(*) FILTER (WHERE n_fast > 0) AS n_with_fast
    FROM per GROUP BY campaign)
SELECT campaign, n_first_dead, n_rechecked, n_recovered,
       CASE WHEN n_first_dead > 0 THEN n_recovered / n_first_dead END AS recovered_share
FROM c WHERE n_with_fast > 0
"""

RECHECK_CANDIDATES_SQL = f"""
WITH {_DISTINCT_ATTEMPTS},
c AS (SELECT * FROM a WHERE campaign = '2021-10'),
per AS (
    SELECT name,
           count(*) FILTER (WHERE pass_name = 'fast') AS n_fast,
           count(*) FILTER (WHERE pass_name = 'fast' AND {_ALIVE}) AS n_fast_alive,
           count(*) FILTER (WHERE pass_name = 'recheck') AS n_recheck,
           count(*) FILTER (WHERE pass_name = 'fast' AND coalesce(error, '') <> 'invalid_url')
               AS n_probeable
    FROM c GROUP BY name),
last_fast AS (
    SELECT name, status AS last_status, error AS last_error FROM (
        SELECT *, row_number() OVER (PARTITION BY name ORDER BY probed_at DESC, probe_id DESC) AS rn
        FROM c WHERE pass_name = 'fast') WHERE rn = 1)
SELECT per.name, last_status, last_error
FROM per JOIN last_fast USING (name)
WHERE n_fast > 0 AND n_fast_alive = 0 AND n_recheck = 0 AND n_probeable > 0
"""

PROBE_RETRY_POLICY_SQL = f"""
WITH {_DISTINCT_ATTEMPTS},
per AS (
    SELECT campaign, name,
           count(*) FILTER (WHERE pass_name = 'fast') AS n_fast,
           count(*) FILTER (WHERE pass_name = 'fast' AND {_ALIVE}) AS n_fast_alive,
           count(*) FILTER (WHERE pass_name = 'recheck') AS n_recheck,
           count(*) FILTER (WHERE pass_name = 'recheck' AND {_ALIVE}) AS n_recheck_alive
    FROM a GROUP BY campaign, name),
last_fast AS (
    SELECT campaign, name,
           CASE WHEN status IS NOT NULL THEN substr(CAST(status AS VARCHAR), 1, 1) || 'xx'
                ELSE coalesce(error, 'unknown') END AS fast_outcome
    FROM (SELECT *, row_number() OVER (PARTITION BY campaign, name
                                       ORDER BY probed_at DESC, probe_id DESC) AS rn
          FROM a WHERE pass_name = 'fast') WHERE rn = 1),
g AS (
    SELECT campaign, fast_outcome, CAST(count(*) AS BIGINT) AS n_names,
           CAST(count(*) FILTER (WHERE n_recheck > 0) AS BIGINT) AS n_rechecked,
           CAST(count(*) FILTER (WHERE n_recheck_alive > 0) AS BIGINT) AS n_recovered
    FROM per JOIN last_fast USING (campaign, name)
    WHERE n_fast > 0 AND n_fast_alive = 0
    GROUP BY campaign, fast_outcome)
SELECT *, CASE WHEN n_rechecked > 0 THEN n_recovered / n_rechecked END AS recovered_share FROM g
"""

PROBE_ERROR_BREAKDOWN_SQL = f"""
WITH {_DISTINCT_ATTEMPTS}
SELECT campaign, pass_name,
       CASE WHEN status IS NOT NULL THEN substr(CAST(status AS VARCHAR), 1, 1) || 'xx'
            ELSE coalesce(error, 'unknown') END AS outcome,
       CAST(count(*) AS BIGINT) AS n_attempts, avg(elapsed_ms) AS mean_elapsed_ms
FROM a GROUP BY ALL
"""

PROBE_RATE_PER_MINUTE_SQL = f"""
WITH {_DISTINCT_ATTEMPTS}
SELECT campaign, pass_name, date_trunc('minute', probed_at) AS minute,
       CAST(count(*) AS BIGINT) AS n_attempts,
       CAST(count(*) FILTER (WHERE {_ALIVE}) AS BIGINT) AS n_alive
FROM a GROUP BY ALL
"""

LIVENESS_CHANGE_SQL = f"""
WITH {_DISTINCT_ATTEMPTS}, {_FINAL},
b AS (SELECT min(campaign) AS first_c, max(campaign) AS last_c FROM f)
SELECT x.name, x.is_alive AS was_alive, y.is_alive,
       CASE WHEN x.is_alive AND NOT y.is_alive THEN 'died'
            WHEN NOT x.is_alive AND y.is_alive THEN 'revived'
            WHEN y.is_alive THEN 'stayed_alive' ELSE 'stayed_dead' END AS change
FROM f x JOIN f y ON x.name = y.name CROSS JOIN b
WHERE x.campaign = b.first_c AND y.campaign = b.last_c
"""

PROBE_ACCURACY_SQL = f"""
WITH {_DISTINCT_ATTEMPTS}, {_FINAL},
starts AS (SELECT campaign, min(probed_at) AS start FROM a GROUP BY campaign),
v AS (
    SELECT s.name, s.verified_at, s.is_alive,
           (SELECT c.campaign FROM starts c WHERE c.start <= s.verified_at
            ORDER BY c.start DESC LIMIT 1) AS campaign
    FROM verified_sites s),
lv AS (
    SELECT campaign, name, is_alive AS verified_alive FROM (
        SELECT *, row_number() OVER (PARTITION BY campaign, name
                                     ORDER BY verified_at DESC, is_alive ASC) AS rn
        FROM v WHERE campaign IS NOT NULL) WHERE rn = 1),
j AS (SELECT f.campaign, f.is_alive, lv.verified_alive FROM f JOIN lv USING (campaign, name)),
g AS (
    SELECT campaign, CAST(count(*) AS BIGINT) AS n_compared,
           CAST(count(*) FILTER (WHERE is_alive AND verified_alive) AS BIGINT) AS n_true_alive,
           CAST(count(*) FILTER (WHERE NOT is_alive AND verified_alive) AS BIGINT) AS n_false_dead,
           CAST(count(*) FILTER (WHERE is_alive AND NOT verified_alive) AS BIGINT) AS n_false_alive,
           CAST(count(*) FILTER (WHERE NOT is_alive AND NOT verified_alive) AS BIGINT) AS n_true_dead
    FROM j GROUP BY campaign)
SELECT *, CASE WHEN n_true_alive + n_false_dead > 0
               THEN n_false_dead / (n_true_alive + n_false_dead) END AS false_dead_rate
FROM g
"""

LIVENESS_UPSERT_SQL = f"""
WITH {_DISTINCT_ATTEMPTS}, {_FINAL}
SELECT name, arg_max(is_alive, campaign) AS is_alive, max(campaign) AS campaign,
       min(campaign) AS first_seen_campaign, CAST(count(*) AS BIGINT) AS n_campaigns
FROM f GROUP BY name
"""
