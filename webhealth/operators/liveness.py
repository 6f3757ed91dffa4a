"""The liveness checker's probe log: targets, verdicts and checker quality.

The log has one row per HTTP HEAD attempt.  Rows may be repeated (same
``probe_id``) and may be written long after the probe was sent, so every
operator keys on ``probe_id`` and ``probed_at``, never on write order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webhealth.functions.liveness import attempt_alive, minute_of, outcome_class, repaired_name

FIRST_CAMPAIGN = "2021-04"


def probe_targets(names: DataFrame) -> DataFrame:
    """``name, target, probe_url`` for each distinct listed name."""
    return (names.select("name").where(F.col("name").isNotNull()).distinct()
            .select("name", repaired_name("name").alias("target"))
            .select("name", "target", F.concat(F.lit("http://"), F.col("target")).alias("probe_url")))


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """One row per ``probe_id``.

    Repeated log rows are exact copies, so a whole-row ``distinct`` gives one
    row per id; unlike ``dropDuplicates`` on the id, it plans as a hash
    aggregate with map-side combining instead of a sort.
    """
    return attempts.distinct()


def classify_attempts(attempts: DataFrame) -> DataFrame:
    """Every distinct attempt with ``is_alive`` from its HTTP outcome."""
    return distinct_attempts(attempts).withColumn("is_alive", attempt_alive("status"))


def final_liveness(classified: DataFrame) -> DataFrame:
    """One verdict per (campaign, name): alive if any attempt was alive.

    A slow recheck that answers therefore overturns a failed fast attempt.
    Names are matched exactly as listed.
    """
    return (classified.groupBy("campaign", "name")
            .agg(F.bool_or("is_alive").alias("is_alive"),
                 F.count("*").alias("n_attempts"),
                 F.min("probed_at").alias("first_probed_at"),
                 F.max("probed_at").alias("last_probed_at")))


def _per_name_passes(classified: DataFrame) -> DataFrame:
    fast = F.col("pass_name") == "fast"
    recheck = F.col("pass_name") == "recheck"
    return (classified.groupBy("campaign", "name")
            .agg(F.count_if(fast).alias("n_fast"),
                 F.count_if(fast & F.col("is_alive")).alias("n_fast_alive"),
                 F.count_if(fast & (F.coalesce(F.col("error"), F.lit("")) != "invalid_url"))
                 .alias("n_fast_probeable"),
                 F.count_if(recheck).alias("n_recheck"),
                 F.count_if(recheck & F.col("is_alive")).alias("n_recheck_alive"),
                 F.max_by(F.struct("status", "error"),
                          F.when(fast, F.struct("probed_at", "probe_id"))).alias("last_fast")))


def recheck_recovery(classified: DataFrame) -> DataFrame:
    """Per campaign: names dead on the fast pass, rechecked, and found alive."""
    per_name = _per_name_passes(classified)
    first_dead = (F.col("n_fast") > 0) & (F.col("n_fast_alive") == 0)
    out = (per_name.groupBy("campaign")
           .agg(F.count_if(F.col("n_fast") > 0).alias("_with_fast"),
                F.count_if(first_dead).alias("n_first_dead"),
                F.count_if(first_dead & (F.col("n_recheck") > 0)).alias("n_rechecked"),
                F.count_if(first_dead & (F.col("n_recheck_alive") > 0)).alias("n_recovered"))
           .where(F.col("_with_fast") > 0))
    return out.select("campaign", "n_first_dead", "n_rechecked", "n_recovered",
                      F.try_divide(F.col("n_recovered").cast("double"),
                                   F.when(F.col("n_first_dead") > 0, F.col("n_first_dead")))
                      .alias("recovered_share"))


def recheck_candidates(classified: DataFrame, campaign: str) -> DataFrame:
    """Names of ``campaign`` still owed a slow recheck after a stopped run.

    Their fast attempts all failed, no recheck was logged, and at least one
    fast attempt had a URL to request.  The latest fast outcome is reported.
    """
    per_name = _per_name_passes(classified.where(F.col("campaign") == campaign))
    return (per_name.where((F.col("n_fast") > 0) & (F.col("n_fast_alive") == 0)
                           & (F.col("n_recheck") == 0) & (F.col("n_fast_probeable") > 0))
            .select("name", F.col("last_fast.status").alias("last_status"),
                    F.col("last_fast.error").alias("last_error")))


def probe_error_breakdown(attempts: DataFrame) -> DataFrame:
    """Attempts and mean response time per campaign, pass and outcome class."""
    return (distinct_attempts(attempts)
            .withColumn("outcome", outcome_class("status", "error"))
            .groupBy("campaign", "pass_name", "outcome")
            .agg(F.count("*").alias("n_attempts"),
                 F.avg("elapsed_ms").cast("double").alias("mean_elapsed_ms")))


def last_outcomes(attempts: DataFrame, campaign: str) -> DataFrame:
    """``name, outcome``: the class of each name's latest attempt in a campaign."""
    return (attempts.where(F.col("campaign") == campaign)
            .select("name", "probed_at", "probe_id", outcome_class("status", "error").alias("outcome"))
            .groupBy("name").agg(F.max_by("outcome", F.struct("probed_at", "probe_id")).alias("outcome")))


def probe_rate_per_minute(attempts: DataFrame) -> DataFrame:
    """Attempts sent (and alive) per minute of probe time, per campaign and pass."""
    return (classify_attempts(attempts)
            .withColumn("minute", minute_of("probed_at"))
            .groupBy("campaign", "pass_name", "minute")
            .agg(F.count("*").alias("n_attempts"), F.count_if("is_alive").alias("n_alive")))


def approx_latency_quantiles(attempts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50 / p90 / p99 of ``elapsed_ms`` per campaign and pass (values that occur)."""
    q = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], accuracy)
    return (distinct_attempts(attempts).where(F.col("elapsed_ms").isNotNull())
            .groupBy("campaign", "pass_name").agg(q.alias("q"))
            .select("campaign", "pass_name", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def liveness_change(final: DataFrame) -> DataFrame:
    """Names with a verdict in both the first and the last campaign, and what changed."""
    bounds = final.agg(F.min("campaign").alias("first"), F.max("campaign").alias("last")).first()
    first = final.where(F.col("campaign") == bounds["first"]).select(
        "name", F.col("is_alive").alias("was_alive"))
    last = final.where(F.col("campaign") == bounds["last"]).select("name", "is_alive")
    change = (F.when(F.col("was_alive") & ~F.col("is_alive"), "died")
              .when(~F.col("was_alive") & F.col("is_alive"), "revived")
              .when(F.col("is_alive"), "stayed_alive").otherwise("stayed_dead"))
    return first.join(last, "name").select("name", "was_alive", "is_alive", change.alias("change"))


def campaign_starts(attempts: DataFrame) -> list[tuple[str, object]]:
    """``(campaign, start)`` pairs, earliest first; campaigns are few."""
    rows = attempts.groupBy("campaign").agg(F.min("probed_at").alias("start")).collect()
    return sorted(((r["campaign"], r["start"]) for r in rows), key=lambda r: r[1])


def campaign_at(ts: F.Column, starts: list[tuple[str, object]]) -> F.Column:
    """The latest campaign starting at or before ``ts`` (null before all)."""
    expr = None
    for campaign, start in reversed(starts):
        cond = ts >= F.lit(start)
        expr = F.when(cond, F.lit(campaign)) if expr is None else expr.when(cond, F.lit(campaign))
    return expr if expr is not None else F.lit(None).cast("string")


def latest_verification(verified: DataFrame, keys: list[str]) -> DataFrame:
    """The latest hand verdict per key; at equal time a 'dead' verdict wins."""
    return (verified.groupBy(*keys)
            .agg(F.max_by("is_alive", F.struct("verified_at", (~F.col("is_alive")).alias("dead")))
                 .alias("verified_alive")))


def probe_accuracy(final: DataFrame, attempts: DataFrame, verified: DataFrame) -> DataFrame:
    """Checker verdicts against hand-verified ones, per campaign."""
    starts = campaign_starts(attempts)
    assigned = verified.withColumn("campaign", campaign_at(F.col("verified_at"), starts)) \
        .where(F.col("campaign").isNotNull())
    truth = latest_verification(assigned, ["campaign", "name"])
    both = final.select("campaign", "name", "is_alive").join(truth, ["campaign", "name"])
    alive, v = F.col("is_alive"), F.col("verified_alive")
    out = both.groupBy("campaign").agg(
        F.count("*").alias("n_compared"),
        F.count_if(alive & v).alias("n_true_alive"),
        F.count_if(~alive & v).alias("n_false_dead"),
        F.count_if(alive & ~v).alias("n_false_alive"),
        F.count_if(~alive & ~v).alias("n_true_dead"))
    denom = F.col("n_true_alive") + F.col("n_false_dead")
    return out.withColumn("false_dead_rate",
                          F.try_divide(F.col("n_false_dead").cast("double"), F.when(denom > 0, denom)))


def probe_coverage_gaps(graph_names: DataFrame, attempts: DataFrame,
                        campaign: str = FIRST_CAMPAIGN) -> DataFrame:
    """Graph domains never probed, and probed names outside the graph."""
    probed = (attempts.where(F.col("campaign") == campaign).select("name").distinct()
              .withColumn("probed", F.lit(True)))
    graph = graph_names.select("name").distinct().withColumn("in_graph", F.lit(True))
    both = graph.join(probed, "name", "full_outer")
    return (both.where(F.col("probed").isNull() | F.col("in_graph").isNull())
            .select("name", F.when(F.col("probed").isNull(), "unprobed")
                    .otherwise("not_in_graph").alias("gap")))


def recheck_by_failure(classified: DataFrame) -> DataFrame:
    """Per campaign and fast-pass failure class: how often a recheck overturns it.

    A name counts under the outcome class of its latest fast attempt (by
    ``probed_at``, ties to the greater ``probe_id``) when all its fast
    attempts failed.  ``recovered_share`` is over the rechecked names, so a
    stopped recheck run does not bias it; it tells which failure classes
    deserve a slow second attempt.
    """
    per_name = _per_name_passes(classified)
    first_dead = (F.col("n_fast") > 0) & (F.col("n_fast_alive") == 0)
    outcome = outcome_class(F.col("last_fast.status"), F.col("last_fast.error"))
    out = (per_name.where(first_dead).withColumn("fast_outcome", outcome)
           .groupBy("campaign", "fast_outcome")
           .agg(F.count("*").alias("n_names"),
                F.count_if(F.col("n_recheck") > 0).alias("n_rechecked"),
                F.count_if(F.col("n_recheck_alive") > 0).alias("n_recovered")))
    return out.withColumn(
        "recovered_share",
        F.try_divide(F.col("n_recovered").cast("double"),
                     F.when(F.col("n_rechecked") > 0, F.col("n_rechecked"))))
