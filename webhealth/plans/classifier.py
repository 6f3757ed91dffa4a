"""A liveness classifier trained on hand-verified verdicts.

The checker calls a site dead on any failure or 4xx / 5xx answer, which
misses sites that block HEAD requests (403, 405, 429) or were slow once.
This job learns, from people's verdicts, how the checker's evidence maps to
real liveness: per-name attempt outcomes of the campaign, the later
campaign's verdict, and the site's place in the graph (PageRank and its
community's health).  Spark ML's logistic regression fits the model on the
executors; names whose SHA-1 ends in 0-3 are held out from training so the
model can be evaluated on them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webhealth.functions.urls import sha1_hex
from webhealth.operators import liveness as L
from webhealth.operators.util import materialize, shuffled_joins
from webhealth.plans.context import Pipeline
from webhealth.sources import tables

# Verdicts before this instant (UTC) label the first campaign's names.
LABEL_CUTOFF = datetime(2021, 7, 1, tzinfo=timezone.utc)

ERRORS = ("timeout", "dns_failure", "connection_refused", "connection_reset", "tls_error",
          "invalid_url")


def is_holdout(name: F.Column | str = "name") -> F.Column:
    """Hold-out names: hex SHA-1 of the name ends in 0, 1, 2 or 3."""
    return F.substring(sha1_hex(name), -1, 1).isin("0", "1", "2", "3")


def attempt_features(classified: DataFrame, campaign: str) -> DataFrame:
    """Per-name evidence from one campaign's attempts."""
    c = classified.where(F.col("campaign") == campaign)
    status = F.col("status")
    fast = F.col("pass_name") == "fast"
    aggs = [
        F.bool_or("is_alive").cast("double").alias("checker_alive"),
        F.count("*").cast("double").alias("n_attempts"),
        F.count_if(fast & F.col("is_alive")).cast("double").alias("fast_alive"),
        F.count_if(~fast).cast("double").alias("n_recheck"),
        F.count_if(~fast & F.col("is_alive")).cast("double").alias("recheck_alive"),
        F.count_if(status.isNotNull()).cast("double").alias("n_answered"),
        F.count_if(status.isin(403, 405, 429)).cast("double").alias("n_blocked"),
        F.count_if(status.isin(404, 410)).cast("double").alias("n_missing"),
        F.count_if(status.between(500, 599)).cast("double").alias("n_server_error"),
        F.count_if(status.between(300, 399)).cast("double").alias("n_redirect"),
        F.avg(F.log1p(F.col("elapsed_ms"))).alias("log_elapsed"),
    ]
    aggs += [F.count_if(F.col("error") == e).cast("double").alias(f"n_{e}") for e in ERRORS]
    return c.groupBy("name").agg(*aggs)


def verified_labels(verified: DataFrame, cutoff: datetime = LABEL_CUTOFF) -> DataFrame:
    """``name, label``: latest verdict before ``cutoff``; 'dead' wins ties."""
    before = verified.where(F.col("verified_at") < F.lit(cutoff))
    return L.latest_verification(before, ["name"]).select(
        "name", F.col("verified_alive").cast("double").alias("label"))


def feature_table(p: Pipeline, verified: DataFrame, campaign: str = L.FIRST_CAMPAIGN,
                  later_campaign: str = "2021-10") -> DataFrame:
    base = attempt_features(p.classified, campaign)
    later = (p.final.where(F.col("campaign") == later_campaign)
             .select("name", F.col("is_alive").cast("double").alias("later_alive"),
                     F.lit(1.0).alias("has_later")))
    status = p.status(campaign)
    graph = (status.join(p.health(campaign).select("label", F.col("health").alias("comm_health"),
                                                   F.col("size").alias("comm_size")), "label")
             .join(p.ranks.select("id", "rank"), "id")
             .select("name", F.lit(1.0).alias("in_graph"), F.log1p("rank").alias("log_rank"),
                     F.coalesce("comm_health", F.lit(0.5)).alias("comm_health"),
                     F.log1p("comm_size").alias("log_comm_size")))
    out = (base.join(later, "name", "left").join(graph, "name", "left")
           .join(verified_labels(verified), "name", "left"))
    return out.na.fill(0.0, subset=[c for c in out.columns if c not in ("name", "label")])


def liveness_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, p_alive`` for every name with a verdict in the first campaign."""
    p = Pipeline(spark, data_dir)
    features = feature_table(p, tables.verified_sites(spark, data_dir))
    with shuffled_joins(spark):  # stored, as training and scoring read it many times
        features = materialize(features)
    cols = [c for c in features.columns if c not in ("name", "label")]
    train = features.where(F.col("label").isNotNull() & ~is_holdout("name"))
    classes = {r[0] for r in train.select("label").distinct().collect()}
    if len(classes) < 2:
        # Without both classes to learn from, the checker's own verdict is the estimate.
        return features.select("name", (F.col("checker_alive") * 0.9 + 0.05).alias("p_alive"))
    model = MLPipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.1,
                           elasticNetParam=0.0, maxIter=100),
    ]).fit(train)
    scored = model.transform(features)
    return scored.select("name", vector_to_array("probability")[1].alias("p_alive"))
