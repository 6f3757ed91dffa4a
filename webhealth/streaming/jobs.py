"""Structured Streaming jobs over the archive records and the probe log.

Every job reads its input as a file stream, keeps its running state in
Spark's state store (checkpointed below the shared folder), and writes its
result to a stored table through ``foreachBatch``, which rewrites only the
parts of the table that the batch's keys fall in.  A replayed micro-batch
writes the same rows again, and a restart resumes from the checkpoint, so
results are exactly the batch results however the input is batched.

Repeated probe rows are dropped per ``probe_id``.  All ids stay in the state
store, so that rows count however late they are logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webhealth.functions.liveness import attempt_alive
from webhealth.operators import domains as D
from webhealth.operators import health as HL
from webhealth.operators import pages as P
from webhealth.operators.util import materialize
from webhealth.session import input_key, work_path
from webhealth.sources import tables
from webhealth.sources.store import PartitionedTable, is_file, signature


def stream_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a stream over ``data_dir`` keeps its progress and output, also for later runs."""
    return work_path(spark, "stream_tables", input_key(data_dir), name)


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """A Parquet file or folder read as a stream, with the batch table's schema.

    A single file is streamed as its folder filtered to that file name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _kept_current(updates: DataFrame, key: list[str], out: str) -> DataFrame:
    """Run a stream of rows that replace those of equal key, and return the table they make."""
    table = PartitionedTable(updates.sparkSession, f"{out}/table", key, updates.schema)
    _run(updates.writeStream.outputMode("update")
         .foreachBatch(lambda batch, _batch_id: table.merge(batch)), f"{out}/checkpoint")
    return table.read()


def deduped_attempts(attempts: DataFrame) -> DataFrame:
    """Streamed attempts, one row per ``probe_id``, with ``is_alive``.

    All ids seen stay in the state store, so a row counts once however late
    it is logged.
    """
    return (attempts.dropDuplicates(["probe_id"])
            .withColumn("is_alive", attempt_alive("status")))


# --- liveness ----------------------------------------------------------------

def stream_liveness_job(spark: SparkSession, attempts_path: str, out: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per (campaign, name) verdicts kept current as attempts arrive."""
    verdicts = (deduped_attempts(file_stream(spark, attempts_path, max_files_per_trigger))
                .groupBy("campaign", "name")
                .agg(F.bool_or("is_alive").alias("is_alive"),
                     F.count("*").alias("n_attempts"),
                     F.min("probed_at").alias("first_probed_at"),
                     F.max("probed_at").alias("last_probed_at")))
    return _kept_current(verdicts, ["campaign", "name"], out)


def stream_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    out = stream_folder(spark, data_dir, "liveness")
    return stream_liveness_job(spark, tables.table_path(data_dir, "probe_attempts"), out)


# --- probe rate ----------------------------------------------------------------

def stream_probe_rate_job(spark: SparkSession, attempts_path: str, out: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Attempts per minute of probe time; a late row updates its minute."""
    rate = (deduped_attempts(file_stream(spark, attempts_path, max_files_per_trigger))
            .groupBy("campaign", "pass_name", F.window("probed_at", "1 minute").alias("w"))
            .agg(F.count("*").alias("n_attempts"), F.count_if("is_alive").alias("n_alive"))
            .select("campaign", "pass_name", F.col("w.start").alias("minute"),
                    "n_attempts", "n_alive"))
    return _kept_current(rate, ["campaign", "pass_name", "minute"], out)


def stream_probe_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    out = stream_folder(spark, data_dir, "probe_rate")
    return stream_probe_rate_job(spark, tables.table_path(data_dir, "probe_attempts"), out)


# --- dead community alerts -------------------------------------------------------

def stream_dead_community_alerts_job(spark: SparkSession, attempts_path: str,
                                     communities: DataFrame, out: str,
                                     campaign: str = "2021-04",
                                     max_files_per_trigger: int | None = None,
                                     **limits) -> DataFrame:
    """Dead communities, updated as verdicts arrive against fixed communities.

    Each micro-batch merges the changed per-name verdicts and re-scores
    only the communities those names belong to; a community whose sites
    come back leaves the list.
    """
    attempts = file_stream(spark, attempts_path, max_files_per_trigger) \
        .where(F.col("campaign") == campaign)
    verdicts = (deduped_attempts(attempts).groupBy("name")
                .agg(F.bool_or("is_alive").alias("is_alive")))
    members = communities.select("id", "name", "label")
    verdict_table = PartitionedTable(spark, f"{out}/verdicts", ["name"], verdicts.schema)

    def dead_among(members: DataFrame) -> DataFrame:
        current = verdict_table.read().withColumn("campaign", F.lit(campaign))
        return HL.dead_communities(HL.community_health(HL.site_status(members, current, campaign)), **limits)

    alert_table = PartitionedTable(spark, f"{out}/alerts", ["label"], dead_among(members).schema)

    def sink(batch: DataFrame, _batch_id: int) -> None:
        batch = materialize(batch)
        verdict_table.merge(batch)
        touched = members.join(batch.select("name"), "name", "left_semi").select("label").distinct()
        alert_table.merge(touched, lambda old, labels: old.join(labels, "label", "left_anti").unionByName(
            dead_among(members.join(labels, "label", "left_semi"))))

    _run(verdicts.writeStream.outputMode("update").foreachBatch(sink), f"{out}/checkpoint")
    return alert_table.read()


def stream_dead_community_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    from webhealth.plans.context import Pipeline

    communities = Pipeline(spark, data_dir).communities
    # Communities are fixed for the life of a stream; those of new records start another.
    crawl = input_key("/" + repr(signature(spark, tables.table_path(data_dir, "warc_records"))))
    out = stream_folder(spark, data_dir, f"dead_alerts-{crawl}")
    return stream_dead_community_alerts_job(
        spark, tables.table_path(data_dir, "probe_attempts"), communities, out)


# --- distinct domain pairs ---------------------------------------------------------

def stream_domain_pairs_job(spark: SparkSession, records_path: str, rules: DataFrame, out: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct external domain pairs kept up to date as captures arrive.

    Stage one runs the batch operators on each micro-batch of records and
    appends that batch's pairs to a staging folder (one folder per batch id,
    overwritten on replay).  Stage two streams the staging folder through a
    state-store dedupe and appends each pair exactly once.
    """
    rules = rules.cache()
    staging = f"{out}/staging"

    def extract(batch: DataFrame, batch_id: int) -> None:
        links = P.link_hosts(P.extract_links(P.decode_pages(batch, distinct=False)))
        host_pairs = (links.select("src_host", "dst_host")
                      .where(F.col("src_host").isNotNull() & F.col("dst_host").isNotNull())
                      .distinct().persist())
        apex = D.link_apex_table(host_pairs, rules)
        pairs = D.distinct_pairs(D.external_pairs(D.domain_pairs(host_pairs, apex)))
        pairs.write.mode("overwrite").parquet(f"{staging}/batch={batch_id:09d}")
        host_pairs.unpersist()

    records = file_stream(spark, records_path, max_files_per_trigger)
    _run(records.writeStream.foreachBatch(extract), f"{out}/checkpoint_extract")
    schema = "src_domain string, dst_domain string"
    if not _has_files(spark, staging):
        return spark.createDataFrame([], schema)
    staged = spark.readStream.schema(schema).parquet(f"{staging}/*")
    distinct = staged.dropDuplicates(["src_domain", "dst_domain"])
    _run(distinct.writeStream.format("parquet").option("path", f"{out}/pairs")
         .outputMode("append"), f"{out}/checkpoint_pairs")
    return spark.read.schema(schema).parquet(f"{out}/pairs")


def _has_files(spark: SparkSession, path: str) -> bool:
    from webhealth.sources.store import list_names
    return bool(list_names(spark, path))


def stream_domain_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = D.parse_suffix_rules(tables.suffix_rules(spark, data_dir))
    out = stream_folder(spark, data_dir, "domain_pairs")
    return stream_domain_pairs_job(spark, tables.table_path(data_dir, "warc_records"), rules, out)
