"""A stored table of site-to-site links over all crawls, merged one crawl at a time.

Each crawl's links are counted once and kept in a folder of their own; a small
marker per crawl names the folder that counts.  So merging a crawl writes only
that crawl's rows, merging it again changes nothing, the order does not matter,
and a run that stops halfway leaves the table as it was.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webhealth.functions.urls import host_of
from webhealth.operators import domains as D
from webhealth.operators import pages as P
from webhealth.operators import records as R
from webhealth.operators.util import materialize
from webhealth.plans.context import Pipeline
from webhealth.session import input_key, work_path
from webhealth.sources import store, tables

LINKS = "crawl string, src_domain string, dst_domain string, n_links bigint"
SITES = "crawl string, name string"


def merged_crawls(spark: SparkSession, table_path: str) -> dict[str, dict]:
    """``crawl -> marker`` for every crawl whose links are in the table."""
    out = {}
    for name in store.list_names(spark, f"{table_path}/crawls"):
        try:
            marker = json.loads(store.read_marker(spark, f"{table_path}/crawls/{name}") or "")
        except ValueError:  # half written when a run stopped: not merged
            continue
        out[marker["crawl"]] = marker
    return out


def crawl_links(records: DataFrame, rules: DataFrame) -> DataFrame:
    """``crawl, src_domain, dst_domain, n_links``: external links of the records, copies counted once."""
    links = P.link_hosts(P.extract_links(P.decode_pages(records, distinct=False)))
    # Stored, as both the hosts' domains and the pairs are read from it.
    hosts = materialize(links.select("record_id", "pos", "crawl", "src_host", "dst_host").distinct()
                        .groupBy("crawl", "src_host", "dst_host").agg(F.count("*").alias("n")))
    pairs = D.external_pairs(D.domain_pairs(hosts, D.link_apex_table(hosts, rules)))
    return pairs.groupBy("crawl", "src_domain", "dst_domain").agg(F.sum("n").alias("n_links"))


def merge_crawls(p: Pipeline, table_path: str) -> list[str]:
    """Merge the crawls that are new, or whose pages or suffix rules changed; returns their ids.

    The pages of all of them are read in one pass; then each crawl is merged by itself.
    """
    spark = p.spark
    rules = store.signature(spark, tables.table_path(p.data_dir, "suffix_rules"))
    pages = R.html_entries(p.index).select("crawl", "url", "record_id")
    state = pages.groupBy("crawl").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("record_id").cast("decimal(20,0)")).alias("ids"))
    done, versions = merged_crawls(spark, table_path), {}
    for row in sorted(state.collect()):
        version = input_key("/" + repr((row["n"], row["ids"], rules)))
        if done.get(row["crawl"], {}).get("version") != version:
            versions[row["crawl"]] = version
    if not versions:
        return []
    # The prefixes are pushed down to the scan, which then skips other crawls' row groups.
    records = p.records.where(reduce(or_, [F.col("warc_file").startswith(f"{c}/") for c in versions]))
    links = materialize(crawl_links(records, p.rules))
    hosts = pages.where(F.col("crawl").isin(*versions)).select("crawl", host_of("url").alias("host")).distinct()
    sites = materialize(D.with_apex(hosts, "host", "name", D.apex_lookup(hosts, p.rules))
                        .select("crawl", "name").distinct())
    for crawl, version in versions.items():
        folder = f"{table_path}/data/{uuid.uuid4().hex}"
        links.where(F.col("crawl") == crawl).write.parquet(f"{folder}/links")
        sites.where(F.col("crawl") == crawl).write.parquet(f"{folder}/sites")
        store.write_marker(spark, f"{table_path}/crawls/{input_key('/' + crawl)}", json.dumps(
            {"crawl": crawl, "version": version, "folder": folder}))
    return list(versions)


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    """When each pair of sites was linked, and whether it still is.

    A link that is missing in the latest crawl is ``gone`` only if its source
    was crawled then, and ``unknown`` otherwise.
    """
    done = merged_crawls(spark, table_path)

    def stored(part: str, schema: str) -> DataFrame:
        folders = [f"{m['folder']}/{part}" for m in done.values()]
        return spark.read.schema(schema).parquet(*folders) if done else spark.createDataFrame([], schema)

    links, sites = stored("links", LINKS), stored("sites", SITES)
    latest = F.lit(max(done, default=None))
    crawled = (sites.where((F.col("crawl") == latest) & F.col("name").isNotNull())
               .select(F.col("name").alias("src_domain"), F.lit(True).alias("crawled")).distinct())
    pairs = links.groupBy("src_domain", "dst_domain").agg(
        F.min("crawl").alias("first_crawl"), F.max("crawl").alias("last_crawl"),
        F.count("*").alias("n_crawls"), F.max_by("n_links", "crawl").alias("n_links_last"))
    state = (F.when(F.col("last_crawl") == latest, "present")
             .when(F.col("crawled"), "gone").otherwise("unknown"))
    return pairs.join(crawled, "src_domain", "left").select(
        "src_domain", "dst_domain", "first_crawl", "last_crawl", "n_crawls", "n_links_last",
        state.alias("state"))


def link_history(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the crawls not merged yet into the stored link table, and read it."""
    path = table_path or work_path(spark, "link_history", input_key(data_dir))
    merge_crawls(Pipeline(spark, data_dir), path)
    return read_history(spark, path)
