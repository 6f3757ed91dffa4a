"""HTML pages: decoding response records, anchors, links and page text.

Header parsing, filtering and charset decoding are JVM expressions.  Only
bodies in chunked transfer coding or gzip content coding pass through a
Pandas UDF, and the UDF receives null for every other row, so plain bodies
never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webhealth.functions import html as H
from webhealth.functions import http
from webhealth.functions.urls import host_of
from webhealth.operators.records import valid_records, sample_records


def decode_pages(records: DataFrame, distinct: bool = True) -> DataFrame:
    """``record_id, url, crawl, fetched_at, html`` for each HTML 200 response.

    ``distinct=False`` keeps repeated copies of a record; callers whose own
    aggregation absorbs copies use it to skip a shuffle of page text.
    """
    responses = (http.with_http_fields(
        valid_records(records).where(F.col("warc_type") == "response")
        .select("record_id", F.col("target_uri").alias("url"), "crawl",
                F.col("warc_date").alias("fetched_at"), "block"))
        .where((F.col("status") == 200) & (F.col("mime") == "text/html")))
    encoded = F.col("chunked") | F.col("gzipped")
    unwrapped = http.unwrap_body(F.when(encoded, F.col("raw_body")), F.col("chunked"),
                                 F.col("gzipped"))
    body = F.when(encoded, unwrapped).otherwise(F.col("raw_body"))
    pages = responses.select("record_id", "url", "crawl", "fetched_at",
                             http.decode_text(body, F.col("charset")).alias("html"))
    # Repeated records are exact copies, so whole-row distinct keeps one of each.
    return pages.distinct() if distinct else pages


def extract_anchors(pages: DataFrame) -> DataFrame:
    """One row per anchor start tag: ``record_id, pos, anchor``.

    Anchors inside comments, scripts and styles are not counted; ``pos`` is
    the 0-based order of the anchor in its page.
    """
    return pages.select("record_id", F.posexplode(H.anchor_tags("html")).alias("pos", "anchor"))


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per anchor with an href: ``record_id, url, pos, href``.

    The hrefs are taken before the anchors become rows.  Later, Spark would take them twice:
    for the filter, and for the row.
    """
    hrefs = F.transform(H.anchor_tags("html"), H.href_value)
    return (pages.select("record_id", "url", "crawl", F.posexplode(hrefs).alias("pos", "href"))
            .where(F.col("href").isNotNull()))


def link_hosts(links: DataFrame) -> DataFrame:
    """Links with the host of their page (``src_host``) and of their href (``dst_host``)."""
    return links.withColumn("src_host", host_of("url")).withColumn("dst_host", host_of("href"))


def page_text(pages: DataFrame) -> DataFrame:
    """``record_id, url, text``: the visible text of each page."""
    return pages.select("record_id", "url", H.visible_text("html").alias("text"))


def preview_json(records: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """A few sampled pages as JSON documents with their text and outlinks."""
    chosen = sample_records(records, n=n, seed=seed).select("record_id")
    pages = decode_pages(records.join(F.broadcast(chosen), "record_id", "left_semi"))
    links = (extract_links(pages).groupBy("record_id")
             .agg(F.sort_array(F.collect_list(F.struct("pos", "href"))).alias("outlinks")))
    doc = (page_text(pages).join(pages.select("record_id", "crawl"), "record_id")
           .join(links, "record_id", "left")
           .select("record_id",
                   F.to_json(F.struct("record_id", "url", "crawl", "text",
                                      F.coalesce(F.transform("outlinks", lambda o: o["href"]),
                                                 F.array().cast("array<string>"))
                                      .alias("outlinks"))).alias("json")))
    return doc
