"""Archive records: validation, counts, the metadata index and sampling.

Validity is a per-row test (narrow, no shuffle).  Repeated records are exact
copies sharing a ``record_id``; operators that return one row per record
collapse them, while operators whose own aggregation already absorbs copies
(distinct domain pairs, for instance) skip that shuffle.  Because copies are
equal in every column, a whole-row ``distinct`` of a narrow projection (a
hash aggregate) replaces a sort-based ``dropDuplicates`` wherever the row
does not carry the payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webhealth.functions import http
from webhealth.functions.urls import crawl_of

RECORD_TYPES = ("warcinfo", "request", "response", "revisit", "metadata")

VALID_COLUMNS = ("record_id", "warc_file", "offset", "member_length", "warc_type", "target_uri",
                 "warc_date", "ip_address", "content_type", "concurrent_to", "payload_digest",
                 "content_length", "block", "crawl")

INDEX_COLUMNS = ("record_id", "warc_file", "offset", "length", "url", "ts",
                 "status", "mime", "digest")

#: What the stored index holds besides: the HTTP body's length, still encoded,
#: the address of the server, and the crawl.
STORED_COLUMNS = (*INDEX_COLUMNS, "n_body_bytes", "ip_address", "crawl")


def malformed_reason() -> F.Column:
    """Why a record is malformed, or null for a valid one.

    A capture whose block length differs from its declared length was cut
    short (or padded); an unknown record type or a missing target URI on a
    non-``warcinfo`` record cannot be placed in the graph.
    """
    n = F.length("block")
    return (F.when(F.col("block").isNull(), F.lit("missing_block"))
            .when(n < F.col("content_length"), F.lit("truncated"))
            .when(n != F.col("content_length"), F.lit("length_mismatch"))
            .when(~F.coalesce(F.col("warc_type").isin(*RECORD_TYPES), F.lit(False)),
                  F.lit("unknown_type"))
            .when((F.col("warc_type") != "warcinfo") & F.col("target_uri").isNull(),
                  F.lit("missing_target_uri")))


def valid_records(records: DataFrame) -> DataFrame:
    """Valid rows with their crawl; repeated copies are still present."""
    return (records.where(malformed_reason().isNull())
            .withColumn("crawl", crawl_of("warc_file")))


def quarantine(records: DataFrame) -> DataFrame:
    """One row per malformed record: ``record_id``, ``reason``."""
    return (records.select("record_id", malformed_reason().alias("reason"))
            .where(F.col("reason").isNotNull())
            .distinct())


def damaged_records(records: DataFrame) -> DataFrame:
    """Where each malformed record lies: ``warc_file, offset, record_id, reason``."""
    return (records.select("warc_file", "offset", "record_id", malformed_reason().alias("reason"))
            .where(F.col("reason").isNotNull()).distinct())


def validate_records(records: DataFrame) -> DataFrame:
    """The clean record set: one row per valid ``record_id``, with its crawl."""
    return valid_records(records).dropDuplicates(["record_id"]).select(*VALID_COLUMNS)


def record_count(records: DataFrame) -> DataFrame:
    """Distinct records and their declared bytes per crawl and record type.

    Truncated records count.  Only metadata columns are read.
    """
    per_record = (records.select("record_id", "warc_type", "content_length",
                                 crawl_of("warc_file").alias("crawl"))
                  .groupBy("crawl", "warc_type", "record_id")
                  .agg(F.max("content_length").alias("content_length")))
    return (per_record.groupBy("crawl", "warc_type")
            .agg(F.count("*").alias("n_records"),
                 F.sum("content_length").cast("bigint").alias("n_bytes")))


def response_index(records: DataFrame) -> DataFrame:
    """Metadata index: one entry per valid distinct response record.

    Status and media type come from the HTTP header via JVM expressions,
    so building the index never ships a payload to Python.
    """
    responses = valid_records(records).where(F.col("warc_type") == "response")
    return (http.with_http_fields(responses.select(
        "record_id", "warc_file", "offset", F.col("member_length").alias("length"),
        F.col("target_uri").alias("url"), F.col("warc_date").alias("ts"),
        F.col("payload_digest").alias("digest"), "ip_address", "crawl", "block"))
        .withColumn("n_body_bytes", F.length("raw_body").cast("bigint"))
        .select(*STORED_COLUMNS)
        .distinct())


def html_responses(index: DataFrame) -> DataFrame:
    """HTML page captures of the index, with the length of their HTTP body."""
    return html_entries(index).select("record_id", "warc_file", "offset", "url", "status", "mime",
                                      "n_body_bytes")


def html_entries(index: DataFrame) -> DataFrame:
    """Index entries of the captures that are decoded as pages."""
    return index.where((F.col("status") == 200) & (F.col("mime") == "text/html"))


def manifest_reconcile(manifest: DataFrame, records: DataFrame) -> DataFrame:
    """Each listed or loaded archive file with its state.

    ``missing``: listed, nothing loaded; ``unlisted``: loaded, not listed;
    ``short`` / ``extra``: fewer / more distinct records than listed;
    ``complete`` otherwise.
    """
    per_record = (records.select("warc_file", "record_id",
                                 (F.length("block") < F.col("content_length")).alias("cut"))
                  .groupBy("warc_file", "record_id").agg(F.max("cut").alias("cut")))
    found = (per_record.groupBy("warc_file")
             .agg(F.count("*").alias("n_found"),
                  F.count_if(F.col("cut")).alias("n_truncated")))
    listed = manifest.select("warc_file", F.col("record_count").alias("expected"),
                             F.lit(True).alias("listed"))
    joined = listed.join(found, "warc_file", "full_outer")
    n_found = F.coalesce(F.col("n_found"), F.lit(0)).cast("bigint")
    is_listed = F.coalesce(F.col("listed"), F.lit(False))
    state = (F.when(is_listed & (n_found == 0), "missing")
             .when(~is_listed, "unlisted")
             .when(F.col("expected").isNotNull() & (n_found < F.col("expected")), "short")
             .when(n_found > F.col("expected"), "extra")
             .otherwise("complete"))
    return joined.select(
        "warc_file", is_listed.alias("listed"), F.col("expected").cast("int").alias("expected"),
        n_found.alias("n_found"),
        F.coalesce(F.col("n_truncated"), F.lit(0)).cast("bigint").alias("n_truncated"),
        state.alias("state"))


def sample_records(records: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """At most ``n`` distinct valid response records, chosen at random.

    Each record gets a seeded hash of its id as a random key and the ``n``
    smallest keys win: every record can be chosen, the same seed and input
    give the same rows, and Spark keeps only a top-``n`` per task.
    """
    candidates = (valid_records(records).where(F.col("warc_type") == "response")
                  .select("record_id", F.col("target_uri").alias("url"), "crawl")
                  .distinct())
    key = F.xxhash64(F.lit(int(seed)), F.col("record_id"))
    return (candidates.withColumn("_key", key)
            .orderBy("_key", "record_id").limit(int(n))
            .drop("_key"))
