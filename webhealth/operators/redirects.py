"""Where captured redirects end, so that sites that moved can be told from those that vanished."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webhealth.functions import http
from webhealth.functions.urls import resolve_url
from webhealth.operators.records import valid_records
from webhealth.operators.util import materialize


def redirects(records: DataFrame) -> DataFrame:
    """``url, next``: where the latest capture of each redirecting URL leads.

    Only header fields are compared and shuffled, never payloads.
    """
    heads = (valid_records(records).where("warc_type = 'response'")
             .select("record_id", "warc_date", F.col("target_uri").alias("url"),
                     http.header_text("block").alias("head")))
    location = F.trim(http.header_value("head", "Location"), F.lit(" \t"))
    seen = heads.select("url", F.struct("warc_date", "record_id").alias("at"),
                        F.struct(http.status_code("head").alias("status"), location.alias("location"))
                        .alias("answer"))
    return (seen.groupBy("url").agg(F.max_by("answer", "at").alias("answer"))
            .where("answer.status between 300 and 399 and answer.location != ''")
            .select("url", resolve_url("url", "answer.location").alias("next")))


def redirect_ends(steps: DataFrame) -> DataFrame:
    """``url, final_url, n_hops`` for each ``url, next``; both null where a loop has no end.

    In every round each URL takes over what is known of the URL it has come to, so the
    distance covered doubles.  URLs left over once a round brings none to an end run into a loop.
    """
    state = materialize(steps.select("url", F.col("next").alias("at"),
                                     F.lit(1).cast("bigint").alias("hops"), F.lit(False).alias("ended")))
    open_before, still_open = None, state.count()
    while still_open and still_open != open_before:
        known = state.select(F.col("url").alias("at"), F.col("at").alias("further"),
                             F.col("hops").alias("more"), F.col("ended").alias("its_end"))
        moved = (state.where("not ended").join(known, "at", "left")
                 .select("url", F.coalesce("further", "at").alias("at"),
                         (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"),
                         F.coalesce("its_end", F.lit(True)).alias("ended")))
        state = materialize(state.where("ended").unionByName(moved))
        open_before, still_open = still_open, state.where("not ended").count()
    return state.select("url", F.when(F.col("ended"), F.col("at")).alias("final_url"),
                        F.when(F.col("ended"), F.col("hops")).alias("n_hops"))


def with_sites(ends: DataFrame, apex: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Redirects with the sites of both URLs and whether these are alive.

    ``apex`` maps ``url_host`` and ``final_host`` to domains as ``host, apex``; ``verdicts`` is
    ``name, is_alive``.
    """
    def named(frame: DataFrame, host: str, site: str, alive: str) -> DataFrame:
        known = (apex.join(verdicts.select(F.col("name").alias("apex"), "is_alive"), "apex", "left")
                 .select(F.col("host").alias(host), F.col("apex").alias(site), F.col("is_alive").alias(alive)))
        return frame.join(known, host, "left")

    out = named(named(ends, "url_host", "site", "site_alive"), "final_host", "final_site", "final_alive")
    return out.select("url", "final_url", "n_hops", "site", "final_site", "site_alive", "final_alive")
