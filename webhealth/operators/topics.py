"""The words that set communities apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webhealth.operators.util import materialize


def community_topics(texts: DataFrame, communities: DataFrame, k: int = 10) -> DataFrame:
    """``label, rank, word, n_sites, score``: the ``k`` most telling words of each community.

    ``texts`` holds ``name, text``, one row per page.  A word counts once per site.  With ``p``
    the share of the community's sites that use it, and ``q`` that of all sites, its score is
    ``p * ln(p / q)``: high for words that many of its sites use and few others do.  Only
    sites with pages count.
    """
    members = communities.select("name", "label")
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    # Each site also has a null word, which counts the sites of a community.
    found = texts.select("name", F.explode(F.array_append(F.coalesce(words, F.array().cast("array<string>")),
                                                          F.lit(None).cast("string"))).alias("word")).distinct()
    counts = materialize(found.join(members, "name").groupBy("label", "word").agg(F.count("*").alias("n_sites")))
    uses = counts.where(F.col("word").isNotNull())
    anywhere = uses.groupBy("word").agg(F.sum("n_sites").alias("n_anywhere"))
    sizes = counts.where(F.col("word").isNull()).select("label", F.col("n_sites").alias("size"))
    n_all = sizes.agg(F.sum("size")).first()[0] or 1
    p = F.col("n_sites") / F.col("size")
    score = F.round(p * F.ln(p / (F.col("n_anywhere") / F.lit(n_all))), 9)
    order = Window.partitionBy("label").orderBy(F.desc("score"), "word")
    return (uses.join(anywhere, "word").join(sizes, "label").withColumn("score", score)
            .where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("label", "rank", "word", "n_sites", "score"))
