"""Sites that carry nearly the same texts as another site.

A site is the set of its phrases: the runs of five words on its pages.  MinHash turns the
set into a short signature, and sites that agree in one band of it meet in a bucket.  What
meets there is only a candidate; the phrases themselves decide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webhealth.operators.util import broadcast_if_small, materialize

PHRASE_WORDS = 5
#: Two sites with four fifths of their phrases in common miss each other in all bands once in a hundred times.
BANDS, BAND_ROWS = 12, 5
#: Sites of a bucket that are compared with all others there at a time, after a first one.
PIVOTS = 16
#: Compared sites that are broadcast to the pages (about 50 bytes each).
MAX_BROADCAST_ENDS = 500_000


def page_phrases(texts: DataFrame) -> DataFrame:
    """``name, phrases``: hashes of the distinct phrases of each page.

    ``texts`` holds ``name, text``, one row per page; case doesn't matter.
    """
    words = texts.select("name", F.split(F.trim(F.lower("text")), r"\s+").alias("w"))
    phrases = F.transform(F.sequence(F.lit(0), F.size("w") - PHRASE_WORDS), lambda i: F.xxhash64(
        *[F.get("w", i + k) for k in range(PHRASE_WORDS)]))
    return (words.where(F.col("name").isNotNull() & (F.size("w") >= PHRASE_WORDS))
            .select("name", F.array_distinct(phrases).alias("phrases")))


def _buckets(pages: DataFrame) -> DataFrame:
    """``bucket, name``: where each site meets others.

    A phrase on several pages changes no minimum, so phrases need not be shuffled for it.
    """
    least = [F.min(F.xxhash64("phrase", F.lit(i))).alias(f"m{i}") for i in range(BANDS * BAND_ROWS)]
    bands = F.array(*[F.xxhash64(F.lit(b), *[f"m{b * BAND_ROWS + i}" for i in range(BAND_ROWS)])
                      for b in range(BANDS)])
    spread = materialize(pages.select("name", F.explode("phrases").alias("phrase")).groupBy("name").agg(*least)
                         .select("name", F.explode(bands).alias("bucket")))
    return spread.join(spread.groupBy("bucket").count().where("count > 1"), "bucket", "left_semi")


def _similar(pairs: DataFrame, pages: DataFrame, min_similarity: float) -> DataFrame:
    """``a, b, similarity`` of those pairs (``a, b``) that are similar enough.

    Only phrases of sites in a pair are shuffled, once, each with the number of its pair.
    """
    pairs = materialize(pairs.withColumn("pair", F.monotonically_increasing_id()))
    ends = pairs.select("pair", F.explode(F.array(
        F.struct(F.col("a").alias("name"), F.lit(1).alias("side")),
        F.struct(F.col("b").alias("name"), F.lit(2).alias("side")))).alias("end")).select("pair", "end.*")
    sides = (pages.join(broadcast_if_small(ends, MAX_BROADCAST_ENDS), "name")
             .select("pair", "side", F.explode("phrases").alias("phrase")).repartition("pair", "phrase")
             .groupBy("pair", "phrase").agg(F.bit_or("side").alias("sides")))
    shared = sides.groupBy("pair").agg((F.count_if(F.col("sides") == 3) / F.count("*")).alias("similarity"))
    return (shared.where(F.col("similarity") >= min_similarity).join(pairs, "pair")
            .select("a", "b", "similarity"))


def mirror_sites(texts: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``name, mirror, similarity`` for each site that has a mirror.

    The similarity is exact: phrases both sites have, divided by those at least one has.
    One site of each bucket, later a few, are compared with all others there, and whoever finds
    a mirror is done.  That settles a large group of copies at once, without listing all its
    pairs; the sites still open go on until each one was compared or has a mirror.
    """
    pages = materialize(page_phrases(texts))
    members = materialize(_buckets(pages))
    other = members.select("bucket", F.col("name").alias("other"))
    order = Window.partitionBy("bucket").orderBy(F.xxhash64("name"), "name")
    waiting, found = members, []
    while not waiting.isEmpty():
        pivots = materialize(waiting.withColumn("place", F.row_number().over(order))
                             .where(F.col("place") <= (PIVOTS if found else 1)).drop("place"))
        pairs = (pivots.join(other, "bucket").where(F.col("name") != F.col("other"))
                 .select(F.least("name", "other").alias("a"), F.greatest("name", "other").alias("b")).distinct())
        similar = materialize(_similar(pairs, pages, min_similarity))
        found.append(similar)
        settled = similar.select(F.explode(F.array("a", "b")).alias("name")).distinct()
        waiting = materialize(waiting.join(pivots, ["bucket", "name"], "left_anti")
                              .join(settled, "name", "left_anti"))
    if not found:
        return members.select("name", F.col("name").alias("mirror"), F.lit(1.0).alias("similarity")).limit(0)
    links = reduce(DataFrame.union, found)
    both = links.select(F.col("a").alias("name"), F.col("b").alias("mirror"), "similarity").union(
        links.select("b", "a", "similarity"))
    return (both.groupBy("name").agg(F.max(F.struct("similarity", "mirror")).alias("best"))
            .select("name", "best.mirror", "best.similarity"))
