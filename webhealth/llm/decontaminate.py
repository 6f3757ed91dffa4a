"""Find benchmark passages in a corpus with a prefix-filtered join.

A benchmark item is cut into windows of consecutive words.  A document holds a
window only if it holds every shingle of it, so joining on one shingle of each
window is enough to find all candidates, and joining on the *rarest* one keeps
them few.  A candidate gives the place where the window would have to start;
if the document has room for it there, the words themselves are compared.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webhealth.operators.util import materialize

#: ASCII characters that are neither digits nor small letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Benchmark shingles that are broadcast at once (a row takes about 100 bytes).
SHINGLES_PER_BLOCK = 200_000


def words(text: Column) -> Column:
    """The words of a text, ASCII letters in lower case; none for a null text."""
    lowered = F.when(text.rlike(r"[^\x00-\x7F]"),
                     F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
                     ).otherwise(F.lower(text))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def shingles(tokens: Column, size: int) -> Column:
    """A hash of the run of ``size`` words that begins at each word (shorter at the end)."""
    return F.transform(tokens, lambda w, i: F.xxhash64(
        w, *[F.get(tokens, i + k) for k in range(1, size)]))


def item_windows(items: DataFrame, id_col: str, text_col: str, window_words: int) -> DataFrame:
    """``item_id, window`` for each run of ``window_words`` words of each item."""
    split = items.select(F.col(id_col).alias("item_id"), words(F.col(text_col)).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window_words + 1, F.lit(1)))
    return (split.where(F.size("w") > 0).select("item_id", "w", F.explode(starts).alias("at"))
            .select("item_id", F.slice("w", F.col("at"), F.lit(window_words)).alias("window"))
            .distinct())


def _shingle_matches(texts: DataFrame, table: DataFrame, size: int, *extra: str) -> DataFrame:
    """Join each shingle of ``texts`` (``key, w``) with ``table`` on ``shingle``.

    The table is broadcast in blocks of a fixed number of rows, each against
    all texts, so that a large benchmark needs more passes and not more memory.
    """
    spots = texts.select(*extra, F.posexplode(shingles(F.col("w"), size)).alias("at", "shingle"))
    blocks = max(1, -(-table.count() // SHINGLES_PER_BLOCK))
    found = None
    for block in range(blocks):
        part = table.where(F.pmod(F.xxhash64("shingle", F.lit(1)), F.lit(blocks)) == block)
        here = spots.join(F.broadcast(part), "shingle")
        found = here if found is None else found.union(here)
    return found


def _candidates(texts: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """``key, start, window`` where the rarest shingle of a window fits into a text."""
    parts = materialize(
        windows.select("window", F.posexplode(shingles(F.col("window"), size))
                       .alias("offset", "shingle"))
        .where(F.col("offset") <= F.size("window") - size))
    counts = (_shingle_matches(texts, parts.select("shingle").distinct(), size)
              .groupBy("shingle").count())
    rarest = materialize(
        parts.join(counts, "shingle").groupBy("window")
        .agg(F.count("*").alias("known"),
             F.min(F.struct("count", "shingle", "offset")).alias("least"))
        # A window with a shingle that no text has is in no text.
        .where(F.col("known") == F.size("window") - size + 1)
        .select("window", "least.shingle", "least.offset"))
    return (_shingle_matches(texts, rarest, size, "key", F.size("w").alias("n"))
            .withColumn("start", F.col("at") - F.col("offset"))
            .where((F.col("start") >= 0) & (F.col("start") + F.size("window") <= F.col("n")))
            .select("key", "start", "window"))


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
                  window_words: int = 13, shingle_words: int = 3,
                  one_in: int = 20) -> DataFrame:
    """How much of each document consists of benchmark passages.

    A document word is *hit* if it lies in an occurrence of ``window_words``
    consecutive words of an item (of the whole item, if it is shorter).
    Returns for each row of ``docs``: the id, ``n_words``, ``n_hit``,
    ``item_ids`` (sorted as text; of the items with an occurring window) and
    ``contaminated`` (at least one word is hit, and one in ``one_in``
    or more).

    A null or empty text has no words, and a null or empty item no window.
    Rows that share an id are judged by their own texts; a null id is kept.
    Other columns are not read.
    """
    text = F.col(text_col)
    texts = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash"))
                        .alias("key"), words(text).alias("w"))
    windows = materialize(item_windows(items, item_id, item_text, window_words))
    distinct = windows.select("window").distinct()
    length = F.least(F.size("window"), F.lit(shingle_words))
    sizes = [r[0] for r in distinct.select(length).distinct().collect()]
    found = None
    for size in sorted(sizes):
        part = _candidates(texts, distinct.where(length == size), size)
        found = part if found is None else found.union(part)
    if found is None:
        return texts.select(F.col("key.id").alias(id_col), F.size("w").cast("long").alias("n_words"),
                            F.lit(0).cast("long").alias("n_hit"),
                            F.array().cast("array<string>").alias("item_ids"),
                            F.lit(False).alias("contaminated"))
    spots = found.groupBy("key").agg(F.collect_set(F.struct("start", "window")).alias("spots"))
    verified = materialize(
        texts.join(spots, "key", "left")
        .select("key", F.size("w").cast("long").alias("n_words"),
                F.filter("spots", lambda s: F.slice(F.col("w"), s["start"] + 1, F.size(s["window"]))
                         == s["window"]).alias("spots")))
    covered = F.array_distinct(F.flatten(F.transform("spots", lambda s: F.sequence(
        s["start"], s["start"] + F.size(s["window"]) - 1))))
    held = (verified.select("key", F.explode(F.array_distinct("spots.window")).alias("window"))
            .distinct().join(windows, "window").groupBy("key")
            .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    n_hit = F.coalesce(F.size(covered).cast("long"), F.lit(0).cast("long"))
    return (verified.withColumn("n_hit", F.when(F.size("spots") > 0, n_hit).otherwise(0))
            .join(held, "key", "left")
            .select(F.col("key.id").alias(id_col), "n_words", "n_hit",
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    ((F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words")))
                    .alias("contaminated")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark table, in 13-word windows."""
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long")
                        .alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256)
                        .alias("items_sha256"), "contaminated")
