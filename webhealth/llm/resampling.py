"""Choose training documents by importance resampling.

Two generative models of hashed word pairs and words are counted: one over
known good documents, one over the whole corpus.  The ratio of the two
likelihoods says how much more a document looks like the good ones than like
the corpus.  Adding Gumbel noise to its logarithm and taking the top ``k``
draws ``k`` documents without replacement in proportion to that ratio.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webhealth.operators.util import index_within_group, materialize
from webhealth.session import ship_by_value

ship_by_value(__name__)

BUCKETS = 10_000
#: Words whose features are computed at once.
WORD_BLOCK = 1_000_000


def features(text: bytes | None) -> np.ndarray:
    """How often each bucket is hit by the words and word pairs of a text."""
    found = (text or b"").split()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    digest = xxhash.xxh3_64_intdigest
    for at in range(0, len(found), WORD_BLOCK):
        block = found[at:at + WORD_BLOCK + 1]
        h = np.fromiter(map(digest, block), np.uint64, count=len(block))
        pairs = (h[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ h[1:]
        counts += np.bincount((np.concatenate([h[:WORD_BLOCK], pairs]) % np.uint64(BUCKETS))
                              .astype(np.int64), minlength=BUCKETS)
    return counts


def _model(texts: DataFrame) -> np.ndarray:
    """Feature counts over all rows; each task sends one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += features(text.as_py())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)],
                                         ["bucket", "n"])

    counts = np.zeros(BUCKETS)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").sum("n").collect():
        counts[row[0]] = row[1]
    return counts


def importance(docs: DataFrame, good_ids: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", max_good: int = 20_000) -> DataFrame:
    """``doc_id, log_ratio`` for each row: the log likelihood ratio of its features.

    The corpus model counts every document.  The model of good documents is
    fitted on at most ``max_good`` of those named in ``good_ids``, chosen by a
    hash of the id.  Texts without words have ratio 0.
    """
    raw = F.col(text_col).cast("string").cast("binary")
    chosen = (good_ids.select(F.col(id_col).alias("id")).where("id is not null").distinct()
              .orderBy(F.xxhash64("id"), "id").limit(max_good))
    good = _model(docs.select(F.col(id_col).alias("id"), raw.alias("text"))
                  .join(F.broadcast(chosen), "id").select("text"))
    corpus = _model(docs.select(raw))
    ratio = (np.log((good + 1) / (good.sum() + BUCKETS))
             - np.log((corpus + 1) / (corpus.sum() + BUCKETS)))
    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = np.fromiter((features(t.as_py()) @ ratio for t in batch.column(1)), float,
                               count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(logs)],
                                             ["doc_id", "log_ratio"])

    return docs.select(F.col(id_col), raw).mapInArrow(weigh, f"doc_id {kind}, log_ratio double")


def resample(weighted: DataFrame, keep_share: float, seed: int = 42) -> DataFrame:
    """Add ``kept``: true for the top ``keep_share`` of rows by ratio plus Gumbel noise.

    The noise depends on the id alone, so a repeated run draws the same rows.
    Rows are ranked in ranges over all tasks; equal rows are ranked one by one.
    """
    draw = (F.xxhash64("doc_id", F.lit(seed)).cast("double") / 2.0 ** 64 + 0.5)
    noisy = F.col("log_ratio") - F.log(-F.log(F.greatest(F.least(draw, F.lit(1 - 1e-16)),
                                                         F.lit(1e-300))))
    ranked = materialize(weighted.withColumns({"_all": F.lit(0), "_score": -noisy}))
    keep = int(np.ceil(keep_share * ranked.count()))
    return (index_within_group(ranked, "_all", "_score", "_rank")
            .withColumn("kept", F.col("_rank") < keep).drop("_all", "_score", "_rank"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, log_ratio, kept``: as many documents kept as labels say are good."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    share = labels.agg(F.avg("quality")).first()[0]
    return resample(importance(docs, labels.where("quality = 1")), 1.0 if share is None else share)
