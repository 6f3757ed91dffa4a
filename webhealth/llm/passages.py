"""Find passages that repeat across documents by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends wherever the hash
is the smallest of some window around it.  The hash sees only the last bytes,
so the same passage is cut in the same places in every document, whatever
stands before it, and no window is without a cut.  Neighbouring chunks are then
compared in pairs, by digest alone: a single chunk can be a word or two that
stand anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from webhealth.session import ship_by_value

ship_by_value(__name__)

#: The hash looks at ROLL_BYTES bytes; any CUT_WINDOW places hold the end of a chunk.
ROLL_BYTES, CUT_WINDOW = 16, 64
GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)
TEXT_BLOCK = 4_000_000
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _slide(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every CUT_WINDOW neighbouring values."""
    n = 1
    while n < CUT_WINDOW and len(values) > n:
        values, n = pick(values[:-n], values[n:]), 2 * n
    return values if n == CUT_WINDOW else values[:0]


def chunk_ends(text: bytes) -> np.ndarray:
    """Where the chunks of a text end; the last one ends with the text.

    The rolling hash of ``n`` bytes is the sum of their gear values, each
    shifted by its distance from the end, and is built up by doubling ``n``.
    A row of one repeated byte is not cut inside.
    """
    ends = []
    for at in range(0, len(text), TEXT_BLOCK):
        before = min(at, ROLL_BYTES + CUT_WINDOW)
        stop = min(len(text), at + TEXT_BLOCK + CUT_WINDOW - 1)
        data = np.frombuffer(text, np.uint8, stop - at + before, at - before)
        rolled, n = GEAR[data], 1
        while n < ROLL_BYTES:
            longer = rolled.copy()
            longer[n:] += rolled[:-n] << np.uint32(n)
            rolled, n = longer, 2 * n
        # The bits from ROLL_BYTES - 1 on depend on all of those bytes.
        skipped = ROLL_BYTES - 1 if at else 0
        rank = (rolled[skipped:] >> np.uint32(ROLL_BYTES - 1)) + np.uint32(1)
        edge = np.zeros(CUT_WINDOW - 1, np.uint32)
        least = _slide(rank, np.minimum)
        if not len(least):
            continue
        cut = _slide(np.concatenate([edge, least, edge]), np.maximum) == rank
        cut[1:] &= rank[1:] != rank[:-1]
        found = np.flatnonzero(cut) + at - before + skipped
        ends.append(found[(found >= at) & (found < at + TEXT_BLOCK)] + 1)
    found = np.concatenate(ends) if ends else np.zeros(0, np.int64)
    return found if len(found) and found[-1] == len(text) else np.append(found, len(text))


def chunk_pairs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, start, stop, word, next_word, digest`` for every two neighbouring chunks.

    ``word`` and ``next_word`` count the words that begin before ``start`` and
    before ``stop``.  The only chunk of a short text stands for itself.
    """
    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "stop", "word", "next_word", "digest"]
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column(1)[row].as_py()
                if not text:
                    continue
                ends = chunk_ends(text)
                stops = ends[1:] if len(ends) > 1 else ends
                starts = np.append(0, ends[:-2])
                space = np.append(True, SPACES[np.frombuffer(text, np.uint8)])
                words = np.append(0, np.cumsum(space[:-1] & ~space[1:]))
                digests = np.fromiter((xxhash.xxh3_64_intdigest(text[a:b]) for a, b in
                                       zip(starts.tolist(), stops.tolist())), np.uint64, len(stops))
                # Text that repeats itself at once has equal pairs in a row: they go as one.
                new = np.flatnonzero(np.append(True, digests[1:] != digests[:-1]))
                starts, stops, digests = starts[new], stops[np.append(new[1:], len(stops)) - 1], digests[new]
                same = batch.column(0).take(pa.array(np.full(len(new), row)))
                yield pa.RecordBatch.from_arrays([
                    same, *(pa.array(x.astype(np.int32)) for x in (starts, stops, words[starts], words[stops])),
                    pa.array(digests.view(np.int64))], names)

    return (docs.select(F.col(id_col), F.col(text_col).cast("string").cast("binary"))
            .mapInArrow(cut, f"doc_id {kind}, start int, stop int, word int, next_word int, digest long"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 20) -> DataFrame:
    """Passages that earlier documents (by id) hold, too.

    Returns ``doc_id, start, stop, n_words, first_doc_id, first_start``: byte
    ranges of neighbouring chunks that all stand in earlier documents and hold
    at least ``min_words`` words.  The passage itself reaches up to 80 bytes
    further on each side.  Its parts may have been seen first in different
    documents; ``first_doc_id`` is the one for the longest part, which begins
    there at ``first_start``.  The first document keeps its text and has no row
    for it.

    Null ids, null and empty texts have no chunks; rows that repeat an id do
    not count as another document.
    """
    pieces = chunk_pairs(docs, id_col, text_col).where("doc_id is not null")
    first = (pieces.groupBy("digest")
             .agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last"))
             .where(F.col("first.doc_id") < F.col("last")).select("digest", "first"))
    repeated = (pieces.join(first, "digest").where(F.col("doc_id") > F.col("first.doc_id"))
                .select("doc_id", "start", "stop", "word", "next_word", F.col("first.doc_id").alias("first_doc_id"),
                        F.col("first.start").alias("first_start")))
    lane = Window.partitionBy("doc_id").orderBy("start", "stop")
    reached = F.max("stop").over(lane.rowsBetween(Window.unboundedPreceding, -1))
    runs = (repeated.withColumn("opens", F.when(F.col("start") <= reached, 0).otherwise(1))
            .withColumn("run", F.sum("opens").over(lane.rowsBetween(Window.unboundedPreceding, 0))))
    ends = [F.min("start").alias("start"), F.max("stop").alias("stop"),
            F.min("word").alias("word"), F.max("next_word").alias("next_word")]
    parts = (runs.groupBy("doc_id", "run", "first_doc_id", (F.col("start") - F.col("first_start")).alias("shift"))
             .agg(*ends, F.min("first_start").alias("first_start")))
    longest = F.max_by(F.struct("first_doc_id", "first_start"),
                       F.struct(F.col("stop") - F.col("start"), -F.col("start"), "shift"))
    return (parts.groupBy("doc_id", "run").agg(*ends, longest.alias("first"))
            .withColumn("n_words", F.col("next_word") - F.col("word")).where(F.col("n_words") >= min_words)
            .select("doc_id", "start", "stop", "n_words", "first.first_doc_id", "first.first_start"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of the whole corpus."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
