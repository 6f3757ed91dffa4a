"""Rank all documents for each of a set of queries, by the terms they share.

Only terms of the queries matter, so each document shrinks to a bag: the counts of
those terms, and a length class.  Equal bags score alike.  They are found by hash and
compared, each distinct one is scored once, and only the best are expanded to their
documents again.

A document behind 20 others cannot come up, and neither can a bag behind 20 others, so
each task keeps 20 bags for a query and each bag its 20 smallest document ids.  Nothing
is lost by that.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from webhealth.session import fresh_path, ship_by_value

ship_by_value(__name__)

#: Everything but letters, digits and signs outside ASCII separates terms; A-Z count as a-z.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
             for c in range(256))
#: Queries held in memory at a time, and their text; more are searched in further rounds.
BLOCK_QUERIES, BLOCK_CHARS = 500, 200_000
#: Numbers in a block of bags, spread out over all terms.
BLOCK_CELLS = 4_000_000


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a text, in order."""
    return (text or "").encode().translate(FOLD).split()


def document_bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n`` (terms in all), ``terms`` (numbers of known ones, rising) and ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                bag = Counter(map(number, words))
                bag.pop(None, None)
                known = sorted(bag)
                sizes.append(len(words))
                terms.append(known)
                counts.append([bag[t] for t in known])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(bags, "doc_id long, n long, terms array<int>, counts array<int>")


def best_bags(bags: DataFrame, queries: np.ndarray, weights: np.ndarray, top: int) -> DataFrame:
    """``query, bag, score``: the ``top`` bags of each query in each task.

    ``queries`` holds how often each query (row) has each term (column), ``weights``
    the terms' weights.  Equal scores go to the bag with the smaller ``first``.
    """
    shared = bags.sparkSession.sparkContext.broadcast((queries, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        # Floats multiply faster, and exactly below 2 ** 53.
        most = float(queries.sum(axis=1).max(initial=0)) * float(weights.max(initial=0)) * 1e6
        number = float if most < 2 ** 53 else np.int64
        turned = np.ascontiguousarray(queries.T, dtype=number)
        n_queries, n_terms = queries.shape
        step = max(1, BLOCK_CELLS // max(n_terms, n_queries))
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, object))] * n_queries
        for batch in batches:
            length, first = (batch.column(c).to_numpy(zero_copy_only=False) for c in (1, 2))
            names = np.array(batch.column(0).to_pylist(), dtype=object)
            sizes = batch.column(3).value_lengths().to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(batch)), sizes)
            term = batch.column(3).flatten().to_numpy(zero_copy_only=False)
            count = batch.column(4).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            worth = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * length[row]))
            ends = np.append(0, np.cumsum(sizes))
            for at in range(0, len(batch), step):
                rows = np.arange(at, min(at + step, len(batch)))
                some = slice(ends[rows[0]], ends[rows[-1] + 1])
                spread = np.zeros((len(rows), n_terms), number)
                spread[row[some] - at, term[some]] = worth[some]
                scores = (spread @ turned).astype(np.int64)
                for q in range(n_queries):
                    old, old_first, old_names = held[q]
                    least = old[-1] if len(old) == top else 1
                    found = np.flatnonzero(scores[:, q] >= least)
                    if len(found):
                        s = np.append(old, scores[found, q])
                        f = np.append(old_first, first[rows[found]])
                        b = np.append(old_names, names[rows[found]])
                        order = np.lexsort((f, -s))[:top]
                        held[q] = s[order], f[order], b[order]
        for q, (s, f, b) in enumerate(held):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(s), q), pa.int32()), pa.array(b.tolist(), pa.binary()),
                 pa.array(s, pa.int64()), pa.array(f, pa.int64())], ["query", "bag", "score", "first"])

    return (bags.select("bag", "m", "first", "terms", "counts")
            .mapInArrow(score, "query int, bag binary, score long, first long"))


def _search(docs: DataFrame, texts: list[str], top: int) -> DataFrame:
    """``query`` (place in ``texts``), ``rank, doc_id, score`` for texts that fit into memory."""
    spark = docs.sparkSession
    wanted = [Counter(terms_of(t)) for t in texts]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*wanted)))}
    queries = np.zeros((len(texts), len(vocabulary)), np.int32)
    for q, counts in enumerate(wanted):
        for term, count in counts.items():
            queries[q, vocabulary[term]] = count

    path = fresh_path(spark, "bags")
    document_bags(docs, vocabulary).write.parquet(path)
    stored = spark.read.parquet(path)
    size = stored.where("n > 0").agg(F.count("*").alias("n"), F.sum("n").alias("terms")).first()
    n, all_terms = size["n"], size["terms"] or 1
    holding = np.zeros(len(vocabulary))
    for r in stored.select(F.explode("terms").alias("t")).groupBy("t").count().toLocalIterator():
        holding[r["t"]] = r["count"]  # one row for each term of the queries at most
    weights = np.floor(1000 * np.log((2 * n + 2) / (2 * holding + 1))).astype(np.int64)

    # The digest names a bag where it is looked up again; grouping compares the bags themselves.
    m = F.expr(f"100 - 25 + (25 * n * {n}L) div {all_terms}L")
    member = (stored.where(F.size("terms") > 0).withColumn("m", m)
              .withColumn("bag", F.unhex(F.sha2(F.to_json(F.struct("m", "terms", "counts")).cast("binary"), 256))))
    last = F.lit((1 << 63) - 1)
    bags = member.groupBy("bag", "m", "terms", "counts").agg(F.coalesce(F.min("doc_id"), last).alias("first"))
    leading = Window.partitionBy("query").orderBy(F.desc("score"), "first", "bag")
    best = (best_bags(bags, queries, weights, top).withColumn("at", F.row_number().over(leading))
            .where(F.col("at") <= top).select("query", "bag", "score"))
    best_path = fresh_path(spark, "bags")
    best.write.parquet(best_path)
    best = spark.read.parquet(best_path)

    by_id = Window.partitionBy("bag").orderBy(F.asc_nulls_last("doc_id"))
    members = (member.select("bag", "doc_id")
               .join(F.broadcast(best.select("bag").distinct()), "bag")  # `top` for each query at most
               .withColumn("at", F.row_number().over(by_id)).where(F.col("at") <= top).drop("at"))
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (members.join(F.broadcast(best), "bag").withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= top).select("query", "rank", "doc_id", "score"))


def search(docs: DataFrame, queries: DataFrame, top: int = 20, id_col: str = "doc_id",
           text_col: str = "text", query_col: str = "item_id") -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each query.

    A term counts more the fewer documents hold it, with falling gain for each repeat
    and less in documents longer than the average; all in whole numbers, so results
    don't depend on the order of the sum.  ``rank`` runs from 1; equal scores are
    ranked by ascending document id (a whole number), null last.

    Texts that are null or without terms match nothing.  Repeated documents are ranked
    each on its own.  Queries with one id are read as one text; a null id is an id like
    any other.  Queries are held in memory in blocks, with one search for each block.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # A query's distinct texts, shortest first, are one text.
    asked = (queries.select(F.col(query_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
             .groupBy("id").agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text")))
    id_type = asked.schema["id"].dataType.simpleString()
    results, block, held = [], [], 0

    def finish() -> None:
        numbers = spark.createDataFrame([(i, r["id"]) for i, r in enumerate(block)], f"query int, id {id_type}")
        found = _search(docs, [r["text"] for r in block], top)
        results.append(found.join(F.broadcast(numbers), "query").select(
            F.col("id").alias(query_col), "rank", F.col("doc_id").alias(id_col), "score"))

    for row in asked.orderBy("id").toLocalIterator():
        if len(block) == BLOCK_QUERIES or block and held + len(row["text"]) > BLOCK_CHARS:
            finish()
            block, held = [], 0
        block.append(row)
        held += len(row["text"])
    finish()
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"),
                  spark.read.parquet(f"{data_dir}/benchmark.parquet"))
