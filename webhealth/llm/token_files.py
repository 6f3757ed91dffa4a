"""Keep a tokenized corpus as Parquet files that can be read in part.

Each document is a row with its token ids as a list column.  Ids are dictionary
encoded, the numbers that describe a document delta encoded; row groups are small
and every page is listed in the file's page index.  A reader therefore fetches
document lengths without touching ids, or the ids of a few documents without
reading their neighbours.

Rows lie in ascending order of document id.  Texts are tokenized where they are
read, and only token ids, packed to two bytes where the vocabulary allows it, are
shuffled into order.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator
from itertools import chain
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from webhealth.session import fresh_path, ship_by_value

ship_by_value(__name__)

VOCABULARY = "word_bpe_49k.json"
#: Texts tokenized at a time, and distinct pieces given to the tokenizer at a time.
GROUP, CALL = 5_000, 5_000

#: Row groups of 16 MB, pages of at most 64 kB or 1,000 documents.
LAYOUT = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size": 64 << 10,
    "parquet.page.row.count.limit": 1000,
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.dictionary.page.size": 1 << 20,
    "compression": "zstd",
}


class Encoder:
    """Token ids of many texts at once by a tokenizer file; each distinct piece is encoded once.

    Only for byte-level tokenizers that lower-case texts and mark the last token of a word.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.words = Tokenizer(self.tokenizer.model)  # all that plain lower-case words need
        self.words.pre_tokenizer = WhitespaceSplit()
        suffix = self.words.model.end_of_word_suffix
        self.last = np.zeros(self.words.get_vocab_size(), bool)
        self.last[[i for token, i in self.words.get_vocab().items() if token.endswith(suffix)]] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        pieces = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        seen = pieces.flatten().dictionary_encode()
        # A plain word and the signs behind it are encoded apart, as most signs are known.
        word = pc.ascii_rtrim(seen.dictionary, punctuation)
        plain = _is_plain(word)
        parts = pa.concat_arrays([
            pc.if_else(plain, pc.ascii_lower(word), seen.dictionary),
            pc.if_else(plain, pc.ascii_ltrim(seen.dictionary, ascii_letters), "")]).dictionary_encode()
        plain = _is_plain(parts.dictionary)
        ids, sizes = zip(*self._words(parts.dictionary.filter(plain)),
                         *self._others(parts.dictionary.filter(pc.invert(plain))))
        ids, sizes = np.concatenate(ids), np.concatenate(sizes)
        ends = np.cumsum(sizes)
        plain = plain.to_numpy(zero_copy_only=False)
        place = np.where(plain, np.cumsum(plain), np.cumsum(~plain) + plain.sum()) - 1

        pairs = place[parts.indices.to_numpy()].reshape(2, -1).T[seen.indices.to_numpy()].ravel()
        size = sizes[pairs]
        stops = np.append(0, np.cumsum(size))
        places = np.repeat(ends[pairs] - stops[1:], size)
        places += np.arange(stops[-1])
        return ids[places], np.diff(stops[2 * pieces.offsets.to_numpy()])

    def _words(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of plain words in a row, and the number of each word's ids, call by call."""
        for at in range(0, len(words), CALL):
            text = " ".join(words[at:at + CALL].to_pylist())
            ids = np.array(self.words.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
            yield ids, np.diff(np.flatnonzero(self.last[ids]), prepend=-1)

    def _others(self, parts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The same for parts of any kind."""
        for at in range(0, max(1, len(parts)), CALL):
            coded = self.tokenizer.encode_batch_fast(parts[at:at + CALL].to_pylist(), add_special_tokens=False)
            ids = [e.ids for e in coded]
            yield np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64)


def _is_plain(parts: pa.Array) -> pa.Array:
    return pc.and_(pc.string_is_ascii(parts), pc.ascii_is_alpha(parts))


def _range_starts(docs: DataFrame, parts: int) -> list[tuple]:
    """First ``(id is not null, id, row)`` of each of ``parts`` ranges of equal size."""
    ranges = (docs.select("doc_id", "row").repartitionByRange(parts, "doc_id", "row")
              .groupBy(F.spark_partition_id().alias("part"))
              .agg(F.min(F.struct("doc_id", "row")).alias("first")))
    return sorted(_order(r["first"]["doc_id"], r["first"]["row"]) for r in ranges.collect())


def _order(doc_id, row: int) -> tuple:
    return (doc_id is not None, doc_id if doc_id is not None else 0, row)


def write_tokens(docs: DataFrame, path: str, vocabulary: str, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = 1, parts: int | None = None) -> None:
    """Tokenize every text, end it with ``end_id`` and write all ids to ``path``.

    ``vocabulary`` is a tokenizer file on the machine that plans the job.
    Documents are spread over ``parts`` ranges of ids (default: the session's
    shuffle partitions), one task each.

    A null or empty text is its end id alone.  Null ids come first; rows with
    equal ids all stay, in the table's order, and may lie in several ranges.
    An empty table gives an empty file.  Other columns aren't read.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with open(vocabulary, encoding="utf-8") as file:
        model = file.read()
    size = Tokenizer.from_str(model).get_vocab_size(with_added_tokens=True)
    kind = "<u2" if max(size, end_id + 1) <= 1 << 16 else "<u4"
    shared = spark.sparkContext.broadcast(model)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    starts = _range_starts(docs, parts)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Encoder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), GROUP):
                some = batch.slice(at, GROUP)
                ids, counts = encoder.encode(some.column(1))
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id).astype(kind)
                ends = (ends + np.arange(1, len(ends) + 1)) * ids.itemsize
                part = [max(0, bisect.bisect_right(starts, _order(n, r)) - 1)
                        for n, r in zip(some.column(0).to_pylist(), some.column(2).to_pylist())]
                packed = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(ends), [None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(2), pa.array(part, pa.int32()), packed.cast(pa.binary())],
                    ["doc_id", "row", "part", "ids"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                ids = [np.frombuffer(b.as_buffer(), dtype=kind) for b in some.column(2)]
                ends = np.cumsum([0] + [len(i) for i in ids])
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), pa.array(start + ends[:-1], pa.int64()),
                     pa.array(np.diff(ends), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                              pa.array(np.concatenate(ids).astype(np.int32)))],
                    ["part", "doc_id", "start", "n_tokens", "ids"])
                start += int(ends[-1])

    (docs.mapInArrow(tokenize, f"doc_id {id_type}, row long, part int, ids binary")
     .repartitionById(parts, "part").sortWithinPartitions("doc_id", "row")
     .select("part", "doc_id", "ids")
     .mapInArrow(unpack, f"part int, doc_id {id_type}, start long, n_tokens long, ids array<int>")
     .write.options(**LAYOUT).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of the files at ``path``.

    ``start`` counts the ids of all documents before it.  Columns that a query
    doesn't use aren't read, and filters on ``doc_id`` skip row groups and pages.
    """
    stored = spark.read.parquet(path)
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # a row for each range
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    return (stored.join(F.broadcast(first), "part")
            .select("doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids"))


def id_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with the CRC-32 of its ids, as little-endian 32-bit numbers, for the ids."""
    kept = [f for f in tokens.schema.fields if f.name != "ids"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", ids_crc32 long"

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            flat = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4")
            ends = np.cumsum(np.append(0, ids.value_lengths().to_numpy(zero_copy_only=False)))
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept] + [pa.array(sums, pa.int64())],
                [f.name for f in kept] + ["ids_crc32"])

    return tokens.select(*[f.name for f in kept], "ids").mapInArrow(checksums, schema)


def default_vocabulary() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokens of all documents, read them back: places, lengths and checksums."""
    path = fresh_path(spark, "tokens")
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path, default_vocabulary())
    return id_checksums(read_tokens(spark, path))
