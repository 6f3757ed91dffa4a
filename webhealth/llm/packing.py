"""Pack documents into training sequences of a fixed number of tokens.

Documents are packed in groups of a bounded number of tokens, each where its
texts are read, so nothing is shuffled.  Whole windows of long documents stand
alone.  What remains of each document falls into one of 64 length classes; the
combinations of up to three classes that fill a window are enumerated, and
non-negative least squares finds how often to repeat each, given the histogram
of the classes.  Rounded down, these counts place nearly all remainders uncut.
The others are cut to fill the gaps and then the last windows of the group.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webhealth.session import ship_by_value

ship_by_value(__name__)

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's tokenizer splits a text before merging bytes; possessive
#: repeats keep long runs of one kind of character linear.
SPLIT = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
         r"|\s++$|\s+(?!\S)|\s")
SPECIAL = {"<|endoftext|>": 50256}

CLASSES, DEPTH = 64, 3
GROUP_TOKENS = 8_000_000


def fillings(total: int = CLASSES, depth: int = DEPTH) -> list[tuple[int, ...]]:
    """All multisets of up to ``depth`` positive numbers with the given sum."""
    def below(rest: int, most: int, left: int) -> Iterator[tuple[int, ...]]:
        if rest == 0:
            yield ()
        elif left:
            for n in range(min(rest, most), 0, -1):
                for more in below(rest - n, n, left - 1):
                    yield (n, *more)
    return list(below(total, total, depth))


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Minimise ``|a x - b|`` over ``x >= 0`` by coordinate descent."""
    gram, goal = a.T @ a, a.T @ b
    x = np.zeros(a.shape[1])
    slope = -goal.astype(float)
    for _ in range(sweeps):
        moved = 0.0
        for j in range(len(x)):
            step = max(-x[j], -slope[j] / gram[j, j])
            if step:
                x[j] += step
                slope += step * gram[:, j]
                moved = max(moved, abs(step))
        if moved < 0.05:
            break
    return x


def pack_lengths(lengths: list[int], window: int) -> list[tuple[int, int, int, int, int]]:
    """Place every token of documents of the given lengths.

    Returns pieces ``(document, start, length, sequence, offset)``.  Sequences
    hold ``window`` tokens; the last ones of the group hold powers of two.
    """
    placed: list[list[tuple[int, int, int]]] = []
    stock: list[list[tuple[int, int, int]]] = [[] for _ in range(CLASSES + 1)]
    for doc, length in enumerate(lengths):
        whole = length // window * window
        placed += [[(doc, at, window)] for at in range(0, whole, window)]
        if length > whole:
            stock[-(-(length - whole) * CLASSES // window)].append((doc, whole, length - whole))

    combos = fillings()
    uses = np.zeros((CLASSES, len(combos)))
    for j, combo in enumerate(combos):
        for n in combo:
            uses[n - 1, j] += 1
    repeats = nonnegative_least_squares(uses, np.array([len(s) for s in stock[1:]], dtype=float))
    planned = []
    for j in np.argsort(-repeats, kind="stable"):
        combo = combos[j]
        room = min(len(stock[n]) // combo.count(n) for n in combo)
        planned += [[stock[n].pop() for n in combo] for _ in range(min(int(repeats[j]), room))]

    # The rest fills the gaps, cut where a gap ends; the last plans give more if it runs out.
    rest = [piece for pieces in stock for piece in pieces]
    ready = 0
    while ready < len(planned):
        sequence = planned[ready]
        gap = window - sum(n for _, _, n in sequence)
        while gap and (rest or ready + 1 < len(planned)):
            if not rest:
                rest = planned.pop()
            doc, start, n = rest.pop()
            sequence.append((doc, start, min(n, gap)))
            if n > gap:
                rest.append((doc, start + gap, n - gap))
            gap -= min(n, gap)
        if gap:
            rest = planned.pop()
        ready += 1
    placed += planned

    left = sum(n for _, _, n in rest)
    while left:
        size = window if left >= window else 1 << (left.bit_length() - 1)
        left, sequence = left - size, []
        while size:
            doc, start, n = rest.pop()
            sequence.append((doc, start, min(n, size)))
            if n > size:
                rest.append((doc, start + size, n - size))
            size -= min(n, size)
        placed.append(sequence)

    pieces = []
    for number, sequence in enumerate(placed):
        offset = 0
        for doc, start, n in sequence:
            pieces.append((doc, start, n, number, offset))
            offset += n
    return pieces


def pack(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
         window: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and pack all tokens into sequences.

    ``vocabulary`` is the path of a rank file on the machine that plans the
    job.  Returns one row per piece: the id, ``start`` (tokens of the document
    before it), ``ids`` (its token ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    A null or empty text is its end id alone.  Repeated rows are packed as
    often as they occur, a null id is kept, other columns are not read.
    """
    with open(vocabulary, "rb") as lines:
        ranks = lines.read()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.select(F.col(id_col).alias("doc_id"))
    schema = (f"doc_id {kind.schema[0].dataType.simpleString()}, start long, ids binary, "
              "doc_tokens long, sequence_id long, offset long")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, shared.value.splitlines())}
        coder = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges,
                                  special_tokens=SPECIAL)
        first = TaskContext.get().partitionId() << 32  # sequence numbers of this task
        names, texts, tokens = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal first, names, texts, tokens
            pieces = pack_lengths([len(t) for t in texts], window)
            for at in range(0, len(pieces), 2000):
                doc, start, length, number, offset = zip(*pieces[at:at + 2000])
                yield pa.RecordBatch.from_arrays([
                    pa.array([names[d] for d in doc], type=id_type), pa.array(start, pa.int64()),
                    pa.array([texts[d][s:s + n].tobytes() for d, s, n in zip(doc, start, length)],
                             pa.binary()),
                    pa.array([len(texts[d]) for d in doc], pa.int64()),
                    pa.array([first + n for n in number], pa.int64()),
                    pa.array(offset, pa.int64())],
                    ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])
            first += pieces[-1][3] + 1
            names, texts, tokens = [], [], 0

        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = coder.encode_to_numpy(text.as_py() or "", allowed_special="all")
                names.append(name)
                texts.append(np.append(ids, end_id).astype("<u4"))
                tokens += len(texts[-1])
                if tokens >= GROUP_TOKENS:
                    yield from flush()
        if texts:
            yield from flush()

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(packed, schema).withColumnRenamed("doc_id", id_col))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, one row per piece with its ids' CRC-32."""
    return digests(pack(spark.read.parquet(f"{data_dir}/documents.parquet"), default_vocabulary()))


def default_vocabulary() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def digests(pieces: DataFrame) -> DataFrame:
    """The pieces with length and checksum of their ids in place of the ids."""
    return pieces.select("doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
