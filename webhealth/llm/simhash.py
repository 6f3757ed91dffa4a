"""Near-duplicate documents by SimHash and ball hashing.

Two fingerprints that differ in at most ``r`` bits have a bit string between
them that is within ``r / 2`` bits of both.  So every fingerprint emits all its
variants within that half radius, and fingerprints that meet at a variant are
the only pairs to verify.

A 64-bit fingerprint has 2,081 variants within two bits.  To send them once and
cheaply, the variant space is cut into regions by some *address bits*, and a
fingerprint travels to each region that holds variants of it; the variants of a
region are spelled out only there, as numpy arrays of bounded size.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webhealth.llm.components import connected_components
from webhealth.operators.util import materialize
from webhealth.session import ship_by_value

ship_by_value(__name__)

BITS = 64
HASH_SEED = 42
#: Shingles whose bits are counted at once, and variants spelled out at once.
COUNT_BLOCK, VARIANT_BLOCK = 32_768, 1_000_000
#: Fingerprints a region of the variant space should hold on average.
REGION_SIZE = 1_024


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number.

    Words are runs of anything but ASCII white space, ASCII letters in lower
    case.  A text with fewer words than a shingle is one shingle; one without
    words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[shingle_words - 1:] - 1).tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)),
                         dtype="<u8", count=n)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, COUNT_BLOCK):
        block = hashes[at:at + COUNT_BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit number) for every row of ``docs``."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(t.as_buffer().to_pybytes() if t.is_valid else None,
                                         shingle_words) for t in batch.column(1)),
                                dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.col(text_col).cast("string").cast("binary"))
            .mapInArrow(compute, f"doc_id {kind}, fingerprint long"))


def _mask(bits: list[int]) -> np.uint64:
    return np.uint64(sum(1 << b for b in bits))


def flips(bits: list[int], most: int) -> np.ndarray:
    """Masks that flip up to ``most`` of the given bit positions."""
    return np.array([sum(1 << b for b in chosen) for n in range(most + 1)
                     for chosen in itertools.combinations(bits, n)], dtype=np.uint64)


def _meetings(variants: np.ndarray, owners: np.ndarray, outer: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Owners of equal variants, each beside the first one there.

    ``outer`` owners are a full half radius away.  For an odd distance two of
    them can be one bit too far apart, so another one comes first if there is any.
    """
    ordered = np.sort(variants)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return owners[:0], owners[:0]
    # A small table of flags rules out most variants before the exact search.
    slot = lambda v: (v * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
    flag = np.zeros(1 << 20, dtype=bool)
    flag[slot(shared)] = True
    at = np.flatnonzero(flag[slot(variants)])
    at = at[shared[np.minimum(np.searchsorted(shared, variants[at]), len(shared) - 1)]
            == variants[at]]
    at = at[np.lexsort((outer[at], variants[at]))]
    same = variants[at][1:] == variants[at][:-1]
    first = np.maximum.accumulate(np.where(np.append(True, ~same), np.arange(len(at)), 0))
    return owners[at[first[1:][same]]], owners[at[1:][same]]


def _pairs(own: np.ndarray, spot: np.ndarray, left: np.ndarray, bits: list[int]
           ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints that meet at a variant.

    ``spot`` holds the variants so far, ``left`` how many of the free ``bits``
    may still be flipped.  A set with too many variants is cut by further bits.
    """
    masks = {n: flips(bits, n) for n in np.unique(left).tolist()}
    if len(bits) <= 8 or sum(len(masks[n]) * int((left == n).sum()) for n in masks) <= VARIANT_BLOCK:
        made = [(np.repeat(own[left == n], len(m)), (spot[left == n][:, None] ^ m).ravel(),
                 np.tile(np.bitwise_count(m) == n, int((left == n).sum())))
                for n, m in masks.items()]
        owners, variants, outer = map(np.concatenate, zip(*made))
        yield _meetings(variants, owners, outer)
        return
    cut, rest = bits[:4], bits[4:]
    for region in flips(cut, len(cut)):
        away = np.bitwise_count((spot ^ region) & _mask(cut)).astype(left.dtype)
        here = away <= left
        if here.sum() > 1:
            moved = (spot[here] & ~_mask(cut)) | region
            yield from _pairs(own[here], moved, left[here] - away[here], rest)


def region_links(prints: np.ndarray, region: int, address: list[int], max_distance: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the fingerprints that meet in one region.

    Returns linked fingerprints and the smallest one each is linked to.  Every
    pair is verified to differ in at most ``max_distance`` bits.
    """
    half = (max_distance + 1) // 2
    fixed = _mask(address)
    away = np.bitwise_count((prints ^ np.uint64(region)) & fixed).astype(np.int64)
    spot = (prints & ~fixed) | np.uint64(region)
    root = np.arange(len(prints))
    free = [b for b in range(BITS) if b not in set(address)]
    for a, b in _pairs(root.copy(), spot, half - away, free):
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_distance
        a, b = a[near], b[near]
        while len(a):
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            while (root != root[root]).any():
                root = root[root]
            open_ = root[a] != root[b]
            a, b = a[open_], b[open_]
    linked = root != np.arange(len(prints))
    return prints[linked], prints[root[linked]]


def _address_bits(prints: DataFrame, count: int) -> list[int]:
    """The bits that split the fingerprints most evenly, the more the more of them there are."""
    want = min(20, max(4, int(np.ceil(np.log2(max(1, count / REGION_SIZE))))))
    ones = prints.agg(*[F.avg(F.shiftrightunsigned("fingerprint", b).bitwiseAND(F.lit(1)))
                        for b in range(BITS)]).first()
    return sorted(sorted(range(BITS), key=lambda b: (abs((ones[b] or 0) - 0.5), b))[:want])


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect all fingerprints at most ``max_distance`` bits apart.

    ``prints`` has distinct values in column ``fingerprint``.  The links
    ``a, b`` join the same fingerprints as all such pairs would, without one
    row for each pair in a large group.
    """
    count = prints.count()
    address = _address_bits(prints, count)
    fixed = int(_mask(address).view(np.int64))
    moves = F.array(*[F.lit(int(m)) for m in
                      flips(address, (max_distance + 1) // 2).view(np.int64)])
    sent = (prints.select("fingerprint", F.explode(moves).alias("move"))
            .select(F.col("fingerprint").bitwiseAND(F.lit(fixed)).bitwiseXOR(F.col("move"))
                    .alias("region"), "fingerprint"))

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def solved(region, parts):
            values = np.concatenate(parts).view(np.uint64)
            low, high = region_links(np.sort(values), int(np.int64(region).view(np.uint64)),
                                     address, max_distance)
            return pd.DataFrame({"a": low.view(np.int64), "b": high.view(np.int64)})

        region, parts = None, []
        for frame in frames:
            keys, values = frame["region"].to_numpy(), frame["fingerprint"].to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                if parts and keys[start] != region:
                    yield solved(region, parts)
                    parts = []
                region = keys[start]
                parts.append(values[start:stop].copy())
        if parts:
            yield solved(region, parts)

    return (sent.repartition("region").sortWithinPartitions("region")
            .mapInPandas(meet, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id, fingerprint, component_id`` for every input row, where
    ``component_id`` is the smallest id in the row's group.  Rows repeated with
    one id come out as often as they came in; a null text has no words and so
    fingerprint 0; a null id keeps its row and its group's id.  Other columns
    of ``docs`` are not read.  An empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct, max_distance), "a", "b")
    owned = (distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    groups = owned.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = owned.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus: 4-word shingles, at most 4 differing bits."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                        .alias("fingerprint"), "component_id")
