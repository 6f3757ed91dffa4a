"""Write web pages as WARC files and read them back.

Long records are cut into segments: the first keeps the record's type, the
others are ``continuation`` records that name their origin.  Reading groups
segments by origin, orders them by number, checks the total length and undoes
the chunked transfer coding of the HTTP response inside.  A payload that was
stored before is written as a ``revisit`` that refers to the stored record.

Files are written and read by Spark, so any storage Spark knows will do.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webhealth.session import fresh_path, ship_by_value

ship_by_value(__name__)

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Bytes of a segment and of an HTTP chunk; records in a file (20 to 60 MB for usual pages).
SEGMENT_BYTES, CHUNK_BYTES, FILE_RECORDS = 65_536, 16_384, 5_000
RECORD_END = "\r\n\r\n"
ORIGIN, NUMBER, TOTAL = "WARC-Segment-Origin-ID", "WARC-Segment-Number", "WARC-Segment-Total-Length"
PARTS = ("record_id string, type string, refers_to string, digest string, number int, "
         "total long, block binary")
#: What stands for a record that nothing can be read of.
DAMAGED = (None, "damaged", None, None, 0, None, None)
#: How a gzip member starts, and how many bytes of a file are unpacked at a time.
GZIP_START, GZIP_BYTES = b"\x1f\x8b\x08", 65_536


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a binary column in base 32, as WARC digests are written."""
    def sign(digest: Column, i: Column) -> Column:
        bits = F.conv(F.substr(digest, F.floor(i / 4).cast("int") * 5 + 1, F.lit(5)), 16, 10).cast("int")
        value = F.floor(bits / F.pow(F.lit(32), 3 - i % 4)).cast("int") % 32
        return F.substr(F.lit(BASE32), value + 1, F.lit(1))
    return F.transform(F.array(F.sha1(payload)), lambda d: F.array_join(F.transform(
        F.sequence(F.lit(0), F.lit(31)), lambda i: sign(d, i)), ""))[0]


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """One record per page: ``record_id, url, payload, digest, refers_to``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the largest id is stored and the others refer to it.  Rows that repeat
    the largest id are all stored; a null id is stored, too.
    """
    payloads = pages.select(
        F.col(id_col).cast("string").alias("record_id"), F.col(id_col).alias("page"),
        F.coalesce(F.col(url_col), F.lit("")).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", sha1_base32(F.col("payload")))
    stored = (payloads.where(F.octet_length("payload") >= min_revisit_bytes)
              .groupBy("digest").agg(F.max("page").alias("stored")))
    return (payloads.join(stored, "digest", "left")
            .select("record_id", "url", "payload", "digest",
                    F.when(F.col("page") < F.col("stored"), F.col("stored").cast("string"))
                    .alias("refers_to")))


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in [*fields, ("Content-Length", len(block))]]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block


def _segments(name: str, url: str, payload: bytes, digest: str, refers_to: str | None
              ) -> Iterator[bytes]:
    """The records of one page, without the two line breaks that end each."""
    chunks = [payload[at:at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    framed = b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"
    # A revisit keeps the response's header, with the payload's length, but not the payload.
    body = b"Content-Length: %d\r\n\r\n" % len(payload) if refers_to else \
        b"Transfer-Encoding: chunked\r\n\r\n" + framed
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" + body
    # Line breaks in a URL would end the header field.
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{name}>"),
              ("WARC-Target-URI", re.sub(r"[\r\n]", "", url)), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response")]
    if refers_to:
        fields.append(("WARC-Refers-To", f"<urn:page:{refers_to}>"))
    if len(block) > SEGMENT_BYTES:
        fields.append((NUMBER, 1))
    yield _record(fields, block[:SEGMENT_BYTES])
    for number, at in enumerate(range(SEGMENT_BYTES, len(block), SEGMENT_BYTES), 2):
        more = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"<{name}:{number}>"),
                (ORIGIN, f"<{name}>"), (NUMBER, number)]
        if at + SEGMENT_BYTES >= len(block):
            more.append((TOTAL, len(block)))
        yield _record(more, block[at:at + SEGMENT_BYTES])


def write_archives(records: DataFrame, path: str) -> None:
    """Write planned records as gzipped WARC files below ``path``.

    Every record ends with two line breaks, which is what Spark's text writer
    puts between rows here; the bytes of a record pass through unchanged.
    """
    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, row = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(batch.num_rows):
                name, url, payload, digest, refers_to = (c[at].as_py() for c in batch.columns)
                # Task and row keep records apart that repeat an id.
                made = list(_segments(f"urn:page:{name or ''}:{task}-{row}", url, payload, digest, refers_to))
                row += 1
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    (records.select("record_id", "url", "payload", "digest", "refers_to").mapInArrow(frame, "record binary")
     .select(F.col("record").cast("string"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(path))


def unzipped(data: bytes) -> Iterator[bytes | None]:
    """The content of a plain or gzipped file, with None where damage interrupts it.

    Reading goes on at the next gzip member.  Time grows with the file, not with its members.
    """
    if data[:2] != GZIP_START[:2]:
        yield data
        return
    view, start, at, out, member = memoryview(data), 0, 0, [], zlib.decompressobj(31)
    while at < len(view):
        piece = view[at:at + GZIP_BYTES]
        try:
            out.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
        except zlib.error:
            yield b"".join(out)
            if data[start:].strip(b"\0"):  # zeros may fill up a file
                yield None
            at, out = data.find(GZIP_START, start + 1), []
            if at < 0:
                return
            start, member = at, zlib.decompressobj(31)
        if member.eof:
            start, member = at, zlib.decompressobj(31)
    yield b"".join(out)


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records of an uncompressed archive, one tuple of ``PARTS`` each.

    A record that is cut short or gives no length has a null block.
    """
    number = lambda text: int(text) if text and text.isdecimal() else None
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        head_end = data.find(b"\r\n\r\n", at)
        if head_end < 0:
            yield DAMAGED
            return
        fields = {k.strip().lower(): v.strip() for k, _, v in (
            line.partition(":") for line in data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:])}
        get = lambda name: fields.get(name.lower(), "").strip("<>") or None
        start, length = head_end + 4, number(get("Content-Length"))
        at = start + (length or 0)
        yield (get(ORIGIN) or get("WARC-Record-ID"), get("WARC-Type"), get("WARC-Refers-To"),
               (get("WARC-Payload-Digest") or "").removeprefix("sha1:") or None,
               number(get(NUMBER)) or 0, number(get(TOTAL)),
               None if length is None or at > len(data) else data[start:at])


def http_payload(block: bytes) -> bytes | None:
    """The body of an HTTP response, with chunked transfer coding undone; None if that is damaged."""
    head, _, body = block.partition(b"\r\n\r\n")
    if not re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head):
        return body
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = body[at:end].split(b";")[0].strip()
        if not re.fullmatch(rb"[0-9A-Fa-f]+", size):
            return None
        if not int(size, 16):
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + int(size, 16)])
        at = end + 4 + int(size, 16)
    return None


def payload_length(kind: str | None, block: bytes, payload: bytes | None) -> int | None:
    """The length of a record's payload, which for a revisit stands in the header it keeps."""
    told = re.search(rb"(?im)^content-length:\s*(\d+)", block.partition(b"\r\n\r\n")[0])
    if kind == "revisit" and told:
        return int(told[1])
    return None if payload is None else len(payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``record_id, type, refers_to, digest, payload, payload_bytes`` of the records below ``path``.

    Segments are put together by origin; a record that is cut short, misses a segment or
    has a wrong total length has a null payload.  Where a file is damaged beyond that, a row
    of type ``damaged`` says so, and the other records are read.  The payload of a revisit is
    empty; ``payload_bytes`` is then the length of the stored one.  Each file is parsed as a whole and
    must fit into a task's memory; the files written here do.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in PARTS.split(", ")]
        kinds = [pa.string()] * 4 + [pa.int32(), pa.int64(), pa.binary()]
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for run in unzipped(content.as_py()):
                    for row in [DAMAGED] if run is None else parse_archive(run):
                        rows.append(row)
                        size += len(row[-1] or b"") + 100
                        if size > 4_000_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column(4).to_pylist()
            bodies = [None if b is None else http_payload(b) for b in blocks]
            sizes = [None if b is None else payload_length(kind, b, body)
                     for kind, b, body in zip(batch.column(1).to_pylist(), blocks, bodies)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(bodies, pa.binary()), pa.array(sizes, pa.int64())],
                ["record_id", "type", "refers_to", "digest", "payload", "payload_bytes"])

    parts = (spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, PARTS))
    single = parts.where("number = 0").select("record_id", "type", "refers_to", "digest", "block")
    joined = (parts.where("number > 0").groupBy("record_id").agg(
        F.max(F.when(F.col("number") == 1, F.struct("type", "refers_to", "digest"))).alias("first"),
        F.max("total").alias("total"), F.max("number").alias("last"), F.count("*").alias("n"),
        F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"))
        .withColumn("block", F.aggregate("parts.block", F.lit(b""), lambda a, b: F.concat(a, b)))
        .select("record_id", "first.*", F.when((F.col("n") == F.col("last")) & (
            F.octet_length("block") == F.col("total")), F.col("block")).alias("block")))
    return single.union(joined).mapInArrow(
        decode, "record_id string, type string, refers_to string, digest string, payload binary, "
        "payload_bytes long")


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report what is read back: one row per page."""
    path = fresh_path(spark, "archives")
    write_archives(plan_records(spark.read.parquet(f"{data_dir}/pages.parquet")), path)
    page = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)", 1).try_cast("long")
    is_revisit = F.col("type") == "revisit"
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.when(is_revisit, F.col("digest")).otherwise(sha1_base32(F.col("payload"))).alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))
