"""Archives with many gzip members, damaged archives, and the report on stored pages."""

from __future__ import annotations

import base64
import gzip
import hashlib
import time

from webhealth.llm import archive


def member(number: int, body: bytes = b"x" * 300) -> bytes:
    return gzip.compress(b"".join(r + b"\r\n\r\n" for r in archive._segments(f"r{number}", "u", body, "d", None)), 1)


def test_damaged_records_are_reported_and_others_read(spark, tmp_path):
    """The damage is made on purpose: bytes overwritten, a file cut short, a length left out."""
    hit = bytearray(member(2))
    hit[12:60] = b"\xff" * 48
    (tmp_path / "hit.warc.gz").write_bytes(member(1) + bytes(hit) + member(3) + bytes(512))
    (tmp_path / "cut.warc").write_bytes((gzip.decompress(member(4)) + gzip.decompress(member(5)))[:-200])
    (tmp_path / "bare.warc").write_bytes(b"WARC/1.1\r\nWARC-Record-ID: <r6>\r\n\r\n" + gzip.decompress(member(7)))
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    rows = archive.read_archives(spark, str(tmp_path)).collect()
    assert {r.record_id: r.payload and len(r.payload) for r in rows} == {
        "r1": 300, None: None, "r3": 300, "r4": 300, "r5": None, "r6": None, "r7": 300}
    assert [r.type for r in rows if r.record_id is None] == ["damaged"]


def test_time_grows_with_the_members():
    def seconds(count):
        data, start = member(0) * count, time.process_time()
        assert sum(1 for run in archive.unzipped(data) for _ in archive.parse_archive(run)) == count
        return time.process_time() - start
    few = seconds(5_000)
    assert seconds(50_000) < 25 * few + 1


def test_report_on_stored_pages(spark, tmp_path):
    pages = {1: "same", 2: "same", 3: None, 4: "é" * 70_000, 5: "same", 6: ""}
    spark.createDataFrame([(i, f"http://h.test/{i}", b) for i, b in pages.items()],
                          "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    stored = {1: 5, 2: 5, 3: 6}
    expected = set()
    for i, text in pages.items():
        body = (text or "").encode()
        expected.add((i, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
                      "revisit" if i in stored else "response", stored.get(i)))
    rows = archive.page_records(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(pages)
