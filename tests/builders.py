"""Builders for small, hand-made input tables used by the tests."""

from __future__ import annotations

import gzip
from datetime import datetime, timedelta, timezone

RECORD_SCHEMA = (
    "record_id string, warc_file string, offset bigint, member_length bigint, warc_type string, "
    "target_uri string, warc_date timestamp, ip_address string, content_type string, "
    "concurrent_to string, payload_digest string, content_length bigint, block binary")

ATTEMPT_SCHEMA = (
    "probe_id bigint, campaign string, pass_name string, attempt int, name string, status int, "
    "error string, timeout_s int, elapsed_ms int, probed_at timestamp, logged_at timestamp")

T0 = datetime(2021, 4, 12, tzinfo=timezone.utc)


def http_block(body: bytes, status: int = 200, content_type: str | None = "text/html",
               extra: list[str] | None = None) -> bytes:
    lines = [f"HTTP/1.1 {status} X"]
    if content_type is not None:
        lines.append(f"Content-Type: {content_type}")
    lines += extra or []
    return ("\r\n".join(lines) + "\r\n\r\n").encode("latin-1") + body


def chunked(body: bytes, size: int = 7) -> bytes:
    out = b""
    for i in range(0, len(body), size):
        part = body[i:i + size]
        out += f"{len(part):x}\r\n".encode() + part + b"\r\n"
    return out + b"0\r\n\r\n"


def gzipped(body: bytes) -> bytes:
    return gzip.compress(body)


def record(record_id: str, block: bytes, url: str | None = "http://www.a.test/",
           warc_type: str = "response", warc_file: str = "CRAWL-1/seg/a.warc.gz",
           offset: int = 0, content_length: int | None = None, when: datetime | None = None):
    return (record_id, warc_file, offset, len(block), warc_type, url, when or T0, None,
            "application/http; msgtype=response", None, None,
            len(block) if content_length is None else content_length, bytearray(block))


def page(record_id: str, url: str, html: str, **kw):
    return record(record_id, http_block(html.encode("utf-8")), url=url, **kw)


def attempt(probe_id: int, name: str, status: int | None, error: str | None = None,
            campaign: str = "2021-04", pass_name: str = "fast", minutes: float = 0.0,
            late_hours: float = 0.0, elapsed_ms: int | None = 100):
    probed = T0 + timedelta(minutes=minutes)
    return (probe_id, campaign, pass_name, 1 if pass_name == "fast" else 2, name, status, error,
            3 if pass_name == "fast" else 60, elapsed_ms, probed,
            probed + timedelta(seconds=2, hours=late_hours))


def rule_lines(*rules: str, private: tuple[str, ...] = ()):
    lines = ["// rules for a test"] + list(rules)
    if private:
        lines += ["// ===BEGIN PRIVATE DOMAINS==="] + list(private) + ["// ===END PRIVATE DOMAINS==="]
    return [(i + 1, line) for i, line in enumerate(lines)]


def warc_record_bytes(row) -> bytes:
    """A WARC/1.0 record for a row built by ``record``."""
    (record_id, _file, _off, _len, warc_type, url, when, _ip, ctype, _conc, _dig, declared, block) = row
    headers = [f"WARC-Type: {warc_type}", f"WARC-Record-ID: {record_id}",
               f"WARC-Date: {when.strftime('%Y-%m-%dT%H:%M:%SZ')}"]
    if url is not None:
        headers.append(f"WARC-Target-URI: {url}")
    headers += [f"Content-Type: {ctype}", f"Content-Length: {declared}"]
    head = ("WARC/1.0\r\n" + "\r\n".join(headers) + "\r\n\r\n").encode("utf-8")
    return head + bytes(block) + b"\r\n\r\n"


def write_warc(path: str, rows, compress: bool = True, cut_last: int = 0) -> None:
    """Write rows as a WARC file, one gzip member per record when compressed."""
    data = b""
    for row in rows:
        member = warc_record_bytes(row)
        data += gzip.compress(member) if compress else member
    with open(path, "wb") as f:
        f.write(data[:len(data) - cut_last] if cut_last else data)
