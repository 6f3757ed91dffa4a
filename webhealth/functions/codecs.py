"""Byte-level decoders Spark has no built-in for: chunked transfer coding and gzip.

They run inside a Pandas UDF on executors, and only for the response bodies
that carry such an encoding; every other body is decoded by JVM expressions.
"""

from __future__ import annotations

import zlib


def dechunk(data: bytes) -> bytes:
    """Join the chunks of an HTTP/1.1 ``Transfer-Encoding: chunked`` body.

    A chunk is a hexadecimal size line (extensions after ';' ignored), CRLF,
    that many bytes and CRLF; a zero size ends the body.  A malformed or
    truncated body keeps the data read so far.
    """
    out = bytearray()
    pos = 0
    n = len(data)
    while pos < n:
        eol = data.find(b"\r\n", pos)
        if eol < 0:
            break
        size_text = data[pos:eol].split(b";", 1)[0].strip()
        try:
            size = int(size_text, 16)
        except ValueError:
            break
        if size <= 0:
            break
        start = eol + 2
        out += data[start:start + size]
        pos = start + size
        if data[pos:pos + 2] == b"\r\n":
            pos += 2
    return bytes(out)


def gunzip(data: bytes) -> bytes:
    """Decompress a gzip body (several members allowed); keep what decodes."""
    out = bytearray()
    rest = data
    while rest:
        inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        try:
            out += inflater.decompress(rest)
            out += inflater.flush()
        except zlib.error:
            break
        rest = inflater.unused_data
        if not inflater.eof:
            break
    return bytes(out)


def unwrap(body: bytes | None, chunked: bool, gzipped: bool) -> bytes | None:
    """Undo transfer coding, then content coding, of one HTTP body."""
    if body is None:
        return None
    data = bytes(body)
    if chunked:
        data = dechunk(data)
    if gzipped:
        data = gunzip(data)
    return data
