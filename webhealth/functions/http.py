"""Column expressions over the raw HTTP block of a response record.

A response block is a status line and headers ending at the first CRLF CRLF,
then the body.  Decoding the block as ISO-8859-1 maps every byte to one
character, so positions in that text are byte positions, and the headers can
be read with JVM regular expressions without touching Python.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webhealth.functions import codecs
from webhealth.session import ship_by_value

ship_by_value("webhealth.functions.codecs", __name__)

_CRLF2 = "\r\n\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def block_text(block: Column | str) -> Column:
    """The block as Latin-1 text: one character per byte."""
    return F.decode(_col(block), "ISO-8859-1")


def header_text(block: Column | str) -> Column:
    """Status line and header lines, without the blank line that ends them."""
    return F.substring_index(block_text(block), _CRLF2, 1)


def status_code(head: Column | str) -> Column:
    """The integer code of the status line ``HTTP/x.y NNN ...``, else null."""
    code = F.regexp_extract(_col(head), r"^HTTP/[0-9.]+[ \t]+([0-9]{3})", 1)
    return F.when(code != "", code.cast("int"))


def header_value(head: Column | str, name: str) -> Column:
    """Value of the first header field called ``name`` (any case), else null."""
    value = F.regexp_extract(_col(head), r"(?i)\r\n" + name + r"[ \t]*:[ \t]*([^\r\n]*)", 1)
    value = F.trim(value)
    return F.when(F.locate("\r\n", _col(head)) > 0, F.when(value != "", value))


def media_type(content_type: Column | str) -> Column:
    """Media type of a Content-Type value: lower case, no parameters or blanks."""
    mime = F.regexp_replace(F.lower(F.substring_index(_col(content_type), ";", 1)), r"\s+", "")
    return F.when(mime != "", mime)


def charset_param(content_type: Column | str) -> Column:
    """The ``charset`` parameter of a Content-Type value, lower-cased, else null."""
    cs = F.lower(F.regexp_extract(_col(content_type), r"""(?i);\s*charset\s*=\s*["']?([^\s;"']+)""", 1))
    return F.when(cs != "", cs)


def has_token(value: Column | str, token: str) -> Column:
    """Whether a comma-separated header value lists ``token`` (any case)."""
    return F.coalesce(F.lower(_col(value)).rlike(r"(^|[\s,])" + token + r"($|[\s,;])"), F.lit(False))


_LATIN1 = ("iso-8859-1", "iso8859-1", "latin1", "latin-1", "l1", "iso_8859-1", "cp819")


def decode_text(body: Column | str, charset: Column | str) -> Column:
    """Body bytes to text: ISO-8859-1 when declared, else UTF-8.

    Bytes that are not valid UTF-8 become U+FFFD, so a wrong declaration
    never fails the job.
    """
    body, charset = _col(body), _col(charset)
    return (F.when(charset.isin(*_LATIN1), F.decode(body, "ISO-8859-1"))
            .otherwise(F.make_valid_utf8(body.cast("string"))))


@F.pandas_udf(T.BinaryType())
def unwrap_body(body: pd.Series, chunked: pd.Series, gzipped: pd.Series) -> pd.Series:
    """Undo chunked transfer coding and gzip content coding (Arrow batches)."""
    return pd.Series([
        codecs.unwrap(b, bool(c), bool(g)) if b is not None else None
        for b, c, g in zip(body, chunked, gzipped)
    ], dtype=object)


def with_http_fields(df: DataFrame, block: str = "block") -> DataFrame:
    """Add ``status, mime, charset, chunked, gzipped, raw_body`` from an HTTP block.

    The block is decoded to header text once per row, in a projection; the
    header fields are then emitted by a one-row ``inline`` generator over
    that text.  A filter on the fields (status 200, HTML) therefore stays
    above the generator instead of being pushed down with the header parse
    inlined into it, which would decode every block several times.  All of
    it runs as JVM expressions; ``raw_body`` still has its transfer and
    content coding.
    """
    head = F.col("_head")
    ctype = header_value(head, "Content-Type")
    fields = F.struct(
        status_code(head).alias("status"),
        media_type(ctype).alias("mime"),
        charset_param(ctype).alias("charset"),
        has_token(header_value(head, "Transfer-Encoding"), "chunked").alias("chunked"),
        has_token(header_value(head, "Content-Encoding"), "(x-)?gzip").alias("gzipped"),
        F.when(F.length(head) < F.length(block),
               F.substring(block, F.length(head) + 5, F.lit(2147483647)))
        .otherwise(F.lit(bytearray())).alias("raw_body"))
    return (df.withColumn("_head", header_text(block))
            .select("*", F.inline(F.array(fields)))
            .drop("_head"))
