"""Expressions for probe outcomes and probe targets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def attempt_alive(status: Column | str) -> Column:
    """An attempt is alive unless it failed or answered 4xx / 5xx.

    A redirect is alive (the checker does not follow it), and so are 1xx and
    codes of 600 or more; 403, 405 and 429 are dead although a server answered.
    """
    status = _col(status)
    return status.isNotNull() & ~status.between(400, 599)


def outcome_class(status: Column | str, error: Column | str) -> Column:
    """'2xx', '4xx', ... for an answer; the failure class (or 'unknown') otherwise."""
    status, error = _col(status), _col(error)
    return F.when(status.isNotNull(),
                  F.concat(F.substring(status.cast("string"), 1, 1), F.lit("xx"))) \
        .otherwise(F.coalesce(error, F.lit("unknown")))


def repaired_name(name: Column | str) -> Column:
    """Undo UTF-8 text that was read as Latin-1 ('bÃ¼cher' -> 'bücher').

    Applies only when every character is in U+0000-U+00FF and those code
    points, taken as bytes, are valid UTF-8; correct non-ASCII names such as
    'bücher' or '東京' are kept unchanged.
    """
    name = _col(name)
    as_bytes = F.when(name.rlike(r"^[\x00-\xFF]*\z"), F.encode(name, "ISO-8859-1"))
    recoded = F.try_validate_utf8(as_bytes.cast("string"))
    return F.coalesce(recoded, name)


def minute_of(ts: Column | str) -> Column:
    """Timestamp truncated to its minute, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(60_000_000)))
