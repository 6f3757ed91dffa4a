"""Run check SQL in DuckDB over a table folder and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("warc_records", "warc_manifest", "probe_attempts", "verified_sites", "suffix_rules")


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(cols, rows):
    return sorted((tuple(norm_value(r[c] if isinstance(r, dict) else r[i])
                         for i, c in enumerate(cols)) for r in rows), key=repr)


def spark_rows(df, cols):
    import os as _os
    _os.environ.setdefault("TZ", "UTC")
    return norm_rows(cols, [r.asDict() for r in df.select(*cols).collect()])
