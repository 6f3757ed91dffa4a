"""Following redirects, and resolving relative references."""

from __future__ import annotations

from datetime import timedelta

import builders as T

from webhealth.functions.urls import resolve_url
from webhealth.operators.redirects import redirect_ends, redirects

#: The examples of RFC 3986, sections 5.4.1 and 5.4.2, for the base http://a/b/c/d;p?q.
REFERENCES = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/",
    "/g": "http://a/g", "//g": "http://g", "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y",
    "#s": "http://a/b/c/d;p?q#s", "g#s": "http://a/b/c/g#s", "g?y#s": "http://a/b/c/g?y#s",
    ";x": "http://a/b/c/;x", "g;x": "http://a/b/c/g;x", "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "./": "http://a/b/c/", "..": "http://a/b/",
    "../": "http://a/b/", "../g": "http://a/b/g", "../..": "http://a/", "../../": "http://a/",
    "../../g": "http://a/g", "../../../g": "http://a/g", "/./g": "http://a/g", "/../g": "http://a/g",
    "g.": "http://a/b/c/g.", ".g": "http://a/b/c/.g", "g..": "http://a/b/c/g..", "./../g": "http://a/b/g",
    "./g/.": "http://a/b/c/g/", "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h",
    "g;x=1/../y": "http://a/b/c/y", "g?y/../x": "http://a/b/c/g?y/../x", "g#s/../x": "http://a/b/c/g#s/../x",
}


def test_references_of_the_standard(spark):
    frame = spark.createDataFrame([("http://a/b/c/d;p?q", r) for r in REFERENCES], "base string, ref string")
    got = {r["ref"]: r["url"] for r in frame.select("ref", resolve_url("base", "ref").alias("url")).collect()}
    assert got == REFERENCES
    bare = spark.createDataFrame([("http://a", "g")], "base string, ref string")
    assert bare.select(resolve_url("base", "ref")).first()[0] == "http://a/g"


def test_ends_of_chains_and_loops(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(21)]
    loop = [("d", "d"), ("e", "f"), ("f", "g"), ("g", "f")]
    got = {r["url"]: (r["final_url"], r["n_hops"]) for r in redirect_ends(
        spark.createDataFrame(chain + loop, "url string, next string")).collect()}
    assert got == {f"c{i}": ("c21", 21 - i) for i in range(21)} | dict.fromkeys("defg", (None, None))


def test_latest_capture_decides(spark):
    def moved(record_id, url, location, hours=0, status=301):
        return T.record(record_id, T.http_block(b"", status, extra=[location]), url=url,
                        when=T.T0 + timedelta(hours=hours))
    rows = [moved("1", "http://a.test/x", "LOCATION:  ../y \t"), moved("1", "http://a.test/x", "LOCATION:  ../y \t"),
            moved("2", "http://b.test/", "Location: http://old.test/"), moved("3", "http://b.test/", "X: y", 1, 200),
            moved("4", "http://c.test/", "Location: /old"), moved("5", "http://c.test/", "Location: /new"),
            moved("6", "http://d.test/", "Location: "), moved("7", "http://e.test/", "Location: /z", status=201)]
    got = redirects(spark.createDataFrame(rows, T.RECORD_SCHEMA)).collect()
    assert {tuple(r) for r in got} == {("http://a.test/x", "http://a.test/y"), ("http://c.test/", "http://c.test/new")}
    assert len(got) == 2
