"""Plain-Python versions of the jobs, written straight from their definitions.

They run on small inputs in one process and serve as the expected results
the Spark jobs are compared with.  Nothing here imports Spark.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

RECORD_TYPES = {"warcinfo", "request", "response", "revisit", "metadata"}


def crawl_of(warc_file):
    return warc_file.split("/", 1)[0]


def is_valid(r):
    block = r["block"]
    if block is None or len(block) != r["content_length"]:
        return False
    if r["warc_type"] not in RECORD_TYPES:
        return False
    if r["warc_type"] != "warcinfo" and r["target_uri"] is None:
        return False
    return True


def distinct_valid(records):
    seen = {}
    for r in records:
        if is_valid(r) and r["record_id"] not in seen:
            seen[r["record_id"]] = r
    return list(seen.values())


# --- HTTP ---------------------------------------------------------------------

def split_block(block: bytes):
    end = block.find(b"\r\n\r\n")
    if end < 0:
        return block, b""
    return block[:end], block[end + 4:]


def headers_of(head: bytes):
    lines = head.decode("latin-1").split("\r\n")
    status = None
    m = re.match(r"HTTP/[0-9.]+[ \t]+([0-9]{3})", lines[0]) if lines else None
    if m:
        status = int(m.group(1))
    fields = {}
    for line in lines[1:]:
        if ":" in line:
            k, v = line.split(":", 1)
            k = k.strip().lower()
            if k not in fields:
                fields[k] = v.strip()
    return status, fields


def dechunk(data: bytes) -> bytes:
    out, pos = b"", 0
    while pos < len(data):
        eol = data.find(b"\r\n", pos)
        if eol < 0:
            break
        try:
            size = int(data[pos:eol].split(b";")[0].strip(), 16)
        except ValueError:
            break
        if size == 0:
            break
        out += data[eol + 2:eol + 2 + size]
        pos = eol + 2 + size + 2
    return out


def decode_page(block: bytes):
    """``html`` of an HTML 200 response block, else None."""
    head, body = split_block(block)
    status, fields = headers_of(head)
    ctype = fields.get("content-type")
    if status != 200 or ctype is None:
        return None
    if ctype.split(";")[0].strip().lower() != "text/html":
        return None
    if "chunked" in fields.get("transfer-encoding", "").lower():
        body = dechunk(body)
    if "gzip" in fields.get("content-encoding", "").lower():
        try:
            body = gzip.decompress(body)
        except (OSError, EOFError, zlib.error):
            d = zlib.decompressobj(16 + zlib.MAX_WBITS)
            try:
                body = d.decompress(body)
            except zlib.error:
                body = b""
    m = re.search(r"charset\s*=\s*[\"']?([^\s;\"']+)", ctype, re.I)
    charset = m.group(1).lower() if m else "utf-8"
    if charset in ("iso-8859-1", "latin1", "latin-1"):
        return body.decode("latin-1")
    return body.decode("utf-8", errors="replace")


# --- HTML ---------------------------------------------------------------------

STRIP = re.compile(r"<!--.*?(?:-->|\Z)|<script\b.*?(?:</script\s*>|\Z)|<style\b.*?(?:</style\s*>|\Z)",
                   re.I | re.S)
ANCHOR = re.compile(r"""<a(?:\s(?:[^>"']++|"[^"]*+"|'[^']*+')*+)?>""", re.I)
ATTR = re.compile(r"""[^\s=<>"']++\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]++)""")


def anchors(html: str):
    return ANCHOR.findall(STRIP.sub("", html))


def href(anchor: str):
    for a in ATTR.findall(anchor):
        name, value = a.split("=", 1)
        if name.strip().lower() == "href":
            value = value.lstrip()
            if len(value) >= 2 and value[0] == value[-1] and value[0] in "\"'":
                value = value[1:-1]
            return value.replace("&amp;", "&")
    return None


def page_text(html: str) -> str:
    text = re.sub(r"<[A-Za-z/!][^>]*>", " ", STRIP.sub("", html))
    for e, c in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = text.replace(e, c)
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", text).strip(" \t\n\x0b\f\r")


# --- URLs and suffix rules ------------------------------------------------------

HOST = re.compile(r"^[ \t\n\x0b\f\r]*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#: \t\n\x0b\f\r]+)")


def host_of(url):
    if url is None:
        return None
    m = HOST.match(url)
    if not m:
        return None
    h = m.group(1).lower()
    if h.endswith("."):
        h = h[:-1]
    return h or None


def parse_rules(lines):
    """``[(rule, section, line_no)]`` distinct by (rule, section), first line kept."""
    out = {}
    private = False
    for line_no, line in sorted(lines):
        t = line.strip()
        if t == "// ===BEGIN PRIVATE DOMAINS===":
            private = True
        elif t == "// ===END PRIVATE DOMAINS===":
            private = False
        if not t or t.startswith("//"):
            continue
        rule = t.split()[0].lower()
        key = (rule, "private" if private else "icann")
        out.setdefault(key, line_no)
    return [(r, s, n) for (r, s), n in out.items()]


def apex_of(host, rules):
    """Registrable domain of ``host`` under ``rules`` (a set of rule texts)."""
    if host is None or host == "":
        return None
    if re.fullmatch(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", host) or host.startswith("["):
        return None
    labels = host.split(".")
    n = len(labels)
    best, exc = None, None
    for i in range(n):
        suffix = ".".join(labels[i:])
        k = n - i
        if "!" + suffix in rules:
            exc = max(exc or 0, k - 1)
        if suffix in rules:
            best = max(best or 0, k)
        if i + 1 < n and "*." + ".".join(labels[i + 1:]) in rules:
            best = max(best or 0, k)
    ps = exc if exc is not None else best
    if ps is None or n <= ps:
        return None
    return ".".join(labels[n - ps - 1:])


# --- graph ----------------------------------------------------------------------

def sha1_hex(s: str) -> str:
    return hashlib.sha1(s.encode("utf-8")).hexdigest()


def crawl_pairs(records, rule_lines):
    """Distinct external domain pairs of a records table."""
    rules = {r for r, _, _ in parse_rules(rule_lines)}
    pairs = set()
    for r in distinct_valid(records):
        if r["warc_type"] != "response":
            continue
        html = decode_page(r["block"])
        if html is None:
            continue
        src = apex_of(host_of(r["target_uri"]), rules)
        for a in anchors(html):
            h = href(a)
            if h is None:
                continue
            dst = apex_of(host_of(h), rules)
            if src and dst and src != dst:
                pairs.add((src, dst))
    return pairs


def lpa(vertices, edges, rounds=5, stop_early=True):
    """Synchronous LPA; returns (labels, trace of (round, n_changed, n_labels))."""
    nbrs = defaultdict(list)
    for u, v in edges:
        nbrs[u].append(v)
        nbrs[v].append(u)
    labels = {v: v for v in vertices}
    trace = []
    for r in range(1, rounds + 1):
        new = {}
        for v in vertices:
            votes = Counter(labels[u] for u in nbrs[v])
            if votes:
                top = max(votes.values())
                new[v] = min(lab for lab, c in votes.items() if c == top)
            else:
                new[v] = labels[v]
        changed = sum(1 for v in vertices if new[v] != labels[v])
        labels = new
        trace.append((r, changed, len(set(labels.values()))))
        if stop_early and changed == 0:
            break
    return labels, trace


def pagerank(vertices, edges, rounds=10, reset=0.15):
    out = Counter(u for u, _ in edges)
    rank = {v: 1.0 for v in vertices}
    for _ in range(rounds):
        inflow = defaultdict(float)
        for u, v in edges:
            inflow[v] += rank[u] / out[u]
        rank = {v: reset + (1 - reset) * inflow[v] for v in vertices}
    total = sum(rank.values())
    return {v: r * len(vertices) / total for v, r in rank.items()}


def median(values):
    s = sorted(values)
    n = len(s)
    return (s[(n - 1) // 2] + s[n // 2]) / 2


def histogram(sizes):
    edges = [(1, 1, "1"), (2, 5, "2-5"), (6, 10, "6-10"), (11, 20, "11-20"), (21, 50, "21-50"),
             (51, math.inf, "51+")]
    out = []
    for b, (lo, hi, text) in enumerate(edges, start=1):
        n = sum(1 for s in sizes if lo <= s <= hi)
        if n:
            out.append((b, text, n))
    return out


def link_pairs(records, rule_lines):
    """``{(record_id, pos): (src_domain, dst_domain)}`` for links with two apexes."""
    rules = {r for r, _, _ in parse_rules(rule_lines)}
    out = {}
    for r in distinct_valid(records):
        if r["warc_type"] != "response":
            continue
        html = decode_page(r["block"])
        if html is None:
            continue
        src = apex_of(host_of(r["target_uri"]), rules)
        for pos, a in enumerate(anchors(html)):
            h = href(a)
            dst = apex_of(host_of(h), rules) if h is not None else None
            if h is not None and src and dst:
                out[(r["record_id"], pos)] = (src, dst)
    return out
