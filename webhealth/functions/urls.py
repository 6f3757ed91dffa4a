"""Host and domain-name expressions.

``parse_url`` throws on bad URLs under ANSI mode and ``try_parse_url``
returns null for hosts with underscores, paths with spaces and non-ASCII
hosts, which are common in crawls.  A host is therefore read with one
regular expression: optional blanks, an optional scheme, then '//', optional
user info up to '@', and the characters up to '/', '?', '#', ':' or blank.
Relative links ('/x', '#top', 'x.html') and 'mailto:' / 'javascript:' /
'tel:' links have no '//' and so no host.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)"

IPV4_PATTERN = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def host_of(url: Column | str) -> Column:
    """Lower-case host of a URL without one trailing dot; null when it has none."""
    host = F.lower(F.regexp_extract(_col(url), HOST_PATTERN, 1))
    return F.nullif(F.regexp_replace(host, r"\.\z", ""), F.lit(""))


def is_ip_literal(host: Column | str) -> Column:
    """IPv4 dotted quad, or an IPv6 literal (starting with '[')."""
    host = _col(host)
    return host.rlike(IPV4_PATTERN) | host.startswith("[")


def crawl_of(warc_file: Column | str) -> Column:
    """Crawl id of an archive path: the text before its first '/'."""
    return F.substring_index(_col(warc_file), "/", 1)


def sha1_hex(name: Column | str) -> Column:
    """Lower-case hex SHA-1 of a string's UTF-8 bytes: the vertex id."""
    return F.sha1(F.encode(_col(name), "UTF-8"))


#: Scheme, authority, path, query and fragment, each with its own sign (RFC 3986, appendix B).
_URL_PARTS = r"^([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"


def _without_dots(path: Column) -> Column:
    """An absolute path with its ``.`` and ``..`` segments carried out."""
    segments = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    kept = F.aggregate(
        F.slice(segments, 2, F.size(segments)), F.array().cast("array<string>"),
        lambda out, s: F.when(s == ".", out)
        .when(s == "..", F.slice(out, 1, F.greatest(F.size(out) - 1, F.lit(0))))
        .otherwise(F.concat(out, F.array(s))))
    return F.concat(F.lit("/"), F.array_join(kept, "/"))


def resolve_url(base: Column | str, reference: Column | str) -> Column:
    """The URL that a reference found at ``base`` means (RFC 3986, section 5.2).

    A reference with a scheme is returned as it is.
    """
    part = lambda url, i: F.regexp_extract(_col(url), _URL_PARTS, i)
    scheme, host, path, query, fragment = (part(reference, i) for i in range(1, 6))
    folder = F.when(part(base, 3) == "", "/").otherwise(F.regexp_extract(part(base, 3), r"^(.*/)", 1))
    here = F.concat(part(base, 1), part(base, 2))
    return (F.when(scheme != "", _col(reference))
            .when(host != "", F.concat(part(base, 1), host, F.when(path == "", "").otherwise(_without_dots(path)),
                                       query, fragment))
            .when(path.startswith("/"), F.concat(here, _without_dots(path), query, fragment))
            .when(path != "", F.concat(here, _without_dots(F.concat(folder, path)), query, fragment))
            .otherwise(F.concat(here, part(base, 3), F.when(query != "", query).otherwise(part(base, 4)), fragment)))
