"""Regular expressions and column expressions for reading HTML without a DOM.

Real crawl HTML is not well formed, and Spark's ``xpath`` rejects it.  These
patterns run in the JVM (``regexp_replace`` / ``regexp_extract_all``) and
use possessive quantifiers, so a tag with tens of thousands of attributes
neither backtracks nor overflows the regex stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, and script and style elements with their content.  An element
# or comment that is never closed runs to the end of the page.
STRIP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    r"|script\b.*?(?:</script\s*>|\z)"
    r"|style\b.*?(?:</style\s*>|\z))"
)

# An anchor start tag: '<a' in any case, then white space or '>', up to the
# first '>' outside a quoted attribute value.  A tag that never closes does
# not match.
# Only a quote right after '=' opens a quoted value.
ANCHOR_PATTERN = r"""(?i)<a(?:\s(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)?>"""

# One attribute: a name, '=', and a double-quoted, single-quoted or unquoted
# value, which may be empty before '>'.  Scanning a tag left to right with it never matches words inside
# another attribute's quoted value.
ATTRIBUTE_PATTERN = r"""[^\s=<>"']++\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]++|(?=>))"""

HREF_NAME_PATTERN = r"(?i)^href\s*="

# A whole attribute, its value without the quotes in one of the groups.
VALUE_PATTERN = r"""(?s)^[^=]*=\s*+(?:"(.*)"|'(.*)'|(.*))\z"""

# Any other tag, for text extraction: '<' then a letter, '/' or '!' up to '>'.
TAG_PATTERN = r"<[A-Za-z/!][^>]*>"

# Character references decoded in page text, '&amp;' last so that
# '&amp;lt;' becomes '&lt;' and not '<'.
TEXT_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_non_content(html: Column | str) -> Column:
    """Remove comments, scripts and styles, whose anchors are not links."""
    return F.regexp_replace(_col(html), STRIP_PATTERN, "")


def anchor_tags(html: Column | str) -> Column:
    """Array of the anchor start tags of a page, in page order."""
    return F.regexp_extract_all(strip_non_content(html), F.lit(ANCHOR_PATTERN), 0)


def href_value(anchor: Column | str) -> Column:
    """The href value of an anchor tag, or null when it has none.

    The first attribute named href (any case) wins; quotes are removed and
    '&amp;' becomes '&'; nothing else in the value changes.
    """
    attrs = F.regexp_extract_all(_col(anchor), F.lit(ATTRIBUTE_PATTERN), 0)
    first = F.get(F.filter(attrs, lambda a: a.rlike(HREF_NAME_PATTERN)), 0)
    value = F.regexp_replace(first, VALUE_PATTERN, "$1$2$3")
    return F.replace(value, F.lit("&amp;"), F.lit("&"))


def visible_text(html: Column | str) -> Column:
    """Page text: no comments/scripts/styles, tags as spaces, entities decoded,
    white space collapsed and trimmed.  Never null for a non-null page."""
    text = F.regexp_replace(strip_non_content(html), TAG_PATTERN, " ")
    for entity, char in TEXT_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.trim(F.regexp_replace(text, r"\s+", " "))
