"""Scalar column expressions for parsing and normalising text.

Everything here is a ``Column -> Column`` built from Spark's own functions, so
it stays in the JVM and inside whole-stage code generation where Spark allows.
"""

from __future__ import annotations

import json
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits; the integer must also fit a signed 64-bit long.
_INTEGER = r"^[+-]?[0-9]+\z"
# Decimal number with an optional exponent, e.g. 0.15, 2, 4.5E-4.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Exact, case-sensitive target element; shortest match; '.' stops at line terminators.
RAW_LINK_PATTERN = r"<target>(.*?)</target>"


def element_pattern(name: str) -> str:
    """An element in any case, with optional attributes, either self-closing or
    with the shortest text up to its closing tag, across line breaks."""
    return rf"(?is)<{name}(?:\s[^>]*?)?(?:/>|>(.*?)</{name}\s*>)"


DECODED_LINK_PATTERN = element_pattern("target")
# Characters collapsed into one space inside link text: space, tab, line feed,
# form feed, carriage return and no-break space.
_LINK_SPACE = r"[ \t\n\f\r\u00a0]+"

# References to numbers above 10FFFF (1114111).
_BEYOND_UNICODE = (r"(?i)&#(?:x0*(?:11[0-9a-f]{4}|1[2-9a-f][0-9a-f]{4}|[2-9a-f][0-9a-f]{5}|[1-9a-f][0-9a-f]{6,})"
                   r"|0*(?:11141(?:1[2-9]|[2-9][0-9])|1114[2-9][0-9]{2}|111[5-9][0-9]{3}|11[2-9][0-9]{4}|1[2-9][0-9]{5}"
                   r"|[2-9][0-9]{6}|[1-9][0-9]{7,}));")
# Names that came after HTML 4, whose own names the JVM's decoder knows.  Of these
# only AMP gives an ampersand, which must not start another reference.
_LATER_NAMES = {name[:-1]: value.replace("&", "&amp;") for name, value in html5.items()
                if name.endswith(";") and name[:-1] not in name2codepoint}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c, sep: str) -> Column:
    """Split on a one-character separator and drop trailing empty fields."""
    c = _col(c)
    return F.split(F.regexp_replace(c, F.lit(f"(?:{sep})+\\z"), F.lit("")), sep)


def strict_long(c) -> Column:
    """An optional sign and ASCII digits within signed 64 bits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("long"))


def decimal_double(c) -> Column:
    """A decimal number with optional exponent as a double, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def unescape_newlines(c) -> Column:
    """Turn each two-character backslash-n into a line feed."""
    return F.replace(_col(c), F.lit("\\n"), F.lit("\n"))


def decode_entities(c) -> Column:
    """Decode numeric and named character references that end with a semicolon.

    Numbers beyond the last code point give U+FFFD; unknown names stay as they are.
    """
    valid = F.regexp_replace(_col(c), F.lit(_BEYOND_UNICODE), F.lit("\ufffd"))
    names = F.from_json(F.lit(json.dumps(_LATER_NAMES)), "map<string,string>")

    def named(part: Column) -> Column:
        value = F.try_element_at(names, F.substring_index(part, ";", 1))
        return F.when(part.contains(";") & value.isNotNull(), F.concat(value, F.substring(part, F.instr(part, ";") + 1, F.length(part)))) \
            .otherwise(F.concat(F.lit("&"), part))

    parts = F.split(valid, "&")
    later = F.concat(parts[0], F.array_join(F.transform(F.slice(parts, 2, F.size(parts)), named), ""))
    decoded = F.reflect(F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"), later)
    return F.when(_col(c).contains("&"), decoded).otherwise(_col(c))


def element_text(c) -> Column:
    """Text of an element's markup: tags removed, entities decoded, spaces collapsed."""
    c = _col(c)
    no_tags = F.regexp_replace(c, F.lit("<[^>]*>"), F.lit(""))
    return F.trim(F.regexp_replace(decode_entities(no_tags), F.lit(_LINK_SPACE), F.lit(" ")))


def raw_links(xml) -> Column:
    """Verbatim texts of ``<target>...</target>`` in document order."""
    return F.regexp_extract_all(_col(xml), F.lit(RAW_LINK_PATTERN), 1)


def decoded_links(xml) -> Column:
    """Decoded texts of target elements in document order.

    Backslash-n becomes a line feed first; then every target element, in any
    tag case and with attributes, gives its text with child tags removed,
    entities decoded and whitespace collapsed.  ``<target/>`` gives ''.
    """
    found = F.regexp_extract_all(unescape_newlines(xml), F.lit(DECODED_LINK_PATTERN), 1)
    return F.transform(found, element_text)


def normalize_title(c) -> Column:
    """Lower-case and delete U+0020; other spaces and underscores stay."""
    return F.replace(F.lower(_col(c)), F.lit(" "), F.lit(""))


def title_id(c) -> Column:
    """Vertex id of a title: the 32-bit string hash of its normalized form.

    The hash folds the UTF-16 code units, ``h = 31*h + unit`` modulo 2^32 from
    0, read as a signed 32-bit value; it is the JVM's own ``String.hashCode``,
    so it is called directly.  The empty title and NULL give 0.
    """
    h = F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), normalize_title(c))
    return h.cast("int").cast("long")


def title_id64(c) -> Column:
    """A 64-bit vertex id of a title (xxhash64 of its normalized form).

    An alternative to ``title_id`` for large corpora: a million titles give
    about a hundred colliding pairs under any 32-bit hash, and those pages
    silently merge; 64 bits make collisions negligible.  Case and U+0020 still
    do not matter.
    """
    return F.xxhash64(normalize_title(c))


def null_text(c) -> Column:
    """Text form of a value for line output; NULL prints as ``null``."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def format_tuple(*cols) -> Column:
    """``(a,b,...)`` text; nested tuples are built by nesting calls."""
    parts = [F.lit("(")]
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(","))
        parts.append(null_text(c))
    parts.append(F.lit(")"))
    return F.concat(*parts)
