"""Column expressions shared by the jobs; all run inside the JVM."""

from linkgraph.functions.text import (
    decimal_double,
    decoded_links,
    element_text,
    format_tuple,
    normalize_title,
    raw_links,
    split_fields,
    strict_long,
    title_id,
    title_id64,
    unescape_newlines,
)

__all__ = [
    "decimal_double",
    "decoded_links",
    "element_text",
    "format_tuple",
    "normalize_title",
    "raw_links",
    "split_fields",
    "strict_long",
    "title_id",
    "title_id64",
    "unescape_newlines",
]
