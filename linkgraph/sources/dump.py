"""Article dump lines: ``page_id<TAB>title<TAB>date<TAB>xml[<TAB>...]``.

A line is split on tabs with trailing empty fields dropped.  It is well-formed
when it then has at least four fields and field 0 is an optional sign and ASCII
digits within signed 64 bits.  Field 2 and fields after 3 are never used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions.text import strict_long

# Quarantine reasons, in the order they are tested.
DUMP_REASONS = ("empty", "too_few_fields", "bad_page_id")

ARTICLE_COLUMNS = ("line_id", "dump_file", "line_no", "page_id", "title", "xml")


# At least four tab-separated fields once trailing empty fields are dropped:
# three tabs, then some non-tab character after the third.
_FOUR_FIELDS = r"(?s)^(?:[^\t]*\t){3}.*[^\t]"


def _field(line, index: int):
    """Field ``index`` (0-based) of a tab-separated line that has more than ``index`` tabs."""
    return F.substring_index(F.substring_index(line, "\t", index + 1), "\t", -1)


def classify_dump_lines(lines: DataFrame) -> DataFrame:
    """Every dump line with its parsed fields and ``reason`` (NULL when well-formed).

    Fields are cut with ``substring_index`` and the field count is tested with
    one anchored regular expression, so a long line is scanned a few times
    without being split into an array of copies.
    """
    line = F.col("line")
    page_id = strict_long(F.substring_index(line, "\t", 1))
    reason = (
        F.when(line == "", F.lit("empty"))
        .when(~line.rlike(_FOUR_FIELDS), F.lit("too_few_fields"))
        .when(page_id.isNull(), F.lit("bad_page_id"))
    )
    return lines.select(
        "line_id", "dump_file", "line_no", "fetched_at", "line",
        page_id.alias("page_id"),
        _field(line, 1).alias("title"),
        _field(line, 3).alias("xml"),
        reason.alias("reason"),
    )


def load_article_dump(lines: DataFrame) -> DataFrame:
    """Well-formed dump lines: line_id, dump_file, line_no, page_id, title, xml, fetched_at.

    Repeated lines and repeated page ids are all kept; nothing is trimmed or
    case-folded, and a cut-off xml field is kept as it is.
    """
    return (classify_dump_lines(lines)
            .filter(F.col("reason").isNull())
            .select(*ARTICLE_COLUMNS, "fetched_at"))


def dump_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed dump lines with the first reason that applies."""
    return (classify_dump_lines(lines)
            .filter(F.col("reason").isNotNull())
            .select("line_id", "dump_file", "line_no", "line", "reason"))
