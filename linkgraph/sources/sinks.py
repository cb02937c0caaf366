"""Text sinks: each writes one record per line into a new folder.

Spark writes part files; ``single_file=True`` is only for output whose size is
bounded by a parameter, such as a top-k report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.functions.text import format_tuple, null_text


def write_lines(df: DataFrame, line: Column, path: str, single_file: bool = False,
                order_by: list | None = None) -> None:
    """Write ``line`` for every row; with ``single_file`` into one part file, in ``order_by`` order."""
    if single_file:
        df = df.coalesce(1)
        if order_by:
            df = df.sortWithinPartitions(*order_by)
    df.select(line.alias("value")).write.text(path)


def edge_line(src="src", dst="dst") -> Column:
    """``src<TAB>dst``."""
    return F.concat(null_text(F.col(src)), F.lit("\t"), null_text(F.col(dst)))


def adjacency_line(src="src", dsts="dsts") -> Column:
    """``src,1,d1,d2,`` with a trailing comma; ``src,1,`` for an empty list."""
    targets = F.transform(F.col(dsts), lambda d: d.cast("string"))
    return F.concat_ws(",", F.col(src).cast("string"), F.lit("1"), targets, F.lit(""))


def rank_line(id_col="id", rank="rank") -> Column:
    """``(id,rank)``, the tuple form a ranking run writes."""
    return format_tuple(F.col(id_col), F.col(rank))


def titled_rank_line(title="title", rank="rank") -> Column:
    """``title<TAB>rank``; an unknown title prints as ``null``."""
    return F.concat(null_text(F.col(title)), F.lit("\t"), null_text(F.col(rank)))


def top_page_line(id_col="id", rank="rank", title="title") -> Column:
    """``(id,(rank,title))``."""
    inner = format_tuple(F.col(rank), F.col(title))
    return F.concat(F.lit("("), null_text(F.col(id_col)), F.lit(","), inner, F.lit(")"))
