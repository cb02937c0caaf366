"""Current articles and the page-id-to-title dictionary.

A page id may come back on later dump lines (revisions) and whole lines may
repeat.  The current line of a page is its last well-formed line in
(dump_file, line_no) order.  Picking it is a keyed ``max`` over a struct that
leads with the order key, so Spark combines partially before the shuffle and a
page with very many lines never gathers them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_ORDER = ("dump_file", "line_no")


def latest_by_page(articles: DataFrame, *payload: str) -> DataFrame:
    """page_id plus the payload columns of each page's last line."""
    last = F.max(F.struct(*LINE_ORDER, *payload)).alias("_last")
    return (articles.groupBy("page_id").agg(last)
            .select("page_id", *[F.col(f"_last.{c}").alias(c) for c in payload]))


def current_articles(articles: DataFrame) -> DataFrame:
    """One row per page: page_id, line_id, title, xml, fetched_at of its last line."""
    return latest_by_page(articles, "line_id", "title", "xml", "fetched_at")


def title_dictionary(articles: DataFrame) -> DataFrame:
    """page_id -> title of its last well-formed line, verbatim (it may be empty)."""
    return latest_by_page(articles, "title")


def dictionary_conflicts(articles: DataFrame) -> DataFrame:
    """Pages whose lines carry two or more distinct titles.

    titles lists the distinct titles in order of first appearance, current_title
    is the title of the last line and lines counts the page's lines.
    """
    per_title = articles.groupBy("page_id", "title").agg(
        F.min(F.struct(*LINE_ORDER)).alias("first"),
        F.max(F.struct(*LINE_ORDER)).alias("last"),
        F.count(F.lit(1)).alias("n"))
    per_page = per_title.groupBy("page_id").agg(
        F.array_sort(F.collect_list(F.struct("first", "title"))).alias("_seen"),
        F.max(F.struct("last", "title")).alias("_cur"),
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("_distinct"))
    return (per_page.filter(F.col("_distinct") >= 2)
            .select("page_id",
                    F.transform("_seen", lambda s: s["title"]).alias("titles"),
                    F.col("_cur.title").alias("current_title"),
                    F.col("lines").cast("long").alias("lines")))


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of well-formed lines into a current-articles table.

    Both sides carry page_id, dump_file, line_no, line_id, title, xml and
    fetched_at.  A row is replaced only by a line later in (dump_file, line_no)
    order, so merging is order-independent and replaying a batch changes
    nothing.
    """
    cols = ["page_id", *LINE_ORDER, "line_id", "title", "xml", "fetched_at"]
    both = batch.select(*cols) if current is None else current.select(*cols).unionByName(batch.select(*cols))
    last = F.max(F.struct(F.struct(*LINE_ORDER).alias("_pos"), *cols[1:])).alias("_last")
    return both.groupBy("page_id").agg(last).select("page_id", *[F.col(f"_last.{c}").alias(c) for c in cols[1:]])
