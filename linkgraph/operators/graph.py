"""Graphs over pages.

Hashed graph: every title and every decoded link text becomes a vertex id by
``title_id`` (the 32-bit hash of the lower-cased title without spaces), so no
join is needed to connect links to pages; titles that hash alike merge.

Numeric graph: page ids from the dump; link titles are resolved to page ids by
exact title against the current articles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions.text import decoded_links, title_id


def hashed_lines(articles: DataFrame, vertex_id=title_id) -> DataFrame:
    """Per article line: line_id, page_id, title, src = vertex id of the title, dsts = ids of its decoded links.

    The source is hashed once per line, before any explode.  ``vertex_id`` is
    ``title_id`` (the 32-bit string hash) or ``title_id64``.
    """
    return articles.select(
        "line_id", "page_id", "title",
        vertex_id("title").alias("src"),
        F.transform(decoded_links("xml"), vertex_id).alias("dsts"))


def hashed_link_edges(articles: DataFrame) -> DataFrame:
    """One edge per decoded link: line_id, position, src, dst; self-loops, repeats, 0 kept."""
    return hashed_lines(articles).select(
        "line_id", "src", F.posexplode("dsts").alias("position", "dst")
    ).select("line_id", "position", "src", "dst")


def complete_vertices(lines: DataFrame) -> DataFrame:
    """Vertex set of the hashed graph: id, title.

    ``lines`` comes from ``hashed_lines``.  Ids of article titles carry the
    least title (code point order) among the lines with that id; ids reached
    only by links carry NULL.  Each line contributes its distinct link ids only,
    and the union is reduced by one keyed aggregate.
    """
    titled = lines.select(F.col("src").alias("id"), "title")
    linked = lines.select(F.explode(F.array_distinct("dsts")).alias("id"),
                          F.lit(None).cast("string").alias("title"))
    return titled.unionByName(linked).groupBy("id").agg(F.min("title").alias("title"))


def title_resolver(current: DataFrame) -> DataFrame:
    """Exact title -> the lowest page_id among current articles with that title."""
    return current.groupBy("title").agg(F.min("page_id").alias("page_id"))


def resolve_ordered(items: DataFrame, key: str, text: str, order: str, resolver: DataFrame) -> DataFrame:
    """Resolve ``text`` to page ids and regroup them per ``key`` in ``order``.

    items holds one row per (key, order, text); texts without an exact title
    are dropped.  Keys whose every text is unresolved do not appear, so callers
    left-join their own key list to keep emptied rows.
    """
    lookup = resolver.select(F.col("title").alias("_t"), F.col("page_id").alias("_id"))
    found = items.select(F.col(key), F.col(order).alias("_o"), F.col(text).alias("_text")) \
        .join(lookup, F.col("_text") == F.col("_t"), "inner").select(key, "_o", "_id")
    return found.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_o", "_id"))), lambda s: s["_id"]).alias("dsts"))


def encode_title_adjacency(current: DataFrame) -> DataFrame:
    """Numeric adjacency of current articles: src = page_id, dsts = resolved target ids.

    ``current`` holds page_id, title and links, the raw link texts.  One row per current article with at least one raw link.  Links exactly equal
    to the article's own title are removed, the others are replaced by the
    lowest page_id of a current article with exactly that title; unresolved
    links are dropped.  Order and repeats are kept and the list may be empty.
    """
    linking = current.select("page_id", "title", "links").filter(F.size("links") > 0)
    items = linking.select(F.col("page_id").alias("src"),
                           F.posexplode(F.array_remove("links", F.col("title"))).alias("pos", "link"))
    encoded = resolve_ordered(items, "src", "link", "pos", title_resolver(current))
    heads = linking.select(F.col("page_id").alias("src"))
    return heads.join(encoded, "src", "left").select(
        "src", F.coalesce("dsts", F.array().cast("array<bigint>")).alias("dsts"))


def out_degrees(adjacency: DataFrame) -> DataFrame:
    """Per adjacency row: out_degree = number of targets (repeats and self-links count), is_dangling."""
    return adjacency.select("line_id", "src", F.size("dsts").alias("out_degree"),
                            (F.size("dsts") == 0).alias("is_dangling"))
