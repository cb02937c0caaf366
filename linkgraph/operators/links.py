"""Link extraction, title edges, title adjacency and edge cleaning.

Two extraction rules exist.  The raw rule is a tag scanner: exact, case
sensitive ``<target>...</target>``, shortest match, text kept verbatim.  The
decoded rule reads links the way a markup parser does: any tag case,
attributes, self-closing elements, child tags removed, entities decoded and
whitespace collapsed.  Rankers over hashed titles use the decoded rule;
preparation tools that write title lists use the raw rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions.text import decoded_links, raw_links


def with_raw_links(articles: DataFrame, name: str = "links") -> DataFrame:
    return articles.withColumn(name, raw_links("xml"))


def with_decoded_links(articles: DataFrame, name: str = "links") -> DataFrame:
    return articles.withColumn(name, decoded_links("xml"))


def title_edges(articles: DataFrame) -> DataFrame:
    """One row per raw link: line_id, position (0-based), src = title, dst = link text.

    Empty captures, self-links and repeats are kept; lines without links give no rows.
    """
    return articles.select(
        "line_id", F.col("title").alias("src"),
        F.posexplode(raw_links("xml")).alias("position", "dst")
    ).select("line_id", "position", "src", "dst")


def title_adjacency(articles: DataFrame) -> DataFrame:
    """Linking articles as title adjacency: line_id, src, seed = 1, dsts.

    dsts is the raw link list with every link exactly equal to the title
    removed; duplicates and empty strings stay.  A line whose links are all
    self-links gives an empty list; a line without raw links gives no row.
    """
    linked = articles.select("line_id", "title", raw_links("xml").alias("_links")) \
        .filter(F.size("_links") > 0)
    return linked.select("line_id", F.col("title").alias("src"),
                         F.lit(1).alias("seed"),
                         F.array_remove("_links", F.col("title")).alias("dsts"))


EDGE_OUTCOMES = ("missing_target", "empty_target", "self_loop", "kept")


def edge_outcome() -> F.Column:
    """What the cleaner does with a loaded title edge."""
    return (F.when(F.col("dst").isNull(), F.lit("missing_target"))
            .when(F.col("dst") == "", F.lit("empty_target"))
            .when(F.col("src") == F.col("dst"), F.lit("self_loop"))
            .otherwise(F.lit("kept")))


def clean_title_edges(edges: DataFrame) -> DataFrame:
    """Drop edges without a target, with an empty target and exact self-loops.

    The comparison is exact (case, spaces, carriage returns all count), repeats
    stay repeated and an empty source is kept.  Cleaning twice removes nothing
    more.
    """
    return edges.filter(F.col("dst").isNotNull() & (F.col("dst") != "")
                        & (F.col("src") != F.col("dst")))


def edges_to_adjacency(edges: DataFrame) -> DataFrame:
    """One row per distinct src: dsts in (rel_file, line_no) order, links = count.

    The target list of a source is itself the output row, so gathering it per
    key is inherent to the result.
    """
    grouped = edges.groupBy("src").agg(
        F.array_sort(F.collect_list(F.struct("rel_file", "line_no", "dst"))).alias("_l"))
    return grouped.select("src", F.transform("_l", lambda s: s["dst"]).alias("dsts"),
                          F.size("_l").alias("links"))
