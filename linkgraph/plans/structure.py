"""Jobs over the shape of the link graph: its regions and the way from article to article."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions.text import raw_links
from linkgraph.operators import components
from linkgraph.operators.graph import encode_title_adjacency
from linkgraph.operators.similarity import related_pages as _related
from linkgraph.plans.common import current, run_dir, stored
from linkgraph.sources.adjacency import load_adjacency
from linkgraph.tables import read_table


def _keeper(folder: str) -> components.Keep:
    return lambda name, table: stored(table, f"{folder}/{name}")


def link_regions(links: DataFrame, pages: DataFrame, keep: components.Keep) -> DataFrame:
    """(id, component, component_pages, region) for each page of a graph; see ``link_graph_structure``."""
    found = components.strong_components(pages, links, keep)
    core = found.orderBy(F.desc("component_pages"), "component").select("component").first()
    if core is None:
        return found.withColumn("region", F.lit("core"))
    core = core["component"]

    # All pages of the core become one page.
    inside = found.where(F.col("component") == core).select("id", F.lit(core).alias("root"))
    around = keep("around", components.merged_links(links, inside))
    back = around.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "clicks")
    after = components.click_distances(around, core, keep, "after").select("id", F.lit("out").alias("region"))
    before = components.click_distances(back, core, keep, "before").select("id", F.lit("in").alias("region"))
    # No page but the core both reaches it and is reached.
    reached = keep("reached", before.union(after).where(F.col("id") != core))
    beside = components.connected_components(components.merged_links(around, reached.select("id", F.lit(core).alias("root"))), keep, "beside")
    near = beside.join(beside.where(F.col("id") == core).select("root"), "root").select("id", F.lit("attached").alias("near"))
    return found.join(reached, "id", "left").join(near, "id", "left").select(
        "id", "component", "component_pages",
        F.when(F.col("component") == core, "core").otherwise(F.coalesce("region", "near", F.lit("apart"))).alias("region"))


def link_graph_structure(spark: SparkSession, tables: str) -> DataFrame:
    """How the pages of the numeric adjacency lie towards the core of the graph.

    Pages that reach each other form a component, named by its lowest id; the core
    is the largest one, of equals the one with the lowest id.  ``region`` is ``core``,
    ``in`` (leads to the core), ``out`` (can be reached from it), ``attached``
    (joined to it by links taken in any direction) or ``apart``.
    """
    out = run_dir(spark, "link_graph_structure", tables)
    lines = load_adjacency(read_table(spark, tables, "adjacency_lines"))
    ends = stored(lines.select("src", F.explode_outer(F.array_distinct("dsts")).alias("dst")), f"{out}/ends")
    pages = stored(ends.select(F.explode(F.array("src", "dst")).alias("id")).where("id is not null").distinct(), f"{out}/pages")
    return stored(link_regions(ends.where("dst is not null"), pages, _keeper(out)), f"{out}/regions")


def click_table(pages: DataFrame, links: DataFrame, start: int, keep: components.Keep) -> DataFrame:
    """`pages` with clicks from `start` and via, the lowest id from which the last click comes."""
    links = keep("links", components.distinct_links(links))
    clicks = keep("reached", components.click_distances(links, start, keep))
    via = (links.select("src", "dst").join(clicks.select(F.col("id").alias("src"), F.col("clicks").alias("before")), "src")
           .join(clicks.withColumnRenamed("id", "dst"), "dst").where("clicks = before + 1").groupBy(F.col("dst").alias("id")).agg(F.min("src").alias("via")))
    return pages.join(clicks, "id", "left").join(via, "id", "left")


def click_distances(spark: SparkSession, tables: str, start: int | None = None) -> DataFrame:
    """How many clicks each current article lies from a start article, and where the last click comes from.

    The start is a page id, by default that of the current article with most
    links, of equals the lowest.  Articles that cannot be reached have no clicks.
    """
    out = run_dir(spark, "click_distances", tables, start=start)
    articles = stored(current(spark, tables, links=raw_links("xml")), f"{out}/current_articles")
    links = stored(encode_title_adjacency(articles).select("src", F.explode("dsts").alias("dst")), f"{out}/all_links")
    pages = articles.select(F.col("page_id").alias("id"), "title")
    if start is None:
        most = links.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("links"))
        first = pages.join(most, "id", "left").orderBy(F.desc_nulls_last("links"), "id").select("id").first()
        if first is None:
            return pages.select(F.col("id").alias("page_id"), "title", F.lit(None).cast("int").alias("clicks"), F.lit(None).cast("long").alias("via"))
        start = first["id"]
    return stored(click_table(pages, links, start, _keeper(out)).select(F.col("id").alias("page_id"), "title", "clicks", "via"), f"{out}/distances")


def related_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The ten pages most like each page of the numeric adjacency, judged by which pages link to both."""
    out = run_dir(spark, "related_pages", tables)
    lines = load_adjacency(read_table(spark, tables, "adjacency_lines"))
    return stored(_related(lines.select("src", F.explode("dsts").alias("dst")), _keeper(out)), f"{out}/related")
