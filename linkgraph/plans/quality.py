"""Data-quality reports for the ranking inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions.text import normalize_title, raw_links
from linkgraph.operators.links import clean_title_edges, title_edges
from linkgraph.plans.common import articles, current
from linkgraph.sources.edges import load_title_edges
from linkgraph.tables import read_table

RESOLUTION_OUTCOMES = ("self_link", "exact", "normalized_only", "empty", "unresolved")


def link_resolution_report(spark: SparkSession, tables: str) -> DataFrame:
    """How the current articles' raw links fare when titles are resolved to page ids.

    Each raw link takes the first outcome that applies: self_link (equal to its
    article's title, removed before encoding), exact (equals a current title,
    kept by the numeric flow), normalized_only (matches a current title only
    after lower-casing and removing spaces, so only the hashed graph connects
    it), empty (the empty text), unresolved (matches nothing).  One row per
    outcome, all present: outcome, links, articles (distinct linking pages).

    Links are first counted per (page, text) with a partial aggregate, so a
    hub text costs one row per linking page on the lookups.
    """
    cur = current(spark, tables, links=raw_links("xml"))
    per_text = cur.select("page_id", "title", F.explode("links").alias("link")) \
        .groupBy("page_id", "title", "link").agg(F.count(F.lit(1)).alias("n"))
    exact = cur.select(F.col("title").alias("link")).distinct().withColumn("exact", F.lit(True))
    forms = cur.select(normalize_title("title").alias("form")).distinct().withColumn("close", F.lit(True))
    looked = per_text.join(exact, "link", "left") \
        .join(forms, normalize_title(F.col("link")) == F.col("form"), "left")
    outcome = (F.when(F.col("link") == F.col("title"), F.lit("self_link"))
               .when(F.col("exact").isNotNull(), F.lit("exact"))
               .when(F.col("link") == "", F.lit("empty"))
               .when(F.col("close").isNotNull(), F.lit("normalized_only"))
               .otherwise(F.lit("unresolved")))
    counted = looked.groupBy(outcome.alias("outcome")).agg(
        F.sum("n").alias("links"), F.count_distinct("page_id").alias("articles"))
    grid = spark.createDataFrame([(o,) for o in RESOLUTION_OUTCOMES], "outcome string")
    return grid.join(counted, "outcome", "left").select(
        "outcome", F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        F.coalesce("articles", F.lit(0)).cast("long").alias("articles"))


def edge_list_dump_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Title pairs whose count differs between the cleaned edge list and the dump's cleaned raw edges.

    The dump side is every well-formed line's raw links as title edges, cleaned
    the same way as the edge list (no empty targets, no exact self-loops).
    One row per (src, dst) pair with different occurrence counts: src, dst,
    in_edge_list, in_dump.  Both sides are reduced to pair counts before the
    outer join, so the join has one row per pair and side.
    """
    listed = clean_title_edges(load_title_edges(read_table(spark, tables, "relation_lines"))) \
        .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("in_edge_list"))
    dumped = clean_title_edges(title_edges(articles(spark, tables))) \
        .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("in_dump"))
    both = listed.join(dumped, ["src", "dst"], "full_outer").select(
        "src", "dst", F.coalesce("in_edge_list", F.lit(0)).cast("long").alias("in_edge_list"),
        F.coalesce("in_dump", F.lit(0)).cast("long").alias("in_dump"))
    return both.filter(F.col("in_edge_list") != F.col("in_dump"))
