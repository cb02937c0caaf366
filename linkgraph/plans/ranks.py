"""Jobs over rank lines of an earlier run: loading, translation to titles, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.plans.common import TOP_K, articles, dictionary, quarantine_dump, run_dir, stored, stored_lines, tie_order
from linkgraph.sources.adjacency import classify_adjacency_lines
from linkgraph.sources.ranks import classify_rank_lines, latest_rank_per_id, load_rank_lines as _load
from linkgraph.sources.sinks import titled_rank_line
from linkgraph.tables import read_table


def _ranks(spark: SparkSession, tables: str) -> DataFrame:
    return _load(read_table(spark, tables, "rank_lines"))


def load_rank_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Validate rank lines (plain or parenthesised), quarantine the malformed ones."""
    out = run_dir(spark, "load_rank_lines", tables)
    classified = classify_rank_lines(read_table(spark, tables, "rank_lines"))
    stored(classified.filter(F.col("outcome") == "malformed").select("line_id", "line", "reason"), f"{out}/quarantine")
    return stored(classified.filter(F.col("outcome") == "loaded")
                  .select("line_id", "rank_file", "line_no", "id", "rank"), f"{out}/ranks")


def rank_quarantine_report(spark: SparkSession, tables: str) -> DataFrame:
    """Line counts per outcome (empty, malformed, loaded) of the adjacency and rank readers."""
    adj = classify_adjacency_lines(read_table(spark, tables, "adjacency_lines")) \
        .select(F.lit("adjacency_lines").alias("source"), "outcome")
    rank = classify_rank_lines(read_table(spark, tables, "rank_lines")) \
        .select(F.lit("rank_lines").alias("source"), "outcome")
    counted = adj.unionByName(rank).groupBy("source", "outcome").agg(F.count(F.lit(1)).alias("lines"))
    grid = spark.createDataFrame(
        [(s, o) for s in ("adjacency_lines", "rank_lines") for o in ("empty", "malformed", "loaded")],
        "source string, outcome string")
    return grid.join(counted, ["source", "outcome"], "left").select(
        "source", "outcome", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))


def _translated(spark: SparkSession, tables: str) -> DataFrame:
    ranks = _ranks(spark, tables)
    return ranks.join(dictionary(spark, tables), ranks["id"] == F.col("page_id"), "left").select(
        "line_id", "rank_file", "line_no", "id", "rank", "title")


def translate_ranks_to_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Label every well-formed rank line with the current title of its page id.

    Malformed rank and dump lines are quarantined; ``title<TAB>rank`` lines
    are written in rank-line order with a missing title printed as ``null``.
    """
    out = run_dir(spark, "translate_ranks_to_titles", tables)
    quarantine_dump(spark, tables, out)
    stored(classify_rank_lines(read_table(spark, tables, "rank_lines")).filter(F.col("outcome") == "malformed")
           .select("line_id", "line", "reason"), f"{out}/rank_quarantine")
    result = stored(_translated(spark, tables), f"{out}/titled_ranks")
    stored_lines(result.orderBy("rank_file", "line_no"), titled_rank_line(), f"{out}/titled_ranks_text")
    return result.select("line_id", "id", "rank", "title")


def unmatched_rank_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Well-formed rank lines whose id is the page id of no well-formed dump line."""
    pages = articles(spark, tables).select(F.col("page_id").alias("id")).distinct()
    return _ranks(spark, tables).join(pages, "id", "left_anti").select("line_id", "id", "rank")


def top_prior_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """The 100 highest ranks of the earlier run (last line per id) with current titles."""
    latest = latest_rank_per_id(_ranks(spark, tables))
    titled = latest.join(dictionary(spark, tables), latest["id"] == F.col("page_id"), "left") \
        .select("id", "rank", "title")
    return titled.orderBy(*tie_order(exact=True)).limit(TOP_K)
