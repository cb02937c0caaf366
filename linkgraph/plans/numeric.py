"""From the article dump to converged ranks: current articles, title adjacency,
encoding to page ids, converged ranking and translation back to titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions.text import raw_links, title_id
from linkgraph.operators.graph import encode_title_adjacency as _encode
from linkgraph.operators.pagerank import RankingRun, pagerank_converged
from linkgraph.plans.common import articles, current, quarantine_dump, run_dir, stored, stored_lines
from linkgraph.plans.graph import static_pagerank
from linkgraph.sources.sinks import adjacency_line, titled_rank_line


def _linking(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """page_id, title and raw links of the current articles, stored so that the dump is parsed once."""
    return stored(current(spark, tables, links=raw_links("xml")), f"{out}/current_articles")


def encode_title_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """Numeric adjacency of the current articles, stored as a table and as ``id,1,d1,d2,`` lines."""
    out = run_dir(spark, "encode_title_adjacency", tables)
    adjacency = stored(_encode(_linking(spark, tables, out)), f"{out}/encoded_adjacency")
    stored_lines(adjacency, adjacency_line(), f"{out}/encoded_adjacency_text")
    return adjacency


def articles_converged_run(spark: SparkSession, tables: str,
                           job: str = "rank_articles_converged") -> tuple[RankingRun, DataFrame, str]:
    """Run the whole flow in the job's run folder; returns the run, the current titles and the folder."""
    out = run_dir(spark, job, tables)
    quarantine_dump(spark, tables, out)
    linking = _linking(spark, tables, out)
    titles = linking.select("page_id", "title")
    adjacency = stored(_encode(linking), f"{out}/encoded_adjacency")
    return pagerank_converged(adjacency, f"{out}/ranking"), titles, out


def rank_articles_converged(spark: SparkSession, tables: str) -> DataFrame:
    """Converged ranks of the current articles with their titles; writes ``title<TAB>rank`` lines."""
    run, titles, out = articles_converged_run(spark, tables)
    ranked = stored(run.ranks.join(titles, run.ranks["id"] == titles["page_id"], "left")
                    .select("id", "rank", "title"), f"{out}/titled_ranks")
    stored_lines(ranked, titled_rank_line(), f"{out}/titled_ranks_text")
    return ranked


def rank_variant_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Each current article's static rank (by title id) next to its converged rank."""
    static = static_pagerank(spark, tables).select(F.col("id").alias("tid"), F.col("rank").alias("static_rank"))
    run, titles, _ = articles_converged_run(spark, tables, "rank_variant_comparison")
    conv = run.ranks.select(F.col("id").alias("page_id"), F.col("rank").alias("converged_rank"))
    pages = titles.withColumn("tid", title_id("title"))
    return pages.join(static, "tid", "left").join(conv, "page_id", "left") \
        .select("page_id", "title", "static_rank", "converged_rank")


def revision_link_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Page-to-page links whose number differs between the first and the last line of every page.

    Returns src, dst, links_before and links_after.  Links are resolved by the titles
    of their own time, so a renamed page changes the links of pages that were never
    revised.
    """
    lines = articles(spark, tables).select("page_id", F.struct("dump_file", "line_no", "title", raw_links("xml").alias("links")).alias("line"))
    out = run_dir(spark, "revision_link_changes", tables)
    ends = stored(lines.groupBy("page_id").agg(F.min("line").alias("before"), F.max("line").alias("after")), f"{out}/revisions")

    def counted(time: str) -> DataFrame:
        links = _encode(ends.select("page_id", f"{time}.title", f"{time}.links")).select("src", F.explode("dsts").alias("dst"))
        return links.groupBy("src", "dst").agg(*(F.count("*").alias(f"links_{name}") if name == time else F.lit(0).cast("long").alias(f"links_{name}")
                                                 for name in ("before", "after")))

    return (counted("before").union(counted("after")).groupBy("src", "dst")
            .agg(F.sum("links_before").alias("links_before"), F.sum("links_after").alias("links_after")).where("links_before <> links_after"))
