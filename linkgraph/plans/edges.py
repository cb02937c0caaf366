"""Jobs over the title edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions.text import title_id
from linkgraph.operators.graph import resolve_ordered, title_resolver
from linkgraph.operators.links import EDGE_OUTCOMES, clean_title_edges as _clean, edge_outcome, edges_to_adjacency
from linkgraph.operators.pagerank import pagerank_converged, pagerank_static
from linkgraph.plans.common import dictionary, named_run_dir, run_dir, stored, stored_lines
from linkgraph.sources.edges import load_title_edges as _load
from linkgraph.sources.sinks import adjacency_line, edge_line, rank_line
from linkgraph.tables import read_table


def _edges(spark: SparkSession, tables: str) -> DataFrame:
    return _load(read_table(spark, tables, "relation_lines"))


def _clean_edges(spark: SparkSession, tables: str) -> DataFrame:
    return _clean(_edges(spark, tables))


def load_title_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Every relation line as (line_id, src, dst); a trailing empty dst is NULL."""
    return _edges(spark, tables).select("line_id", "src", "dst")


def clean_title_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Drop lines without a target and exact self-loops; write ``src<TAB>dst`` lines."""
    out = run_dir(spark, "clean_title_edges", tables)
    kept = stored(_clean_edges(spark, tables).select("line_id", "src", "dst"), f"{out}/clean_edges")
    stored_lines(kept, edge_line(), f"{out}/clean_edges_text")
    return kept


def edge_cleaning_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count relation lines by what the cleaner does with them (all four outcomes present).

    The stored target is judged: a line without a tab misses its target, a line
    that ends after the tab has an empty one.
    """
    counted = read_table(spark, tables, "relation_lines").groupBy(edge_outcome().alias("outcome")) \
        .agg(F.count(F.lit(1)).alias("lines"))
    outcomes = spark.createDataFrame([(o,) for o in EDGE_OUTCOMES], "outcome string")
    return outcomes.join(counted, "outcome", "left").select(
        "outcome", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))


def repeated_title_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Kept (src, dst) pairs that occur on two or more lines."""
    return _clean_edges(spark, tables).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("occurrences")) \
        .filter(F.col("occurrences") >= 2)


def clean_edges_to_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """One ordered target list per source title of the cleaned edge list."""
    return edges_to_adjacency(_clean_edges(spark, tables))


def rank_clean_edges_static(spark: SparkSession, tables: str, rounds: int = 2) -> DataFrame:
    """Fixed-round PageRank of the cleaned edge list over hashed title ids.

    Repeated pairs are collapsed into one row with their number before ranking,
    which keeps their weight and shrinks the join.
    """
    edges = _clean_edges(spark, tables).select(
        "src", title_id("src").alias("s"), title_id("dst").alias("d"))
    pairs = edges.groupBy("s", "d").agg(F.count(F.lit(1)).alias("n"))
    lines = pairs.select(F.col("s").alias("src"), F.array("d").alias("dsts"), F.col("n").alias("times"))
    titled = edges.groupBy(F.col("s").alias("id")).agg(F.min("src").alias("title"))
    targets = pairs.select(F.col("d").alias("id"), F.lit(None).cast("string").alias("title"))
    vertices = titled.unionByName(targets).groupBy("id").agg(F.min("title").alias("title"))
    return pagerank_static(lines, vertices, iterations=rounds,
                           run_dir=named_run_dir(spark, f"rank_clean_edges_static_{rounds}_rounds", tables)).ranks


def rank_clean_edges_converged(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve cleaned edge titles to current page ids and rank to convergence.

    Titles resolve exactly to the lowest page id of a current article.  Sources
    that resolve keep a row even when none of their targets do.  The encoded
    adjacency is stored and the ranks are written as ``(id,rank)`` lines.
    """
    out = run_dir(spark, "rank_clean_edges_converged", tables)
    resolver = title_resolver(dictionary(spark, tables))
    edges = _clean_edges(spark, tables)
    src_ids = resolver.select(F.col("title").alias("src_title"), F.col("page_id").alias("src_id"))
    heads = edges.join(src_ids, edges["src"] == src_ids["src_title"]).select(
        "src_id", "dst", F.struct("rel_file", "line_no").alias("pos"))
    encoded = resolve_ordered(heads, "src_id", "dst", "pos", resolver)
    sources = heads.select("src_id").distinct()
    adjacency = sources.join(encoded, "src_id", "left").select(
        F.col("src_id").alias("src"), F.coalesce("dsts", F.array().cast("array<bigint>")).alias("dsts"))
    adjacency = stored(adjacency, f"{out}/encoded_adjacency")
    stored_lines(adjacency, adjacency_line(), f"{out}/encoded_adjacency_text")
    run = pagerank_converged(adjacency, f"{out}/ranking")
    return run.ranks
