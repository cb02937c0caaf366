"""Jobs over the numeric adjacency lines and the converging ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators.graph import out_degrees as _out_degrees
from linkgraph.operators.pagerank import RankingRun, pagerank_converged
from linkgraph.plans.common import TOP_K, claim_run, dictionary, run_dir, stored, stored_lines, tie_order
from linkgraph.sources.adjacency import classify_adjacency_lines, load_adjacency as _load
from linkgraph.sources.ranks import latest_rank_per_id, load_rank_lines as _load_ranks
from linkgraph.sources.sinks import adjacency_line
from linkgraph.tables import read_table

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def _adjacency(spark: SparkSession, tables: str) -> DataFrame:
    return _load(read_table(spark, tables, "adjacency_lines"))


def load_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """Validate adjacency lines, quarantine malformed ones and store the adjacency table.

    Returns line_id, src, dsts.
    """
    out = run_dir(spark, "load_adjacency", tables)
    classified = classify_adjacency_lines(read_table(spark, tables, "adjacency_lines"))
    stored(classified.filter(F.col("outcome") == "malformed").select("line_id", "line", "reason"), f"{out}/quarantine")
    return stored(classified.filter(F.col("outcome") == "loaded").select("line_id", "src", "dsts"),
                  f"{out}/adjacency")


def page_count(spark: SparkSession, tables: str) -> DataFrame:
    """N: the number of well-formed adjacency lines."""
    return _adjacency(spark, tables).agg(F.count(F.lit(1)).alias("pages"))


def out_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Per well-formed line: src, out_degree (repeats and self-links count), is_dangling."""
    return _out_degrees(_adjacency(spark, tables))


def out_degree_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """How many listed pages have each out-degree."""
    return _out_degrees(_adjacency(spark, tables)).groupBy("out_degree") \
        .agg(F.count(F.lit(1)).alias("pages"))


def _targets(adjacency: DataFrame) -> DataFrame:
    return adjacency.select("src", F.explode("dsts").alias("dst"))


def in_degree_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """How many pages (heads and targets) receive each number of link occurrences."""
    adj = _adjacency(spark, tables)
    incoming = _targets(adj).groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    pages = adj.select(F.col("src").alias("id")).unionByName(incoming.select(F.col("dst").alias("id"))).distinct()
    degrees = pages.join(incoming, pages["id"] == incoming["dst"], "left") \
        .select(F.coalesce("n", F.lit(0)).cast("long").alias("in_degree"))
    return degrees.groupBy("in_degree").agg(F.count(F.lit(1)).alias("pages"))


def unlisted_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Target ids that head no well-formed line: occurrences and distinct linking heads."""
    adj = _adjacency(spark, tables)
    pairs = _targets(adj).groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    per_target = pairs.groupBy("dst").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("sources"))
    heads = adj.select(F.col("src").alias("dst")).distinct()
    return per_target.join(heads, "dst", "left_anti").select(
        F.col("dst").alias("id"), F.col("occurrences").cast("long"), F.col("sources").cast("long"))


def adjacency_profile(spark: SparkSession, tables: str) -> DataFrame:
    """One-row profile: pages, links, self-loops, repeats, dangling, unlisted, empty and malformed lines."""
    classified = classify_adjacency_lines(read_table(spark, tables, "adjacency_lines"))
    lines = classified.agg(
        F.count(F.when(F.col("outcome") == "loaded", 1)).alias("pages"),
        F.sum(F.when(F.col("outcome") == "loaded", F.size("dsts")).otherwise(0)).alias("links"),
        F.sum(F.when(F.col("outcome") == "loaded",
                     F.size(F.filter("dsts", lambda d: d == F.col("src")))).otherwise(0)).alias("self_loops"),
        F.count(F.when((F.col("outcome") == "loaded") & (F.size("dsts") == 0), 1)).alias("dangling"),
        F.count(F.when(F.col("outcome") == "empty", 1)).alias("empty_lines"),
        F.count(F.when(F.col("outcome") == "malformed", 1)).alias("malformed"))
    adj = classified.filter(F.col("outcome") == "loaded").select("src", "dsts")
    distinct_pairs = _targets(adj).distinct().agg(F.count(F.lit(1)).alias("pairs"))
    unlisted = _targets(adj).select("dst").distinct() \
        .join(adj.select(F.col("src").alias("dst")).distinct(), "dst", "left_anti") \
        .agg(F.count(F.lit(1)).alias("unlisted"))
    return lines.select(
        F.col("pages").cast("long"), F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        F.coalesce("self_loops", F.lit(0)).cast("long").alias("self_loops"),
        (F.coalesce("links", F.lit(0)) - distinct_pairs.scalar()).cast("long").alias("repeats"),
        F.col("dangling").cast("long"), unlisted.scalar().cast("long").alias("unlisted"),
        F.col("empty_lines").cast("long"), F.col("malformed").cast("long"))


def export_numeric_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """Write adjacency rows back as ``src,1,d1,d2,`` lines that read back to the same rows."""
    out = run_dir(spark, "export_numeric_adjacency", tables)
    lines = _adjacency(spark, tables).select("line_id", adjacency_line().alias("line"))
    result = stored(lines, f"{out}/lines_table")
    stored_lines(result, F.col("line"), f"{out}/adjacency_text")
    return result


def converged_run(spark: SparkSession, tables: str, job: str = "rank_adjacency_converged",
                  stop_after: int | None = None, run: str | None = None) -> RankingRun:
    """Converging PageRank of the adjacency files in a run folder of its own."""
    if run:
        claim_run(spark, run, tables)
    run = run or run_dir(spark, job, tables)
    adj = classify_adjacency_lines(read_table(spark, tables, "adjacency_lines"))
    stored(adj.filter(F.col("outcome") == "malformed").select("line_id", "line", "reason"), f"{run}/quarantine")
    adjacency = adj.filter(F.col("outcome") == "loaded").select("src", "dsts")
    return pagerank_converged(adjacency, f"{run}/ranking", stop_after=stop_after)


def rank_adjacency_converged(spark: SparkSession, tables: str, run: str | None = None) -> DataFrame:
    """Rank the adjacency until fewer than 1% of pages move; id, rank for every page in K.

    Malformed lines are quarantined, a repeated head fails the job, every
    finished round is stored and the result is written as ``(id,rank)`` lines.
    Called again with the same ``run`` folder, a stopped run continues.
    """
    return converged_run(spark, tables, run=run).ranks


def convergence_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Per round: iteration, pages = N, dangling_mass = m, non_converged = c."""
    return converged_run(spark, tables, "convergence_trace").trace


def converged_rank_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Total rank of a converged run next to the total the ranking rule implies."""
    run = converged_run(spark, tables, "converged_rank_totals")
    rows = run.trace.orderBy(F.col("iteration").desc()).limit(1).collect()
    lost = rows[0]["dangling_mass"] if rows else 0.0
    n = run.pages
    agg = run.ranks.agg(F.count(F.lit(1)).alias("ranked"), F.sum("rank").alias("rank_sum"))
    expected = F.lit(float(n)) + (F.col("ranked") - F.lit(n)) * (
        F.lit(0.15) + F.lit(0.85) * F.lit(lost / n if n else 0.0))
    return agg.select(F.lit(n).cast("long").alias("pages"), F.col("ranked").cast("long"),
                      F.coalesce("rank_sum", F.lit(0.0)).alias("rank_sum"),
                      F.lit(float(lost)).alias("lost_mass"), expected.alias("expected_sum"))


def approx_rank_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99, 0.999 of the converged ranks (rank error far below 1%)."""
    ranks = converged_run(spark, tables, "approx_rank_quantiles").ranks
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = ranks.agg(F.percentile_approx("rank", qs, 100000).alias("r"))
    return est.select(F.posexplode("r").alias("i", "rank")).select(
        F.element_at(qs, F.col("i") + 1).alias("q"), "rank")


def resume_converged_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """A converged ranking stopped after its third round and resumed from its stored rounds."""
    run = run_dir(spark, "resume_converged_ranking", tables)
    first = converged_run(spark, tables, "resume_converged_ranking", stop_after=2, run=run)
    if not first.finished:
        return converged_run(spark, tables, "resume_converged_ranking", run=run).ranks
    return first.ranks


def top_converged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The 100 highest converged ranks with the current dump titles."""
    ranks = converged_run(spark, tables, "top_converged_pages").ranks
    titled = ranks.join(dictionary(spark, tables), ranks["id"] == F.col("page_id"), "left") \
        .select("id", "rank", "title")
    return titled.orderBy(*tie_order()).limit(TOP_K)


def prior_rank_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Ranks of an earlier run next to freshly converged ranks, for ids on both sides."""
    prior = latest_rank_per_id(_load_ranks(read_table(spark, tables, "rank_lines"))) \
        .withColumnRenamed("rank", "prior_rank")
    fresh = converged_run(spark, tables, "prior_rank_drift").ranks.withColumnRenamed("rank", "new_rank")
    return prior.join(fresh, "id").select(
        "id", "prior_rank", "new_rank", (F.col("new_rank") - F.col("prior_rank")).alias("change"))
