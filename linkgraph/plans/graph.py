"""Jobs over the hashed article graph and the current articles' links.

Vertex ids are ``title_id`` hashes of article titles and link texts, so links
connect to pages without a join.  The per-line table of ``hashed_lines`` is the
unit of work: decoding happens once per line and edges are exploded late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions.text import decoded_links, normalize_title, raw_links, title_id
from linkgraph.operators.graph import complete_vertices as _complete, hashed_lines, hashed_link_edges as _edges
from linkgraph.operators.pagerank import pagerank_static
from linkgraph.plans.common import TOP_K, articles, current, named_run_dir, quarantine_dump, run_dir, stored, stored_lines, tie_order
from linkgraph.session import finished_folder, new_run_dir, partitions_for_bytes, stored_size
from linkgraph.sources.sinks import top_page_line

STATIC_ROUNDS = 2
LONG_STATIC_ROUNDS = 50


def hashed_link_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Every decoded link of every well-formed line as an edge between title ids."""
    return _edges(articles(spark, tables))


def complete_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """Vertex set of the hashed graph: id, least title (NULL for link-only ids)."""
    return _complete(hashed_lines(articles(spark, tables)))


def in_link_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per vertex reached by a link: links_in, sources_in (other linking ids) and title.

    Edges are first reduced to (dst, src) pair counts with a partial
    aggregate, so a hub that receives a large share of all links costs one
    row per linking vertex and partition, not one per link.
    """
    lines = hashed_lines(articles(spark, tables))
    pairs = lines.select("src", F.explode("dsts").alias("dst")).groupBy("dst", "src") \
        .agg(F.count(F.lit(1)).alias("n"))
    counts = pairs.groupBy("dst").agg(
        F.sum("n").alias("links_in"),
        F.count(F.when(F.col("src") != F.col("dst"), F.lit(1))).alias("sources_in"))
    titles = lines.groupBy("src").agg(F.min("title").alias("title"))
    return counts.join(titles, counts["dst"] == titles["src"], "left").select(
        counts["dst"].alias("id"), F.col("links_in").cast("long"), F.col("sources_in").cast("long"), "title")


def most_linked_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The 100 vertices with the most incoming link occurrences, ties by id ascending."""
    counts = in_link_counts(spark, tables)
    return counts.orderBy(F.col("links_in").desc(), F.col("id").asc()).limit(TOP_K) \
        .select("id", "title", "links_in", "sources_in")


def approx_top_linked_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The 100 most-linked vertices with their link counts.

    Only one count per target is kept, summed partially before the shuffle, so
    the counts are exact and within any error bound.
    """
    links = hashed_lines(articles(spark, tables)).select(F.explode("dsts").alias("id"))
    counts = links.groupBy("id").agg(F.count(F.lit(1)).alias("links_in"))
    return counts.orderBy(F.col("links_in").desc(), F.col("id").asc()).limit(TOP_K) \
        .select("id", F.col("links_in").cast("double").alias("links_in"))


def approx_distinct_link_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated number of distinct link-target vertices (HyperLogLog++, 1% standard error)."""
    edges = hashed_lines(articles(spark, tables)).select(F.explode("dsts").alias("dst"))
    return edges.agg(F.approx_count_distinct("dst", 0.01).cast("double").alias("targets"))


def rank_article_frame(articles_df: DataFrame, rounds: int = STATIC_ROUNDS, run: str | None = None,
                       stop_after: int | None = None, vertex_id=title_id):
    """Fixed-round PageRank over any articles frame with line_id, page_id, title and xml.

    Link decoding is the costly step, so the per-line hashed table is stored
    once in a run folder and feeds degrees, vertices and the rounds; its
    stored size sets the partition count of the tables kept across rounds.
    """
    spark = articles_df.sparkSession
    run_folder = run or new_run_dir(spark, "static_ranking")
    lines = stored(hashed_lines(articles_df, vertex_id).select("line_id", "src", "title", "dsts"), f"{run_folder}/hashed_lines")
    parts = partitions_for_bytes(spark, stored_size(spark, finished_folder(spark, run_folder, "hashed_lines")))
    return pagerank_static(lines, _complete(lines), iterations=rounds, run_dir=run, stop_after=stop_after,
                           partitions=parts)


def top_pages(ranks: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k highest ranks; ties by title descending with NULL last, then id descending."""
    return ranks.orderBy(*tie_order()).limit(k)


def _static(spark: SparkSession, tables: str, rounds: int, run: str | None = None,
            stop_after: int | None = None):
    run = run or named_run_dir(spark, f"static_ranking_{rounds}_rounds", tables)
    return rank_article_frame(articles(spark, tables), rounds, run, stop_after)


def static_pagerank(spark: SparkSession, tables: str, rounds: int = STATIC_ROUNDS) -> DataFrame:
    """Fixed-round PageRank (2 rounds, rescaled to sum |V|) of every hashed vertex."""
    return _static(spark, tables, rounds).ranks


def rank_articles_top(spark: SparkSession, tables: str, rounds: int = STATIC_ROUNDS) -> DataFrame:
    """Rank the dump's pages by fixed-round PageRank and report the 100 highest.

    Malformed lines are quarantined; the report is written as one text file of
    ``(id,(rank,title))`` lines in output order.
    """
    out = run_dir(spark, "rank_articles_top", tables, rounds=rounds)
    quarantine_dump(spark, tables, out)
    ranks = _static(spark, tables, rounds).ranks
    top = ranks.orderBy(*tie_order()).limit(TOP_K)
    top = top.checkpoint()
    stored_lines(top, top_page_line(), f"{out}/top_pages", single_file=True, order_by=tie_order())
    return top


def rank_articles_top_by_id(spark: SparkSession, tables: str) -> DataFrame:
    """The same ranking, keeping the 100 vertices with the largest ids whatever their rank."""
    out = run_dir(spark, "rank_articles_top_by_id", tables)
    quarantine_dump(spark, tables, out)
    ranks = _static(spark, tables, STATIC_ROUNDS).ranks
    top = ranks.orderBy(F.col("id").desc()).limit(TOP_K).checkpoint()
    stored_lines(top, top_page_line(), f"{out}/top_pages", single_file=True, order_by=[F.col("id").desc()])
    return top


def resume_static_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """A 50-round static ranking that is stopped half-way and resumed from its stored rounds.

    The result equals an uninterrupted run: rounds are neither repeated nor
    skipped and the rescale happens once, after the last round.
    """
    run = run_dir(spark, "resume_static_ranking", tables)
    first = _static(spark, tables, LONG_STATIC_ROUNDS, run=run, stop_after=LONG_STATIC_ROUNDS // 2)
    assert not first.finished
    return _static(spark, tables, LONG_STATIC_ROUNDS, run=run).ranks


# Reports over the current articles (the last well-formed line of every page).

def _current_links(spark: SparkSession, tables: str) -> DataFrame:
    return current(spark, tables, links=decoded_links("xml"))


def article_link_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per current article: raw and decoded link counts, distinct targets, empty and unresolved links."""
    cur = current(spark, tables, raw=raw_links("xml"), dec=decoded_links("xml"))
    cur = cur.withColumn("ids", F.transform("dec", title_id))
    known = cur.select(title_id("title").alias("tid")).distinct()
    targets = cur.select("page_id", F.explode("ids").alias("tid"))
    unresolved = targets.join(known, "tid", "left_anti").groupBy("page_id") \
        .agg(F.count(F.lit(1)).alias("unresolved"))
    return cur.join(unresolved, "page_id", "left").select(
        "page_id", "title",
        F.size("raw").alias("raw_links"), F.size("dec").alias("decoded_links"),
        F.size(F.array_distinct("ids")).alias("distinct_targets"),
        F.size(F.filter("dec", lambda t: t == "")).alias("empty_links"),
        F.coalesce("unresolved", F.lit(0)).cast("int").alias("unresolved_links"))


def case_variant_links(spark: SparkSession, tables: str) -> DataFrame:
    """Link texts that match no current title exactly but match one after normalization."""
    cur = _current_links(spark, tables)
    titles = cur.select("title").distinct()
    links = cur.select(F.explode("links").alias("link")).groupBy("link") \
        .agg(F.count(F.lit(1)).alias("occurrences"))
    misses = links.join(titles, links["link"] == titles["title"], "left_anti") \
        .withColumn("normalized", normalize_title("link"))
    forms = titles.groupBy(normalize_title("title").alias("normalized")) \
        .agg(F.array_sort(F.collect_set("title")).alias("titles"))
    return misses.join(forms, "normalized").select(
        "link", "normalized", F.col("occurrences").cast("long"), "titles")


def dangling_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Current articles whose decoded link list is empty."""
    return _current_links(spark, tables).filter(F.size("links") == 0).select("page_id", "title")


def orphan_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Current articles that no other current article links to (by title id).

    Per target id the lowest and highest linking page id are kept; an article
    is linked when some linking page differs from its own page id.
    """
    cur = _current_links(spark, tables).withColumn("tid", title_id("title"))
    linkers = cur.select("page_id", F.explode(F.transform("links", title_id)).alias("target")) \
        .groupBy("target").agg(F.min("page_id").alias("lo"), F.max("page_id").alias("hi"))
    joined = cur.join(linkers, cur["tid"] == linkers["target"], "left")
    linked = F.col("lo").isNotNull() & ((F.col("lo") != F.col("hi")) | (F.col("lo") != F.col("page_id")))
    return joined.filter(~linked).select("page_id", "title", F.col("tid").alias("title_id"))


def reciprocal_link_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Vertex pairs a < b of the current articles' hashed graph that link both ways."""
    cur = current(spark, tables, dsts=F.transform(decoded_links("xml"), title_id))
    edges = cur.select(title_id("title").alias("src"), F.explode("dsts").alias("dst")) \
        .filter(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    forward = edges.filter(F.col("src") < F.col("dst")).select(
        F.col("src").alias("a"), F.col("dst").alias("b"), F.col("n").alias("links_ab"))
    backward = edges.filter(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("a"), F.col("src").alias("b"), F.col("n").alias("links_ba"))
    return forward.join(backward, ["a", "b"]).select("a", "b", "links_ab", "links_ba")


def self_linking_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Current articles linking to themselves, counted by exact title and by title id."""
    cur = current(spark, tables, raw=raw_links("xml"), ids=F.transform(decoded_links("xml"), title_id)) \
        .withColumn("tid", title_id("title"))
    counted = cur.select(
        "page_id", "title",
        F.size(F.filter("raw", lambda t: t == F.col("title"))).cast("long").alias("exact_self_links"),
        F.size(F.filter("ids", lambda i: i == F.col("tid"))).cast("long").alias("hashed_self_links"))
    return counted.filter((F.col("exact_self_links") > 0) | (F.col("hashed_self_links") > 0))


def repeated_links_per_article(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded link texts occurring at least twice within one current article."""
    cur = _current_links(spark, tables)
    return cur.select("page_id", F.explode("links").alias("link")).groupBy("page_id", "link") \
        .agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") >= 2)


def unresolved_link_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Normalized link texts of current articles that equal no normalized current title."""
    cur = _current_links(spark, tables)
    known = cur.select(normalize_title("title").alias("normalized")).distinct()
    per_page = cur.select("page_id", F.explode("links").alias("link")) \
        .withColumn("normalized", normalize_title("link")) \
        .groupBy("normalized", "page_id").agg(F.count(F.lit(1)).alias("n"), F.min("link").alias("example"))
    per_text = per_page.groupBy("normalized").agg(
        F.sum("n").alias("links"), F.count(F.lit(1)).alias("articles"), F.min("example").alias("example"))
    return per_text.join(known, "normalized", "left_anti").select(
        "normalized", F.col("links").cast("long"), F.col("articles").cast("long"), "example")
