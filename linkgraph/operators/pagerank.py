"""PageRank as DataFrame rounds.

Two variants with different numbers:

* ``pagerank_converged`` ranks a numeric adjacency until fewer than a fraction
  of the pages still move.  Rank lost at dangling pages and unlisted targets is
  measured as a residual and spread over every page each round.
* ``pagerank_static`` runs a fixed number of rounds over a hashed graph,
  passes nothing from vertices without out-edges and rescales once at the end.

Plan shape per round: the links are cut into pieces of at most ``PIECE_LINKS``
targets, partitioned by source and piece once, sorted and kept.  A page with
many links has many pieces, so its links lie in many partitions.  Each round
has two shuffles.  One sends the rank table to the links, a row for each piece.
The other gathers what every page is passed; the page's own row takes part in
it, so the rank table needs no second join.  A partial aggregate comes before
it and absorbs targets with huge in-degree.  Only scalars (sums and counts,
observed on the round's write) reach the driver.

Durability: with a run folder, every round is written there together with a
small state record, so a stopped run resumes from its last finished round and
a finished run returns its stored result.  Nothing is ever overwritten; a
round interrupted half-way is simply written again under a new name.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgraph.sources.sinks import rank_line, write_lines
from linkgraph.session import (
    list_names, partitions_for_bytes, path_exists, plan_size, read_marker, stored_size, work_root, write_marker)

TRACE_SCHEMA = T.StructType([
    T.StructField("iteration", T.IntegerType()),
    T.StructField("pages", T.LongType()),
    T.StructField("dangling_mass", T.DoubleType()),
    T.StructField("non_converged", T.LongType()),
])

RANK_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("rank", T.DoubleType())])

# Most targets in one row of the kept links.
PIECE_LINKS = 65536

# One stored static round: the rank of every vertex and the number of pieces of its links.
STATIC_ROUND_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("rank", T.DoubleType()),
                                    T.StructField("pieces", T.LongType())])

ADJACENCY_SCHEMA = T.StructType([T.StructField("src", T.LongType()),
                                 T.StructField("dsts", T.ArrayType(T.LongType()))])

# One stored converging round: the rank before the round, the mass gathered in it and the number of pieces.
ROUND_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("prev", T.DoubleType()),
                             T.StructField("p", T.DoubleType()), T.StructField("pieces", T.LongType())])


class RepeatedHeadError(ValueError):
    """A page id heads more than one adjacency row."""


class NoConvergenceError(RuntimeError):
    """The round limit was reached before the ranks settled."""


@dataclass
class RankingRun:
    """Outcome of a (possibly stopped) ranking run."""

    ranks: DataFrame | None
    trace: DataFrame
    rounds: int
    pages: int
    finished: bool
    run_dir: str | None


def pieces_of(lines: DataFrame, most: int = PIECE_LINKS) -> DataFrame:
    """(src, outdeg, pieces) of each source with links; see ``kept_links``."""
    times = F.col("times") if "times" in lines.columns else F.lit(1)
    return lines.filter(F.size("dsts") > 0).groupBy("src").agg(
        F.sum(F.size("dsts") * times).alias("outdeg"), F.ceil(F.sum(F.size("dsts")) / most).alias("pieces"))


def kept_links(lines: DataFrame, pages: DataFrame, partitions: int, most: int = PIECE_LINKS) -> DataFrame:
    """The links as ``gathered_ranks`` meets them each round: (src, piece, dsts, times, outdeg).

    ``lines`` holds (src, dsts), several per source allowed, and optionally
    ``times``, how often each target of the line counts, and ``line_id``, by which
    a source's equal lines are spread as well.  A row has at most
    ``most`` targets, and the rows of a source are spread over its pieces, one for
    every ``most`` links.  Each id of ``pages`` also has a row with itself as the
    target and no ``times``, which carries its own values through the round.
    """
    times = F.col("times") if "times" in lines.columns else F.lit(1).cast("long")
    cut = F.transform(F.sequence(F.lit(1), F.size("dsts"), F.lit(most)), lambda start: F.slice("dsts", start, most))
    line = F.col("line_id") if "line_id" in lines.columns else F.lit(None)
    rows = lines.filter(F.size("dsts") > 0).select("src", times.alias("times"), line.alias("line"), F.posexplode(cut).alias("cut", "dsts"))
    links = rows.join(pieces_of(lines, most), "src").select(
        "src", F.pmod(F.xxhash64("line", "cut", "dsts"), "pieces").alias("piece"), "dsts", "times", "outdeg")
    own = pages.select(F.col("id").alias("src"), F.lit(0).cast("long").alias("piece"), F.array("id").alias("dsts"))
    return (links.unionByName(own, allowMissingColumns=True).repartition(partitions, "src", "piece")
            .sortWithinPartitions("src", "piece").persist())


def gathered_ranks(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """One round: (id, prev, p, pieces, noted) with p, what each page is passed by the pages linking to it.

    ``ranks`` holds (id, rank, pieces, noted) of every page; ``prev`` is its rank,
    and ``pieces`` and ``noted`` stay as they are.  A page passes its rank in equal
    parts along all its links.  Both sides are merged where the links lie: a
    broadcast would bring the rank table to the driver in every round.
    """
    copies = ranks.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest("pieces", F.lit(1)) - 1)))
    met = copies.join(links.hint("merge"), (F.col("id") == F.col("src")) & (F.col("part") == F.col("piece")))
    rows = met.select(F.explode("dsts").alias("to"), "rank", "times", "outdeg", "pieces", "noted")
    own = F.col("times").isNull()
    return rows.groupBy(F.col("to").alias("id")).agg(
        F.max(F.when(own, F.col("rank"))).alias("prev"),
        F.coalesce(F.sum(F.col("rank") * F.col("times") / F.col("outdeg")), F.lit(0.0)).alias("p"),
        F.max(F.when(own, F.col("pieces"))).alias("pieces"), F.max(F.when(own, F.col("noted"))).alias("noted"))


def damped_rank(passed: F.Column, spread: float, damping: float) -> F.Column:
    """``(1 - d) + d * (spread + passed)``; ``spread`` is the lost mass per page (0 for static ranking)."""
    return F.lit(1.0 - damping) + F.lit(damping) * (F.lit(spread) + passed)


def _record(spark: SparkSession, path: str) -> dict | None:
    """A stored record; None for an empty file, whose step is then done again."""
    text = read_marker(spark, path)
    return json.loads(text) if text.strip() else None


def _load_trace(spark: SparkSession, run_dir: str) -> list[dict]:
    names = [n for n in list_names(spark, f"{run_dir}/trace") if n.endswith(".json")]
    rows = [_record(spark, f"{run_dir}/trace/{n}") for n in names]
    return sorted(filter(None, rows), key=lambda r: r["iteration"])


def _trace_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    data = [(r["iteration"], r["pages"], r["dangling_mass"], r["non_converged"]) for r in rows]
    return spark.createDataFrame(data, TRACE_SCHEMA)


def _record_round(spark: SparkSession, run_dir: str, row: dict) -> None:
    write_marker(spark, f"{run_dir}/trace/{row['iteration']:05d}.json", json.dumps(row))


def _unique(path: str) -> str:
    return f"{path}-{uuid.uuid4().hex[:12]}"


def pagerank_converged(adjacency: DataFrame, run_dir: str, damping: float = 0.85,
                       tolerance: float = 0.001, fraction: float = 0.01, max_iter: int = 100,
                       stop_after: int | None = None) -> RankingRun:
    """Rank a numeric adjacency (src long, dsts array<long>) until it settles.

    L is the set of sources, N = |L|, K is L plus every target.  Start at 1 on
    L.  Each round: p(v) = sum of r(u)/outdeg(u) over every target occurrence
    (repeats and self-links count), m = N - sum(p), r'(v) = (1 - d) + d*(m/N + p(v))
    on K, and c = pages in both r and r' that moved by more than ``tolerance``.
    The run stops after the first round with c < fraction*N and fails after
    ``max_iter`` rounds.  A source heading two rows fails the run before any
    output; an empty adjacency gives no rows.

    Each round is one Spark job.  Its output row per page holds the previous
    rank and the gathered mass, and two observed aggregates come back with the
    write: the total mass passed along links (giving m) and the number of
    pages that moved in the round before (giving that round's c, which needs
    its m).  So round i is confirmed as the last one by job i+1, whose work is
    then discarded.

    ``stop_after`` ends the call once that round (0-based) is finished, as an
    interrupted run would; calling again with the same ``run_dir`` continues
    from the stored state.  A finished run leaves in ``run_dir`` the ranks as
    a table and as ``(id,rank)`` lines, and the per-round trace (page count,
    lost mass, moving pages) as a table.
    """
    spark = adjacency.sparkSession
    work_root(spark)

    if path_exists(spark, f"{run_dir}/_DONE"):
        rows = [s["finished"] for s in _load_states(spark, run_dir) if s.get("finished")]
        meta = json.loads(read_marker(spark, f"{run_dir}/_DONE"))
        return RankingRun(spark.read.schema(RANK_SCHEMA).parquet(meta["ranks"]), _trace_frame(spark, rows),
                          len(rows), meta["pages"], True, run_dir)

    prep_marker = f"{run_dir}/prepared.json"
    prep = _record(spark, prep_marker) if path_exists(spark, prep_marker) else None
    if prep is None:
        adj_path = _unique(f"{run_dir}/adjacency")
        obs = Observation(f"adjacency_{uuid.uuid4().hex[:8]}")
        adjacency.select(F.col("src").cast("long"), F.col("dsts").cast("array<bigint>")) \
            .observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(adj_path)
        prep = {"adjacency": adj_path, "pages": int(obs.get.get("rows") or 0)}
        write_marker(spark, prep_marker, json.dumps(prep))

    pages = prep["pages"]
    if pages == 0:
        ranks_path = _unique(f"{run_dir}/ranks")
        none = spark.createDataFrame([], RANK_SCHEMA)
        none.write.parquet(ranks_path)
        write_marker(spark, f"{run_dir}/_DONE", json.dumps({"ranks": ranks_path, "pages": 0}))
        return RankingRun(none, _trace_frame(spark, []), 0, 0, True, run_dir)

    stored = spark.read.schema(ADJACENCY_SCHEMA).parquet(prep["adjacency"])
    parts = partitions_for_bytes(spark, stored_size(spark, prep["adjacency"]))
    ids = stored.select(F.explode(F.concat(F.array("src"), F.array_distinct("dsts"))).alias("id")).distinct()
    links = kept_links(stored, ids, parts)
    states = _load_states(spark, run_dir)
    rows = [s["finished"] for s in states if s.get("finished")]

    def rank_of(state: dict) -> F.Column:
        return damped_rank(F.col("p"), state["m_over_n"], damping)

    try:
        state = states[-1] if states else None
        while True:
            done = rows[-1] if rows else None
            if done is not None and done["non_converged"] < fraction * pages:
                final = next(s for s in states if s["iteration"] == done["iteration"])
                break
            if stop_after is not None and done is not None and done["iteration"] >= stop_after:
                return RankingRun(None, _trace_frame(spark, rows), len(rows), pages, False, run_dir)
            iteration = 0 if state is None else state["iteration"] + 1
            if iteration >= max_iter + 1:
                raise NoConvergenceError(f"ranks still moving after {max_iter} rounds")
            if state is None:
                heads = stored.select(F.col("src").alias("id"), F.lit(1).alias("head"), F.ceil(F.size("dsts") / PIECE_LINKS).alias("pieces"))
                targets = stored.select(F.explode("dsts").alias("id"), F.lit(0).alias("head"), F.lit(0).cast("long").alias("pieces"))
                current = heads.unionByName(targets).groupBy("id").agg(F.sum("head").alias("heads"), F.max("pieces").alias("pieces")).select(
                    "id", F.when(F.col("heads") > 0, F.lit(1.0)).alias("rank"), "pieces", (F.col("heads") > 1).alias("noted"))
            else:
                moved = F.col("prev").isNotNull() & (F.abs(rank_of(state) - F.col("prev")) > tolerance)
                current = spark.read.schema(ROUND_SCHEMA).parquet(state["path"]).select(
                    "id", rank_of(state).alias("rank"), "pieces", moved.alias("noted"))
            obs = Observation(f"round_{iteration}_{uuid.uuid4().hex[:6]}")
            round_path = _unique(f"{run_dir}/rounds/{iteration:05d}")
            gathered_ranks(links, current).observe(obs, F.sum("p").alias("passed"), F.count_if("noted").alias("noted")) \
                .select("id", "prev", "p", "pieces").write.parquet(round_path)
            got = obs.get
            noted = int(got.get("noted") or 0)
            if iteration == 0 and noted:
                raise RepeatedHeadError("a page id heads more than one adjacency line")
            lost = pages - (got.get("passed") or 0.0)
            finished = None
            if state is not None:
                finished = {"iteration": state["iteration"], "pages": pages, "dangling_mass": state["lost"],
                            "non_converged": noted}
                rows.append(finished)
            state = {"iteration": iteration, "path": round_path, "lost": lost, "m_over_n": lost / pages,
                     "finished": finished}
            write_marker(spark, f"{run_dir}/state/{iteration:05d}.json", json.dumps(state))
            states.append(state)
        ranks_path = _unique(f"{run_dir}/ranks")
        spark.read.schema(ROUND_SCHEMA).parquet(final["path"]).select("id", rank_of(final).alias("rank")) \
            .write.parquet(ranks_path)
        write_lines(spark.read.parquet(ranks_path), rank_line(), _unique(f"{run_dir}/ranks_text"))
        _trace_frame(spark, rows).coalesce(1).write.parquet(_unique(f"{run_dir}/trace_table"))
        write_marker(spark, f"{run_dir}/_DONE", json.dumps({"ranks": ranks_path, "pages": pages}))
    finally:
        links.unpersist()
    return RankingRun(spark.read.schema(RANK_SCHEMA).parquet(ranks_path), _trace_frame(spark, rows),
                      len(rows), pages, True, run_dir)


def _load_states(spark: SparkSession, run_dir: str) -> list[dict]:
    names = [n for n in list_names(spark, f"{run_dir}/state") if n.endswith(".json")]
    rows = [_record(spark, f"{run_dir}/state/{n}") for n in names]
    return sorted(filter(None, rows), key=lambda r: r["iteration"])


def pagerank_static(lines: DataFrame, vertices: DataFrame, iterations: int = 2, reset: float = 0.15,
                    normalize: bool = True, run_dir: str | None = None,
                    stop_after: int | None = None, checkpoint_every: int = 4,
                    partitions: int | None = None) -> RankingRun:
    """Fixed-round PageRank: id, rank, title for every vertex.

    ``lines`` holds (src, dsts) rows, several per source allowed, and optionally
    ``times``, how often each target of the row counts; ``vertices`` holds
    (id, title) for every source and target.  Start at 1; each round
    r'(v) = reset + (1 - reset) * sum of r(u)/outdeg(u) over every edge u->v,
    where parallel edges and self-loops count in sum and degree and vertices
    without out-edges pass nothing.  After the last round, if ``normalize``,
    ranks are multiplied by |V| / sum(r) once.

    With ``run_dir`` every round is stored and a stopped run resumes; without
    it the lineage is cut by a checkpoint every ``checkpoint_every`` rounds.
    ``partitions`` sets the partition count of the kept links; by default it
    follows Spark's size estimate of ``lines``.
    """
    spark = lines.sparkSession
    work_root(spark)
    parts = partitions or partitions_for_bytes(spark, plan_size(lines))

    if run_dir and path_exists(spark, f"{run_dir}/_DONE"):
        meta = json.loads(read_marker(spark, f"{run_dir}/_DONE"))
        rows = _load_trace(spark, run_dir)
        return RankingRun(spark.read.parquet(meta["ranks"]), _trace_frame(spark, []),
                          len(rows), meta["pages"], True, run_dir)

    links = kept_links(lines, vertices, parts)
    rows = _load_trace(spark, run_dir) if run_dir else []
    if rows:
        ranks = spark.read.schema(STATIC_ROUND_SCHEMA).parquet(rows[-1]["path"])
        start = rows[-1]["iteration"] + 1
    else:
        ranks = vertices.select("id").join(pieces_of(lines).select(F.col("src").alias("id"), "pieces"), "id", "left") \
            .select("id", F.lit(1.0).alias("rank"), F.coalesce("pieces", F.lit(0)).alias("pieces"))
        start = 0
    try:
        for iteration in range(start, iterations):
            if stop_after is not None and iteration > stop_after:
                return RankingRun(None, _trace_frame(spark, []), iteration, 0, False, run_dir)
            ranks = gathered_ranks(links, ranks.withColumn("noted", F.lit(False))).select(
                "id", damped_rank(F.col("p"), 0.0, 1.0 - reset).alias("rank"), "pieces")
            if run_dir:
                path = _unique(f"{run_dir}/rounds/{iteration:05d}")
                ranks.write.parquet(path)
                row = {"iteration": iteration, "pages": 0, "dangling_mass": 0.0,
                       "non_converged": 0, "path": path}
                _record_round(spark, run_dir, row)
                ranks = spark.read.schema(STATIC_ROUND_SCHEMA).parquet(path)
            elif (iteration + 1) % checkpoint_every == 0 and iteration + 1 < iterations:
                ranks = ranks.checkpoint()
        ranks = vertices.select("id", "title").join(ranks.select("id", "rank"), "id")
        if normalize:
            ranks = ranks.checkpoint()
            total = ranks.agg(F.sum("rank").alias("s"), F.count(F.lit(1)).alias("n")).first()
            factor = (total["n"] / total["s"]) if total["s"] else 1.0
            ranks = ranks.select("id", "title", (F.col("rank") * F.lit(factor)).alias("rank"))
        result = ranks.select("id", "rank", "title")
        if run_dir:
            out = _unique(f"{run_dir}/ranks")
            result.write.parquet(out)
            write_marker(spark, f"{run_dir}/_DONE", json.dumps({"ranks": out, "pages": 0}))
            result = spark.read.parquet(out)
        elif not normalize:
            result = result.checkpoint()
    finally:
        links.unpersist()
    return RankingRun(result, _trace_frame(spark, []), iterations, 0, True, run_dir)
