"""Hard negatives for contrastive training, found with threshold joins.

An anchor's positives are the rows of its own label with the largest inner
products.  Good negatives have another label and a product just below that of a
positive: they must lie in a window of scores that each positive opens.

Rows are searched in blocks, each with an inverted index.  A row enters the
index from the dimension on where the norm of the dimensions before it could
reach the threshold; up to there the bound covers them.  Scores are summed over
the lists from the last dimension to the first, and a row is dropped as soon as
its sum and the norms of the rest cannot reach the threshold.  Thresholds start
high and are lowered until the windows are full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from linkgraph.llm.blocks import field, matrix, search_slices
from linkgraph.llm.storage import Steps
from linkgraph.llm.word_arrays import sizes_to_bounds, take_runs

# Dimensions whose lists are read at a time.
LIST_DIMENSIONS = 16
# Where between the lowest and the highest useful score a join is tried before the lowest one.
TRIED_SHARES = (0.6,)
# Anchors that are compared with a block of rows at a time.
ANCHORS_AT_ONCE = 256
EVERYTHING = 1 << 53


class NormIndex:
    """An inverted index of a block of vectors that leaves out what norms already bound."""

    def __init__(self, rows: np.ndarray):
        # Dimensions with much weight come last, as their lists are read first.
        self.order = np.argsort((rows ** 2).sum(axis=0), kind="stable")
        self.rows = rows[:, self.order]
        self.norms = _norms_before(self.rows)

    def join(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Inner products of queries and rows; -inf for rows in which no query reaches its threshold."""
        queries = queries[:, self.order]
        norms = _norms_before(queries)
        needed = (thresholds / np.maximum(norms[:, -1], 1e-9)).min()
        # A hair below the bound, so that rounding drops no row.
        first_list = np.maximum((self.norms < needed * (1 - 1e-9)).sum(axis=1) - 1, 0)
        # In this order every list is a run of rows from the first one on.
        alive = np.argsort(first_list, kind="stable")
        first_list, rows, sums = first_list[alive], self.rows[alive], np.zeros((len(queries), len(alive)))
        for part in range(self.norms.shape[1] - 2, -1, -1):
            dimensions, listed = slice(part * LIST_DIMENSIONS, (part + 1) * LIST_DIMENSIONS), np.searchsorted(first_list, part, "right")
            sums[:, :listed] += queries[:, dimensions] @ rows[:listed, dimensions].T
            if part:
                rest = np.multiply.outer(norms[:, part] * (1 + 1e-9), self.norms[alive[:listed], part])
                rest += sums[:, :listed]
                kept = np.append((rest >= thresholds[:, None]).any(axis=0), np.ones(len(alive) - listed, bool))
                if not kept.all():
                    alive, first_list, rows, sums = alive[kept], first_list[kept], rows[kept], sums[:, kept]
        unlisted = np.searchsorted(first_list, 0, "right")
        before = np.arange(rows.shape[1]) < (first_list[unlisted:] * LIST_DIMENSIONS)[:, None]
        sums[:, unlisted:] += queries @ np.where(before, rows[unlisted:], 0).T
        scores = np.full((len(queries), len(self.rows)), -np.inf)
        scores[:, alive] = sums
        return scores


def _norms_before(vectors: np.ndarray) -> np.ndarray:
    """The norms of each vector's dimensions before each group of lists, and of the whole vector."""
    starts = np.append(np.arange(0, vectors.shape[1], LIST_DIMENSIONS), vectors.shape[1])
    return np.sqrt(np.pad(np.cumsum(vectors ** 2, axis=1), ((0, 0), (1, 0)))[:, starts])


class WindowSearch:
    """The first `kept` rows of each window of scores, for a group of anchors with lists of windows."""

    def __init__(self, anchors: pa.StructArray, width: int, same_label: bool, kept: int):
        self.width, self.same_label, self.kept = width, same_label, kept
        self.ids, self.labels = (field(anchors, name).to_numpy() for name in ("id", "label"))
        self.vectors = matrix(field(anchors, "vector"), width)
        windows = field(anchors, "windows")
        self.bounds = sizes_to_bounds(windows.value_lengths().to_numpy())
        self.owner = np.repeat(np.arange(len(anchors)), np.diff(self.bounds))
        self.number, self.low, self.high = (field(windows.flatten(), name).to_numpy() for name in ("number", "low", "high"))
        # Window, row and score of what was found so far, in order.
        self.best = np.empty((3, 0), np.int64)

    def look(self, rows: pa.StructArray) -> None:
        ids, labels = (field(rows, name).to_numpy() for name in ("id", "label"))
        index = NormIndex(matrix(field(rows, "vector"), self.width))
        most = np.linalg.norm(self.vectors, axis=1) * index.norms[:, -1].max() * (1 + 1e-9)
        # A full window needs no row below its last one.
        lowest, size = self.low.astype(np.float64), np.bincount(self.best[0], minlength=len(self.low))
        full = np.flatnonzero(size == self.kept)
        lowest[full] = self.best[2][np.cumsum(size)[full] - 1]
        floor, top = np.full(len(self.ids), np.inf), np.full(len(self.ids), -np.inf)
        np.minimum.at(floor, self.owner, lowest)
        np.maximum.at(top, self.owner, self.high)
        top, floor = np.minimum(top, most), np.maximum(floor, -most)
        reachable = np.flatnonzero(top >= floor)
        for start in range(0, len(reachable), ANCHORS_AT_ONCE):
            anchors = reachable[start:start + ANCHORS_AT_ONCE]
            for share in (*TRIED_SHARES, 0):
                thresholds = floor[anchors] + share * (top - floor)[anchors]
                scores = index.join(self.vectors[anchors], thresholds)
                anchor, row = np.nonzero(scores >= thresholds[:, None])
                fits = ((labels[row] == self.labels[anchors[anchor]]) == self.same_label) & (ids[row] != self.ids[anchors[anchor]])
                anchor, row = anchor[fits], row[fits]
                # Each score is offered to all windows of its anchor.
                window, ends = take_runs(np.arange(len(self.low)), self.bounds, anchors[anchor])
                pair = np.repeat(np.arange(len(anchor)), np.diff(ends, prepend=0))
                score = scores[anchor, row][pair].astype(np.int64)
                inside = (score >= self.low[window]) & (score <= self.high[window])
                window, row, score = window[inside], row[pair[inside]], score[inside]
                short = np.bincount(window, minlength=len(self.low)) < self.kept
                waiting = np.zeros(len(self.ids), bool)
                waiting[self.owner[short]] = share > 0
                done = ~waiting[self.owner[window]]
                self._add(window[done], ids[row[done]], score[done])
                anchors = anchors[waiting[anchors]]
                if not len(anchors):
                    break

    def _add(self, window: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge rows into the best ones of their windows."""
        both = np.concatenate([self.best, np.stack([window, ids, scores])], axis=1)
        both = both[:, np.lexsort((both[1], -both[2], both[0]))]
        rank = np.arange(both.shape[1]) - np.searchsorted(both[0], both[0])
        self.best = both[:, rank < self.kept]

    def found(self) -> Iterator[pa.RecordBatch]:
        window, row, score = self.best
        yield pa.record_batch([self.ids[self.owner[window]], self.number[window], row, score], ["anchor_id", "number", "id", "score"])


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   lowest_percent: int = 80, highest_percent: int = 100) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor.

    `vectors` holds (id long, label int, vector array<long>) and `anchors` ids of
    it.  An anchor's positives are the `positives` other rows of its label with
    the largest inner products.  For each, the first `negatives` rows of another
    label are returned whose score is `lowest_percent` to `highest_percent` of the
    positive's.  Equal scores are ordered by id.  Scores are exact below 2**53.

    Rows with a null id, label, vector or component take no part; a vector that is
    shorter than others ends in zeros; of several rows with one id the smallest
    label and vector count.  A positive without such negatives gives no row.
    """
    steps = Steps(vectors.sparkSession, "negatives")
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    rows = steps.keep("rows", (
        vectors.where(usable).select(F.col("id").cast("long"), F.struct(
            F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector")).alias("row"))
        .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")))
    asked = steps.keep("anchors", rows.join(anchors.select(F.col("id").cast("long")).distinct(), "id", "left_semi"))
    width, number = rows.agg(F.max(F.size("vector"))).first()[0] or 0, asked.count()
    slice_of = F.pmod(F.xxhash64("id"), F.lit(32).cast("long"))

    def search(windows: DataFrame, same_label: bool, kept: int) -> DataFrame:
        first = W.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "id")
        found = search_slices(windows, rows, lambda group: WindowSearch(group, width, same_label, kept),
                              "anchor_id long, number long, id long, score long", slice_of, "id", number)
        return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= kept)

    every_score = F.array(F.struct(F.lit(0).cast("long").alias("number"), F.lit(-EVERYTHING).alias("low"), F.lit(EVERYTHING).alias("high")))
    near = steps.keep("positives", search(asked.withColumn("windows", every_score), True, positives))
    # An anchor has at most `positives` windows.
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(
        F.col("id").alias("number"), F.ceil(F.col("score") * lowest_percent / 100).alias("low"),
        F.floor(F.col("score") * highest_percent / 100).alias("high"))).alias("windows"))
    far = search(asked.join(windows, "id"), False, negatives)
    return (far.select("anchor_id", F.col("number").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
