"""Approximate nearest neighbours by cosine with a forest of random-projection trees.

Each inner node of a tree splits vectors by their projection onto the difference
of two random vectors.  A query walks all trees at once: one priority queue holds
the nodes not yet visited, nearest to the query's side of their splits first, and
gives the leaves to look into.  The vectors in those leaves are then ranked by
their exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from linkgraph.llm.blocks import SLICES, field, matrix, search_slices
from linkgraph.llm.storage import Steps
from linkgraph.tables import read_table

TREES = 4
# The splits are fitted on about this many vectors; every vector is indexed.
SAMPLE_VECTORS = 1 << 15
LEAF_VECTORS = 256
LEAST_SAMPLE_IN_LEAF = 8
# A query looks into FIRST_LEAVES leaves and a share of all leaves.  A fixed number
# alone would do for vectors in clusters; without clusters recall needs the share.
FIRST_LEAVES = 32
SEARCHED_SHARE = 0.17


class Forest:
    """Random-projection trees as arrays; a node is numbered over all trees."""

    def __init__(self, sample: np.ndarray, leaf_size: float, trees: int = TREES, seed: int = 11):
        random = np.random.default_rng(seed)
        self.normals, self.cuts, self.children = [], [], []
        self.roots = [self._grow(sample, leaf_size, random) for _ in range(trees)]
        self.normals, self.cuts, self.children = np.array(self.normals), np.array(self.cuts), np.array(self.children)

    def _grow(self, part: np.ndarray, leaf_size: float, random: np.random.Generator) -> int:
        node = len(self.cuts)
        self.normals.append(np.zeros(part.shape[1]))
        self.cuts.append(0.0)
        self.children.append((-1, -1))
        if len(part) > leaf_size:
            a, b = part[random.choice(len(part), 2, replace=False)]
            length = np.linalg.norm(a - b)
            normal = (a - b) / length if length > 0 else random.normal(size=part.shape[1])
            side = part @ normal
            cut = float(np.median(side))
            if (side > cut).any():
                self.normals[node], self.cuts[node] = normal, cut
                self.children[node] = (self._grow(part[side <= cut], leaf_size, random), self._grow(part[side > cut], leaf_size, random))
        return node

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        leaves = np.tile(self.roots, (len(vectors), 1))
        while True:
            row, tree = np.nonzero(self.children[leaves][:, :, 0] >= 0)
            if not len(row):
                return leaves
            node = leaves[row, tree]
            right = np.einsum("ij,ij->i", vectors[row], self.normals[node]) > self.cuts[node]
            leaves[row, tree] = self.children[node, right.astype(int)]

    def search(self, vector: np.ndarray, leaves: int) -> list[int]:
        """The `leaves` leaves nearest to a vector over all trees, by the summed squares of its distances across the splits that part it from them."""
        sides = self.normals @ vector - self.cuts
        queue, found = [(0.0, root) for root in self.roots], []
        while queue and len(found) < leaves:
            far, node = heapq.heappop(queue)
            left, right = self.children[node]
            if left < 0:
                found.append(node)
                continue
            side = sides[node]
            heapq.heappush(queue, (far + max(side, 0.0) ** 2, left))
            heapq.heappush(queue, (far + max(-side, 0.0) ** 2, right))
        return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rows(column: pd.Series, width: int) -> np.ndarray:
    return _unit(matrix(pa.array(column, pa.list_(pa.float64())), width))


class LeafSearch:
    """The nearest vectors of a group of queries in a slice of the leaves."""

    def __init__(self, queries: pa.StructArray, width: int, kept: int):
        self.points, self.vectors = field(queries, "id").to_numpy(), _unit(matrix(field(queries, "vector"), width))
        self.width, self.kept = width, kept
        leaves = field(queries, "leaves")
        visitor = np.repeat(np.arange(len(queries)), leaves.value_lengths().to_numpy())
        leaf = leaves.flatten().to_numpy()
        order = np.argsort(leaf, kind="stable")
        self.visitors, self.visited = visitor[order], leaf[order]
        # Query, cosine, first id and point of the best vectors so far.
        self.best = [np.empty(0, kind) for kind in (np.int64, np.float64, np.int64, np.int64)]

    def look(self, rows: pa.StructArray) -> None:
        leaf, first, point = (field(rows, name).to_numpy() for name in ("leaf", "first", "point"))
        vectors = _unit(matrix(field(rows, "vector"), self.width))
        edges = np.flatnonzero(np.diff(leaf, prepend=-1, append=-1))
        found = [self.best]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            queries = self.visitors[slice(*np.searchsorted(self.visited, [leaf[start], leaf[start] + 1]))]
            cosines = self.vectors[queries] @ vectors[start:end].T
            # All that are as near as the last one kept; ties are settled by id below.
            place = max(end - start - self.kept, 0)
            query, row = np.nonzero(cosines >= np.partition(cosines, place, axis=1)[:, place, None]) if len(queries) else (np.empty(0, np.int64),) * 2
            found.append([queries[query], cosines[query, row], first[start + row], point[start + row]])
        both = [np.concatenate(column) for column in zip(*found, strict=True)]
        order = np.lexsort((both[2], -both[1], both[0]))
        both = [column[order] for column in both]
        rank = np.arange(len(order)) - np.searchsorted(both[0], both[0])
        self.best = [column[rank < self.kept] for column in both]

    def found(self) -> Iterator[pa.RecordBatch]:
        query, cosine, first, point = self.best
        yield pa.record_batch([self.points[query], point, first, cosine], ["point", "near", "first", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int, searched_share: float = SEARCHED_SHARE) -> DataFrame:
    """(query_id, rank, id, score): the nearest vectors found for each query, itself left out.

    Both tables have the columns id (long) and vector, and queries are rows of
    `vectors`.  A vector that is shorter than others ends in zeros.  Rows with a null id, or a vector that is null, zero or holds null
    or non-finite values, take no part.  Equal scores are ranked by id.  Equal
    vectors are indexed once, with as many of their smallest ids as a query can
    need, so neither many copies nor many equal queries meet in one task.
    """
    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return rows.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector")).where(
            F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))

    steps = Steps(vectors.sparkSession, "neighbours")
    copy = F.row_number().over(W.partitionBy("vector").orderBy("id"))
    points = steps.keep("points", (
        usable(vectors).distinct().withColumn("copy", copy).where(F.col("copy") <= neighbours + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .withColumn("point", F.monotonically_increasing_id())))
    asked = steps.keep("queries", usable(queries).join(points.select("vector", "point"), "vector").select("id", "point"))
    total, width = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    share = max(1, -(-total // SAMPLE_VECTORS))
    sample = points.where(F.pmod(F.xxhash64("vector"), F.lit(share)) == 0).select("vector").toPandas()
    sample = _rows(sample["vector"], width) if len(sample) else np.zeros((1, width))
    forest = Forest(sample, max(LEAST_SAMPLE_IN_LEAF, LEAF_VECTORS / share))

    leaves = FIRST_LEAVES + int(searched_share * np.count_nonzero(forest.children[:, 0] < 0))

    trees = len(forest.roots)

    def indexed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for start in range(0, len(part), 1024):
                rows = part.iloc[start:start + 1024]
                own = forest.leaves_of(_rows(rows["vector"], width))
                yield rows.loc[rows.index.repeat(trees)].assign(leaf=own.ravel(), tree=np.tile(np.arange(trees), len(rows)))

    def searched(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for start in range(0, len(part), 1024):
                rows = part.iloc[start:start + 1024]
                yield rows.assign(leaves=[forest.search(vector, leaves) for vector in _rows(rows["vector"], width)])

    members = points.select("point", F.col("ids")[0].alias("first"), "vector").mapInPandas(indexed, "point long, first long, vector array<double>, leaf long, tree long")
    visits = steps.keep("visits", points.join(asked.select("point").distinct(), "point", "left_semi").select(F.col("point").alias("id"), "vector")
                        .mapInPandas(searched, "id long, vector array<double>, leaves array<long>"))
    # A slice holds leaves of one tree only, so no vector comes twice within it.
    slices = SLICES // trees
    slice_of = F.col("tree") * slices + F.pmod(F.xxhash64("leaf"), F.lit(slices))
    nearest = search_slices(visits, members, lambda group: LeafSearch(group, width, neighbours + 1),
                            "point long, near long, first long, score double", slice_of, "leaf", visits.count())

    # Two trees may find the same vector, with the last bits of its cosine summed in another order.
    def first(column: str) -> Column:
        return F.row_number().over(W.partitionBy("point").orderBy(F.desc("score"), column))

    found = (nearest.groupBy("point", "near", "first").agg(F.max("score").alias("score"))
             .withColumn("rank", first("first")).where(F.col("rank") <= neighbours + 1)
             .join(points.select(F.col("point").alias("near"), "ids"), "near")
             .select("point", "score", F.explode("ids").alias("id"))
             .withColumn("rank", first("id")).where(F.col("rank") <= neighbours + 1)
             .groupBy("point").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("near")))
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("query_id")), 1, neighbours)
    return (asked.withColumnRenamed("id", "query_id").join(found, "point")
            .select("query_id", F.posexplode(others).alias("place", "near"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "near.id", "near.score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest other embeddings of every embedding whose id is divisible by 50."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest_neighbours(vectors, vectors.where("id % 50 = 0"), neighbours=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
