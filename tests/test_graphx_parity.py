"""The fixed-round ranking agrees with the PageRank that ships with Spark's GraphX.

GraphX is reached through the JVM gateway and fed the hashed edges as an edge
list.  Its graph holds only edge endpoints, so both sides are divided by their
sum over those vertices before comparing, which cancels either rescaling.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linkgraph.operators.graph import complete_vertices, hashed_lines
from linkgraph.operators.pagerank import pagerank_static
from linkgraph.plans.common import articles


def _graphx_ranks(spark, edge_dir: str, rounds: int) -> dict:
    jvm = spark.sparkContext._jvm
    level = jvm.org.apache.spark.storage.StorageLevel.MEMORY_ONLY()
    graph = jvm.org.apache.spark.graphx.GraphLoader.edgeListFile(
        spark.sparkContext._jsc.sc(), edge_dir, False, -1, level, level)
    tag = jvm.scala.reflect.ClassTag.Object()
    ranked = jvm.org.apache.spark.graphx.lib.PageRank.run(graph, rounds, 0.15, tag, tag)
    return {int(t._1()): float(t._2()) for t in ranked.vertices().toJavaRDD().collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("rounds", [2, 5])
def test_static_ranks_match_graphx(spark, data_dir, scratch, scale, rounds):
    lines = hashed_lines(articles(spark, os.path.join(data_dir, scale))).select("src", "title", "dsts")
    edge_dir = os.path.join(scratch, "edges")
    edges = lines.select("src", F.explode("dsts").alias("dst"))
    edges.select(F.concat_ws(" ", F.col("src").cast("string"), F.col("dst").cast("string")).alias("value")) \
        .write.text(edge_dir)
    theirs = _graphx_ranks(spark, edge_dir, rounds)
    ours = {r.id: r.rank for r in
            pagerank_static(lines, complete_vertices(lines), iterations=rounds, normalize=False).ranks.collect()}
    assert set(theirs) <= set(ours)
    total_theirs = sum(theirs.values())
    total_ours = sum(ours[v] for v in theirs)
    for v, r in theirs.items():
        assert abs(ours[v] / total_ours - r / total_theirs) < 1e-12
