"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.storage import Steps


def connected_components(links: DataFrame, steps: Steps, name: str = "components") -> DataFrame:
    """(node, root) for every linked node; root is the smallest node it can reach.

    `links` has two columns of one orderable type, a and b; direction, repeats
    and self-links do not matter.  Each round points larger neighbours, then
    smaller ones, at the smallest neighbour of a node.  A round only
    joins and takes minima, so a node with very many links is split by Spark
    like any other join key.  The edges of every round are stored.
    """
    edges = steps.keep(f"{name}-0", _ordered(links))
    before, number = None, 0
    while True:
        number += 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        wide = _ordered(both.join(lowest, "a").where("b > a").select("b", F.col("low").alias("a")))
        lowest = wide.groupBy("b").agg(F.min("a").alias("low"))
        narrow = wide.join(lowest, "b").select(
            F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("low")),
                              F.struct(F.col("b").alias("x"), F.col("low")))).alias("edge"))
        edges = steps.keep(f"{name}-{number}", _ordered(narrow.select(F.col("edge.x").alias("b"), F.col("edge.low").alias("a"))))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
            .union(edges.select("a", "a").distinct()))


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, its smaller end as a, without self-links."""
    return (links.where("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
