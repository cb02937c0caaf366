"""Row comparison and small builders shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

from linkgraph.tables import ADJACENCY_LINES, ARTICLE_DUMP, RANK_LINES, RELATION_LINES


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalized(rows, digits: int = 6) -> list:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df: DataFrame) -> list:
    return [tuple(r) for r in df.collect()]


def dump_frame(spark: SparkSession, lines: list[str], dump_file: str = "articles-00000.tsv") -> DataFrame:
    """Article dump rows in file order, one per text line."""
    t0 = dt.datetime(2009, 1, 12)
    rows = [(i + 1, dump_file, i + 1, t0 + dt.timedelta(minutes=i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, ARTICLE_DUMP)


def adjacency_frame(spark: SparkSession, lines: list[str]) -> DataFrame:
    rows = [(i + 1, "adjacency/part-00000", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, ADJACENCY_LINES)


def rank_frame(spark: SparkSession, lines: list[str]) -> DataFrame:
    rows = [(i + 1, "ranks/part-00000", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, RANK_LINES)


def relation_frame(spark: SparkSession, lines: list[str]) -> DataFrame:
    """Relation rows split at the first two tabs, as the edge table stores them."""
    rows = []
    for i, line in enumerate(lines):
        parts = line.split("\t", 2)
        src = parts[0]
        dst = parts[1] if len(parts) > 1 else None
        rest = parts[2] if len(parts) > 2 else None
        rows.append((i + 1, "relations-00000.txt", i + 1, src, dst, rest))
    return spark.createDataFrame(rows, RELATION_LINES)


def write_tables(folder: str, **frames: DataFrame) -> str:
    """Store frames as a table folder of ``<name>.parquet`` entries."""
    for name, df in frames.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


# The small article fixture, made up for the tests: six pages with repeats,
# self-links, an empty target, entities, an upper-case tag, attributes and a
# literal backslash-n.
ARTICLES = [
    "10\tAlpha\tx\t<a><target>Beta</target><target>Beta</target><target>Alpha</target><target>New York</target></a>",
    "20\tBeta\tx\t<a><target>newyork</target><target>Nowhere</target></a>",
    "30\tNew York\tx\t<a>no links</a>",
    "40\tSolo\tx\t<a><target>Solo</target></a>",
    "50\tR&D\tx\t<a><target></target><target>Paris, Texas</target></a>",
    "60\tParis, Texas\tx\t<a><target>R&amp;D</target><TARGET>Alpha</TARGET>"
    "<target k=\"v\">New\\nYork</target></a>",
]
