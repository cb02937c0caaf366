"""Raw text files to line tables.

The jobs read line tables: one row per text line with its file, its 1-based
line number and a unique line id.  This module builds those rows from text
files as a ranking run or a dump export leaves them (TSV dump files, edge
lists, adjacency and rank part files).

Line numbers are exact without shuffling the text: every file split is read
by one task in order, so a line's position within its split is its
``monotonically_increasing_id`` minus the split's smallest one.  A small
table with one row per split then gives each split its offset within the file.
It has no more rows than the list of splits that Spark plans a scan from, so it
is sent to every task and the lines stay where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph.session import qualified_path
from linkgraph.tables import ADJACENCY_LINES, ARTICLE_DUMP, RANK_LINES, RELATION_LINES, table_path


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """line_id, file, line_no, line for every line of the text files below ``path``.

    ``file`` is the file's path below ``path``.  Only a line feed ends a line, so
    carriage returns and outer spaces stay part of it, and so does a byte order
    mark: Spark's reader drops one at the start of a file, which shows in the
    file's size.  A mark in a compressed file, or in a file that holds nothing
    else, is lost.
    """
    root = qualified_path(spark, path)
    name = F.col("_metadata.file_path")
    below = F.when(name.startswith(f"{root}/"), F.substring(name, len(root) + 2, 1 << 30)).otherwise(F.col("_metadata.file_name"))

    def scan(*columns: Column) -> DataFrame:
        # All files are found, also those in folders whose names look like partitions.
        return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
            below.alias("file"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("seq"),
            F.col("value").alias("line"), *columns)

    splits = scan(F.col("_metadata.file_size").alias("size")).groupBy("file", "split", "size").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("first"), F.sum(F.octet_length("line") + 1).alias("bytes"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # The last line may lack its line feed, so two or three bytes are missing where a mark was dropped.
    dropped = (F.col("size") - F.sum("bytes").over(Window.partitionBy("file"))).isin(2, 3)
    offsets = splits.select("file", "split", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"), dropped.alias("dropped"))
    number = F.col("offset") + F.col("seq") - F.col("first") + 1
    return scan().join(F.broadcast(offsets), ["file", "split"]).select(
        F.col("seq").alias("line_id"), "file", number.alias("line_no"),
        F.when(F.col("dropped") & (number == 1), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line")).alias("line"))


def article_dump_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Dump TSV files as article_dump rows; arrival times are unknown (NULL)."""
    t = read_text_lines(spark, path)
    return t.select("line_id", F.col("file").alias("dump_file"), "line_no",
                    F.lit(None).cast("timestamp").alias("fetched_at"), "line").to(ARTICLE_DUMP)


def relation_lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Edge-list files as relation_lines rows, split at the first two tabs."""
    t = read_text_lines(spark, path)
    parts = F.split(F.col("line"), "\t", 3)
    return t.select("line_id", F.col("file").alias("rel_file"), "line_no",
                    F.get(parts, 0).alias("src"), F.get(parts, 1).alias("dst"),
                    F.get(parts, 2).alias("rest")).to(RELATION_LINES)


def adjacency_lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    t = read_text_lines(spark, path)
    return t.select("line_id", F.col("file").alias("adj_file"), "line_no", "line").to(ADJACENCY_LINES)


def rank_lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    t = read_text_lines(spark, path)
    return t.select("line_id", F.col("file").alias("rank_file"), "line_no", "line").to(RANK_LINES)


READERS = {
    "article_dump": article_dump_from_text,
    "relation_lines": relation_lines_from_text,
    "adjacency_lines": adjacency_lines_from_text,
    "rank_lines": rank_lines_from_text,
}


def import_text(spark: SparkSession, name: str, path: str, tables: str) -> None:
    """Write the text files at ``path`` as the new line table ``name`` of a table folder."""
    READERS[name](spark, path).write.parquet(table_path(tables, name))
