"""Where the raw line tables live and what they hold.

A table folder holds one ``<name>.parquet`` entry per table (a file or a folder
of part files).  Each raw table keeps the lines of text files exactly as a job
receives them, with the file name and the 1-based line number that give the
order of lines.  Reading always declares the schema instead of inferring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARTICLE_DUMP = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("dump_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

RELATION_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("rel_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("src", T.StringType()),
    T.StructField("dst", T.StringType()),
    T.StructField("rest", T.StringType()),
])

ADJACENCY_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("adj_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RANK_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("rank_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "article_dump": ARTICLE_DUMP,
    "relation_lines": RELATION_LINES,
    "adjacency_lines": ADJACENCY_LINES,
    "rank_lines": RANK_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; the raw line tables are read with their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
