"""Shards by jump consistent hashing, with gapless row numbers in each shard.

The shard of a row depends on its key and the number of shards alone, without a
table of ring positions.  One more shard takes about its fair share of the keys
from the others and moves no other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from linkgraph.llm.storage import Steps
from linkgraph.tables import read_table

SHARDS = 16
_STEPS = 1 << 52


def jump_shard(shards: int, *key: Column) -> Column:
    """The shard, 0 to shards - 1, of a key; a null key is a key like any other.

    From shard b the key jumps to floor((b + 1) / u), where u in (0, 1] is drawn
    from the key and b; its shard is the last one before the jump that leaves
    the range.  Each jump goes up, so `shards` steps always suffice.
    """
    def jump(shard: Column, _: Column) -> Column:
        drawn = (F.pmod(F.xxhash64(*key, shard), F.lit(_STEPS)) + 1) / F.lit(float(_STEPS))
        target = F.floor((shard + 1) / drawn)
        return F.when(target < shards, target).otherwise(shard)

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), F.lit(0).cast("long"), jump).cast("int")


def numbered_shards(rows: DataFrame, shards: int, key: str, steps: Steps) -> DataFrame:
    """The rows with `shard`, `grown_shard` (with one shard more) and `slot`, numbered from 0 in each shard.

    Rows are numbered within the part of the input they came in and shifted by
    the counts of the parts before, so no task ever sorts a whole shard and a
    key that repeats very often does not matter.
    """
    placed = steps.keep("placed", rows.select(
        "*", jump_shard(shards, F.col(key)).alias("shard"), jump_shard(shards + 1, F.col(key)).alias("grown_shard"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("position")))
    before = W.partitionBy("shard").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
               .select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")))
    within = F.row_number().over(W.partitionBy("shard", "part").orderBy("position")) - 1
    return (placed.withColumn("within", within).join(offsets, ["shard", "part"])
            .withColumn("slot", F.col("offset") + F.col("within")).drop("part", "position", "within", "offset"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 16 by its doc_id, with its size in bytes and a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = numbered_shards(sized, SHARDS, "doc_id", Steps(spark, "sharding"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
