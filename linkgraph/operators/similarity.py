"""Pages that are alike because the same pages link to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.operators.components import Keep

# The pages on one list are compared in squares of about this side, so that a long list is spread over tasks.
SQUARE = 512


def related_pages(links: DataFrame, keep: Keep, most: int = 10) -> DataFrame:
    """(id, related_id, shared, similarity): the `most` pages most like each target of a graph (src, dst).

    Two pages are alike by the share of pages linking to both among those linking
    to either; self-links and repeats do not count, and ties go to the lower id.
    Pages with exactly the same linkers form a class.  Classes are compared instead
    of pages, so the many pages that only one list names never meet in pairs.
    """
    linkers = keep("linkers", links.where("src <> dst").select("src", "dst").distinct())
    # Equal sets of linkers have the same size and the same two 64-bit sums of hashes, in any order.
    marks = ["size", "mark", "other_mark"]
    sets = linkers.groupBy(F.col("dst").alias("id")).agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("src")).alias("mark"), F.bit_xor(F.xxhash64(F.lit("other"), "src")).alias("other_mark"))
    members = keep("members", sets.join(sets.groupBy(*marks).agg(F.min("id").alias("class")), marks).select("id", "class", "size"))
    # More ids of a class than these cannot be among the most alike of any page.
    place = F.row_number().over(Window.partitionBy("class").orderBy("id"))
    first_ids = keep("first-ids", members.withColumn("place", place).where(F.col("place") <= most + 1)
                     .groupBy("class").agg(F.max("size").alias("size"), F.collect_list("id").alias("ids")))

    listed = keep("listed", linkers.join(first_ids.select(F.col("class").alias("dst"), "size"), "dst").select("src", F.col("dst").alias("class"), "size"))
    sides = listed.groupBy("src").agg(F.ceil(F.count("*") / SQUARE).alias("sides"))
    listed = listed.join(sides, "src").withColumn("own", F.pmod(F.xxhash64("class"), "sides"))

    def side(name: str, own: str, other: str) -> DataFrame:
        return listed.select("src", F.col("class").alias(name), F.col("size").alias(f"{name}_size"), F.col("own").alias(own),
                             F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1)).alias(other))

    pairs = (side("a", "row", "column").join(side("b", "column", "row"), ["src", "row", "column"]).where("a < b")
             .groupBy("a", "b", "a_size", "b_size").agg(F.count("*").alias("shared")))
    pairs = keep("pairs", pairs.select("a", "b", "shared", (F.col("shared") / (F.col("a_size") + F.col("b_size") - F.col("shared"))).alias("similarity")))

    def first(column: str, number: int) -> Column:
        return F.row_number().over(Window.partitionBy("class").orderBy(F.desc("similarity"), column)) <= number

    both = pairs.select(F.col("a").alias("class"), F.col("b").alias("other"), "shared", "similarity").union(pairs.select("b", "a", "shared", "similarity"))
    near = both.withColumn("first", first("other", most)).where("first").join(first_ids.select(F.col("class").alias("other"), "ids"), "other")
    same = first_ids.select("class", F.col("size").alias("shared"), F.lit(1.0).alias("similarity"), "ids")
    lists = (near.select(*same.columns).union(same).select("class", "shared", "similarity", F.explode("ids").alias("related_id"))
             .withColumn("first", first("related_id", most + 1)).where("first")
             .groupBy("class").agg(F.sort_array(F.collect_list(F.struct(
                 (-F.col("similarity")).alias("less"), "related_id", "shared", "similarity"))).alias("related")))
    others = F.slice(F.filter("related", lambda page: page["related_id"] != F.col("id")), 1, most)
    return (members.join(lists, "class").select("id", F.explode(others).alias("page"))
            .select("id", "page.related_id", "page.shared", "page.similarity"))
