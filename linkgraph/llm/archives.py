"""Web archive (WARC) records and the audit of their replicas.

Records have a place: archive file, offset and length.  For an audit, each
replica hashes its records, then ranges of offsets, then ranges of ranges, up to
one root for each file.  Replicas with equal roots are equal.  Where roots
differ, only the children of differing nodes are compared, level by level, which
leads to the damaged records without comparing the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from linkgraph.llm.storage import Steps

# Records in a file, and bytes in the smallest range of a tree; each node has up to FANOUT children.
FILE_RECORDS = 2000
RANGE_BYTES = 1 << 16
FANOUT = 16


def warc_record(url: Column, record_id: Column, payload: Column) -> Column:
    """A WARC 1.1 resource record as bytes; a null payload is empty."""
    body = F.coalesce(payload, F.lit("")).cast("binary")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:record:"), record_id.cast("string"),
                    F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def place_records(pages: DataFrame) -> DataFrame:
    """(file, offset, length, record_id, digest) of pages (page_id, url, html) written one after another by page_id.

    A file holds the records of FILE_RECORDS neighbouring ids.  Only digests and
    lengths leave the scan.  Rows without an id go to a file of their own (-1).
    """
    record = warc_record(F.col("url"), F.coalesce("page_id", F.lit(-1)), F.col("html"))
    records = pages.select(F.coalesce(F.floor(F.col("page_id") / FILE_RECORDS), F.lit(-1)).alias("file"), F.col("page_id").alias("record_id"),
                           record.alias("record")).select(
        "file", "record_id", F.octet_length("record").cast("long").alias("length"), F.sha2("record", 256).alias("digest"))
    before = W.partitionBy("file").orderBy("record_id", "digest").rowsBetween(W.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def _parents(nodes: DataFrame, number: Column) -> DataFrame:
    """Hash the children of each node in the order of their offsets."""
    return nodes.withColumn("parent", number).groupBy("file", F.col("parent").alias("node")).agg(
        F.sort_array(F.collect_list(F.struct("node", "digest"))).alias("children")).select(
        "file", "node", F.sha2(F.array_join(F.transform("children", lambda c: F.concat_ws(":", c["node"], c["digest"])), " "), 256).alias("digest"))


def fixity_tree(records: DataFrame, steps: Steps, name: str, levels: int) -> list[DataFrame]:
    """The levels of the hash trees of all files, from the ranges of offsets up to the roots; each is (file, node, digest)."""
    leaves = records.select("file", F.col("offset").alias("node"), F.concat_ws("-", "length", "digest").alias("digest"))
    tree = [steps.keep(f"{name}-0", _parents(leaves, F.floor(F.col("node") / RANGE_BYTES)))]
    for level in range(1, levels):
        tree.append(steps.keep(f"{name}-{level}", _parents(tree[-1], F.floor(F.col("node") / FANOUT))))
    return tree


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """(file, offset, record_id, expected, found) of every record that differs between two replicas.

    Both tables are as `place_records` gives them.  `expected` is null for a
    record that only the replica has, `found` for one that it lacks.  A record that
    only lies elsewhere, as behind a lost or resized one, gives no row, and neither
    do equal replicas and empty ones.
    """
    steps = Steps(original.sparkSession, "fixity")
    original, replica = steps.keep("original", original), steps.keep("replica", replica)
    longest = original.select("offset").union(replica.select("offset")).agg(F.max("offset")).first()[0] or 0
    levels, reach = 1, RANGE_BYTES
    while reach <= longest:
        levels, reach = levels + 1, reach * FANOUT
    trees = zip(fixity_tree(original, steps, "original-tree", levels), fixity_tree(replica, steps, "replica-tree", levels), strict=True)
    differing = None
    for a, b in reversed(list(trees)):
        if differing is not None:
            parent = F.floor(F.col("node") / FANOUT)
            a, b = (side.withColumn("parent", parent).join(differing, ["file", "parent"], "left_semi").drop("parent") for side in (a, b))
        same = F.col("a.digest").eqNullSafe(F.col("b.digest"))
        differing = (a.alias("a").join(b.alias("b"), ["file", "node"], "full").where(~same)
                     .select("file", F.col("node").alias("parent")))
    place = F.floor(F.col("offset") / RANGE_BYTES)
    sides = [records.withColumn("parent", place).join(differing, ["file", "parent"], "left_semi").withColumn("here", F.lit(here))
             for records, here in ((original, True), (replica, False))]
    return unmatched_records(sides[0].union(sides[1]))


def unmatched_records(records: DataFrame) -> DataFrame:
    """What `audit_replicas` returns for records of both replicas; `here` marks those of the original.

    Equal records cancel out wherever they lie, so one that only moved is no damage.
    Copies of a record lie one behind the other, and the last ones count as lost.
    """
    here, copies = F.col("here"), F.abs(F.col("expected_copies") - F.col("found_copies"))
    counts = records.groupBy("file", "record_id", "digest", "length").agg(
        F.count_if(here).alias("expected_copies"), F.count_if(~here).alias("found_copies"),
        F.min(F.when(here, F.col("offset"))).alias("first"), F.min(F.when(~here, F.col("offset"))).alias("found_first"))
    lost = F.col("expected_copies") > F.col("found_copies")
    left = counts.where("expected_copies <> found_copies").select(
        "file", "record_id", "digest", "length", lost.alias("lost"), F.when(lost, F.col("first")).otherwise(F.col("found_first")).alias("first"),
        F.explode(F.sequence(F.least("expected_copies", "found_copies"), F.least("expected_copies", "found_copies") + copies - 1)).alias("copy"))
    left = left.withColumn("offset", F.col("first") + F.col("copy") * F.col("length"))
    # A record and what stands for it in the replica have the same id and become one row.
    number = F.row_number().over(W.partitionBy("file", "record_id", "lost").orderBy("offset"))
    return left.withColumn("number", number).groupBy("file", "record_id", "number").agg(
        F.min(F.when(F.col("lost"), F.col("offset"))).alias("first"), F.min("offset").alias("other"),
        F.max(F.when(F.col("lost"), F.col("digest"))).alias("expected"), F.max(F.when(~F.col("lost"), F.col("digest"))).alias("found")).select(
        "file", F.coalesce("first", "other").alias("offset"), "record_id", "expected", "found")
