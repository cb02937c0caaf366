"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits: a bit is set when it is set in more than half of the
hashes of the text's word shingles.  Documents whose fingerprints differ in few
bits are near copies.  To find those pairs without comparing all fingerprints,
a vantage-point tree cuts the fingerprints into leaves: each inner node sends
fingerprints within its radius of a vantage point left and the others right.
By the triangle inequality a partner at distance r can only lie across a
boundary if the fingerprint lies within r of it, so a fingerprint visits its
own leaf and those boundary leaves, and the pairs found are exactly all pairs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.components import connected_components
from linkgraph.llm.storage import Steps
from linkgraph.tables import read_table

HASH_SEED = 42
# The tree is fitted on about this many fingerprints and has at most an eighth as many leaves.
SAMPLE_FINGERPRINTS = 1 << 15
LEAF_FINGERPRINTS = 4096
# A leaf with more members than this is compared in blocks by several tasks.
BLOCK_FINGERPRINTS = 1 << 16
VANTAGE_CANDIDATES = 12
TEXT_BLOCK_BYTES = 1 << 20
_SEPARATOR = re.compile(rb"[\x20\x09-\x0D]")


def shingle_hashes(text: bytes, words: int) -> Iterator[np.ndarray]:
    """Hashes of all runs of `words` words, in blocks so that a long text needs little memory.

    A text with fewer words gives one hash of all its words, one without words none.
    """
    last, start, any_yet = [], 0, False
    while start < len(text):
        cut = _SEPARATOR.search(text, start + TEXT_BLOCK_BYTES)
        end = cut.start() if cut else len(text)
        block = last + text[start:end].lower().split()
        runs = map(b" ".join, zip(*(block[i:] for i in range(words)), strict=False))
        hashes = list(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)))
        if hashes:
            any_yet = True
            yield np.array(hashes, np.uint64)
        last, start = block[max(0, len(block) - words + 1):], end
    if last and not any_yet:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(last), HASH_SEED)], np.uint64)


def fingerprint(text: bytes, words: int) -> int:
    """The 64-bit SimHash of a text, as a signed integer; 0 without words."""
    ones, total = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, words):
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fingerprint) of every row; a null text counts as empty."""
    rows = docs.select(F.col(id_column).alias("id"),
                       F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.record_batch([batch.column("id"), pa.array(marks, pa.int64())], ["id", "fingerprint"])

    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


class VantageTree:
    """A binary vantage-point tree over fingerprints, kept as arrays by node number (root 1, children 2k and 2k+1)."""

    def __init__(self, sample: np.ndarray, leaves: int, max_bits: int, seed: int = 7):
        self.depth = max(0, math.ceil(math.log2(max(1, leaves))))
        self.max_bits = max_bits
        self.vantage = np.zeros(1 << self.depth, np.uint64)
        self.radius = np.full(1 << self.depth, -1, np.int64)  # -1: the node is a leaf
        random = np.random.default_rng(seed)
        parts = {1: sample}
        for node in range(1, 1 << self.depth):
            part = parts.pop(node, None)
            if part is None or len(part) < 16:
                continue
            points = random.choice(sample, VANTAGE_CANDIDATES)
            far = np.bitwise_count(part[:, None] ^ points[None, :]).astype(np.int64)
            middle = np.median(far, axis=0).astype(np.int64)
            left = (far <= middle).mean(axis=0)
            shared = ((far > middle - max_bits) & (far <= middle + max_bits)).mean(axis=0)
            best = int(np.argmin(shared + np.abs(left - 0.5)))
            # A cut that sends nearly all members to both sides saves nothing.
            if shared[best] > 0.8 or not 0.02 < left[best] < 0.98:
                continue
            self.vantage[node], self.radius[node] = points[best], middle[best]
            inside = far[:, best] <= middle[best]
            parts[2 * node], parts[2 * node + 1] = part[inside], part[~inside]

    def leaves_of(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index into `marks`, leaf and whether it is the mark's own leaf.

        Of the boundary leaves only those after the own leaf are visited: of two
        marks near each other, the one with the earlier leaf visits the other.
        """
        index, node, own = np.arange(len(marks)), np.ones(len(marks), np.int64), np.ones(len(marks), bool)
        done = []
        for _ in range(self.depth + 1):
            inner = np.zeros(len(node), bool)
            small = node < len(self.radius)
            inner[small] = self.radius[node[small]] >= 0
            done.append((index[~inner], node[~inner], own[~inner]))
            index, node, own = index[inner], node[inner], own[inner]
            if not len(index):
                break
            far = np.bitwise_count(marks[index] ^ self.vantage[node]).astype(np.int64)
            radius = self.radius[node]
            left, right = far <= radius + self.max_bits, far > radius - self.max_bits
            index, node, own = (np.concatenate(both) for both in (
                (index[left], index[right]), (2 * node[left], 2 * node[right] + 1),
                (own[left] & (far <= radius)[left], own[right] & (far > radius)[right])))
        index, node, own = (np.concatenate(parts) for parts in zip(*done, strict=True))
        home = np.zeros(len(marks), np.int64)
        home[index[own]] = node[own]
        kept = node >= home[index]
        return index[kept], node[kept], own[kept]


def near_links(marks: np.ndarray, own: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the marks of a leaf as all its near pairs do, at most one for each mark.

    Only pairs with at least one mark at home in the leaf count.  Marks within
    `max_bits` of each other are about equally far from any third mark, so each
    is only compared with those whose distance to a vantage point is near its
    own.  Pairs are merged block by block, so a dense group never lists its pairs.
    """
    far = np.bitwise_count(marks ^ marks[:1]).astype(np.int64)
    order = np.lexsort((far, ~own))
    marks, far, homes = marks[order], far[order], int(own.sum())
    labels = np.arange(len(marks))
    step = max(1, (1 << 19) // max(1, len(marks)))
    for start in range(0, homes, step):
        end = min(start + step, homes)
        low, high = far[start] - max_bits, far[end - 1] + max_bits
        home_end = np.searchsorted(far[:homes], high, "right")
        first, last = homes + np.searchsorted(far[homes:], [low, high + 1])
        others = np.concatenate([np.arange(start, home_end), np.arange(first, last)])
        near = np.bitwise_count(marks[start:end, None] ^ marks[others]) <= max_bits
        # Several times faster than np.nonzero on a table with few hits.
        row, column = np.divmod(np.flatnonzero(near), len(others))
        a, b = row + start, others[column]
        while True:
            a, b = labels[a], labels[b]
            differ = a != b
            if not differ.any():
                break
            a, b = a[differ], b[differ]
            np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(labels, labels[labels]):
                labels = labels[labels]
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return marks[linked], marks[labels[linked]]


def near_fingerprint_links(marks: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) links between distinct fingerprints that connect the same groups as all pairs within `max_bits`.

    `marks` is a stored table of distinct fingerprints.  The tree is fitted on a
    bounded sample; every fingerprint is routed and compared.
    """
    total = marks.count()
    share = max(1, -(-total // SAMPLE_FINGERPRINTS))
    sample = marks.where(F.pmod(F.xxhash64("fingerprint"), F.lit(share)) == 0).toPandas()
    leaves = min(total / LEAF_FINGERPRINTS, SAMPLE_FINGERPRINTS / 8)
    tree = VantageTree(np.sort(sample["fingerprint"].to_numpy(np.int64)).view(np.uint64), leaves, max_bits)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                values = batch.column("fingerprint").slice(start, 1024).to_numpy().view(np.uint64)
                index, leaf, own = tree.leaves_of(values)
                yield pa.record_batch([pa.array(leaf), pa.array(values[index].view(np.int64)), pa.array(own)],
                                      ["leaf", "fingerprint", "own"])

    members = marks.select("fingerprint").mapInArrow(routed, "leaf long, fingerprint long, own boolean")
    # One row for each leaf, and the tree bounds their number.
    sizes = members.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_FINGERPRINTS).alias("blocks"))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    cells = (members.join(F.broadcast(sizes), "leaf")
             .select("leaf", "fingerprint", "own", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("leaf", "fingerprint", "own", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))

    def linked(cell: pd.DataFrame) -> pd.DataFrame:
        a, b = near_links(cell["fingerprint"].to_numpy(np.int64).view(np.uint64), cell["own"].to_numpy(bool), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return cells.groupBy("leaf", "low", "high").applyInPandas(linked, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fingerprint, group) of every row; group is the smallest id linked to it, directly or through others.

    Null and empty texts have fingerprint 0 and are linked like any other.  A
    repeated row comes back as often as it was given.  Rows without an id take
    part, but name a group only if it has no id at all (null).
    """
    steps = Steps(docs.sparkSession, "simhash")
    marked = steps.keep("fingerprints", fingerprints(docs, shingle_words, id_column, text_column))
    distinct = steps.keep("distinct", marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    links = near_fingerprint_links(distinct, max_bits)
    roots = connected_components(links, steps).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("group"))
    groups = steps.keep("groups", rooted.join(first, "root").select("fingerprint", "group"))
    return marked.join(groups, "fingerprint").select("id", "fingerprint", "group")


def hexadecimal(fingerprint_column: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint_column), 16, "0"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id of its group of near copies."""
    found = near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select(F.col("id").alias("doc_id"), hexadecimal(F.col("fingerprint")).alias("fingerprint"),
                        F.col("group").alias("component_id"))
