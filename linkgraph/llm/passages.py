"""Remove passages that occur more than once in a corpus.

A window is a run of `window_words` consecutive words; it is repeated if the same
words also start anywhere else.  Every word in a repeated window is removed.

Windows outnumber documents by far, so they are not compared one by one.  The
smallest hash among the short word runs inside a window is its anchor.  Equal
windows have equal anchors, and neighbouring windows mostly share theirs: a
document becomes a list of spans, each one anchor and the windows that have it.
Spans with an anchor seen once are done, and so are spans that repeat as a
whole.  Only the different spans that share an anchor are compared by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.storage import Steps
from linkgraph.llm.word_arrays import ended, span_hashes, text_groups, window_hashes, word_hashes, word_spans
from linkgraph.tables import read_table

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
WORD_BLOCK = 1 << 18


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Where the minimum of every `width` neighbouring values is, the first one of equals."""
    def better(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(values[a] <= values[b], a, b)

    places, reach = np.arange(len(values)), 1
    while 2 * reach <= width:
        places = better(places[:-reach], places[reach:])
        reach *= 2
    rest = width - reach
    return better(places[:-rest], places[rest:]) if rest else places


def window_spans(words: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: row, first word, number of windows, anchor and a hash of all words covered."""
    gram = min(ANCHOR_WORDS, window)
    if len(words) < window:
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.int32, np.uint64, np.uint64))
    grams = window_hashes(words, gram)
    anchors = _smallest(grams, window - gram + 1)
    start = np.arange(len(anchors))
    row = np.searchsorted(bounds, start, "right") - 1
    inside = start + window <= bounds[row + 1]
    new = np.ones(len(anchors) + 1, bool)
    new[1:-1] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(new)
    first, last = edges[:-1], edges[1:]
    first, last = first[inside[first]], last[inside[first]]
    return row[first], first, (last - first).astype(np.int32), grams[anchors[first]], span_hashes(words, first, last + window - 1)


def _word_parts(words: np.ndarray, bounds: np.ndarray, window: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words in blocks that overlap by a window less one word, so a very long text needs little memory."""
    for first in range(0, max(1, len(words) - window + 1), WORD_BLOCK):
        last = min(len(words), first + WORD_BLOCK + window - 1)
        yield first, words[first:last], np.clip(bounds - first, 0, last - first)


def remove_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS,
                             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, n_removed, text) of every row; the text keeps its white space where nothing was removed.

    Words are what white space separates, compared unchanged.  A null text counts
    as empty.  A row that is given twice repeats itself, so its windows go.
    """
    steps = Steps(docs.sparkSession, "passages")
    # Rows are told apart by id and text, so an id that comes back with another text is another row.
    rows = docs.select(F.xxhash64(id_column, text_column).alias("row"), F.col(id_column).alias("id"), ended(F.col(text_column)).alias("text"))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_groups(batches):
            starts, ends = word_spans(data)
            words, bounds = word_hashes(data, starts, ends), np.searchsorted(starts, offsets)
            names = part.column("row").to_numpy()
            for shift, block, inner in _word_parts(words, bounds, window_words):
                row, first, windows, anchor, whole = window_spans(block, inner, window_words)
                yield pa.record_batch([pa.array(names[row]), pa.array((first + shift - bounds[row]).astype(np.int32)), pa.array(windows),
                                       pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))],
                                      ["row", "first", "windows", "anchor", "whole"])

    all_spans = rows.select("row", "text").mapInArrow(spans, "row long, first int, windows int, anchor long, whole long")
    # Counts are stored before they are joined, so that Spark can split the rows of a very frequent key.
    shared = steps.keep("shared", all_spans.groupBy("anchor").count().where("count > 1").select("anchor"))
    candidates = steps.keep("candidates", all_spans.join(shared, "anchor", "left_semi"))
    kinds = steps.keep("kinds", candidates.groupBy("anchor", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "first", "windows")).alias("at")))
    copied = candidates.join(kinds.where("copies > 1"), ["anchor", "whole"], "left_semi").select("row", "first", "windows")

    # One span of each kind stands for its copies; a kind without copies is open until its windows are compared.
    mixed = steps.keep("mixed", kinds.groupBy("anchor").count().where("count > 1").select("anchor"))
    compared = (kinds.join(mixed, "anchor", "left_semi").select("at.*", (F.col("copies") == 1).alias("open"))
                .groupBy("row").agg(F.collect_list(F.struct("first", "windows", "open")).alias("spans")))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_groups(batches):
            starts, ends = word_spans(data)
            words, bounds = word_hashes(data, starts, ends), np.searchsorted(starts, offsets)
            listed = part.column("spans")
            span_row = np.repeat(np.arange(len(listed)), listed.value_lengths().to_numpy())
            span = listed.flatten()
            first, count, is_open = (span.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            window = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            row = np.repeat(span_row, count)
            at = bounds[row] + window
            for some in range(0, len(at), WORD_BLOCK):
                cut = slice(some, some + WORD_BLOCK)
                low = at[cut].min()
                hashes = span_hashes(words[low:at[cut].max() + window_words], at[cut] - low, at[cut] - low + window_words)
                yield pa.record_batch([pa.array(part.column("row").to_numpy()[row[cut]]), pa.array(window[cut].astype(np.int32)),
                                       pa.array(hashes.view(np.int64)), pa.array(np.repeat(is_open, count)[cut])],
                                      ["row", "first", "words", "open"])

    single = steps.keep("windows", rows.select("row", "text").dropDuplicates(["row"]).join(compared, "row")
                        .mapInArrow(windows, "row long, first int, words long, open boolean"))
    again = steps.keep("again", single.groupBy("words").count().where("count > 1").select("words"))
    matched = single.where("open").join(again, "words", "left_semi").select("row", "first", F.lit(1).alias("windows"))
    removed = copied.union(matched).distinct().groupBy("row").agg(F.collect_list(F.struct("first", "windows")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_groups(batches):
            starts, ends = word_spans(data)
            bounds = np.searchsorted(starts, offsets)
            listed = part.column("spans")
            row = np.repeat(np.arange(len(listed)), listed.value_lengths().fill_null(0).to_numpy())
            first, count = (listed.flatten().field(i).to_numpy() for i in range(2))
            depth = np.zeros(len(starts) + 1, np.int64)
            np.add.at(depth, bounds[row] + first, 1)
            np.add.at(depth, bounds[row] + first + count + window_words - 1, -1)
            gone = np.cumsum(depth)[:-1] > 0
            # A removed word takes the white space after it along.
            after = np.minimum(np.append(starts[1:], len(data)), (offsets[1:] - 1)[np.searchsorted(offsets, starts, "right") - 1])
            change = np.zeros(len(data) + 1, np.int8)
            np.add.at(change, starts[gone], -1)
            np.add.at(change, after[gone], 1)
            keep = np.cumsum(change[:-1], dtype=np.int8) == 0
            sums = np.append(0, np.cumsum(gone))
            texts = [data[a:b - 1][keep[a:b - 1]].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.record_batch([part.column("id"), pa.array(np.diff(bounds)), pa.array(np.diff(sums[bounds])), pa.array(texts, pa.string())],
                                  ["id", "n_words", "n_removed", "text"])

    return rows.join(removed, "row", "left").select("id", "text", "spans").mapInArrow(
        cut, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document has and loses as repeated passages of 35 words or more, with a digest of the rest."""
    found = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
