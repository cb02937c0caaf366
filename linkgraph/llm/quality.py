"""Text quality by regularised quadratic discriminant analysis.

Each text is described by a few statistics, transformed so that they are roughly
normal.  Good and bad texts each have a mean and a covariance; the covariance is
shrunk towards the pooled variances.  A text's score is the probability of the
good class, from the difference of the two log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.storage import Steps
from linkgraph.llm.word_arrays import ended, span_hashes, text_groups, word_spans
from linkgraph.tables import read_table

STATISTICS = ("words", "word_length", "capitals", "digits", "symbols", "stops", "lines", "distinct_words", "repeated_lines")
SHRINKAGE = 0.2
# Added to every variance: the precision below which a statistic says nothing.
LEAST_VARIANCE = 1e-3
ACCEPT_SCORE = 0.7


def _kinds() -> np.ndarray:
    """Rows of flags by byte: capital, digit, symbol, end of sentence, line feed."""
    flags = np.zeros((5, 256), np.int64)
    flags[0, ord("A"):ord("Z") + 1] = 1
    flags[1, ord("0"):ord("9") + 1] = 1
    flags[2, [c for c in range(0x21, 0x7F) if not chr(c).isalnum() and chr(c) not in ".,;:'\"-"]] = 1
    flags[3, [ord(c) for c in ".?!"]] = 1
    flags[4, ord("\n")] = 1
    return flags


_KINDS = _kinds()


def _distinct(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """The number of different hashes in each row."""
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return np.bincount(row[new], minlength=rows)


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The transformed statistics of each text, one row each; see `word_arrays.text_groups` for the input."""
    rows = len(offsets) - 1
    starts, ends = word_spans(data)
    row = np.searchsorted(offsets, starts, "right") - 1
    words = np.bincount(row, minlength=rows)
    letters = np.bincount(row, ends - starts, minlength=rows)
    capitals, digits, symbols, stops, feeds = (np.add.reduceat(kind[data], offsets[:-1]) for kind in _KINDS)
    breaks = np.flatnonzero(data == 0x0A)
    line_row = np.searchsorted(offsets, breaks, "right") - 1
    line_starts = np.concatenate([[0], breaks[:-1] + 1])
    some, many = np.maximum(words, 1), np.maximum(letters, 1)
    different = _distinct(span_hashes(data, starts, ends), row, rows)
    different_lines = _distinct(span_hashes(data, line_starts, breaks), line_row, rows)
    return np.column_stack([
        np.log1p(words), np.log1p(letters / some), np.sqrt(capitals / many), np.sqrt(digits / many), np.sqrt(symbols / many),
        np.sqrt(stops / some), np.sqrt(feeds / (some + feeds)), np.log1p(some) - np.log1p(different), np.sqrt(1 - different_lines / feeds)])


def describe(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, statistics) of every row, whatever its length; a null text counts as empty."""
    rows = docs.select(F.col(id_column).alias("id"), ended(F.col(text_column)).alias("text"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_groups(batches):
            values = text_statistics(data, offsets)
            yield pa.record_batch([part.column("id"), pa.array(list(values), pa.list_(pa.float64()))], ["id", "statistics"])

    return rows.mapInArrow(described, f"id {rows.schema['id'].dataType.simpleString()}, statistics array<double>")


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors and log densities at the means; class 0 is bad, 1 good."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    offsets: list[float]

    def scores(self, values: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        bad, good = (offset - 0.5 * np.sum(((values - mean) @ factor.T) ** 2, axis=1)
                     for mean, factor, offset in zip(self.means, self.factors, self.offsets, strict=True))
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def learn_discriminant(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit to (statistics, label), label 1 for good texts and 0 for bad ones.

    Only sums of the statistics and of their products leave the tasks.  Rows
    without a label are left out; a class without rows gets the pooled moments,
    so without labels every text scores one half.
    """
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    value = [F.col("statistics")[i] for i in range(size)]
    sums = labelled.where("label in (0, 1)").groupBy("label").agg(
        F.count("*").alias("rows"), F.array(*(F.sum(v) for v in value)).alias("first"),
        F.array(*(F.sum(value[i] * value[j]) for i, j in pairs)).alias("second")).collect()
    rows, first, second = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for found in sums:
        rows[found["label"]], first[found["label"]] = found["rows"], found["first"]
        for (i, j), total in zip(pairs, found["second"], strict=True):
            second[found["label"], i, j] = second[found["label"], j, i] = total

    def moments(n: float, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = one / max(n, 1)
        return mean, two / max(n, 1) - np.outer(mean, mean)

    within = sum((n * moments(n, one, two)[1] for n, one, two in zip(rows, first, second, strict=True)), np.zeros((size, size)))
    target = np.diag(np.diag(within) / max(rows.sum(), 1))
    model = Discriminant([], [], [])
    for label in (0, 1):
        mean, covariance = moments(rows[label], first[label], second[label])
        if not rows[label]:
            mean, covariance = moments(rows.sum(), first.sum(axis=0), second.sum(axis=0))
        shrunk = (1 - shrinkage) * covariance + shrinkage * target + LEAST_VARIANCE * np.eye(size)
        cholesky = np.linalg.cholesky(shrunk)
        prior = (rows[label] + 1) / (rows.sum() + 2) if rows.all() else 0.5
        model.means.append(mean)
        model.factors.append(np.linalg.inv(cholesky))
        model.offsets.append(float(np.log(prior) - np.log(np.diag(cholesky)).sum()))
    return model


def score_quality(described: DataFrame, model: Discriminant) -> DataFrame:
    """(id, score) for a table (id, statistics)."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column("statistics").flatten().to_numpy().reshape(batch.num_rows, -1)
                yield pa.record_batch([batch.column("id"), pa.array(model.scores(values))], ["id", "score"])

    return described.select("id", "statistics").mapInArrow(
        scored, f"id {described.schema['id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels that are not held out."""
    steps = Steps(spark, "quality")
    described = steps.keep("statistics", describe(read_table(spark, tables_dir, "documents")))
    held_out = F.crc32(F.col("id").cast("string")) % 4 == 2
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    model = learn_discriminant(described.where(~held_out).join(labels.where(~held_out), "id"))
    return score_quality(described, model).select(
        F.col("id").alias("doc_id"), held_out.alias("held_out"), "score",
        (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"))
