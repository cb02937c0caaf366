"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound
into one vector: the product of the letters' vectors, each rotated by its place.
A text's vector is the sum over its letter triples, a language's profile the sum
of the vectors of texts in that language, and a text is given the language whose
profile has the largest cosine with its own vector.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.tables import read_table

DIMENSIONS = 1024
# Profiles are learned from about this many texts of each language.
SAMPLE_TEXTS = 600
UNDETERMINED = "und"
# Texts are looked at in groups of about this many letters, as each different triple needs a vector.
GROUP_LETTERS = 1 << 14


@cache
def is_letter() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@cache
def letter_vector(letter: int) -> np.ndarray:
    """The random vector of a code point; 0 stands for the gap between words."""
    return np.random.default_rng([20, letter]).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def triple_vectors(triples: np.ndarray) -> np.ndarray:
    """Bound vectors of letter triples, given as rows of three code points."""
    letters, number = np.unique(triples, return_inverse=True)
    vectors = np.stack([letter_vector(int(letter)) for letter in letters])
    first, second, third = number.reshape(triples.shape).T
    return np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]


def text_vectors(texts: list[str]) -> np.ndarray:
    """The summed triple vectors of each text; zero for a text without letters."""
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    texts = [text.lower() for text in texts]
    pieces = [(row, start) for row, text in enumerate(texts) for start in range(0, len(text), GROUP_LETTERS)]
    first = 0
    while first < len(pieces):
        rows, parts, size = [], [], 0
        while first < len(pieces) and size < GROUP_LETTERS:
            row, start = pieces[first]
            # Every piece comes with the characters around it, or gaps.
            part = (texts[row][start - 1] if start else " ") + texts[row][start:start + GROUP_LETTERS + 1]
            part += " " * (start + GROUP_LETTERS >= len(texts[row]))
            rows.append(row)
            parts.append(part)
            size, first = size + len(part), first + 1
        code = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32).astype(np.int64)
        code = np.where(is_letter()[code], code, 0)
        ends = np.cumsum([len(part) for part in parts])
        middle = code > 0
        middle[ends - 1] = middle[np.append(0, ends[:-1])] = False
        at = np.flatnonzero(middle)
        kinds, number = np.unique((code[at - 1] << 42) | (code[at] << 21) | code[at + 1], return_inverse=True)
        if len(kinds):
            part = np.searchsorted(ends, at, "right")
            counts = np.bincount(part * len(kinds) + number, minlength=len(parts) * len(kinds))
            bound = triple_vectors(np.stack([kinds >> 42, (kinds >> 21) & 0x1FFFFF, kinds & 0x1FFFFF], axis=1))
            np.add.at(vectors, rows, counts.reshape(len(parts), -1).astype(np.float32) @ bound.astype(np.float32))
    return vectors


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay zero."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def learn_profiles(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> dict[str, np.ndarray]:
    """A profile for each language of a table (id, text, lang); rows without a language or text are left out.

    About `sample_texts` texts of each language are drawn by a hash of their id,
    so the work after the scan does not grow with the table.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for lang, count in counts.items() for x in (lang, min(1.0, sample_texts / count))))
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist())
            for start in range(0, len(langs), 256):
                vectors = unit(text_vectors(batch.column("text").slice(start, 256).to_pylist()))
                part = langs[start:start + 256]
                names = sorted(set(part))
                yield pa.record_batch([pa.array(names), pa.array([vectors[part == name].sum(axis=0).tolist() for name in names],
                                                                 pa.list_(pa.float32()))], ["lang", "vector"])

    sums = (labelled.where(drawn < F.element_at(share, F.col("lang"))).select("lang", "text")
            .mapInArrow(summed, "lang string, vector array<float>")
            .select("lang", F.posexplode("vector").alias("place", "value"))
            .groupBy("lang", "place").agg(F.sum("value").alias("value")).collect())
    profiles = {name: np.zeros(DIMENSIONS, np.float32) for name in sorted({row["lang"] for row in sums})}
    for row in sums:
        profiles[row["lang"]][row["place"]] = row["value"]
    return profiles


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], id_column: str = "doc_id", text_column: str = "text",
             with_text: bool = False) -> DataFrame:
    """(id, lang, score) of every row, and its text if asked for: the language with the nearest profile and the cosine, at least 0.

    A text that is null or has no letters gets `und` and score 0, as does every
    text if no language was learned.  Of languages at equal distance the first
    in alphabetical order wins.
    """
    names = sorted(profiles)
    matrix = unit(np.stack([profiles[name] for name in names])) if names else np.zeros((1, DIMENSIONS), np.float32)
    names = names or [UNDETERMINED]
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                vectors = unit(text_vectors(batch.column("text").slice(start, 256).to_pylist()))
                cosines = vectors @ matrix.T
                best = cosines.argmax(axis=1)
                known = np.abs(vectors).max(axis=1) > 0
                lang = [names[i] if letters else UNDETERMINED for i, letters in zip(best, known, strict=True)]
                score = np.clip(np.where(known, cosines.max(axis=1), 0), 0, 1).astype(np.float64)
                part = batch.slice(start, 256)
                columns = {"id": part.column("id"), "lang": pa.array(lang), "score": pa.array(score)}
                yield pa.RecordBatch.from_pydict(columns | ({"text": part.column("text")} if with_text else {}))

    return rows.mapInArrow(scored, f"id {rows.schema['id'].dataType.simpleString()}, lang string, score double" + ", text string" * with_text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds of them that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    profiles = learn_profiles(docs.where(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    return identify(docs, profiles).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")
