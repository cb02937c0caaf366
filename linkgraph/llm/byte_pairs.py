"""Byte-level BPE encoding and decoding by prefix tables.

For every prefix of a byte string there is exactly one token that its encoding
can end with.  The table of these last tokens is filled from left to right:
a token fits a prefix if it may follow the last token of the prefix before it.
Walking back through the table gives the encoding.  Appending bytes only adds
entries, and after an edit only the entries from the edit on are filled anew.
"""

from __future__ import annotations

import base64
import os
import sys
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.word_arrays import sizes_to_bounds, span_hashes, take_runs
from linkgraph.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# Encoded pieces and checked pairs of tokens that a Python worker remembers.
PIECES_KEPT = 3 << 17
NEW_PIECES_KEPT = 1 << 17
PAIRS_KEPT = 1 << 17
TEXT_CHARACTERS = 1 << 20
SPACE, LETTER, NUMBER, OTHER, END = range(5)


class PrefixEncoder:
    """Encodes byte strings with the merge ranks of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.longest = max(map(len, tokens))
        # Finds all tokens that end at a place in one pass over the bytes.
        self.matches = ahocorasick.Automaton()
        for rank, token in enumerate(tokens):
            self.matches.add_word(token.decode("latin-1"), (rank, len(token)))
        self.matches.make_automaton()
        # The two tokens that merge into each token; a single byte has none.
        self.halves = [self._merged(token, rank) if len(token) > 1 else None for rank, token in enumerate(tokens)]
        self.may_follow = lru_cache(PAIRS_KEPT)(self._may_follow)

    def _merged(self, data: bytes, below: int) -> tuple[int, int]:
        """Join neighbours in the order of their ranks until the two halves of a token are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], below), i) for i in range(len(parts) - 1))
            parts[at:at + 2] = [self.tokens[rank]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging would leave these two tokens side by side.

        It would not if the last part of the left and the first part of the
        right token, as they stood when they met, merge before either of them
        is itself merged.  The parts are undone from the latest merge back.
        """
        until = len(self.tokens)
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], until) < until:
                return False
            # Undo the later of the two merges; of equal tokens the left one was merged first.
            halves = self.halves[left] if left > right else self.halves[right]
            if left > right and halves:
                until, left = left, halves[1]
            elif halves:
                until, right = right + 1, halves[0]
            else:
                # The one to undo is a single byte, and so is every token of lower rank.
                return True

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Fill the table of last tokens for the prefixes of `data` that `last` does not cover yet."""
        filled, may_follow = len(last), self.may_follow
        for end, (token, length) in self.matches.iter(data.decode("latin-1"), max(0, filled - self.longest)):
            if end == filled and (end < length or may_follow(last[end - length], token)):
                last.append(token)
                filled += 1
        return last

    def edit(self, data: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace data[start:end] and fill the table anew from there on."""
        data = data[:start] + new + data[end:]
        return data, self.extend(data, last[:start])

    def walk(self, last: list[int]) -> list[int]:
        """The encoding of the whole string that the table belongs to."""
        ids, at = [], len(last)
        while at:
            ids.append(last[at - 1])
            at -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        return [whole] if whole is not None else self.walk(self.extend(data, []))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@cache
def character_kinds() -> np.ndarray:
    """SPACE, LETTER, NUMBER or OTHER for each code point."""
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1))))
    kinds = np.full(sys.maxunicode + 1, OTHER, np.int8)
    for kind, pattern in ((SPACE, r"\s"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        kinds[[ord(character) for character in regex.findall(pattern, every)]] = kind
    return kinds


def piece_starts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the pieces start that are encoded separately.

    `codes` are the code points of texts, each followed by one more code point
    at the places `ends`, which is a piece of its own.  Letters, numbers and
    other characters form runs, each with the space before it; an English
    contraction after an apostrophe is a piece; white space that no run takes is
    one piece, but for a last character before a run.
    """
    kinds = character_kinds()[codes]
    kinds[ends] = END
    starts = np.ones(len(codes), bool)
    starts[1:] = kinds[1:] != kinds[:-1]
    runs = np.flatnonzero(starts[1:] & (kinds[:-1] == SPACE) & (kinds[1:] != END)) + 1
    starts[runs - 1] = True
    starts[runs[codes[runs - 1] == ord(" ")]] = False
    for at in np.flatnonzero(starts[:-1] & (codes[:-1] == ord("'")) & (kinds[1:] == LETTER)).tolist():
        following = "".join(map(chr, codes[at + 1:at + 3]))
        length = 1 if following[0] in "stmd" else 2 if following in ("re", "ve", "ll") else 0
        if length:
            starts[at + 1] = False
            starts[at + 1 + length] = True
    return np.flatnonzero(starts)


def equal_pieces(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One piece of each kind, and for every piece the place of its kind among them.

    Pieces are sorted by hash and compared with the first piece of their hash; one
    that differs from it is a kind of its own.
    """
    _, first, number = np.unique(span_hashes(codes, starts, ends), return_index=True, return_inverse=True)
    sizes, model = ends - starts, first[number]
    other = sizes != sizes[model]
    compared = np.where(other, 0, sizes)
    bounds = sizes_to_bounds(compared)
    at = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], compared)
    unlike = codes[at] != codes[at + np.repeat(starts[model] - starts, compared)]
    other[np.searchsorted(bounds, np.flatnonzero(unlike), "right") - 1] = True
    other = np.flatnonzero(other)
    number[other] = len(first) + np.arange(len(other))
    return np.append(first, other), number


_BREAK = regex.compile(r"(?<=\S)\s")


def text_parts(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Rows and texts in groups of bounded size; a long text is cut where white space begins, which always starts a piece."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        start = 0
        while start < len(text):
            cut = _BREAK.search(text, start + TEXT_CHARACTERS)
            end = cut.start() if cut else len(text)
            rows.append(row)
            parts.append(text[start:end])
            size, start = size + end - start, end
            if size >= TEXT_CHARACTERS:
                yield rows, parts
                rows, parts, size = [], [], 0
    if rows:
        yield rows, parts


class PieceIds:
    """Ids by piece as 32-bit integers, encoded when first asked for.

    Most pieces of a large corpus are rare.  Pieces asked for again move from a
    list of new ones to one of known ones; either is emptied when it is full.
    """

    def __init__(self, encoder: PrefixEncoder):
        self.encoder = encoder
        self.known: dict[str, bytes] = {}
        self.new: dict[str, bytes] = {}

    def __getitem__(self, piece: str) -> bytes:
        ids = self.known.get(piece)
        if ids is None:
            ids = self.new.pop(piece, None)
            if ids is None:
                ids = array("i", self.encoder.encode(piece.encode())).tobytes()
                if len(self.new) >= NEW_PIECES_KEPT:
                    self.new.clear()
                self.new[piece] = ids
            else:
                if len(self.known) >= PIECES_KEPT:
                    self.known.clear()
                self.known[piece] = ids
        return ids

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the bounds of each text's ids."""
        found, sizes = [np.empty(0, np.int32)], np.zeros(len(texts), np.int64)
        for rows, parts in text_parts(texts):
            joined = "\n".join([*parts, ""])
            codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
            part_ends = np.cumsum([len(part) + 1 for part in parts]) - 1
            starts = piece_starts(codes, part_ends)
            ends = np.append(starts[1:], len(codes))
            inside = ~np.isin(starts, part_ends)
            starts, ends = starts[inside], ends[inside]
            # Each different piece is looked up once.
            first, number = equal_pieces(codes, starts, ends)
            encoded = [self[joined[a:b]] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
            bounds = sizes_to_bounds([len(ids) // 4 for ids in encoded])
            ids, _ = take_runs(np.frombuffer(b"".join(encoded), np.int32), bounds, number)
            found.append(ids)
            row = np.array(rows)[np.searchsorted(part_ends, starts)]
            sizes += np.bincount(row, np.diff(bounds)[number], minlength=len(texts)).astype(np.int64)
        return np.concatenate(found), sizes_to_bounds(sizes)


@cache
def _piece_ids(ranks: str) -> PieceIds:
    """One encoder for all tasks of a Python worker."""
    return PieceIds(PrefixEncoder([base64.b64decode(line) for line in ranks.split()]))


def read_ranks(path: str) -> str:
    """The tokens of a rank file in the order of their ranks, each in base64."""
    with open(path) as file:
        lines = sorted((int(rank), token) for token, rank in map(str.split, filter(str.strip, file)))
    if [rank for rank, _ in lines] != list(range(len(lines))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return "\n".join(token for _, token in lines)


def default_ranks() -> str:
    """The ranks in the folder that the environment variable TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def encode_texts(docs: DataFrame, ranks: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids) of every row: the token ids of the whole text, none if it is null or empty."""
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _piece_ids(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids, bounds = known.encode_texts(part.column("text").to_pylist())
                yield pa.record_batch([part.column("id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))], ["id", "ids"])

    return rows.mapInArrow(encoded, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """A table (id, ids) with `decoded`, the bytes that the ids stand for; null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _piece_ids(shared.value).encoder.tokens
        data, bounds = np.frombuffer(b"".join(tokens), np.uint8), sizes_to_bounds([len(token) for token in tokens])
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids, row_ends = part.column("ids"), sizes_to_bounds(part.column("ids").value_lengths().fill_null(0).to_numpy())
                decoded, ends = take_runs(data, bounds, ids.flatten().to_numpy())
                offsets = np.append(0, ends)[row_ends].astype(np.int32)
                texts = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(decoded)])
                yield pa.record_batch([*part.columns, texts], ["id", "ids", "decoded"])

    encoded = encoded.select("id", "ids")
    return encoded.mapInArrow(decoded, f"id {encoded.schema['id'].dataType.simpleString()}, ids array<int>, decoded binary")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of every document with digests of its ids and of the text decoded from them."""
    ranks = default_ranks()
    coded = decode_ids(encode_texts(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return coded.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
