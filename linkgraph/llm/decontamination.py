"""Find benchmark items in documents with a BM25 index and block-max WAND.

The test items are indexed, and every passage of every document is a query.  An
item's score is divided by the score it gives itself, so one threshold holds for
all.  Items above it are checked word by word: the passage must hold most of the
item's question and of its answer, as words in the same order or as five-word
runs in any order.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.word_arrays import ended, text_groups, window_hashes, word_hashes, word_spans
from linkgraph.tables import read_table

LEAST_SCORE = 0.7
LEAST_OVERLAP = 0.8
RUN_WORDS = 5
K1, B = 1.2, 0.75
POSTINGS_IN_BLOCK = 32
RANGES = 32
PASSAGES_AT_ONCE = 512
SHORTEST_CLASS = 64
# Items are indexed in blocks of about this many bytes, each held by every task in turn.
ITEM_BYTES = 8 << 20

# Letters, digits and all bytes of non-ASCII characters make words.
BREAKS = np.ones(256, bool)
BREAKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def words_of(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(data, *word_spans(data, BREAKS))


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's question and answer: the text up to its last question mark and the rest, or else its last sentence."""
    text = text.strip()
    cut = text.rfind("?") + 1 or text.rstrip(".!\n ").rfind(". ") + 1 or text.rfind("\n") + 1
    return (text[:cut], text[cut:]) if cut else (text, "")


def with_context(question: np.ndarray, answer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both parts, filled up to RUN_WORDS words from the other one, so that one changed word does not undo a short part."""
    words = np.concatenate([question, answer])
    return words[:max(len(question), RUN_WORDS)], words[max(0, min(len(question), len(words) - RUN_WORDS)):]


def words_in_order(part: np.ndarray, passage: np.ndarray) -> int:
    """The length of the longest common subsequence, with one bit for each word of the part."""
    places: dict[int, int] = {}
    for i, word in enumerate(part.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(part)) - 1
    free = every
    for word in passage[np.isin(passage, part)].tolist():
        taken = free & places[word]
        free = (free + taken | free - taken) & every
    return len(part) - free.bit_count()


def overlap(part: np.ndarray, in_context: np.ndarray, passage: np.ndarray) -> float:
    """The share of a part that the passage holds, as word runs or as words in order; 1 for a part without words."""
    if not len(part):
        return 1.0
    width = min(RUN_WORDS, len(part))
    runs = float(np.isin(window_hashes(part, width), window_hashes(passage, width)).mean())
    return runs if runs == 1 else max(runs, words_in_order(in_context, passage) / len(in_context))


class ItemIndex:
    """An inverted index of items of similar length; impacts are shares of an item's score for its own text."""

    def __init__(self, items: list[tuple[object, str]], longest: int, threshold: float = LEAST_SCORE):
        self.longest, self.threshold = longest, threshold
        self.ids = [item for item, _ in items]
        parts = [tuple(map(words_of, question_and_answer(text))) for _, text in items]
        self.parts = [tuple(zip(both, with_context(*both), strict=True)) for both in parts]
        words = [words_of(text) for _, text in items]
        lengths = np.array([len(w) for w in words])
        item = np.repeat(np.arange(len(items)), lengths)
        pairs, counts = np.unique(np.column_stack([np.concatenate(words), item.astype(np.uint64)]), axis=0, return_counts=True)
        self.terms, first, held = np.unique(pairs[:, 0], return_index=True, return_counts=True)
        self.bounds = np.append(first, len(pairs))
        self.items = pairs[:, 1].astype(np.int64)
        rarity = np.repeat(np.log1p((len(items) - held + 0.5) / (held + 0.5)), held)
        impact = rarity * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[self.items] / lengths.mean()))
        self.impacts = impact / np.bincount(self.items, impact)[self.items]
        self.best = np.maximum.reduceat(self.impacts, first)
        self.posted, self.posted_impacts, self.list_best = self.items.tolist(), self.impacts.tolist(), self.best.tolist()
        self.block_best = [[max(self.posted_impacts[at:min(at + POSTINGS_IN_BLOCK, end)]) for at in range(start, end, POSTINGS_IN_BLOCK)]
                           for start, end in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist(), strict=True)]
        # The best impact of each term in each of up to RANGES ranges of items.
        width = -(-len(items) // RANGES)
        self.range_best = np.zeros((len(self.terms), -(-len(items) // width)), np.float32)
        np.maximum.at(self.range_best, (np.repeat(np.arange(len(self.terms)), held), self.items // width), self.impacts)
        self.likely = np.zeros(1 << 16, bool)
        self.likely[self.terms >> np.uint64(48)] = True

    def terms_in(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words that occur in an item, and their numbers among the terms."""
        places = np.flatnonzero(self.likely[words >> np.uint64(48)])
        term = np.minimum(np.searchsorted(self.terms, words[places]), len(self.terms) - 1)
        same = self.terms[term] == words[places]
        return places[same], term[same]

    def search(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All items whose impacts over different `terms` sum to the threshold or more."""
        threshold, items, impacts = self.threshold, self.posted, self.posted_impacts
        # Item, place and end of each list, and its term.
        cursors = [[items[self.bounds[t]], int(self.bounds[t]), int(self.bounds[t + 1]), t] for t in terms.tolist()]
        found = []

        def advance(cursor: list[int], item: int) -> None:
            cursor[1] = bisect_left(items, item, cursor[1], cursor[2])
            cursor[0] = items[cursor[1]] if cursor[1] < cursor[2] else len(self.ids)

        while cursors:
            cursors.sort()
            bound, pivot = 0.0, -1
            while bound < threshold and pivot + 1 < len(cursors):
                pivot += 1
                bound += self.list_best[cursors[pivot][3]]
            if bound < threshold:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            # The best impact in the block where each list would hold the item, and how far these blocks reach.
            bound, reach = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else len(self.ids)
            for _, at, end, term in cursors[:pivot + 1]:
                at = bisect_left(items, item, at, end)
                if at < end:
                    block = (at - int(self.bounds[term])) // POSTINGS_IN_BLOCK
                    bound += self.block_best[term][block]
                    stop = int(self.bounds[term]) + (block + 1) * POSTINGS_IN_BLOCK
                    reach = min(reach, items[stop] if stop < end else reach)
            target = max(item + 1, reach)
            if bound >= threshold:
                score, target = 0.0, item + 1
                for cursor in cursors[:pivot + 1]:
                    advance(cursor, item)
                    if cursor[0] == item:
                        score += impacts[cursor[1]]
                if score >= threshold:
                    found.append((item, score))
            for cursor in cursors[:pivot + 1]:
                advance(cursor, target)
            cursors = [cursor for cursor in cursors if cursor[0] < len(self.ids)]
        return found

    def _possible(self, edges: np.ndarray, term: np.ndarray) -> Iterator[int]:
        """The passages whose terms, given by `edges`, could reach the threshold within one range of items."""
        some = np.flatnonzero(np.diff(edges))
        for start in range(0, len(some), PASSAGES_AT_ONCE):
            part = some[start:start + PASSAGES_AT_ONCE]
            low, high = edges[part[0]], edges[part[-1] + 1]
            bounds = np.add.reduceat(self.range_best[term[low:high]], edges[part] - low, axis=0)
            # The sums are in single precision.
            yield from part[bounds.max(axis=1) >= self.threshold - 1e-4].tolist()

    def leaks(self, words: np.ndarray, bounds: np.ndarray, least_overlap: float) -> Iterator[tuple]:
        """(row, item, score, question overlap, answer overlap) for the passages of each text, given by its word bounds."""
        places, term = self.terms_in(words)
        lengths = np.diff(bounds)
        passages = np.maximum(1, -(-lengths // self.longest) - 1)
        row = np.repeat(np.arange(len(lengths)), passages)
        before = np.cumsum(passages) - passages
        first = bounds[row] + (np.arange(len(row)) - before[row]) * self.longest
        last = np.minimum(first + 2 * self.longest, bounds[row + 1])
        # Each word lies in the passage that starts in its stretch of `longest` words and in the one before.
        text = np.searchsorted(bounds, places, "right") - 1
        stretch = (places - bounds[text]) // self.longest
        pairs = np.concatenate([((before[text] + at) * len(self.terms) + term)[(at >= 0) & (at < passages[text])]
                                for at in (stretch, stretch - 1)])
        pairs.sort()
        passage, term = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(self.terms))
        edges = np.searchsorted(passage, np.arange(len(row) + 1))
        for i in self._possible(edges, term):
            for item, score in self.search(term[edges[i]:edges[i + 1]]):
                passage = words[first[i]:last[i]]
                question, answer = (overlap(*part, passage) for part in self.parts[item])
                if min(question, answer) >= least_overlap:
                    yield int(row[i]), self.ids[item], float(score), question, answer


def build_indexes(items: list[tuple[object, str]], threshold: float = LEAST_SCORE) -> list[ItemIndex]:
    """An index for each class of lengths, up to 64 words, 128, 256 and so on; items without words are left out."""
    classes: dict[int, list] = {}
    for item, text in items:
        count = len(words_of(text))
        if count:
            classes.setdefault(max(SHORTEST_CLASS, 1 << (count - 1).bit_length()), []).append((item, text))
    return [ItemIndex(group, longest, threshold) for longest, group in sorted(classes.items())]


def find_leaks(docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE, least_overlap: float = LEAST_OVERLAP,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, item_id, score, question_overlap, answer_overlap): the test items that each document holds.

    `items` has the columns item_id and text.  Question or answer of under five
    words are measured with the item's words beside them, so an item is also found
    where only its one-word answer is another.  Null and empty texts hold nothing
    and are held by nothing; a repeated row gives its results again.  Items are
    taken in blocks of bounded size, and the documents are read once for each.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.lower(ended(F.col(text_column))).alias("text"))
    items = items.select("item_id", F.lower("text").alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // ITEM_BYTES))
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, "
              "score double, question_overlap double, answer_overlap double")
    found = None
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        indexes = docs.sparkSession.sparkContext.broadcast(build_indexes([tuple(row) for row in sorted(held, key=str)], least_score))

        def searched(batches: Iterator[pa.RecordBatch], indexes=indexes) -> Iterator[pa.RecordBatch]:
            for part, data, offsets in text_groups(batches):
                starts, ends = word_spans(data, BREAKS)
                words, bounds = word_hashes(data, starts, ends), np.searchsorted(starts, offsets)
                best: dict[tuple, tuple] = {}
                for index in indexes.value:
                    for row, item, *values in index.leaks(words, bounds, least_overlap):
                        best[row, item] = max(tuple(values), best.get((row, item), (0.0,)))
                if best:
                    picked, held_items = zip(*best, strict=True)
                    yield pa.record_batch([part.column("id").take(pa.array(picked)), pa.array(held_items),
                                           *(pa.array(values, pa.float64()) for values in zip(*best.values(), strict=True))],
                                          ["id", "item_id", "score", "question_overlap", "answer_overlap"])

        part = rows.mapInArrow(searched, schema)
        found = part if found is None else found.union(part)
    return found


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its score and overlaps."""
    found = find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
