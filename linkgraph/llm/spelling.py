"""Group spelling variants: words one letter apart, found with a trie over letter counts.

A word is described by how often it holds the letters of each letter group.  One
inserted, deleted or replaced letter changes these counts by at most one surplus
and one deficit.  The trie arranges words by one group's count after another, and
a search goes down all branches that a budget of one surplus and one deficit can
reach.  The words in the leaves it ends in are compared letter by letter.

The first counts name the part of the trie that a task holds.  A word is sent to
its own part and to those that the budget can reach from it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.storage import Steps

# Each of these letters is a group; all others are dealt out to OTHER_GROUPS groups by code point.
GROUP_LETTERS = "entaisrohldu"
OTHER_GROUPS = 6
GROUPS = len(GROUP_LETTERS) + OTHER_GROUPS
# Parts of the trie are told apart by the counts of this many groups.
PART_GROUPS = 3
# Counts from here on are equal, which only adds words to compare.
MOST_COUNT = 15
# A task gets at most about this many words to store and as many to search for.
TASK_WORDS = 1 << 17
# Longer words are compared one by one, so that none widens the table of letters.
TABLE_LETTERS = 40
SEARCHED_WORDS = 1 << 14
COMPARED_PAIRS = 1 << 18


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word holds letters of each group, up to MOST_COUNT."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    group = len(GROUP_LETTERS) + codes % OTHER_GROUPS
    for number, letter in enumerate(GROUP_LETTERS):
        group[codes == ord(letter)] = number
    word = np.repeat(np.arange(len(words)), [len(word) for word in words])
    counts = np.bincount(word * GROUPS + group, minlength=len(words) * GROUPS)
    return np.minimum(counts, MOST_COUNT).reshape(-1, GROUPS)


class CountTrie:
    """Words arranged by their letter counts; a node is a number on its level."""

    def __init__(self, counts: np.ndarray):
        self.children = []
        node = np.zeros(len(counts), np.int64)
        for level in range(GROUPS):
            # One more column on each side, so that a count can be looked up with one more or less.
            slot = node * (MOST_COUNT + 3) + counts[:, level] + 1
            kinds, node = np.unique(slot, return_inverse=True)
            table = np.full((int(kinds[-1]) // (MOST_COUNT + 3) + 1) * (MOST_COUNT + 3), -1, np.int32)
            table[kinds] = np.arange(len(kinds))
            self.children.append(table)
        self.words = np.argsort(node, kind="stable")
        self.bounds = np.searchsorted(node[self.words], np.arange(node.max() + 2))

    def search(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (searched word, stored word) whose counts differ by at most one surplus and one deficit."""
        word, node = np.arange(len(counts)), np.zeros(len(counts), np.int64)
        budget = np.ones((len(counts), 2), bool)
        for level, table in enumerate(self.children):
            slot = node * (MOST_COUNT + 3) + counts[word, level] + 1
            found = []
            for change, side in ((0, None), (1, 0), (-1, 1)):
                able = np.arange(len(word)) if side is None else np.flatnonzero(budget[:, side])
                below = table[slot[able] + change]
                able, below = able[below >= 0], below[below >= 0]
                left = budget[able]
                if side is not None:
                    left[:, side] = False
                found.append((word[able], below, left))
            word, node, budget = (np.concatenate(parts) for parts in zip(*found, strict=True))
        sizes = self.bounds[node + 1] - self.bounds[node]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.bounds[node] - ends + sizes, sizes)
        return np.repeat(word, sizes), self.words[at]


def one_letter_apart(a: str, b: str) -> bool:
    """Whether inserting, deleting or replacing exactly one code point turns a into b."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)):] == b[at + (len(b) >= len(a)):]


class LetterTable:
    """Words as rows of code points, once from their start and once from their end."""

    def __init__(self, words: list[str]):
        self.words, self.sizes = words, np.array([len(word) for word in words])
        width = min(TABLE_LETTERS, int(self.sizes.max())) + 1
        self.long = self.sizes >= width
        inside = np.arange(width) < np.where(self.long, 0, self.sizes)[:, None]
        self.ahead, self.back = np.zeros((2, *inside.shape), np.uint32)
        short = [word for word in words if len(word) < width]
        self.ahead[inside] = np.frombuffer("".join(short).encode("utf-32-le"), np.uint32) + 1
        self.back[inside] = np.frombuffer("".join(word[::-1] for word in short).encode("utf-32-le"), np.uint32) + 1

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which of the pairs (a, b) of word numbers are one letter apart."""
        longer = np.maximum(self.sizes[a], self.sizes[b])
        likely = (np.abs(self.sizes[a] - self.sizes[b]) <= 1) & (a != b)
        same_start = (self.ahead[a] != self.ahead[b]).argmax(axis=1)
        same_end = (self.back[a] != self.back[b]).argmax(axis=1)
        near = likely & (same_start + same_end >= longer - 1)
        for pair in np.flatnonzero(likely & (self.long[a] | self.long[b])).tolist():
            near[pair] = one_letter_apart(self.words[a[pair]], self.words[b[pair]])
        return near


def _best_neighbours(words: list[str], counts: np.ndarray, stored: np.ndarray, searched: np.ndarray,
                     visiting: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, near words, most frequent of them) by word number, over pairs of a searched and a stored word.

    Two words of one part are each searched for, so their pair counts for the
    searched one; a visiting word is searched for only here, so its pairs count for both.
    """
    by_order = np.array(sorted(range(len(words)), key=lambda i: (-counts[i], words[i])))
    order = np.argsort(by_order)
    number, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    vectors, table, trie = letter_counts(words), LetterTable(words), CountTrie(letter_counts([words[i] for i in stored]))
    for start in range(0, len(searched), SEARCHED_WORDS):
        some = searched[start:start + SEARCHED_WORDS]
        left, right = trie.search(vectors[some])
        for first in range(0, len(left), COMPARED_PAIRS):
            a, b = left[first:first + COMPARED_PAIRS] + start, stored[right[first:first + COMPARED_PAIRS]]
            near = table.near(searched[a], b)
            a, b = a[near], b[near]
            back = visiting[a]
            a, b = np.concatenate([searched[a], b[back]]), np.concatenate([b, searched[a[back]]])
            np.add.at(number, a, 1)
            np.minimum.at(best, a, order[b])
    word = np.flatnonzero(number)
    return word, number[word], by_order[best[word]]


def near_words(words: DataFrame, steps: Steps) -> DataFrame:
    """(word, n_near, near_n, near): how many words are one letter apart from a word, and the most frequent of them.

    `words` holds (word, n), each word once.  Words without such a word give no row.
    """
    reach = np.array([step for step in product((-1, 0, 1), repeat=PART_GROUPS) if step.count(1) <= 1 and step.count(-1) <= 1])
    # Of two parts that reach each other only one gets the other's words.
    reach = reach[[tuple(step) >= (0,) * PART_GROUPS for step in reach.tolist()]]
    weights = (MOST_COUNT + 3) ** np.arange(PART_GROUPS)[::-1]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SEARCHED_WORDS):
                part = batch.slice(start, SEARCHED_WORDS)
                home = letter_counts(part.column("word").to_pylist())[:, :PART_GROUPS] + 1
                for step in reach:
                    yield pa.record_batch([pa.array((home + step) @ weights), pa.array(np.full(len(home), not step.any())),
                                           part.column("word"), part.column("n")], ["part", "home", "word", "n"])

    sent = words.select("word", "n").mapInArrow(placed, "part long, home boolean, word string, n long")
    # At most (MOST_COUNT + 3) ** PART_GROUPS rows.  Large parts are split: stored words in rows, searched words in columns of tasks.
    sizes = (sent.groupBy("part").agg(F.count_if("home").alias("stored"), F.count_if(~F.col("home")).alias("visiting")).where("stored > 0")
             .select("part", F.ceil(F.col("stored") / TASK_WORDS).alias("rows"),
                     F.ceil((F.col("stored") + F.col("visiting")) / TASK_WORDS).alias("columns")))
    placed_words = steps.keep("placed", sent.join(F.broadcast(steps.keep("sizes", sizes)), "part"))
    own = F.xxhash64("word")

    def every(count: str) -> F.Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)

    stored = placed_words.where("home").select("part", "word", "n", F.lit("stored").alias("use"),
                                               F.pmod(own, "rows").alias("row"), F.explode(every("columns")).alias("column"))
    searched = placed_words.select("part", "word", "n", F.when(F.col("home"), "searched").otherwise("visiting").alias("use"),
                                   F.explode(every("rows")).alias("row"), F.pmod(own, "columns").alias("column"))

    def found(group: pa.Table) -> pa.Table:
        texts, uses = group.column("word").to_pylist(), np.array(group.column("use").to_pylist())
        # A word that is both stored and searched for has one number.
        words = list(dict.fromkeys(texts))
        numbers = dict(zip(words, range(len(words)), strict=True))
        number = np.array([numbers[text] for text in texts])
        counts = np.zeros(len(words), np.int64)
        counts[number] = group.column("n").to_numpy()
        is_stored = uses == "stored"
        word, near, best = (np.empty(0, np.int64),) * 3
        if is_stored.any() and not is_stored.all():
            word, near, best = _best_neighbours(words, counts, number[is_stored], number[~is_stored], uses[~is_stored] == "visiting")
        return pa.table({"word": pa.array([words[i] for i in word], pa.string()), "near": pa.array(near, pa.int64()),
                         "n": pa.array(counts[best], pa.int64()), "best": pa.array([words[i] for i in best], pa.string())})

    top = F.min(F.struct((-F.col("n")).alias("less"), "best")).alias("top")
    return (stored.union(searched).groupBy("part", "row", "column").applyInArrow(found, "word string, near long, n long, best string")
            .groupBy("word").agg(F.sum("near").alias("n_near"), top)
            .select("word", "n_near", (-F.col("top.less")).alias("near_n"), F.col("top.best").alias("near")))


def count_words(occurrences: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n): each different word of a table with a row per occurrence; null, short and rare words are left out."""
    return (occurrences.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def group_variants(words: DataFrame, least_ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of a table (word, n) that holds each word once.

    `n_near` counts the words that are one inserted, deleted or replaced code
    point away.  `form` is the most frequent of them, the first in code-point
    order of equals, if it occurs at least `least_ratio` times as often as the
    word, and null otherwise.  Following the forms from a word leads to its
    `root`, which is the word itself if it has no form.  Case and accents matter.
    """
    if least_ratio < 2:
        raise ValueError("a form must occur at least twice as often as the word, or forms could lead in a circle")
    steps = Steps(words.sparkSession, "spelling")
    words = steps.keep("words", words.select("word", F.col("n").cast("long").alias("n")))
    near = near_words(words, steps).withColumnsRenamed({"near": "form", "near_n": "form_n"})
    is_form = F.col("form_n") >= least_ratio * F.col("n")
    found = steps.keep("near", words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n")))
    # Each round doubles how far a word looks along its forms.
    roots, number, further = found.where("form is not null").select("word", F.col("form").alias("root")), 0, True
    while further:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = steps.keep(f"roots-{number}", roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        further = not roots.where("moved").isEmpty()
        roots, number = roots.select("word", "root"), number + 1
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
