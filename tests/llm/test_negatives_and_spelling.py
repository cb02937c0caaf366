"""Hard negatives and spelling variants against plain searches over made-up rows."""

import random

import numpy as np

from linkgraph.llm.negatives import hard_negatives
from linkgraph.llm.spelling import count_words, group_variants, one_letter_apart


def plain_negatives(rows, anchors):
    found = []
    for anchor in anchors:
        label, vector = rows[anchor]
        score = {i: int(np.dot(vector, other)) for i, (_, other) in rows.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if rows[i][0] == label][:5]:
            inside = [i for i in order if rows[i][0] != label and 80 * score[positive] <= 100 * score[i] <= 100 * score[positive]]
            found += [(anchor, positive, rank + 1, i, score[positive], score[i]) for rank, i in enumerate(inside[:5])]
    return sorted(found)


def test_hard_negatives(spark):
    draw = np.random.default_rng(5)
    vectors = draw.integers(-90, 90, (4000, 20))
    # A third of the rows are copies of one vector, so many scores are equal.
    vectors[1000:2300] = vectors[0]
    rows = {i: (int(draw.integers(0, 4)), vector.tolist()) for i, vector in enumerate(vectors)}
    odd = [(9000, None, [1] * 20), (9001, 1, None), (9002, 1, [None] * 20), (None, 1, [1] * 20)]
    table = spark.createDataFrame([(i, *row) for i, row in rows.items()] + [(7, *rows[7])] + odd, "id long, label int, vector array<long>")
    found = hard_negatives(table, table.where("id % 100 = 0 or id > 8999"))
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, range(0, 4000, 100))


def test_hard_negatives_of_few_rows(spark):
    table = spark.createDataFrame([(0, 1, [4, 0]), (1, 1, [5]), (2, 2, [4, 9]), (3, 2, [-1, 0])], "id long, label int, vector array<long>")
    assert [tuple(row) for row in hard_negatives(table, table.where("id = 0")).collect()] == [(0, 1, 1, 2, 20, 16)]
    assert hard_negatives(table.limit(0), table.limit(0)).count() == 0


def plain_variants(counts):
    found = {}
    for word, n in counts.items():
        near = sorted((other for other in counts if one_letter_apart(word, other)), key=lambda other: (-counts[other], other))
        form = near[0] if near and counts[near[0]] >= 10 * n else None
        found[word] = form, n, len(near), counts[form] if form else None
    return found


def test_one_letter_apart():
    pairs = {("colour", "color"): True, ("color", "colour"): True, ("cat", "cut"): True, ("form", "from"): False, ("a", ""): True,
             ("same", "same"): False, ("aab", "ab"): True, ("abcd", "ab"): False, ("é", "e"): True}
    assert {pair: one_letter_apart(*pair) for pair in pairs} == pairs


def test_spelling_variants(spark):
    draw = random.Random(3)
    long = "lang" * 200
    counts = {"".join(draw.choices("abeé", k=draw.randint(3, 7))): draw.choice([1, 2, 20, 30, 400]) for _ in range(1500)}
    counts |= {"": 3, long: 50, long + "e": 5, long[:-1]: 4, "x" * 40: 9, "x" * 41: 90, "x" * 42: 900, "zz zz": 1}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {row["word"]: row for row in group_variants(table).collect()}
    expected = plain_variants(counts)
    assert {word: (row["form"], row["n"], row["n_near"], row["form_n"]) for word, row in found.items()} == expected
    for word, row in found.items():
        while expected[word][0]:
            word = expected[word][0]
        assert row["root"] == word
    assert group_variants(table.limit(0)).count() == 0


def test_words_are_counted(spark):
    table = spark.createDataFrame([("variant",)] * 3 + [("short",)] * 9 + [("lonesome",), (None,)], "word string")
    assert [tuple(row) for row in count_words(table).collect()] == [("variant", 3)]
