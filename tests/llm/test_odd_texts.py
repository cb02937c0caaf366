"""Texts of many scripts, of one letter and with colliding words; all are made up for the tests."""

import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from linkgraph.llm import language
from linkgraph.llm.byte_pairs import decode_ids, default_ranks, encode_texts
from linkgraph.llm.passages import remove_repeated_passages

# Polynomial hashes modulo 2**64 are equal for these two words, whatever the multiplier.
LIKE = "".join("ab"[number.bit_count() % 2] for number in range(1024))
UNLIKE = LIKE.translate(str.maketrans("ab", "ba"))


def test_colliding_words_stay_apart(spark):
    texts = spark.createDataFrame([(1, f"{LIKE} {UNLIKE} {LIKE}")], "doc_id long, text string")
    decoded = decode_ids(encode_texts(texts, default_ranks()), default_ranks())
    assert decoded.select(F.col("decoded").cast("string")).first()[0] == f"{LIKE} {UNLIKE} {LIKE}"
    words = [f"w{i}" for i in range(34)]
    texts = spark.createDataFrame([(1, " ".join([LIKE, *words])), (2, " ".join([UNLIKE, *words])), (3, "x" * 9000)], "doc_id long, text string")
    assert {row["n_removed"] for row in remove_repeated_passages(texts).collect()} == {0}


def test_vectors_of_many_letters_need_little_memory():
    draw = random.Random(1)
    texts = ["".join(chr(draw.randrange(0x4E00, 0x9F00)) for _ in range(2400)) for _ in range(256)]
    language.text_vectors(texts[:1])
    tracemalloc.start()
    vectors = language.text_vectors(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.abs(vectors).max(axis=1).min() > 0 and peak < 400 << 20


def test_vectors_do_not_depend_on_place_or_cuts(monkeypatch):
    texts = ["a", "the cat sat", "", "7 !", "Über den Wolken " * 40]
    together = language.text_vectors(texts)
    assert all((language.text_vectors([text])[0] == vector).all() for text, vector in zip(texts, together, strict=True))
    assert np.abs(together).max(axis=1).astype(bool).tolist() == [True, True, False, False, True]
    monkeypatch.setattr(language, "GROUP_LETTERS", 7)
    assert (language.text_vectors(texts) == together).all()
