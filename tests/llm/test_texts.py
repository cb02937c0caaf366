"""Operators on texts against plain versions of their rules, on small and odd rows made up for the tests."""

import hashlib
import os
import random
from collections import Counter
from importlib.resources import files

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from linkgraph.llm import byte_pairs, decontamination, language, licences, passages, quality, sharding, simhash
from linkgraph.llm.components import connected_components
from linkgraph.llm.storage import Steps

ODD = ["", None, " \n\t ", "one", "Größe 日本 😀  x", "'s don't we'll  \n\n end ", "a" * 3000, "same text here", "same text here"]
# A column that clashes with the operators' own names.
SCHEMA = "doc_id long, text string, id string, row string, score string"


def frame(spark, texts):
    return spark.createDataFrame([(i, text, "x", "y", None) for i, text in enumerate(texts)], SCHEMA).repartition(3)


def prose(seed, words, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"{draw.choice('abcdefgh')}w{draw.randrange(vocabulary)}" for _ in range(words))


def near_copies():
    base = prose(1, 400).split()
    copies = [" ".join([*base[:i], "changed", *base[i + 1:]]) for i in range(0, 60, 5)]
    return [*ODD, " ".join(base), *copies, *(prose(seed, 80) for seed in range(2, 40))]


def test_fingerprints_and_groups(spark):
    texts = near_copies()

    def mark(text):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    marks = [mark(text) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, other in enumerate(marks) if (other ^ own).bit_count() <= 3) for own in marks]
    found = simhash.near_duplicate_groups(frame(spark, texts)).collect()
    assert {r["id"]: (r["fingerprint"] % 2**64, r["group"]) for r in found} == dict(enumerate(zip(marks, group, strict=True)))
    assert simhash.near_duplicate_groups(frame(spark, [])).count() == 0


def test_vantage_tree_finds_all_near_pairs():
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 2**63, 1500, np.uint64)
    marks = np.unique(np.concatenate([centres, centres[:700] ^ (np.uint64(1) << draw.integers(0, 64, 700, np.uint64)),
                                      centres[0] ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))]))
    tree = simhash.VantageTree(marks, 32, 3)
    index, leaf, own = tree.leaves_of(marks)
    assert len(np.unique(leaf)) > 8 and own.sum() == len(marks)
    together = set()
    for number in np.unique(leaf):
        members, home = index[leaf == number], own[leaf == number]
        near = np.bitwise_count(marks[members][:, None] ^ marks[members][None, :]) <= 3
        together |= {tuple(sorted((members[i], members[j]))) for i, j in zip(*np.nonzero(near), strict=True) if home[i] or home[j]}
    near = np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 3
    assert together == {(i, j) for i, j in zip(*np.nonzero(near), strict=True) if i <= j}


def test_marks_of_a_leaf_are_linked_without_comparing_all(monkeypatch):
    draw = np.random.default_rng(5)
    marks = draw.integers(0, 2**63, 3000, np.uint64)
    for bits in (1, 2, 3):
        marks[500 * bits:500 * bits + 400] = marks[:400]
        for _ in range(bits):
            marks[500 * bits:500 * bits + 400] ^= np.uint64(1) << draw.integers(0, 64, 400, np.uint64)
    marks = draw.permutation(np.unique(marks))
    own, compared, count = draw.random(len(marks)) < 0.4, [], np.bitwise_count
    near = np.argwhere(count(marks[:, None] ^ marks[None, :]) <= 3)

    def groups(links):
        """The smallest mark that each mark is linked to."""
        lowest = {int(mark): int(mark) for mark in marks}
        while True:
            before = dict(lowest)
            for a, b in links:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
            if lowest == before:
                return lowest

    with monkeypatch.context() as patch:
        patch.setattr(np, "bitwise_count", lambda values: compared.append(values.size) or count(values))
        links = simhash.near_links(marks, own, 3)
    expected = [(int(marks[a]), int(marks[b])) for a, b in near if a < b and (own[a] or own[b])]
    assert len(expected) > 500 and groups(list(zip(*(side.tolist() for side in links), strict=True))) == groups(expected)
    homes = int(own.sum())
    assert sum(compared) < 0.75 * homes * (len(marks) - homes / 2)
    assert [len(side) for side in simhash.near_links(marks[:0], own[:0], 3)] == [0, 0]


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 1), (20, 21), (30, 30)] + [(i, i + 1) for i in range(100, 160)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Steps(spark, "test"))
    want = {n: 1 for n in (1, 2, 3, 7, 8, 9)} | {20: 20, 21: 20} | {n: 100 for n in range(100, 161)}
    assert {r["node"]: r["root"] for r in found.collect()} == want and found.count() == len(want)


def test_token_ids_match_tiktoken_and_decode(spark):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = byte_pairs.default_ranks()
    table = byte_pairs._piece_ids(ranks)
    judge = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=table.encoder.ranks, special_tokens={})
    draw = random.Random(5)
    parts = ["a", "the", "ing", "s", "'", "'s", "'re", " ", "  ", "\n", "\t", "12", "!", "é", "日", "😀", "t", "ll", "²"]
    texts = ODD + ["".join(draw.choices(parts, k=draw.randrange(15))) for _ in range(3000)]
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(frame(spark, texts), ranks), ranks).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["id"]] or ""
        assert row["ids"] == judge.encode_ordinary(text) and row["decoded"] == text.encode()


def test_prefix_table_grows_and_takes_edits():
    encoder = byte_pairs._piece_ids(byte_pairs.default_ranks()).encoder
    data = b"unbelievablehousekeeping"
    table = encoder.extend(data[:9], [])
    assert encoder.walk(encoder.extend(data, table)) == encoder.encode(data)
    changed, table = encoder.edit(data, table, 5, 8, b"xyz!")
    assert changed == data[:5] + b"xyz!" + data[8:]
    assert encoder.walk(table) == encoder.encode(changed) and encoder.decode(encoder.walk(table)) == changed


def test_repeated_passages(spark):
    shared = prose(7, 60)
    texts = ODD + [prose(8, 50) + " " + shared + " " + prose(9, 20), shared, prose(10, 34), prose(10, 34), prose(11, 35) + "\n" + prose(11, 35),
                   " ".join(["loop", "the", "loop"] * 30), prose(12, 100) + "  \n kept   as is", *(prose(20 + i, 40) + " " + shared for i in range(20))]
    words = [(text or "").encode().split() for text in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    found = {r["id"]: r for r in passages.remove_repeated_passages(frame(spark, texts)).collect()}
    for number, w in enumerate(words):
        gone = {i + j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(35)}
        row = found[number]
        assert (row["n_words"], row["n_removed"]) == (len(w), len(gone))
        assert row["text"].encode().split() == [x for i, x in enumerate(w) if i not in gone]
        if not gone:
            assert row["text"] == (texts[number] or "")
    assert passages.remove_repeated_passages(frame(spark, [])).count() == 0


def test_benchmark_leaks(spark):
    items = [(i, f"{prose(100 + i, 20 + i)}? {prose(200 + i, 6)}.") for i in range(40)] + [(90, None), (91, ""), (92, "Short one")]
    leak = items[3][1].upper().replace(" ", "\n ")
    half = " ".join(items[5][1].split()[:12])
    texts = ODD + [prose(1, 300) + " " + leak + " " + prose(2, 500), half + " " + prose(3, 90), items[39][1], "a short one here"]
    found = decontamination.find_leaks(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["id"], r["item_id"]) for r in found.collect()) == [(9, 3), (11, 39), (12, 92)]
    assert decontamination.find_leaks(frame(spark, texts), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_benchmark_leaks_with_a_changed_word(spark):
    sizes = [(20, 1), (20, 2), (20, 4), (20, 6), (12, 20), (3, 25), (30, 28)]
    items = [(i, f"{prose(100 + i, question)}? {prose(200 + i, answer)}.") for i, (question, answer) in enumerate(sizes)]
    texts, want = [], []
    for (item, text), (question, answer) in zip(items, sizes, strict=True):
        for place in (question // 2, question + answer // 2):
            words = text.split()
            words[place] = "changed"
            want.append((len(texts), item))
            texts.append(f"{prose(1, 70)} {' '.join(words)} {prose(2, 90)}")
    # A question without its answer is no leak.
    texts += [f"{prose(1, 70)} {text.split('?')[0]}? {prose(2, 90)}" for _, text in items[2:5]]
    found = decontamination.find_leaks(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["id"], r["item_id"]) for r in found.collect()) == want


def test_words_in_order():
    draw = np.random.default_rng(2)
    for _ in range(50):
        part, passage = draw.integers(0, 9, draw.integers(1, 80)), draw.integers(0, 12, draw.integers(0, 90))
        best = np.zeros((len(part) + 1, len(passage) + 1), int)
        for i, a in enumerate(part):
            for j, b in enumerate(passage):
                best[i + 1, j + 1] = best[i, j] + 1 if a == b else max(best[i, j + 1], best[i + 1, j])
        assert decontamination.words_in_order(part, passage) == best[-1, -1]


def test_corpus_rows_with_null_and_repeated_ids(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    item = f"{prose(50, 30)}? {prose(51, 8)}."
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    copied = prose(60, 200)
    rows = [(None, prose(61, 200)), (None, prose(62, 200)), (7, prose(63, 200)), (7, prose(64, 200)), (None, copied), (9, copied), (9, copied),
            (8, copied), (None, f"{prose(65, 100)} {item} {prose(66, 100)}")]
    found = spark.createDataFrame([(i, text, key) for key, (i, text) in enumerate(rows)], "doc_id long, text string, row_key long")
    for number, stage in enumerate([corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_benchmark_leaks]):
        stage(spark, found, scratch).write.parquet(f"{scratch}/{number}")
        found = spark.read.parquet(f"{scratch}/{number}")
    assert sorted(r["row_key"] for r in found.collect()) == [0, 1, 2, 3, 7]
    unnamed = docs.withColumn("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType)).union(docs)
    keyed = corpus_pipeline.keep_known_languages(spark, unnamed, tables)
    assert keyed.select("row_key").distinct().count() == keyed.count() > docs.count()


def test_item_search_finds_all_above_the_threshold():
    index = decontamination.build_indexes([(i, prose(i, 40, 60)) for i in range(300)])[0]
    draw = np.random.default_rng(1)
    for _ in range(200):
        terms = np.unique(draw.integers(0, len(index.terms), draw.integers(1, 300)))
        scores = np.zeros(len(index.ids))
        for term in terms:
            run = slice(index.bounds[term], index.bounds[term + 1])
            scores[index.items[run]] += index.impacts[run]
        assert {item for item, _ in index.search(terms)} == set(np.flatnonzero(scores >= index.threshold).tolist())


def test_licences(spark):
    mit = next(r["text"] for r in licences.known_licences(spark).collect() if r["licence"] == "MIT" and len(r["text"]) > 500)
    texts = ODD + ["Copyright (c) 2020 Some One\n\n" + mit.upper().replace(",", " ,"), "Intro.\nReleased under the MIT licence\nMore.", mit + " and more",
                   "We discuss copyright of 2020 works"]
    found = licences.find_licences(frame(spark, texts), licences.known_licences(spark)).collect()
    assert sorted((r["id"], r["licence"], r["whole_text"], r["line"]) for r in found) == [(9, "MIT", True, None), (10, "MIT", False, 2)]


# Headers of source files as the licences word them, and the headings above the full texts.
HEADERS = {
    "Apache-2.0": '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance with the License.\n',
    "GPL-2.0": """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.""",
    "GPL-3.0": """ * This program is free software: you can redistribute it and/or modify it under
 * the terms of the GNU General Public License as published by the Free Software
 * Foundation, either version 3 of the License, or (at your option) any later version.""",
    "LGPL-2.1": """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.""",
    "LGPL-3.0": """ * This library is free software: you can redistribute it and/or modify it under the terms of the
 * GNU Lesser General Public License as published by the Free Software Foundation, version 3.""",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
    "CC0-1.0": "// SPDX-License-Identifier: CC0-1.0",
    "BSD-3-Clause": "// SPDX-License-Identifier: BSD-3-Clause",
}
TITLES = {
    "Apache-2.0": "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007",
    "MPL-2.0": "Mozilla Public License Version 2.0\n====",
    "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal",
    "BSD-3-Clause": "Copyright 2020 Some One. All rights reserved.",
}


@pytest.fixture(scope="module")
def common_licences(spark):
    """For the full text and the header of each licence, what is found in them."""
    texts = {}
    for name, title in TITLES.items():
        full = files("linkgraph.llm").joinpath("licence_texts", f"{name}.txt").read_text()
        texts[name, "text"] = f"{title}\n\n{full}".replace("University", "Some Company, Inc.")
        texts[name, "header"] = f"#!/bin/sh\n# Copyright 2020 Some One\n#\n{HEADERS[name]}\n\nsome code\n"
    found = licences.find_licences(frame(spark, texts.values()), licences.known_licences(spark)).collect()
    return {key: [(r["licence"], r["whole_text"], r["line"]) for r in found if r["id"] == i and (r["whole_text"] or key[1] == "header")]
            for i, key in enumerate(texts)}


@pytest.mark.parametrize("name", TITLES)
def test_common_licences(common_licences, name):
    assert common_licences[name, "text"] == [(name, True, None)]
    assert common_licences[name, "header"] == [(name, False, 4)]


def test_licence_files_with_headings(spark):
    headings = {"MIT": ["MIT License", "The MIT License (MIT)"], "ISC": ["ISC License"], "BSD-2-Clause": ["BSD 2-Clause License"],
                "BSD-3-Clause": ["BSD 3-Clause License"]}
    cases = [(name, heading) for name, several in headings.items() for heading in several]
    texts = [f"{heading}\n\nCopyright (c) 2020 Some One\n\n" + files("linkgraph.llm").joinpath("licence_texts", f"{name}.txt").read_text()
             for name, heading in cases]
    found = licences.find_licences(frame(spark, texts), licences.known_licences(spark)).where("whole_text").collect()
    assert sorted((r["id"], r["licence"]) for r in found) == [(i, name) for i, (name, _) in enumerate(cases)]


def test_shards(spark):
    rows = spark.range(20000).select((F.col("id") * 7).alias("key"), F.lit("x").alias("id")).union(
        spark.createDataFrame([(None, "n")] * 3 + [(7, "again")] * 50, "key long, id string"))
    found = sharding.numbered_shards(rows, 16, "key", Steps(spark, "test")).toPandas()
    assert len(found) == 20053
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
        assert 1000 < len(shard) < 1500
    moved = found[found["shard"] != found["grown_shard"]]
    assert set(moved["grown_shard"]) == {16} and 900 < len(moved) < 1450
    assert found.groupby("key", dropna=False)["shard"].nunique().max() == 1


def test_languages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language.document_languages(spark, f"{data_dir}/sf0.01").join(docs, "doc_id").where("held_out")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    profiles = language.learn_profiles(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    odd = {r["id"]: r for r in language.identify(frame(spark, ODD), profiles).collect()}
    assert len(odd) == len(ODD) and all(odd[i]["lang"] == "und" and odd[i]["score"] == 0 for i in range(3))
    assert language.identify(frame(spark, ["text"]), {}).first()["score"] == 0


def test_quality(spark, data_dir):
    found = quality.document_quality(spark, f"{data_dir}/sf0.1").join(
        spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.97
    odd = quality.describe(frame(spark, ODD))
    model = quality.learn_discriminant(odd.select("statistics", F.lit(None).cast("int").alias("label")))
    assert [r["score"] for r in quality.score_quality(odd, model).collect()] == pytest.approx([0.5] * len(ODD))


def test_registered_digests(spark, scratch):
    frame(spark, ODD).select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    rows = {r["doc_id"]: r for r in byte_pairs.tokenized_documents(spark, scratch).collect()}
    kept = {r["doc_id"]: r for r in passages.documents_without_repeats(spark, scratch).collect()}
    for number, text in enumerate(ODD):
        assert rows[number]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
        assert kept[number]["kept_sha256"] == hashlib.sha256(b" ".join((text or "").encode().split())).hexdigest()
    assert rows[0]["n_tokens"] == 0 and os.environ["TOKENIZER_DIR"]
