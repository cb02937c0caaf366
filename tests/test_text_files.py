"""Text files written by the sinks read back into the same rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from linkgraph.operators.links import clean_title_edges
from linkgraph.sources.adjacency import load_adjacency
from linkgraph.sources.dump import classify_dump_lines
from linkgraph.sources.edges import load_title_edges
from linkgraph.sources.ranks import load_rank_lines
from linkgraph.sources.sinks import adjacency_line, edge_line, rank_line, write_lines
from linkgraph.sources.text_files import (
    adjacency_lines_from_text, article_dump_from_text, rank_lines_from_text, read_text_lines,
    relation_lines_from_text)
from linkgraph.tables import read_table

from tests.helpers import ARTICLES


def test_line_numbers_are_exact_across_splits(spark, scratch):
    folder = os.path.join(scratch, "text")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        for i in range(1, 20001):
            f.write(f"line {i} " + "x" * (i % 50) + "\n")
    with open(os.path.join(folder, "b.txt"), "w", encoding="utf-8") as f:
        f.write("first\r\n\nthird\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = read_text_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    a = sorted((r.line_no, r.line) for r in rows if r.file == "a.txt")
    assert [n for n, _ in a] == list(range(1, 20001))
    assert all(line.startswith(f"line {n} ") for n, line in a)
    b = sorted((r.line_no, r.line) for r in rows if r.file == "b.txt")
    assert b == [(1, "first\r"), (2, ""), (3, "third")]
    assert len({r.line_id for r in rows}) == len(rows)


def test_numbering_does_not_shuffle_the_lines(spark, scratch):
    with open(os.path.join(scratch, "a.txt"), "w", encoding="utf-8") as f:
        f.write("first\nsecond\n")
    # Without a broadcast by size, as for files too large for one.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = read_text_lines(spark, scratch)
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted((row.line_no, row.line) for row in lines.collect()) == [(1, "first"), (2, "second")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_dump_text_round_trip(spark, scratch):
    # The fixture articles plus an empty and a malformed line, made up for the test.
    path = os.path.join(scratch, "articles.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(ARTICLES + ["", "bad line"]) + "\n")
    classified = classify_dump_lines(article_dump_from_text(spark, path))
    assert classified.filter("reason IS NULL").count() == 6
    assert {r.reason for r in classified.filter("reason IS NOT NULL").collect()} == {"empty", "too_few_fields"}


def test_sink_lines_read_back(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    adjacency = load_adjacency(read_table(spark, tables, "adjacency_lines")).select("src", "dsts")
    write_lines(adjacency, adjacency_line(), f"{scratch}/adj")
    again = load_adjacency(adjacency_lines_from_text(spark, f"{scratch}/adj")).select("src", "dsts")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, adjacency.collect()))

    edges = clean_title_edges(load_title_edges(read_table(spark, tables, "relation_lines")))
    write_lines(edges, edge_line(), f"{scratch}/edges")
    back = clean_title_edges(load_title_edges(relation_lines_from_text(spark, f"{scratch}/edges")))
    assert sorted(map(tuple, back.select("src", "dst").collect())) == \
        sorted(map(tuple, edges.select("src", "dst").collect()))

    ranks = load_rank_lines(read_table(spark, tables, "rank_lines")).select("id", "rank")
    write_lines(ranks, rank_line(), f"{scratch}/ranks")
    parsed = load_rank_lines(rank_lines_from_text(spark, f"{scratch}/ranks")).select("id", "rank")
    assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, ranks.collect()))
    assert parsed.filter(F.col("rank").isNull()).count() == 0
