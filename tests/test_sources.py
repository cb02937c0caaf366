from pyspark.sql import functions as F

from linkgraph.sources.adjacency import classify_adjacency_lines, load_adjacency
from linkgraph.sources.dump import classify_dump_lines, load_article_dump
from linkgraph.sources.edges import load_title_edges
from linkgraph.sources.ranks import load_rank_lines, latest_rank_per_id

from tests.helpers import adjacency_frame, dump_frame, rank_frame, relation_frame


def test_dump_lines_are_classified(spark):
    # Malformed and odd dump lines made up for the test.
    lines = ["", "7", "7\tTitle", "7\tTitle\tdate", "page_id\ttitle\tdate\txml", "007\tSeven\td\t<x/>",
             " 8\tEight\td\t<x/>", "9\tNine\td\t<article><target>cut", "10\tTen\t\t<x/>\textra\t",
             "11\tEleven\td\t<x/>\t\t", "99999999999999999999\tBig\td\t<x/>", "-3\tNeg\td\t<x/>"]
    got = {r.line_id: r.reason for r in classify_dump_lines(dump_frame(spark, lines)).collect()}
    assert got == {1: "empty", 2: "too_few_fields", 3: "too_few_fields", 4: "too_few_fields",
                   5: "bad_page_id", 6: None, 7: "bad_page_id", 8: None, 9: None, 10: None,
                   11: "bad_page_id", 12: None}
    good = {r.line_id: (r.page_id, r.title, r.xml) for r in load_article_dump(dump_frame(spark, lines)).collect()}
    assert good[6] == (7, "Seven", "<x/>")
    assert good[8] == (9, "Nine", "<article><target>cut")
    assert good[9] == (10, "Ten", "<x/>")
    assert good[12] == (-3, "Neg", "<x/>")


def test_adjacency_reader_cases(spark):
    # Well-formed and deliberately malformed adjacency lines, made up for the test.
    lines = ["1,1,2,", "1,99,2", "1,,2", "1,1,", "", "1", "1,", "x,1,2", "1,1,,2", "3,1,4,4,3", "5,1,6\r", "6,1.0,7"]
    classified = {r.line_id: (r.outcome, r.src, r.dsts) for r in
                  classify_adjacency_lines(adjacency_frame(spark, lines)).collect()}
    assert classified[1] == ("loaded", 1, [2])
    assert classified[2] == ("loaded", 1, [2])
    assert classified[3] == ("loaded", 1, [2])
    assert classified[4] == ("loaded", 1, [])
    assert classified[5][0] == "empty"
    for i in (6, 7, 8, 9, 11):
        assert classified[i][0] == "malformed", i
    assert classified[10] == ("loaded", 3, [4, 4, 3])
    assert classified[12] == ("loaded", 6, [7])
    assert load_adjacency(adjacency_frame(spark, lines)).count() == 6


def test_rank_reader_cases(spark):
    # Rank lines made up for the test, including a header and broken ranks.
    lines = ["10,1.5", "20,0.5,extra", "(30,2.0)", "id,rank", "", "40,abc", "50", "((60,4.5E-4))", "20,0.7"]
    got = {r.line_id: (r.id, r.rank) for r in load_rank_lines(rank_frame(spark, lines)).collect()}
    assert got == {1: (10, 1.5), 2: (20, 0.5), 3: (30, 2.0), 8: (60, 4.5e-4), 9: (20, 0.7)}
    latest = {r.id: r.rank for r in latest_rank_per_id(load_rank_lines(rank_frame(spark, lines))).collect()}
    assert latest[20] == 0.7


def test_title_edge_reader_keeps_every_line(spark):
    # Edge lines made up for the test, with missing and empty fields.
    lines = ["A\tB", "A\t", "A", "", "\tB", "A\tC\textra", "A\t\tX", "\t"]
    got = [(r.src, r.dst) for r in load_title_edges(relation_frame(spark, lines)).orderBy("line_id").collect()]
    assert got == [("A", "B"), ("A", None), ("A", None), ("", None), ("", "B"), ("A", "C"), ("A", ""), ("", None)]


def test_strict_loads_fail_on_malformed_lines(spark):
    import pytest

    from linkgraph.sources import MalformedLinesError, require_well_formed
    # Lines made up for the test: one good dump line and one broken one.
    good = classify_dump_lines(dump_frame(spark, ["1\tA\td\t<a/>"]))
    require_well_formed(good)
    with pytest.raises(MalformedLinesError):
        require_well_formed(classify_dump_lines(dump_frame(spark, ["1\tA\td\t<a/>", "x\tB"])))
    adj = classify_adjacency_lines(adjacency_frame(spark, ["1,1,2", "", "1,1,,2"]))
    with pytest.raises(MalformedLinesError):
        require_well_formed(adj)
