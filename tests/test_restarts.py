"""Stopped runs go on where they stopped, and hard inputs do not fail a job."""

import pytest

from linkgraph.functions.text import element_text
from linkgraph.operators import pagerank
from linkgraph.operators.pagerank import pagerank_converged
from linkgraph.plans.adjacency import converged_run
from linkgraph.plans.edges import edge_cleaning_report
from linkgraph.plans.ranks import top_prior_ranks
from linkgraph.session import read_marker, write_marker
from tests.helpers import adjacency_frame, dump_frame, normalized, rank_frame, relation_frame

LINES = ["1,1,2,3", "2,1,3", "3,1,1", "4,1,1,1", "5,1", "bad"]


def _pairs(ranks):
    return sorted((r["id"], round(r["rank"], 9)) for r in ranks.collect())


def test_interrupted_ranking_continues(spark, scratch, monkeypatch):
    adjacency_frame(spark, LINES).write.parquet(f"{scratch}/adjacency_lines.parquet")
    whole = converged_run(spark, scratch)
    real, calls = pagerank.write_marker, []

    def stopping(session, path, text=""):
        calls.append(path)
        if len(calls) == 4:
            raise KeyboardInterrupt
        real(session, path, text)

    folder = f"{scratch}/run"
    monkeypatch.setattr(pagerank, "write_marker", stopping)
    with pytest.raises(KeyboardInterrupt):
        converged_run(spark, scratch, run=folder)
    monkeypatch.setattr(pagerank, "write_marker", real)
    # An empty record, as a stop within a plain file write would leave it.
    real(spark, f"{folder}/ranking/state/00002.json", "")
    for _ in range(2):
        again = converged_run(spark, scratch, run=folder)
        assert _pairs(again.ranks) == _pairs(whole.ranks)
        assert normalized(again.trace.collect()) == normalized(whole.trace.collect())


def test_marker_is_replaced_whole(spark, scratch):
    for text in ("one", "two"):
        write_marker(spark, f"{scratch}/marker", text)
        assert read_marker(spark, f"{scratch}/marker") == text


def test_empty_adjacency_leaves_a_finished_run(spark, scratch):
    empty = spark.createDataFrame([], "src long, dsts array<long>")
    assert pagerank_converged(empty, f"{scratch}/run").ranks.count() == 0
    assert pagerank_converged(empty, f"{scratch}/run").ranks.count() == 0


@pytest.mark.parametrize("markup,text", [
    ("a&#1114112;b", "a�b"), ("a&#x110000;b", "a�b"), ("&#1114111;", "\U0010ffff"), ("x&hyphen;y", "x‐y"),
    ("&lsqb;1&rsqb;", "[1]"), ("&amp;hyphen;", "&hyphen;"), ("&AMP;lt;", "&lt;"), ("&apos;&quot;&unknown; & b", "'\"&unknown; & b")])
def test_character_references(spark, markup, text):
    assert spark.createDataFrame([(markup,)], "m string").select(element_text("m")).first()[0] == text


def test_edge_report_judges_stored_targets(spark, scratch):
    relation_frame(spark, ["A\t", "A", "A\tA", "A\tB", "A\t\tX"]).write.parquet(f"{scratch}/relation_lines.parquet")
    found = {r["outcome"]: r["lines"] for r in edge_cleaning_report(spark, scratch).collect()}
    assert found == {"empty_target": 2, "missing_target": 1, "self_loop": 1, "kept": 1}


def test_small_prior_ranks_keep_their_order(spark, scratch):
    rank_frame(spark, ["1,1.0E-10", "2,3.0E-10"]).write.parquet(f"{scratch}/rank_lines.parquet")
    dump_frame(spark, ["1\tB\td\t<a/>", "2\tA\td\t<a/>"]).write.parquet(f"{scratch}/article_dump.parquet")
    assert [r["id"] for r in top_prior_ranks(spark, scratch).collect()] == [2, 1]
