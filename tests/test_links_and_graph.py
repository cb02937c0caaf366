from pyspark.sql import functions as F

from linkgraph.operators.articles import current_articles, dictionary_conflicts, merge_latest, title_dictionary
from linkgraph.operators.graph import complete_vertices, encode_title_adjacency, hashed_lines
from linkgraph.operators.links import clean_title_edges, title_adjacency, title_edges, with_raw_links
from linkgraph.plans.graph import rank_article_frame, top_pages
from linkgraph.sources.dump import load_article_dump
from linkgraph.sources.edges import load_title_edges

from tests.helpers import ARTICLES, dump_frame, relation_frame


def _articles(spark, lines=ARTICLES):
    return load_article_dump(dump_frame(spark, lines))


def test_raw_edges_and_cleaning(spark):
    edges = title_edges(_articles(spark))
    assert edges.count() == 10
    cleaned = clean_title_edges(edges)
    assert cleaned.count() == 7
    assert clean_title_edges(cleaned).count() == 7


def test_title_adjacency_removes_self_links(spark):
    got = {r.src: r.dsts for r in title_adjacency(_articles(spark)).collect()}
    assert got == {"Alpha": ["Beta", "Beta", "New York"], "Beta": ["newyork", "Nowhere"], "Solo": [],
                   "R&D": ["", "Paris, Texas"], "Paris, Texas": ["R&amp;D"]}


def test_encoding_resolves_exact_titles(spark):
    got = {r.src: r.dsts for r in encode_title_adjacency(with_raw_links(current_articles(_articles(spark)))).collect()}
    assert got == {10: [20, 20, 30], 20: [], 40: [], 50: [60], 60: []}


def test_encoding_takes_lowest_page_id_for_shared_title(spark):
    lines = ["5\tTwin\tx\t<a/>", "3\tTwin\tx\t<a/>", "1\tHub\tx\t<a><target>Twin</target><target>Hub</target></a>"]
    got = {r.src: r.dsts for r in encode_title_adjacency(with_raw_links(current_articles(_articles(spark, lines)))).collect()}
    assert got == {1: [3]}


def test_static_ranking_of_the_article_fixture(spark):
    ranks = rank_article_frame(_articles(spark)).ranks
    got = [(r.id, round(r.rank, 6), r.title) for r in top_pages(ranks).collect()]
    assert got == [(3536095, 2.02799, "Solo"), (1846315375, 1.408503, "New York"), (92909918, 0.912913, "Alpha"),
                   (3020272, 0.86084, "Beta"), (2132090822, 0.799789, None),
                   (1791696696, 0.677687, "Paris, Texas"), (0, 0.677687, None), (110832, 0.634592, "R&D")]
    assert round(sum(r.rank for r in ranks.collect()), 9) == 8


def test_vertices_and_hashed_edges(spark):
    lines = hashed_lines(_articles(spark))
    vertices = {r.id: r.title for r in complete_vertices(lines).collect()}
    assert len(vertices) == 8 and vertices[0] is None and vertices[1846315375] == "New York"
    assert lines.select(F.explode("dsts")).count() == 12


def test_current_articles_and_dictionary_conflicts(spark):
    lines = ARTICLES + ["20\tBeta II\tx\t<a/>", "20\tBeta\tx\t<a/>"]
    arts = _articles(spark, lines)
    titles = {r.page_id: r.title for r in title_dictionary(arts).collect()}
    assert titles[20] == "Beta" and titles[10] == "Alpha"
    conflicts = [(r.page_id, r.titles, r.current_title, r.lines) for r in dictionary_conflicts(arts).collect()]
    assert conflicts == [(20, ["Beta", "Beta II"], "Beta", 3)]


def test_merge_is_order_independent_and_replay_safe(spark):
    lines = ARTICLES + ["20\tBeta II\tx\t<a/>"]
    arts = _articles(spark, lines).select("page_id", "dump_file", "line_no", "line_id", "title", "xml", "fetched_at")
    late, early = arts.filter("line_id > 3"), arts.filter("line_id <= 3")
    once = merge_latest(None, arts)
    stepwise = merge_latest(merge_latest(merge_latest(None, late), early), late)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, stepwise.collect()))
    assert {r.page_id: r.title for r in once.collect()}[20] == "Beta II"


def test_edge_cleaning_law(spark):
    # Edge lines made up for the test, including empty and malformed ones.
    lines = ["A\tB", "A\tB", "A\tA", "A\ta", "A\t", "A", "", "\tB", "A\tC\textra", "A\t\tX", "\t", "B\tB \r"]
    cleaned = clean_title_edges(load_title_edges(relation_frame(spark, lines)))
    got = sorted((r.src, r.dst) for r in cleaned.collect())
    assert got == sorted([("A", "B"), ("A", "B"), ("A", "a"), ("", "B"), ("A", "C"), ("B", "B \r")])


def test_static_ranking_with_wide_ids(spark):
    from linkgraph.functions.text import title_id64
    # Two titles made up for the test whose 32-bit ids collide.
    lines = ["1\tan\tx\t<a><target>c0</target></a>", "2\tc0\tx\t<a><target>an</target></a>"]
    narrow = rank_article_frame(_articles(spark, lines)).ranks.collect()
    wide = rank_article_frame(_articles(spark, lines), vertex_id=title_id64).ranks.collect()
    assert len(narrow) == 1 and len(wide) == 2
    assert abs(sum(r.rank for r in wide) - 2) < 1e-9
