"""A dump with a hub that receives over a third of all links and a page with a third of all lines."""

from __future__ import annotations

import pytest

from linkgraph.plans import graph

from tests.helpers import dump_frame, normalized, write_tables
from tests.test_brute_force import Model, title_id


def _skewed_lines() -> list[str]:
    # Made up for the test: 60 pages, every page links the hub several times,
    # and page 1 comes back as 40 revisions.
    lines = []
    for p in range(1, 61):
        links = "".join(f"<target>Hub</target><target>Page {(p * 7 + k) % 60 + 1}</target>" for k in range(3))
        lines.append(f"{p}\tPage {p}\td\t<article>{links}<target>hub</target></article>")
    for r in range(40):
        lines.append(f"1\tPage 1\td\t<article><target>Hub</target><target>Page {r % 60 + 1}</target></article>")
    lines.append("1000\tHub\td\t<article><target>Page 1</target></article>")
    return lines


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skew"))
    lines = _skewed_lines()
    write_tables(folder, article_dump=dump_frame(spark, lines))
    return folder, Model(folder)


def test_hub_counts_and_ranks(spark, skewed):
    folder, m = skewed
    counts = {r.id: r.links_in for r in graph.in_link_counts(spark, folder).collect()}
    hub = title_id("Hub")
    assert counts[hub] * 3 > sum(counts.values())
    ranks = m.static_ranks()
    got = {r.id: r.rank for r in graph.static_pagerank(spark, folder).collect()}
    assert normalized(list(got.items())) == normalized(list(ranks.items()))
