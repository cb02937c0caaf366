"""Components, regions and click distances against plain graph searches."""

import random
from collections import deque

import pytest

from linkgraph.operators.components import strong_components
from linkgraph.plans.common import stored
from linkgraph.plans.structure import click_distances, click_table, link_graph_structure, link_regions
from linkgraph.sources.adjacency import load_adjacency
from linkgraph.tables import read_table


def walk(start, after):
    """Clicks from any page of `start` to each page it reaches."""
    clicks, queue = dict.fromkeys(start, 0), deque(start)
    while queue:
        page = queue.popleft()
        for other in after.get(page, ()):
            if other not in clicks:
                clicks[other] = clicks[page] + 1
                queue.append(other)
    return clicks


def neighbours(links):
    after, before = {}, {}
    for src, dst in links:
        after.setdefault(src, set()).add(dst)
        before.setdefault(dst, set()).add(src)
    return after, before


def plain_regions(pages, links):
    after, before = neighbours(links)
    component = {}
    for page in sorted(pages):
        if page not in component:
            component |= dict.fromkeys((walk([page], after).keys() & walk([page], before).keys()) - component.keys(), page)
    sizes = {}
    for root in component.values():
        sizes[root] = sizes.get(root, 0) + 1
    core = min(sizes, key=lambda root: (-sizes[root], root)) if sizes else None
    inside = [page for page, root in component.items() if root == core]
    any_way = {page: after.get(page, set()) | before.get(page, set()) for page in pages}
    regions = [("core", set(inside)), ("in", walk(inside, before)), ("out", walk(inside, after)), ("attached", walk(inside, any_way)), ("apart", pages)]
    return {page: (root, sizes[root], next(name for name, found in regions if page in found)) for page, root in component.items()}


def made_graphs():
    """Link lists made up for the tests: a long path, a circle with tails, random sparse and dense links, and single pages."""
    draw = random.Random(8)
    path = [(i, i + 1) for i in range(2000)]
    circle = [(i, (i + 1) % 900) for i in range(900)] + [(5, 1000), (1000, 1001), (2000, 2001), (2001, 7), (2000, 2002), (3000, 3001)]
    sparse = [(draw.randrange(700), draw.randrange(700)) for _ in range(900)]
    # Two dense parts with one link between them, so that thinning out alone leaves both.
    dense = [(draw.randrange(40) + part, draw.randrange(40) + part) for part in (0, 100) for _ in range(240)] + [(3, 104), (200, 200)]
    return {"path": path, "circle": circle, "sparse": sparse, "dense": dense}


@pytest.mark.parametrize("name", ["path", "circle", "sparse", "dense"])
def test_regions_of_made_graphs(spark, scratch, name):
    links = made_graphs()[name]
    pages = {page for link in links for page in link}
    table = spark.createDataFrame(links, "src long, dst long")
    ids = spark.createDataFrame([(page,) for page in pages], "id long")
    found = link_regions(table, ids, lambda step, df: stored(df, f"{scratch}/{step}"))
    if name == "path":
        # Every page is a component of its own; comparing it page by page would take the plain search too long.
        assert found.where("component <> id or component_pages <> 1 or region <> if(id = 0, 'core', 'out')").isEmpty() and found.count() == 2001
    else:
        assert {row[0]: tuple(row)[1:] for row in found.collect()} == plain_regions(pages, links)


def test_a_long_way_does_not_thin_out_a_dense_part(spark, scratch):
    draw = random.Random(5)
    # Made up for the test: a dense part, pages that only link into it, and a way of twenty clicks that leads there.
    links = [(draw.randrange(200), draw.randrange(200)) for _ in range(2000)] + [(page, draw.randrange(200)) for page in range(1000, 2000) for _ in range(3)]
    links += [(i + 1, i) for i in range(3000, 3020)] + [(3000, 3)]
    pages = {page for link in links for page in link}

    def keep(step, df):
        table = stored(df, f"{scratch}/{step}")
        assert not step.startswith("thin-") or table.count() < 100
        return table

    found = strong_components(spark.createDataFrame([(page,) for page in pages], "id long"), spark.createDataFrame(links, "src long, dst long"), keep)
    assert {row[0]: tuple(row)[1:] for row in found.collect()} == {page: row[:2] for page, row in plain_regions(pages, links).items()}


def test_regions_of_the_adjacency(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    rows = load_adjacency(read_table(spark, tables, "adjacency_lines")).select("src", "dsts").collect()
    links = [(row["src"], dst) for row in rows for dst in row["dsts"]]
    pages = {page for link in links for page in link} | {row["src"] for row in rows}
    found = {row["id"]: (row["component"], row["component_pages"], row["region"]) for row in link_graph_structure(spark, tables).collect()}
    assert found == plain_regions(pages, links)


def test_clicks_along_a_long_path(spark, scratch):
    links = [(i, i + 1) for i in range(2500)] + [(0, 2), (700, 1500), (2600, 5), (40, 40), (9, 3)]
    after, before = neighbours(links)
    clicks = walk([0], after)
    pages = spark.range(2700).select("id")
    found = click_table(pages, spark.createDataFrame(links, "src long, dst long"), 0, lambda step, df: stored(df, f"{scratch}/{step}")).collect()
    for row in found:
        last = [page for page in before.get(row["id"], ()) if clicks.get(page) == clicks.get(row["id"], -1) - 1]
        assert (row["clicks"], row["via"]) == (clicks.get(row["id"]), min(last, default=None))
    assert len(found) == 2700


def test_clicks_from_the_most_linked_article(spark, data_dir):
    rows = {row["page_id"]: row for row in click_distances(spark, f"{data_dir}/sf0.001").collect()}
    start = [page for page, row in rows.items() if row["clicks"] == 0]
    assert len(start) == 1 and rows[start[0]]["via"] is None and sum(row["clicks"] is not None for row in rows.values()) > 10
    for row in rows.values():
        if row["clicks"]:
            assert rows[row["via"]]["clicks"] == row["clicks"] - 1
        else:
            assert row["via"] is None
