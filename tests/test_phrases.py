"""The search index, link texts, related pages and revisions against plain-Python versions."""

import html
import os
import re
from collections import Counter, defaultdict
from functools import cache

import pytest
import regex

from linkgraph.operators.similarity import related_pages
from linkgraph.plans import numeric, structure
from linkgraph.plans.common import stored
from linkgraph.sources.adjacency import load_adjacency
from linkgraph.tables import read_table
from tests.test_brute_force import Model

FOLDERS = ["sf0.001", "odd"]


@cache
def model(folder):
    return Model(os.path.join(os.environ["TEST_DATA_DIR"], folder))


def plain_words(text):
    return regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text.lower())


def plain_related(links):
    linkers = defaultdict(set)
    for src, dst in links:
        if src != dst:
            linkers[dst].add(src)
    found = set()
    for page, own in linkers.items():
        near = [(-len(own & others) / len(own | others), other, len(own & others)) for other, others in linkers.items() if other != page and own & others]
        found |= {(page, other, shared, -less) for less, other, shared in sorted(near)[:10]}
    return found


def test_related_pages(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    rows = load_adjacency(read_table(spark, tables, "adjacency_lines")).select("src", "dsts").collect()
    found = {tuple(row) for row in structure.related_pages(spark, tables).collect()}
    assert found == plain_related([(row["src"], dst) for row in rows for dst in row["dsts"]])
    # Made up: one page lists 1,200 others, of which every third is also on a list of its own kind.
    links = [(0, page) for page in range(1, 1200)] + [(2000 + page % 7, page) for page in range(0, 1200, 3)] + [(5, 5), (0, 7)]
    table = spark.createDataFrame(links, "src long, dst long")
    found = {tuple(row) for row in related_pages(table, lambda step, df: stored(df, f"{scratch}/{step}")).collect()}
    assert found == plain_related(links)


@pytest.mark.parametrize("folder", FOLDERS)
def test_revision_link_changes(spark, data_dir, folder):
    first = {}
    for line in model(folder).lines:
        first.setdefault(line["page_id"], line)

    def counted(lines):
        pages = {}
        for page, line in lines.items():
            pages[line["title"]] = min(page, pages.get(line["title"], page))
        return Counter((page, pages[link]) for page, line in lines.items() for link in line["raw"] if link != line["title"] and link in pages)

    before, after = counted(first), counted(model(folder).current)
    found = {(row["src"], row["dst"]): (row["links_before"], row["links_after"]) for row in numeric.revision_link_changes(spark, f"{data_dir}/{folder}").collect()}
    assert found == {pair: (before[pair], after[pair]) for pair in before | after if before[pair] != after[pair]}
