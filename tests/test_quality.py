"""Quality reports checked against a brute-force count on small dumps."""

from __future__ import annotations

import os
import re

from linkgraph.plans import graph
from linkgraph.plans.quality import link_resolution_report

from tests.helpers import dump_frame, write_tables

RAW = re.compile("<target>([^\n\r\x85\u2028\u2029]*?)</target>")

# A small dump made up for the test, with a malformed last line.
DUMP = [
    "1\tHub Page\td\t<a><target>Hub Page</target><target>Other</target></a>",
    "2\tOther\td\t<a><target>hub page</target><target>HubPage</target><target></target><target>Nowhere</target></a>",
    "3\tThird\td\t<a><target>Hub Page</target><target>Hub Page</target><TARGET>Other</TARGET></a>",
    "3\tThird\td\t<a><target>Hub Page</target><target>Hub  Page</target></a>",
    "4\t\td\t<a><target></target><target>Third</target></a>",
    "bad\tline",
]


def _brute(lines):
    current = {}
    for line in lines:
        f = line.rstrip("\t").split("\t")
        if len(f) < 4 or not re.fullmatch(r"[+-]?[0-9]+", f[0]):
            continue
        current[int(f[0])] = (f[1], f[3])
    titles = {t for t, _ in current.values()}
    forms = {t.lower().replace(" ", "") for t in titles}
    counts = {}
    for page, (title, xml) in current.items():
        for link in RAW.findall(xml):
            if link == title:
                kind = "self_link"
            elif link in titles:
                kind = "exact"
            elif link == "":
                kind = "empty"
            elif link.lower().replace(" ", "") in forms:
                kind = "normalized_only"
            else:
                kind = "unresolved"
            n, pages = counts.get(kind, (0, set()))
            counts[kind] = (n + 1, pages | {page})
    kinds = ("self_link", "exact", "normalized_only", "empty", "unresolved")
    return sorted((k, counts.get(k, (0, set()))[0], len(counts.get(k, (0, set()))[1])) for k in kinds)


def test_link_resolution_matches_brute_force(spark, scratch):
    tables = write_tables(scratch, article_dump=dump_frame(spark, DUMP))
    got = sorted(tuple(r) for r in link_resolution_report(spark, tables).collect())
    assert got == _brute(DUMP)
    assert dict((k, n) for k, n, _ in got)["self_link"] == 2


def test_most_linked_estimates_stay_within_their_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    exact = {r["id"]: r["links_in"] for r in graph.in_link_counts(spark, folder).collect()}
    found = {r["id"]: r["links_in"] for r in graph.approx_top_linked_pages(spark, folder).collect()}
    slack = 0.001 * sum(exact.values())
    assert all(abs(exact[i] - n) <= slack for i, n in found.items())
    last = sorted(exact.values(), reverse=True)[:100][-1]
    assert {i for i, n in exact.items() if n > last + slack} <= found.keys()
