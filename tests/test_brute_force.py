"""Jobs over decoded links and title ids checked against a plain-Python model of the dump.

The model parses the dump lines, extracts links with the same rules and ranks
with dictionaries, one line at a time; it is only fit for small tables.
"""

from __future__ import annotations

import html
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from linkgraph.plans import graph, quality

from tests.helpers import normalized, spark_rows

DECODED = re.compile(r"<target(?:[ \t\n\x0b\f\r][^>]*?)?(?:/>|>(.*?)</target[ \t\n\x0b\f\r]*>)",
                     re.IGNORECASE | re.DOTALL)
RAW = re.compile("<target>([^\n\r\x85\u2028\u2029]*?)</target>")
SPACES = re.compile("[ \t\n\f\r\xa0]+")


def title_id(text: str) -> int:
    h = 0
    data = text.lower().replace(" ", "").encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % 2 ** 32
    return h - 2 ** 32 if h >= 2 ** 31 else h


def element_text(markup: str) -> str:
    text = re.sub("<[^>]*>", "", markup).replace("&apos;", "&#39;")
    return SPACES.sub(" ", html.unescape(text)).strip(" ")


def decoded(xml: str) -> list[str]:
    return [element_text(m.group(1) or "") for m in DECODED.finditer(xml.replace("\\n", "\n"))]


class Model:
    def __init__(self, folder: str):
        table = pq.read_table(os.path.join(folder, "article_dump.parquet")).to_pylist()
        self.lines = []
        for row in sorted(table, key=lambda r: (r["dump_file"], r["line_no"])):
            fields = row["line"].split("\t")
            while fields and fields[-1] == "":
                fields.pop()
            if len(fields) < 4 or not re.fullmatch(r"[+-]?[0-9]+", fields[0]):
                continue
            page = int(fields[0])
            if not -2 ** 63 <= page < 2 ** 63:
                continue
            self.lines.append({"line_id": row["line_id"], "page_id": page, "title": fields[1],
                               "xml": fields[3], "links": decoded(fields[3]), "raw": RAW.findall(fields[3])})
        self.current = {}
        for line in self.lines:
            self.current[line["page_id"]] = line

    def vertices(self) -> dict:
        titles: dict = {}
        for line in self.lines:
            tid = title_id(line["title"])
            titles[tid] = min(titles.get(tid, line["title"]), line["title"])
        for line in self.lines:
            for link in line["links"]:
                titles.setdefault(title_id(link), None)
        return titles

    def static_ranks(self, rounds: int = 2) -> dict:
        verts = self.vertices()
        out = defaultdict(list)
        for line in self.lines:
            out[title_id(line["title"])].extend(title_id(t) for t in line["links"])
        ranks = {v: 1.0 for v in verts}
        for _ in range(rounds):
            passed = defaultdict(float)
            for src, dsts in out.items():
                for d in dsts:
                    passed[d] += ranks[src] / len(dsts)
            ranks = {v: 0.15 + 0.85 * passed.get(v, 0.0) for v in verts}
        scale = len(verts) / sum(ranks.values())
        return {v: r * scale for v, r in ranks.items()}


SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, Model(folder)


def _same(df, rows, digits=6):
    assert normalized(spark_rows(df), digits) == normalized(rows, digits)


def test_edges_vertices_and_in_links(spark, case):
    folder, m = case
    edges = [(x["line_id"], i, title_id(x["title"]), title_id(t)) for x in m.lines for i, t in enumerate(x["links"])]
    _same(graph.hashed_link_edges(spark, folder), edges)
    verts = m.vertices()
    _same(graph.complete_vertices(spark, folder), list(verts.items()))
    links_in = Counter(e[3] for e in edges)
    sources = defaultdict(set)
    for e in edges:
        if e[2] != e[3]:
            sources[e[3]].add(e[2])
    rows = [(v, n, len(sources[v]), verts[v]) for v, n in links_in.items()]
    _same(graph.in_link_counts(spark, folder), rows)
    top = sorted(rows, key=lambda r: (-r[1], r[0]))[:100]
    _same(graph.most_linked_pages(spark, folder), [(r[0], r[3], r[1], r[2]) for r in top])
    est = graph.approx_distinct_link_targets(spark, folder).first().targets
    assert abs(est - len(links_in)) <= 0.05 * len(links_in)


def test_static_ranks_and_top_lists(spark, case):
    folder, m = case
    verts = m.vertices()
    ranks = m.static_ranks()
    _same(graph.static_pagerank(spark, folder), [(v, r, verts[v]) for v, r in ranks.items()])
    by_id = sorted(ranks, reverse=True)[:100]
    _same(graph.rank_articles_top_by_id(spark, folder), [(v, ranks[v], verts[v]) for v in by_id])
    got = graph.rank_articles_top(spark, folder).collect()
    assert len(got) == min(100, len(ranks))
    floor = sorted(ranks.values(), reverse=True)[len(got) - 1]
    assert all(abs(r.rank - ranks[r.id]) < 1e-9 for r in got)
    assert all(r.rank >= floor - 1e-9 for r in got)


def test_current_article_reports(spark, case):
    folder, m = case
    cur = m.current.values()
    titles = {x["title"] for x in cur}
    forms = {x["title"].lower().replace(" ", "") for x in cur}
    tids = {title_id(x["title"]) for x in cur}
    _same(graph.dangling_articles(spark, folder), [(x["page_id"], x["title"]) for x in cur if not x["links"]])
    _same(graph.repeated_links_per_article(spark, folder),
          [(x["page_id"], t, n) for x in cur for t, n in Counter(x["links"]).items() if n >= 2])
    _same(graph.self_linking_articles(spark, folder),
          [(x["page_id"], x["title"], sum(t == x["title"] for t in x["raw"]),
            sum(title_id(t) == title_id(x["title"]) for t in x["links"])) for x in cur
           if any(t == x["title"] for t in x["raw"]) or any(title_id(t) == title_id(x["title"]) for t in x["links"])])
    stats = []
    for x in cur:
        ids = [title_id(t) for t in x["links"]]
        stats.append((x["page_id"], x["title"], len(x["raw"]), len(x["links"]), len(set(ids)),
                      sum(t == "" for t in x["links"]), sum(i not in tids for i in ids)))
    _same(graph.article_link_stats(spark, folder), stats)
    linkers = defaultdict(set)
    for x in cur:
        for t in x["links"]:
            linkers[title_id(t)].add(x["page_id"])
    _same(graph.orphan_articles(spark, folder),
          [(x["page_id"], x["title"], title_id(x["title"])) for x in cur
           if not (linkers[title_id(x["title"])] - {x["page_id"]})])
    occ = Counter(t for x in cur for t in x["links"])
    by_form = defaultdict(set)
    for t in titles:
        by_form[t.lower().replace(" ", "")].add(t)
    _same(graph.case_variant_links(spark, folder),
          [(t, t.lower().replace(" ", ""), n, sorted(by_form[t.lower().replace(" ", "")]))
           for t, n in occ.items() if t not in titles and t.lower().replace(" ", "") in by_form])
    unresolved = defaultdict(lambda: [0, set(), None])
    for x in cur:
        for t in x["links"]:
            f = t.lower().replace(" ", "")
            if f not in forms:
                u = unresolved[f]
                u[0] += 1
                u[1].add(x["page_id"])
                u[2] = t if u[2] is None else min(u[2], t)
    _same(graph.unresolved_link_targets(spark, folder), [(f, u[0], len(u[1]), u[2]) for f, u in unresolved.items()])
    pairs = Counter()
    for x in cur:
        for t in x["links"]:
            a, b = title_id(x["title"]), title_id(t)
            if a != b:
                pairs[(a, b)] += 1
    recip = [(a, b, n, pairs[(b, a)]) for (a, b), n in pairs.items() if a < b and (b, a) in pairs]
    _same(graph.reciprocal_link_pairs(spark, folder), recip)


def test_resolution_report_totals(spark, case):
    folder, m = case
    got = {r.outcome: r.links for r in quality.link_resolution_report(spark, folder).collect()}
    assert sum(got.values()) == sum(len(x["raw"]) for x in m.current.values())
