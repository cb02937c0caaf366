"""Numeric and edge-list rankings checked against plain-Python rankings of small tables."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from linkgraph.plans import adjacency, edges, graph, numeric

from tests.helpers import normalized, spark_rows
from tests.test_brute_force import Model, title_id


def converge(adj: dict, d: float = 0.85, tol: float = 0.001, frac: float = 0.01) -> dict:
    n = len(adj)
    ranks = {v: 1.0 for v in adj}
    k = set(adj) | {t for ts in adj.values() for t in ts}
    while True:
        passed = defaultdict(float)
        for src, ts in adj.items():
            for t in ts:
                passed[t] += ranks[src] / len(ts)
        lost = n - sum(passed.values())
        new = {v: (1 - d) + d * (lost / n + passed.get(v, 0.0)) for v in k}
        moved = sum(1 for v in ranks if abs(new[v] - ranks[v]) > tol)
        ranks = new
        if moved < frac * n:
            return ranks


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, Model(folder)


def test_articles_to_converged_ranks(spark, case):
    folder, m = case
    cur = m.current
    lowest = {}
    for page, x in cur.items():
        lowest[x["title"]] = min(lowest.get(x["title"], page), page)
    adj = {page: [lowest[t] for t in x["raw"] if t != x["title"] and t in lowest]
           for page, x in cur.items() if x["raw"]}
    _same = normalized
    got = normalized(spark_rows(numeric.encode_title_adjacency(spark, folder)))
    assert got == _same(list(adj.items()))
    ranks = converge(adj)
    want = [(v, r, cur[v]["title"]) for v, r in ranks.items()]
    assert normalized(spark_rows(numeric.rank_articles_converged(spark, folder))) == normalized(want)
    static = m.static_ranks()
    rows = [(p, x["title"], static.get(title_id(x["title"])), ranks.get(p)) for p, x in cur.items()]
    assert normalized(spark_rows(numeric.rank_variant_comparison(spark, folder))) == normalized(rows)


def _clean_edges(folder):
    rows = pq.read_table(os.path.join(folder, "relation_lines.parquet")).to_pylist()
    out = []
    for r in sorted(rows, key=lambda r: (r["rel_file"], r["line_no"])):
        dst = None if (r["dst"] == "" and r["rest"] is None) else r["dst"]
        if dst is not None and dst != "" and r["src"] != dst:
            out.append((r["src"], dst))
    return out


def test_edge_list_rankings(spark, case):
    folder, m = case
    kept = _clean_edges(folder)
    out = defaultdict(list)
    titles = {}
    for s, t in kept:
        a, b = title_id(s), title_id(t)
        out[a].append(b)
        titles[a] = s if titles.get(a) is None else min(titles[a], s)
        titles.setdefault(b, None)
    ranks = {v: 1.0 for v in titles}
    for _ in range(2):
        passed = defaultdict(float)
        for a, bs in out.items():
            for b in bs:
                passed[b] += ranks[a] / len(bs)
        ranks = {v: 0.15 + 0.85 * passed.get(v, 0.0) for v in titles}
    scale = len(titles) / sum(ranks.values())
    want = [(v, r * scale, titles[v]) for v, r in ranks.items()]
    assert normalized(spark_rows(edges.rank_clean_edges_static(spark, folder))) == normalized(want)

    lowest = {}
    for page, x in m.current.items():
        lowest[x["title"]] = min(lowest.get(x["title"], page), page)
    adj = defaultdict(list)
    for s, t in kept:
        if s in lowest:
            adj[lowest[s]]
            if t in lowest:
                adj[lowest[s]].append(lowest[t])
    want = list(converge(dict(adj)).items())
    assert normalized(spark_rows(edges.rank_clean_edges_converged(spark, folder))) == normalized(want)


def test_resumed_long_static_ranking(spark, case):
    folder, m = case
    verts = m.vertices()
    want = [(v, r, verts[v]) for v, r in m.static_ranks(rounds=50).items()]
    assert normalized(spark_rows(graph.resume_static_ranking(spark, folder))) == normalized(want)


def test_rank_quantiles_within_bound(spark, case):
    folder, _ = case
    ranks = sorted(r.rank for r in adjacency.rank_adjacency_converged(spark, folder).collect())
    k = len(ranks)
    for row in adjacency.approx_rank_quantiles(spark, folder).collect():
        lo = sum(1 for r in ranks if r < row.rank)
        hi = sum(1 for r in ranks if r <= row.rank)
        target = row.q * k
        assert lo - 0.01 * k <= target <= hi + 0.01 * k, (row.q, row.rank)
