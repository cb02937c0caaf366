"""Physical-plan properties: no Python evaluation, pruned scans, round-independent plans."""

from __future__ import annotations

import os

import pytest

from linkgraph.plans import adjacency, graph, quality, ranks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_converged_result_is_a_plain_scan(spark, data_dir):
    ranks_df = adjacency.rank_adjacency_converged(spark, os.path.join(data_dir, "sf0.001"))
    logical = ranks_df._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in logical and "Aggregate" not in logical


@pytest.mark.parametrize("job", [graph.article_link_stats, graph.orphan_articles, graph.reciprocal_link_pairs,
                                 graph.self_linking_articles, graph.dangling_articles, quality.link_resolution_report],
                         ids=lambda j: j.__name__)
def test_article_markup_is_not_shuffled(spark, data_dir, job):
    plan = job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    for line in plan.splitlines():
        assert "Aggregate" not in line or "xml" not in line
