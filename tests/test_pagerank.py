from collections import Counter

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from linkgraph.operators.pagerank import (
    NoConvergenceError, RepeatedHeadError, gathered_ranks, kept_links, pagerank_converged, pagerank_static, pieces_of)

MIXED = [(1, [2, 2, 3]), (2, [3]), (3, [1, 3, 4]), (4, []), (5, [1])]
SCHEMA = "src long, dsts array<bigint>"


def _ranks(run):
    return {r.id: round(r.rank, 6) for r in run.ranks.collect()}


def test_converged_fixtures(spark, scratch):
    cycle = spark.createDataFrame([(1, [2]), (2, [3]), (3, [1])], SCHEMA)
    run = pagerank_converged(cycle, f"{scratch}/cycle")
    assert _ranks(run) == {1: 1.0, 2: 1.0, 3: 1.0} and run.rounds == 1
    dangling = pagerank_converged(spark.createDataFrame([(1, []), (2, [])], SCHEMA), f"{scratch}/dangling")
    assert _ranks(dangling) == {1: 1.0, 2: 1.0} and dangling.rounds == 1
    mixed = pagerank_converged(spark.createDataFrame(MIXED, SCHEMA), f"{scratch}/mixed")
    assert _ranks(mixed) == {1: 1.077141, 2: 0.901342, 3: 1.900771, 4: 0.829735, 5: 0.291011}
    trace = [tuple(r) for r in mixed.trace.orderBy("iteration").select("non_converged").collect()]
    assert [t[0] for t in trace] == [5, 5, 5, 5, 5, 5, 3, 4, 2, 0]
    first = mixed.trace.filter("iteration = 0").first()
    assert first.pages == 5 and abs(first.dangling_mass - 1.0) < 1e-12


def test_unlisted_targets_get_rank_outside_n(spark, scratch):
    adj = spark.createDataFrame([m for m in MIXED if m[0] != 4], SCHEMA)
    run = pagerank_converged(adj, f"{scratch}/unlisted")
    assert _ranks(run) == {1: 0.914836, 2: 0.765794, 3: 1.61456, 4: 0.70481, 5: 0.247186}
    last = run.trace.orderBy(F.col("iteration").desc()).first()
    total = sum(r.rank for r in run.ranks.collect())
    assert abs(total - (4 + 1 * (0.15 + 0.85 * last.dangling_mass / 4))) < 1e-9


def test_empty_repeated_and_unsettled_inputs(spark, scratch):
    empty = pagerank_converged(spark.createDataFrame([], SCHEMA), f"{scratch}/empty")
    assert empty.ranks.count() == 0 and empty.trace.count() == 0
    with pytest.raises(RepeatedHeadError):
        pagerank_converged(spark.createDataFrame([(1, [2]), (1, [3]), (2, [])], SCHEMA), f"{scratch}/rep")
    with pytest.raises(NoConvergenceError):
        pagerank_converged(spark.createDataFrame(MIXED, SCHEMA), f"{scratch}/limit", max_iter=3)


def test_resume_gives_the_uninterrupted_result(spark, scratch):
    adj = spark.createDataFrame(MIXED, SCHEMA)
    whole = pagerank_converged(adj, f"{scratch}/whole")
    for stop in (0, 4, 8):
        folder = f"{scratch}/stopped-{stop}"
        partial = pagerank_converged(adj, folder, stop_after=stop)
        assert not partial.finished and partial.rounds == stop + 1
        resumed = pagerank_converged(adj, folder)
        assert resumed.finished and resumed.rounds == whole.rounds
        a, b = _ranks(whole), _ranks(resumed)
        assert a == b
        got = resumed.trace.orderBy("iteration").collect()
        want = whole.trace.orderBy("iteration").collect()
        assert [(r.iteration, r.pages, r.non_converged) for r in got] == \
               [(r.iteration, r.pages, r.non_converged) for r in want]
        assert all(abs(g.dangling_mass - w.dangling_mass) < 1e-9 for g, w in zip(got, want))
        again = pagerank_converged(adj, folder)
        assert _ranks(again) == a


def test_static_fixture_rounds(spark):
    adj = spark.createDataFrame(MIXED, SCHEMA)
    vertices = spark.createDataFrame([(i, None) for i in range(1, 6)], "id long, title string")
    expected = {1: [1.546185, 0.863454, 1.88755, 0.522088, 0.180723],
                2: [0.922689, 1.122007, 2.003837, 0.759611, 0.191857],
                5: [1.047806, 0.913966, 1.953378, 0.837892, 0.246958]}
    for k, want in expected.items():
        got = _ranks(pagerank_static(adj, vertices, iterations=k))
        assert [got[i] for i in range(1, 6)] == want
    raw = _ranks(pagerank_static(adj, vertices, iterations=2, normalize=False))
    assert [raw[i] for i in range(1, 6)] == [0.721389, 0.877222, 1.566667, 0.593889, 0.15]


def test_static_resume_and_split_sources(spark, scratch):
    lines = spark.createDataFrame([(1, [2]), (1, [2, 3]), (2, [3]), (3, [1, 3, 4]), (5, [1])], SCHEMA)
    vertices = spark.createDataFrame([(i, None) for i in range(1, 6)], "id long, title string")
    whole = _ranks(pagerank_static(lines, vertices, iterations=12))
    merged = spark.createDataFrame(MIXED, SCHEMA)
    assert whole == _ranks(pagerank_static(merged, vertices, iterations=12))
    folder = f"{scratch}/static"
    assert not pagerank_static(lines, vertices, iterations=12, run_dir=folder, stop_after=5).finished
    assert _ranks(pagerank_static(lines, vertices, iterations=12, run_dir=folder)) == whole


graphs = st.lists(st.tuples(st.integers(1, 12), st.lists(st.integers(1, 15), max_size=6)),
                  min_size=1, max_size=10, unique_by=lambda t: t[0])


@settings(max_examples=5, deadline=None)
@given(graphs)
def test_converged_total_follows_the_rule(spark, tmp_path_factory, adj_rows):
    folder = str(tmp_path_factory.mktemp("prop"))
    run = pagerank_converged(spark.createDataFrame(adj_rows, SCHEMA), folder)
    n = len(adj_rows)
    k = len({s for s, _ in adj_rows} | {d for _, ds in adj_rows for d in ds})
    last = run.trace.orderBy(F.col("iteration").desc()).first()
    total = sum(r.rank for r in run.ranks.collect())
    assert abs(total - (n + (k - n) * (0.15 + 0.85 * last.dangling_mass / n))) < 1e-6 * max(1, total)


@settings(max_examples=4, deadline=None)
@given(graphs)
def test_static_sums_to_vertex_count(spark, adj_rows):
    adj = spark.createDataFrame(adj_rows, SCHEMA)
    ids = sorted({s for s, _ in adj_rows} | {d for _, ds in adj_rows for d in ds})
    vertices = spark.createDataFrame([(i, None) for i in ids], "id long, title string")
    total = sum(r.rank for r in pagerank_static(adj, vertices, iterations=3).ranks.collect())
    assert abs(total - len(ids)) < 1e-9 * len(ids)


def test_resume_ignores_a_round_written_without_its_record(spark, scratch):
    adj = spark.createDataFrame(MIXED, SCHEMA)
    whole = _ranks(pagerank_converged(adj, f"{scratch}/whole"))
    folder = f"{scratch}/crashed"
    pagerank_converged(adj, folder, stop_after=3)
    # A half-finished round left behind by a stop, made up for the test: data without a state record.
    spark.createDataFrame([(1, 9.0, 9.0)], "id long, prev double, p double") \
        .write.parquet(f"{folder}/rounds/00005-leftover")
    assert _ranks(pagerank_converged(adj, folder)) == whole


def test_links_of_a_hot_source_are_spread(spark):
    targets = [i % 50 for i in range(2000)]
    lines = spark.createDataFrame([(0, targets), (0, [7] * 30), (1, [0, 0, 2]), (60, [])], SCHEMA)
    pages = spark.createDataFrame([(i,) for i in [*range(50), 60]], "id long")
    links = kept_links(lines, pages, partitions=8, most=25)
    try:
        hot = links.where("src = 0 and times is not null").select(F.size("dsts").alias("size"), F.spark_partition_id().alias("part")).collect()
        assert sum(r["size"] for r in hot) == 2030 and max(r["size"] for r in hot) <= 25
        assert len({r["part"] for r in hot}) > 1
        pieces = pieces_of(lines, most=25).select(F.col("src").alias("id"), "pieces")
        ranks = pages.join(pieces, "id", "left").select("id", (F.col("id") + 1.0).alias("rank"), "pieces", (F.col("id") == 60).alias("noted"))
        got = {r["id"]: r for r in gathered_ranks(links, ranks).collect()}
    finally:
        links.unpersist()
    expected = Counter()
    for source, line in ((0, targets + [7] * 30), (1, [0, 0, 2])):
        for target in line:
            expected[target] += (source + 1.0) / len(line if source else targets + [7] * 30)
    assert set(got) == {*range(50), 60}
    for page, row in got.items():
        assert row["p"] == pytest.approx(expected[page]) and row["prev"] == page + 1.0 and row["noted"] == (page == 60)
    assert got[0]["pieces"] == 82


def test_a_round_shuffles_twice_and_keeps_the_links_in_place(spark, scratch):
    lines = spark.range(100).select(F.col("id").alias("src"), F.array(F.col("id") % 7).alias("dsts"))
    links = kept_links(lines, spark.range(100), partitions=8)
    # Spark knows how kept rows are partitioned once they are there.
    assert links.count() == 200
    spark.range(100).selectExpr("id", "1.0D as rank", "1L as pieces", "false as noted").write.parquet(f"{scratch}/ranks")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = gathered_ranks(links, spark.read.parquet(f"{scratch}/ranks"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        links.unpersist()
    # The plan that filled the kept links is printed below their relation.
    step = plan[:plan.index("InMemoryRelation")]
    assert step.count("Exchange hashpartitioning") == 2 and step.count("Sort [") == 1


def test_a_round_sends_no_table_to_the_driver(spark, scratch):
    links = kept_links(spark.range(100).select(F.col("id").alias("src"), F.array(F.col("id") % 7).alias("dsts")), spark.range(100), partitions=8)
    spark.range(100).selectExpr("id", "1.0D as rank", "1L as pieces", "false as noted").write.parquet(f"{scratch}/ranks")
    try:
        assert links.count() == 200
        plan = gathered_ranks(links, spark.read.parquet(f"{scratch}/ranks"))._jdf.queryExecution().executedPlan().toString()
    finally:
        links.unpersist()
    assert "Broadcast" not in plan[:plan.index("InMemoryRelation")]


def test_lines_can_count_several_times(spark):
    vertices = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, title string")
    times = spark.createDataFrame([(1, [2], 3), (1, [3], 1), (2, [1], 10 ** 9)], "src long, dsts array<long>, times long")
    plain = spark.createDataFrame([(1, [2, 2, 2, 3]), (2, [1])], SCHEMA)
    assert _ranks(pagerank_static(times, vertices, iterations=3)) == pytest.approx(_ranks(pagerank_static(plain, vertices, iterations=3)))
