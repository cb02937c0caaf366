"""Nearest neighbours against all cosines, and archive audits with known damage; all rows are made up."""

import numpy as np
from pyspark.sql import functions as F

from linkgraph.llm.archives import audit_replicas, place_records
from linkgraph.llm.neighbours import nearest_neighbours


def test_neighbours(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 16))
    vectors = np.concatenate([centres[draw.integers(0, 40, 3000)] + 0.3 * draw.normal(size=(3000, 16)), np.tile(centres[0], (500, 1))])
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [float("inf")] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    found = {}
    for row in nearest_neighbours(table, table.where("id % 50 = 0 or id > 9000"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["id"], row["score"]))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    right = 0
    for query in range(0, 3500, 50):
        cosines = (unit @ unit[query]).round(12)
        cosines[query] = -2
        best = np.lexsort((np.arange(len(cosines)), -cosines))[:5]
        assert [score for _, score in found[query]] == sorted((s for _, s in found[query]), reverse=True)
        right += len(set(best.tolist()) & {i for i, _ in found[query]})
        if query >= 3000:
            assert [i for i, _ in found[query]] == best.tolist()
    assert len(found) == 70 and right >= 0.9 * 350
    assert nearest_neighbours(table.limit(0), table.limit(0), 5).count() == 0


def test_few_vectors_give_all_candidates(spark):
    table = spark.createDataFrame([(50, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0]), (3, [1.0, 0.0])], "id long, vector array<float>")
    found = nearest_neighbours(table, table.where("id = 50"), 5).orderBy("rank").collect()
    assert [r["id"] for r in found] == [3, 2, 1] and [r["rank"] for r in found] == [1, 2, 3]


def test_audit_finds_damaged_records(spark):
    pages = spark.range(5000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://x/"), "id").alias("url"),
                                     F.when(F.col("id") % 100 > 0, F.repeat(F.lit("text "), (F.col("id") % 90).cast("int"))).alias("html"))
    damaged = pages.withColumn("html", F.when(F.col("page_id").isin(5, 1999, 4321), F.regexp_replace("html", "^t", "T")).otherwise(F.col("html")))
    found = audit_replicas(place_records(pages), place_records(damaged)).collect()
    assert {r["record_id"] for r in found} == {5, 1999, 4321} and all(r["expected"] != r["found"] for r in found)
    assert audit_replicas(place_records(pages), place_records(pages)).count() == 0
    assert audit_replicas(place_records(pages.limit(0)), place_records(pages.limit(0))).count() == 0
    lost = audit_replicas(place_records(pages), place_records(pages.where("page_id < 4999"))).collect()
    assert [(r["record_id"], r["found"]) for r in lost] == [(4999, None)]


def test_recall_without_clusters(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(6000, 64))
    table = spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(vectors)], "id long, vector array<float>")
    found = nearest_neighbours(table, table.where("id % 50 = 0"), 5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit[::50] @ unit.T
    cosines[np.arange(120), np.arange(0, 6000, 50)] = -2
    best = {(50 * query, row) for query, rows in enumerate(np.argsort(-cosines, axis=1)[:, :5].tolist()) for row in rows}
    assert len(found) == 600 and len(best & {(row["query_id"], row["id"]) for row in found}) >= 0.9 * 600


def test_lost_and_resized_archive_records(spark):
    # Made up for the test: pages 7 and 8 come three times, and two pages have no id.
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.lit("text "), (F.col("id") % 90).cast("int")).alias("html"))
    copies = pages.where("page_id in (7, 8)")
    pages = pages.union(copies).union(copies).union(spark.createDataFrame([(None, "u", "a"), (None, "u", "b")], "page_id long, url string, html string"))
    original = place_records(pages)
    offsets = {(r["record_id"], r["offset"]) for r in original.collect()}

    def audit(replica):
        found = audit_replicas(original, place_records(replica)).collect()
        assert {(r["record_id"], r["offset"]) for r in found if r["expected"]} <= offsets
        return sorted((r["record_id"] or -1, r["expected"] is None, r["found"] is None) for r in found)

    assert audit(pages.where("page_id is null or page_id <> 1000")) == [(1000, False, True)]
    longer = F.when(F.col("page_id") == 1200, F.concat("html", F.lit(" and more"))).otherwise(F.col("html"))
    assert audit(pages.withColumn("html", longer)) == [(1200, False, False)]
    assert audit(pages.where("page_id is null or page_id <> 7").union(copies.where("page_id = 7"))) == [(7, False, True)] * 2
    assert audit(pages.where("page_id is not null or html = 'b'")) == [(-1, False, True)]
    assert audit(pages.union(copies.where("page_id = 8"))) == [(8, True, False)]
