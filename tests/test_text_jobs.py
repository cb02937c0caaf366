"""Jobs from text files to text files, and the ties between run folders and their input; all lines are made up."""

import os

import pytest

from linkgraph.plans import graph, text_jobs
from linkgraph.plans.common import RUN_SETTING
from linkgraph.sources.ranks import load_rank_lines
from linkgraph.sources.text_files import rank_lines_from_text

from tests.helpers import ARTICLES, dump_frame, write_tables


def write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(data)


def test_lines_are_read_byte_by_byte(spark, scratch):
    files = {"a.txt": b"\xef\xbb\xbffirst\r\n\n last \x0b\xc2\x85x", "deep/file=1/b.txt": b"\n\n", "empty.txt": b"", "c.txt": "é ﻿\n".encode(),
             "marked.txt": b"\xef\xbb\xbf\n", "long.txt": b"".join(b"%d\n" % i for i in range(300000))}
    for name, data in files.items():
        write(f"{scratch}/in/{name}", data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        found = text_jobs.text_line_ingest(spark, {"lines": f"{scratch}/in"}, f"{scratch}/run").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {("lines", name, i + 1, line.decode()) for name, data in files.items() for i, line in enumerate(data.removesuffix(b"\n").split(b"\n")) if data}
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)


def test_ranking_from_files_to_files(spark, scratch, monkeypatch):
    write(f"{scratch}/links/part-0", b"10,1,20,30\n20,1,10,\nbad\n30,1\n")
    write(f"{scratch}/links/part-1", b"40,1,10\n")
    write(f"{scratch}/dump/articles.tsv", "\n".join([*ARTICLES[:3], "broken"]).encode())
    job = [spark, f"{scratch}/links", f"{scratch}/dump", f"{scratch}/out/may", f"{scratch}/run"]
    with monkeypatch.context() as patch:
        # The run stops just before its output gets its name.
        patch.setattr(text_jobs, "publish_folder", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            text_jobs.rank_text_files(*job)
    assert not os.path.exists(f"{scratch}/out/may")
    rows = {row["id"]: row for row in text_jobs.rank_text_files(*job).collect()}
    assert {page: row["title"] for page, row in rows.items()} == {10: "Alpha", 20: "Beta", 30: "New York", 40: None}
    read = load_rank_lines(rank_lines_from_text(spark, f"{scratch}/out/may/ranks")).collect()
    assert {row["id"]: row["rank"] for row in read} == {page: row["rank"] for page, row in rows.items()}
    titled = {row["value"] for row in spark.read.text(f"{scratch}/out/may/titled_ranks").collect()}
    assert titled == {f"{row['title'] or 'null'}\t{row['rank']}" for row in rows.values()}
    assert [spark.read.parquet(f"{scratch}/out/may/quarantine/{name}").count() for name in ("adjacency_lines", "article_dump")] == [1, 1]
    assert text_jobs.rank_text_files(*job).count() == 4
    with pytest.raises(FileExistsError):
        text_jobs.rank_text_files(*job[:4], f"{scratch}/other-run")
    with pytest.raises(ValueError):
        text_jobs.rank_text_files(*job, most_rounds=7)


def test_a_run_folder_keeps_to_its_parameters_and_input(spark, scratch):
    tables = write_tables(f"{scratch}/tables", article_dump=dump_frame(spark, ARTICLES))
    spark.conf.set(RUN_SETTING, f"{scratch}/run")
    try:
        first = graph.rank_articles_top(spark, tables, rounds=1).collect()
        assert graph.rank_articles_top(spark, tables, rounds=1).collect() == first
        with pytest.raises(ValueError, match="other parameters"):
            graph.rank_articles_top(spark, tables, rounds=5)
        dump_frame(spark, ARTICLES[:2]).write.mode("append").parquet(f"{tables}/article_dump.parquet")
        with pytest.raises(ValueError, match="other input"):
            graph.rank_articles_top(spark, tables, rounds=1)
    finally:
        spark.conf.unset(RUN_SETTING)
