"""Inputs shared by the jobs and the run folder each job writes into."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators.articles import latest_by_page, title_dictionary
from linkgraph.session import claim_folder, finished_folder, new_run_dir
from linkgraph.sources.dump import dump_quarantine, load_article_dump
from linkgraph.sources.sinks import write_lines
from linkgraph.tables import SCHEMAS, read_table, table_path

TOP_K = 100

# Session setting that names the folder for a run's outputs and state.
RUN_SETTING = "spark.linkgraph.run.dir"


def dump_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "article_dump")


def articles(spark: SparkSession, tables: str) -> DataFrame:
    """Well-formed dump lines, repeats and revisions included."""
    return load_article_dump(dump_lines(spark, tables))


def current(spark: SparkSession, tables: str, **columns: Column) -> DataFrame:
    """page_id, title and ``columns`` (worked out from the line) of the last well-formed line of every page.

    The columns are computed before the last line is chosen, so the markup of an
    article never leaves its scan.
    """
    lines = articles(spark, tables).select("page_id", "dump_file", "line_no", "title",
                                           *(column.alias(name) for name, column in columns.items()))
    return latest_by_page(lines, "title", *columns)


def dictionary(spark: SparkSession, tables: str) -> DataFrame:
    return title_dictionary(articles(spark, tables))


def named_run_dir(spark: SparkSession, job: str, tables: str | None = None, **parameters) -> str | None:
    """The job's folder below the one that the session names for this run, if it names one.

    The folder belongs to the parameters and the input of its first run.  Streams,
    whose input grows between starts, give no ``tables`` and are not tied to them.
    """
    folder = spark.conf.get(RUN_SETTING, None)
    folder = f"{folder.rstrip('/')}/{job}" if folder else None
    if folder and tables:
        claim_run(spark, folder, tables, **parameters)
    return folder


def run_dir(spark: SparkSession, job: str, tables: str | None = None, **parameters) -> str:
    """Where a job keeps its outputs and state; a named folder makes a stopped job go on where it stopped."""
    return named_run_dir(spark, job, tables, **parameters) or new_run_dir(spark, job)


def claim_run(spark: SparkSession, folder: str, tables: str, **parameters) -> None:
    """Tie a run's folder to the line tables it reads; see ``claim_folder``."""
    claim_folder(spark, folder, [table_path(tables, name) for name in SCHEMAS], **parameters)


def quarantine_dump(spark: SparkSession, tables: str, folder: str) -> None:
    """Write the malformed dump lines of this run, with their reasons."""
    stored(dump_quarantine(dump_lines(spark, tables)), f"{folder}/quarantine")


def stored(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a result once, as ``path-<attempt>``, and read it back, so later steps and the caller share it.

    A result that an earlier attempt finished is read, not written again.
    ``partition_by`` names a column with a folder for each of its values.
    """
    found = finished_folder(df.sparkSession, os.path.dirname(path), os.path.basename(path))
    if found is None:
        found = f"{path}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(found, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(found)


def stored_lines(df: DataFrame, line: Column, path: str, **options) -> None:
    """Write text lines once, as ``path-<attempt>``; see ``write_lines`` for the options."""
    if finished_folder(df.sparkSession, os.path.dirname(path), os.path.basename(path)) is None:
        write_lines(df, line, f"{path}-{uuid.uuid4().hex[:12]}", **options)


def tie_order(rank: str = "rank", exact: bool = False):
    """Ordering for rank reports: rank descending, title descending with NULL last, id descending.

    Computed ranks are compared at 9 decimals so that values equal up to
    floating-point summation order tie and fall through to the title.  Ranks read
    from a file are compared exactly, with ``exact``.
    """
    return [(F.col(rank) if exact else F.round(F.col(rank), 9)).desc(), F.col("title").desc_nulls_last(), F.col("id").desc()]
