"""Rank lines ``id,rank`` or ``(id,rank)`` written by an earlier ranking run.

Empty lines are skipped.  All leading ``(`` and trailing ``)`` are stripped,
then the line is split on commas with trailing empty fields dropped.  It is
well-formed with at least two fields, an integer id and a decimal rank;
further fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions.text import decimal_double, split_fields, strict_long

RANK_REASONS = ("too_few_fields", "bad_id", "bad_rank")


def classify_rank_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``outcome`` (empty, malformed, loaded), ``reason``, id and rank."""
    bare = F.regexp_replace("line", F.lit(r"^\(+|\)+\z"), F.lit(""))
    parsed = lines.select("line_id", "rank_file", "line_no", "line",
                          split_fields(bare, ",").alias("_f"))
    parsed = parsed.select("line_id", "rank_file", "line_no", "line", "_f",
                           strict_long(F.get("_f", 0)).alias("id"),
                           decimal_double(F.get("_f", 1)).alias("rank"))
    reason = (
        F.when(F.col("line") == "", F.lit(None).cast("string"))
        .when(F.size("_f") < 2, F.lit("too_few_fields"))
        .when(F.col("id").isNull(), F.lit("bad_id"))
        .when(F.col("rank").isNull(), F.lit("bad_rank"))
    )
    outcome = (F.when(F.col("line") == "", F.lit("empty"))
               .when(reason.isNotNull(), F.lit("malformed"))
               .otherwise(F.lit("loaded")))
    return parsed.select("line_id", "rank_file", "line_no", "line", "id", "rank",
                         outcome.alias("outcome"), reason.alias("reason"))


def load_rank_lines(lines: DataFrame) -> DataFrame:
    """Well-formed lines: line_id, rank_file, line_no, id, rank; repeated ids kept."""
    return (classify_rank_lines(lines)
            .filter(F.col("outcome") == "loaded")
            .select("line_id", "rank_file", "line_no", "id", "rank"))


def rank_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed (not empty) rank lines with line_id and reason."""
    return (classify_rank_lines(lines)
            .filter(F.col("outcome") == "malformed")
            .select("line_id", "rank_file", "line_no", "line", "reason"))


def latest_rank_per_id(ranks: DataFrame) -> DataFrame:
    """Per id, the rank of its last well-formed line in (rank_file, line_no) order."""
    last = F.max(F.struct("rank_file", "line_no", "rank")).alias("_last")
    return ranks.groupBy("id").agg(last).select("id", F.col("_last.rank").alias("rank"))
