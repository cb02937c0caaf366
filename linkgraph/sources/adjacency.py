"""Numeric adjacency lines ``page_id,seed[,dst_id...][,]``.

Empty lines are skipped.  Other lines are split on commas with trailing empty
fields dropped; a line is well-formed when it has at least two fields and
field 0 and every field from the third on is an optional sign and ASCII digits
within signed 64 bits.  Field 1 (the seed) is ignored whatever it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions.text import split_fields, strict_long

ADJACENCY_REASONS = ("too_few_fields", "bad_page_id", "bad_target")


def classify_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``outcome`` (empty, malformed, loaded), ``reason``, src and dsts."""
    parsed = lines.select("line_id", "adj_file", "line_no", "line",
                          split_fields("line", ",").alias("_f"))
    src = strict_long(F.get("_f", 0))
    targets = F.slice("_f", 3, F.greatest(F.size("_f") - 2, F.lit(0)))
    dsts = F.transform(targets, strict_long)
    parsed = parsed.select("line_id", "adj_file", "line_no", "line", "_f",
                           src.alias("src"), dsts.alias("dsts"))
    reason = (
        F.when(F.col("line") == "", F.lit(None).cast("string"))
        .when(F.size("_f") < 2, F.lit("too_few_fields"))
        .when(F.col("src").isNull(), F.lit("bad_page_id"))
        .when(~F.forall("dsts", lambda d: d.isNotNull()), F.lit("bad_target"))
    )
    outcome = (F.when(F.col("line") == "", F.lit("empty"))
               .when(reason.isNotNull(), F.lit("malformed"))
               .otherwise(F.lit("loaded")))
    return parsed.select("line_id", "adj_file", "line_no", "line", "src", "dsts",
                         outcome.alias("outcome"), reason.alias("reason"))


def load_adjacency(lines: DataFrame) -> DataFrame:
    """Well-formed lines: line_id, adj_file, line_no, src, dsts (targets in order, repeats kept)."""
    return (classify_adjacency_lines(lines)
            .filter(F.col("outcome") == "loaded")
            .select("line_id", "adj_file", "line_no", "src", "dsts"))


def adjacency_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed (not empty) lines with line_id and reason."""
    return (classify_adjacency_lines(lines)
            .filter(F.col("outcome") == "malformed")
            .select("line_id", "adj_file", "line_no", "line", "reason"))
