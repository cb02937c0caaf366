"""Readers that validate raw line tables, and text sinks for job output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MalformedLinesError(ValueError):
    """A strict load met lines that are not well-formed."""


def require_well_formed(classified: DataFrame, reason: str = "reason") -> None:
    """Fail when any classified line has a reason, for loads that must not drop lines.

    The readers quarantine malformed lines by default; a strict load runs this
    check first, which costs one pass that stops at the first bad line.
    """
    bad = classified.filter(F.col(reason).isNotNull()).select("line_id", reason).limit(1).collect()
    if bad:
        raise MalformedLinesError(f"line {bad[0]['line_id']} is malformed: {bad[0][reason]}")
