"""Title edge lines ``src<TAB>dst[<TAB>rest]``, stored already split at the first two tabs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_title_edges(relations: DataFrame) -> DataFrame:
    """One row per relation line: line_id, rel_file, line_no, src, dst.

    A trailing empty field does not count as a field, so an empty ``dst`` with
    no ``rest`` becomes NULL; ``A<TAB><TAB>X`` keeps ``dst = ''``.  Nothing is
    trimmed, case-folded or dropped.
    """
    dst = F.when((F.col("dst") == "") & F.col("rest").isNull(), F.lit(None).cast("string")) \
        .otherwise(F.col("dst"))
    return relations.select("line_id", "rel_file", "line_no", "src", dst.alias("dst"))
