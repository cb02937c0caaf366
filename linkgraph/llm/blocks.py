"""Search many rows for a set of queries, block by block.

Queries are dealt into groups that fit a task, rows into a fixed number of
slices.  A task gets one group and then reads one slice as a sorted stream, so
its memory does not grow with the table, and it returns only what each query
keeps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_QUERIES = 1024
SLICES = 32
BLOCK_ROWS = 2048


def search_slices(queries: DataFrame, rows: DataFrame, new_search: Callable, schema: str, slice_of: Column, order: str,
                  number_of_queries: int, slices: int = SLICES) -> DataFrame:
    """The results of `new_search(group)` for every group of queries and slice of rows.

    `queries` and `rows` need an `id` and become the columns `query` and `row`.
    `new_search` takes the structs of a group and returns an object with
    `look(rows)`, called for blocks of a slice in the order of their column
    `order`, and `found()`, which gives record batches in the end.
    """
    groups = max(1, -(-number_of_queries // GROUP_QUERIES))
    asked = queries.select(F.struct("*").alias("query"), F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"))
    asked = asked.select("query", F.explode(F.sequence(F.col("group") * slices, F.col("group") * slices + slices - 1)).alias("task"))
    looked = rows.select(F.struct("*").alias("row"), slice_of.alias("slice"))
    looked = looked.select("row", F.explode(F.sequence(F.col("slice"), F.col("slice") + (groups - 1) * slices, F.lit(slices).cast("long"))).alias("task"))
    both = (asked.unionByName(looked, allowMissingColumns=True).repartition("task")
            .sortWithinPartitions("task", F.col("row").isNotNull(), F.col("row")[order]))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, asked, search = None, [], None
        for number, is_row, part in _runs(batches):
            if number != task:
                if search:
                    yield from search.found()
                task, asked, search = number, [], None
            if not is_row:
                asked.append(part.column("query"))
            elif asked:
                search = search or new_search(pa.concat_arrays(asked))
                for start in range(0, len(part), BLOCK_ROWS):
                    search.look(part.column("row").slice(start, BLOCK_ROWS))
        if search:
            yield from search.found()

    return both.mapInArrow(searched, schema)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Neighbouring records of one task that all hold queries or all hold rows."""
    for batch in batches:
        if batch.num_rows:
            task, is_row = batch.column("task").to_numpy(), batch.column("row").is_valid().to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((task[1:] != task[:-1]) | (is_row[1:] != is_row[:-1])) + 1
            for first, last in zip([0, *edges], [*edges, batch.num_rows], strict=True):
                yield int(task[first]), bool(is_row[first]), batch.slice(first, last - first)


def field(structs: pa.StructArray, name: str) -> pa.Array:
    """One field of an array of structs that may be a slice of a longer one."""
    return structs.flatten()[structs.type.get_field_index(name)]


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of doubles; a vector that is shorter than the longest one ends in zeros."""
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = vectors.flatten().to_numpy()
    return rows
