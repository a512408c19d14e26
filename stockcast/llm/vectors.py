"""Vector columns inside Spark tasks, and searches that bring queries and rows together in blocks.

A search packs its rows into blocks of bounded size, one table row each, and
its queries into packs. Every pack is joined with the blocks that it visits, so
that a task holds one pack and one block at a time, whatever the table's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PACK_ROWS = 2048


def whole(vector: str, dimensions: int) -> Column:
    """True for vectors of that many components, none of them NULL, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def integers(vector: str, factor: int) -> Column:
    """Each component times ``factor``, rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("int"))


def matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """A column of equally long lists as a matrix; ``column`` has no NULLs."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def members(packed: pa.Array, row: int) -> dict[str, pa.Array]:
    """The rows packed into one cell, as a column for each field."""
    rows = packed[row].values
    return dict(zip((field.name for field in rows.type), rows.flatten()))


def packed(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """One row for each value of ``keys``, holding the other columns of its rows as a list."""
    return rows.groupBy(*keys).agg(F.collect_list(F.struct(*[c for c in rows.columns if c not in keys])).alias(name))


def in_packs(queries: DataFrame, key: str, count: int) -> DataFrame:
    """Queries packed by the block that they visit, at most about ``PACK_ROWS`` to a pack."""
    part = F.pmod(F.xxhash64(key), F.lit(-(-count // PACK_ROWS) or 1))
    return packed(queries.withColumn("pack", part), ["block", "pack"], "queries")


def search(queries: DataFrame, blocks: DataFrame, found: Callable[[dict, dict], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``found`` returns for every pack of queries and block of rows with the same ``block``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from found(members(batch.column("queries"), i), members(batch.column("rows"), i))

    return queries.join(blocks, "block").select("queries", "rows").mapInArrow(run, schema)


def first_of_each(found: DataFrame, keys: list[str], score: str, number: str, k: int) -> DataFrame:
    """The ``k`` highest scores for each value of ``keys``, ties by the smaller ``number``, with their ``rank`` from 1.

    Spark applies the limit before it shuffles, so no key gathers more than ``k`` rows from each task.
    """
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(number))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
