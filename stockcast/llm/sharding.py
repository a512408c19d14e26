"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into ``2**CELL_BITS`` cells. Every shard owns many virtual
nodes on it, and a row belongs to the first node at or after its cell. Shards
hold equally many rows, give or take one; rows that find their shard full go
on clockwise to the next node whose shard has room. Since nodes of the other
shards stay where they are, adding a shard moves few rows besides those it takes.

Only the number of rows per cell is gathered to plan the overflow, which is
the same small table however many rows there are. Rows are numbered within
their cell, so no shard is ever sorted or counted as a whole.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockcast.session import scratch_path

CELL_BITS = 13
NODES_PER_SHARD = 64


def ring(shards: int) -> list[int]:
    """For every cell, the shard of the first virtual node at or after it."""
    cells = 1 << CELL_BITS
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for node in range(NODES_PER_SHARD):
            place = int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], "big") % cells
            nodes.setdefault(place, shard)
    owners, shard = [0] * cells, nodes[min(nodes)]
    for cell in reversed(range(cells)):
        shard = owners[cell] = nodes.get(cell, shard)
    return owners


def plan_loads(counts: dict[int, int], shards: int) -> dict[int, list[dict]]:
    """Deal each cell's rows to shards: parts with ``upto`` (last row number in the cell), ``shard`` and ``shift``.

    A row's slot in its shard is its number in the cell plus ``shift``.
    """
    owners, total = ring(shards), sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled, parts, waiting = [0] * shards, {}, []

    def put(cell: int, done: int, left: int, shard: int) -> int:
        n = min(left, room[shard] - filled[shard])
        if n:
            parts.setdefault(cell, []).append({"upto": done + n, "shard": shard, "shift": filled[shard] - done - 1})
            filled[shard] += n
        return n

    for cell in sorted(counts):
        n = put(cell, 0, counts[cell], owners[cell])
        if n < counts[cell]:
            waiting.append((cell, n))
    for cell, done in waiting:
        at = cell
        while done < counts[cell]:
            while filled[owners[at]] >= room[owners[at]]:
                at = (at + 1) % len(owners)
            done += put(cell, done, counts[cell] - done, owners[at])
    return parts


def shard_rows(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards, whose row counts differ by one at most.

    Returns the key, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``,
    ``shard`` and ``slot`` (gapless from 0 in its shard). A NULL text counts as
    empty. A row's place on the ring comes from its key and text, so rows that
    share a key spread; full copies are told apart by their number only.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    place = F.xxhash64(F.col(key), F.col("text_crc32"))
    staged = scratch_path(docs.sparkSession, "ring")
    rows.withColumn("_place", place).withColumn("_cell", F.shiftrightunsigned("_place", 64 - CELL_BITS).cast("int")).write.parquet(staged)
    rows = docs.sparkSession.read.parquet(staged)
    counts = {row["_cell"]: row["count"] for row in rows.groupBy("_cell").count().collect()}
    parts = plan_loads(counts, shards)
    table = json.dumps([{"c": cell, "p": part} for cell, part in parts.items()])
    plan = (docs.sparkSession.range(1)
            .select(F.inline(F.from_json(F.lit(table), "array<struct<c: int, p: array<struct<upto: long, shard: int, shift: long>>>>"))))
    number = F.row_number().over(Window.partitionBy("_cell").orderBy("_place", key, "size"))
    part = F.get(F.filter("p", lambda p: F.col("_number") <= p["upto"]), F.lit(0))
    return (rows.withColumn("_number", number.cast("long"))
            .join(F.broadcast(plan), F.col("_cell") == F.col("c"))  # at most one row a cell
            .withColumn("_part", part)
            .select(key, "size", "text_crc32", F.col("_part.shard").alias("shard"), (F.col("_number") + F.col("_part.shift")).alias("slot")))
