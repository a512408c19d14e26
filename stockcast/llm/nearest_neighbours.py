"""Approximate nearest neighbours by stable projections in a kd-tree.

Vectors are projected onto a few random directions whose components are drawn
from the normal distribution. The square of a projected distance, divided by
the square of the true one, then follows the chi-square distribution, whatever
the data. Neighbours are therefore taken in the order of their projected
distance and verified on the original vectors; the search ends where a true
neighbour would lie nearer in the projection with the wanted confidence.

Nearness is the largest inner product. A further component, which fills all
vectors up to the length of the longest, turns it into the smallest distance.

The tree is fitted on a sample; every vector is indexed. A leaf with many rows,
such as a large group of equal vectors, is split into blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm import vectors
from stockcast.session import cut_lineage, scratch_path

DIRECTIONS = 12
CONFIDENCE = 0.95
BLOCK_ROWS = 4096
MOST_LEAVES = 1024
SAMPLE_ROWS = 20_000
FIRST_STEP = 256


def chi_square_quantile(freedom: int, probability: float) -> float:
    """The value that a chi-square variable with an even number of degrees of freedom stays below."""

    def below(x: float) -> float:
        terms = np.cumprod([1.0, *(x / 2 / i for i in range(1, freedom // 2))])
        return 1 - math.exp(-x / 2) * terms.sum()

    low, high = 0.0, 1.0
    while below(high) < probability:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < probability else (low, middle)
    return high


@dataclass
class Tree:
    """A kd-tree of the given depth: node i has the children 2i + 1 and 2i + 2."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    def leaves(self, places: np.ndarray) -> np.ndarray:
        """The leaf, from 0, that each place falls into."""
        node = np.zeros(len(places), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (places[np.arange(len(places)), self.axes[node]] > self.cuts[node])
        return node - (2**self.depth - 1)


def fit_tree(places: np.ndarray, depth: int) -> Tree:
    """Halve the sample at the median of its widest direction, ``depth`` times."""
    axes, cuts = np.zeros(2**depth - 1, np.int64), np.zeros(2**depth - 1)
    held = {0: places}
    for node in range(len(axes)):
        own = held.pop(node)
        if len(own):
            axes[node] = np.argmax(np.ptp(own, axis=0))
            cuts[node] = np.median(own[:, axes[node]])
        right = own[:, axes[node]] > cuts[node]
        held[2 * node + 1], held[2 * node + 2] = own[~right], own[right]
    return Tree(depth, axes, cuts)


@dataclass
class Index:
    """Vectors by leaf, with what it takes to project and route a query."""

    rows: DataFrame
    count: int
    longest: float
    directions: np.ndarray
    tree: Tree
    leaves: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sizes: np.ndarray


def _project(matrix: np.ndarray, directions: np.ndarray, longest: float) -> np.ndarray:
    """Places of indexed vectors, filled up to the squared length ``longest``."""
    rest = np.sqrt(np.maximum(0.0, longest - (matrix * matrix).sum(axis=1)))
    return matrix @ directions[:-1] + rest[:, None] * directions[-1]


def build_index(table: DataFrame, dimensions: int = 64, seed: int = 1) -> Index | None:
    """Index the ``vec_id`` and ``embedding`` of all rows; None if no row has a usable vector.

    Rows without an id and vectors that are NULL, zero, of another length, or
    hold a NULL or non-finite component take no part. Repeated rows all do.
    """
    spark = table.sparkSession
    usable = (table.select("vec_id", "embedding")
              .where(F.col("vec_id").isNotNull() & vectors.whole("embedding", dimensions) & F.exists("embedding", lambda x: x != 0)))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, longest = usable.agg(F.count("*"), F.max(square)).first()
    if not count:
        return None
    directions = np.random.default_rng(seed).standard_normal((dimensions + 1, DIRECTIONS))
    share = F.pmod(F.xxhash64("vec_id"), F.lit(count)) < SAMPLE_ROWS
    sample = np.array([row.embedding for row in usable.where(share).limit(2 * SAMPLE_ROWS).collect()], float).reshape(-1, dimensions)
    depth = min(int(math.log2(MOST_LEAVES)), max(0, math.ceil(math.log2(count / BLOCK_ROWS))))
    tree = fit_tree(_project(sample, directions, longest), depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = _project(vectors.matrix(batch.column("embedding"), float), directions, longest)
            yield pa.record_batch([batch.column("vec_id").cast(pa.int64()), batch.column("embedding"), pa.array(list(places), pa.list_(pa.float64())),
                                   pa.array(tree.leaves(places), pa.int32())], ["vec_id", "embedding", "place", "leaf"])

    path = scratch_path(spark, "vector-index")
    kind = usable.schema["embedding"].dataType.simpleString()
    usable.mapInArrow(place, f"vec_id long, embedding {kind}, place array<double>, leaf int").write.parquet(path)
    rows = spark.read.parquet(path)
    edges = rows.groupBy("leaf").agg(F.count("*").alias("n"), F.array(*[F.min(F.col("place")[i]) for i in range(DIRECTIONS)]).alias("low"),
                                     F.array(*[F.max(F.col("place")[i]) for i in range(DIRECTIONS)]).alias("high")).orderBy("leaf").collect()
    leaves, sizes, low, high = (np.array([row[c] for row in edges]) for c in ("leaf", "n", "low", "high"))
    return Index(rows, count, longest, directions, tree, leaves, low, high, sizes)


def _verify(queries: dict, rows: dict, k: int, limit: float, longest: float) -> Iterator[pa.RecordBatch]:
    """For each query, the rows of one block among its ``k`` best that the stopping test lets it reach."""
    ids, matrix, places = rows["vec_id"].to_numpy(), vectors.matrix(rows["embedding"], float), vectors.matrix(rows["place"], float)
    squares = (places * places).sum(axis=1)
    wanted = zip(queries["query_id"].to_pylist(), vectors.matrix(queries["vector"], float), vectors.matrix(queries["place"], float), queries["least"].to_pylist())
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query, vector, place, least in wanted:
        away = squares - 2 * (places @ place) + place @ place
        most = longest + vector @ vector  # squared distance = most - 2 * inner product
        least = -np.inf if least is None else least
        order = np.flatnonzero((away <= limit * (most - 2 * least)) & (ids != query))
        order = order[np.argsort(away[order])]
        best, scores, start, step = order[:0], np.zeros(0), 0, FIRST_STEP
        while start < len(order) and away[order[start]] <= limit * (most - 2 * least):
            fresh = order[start:start + step]
            quick = matrix[fresh] @ vector
            fresh = fresh[quick >= least - 1e-12 * most]
            if len(fresh) > k:
                quick = matrix[fresh] @ vector
                fresh = fresh[quick >= np.partition(quick, -k)[-k] - 1e-12 * most]
            best, scores = np.append(best, fresh), np.append(scores, (matrix[fresh] * vector).sum(axis=1))  # equal vectors, equal scores
            keep = np.lexsort((ids[best], -scores))[:k]
            best, scores = best[keep], scores[keep]
            if len(best) == k:
                least = max(least, scores[-1])
            start, step = start + step, step * 2
        near = scores >= least
        out.append((np.full(near.sum(), query), ids[best[near]], scores[near]))
    if out:
        yield pa.record_batch([np.concatenate(column) for column in zip(*out)], ["query_id", "vec_id", "score"])


def nearest(index: Index, queries: DataFrame, k: int = 20, confidence: float = CONFIDENCE) -> DataFrame:
    """The ``k`` indexed vectors with the largest inner product for each query, nearest first.

    ``queries`` has ``query_id`` and ``vector``; unusable vectors are left out
    as in the index, and a repeated id counts once, with its greatest vector.
    A query never finds a row of its own id. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. Each true
    neighbour is missed with a chance of at most 1 - ``confidence``.

    A first search in the leaf nearest to a query bounds its ``k``-th score;
    the second one visits the other leaves as far as the stopping test allows.
    """
    dimensions, limit = len(index.directions) - 1, chi_square_quantile(DIRECTIONS, confidence)
    longest, tree, directions, leaves, low, high = index.longest, index.tree, index.directions, index.leaves, index.low, index.high
    splits = -(-index.sizes // BLOCK_ROWS)
    first_block = np.append(0, np.cumsum(splits))

    usable = (queries.where(F.col("query_id").isNotNull() & vectors.whole("vector", dimensions) & F.exists("vector", lambda x: x != 0))
              .groupBy("query_id").agg(F.max("vector").alias("vector")))
    asked = usable.count()

    spark = index.rows.sparkSession
    numbers = spark.createDataFrame([(int(leaf), int(n), int(first)) for leaf, n, first in zip(leaves, splits, first_block)], "leaf int, splits int, first int")
    split = F.col("first") + F.pmod(F.xxhash64("vec_id"), "splits")
    rows = index.rows.join(F.broadcast(numbers), "leaf").select(split.alias("block"), "vec_id", "embedding", "place")
    blocks = vectors.packed(rows, ["block"], "rows")

    def visits(batches: Iterator[pa.RecordBatch], bounded: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = vectors.matrix(batch.column("vector"), float)
            places = matrix @ directions[:-1]
            gap = np.stack([(np.maximum(0.0, np.maximum(low - place, place - high)) ** 2).sum(axis=1) for place in places]) if len(places) else np.zeros((0, len(leaves)))
            home = np.arange(len(leaves)) == gap.argmin(axis=1)[:, None] if len(gap) else gap > 0
            if bounded:
                least = batch.column("least").to_numpy(zero_copy_only=False).astype(float)
                reach = limit * (longest + (matrix * matrix).sum(axis=1) - 2 * least)
                row, leaf = np.nonzero(~home & ~(gap > reach[:, None]))  # a query without a bound visits all leaves
            else:
                row, leaf = np.nonzero(home)
            row, leaf = np.repeat(row, splits[leaf]), np.concatenate([np.arange(first_block[x], first_block[x + 1]) for x in leaf] or [np.zeros(0, int)])
            chosen = batch.take(pa.array(row))
            place = pa.array(list(places[row]), pa.list_(pa.float64()))
            bound = chosen.column("least") if bounded else pa.nulls(len(row), pa.float64())
            yield pa.record_batch([pa.array(leaf, pa.int64()), chosen.column("query_id").cast(pa.int64()), chosen.column("vector"), place, bound],
                                  ["block", "query_id", "vector", "place", "least"])

    kind = usable.schema["vector"].dataType.simpleString()
    shape = f"block long, query_id long, vector {kind}, place array<double>, least double"

    def found(asking: DataFrame, bounded: bool) -> DataFrame:
        packs = vectors.in_packs(asking.mapInArrow(partial(visits, bounded=bounded), shape), "query_id", asked)
        return vectors.search(packs, blocks, partial(_verify, k=k, limit=limit, longest=longest), "query_id long, vec_id long, score double")

    at_home = cut_lineage(vectors.first_of_each(found(usable, False), ["query_id"], "score", "vec_id", k))
    bounds = at_home.where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
    elsewhere = found(usable.join(bounds, "query_id", "left"), True)
    return vectors.first_of_each(at_home.drop("rank").unionByName(elsewhere), ["query_id"], "score", "vec_id", k).select("query_id", "rank", "vec_id", "score")
