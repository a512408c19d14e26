"""Exact k-means over whole-number vectors, with few distances computed.

Every vector carries its nearest and second-nearest centroid from round to
round, with an upper bound of the distance to the first and a lower bound of
the distance to all others. As long as the bounds stay apart, the vector needs
no distance at all. Otherwise the search starts from the closer of the two
remembered centroids, visits the others in the order of their distance from
it, and ends where a centroid lies so far from the start that it cannot be
among the two nearest; this ball shrinks with every nearer centroid found.
Bounds only ever rule centroids out. The rest are compared by their squared
distances in whole numbers, so the result equals that of a full search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm import vectors
from stockcast.session import scratch_path

LARGEST = 1 << 24
MARGIN = 1e-9  # relative; rounding errors of the bounds stay far below it
STATE = "vec_id long, vector array<int>, cluster int, second int, upper double, lower double, distance long"


def squares(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two matrices, or to one centroid."""
    apart = points - centroids
    return (apart * apart).sum(axis=1)


def search(points: np.ndarray, centroids: np.ndarray, start: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest and second-nearest centroid of each point with their squared distances; equal ones by number.

    ``start`` and ``other`` are any two different centroids; the better the guess, the fewer are visited.
    """
    between = np.sqrt(np.stack([squares(centroids, c) for c in centroids]).astype(float))
    first, second = start.copy(), other.copy()
    d1, d2 = squares(points, centroids[first]), squares(points, centroids[second])
    swap = (d2 < d1) | ((d2 == d1) & (second < first))
    first[swap], second[swap], d1[swap], d2[swap] = second[swap], first[swap], d2[swap], d1[swap]
    hub, radius = first.copy(), np.sqrt(d1)
    for centre in np.unique(hub):
        rows = np.flatnonzero(hub == centre)
        for near in np.argsort(between[centre], kind="stable"):
            rows = rows[between[centre, near] * (1 - MARGIN) <= (radius[rows] + np.sqrt(d2[rows])) * (1 + MARGIN)]
            if not len(rows):
                break
            fresh = rows[(first[rows] != near) & (second[rows] != near)]
            d = squares(points[fresh], centroids[near])
            better = (d < d1[fresh]) | ((d == d1[fresh]) & (near < first[fresh]))
            up, between_both = fresh[better], ~better & ((d < d2[fresh]) | ((d == d2[fresh]) & (near < second[fresh])))
            second[up], d2[up], first[up], d1[up] = first[up], d1[up], near, d[better]
            second[fresh[between_both]], d2[fresh[between_both]] = near, d[between_both]
    return first, second, d1, d2


def _assign(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, moved: np.ndarray | None, exact: bool) -> Iterator[pa.RecordBatch]:
    """Bring the state of each vector up to date; ``moved`` is how far each centroid went, None at first."""
    n = len(centroids)
    for batch in batches:
        points = vectors.matrix(batch.column("vector"), np.int64)
        if moved is None:
            first, second = np.zeros(len(points), np.int64), np.full(len(points), min(1, n - 1))
            upper, lower = np.full(len(points), np.inf), np.zeros(len(points))
        else:
            first, second, upper, lower = (batch.column(c).to_numpy().copy() for c in ("cluster", "second", "upper", "lower"))
            most = np.array([np.delete(moved, c).max(initial=0.0) for c in range(n)])
            upper, lower = upper + moved[first], lower - most[first]
        open_ = np.flatnonzero(~(upper * (1 + MARGIN) < lower * (1 - MARGIN)))
        if n > 1:
            first[open_], second[open_], d1, d2 = search(points[open_], centroids, first[open_], second[open_])
            upper[open_], lower[open_] = np.sqrt(d1), np.sqrt(d2)
        distance = squares(points, centroids[first]) if exact else np.zeros(len(points), np.int64)
        yield pa.record_batch([batch.column("vec_id"), batch.column("vector"), pa.array(first, pa.int32()), pa.array(second, pa.int32()), pa.array(upper, pa.float64()),
                               pa.array(lower, pa.float64()), pa.array(distance, pa.int64())], [field.split()[0] for field in STATE.split(", ")])


def cluster(rows: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, dimensions: int = 64) -> DataFrame:
    """Cluster the ``vec_id`` and ``vector``, whole numbers, of all rows by squared distance.

    Centroids start as the ``k`` vectors with the smallest SHA-256 of
    ``seed:vec_id``. Each round assigns every vector to the nearest centroid,
    the smaller number in a tie, and moves each centroid to the mean of its
    vectors, rounded down; one without vectors stays. Returns ``vec_id``,
    ``cluster`` and ``distance`` after a last assignment, the sums of distances
    ``cluster_inertia`` and ``inertia``, and ``centroid_sha256``, the checksum
    of the centroid's components joined by commas.

    Rows take no part if their id, vector or a component is NULL, if the vector
    has another length, or if a component lies beyond 2^24, where exact sums no
    longer fit. Repeated rows all count. With fewer than ``k`` vectors each one
    starts a centroid; without any the result is empty.

    Only the centroids and the sums over clusters pass through the driver. The
    state of all vectors is written to the shared folder after each round.
    """
    spark = rows.sparkSession
    usable = rows.where(F.col("vec_id").isNotNull() & (F.size("vector") == dimensions) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST)))
    state = usable.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<int>"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = np.array([row.vector for row in state.orderBy(order, "vector").limit(k).collect()], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    moved = None
    for turn in range(rounds + 1):
        path = scratch_path(spark, "clusters")
        state.mapInArrow(partial(_assign, centroids=centroids, moved=moved, exact=turn == rounds), STATE).write.parquet(path)
        state = spark.read.parquet(path)
        if turn < rounds:
            sums = state.groupBy("cluster").agg(F.count("*").alias("n"), F.array(*[F.sum(F.col("vector")[i]) for i in range(dimensions)]).alias("total")).collect()
            before = centroids.copy()
            for row in sums:
                centroids[row.cluster] = [total // row.n for total in row.total]
            moved = np.sqrt(squares(before, centroids))
    inertia = {row.cluster: row.d for row in state.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(c, inertia.get(c, 0), sum(inertia.values()), digest) for c, digest in enumerate(digests)],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
