"""The vector operators against brute-force versions.

The vectors are made up: loose groups of different size, some equal vectors,
and rows that must take no part.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockcast.llm import centroid_clustering, hard_negatives, jobs, nearest_neighbours

SIZE = 10
SCHEMA = "vec_id long, embedding array<double>, label int, rank string, block string, cluster string, score string"
EMPTY = "vec_id long, vector array<int>, label int"


def made_vectors(n: int = 700) -> np.ndarray:
    pick = np.random.default_rng(5)
    found = pick.standard_normal((7, SIZE))[np.minimum(pick.integers(0, 14, n), 6)] + 0.6 * pick.standard_normal((n, SIZE))
    found[100:130] = found[100]
    return found


def rows_of(matrix: np.ndarray) -> list[tuple]:
    clash = ("x",) * 4
    return [(i, v.tolist(), i % 4, *clash) for i, v in enumerate(matrix)]


@pytest.fixture(scope="module")
def table(spark):
    bad = [None, [0.0] * SIZE, [float("nan")] * SIZE, [float("inf")] * SIZE, [None, *[1.0] * (SIZE - 1)], [1.0] * (SIZE - 1), []]
    odd = [(1000 + i, v, 1, "x", "x", "x", "x") for i, v in enumerate(bad)] + [(None, [9.0] * SIZE, 1, "x", "x", "x", "x")]
    return spark.createDataFrame(rows_of(made_vectors()) + odd, SCHEMA).repartition(5).cache()


def test_neighbours_are_found_with_the_wanted_confidence(spark, table, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "BLOCK_ROWS", 50)
    matrix = made_vectors()
    index = nearest_neighbours.build_index(table, SIZE)
    assert index.count == len(matrix) and len(index.leaves) > 8
    queries = table.where("vec_id % 7 = 0").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("vector"))
    got = nearest_neighbours.nearest(index, queries.union(queries.limit(9)), 10).collect()
    asked = range(0, len(matrix), 7)
    assert len(got) == 10 * len(asked) and len({(r.query_id, r.vec_id) for r in got}) == len(got)
    scores, hits = matrix @ matrix.T, 0
    for q in asked:
        found = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in found] == list(range(1, 11)) and q not in {r.vec_id for r in found}
        assert [(r.score, -r.vec_id) for r in found] == sorted(((r.score, -r.vec_id) for r in found), reverse=True)
        assert np.allclose([r.score for r in found], scores[q, [r.vec_id for r in found]], rtol=1e-12)
        others = sorted((i for i in range(len(matrix)) if i != q), key=lambda i: (-scores[q, i], i))[:10]
        hits += len({r.vec_id for r in found} & set(others))
    assert hits >= 0.9 * len(got)


def test_few_candidates_are_all_found(spark):
    few = spark.createDataFrame(rows_of(made_vectors()[:5]) + rows_of(made_vectors()[:1]), SCHEMA)
    index = nearest_neighbours.build_index(few, SIZE)
    got = nearest_neighbours.nearest(index, few.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("vector")), 20)
    counts = {r.query_id: r["count"] for r in got.groupBy("query_id").count().collect()}
    assert counts == {0: 4, 1: 5, 2: 5, 3: 5, 4: 5}  # the repeated row counts for all but itself
    assert nearest_neighbours.build_index(few.limit(0), SIZE) is None


@pytest.mark.parametrize("freedom, probability, value", [(2, 0.95, 5.991), (12, 0.95, 21.026), (12, 0.5, 11.340)])
def test_chi_square_quantiles(freedom, probability, value):
    assert abs(nearest_neighbours.chi_square_quantile(freedom, probability) - value) < 1e-3


def test_intervals_hold_every_score():
    matrix = np.floor(30 * made_vectors())
    turn = hard_negatives.rotation(SIZE)
    codes, length, along, rest = hard_negatives.encode(matrix, turn)
    block = object.__new__(hard_negatives.Block)
    block.turn, block.ids, block.code_length, block.along, block.rest = turn, np.arange(len(matrix)), length, along, rest
    block.codes = codes.view(np.uint64).T.copy()
    block.ones = np.unpackbits(codes, axis=1).sum(axis=1).astype(np.int64)
    for query in matrix[::50]:
        least, most = block.intervals(query)
        scores = matrix @ query
        assert (least <= scores).all() and (scores <= most).all()
        assert (most - least).mean() < np.linalg.norm(query) * np.linalg.norm(matrix, axis=1).mean()


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    matrix = np.floor(30 * made_vectors()).astype(int)
    rows = [(i, v.tolist(), i % 4) for i, v in enumerate(matrix)]
    bad = [(2000, None, 1), (2100, [1] * SIZE, None), (2200, [1] * 3, 1), (2300, [None] * SIZE, 1), (None, [1] * SIZE, 1), (2400, [1 << 30] * SIZE, 1)]
    got = hard_negatives.mine(spark.createDataFrame(rows + bad, EMPTY), F.col("vec_id") % 100 == 0, dimensions=SIZE)
    want = []
    for a in range(0, len(matrix), 100):
        scores = matrix @ matrix[a]
        order = [i for i in sorted(range(len(matrix)), key=lambda i: (-scores[i], i)) if i != a]
        for p in [i for i in order if i % 4 == a % 4][:5]:
            fits = [i for i in order if i % 4 != a % 4 and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:10]
            want += [(a, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(fits, 1)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want) and want
    assert hard_negatives.mine(spark.createDataFrame([], EMPTY), F.lit(True), dimensions=SIZE).count() == 0


def lloyd(ids: list[int], matrix: np.ndarray, k: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())[:k]
    centroids = matrix[start].copy()
    for turn in range(rounds + 1):
        apart = np.stack([((matrix - c) ** 2).sum(axis=1) for c in centroids], axis=1)
        nearest = apart.argmin(axis=1)
        if turn < rounds:
            for c in set(nearest.tolist()):
                centroids[c] = matrix[nearest == c].sum(axis=0) // (nearest == c).sum()
    return nearest, apart.min(axis=1), centroids


@pytest.mark.parametrize("k, rounds", [(12, 6), (1, 2), (2, 3)])
def test_clusters_equal_a_full_search(spark, k, rounds):
    matrix = np.floor(5 * made_vectors()).astype(int)  # coarse steps make equal distances frequent
    rows = [(i, v.tolist(), 0) for i, v in enumerate(matrix)] + [(3000, None, 0), (3001, [None] * SIZE, 0), (3002, [1], 0), (None, [1] * SIZE, 0)]
    got = {r.vec_id: r for r in centroid_clustering.cluster(spark.createDataFrame(rows, EMPTY), k, rounds, dimensions=SIZE).collect()}
    nearest, distance, centroids = lloyd(list(range(len(matrix))), matrix, k, rounds)
    assert len(got) == len(matrix)
    assert [got[i].cluster for i in range(len(matrix))] == nearest.tolist()
    assert [got[i].distance for i in range(len(matrix))] == distance.tolist()
    row = got[0]
    assert row.inertia == distance.sum() and row.cluster_inertia == distance[nearest == nearest[0]].sum()
    assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[nearest[0]])).encode()).hexdigest()


def test_clusters_of_few_vectors(spark):
    same = spark.createDataFrame([(1, [1] * SIZE, 0), (1, [1] * SIZE, 0), (2, [5] * SIZE, 0)], EMPTY)
    assert [r.distance for r in centroid_clustering.cluster(same, dimensions=SIZE).collect()] == [0, 0, 0]
    assert centroid_clustering.cluster(same.limit(0), dimensions=SIZE).count() == 0


def test_jobs_on_whole_and_odd_tables(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        table = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).where("embedding IS NOT NULL")
        found = jobs.find_neighbours(spark, folder)
        assert found.columns[:4] == ["query_id", "rank", "vec_id", "score"] and found.count() == 20 * table.where("vec_id % 20 = 0").count()
        assert jobs.cluster_vectors(spark, folder).count() == table.count()
        mined = jobs.mine_negatives(spark, folder)
        assert mined.where("30 * positive_score > 100 * negative_score OR 100 * negative_score > 90 * positive_score").count() == 0 and mined.count() > 0
