"""Hard negatives for contrastive training, found through one-bit codes.

Every vector is rotated into a space of eight times as many dimensions, where
only the signs are kept as its code. The code stands for a vector of its own;
what is stored beside it is the length of that code vector, how far the
original runs along it (``along``) and the length of the rest, which stands at
right angles to it (``rest``). Popcounts of the code against the bits of a query give the query's
inner product with the code vector, hence an estimate of the score. By the
Cauchy-Schwarz inequality the two rests can change it by at most the product
of their lengths, so every score lies in a known interval. Rows whose interval
cannot reach the best ones are passed over, the others are scored exactly, in
whole numbers. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm import vectors
from stockcast.session import scratch_path

BITS_PER_DIMENSION = 8
PLANES = 6
BLOCK_ROWS = 8192
LARGEST = 1 << 24


def rotation(dimensions: int, seed: int = 1) -> np.ndarray:
    """Orthonormal columns that carry a vector into the space of its code, whose bits fill whole 64-bit words."""
    bits = -(-BITS_PER_DIMENSION * dimensions // 64) * 64
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dimensions)))[0]


def encode(matrix: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths of the code vectors, and the parts of each vector along and across its own."""
    ones = matrix @ turn.T >= 0
    code_vectors = np.where(ones, 1.0, -1.0) @ turn
    length = np.linalg.norm(code_vectors, axis=1)
    along = (matrix * code_vectors).sum(axis=1) / length
    return np.packbits(ones, axis=1), length, along, np.sqrt(np.maximum(0.0, (matrix * matrix).sum(axis=1) - along * along))


def store_codes(rows: DataFrame, dimensions: int) -> DataFrame:
    """Write the usable rows with their codes to the shared folder, and read them back."""
    turn = rotation(dimensions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, length, along, rest = encode(vectors.matrix(batch.column("vector"), float), turn)
            yield pa.record_batch([*batch.columns, pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(length), pa.array(along), pa.array(rest)],
                                  [*batch.schema.names, "code", "length", "along", "rest"])

    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") == dimensions)
                        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST)))
    typed = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("vector").cast("array<int>"))
    path = scratch_path(rows.sparkSession, "codes")
    typed.mapInArrow(run, "vec_id long, label string, vector array<int>, code binary, length double, along double, rest double").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


class Block:
    """The rows of one block as arrays, and the search among them."""

    def __init__(self, rows: dict, turn: np.ndarray) -> None:
        self.turn, self.ids = turn, rows["vec_id"].to_numpy()
        self.names, self.labels = np.unique(rows["label"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        self.vectors = vectors.matrix(rows["vector"], np.int64)
        self.codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64).reshape(len(self.ids), -1).T.copy()  # one row for each 64 bits
        self.ones = sum(np.bitwise_count(word).astype(np.int64) for word in self.codes)
        self.code_length, self.along, self.rest = (rows[c].to_numpy() for c in ("length", "along", "rest"))

    def has_label(self, label: str) -> np.ndarray:
        at = np.searchsorted(self.names, label)
        return self.labels == (at if at < len(self.names) and self.names[at] == label else -1)

    def intervals(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest score that each row can have."""
        turned = self.turn @ query
        low, step = turned.min(), max(np.ptp(turned) / (2**PLANES - 1), 1e-300)
        levels = np.rint((turned - low) / step).astype(np.int64)
        lost = np.abs(turned - low - step * levels).sum()
        shared = np.zeros(len(self.ids), np.int64)  # sum of the levels where the code has a one
        for plane in range(PLANES):
            for word, bits in zip(self.codes, np.packbits((levels >> plane) & 1).view(np.uint64)):
                shared += np.left_shift(np.bitwise_count(word & bits), plane, dtype=np.int64)
        along = (low * (2 * self.ones - len(turned)) + step * (2 * shared - levels.sum())) / self.code_length
        lost, square = lost / self.code_length, float(query @ query)
        across = np.sqrt(np.maximum(0.0, square - np.maximum(0.0, np.abs(along) - lost) ** 2))
        slack = 1e-9 * np.sqrt(square) * (np.abs(self.along) + self.rest)  # for rounding
        width = np.abs(self.along) * lost + self.rest * across + slack
        return self.along * along - width, self.along * along + width


class Search:
    """The search of one anchor among the ``allowed`` rows of a block; each row is scored once at most."""

    def __init__(self, block: Block, anchor: np.ndarray, allowed: np.ndarray) -> None:
        self.block, self.anchor, self.rows = block, anchor, np.flatnonzero(allowed)
        self.least, self.most = (bound[self.rows] for bound in block.intervals(anchor))
        self.scores, self.known = np.zeros(len(self.rows), np.int64), np.zeros(len(self.rows), bool)

    def _first(self, some: np.ndarray, k: int, low: float, high: float) -> np.ndarray:
        fresh = some[~self.known[some]]
        self.scores[fresh], self.known[fresh] = self.block.vectors[self.rows[fresh]] @ self.anchor, True
        some = some[(self.scores[some] >= low) & (self.scores[some] <= high)]
        return some[np.lexsort((self.block.ids[self.rows[some]], -self.scores[some]))[:k]]

    def best(self, k: int, low: float = -np.inf, high: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the first ``k`` rows with a score from ``low`` to ``high``.

        The most likely rows are scored first; then those whose interval still reaches the last of them.
        """
        open_ = np.flatnonzero((self.most >= low) & (self.least <= high))
        middle = self.least[open_] + self.most[open_]
        middle[middle > 2 * high] = -np.inf
        likely = open_[np.argpartition(-middle, 4 * k)[:4 * k]] if len(open_) > 4 * k else open_
        first = self._first(likely, k, low, high)
        if len(first) == k:
            open_ = open_[self.most[open_] >= self.scores[first[-1]]]
        found = self._first(open_, k, low, high)
        return self.block.ids[self.rows[found]], self.scores[found]


def _positives(queries: dict, rows: dict, k: int, turn: np.ndarray) -> Iterator[pa.RecordBatch]:
    block, out = Block(rows, turn), []
    for anchor, label, vector in zip(queries["anchor_id"].to_pylist(), queries["label"].to_pylist(), vectors.matrix(queries["vector"], np.int64)):
        ids, scores = Search(block, vector, block.has_label(label) & (block.ids != anchor)).best(k)
        out.append((np.full(len(ids), anchor), ids, scores))
    yield pa.record_batch([np.concatenate(column) for column in zip(*out)], ["anchor_id", "positive_id", "positive_score"])


def _negatives(queries: dict, rows: dict, k: int, least: int, most: int, turn: np.ndarray) -> Iterator[pa.RecordBatch]:
    block, out = Block(rows, turn), []
    for anchor, label, vector, positives in zip(queries["anchor_id"].to_pylist(), queries["label"].to_pylist(), vectors.matrix(queries["vector"], np.int64), queries["positives"].to_pylist()):
        search = Search(block, vector, ~block.has_label(label) & (block.ids != anchor))
        for positive in positives:
            score = positive["positive_score"]
            ids, scores = search.best(k, -(-least * score // 100), most * score // 100)
            out.append((np.full(len(ids), anchor), np.full(len(ids), positive["positive_id"]), np.full(len(ids), score), ids, scores))
    yield pa.record_batch([np.concatenate(column) for column in zip(*out)], ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, dimensions: int = 64) -> DataFrame:
    """For each anchor and positive, the best rows of another label that score well below the positive.

    ``rows`` has ``vec_id``, ``label`` and ``vector``, whole numbers; a score is
    the inner product with the anchor, and equal scores go to the smaller
    ``vec_id``. An anchor's positives are its ``positives`` best other rows of
    its label. Negatives score from ``least`` to ``most`` percent of the
    positive. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows take no part if their id, label, vector or a component is NULL, if the
    vector has another length, or if a component lies beyond 2^24, where exact
    scores no longer fit. Repeated rows all count, but as an anchor an id counts
    once, with its greatest row, and it never finds rows of its own id.
    """
    turn = rotation(dimensions)
    codes = store_codes(rows, dimensions)
    anchors = (codes.where(is_anchor).groupBy(F.col("vec_id").alias("anchor_id")).agg(F.max(F.struct("label", "vector")).alias("a"))
               .select("anchor_id", "a.label", "a.vector"))
    count, asked = -(-codes.count() // BLOCK_ROWS) or 1, anchors.count()
    blocks = vectors.packed(codes.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count))), ["block"], "rows")

    def everywhere(asking: DataFrame) -> DataFrame:
        return vectors.in_packs(asking.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))), "anchor_id", asked)

    near = vectors.search(everywhere(anchors), blocks, partial(_positives, k=positives, turn=turn), "anchor_id long, positive_id long, positive_score long")
    near = vectors.first_of_each(near, ["anchor_id"], "positive_score", "positive_id", positives)
    wanted = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    far = vectors.search(everywhere(anchors.join(wanted, "anchor_id")), blocks, partial(_negatives, k=negatives, least=least, most=most, turn=turn),
                         "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return (vectors.first_of_each(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
