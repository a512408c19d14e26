"""A quality classifier learned from positive and unlabelled documents.

Trusted good documents are the positives, any web text is the unlabelled part.
A logistic model over surface features minimises the non-negative unbiased
risk: the share of good text in the unlabelled part, the class prior, is taken
out of its loss, and steps that would make the estimated loss on bad text
negative are turned back. Features are computed where the documents lie; only
the feature rows of some ``SAMPLE_ROWS`` documents and ``POSITIVE_ROWS``
positives, picked by a hash, come together for the fit. Positives are drawn on
their own, so a few among many documents are all used.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm.textscan import Chunk, chunks, words
from stockcast.session import scratch_path

SAMPLE_ROWS = 60_000
POSITIVE_ROWS = 20_000

_BYTES = np.arange(256)
CLASSES = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "stop": np.isin(_BYTES, list(b".,;:?")),
    "bang": _BYTES == ord("!"),
    "bar": _BYTES == ord("|"),
    "symbol": np.isin(_BYTES, list(b"#*$%&<>{}[]=+^~\\/_@")),
    "break": _BYTES == 10,
    "other": _BYTES >= 0x80,
}
FEATURES = [*CLASSES, "log_words", "word_length", "distinct_words", "top_word", "repeated_neighbours"]


def features(chunk: Chunk) -> np.ndarray:
    """One row of features per text: shares of character classes, and figures on words."""
    def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.zeros(len(flags) + 1)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[bounds])

    found = words(chunk)
    size, n = np.maximum(np.diff(chunk.bounds), 1), np.maximum(np.diff(found.rows), 1)
    shares = [per_row(flags[chunk.data], chunk.bounds) / size for flags in CLASSES.values()]
    row = np.repeat(np.arange(len(n)), np.diff(found.rows))
    order = np.lexsort((found.hashes, row))
    row_of, hashes = row[order], found.hashes[order]
    opens = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (row_of[1:] != row_of[:-1]))) if len(order) else np.zeros(0, np.int64)
    count = np.diff(np.append(opens, len(order)))
    top = np.zeros(len(n))
    np.maximum.at(top, row_of[opens], count)
    same = np.zeros(len(row), bool)
    same[1:] = (found.hashes[1:] == found.hashes[:-1]) & (row[1:] == row[:-1])
    return np.stack([*shares, np.log1p(np.diff(found.rows)), per_row(np.ones(len(chunk.data)), chunk.bounds) / n / 10,
                     np.bincount(row_of[opens], minlength=len(n)) / n, top / n, per_row(same, found.rows) / n], 1)


@dataclass
class QualityModel:
    """A logistic model over standardised features, each also as the distance from its mean."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def expand(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.concatenate([z, np.abs(z), np.ones((len(z), 1))], 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.expand(x) @ self.weights, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 2000, rate: float = 0.05, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative risk with the logistic loss."""
    model = QualityModel(unlabelled.mean(0), unlabelled.std(0) + 1e-6, np.zeros(2 * unlabelled.shape[1] + 1), prior)
    p, u = model.expand(positive), model.expand(unlabelled)
    first, second = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for step in range(1, steps + 1):
        at_p, at_u = 1 / (1 + np.exp(-p @ model.weights)), 1 / (1 + np.exp(-u @ model.weights))
        as_bad = -np.log(np.maximum(1 - at_u, 1e-12)).mean() + prior * np.log(np.maximum(1 - at_p, 1e-12)).mean()
        bad = u.T @ at_u / len(u) - prior * (p.T @ at_p) / len(p)
        gradient = prior * (p.T @ (at_p - 1)) / len(p) + bad if as_bad >= 0 else -bad
        gradient = gradient + decay * model.weights
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        model.weights = model.weights - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return model


def with_features(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The key and ``features`` of every text."""
    def compute(batches):
        for batch in batches:
            table = np.concatenate([np.zeros((0, len(FEATURES))), *map(features, chunks(batch.column(1)))])
            values = pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1) * len(FEATURES), pa.int32()), pa.array(table.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], [key, "features"])

    return docs.select(F.col(key), F.col(text)).mapInArrow(compute, f"`{key}` {docs.schema[key].dataType.simpleString()}, features array<double>")


def _drawn(key: str, rows: int, n: int) -> Column:
    """Whether a key is among some ``rows`` of ``n``, by its hash."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 40)) < int(min(1.0, rows / max(1, n)) * (1 << 40))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample_rows: int = SAMPLE_ROWS, positive_rows: int = POSITIVE_ROWS) -> QualityModel | None:
    """Learn from ``docs`` as unlabelled text and those with label 1 as positives.

    The class prior is the share of label 1 among all labels of ``docs``. The
    fit uses about ``sample_rows`` of all documents and ``positive_rows`` of
    those with label 1, or all if there are fewer, chosen by a hash of the key.
    None when no document has label 1.
    """
    known = labels.select(key, F.col(label).cast("int").alias("_label")).where("_label IS NOT NULL").join(docs.select(key), key, "left_semi")
    n_known, n_good = known.agg(F.count("*"), F.count_if(F.col("_label") == 1)).first()
    if not n_good:
        return None
    staged = scratch_path(docs.sparkSession, "positives")  # written out, so that Spark knows how small it is
    known.where("_label = 1").where(_drawn(key, positive_rows, n_good)).select(key).write.parquet(staged)
    positive = docs.join(docs.sparkSession.read.parquet(staged), key, "left_semi")
    unlabelled = docs.where(_drawn(key, sample_rows, docs.count()))
    good, table = (np.array(with_features(rows, key, text).select("features").toPandas()["features"].to_list()).reshape(-1, len(FEATURES)) for rows in (positive, unlabelled))
    return fit(good, table, n_good / n_known)


def score_quality(docs: DataFrame, model: QualityModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and ``score`` of every text: the probability that it is good.

    NULL counts as empty text. Without a model every score is 0.5.
    """
    def score(batches):
        for batch in batches:
            parts = [model.score(features(chunk)) if model else np.full(chunk.stop - chunk.first, 0.5) for chunk in chunks(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *parts]))], [key, "score"])

    return docs.select(F.col(key), F.col(text)).mapInArrow(score, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")
