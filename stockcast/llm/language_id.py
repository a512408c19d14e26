"""Language identification with interpolated Kneser-Ney character models.

Every language gets a trigram model over letters, with absolute discounting
and continuation counts. Letters are hashed to six bits, so an n-gram's hash
is the bits of its letters side by side and a model holds at most 2**18
trigrams and 2**12 bigrams however much text is counted. Probabilities lie in
arrays sorted by hash and are found by binary search. A text gets the language
with the lowest cross-entropy per letter. It is rejected when even that
cross-entropy is above what the language's own text shows at that length.

Counting is one pass over all training rows with partial counts per task;
scoring is one map over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.textscan import chunks

BITS = 6
LETTERS = 1 << BITS
DISCOUNT = 0.75
UNKNOWN = "und"

def _letter_class(point: int) -> int:
    """0 for what is no letter, 1 to 26 for a-z, and a hash above that for other letters."""
    if not chr(point).isalpha():
        return 0
    low = ord(chr(point).lower()[0])
    return low - 96 if 97 <= low <= 122 else 27 + low % (LETTERS - 27)


PLANE = 1 << 16
FIRST_MIXED, LAST_MIXED = 0x1D000, 0x1FFFF  # blocks of symbols with some letters among them
MIXED = np.array([chr(point).isalpha() for point in range(FIRST_MIXED, LAST_MIXED + 1)])
CLASSES = np.array([_letter_class(point) for point in range(PLANE)], np.uint8)


def _classify(points: np.ndarray) -> np.ndarray:
    """Classes of code points; beyond the basic plane all count as letters but symbols and special marks."""
    out = CLASSES[np.minimum(points, PLANE - 1)]
    high = np.flatnonzero(points >= PLANE)
    far = points[high]
    mixed = MIXED[np.clip(far, FIRST_MIXED, LAST_MIXED) - FIRST_MIXED] | (far < FIRST_MIXED) | (far > LAST_MIXED)
    out[high] = np.where(mixed & (far < 0xE0000), 27 + far % (LETTERS - 27), 0)
    return out


def _trigrams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per chunk of rows: first row, row after the last, trigram hashes, and where each row's start.

    Runs of other characters count as one blank, and each text follows two blanks.
    """
    for chunk in chunks(column):
        points = np.frombuffer(chunk.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        leads = np.zeros(len(chunk.data) + 1, np.int64)
        np.cumsum((chunk.data & 0xC0) != 0x80, out=leads[1:])
        bounds = leads[chunk.bounds]
        letters = _classify(points)
        keep = letters != 0
        keep[1:] |= letters[:-1] != 0
        opens = bounds[:-1][bounds[:-1] < bounds[1:]]
        keep[opens] = letters[opens] != 0
        kept = np.zeros(len(points) + 1, np.int64)
        np.cumsum(keep, out=kept[1:])
        rows = kept[bounds]
        now = letters[keep].astype(np.int32)
        before, further = np.zeros_like(now), np.zeros_like(now)
        before[1:], further[2:] = now[:-1], now[:-2]
        starts = rows[:-1][rows[:-1] < rows[1:]]
        before[starts] = 0
        further[starts] = 0
        seconds = starts + 1
        further[seconds[seconds < len(now)]] = 0
        yield chunk.first, chunk.stop, (further << 2 * BITS) | (before << BITS) | now, rows


def count_trigrams(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Trigram counts of all texts by language: ``lang``, ``gram``, ``n``. Rows without either are left out."""

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for first, stop, grams, rows in _trigrams(batch.column(0)):
                owner = np.repeat(names[first:stop], np.diff(rows))
                for name in set(names[first:stop]):
                    part = np.bincount(grams[owner == name], minlength=LETTERS**3)
                    totals[name] = totals[name] + part if name in totals else part
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["lang", "gram", "n"])

    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    return rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """Log-probabilities of all languages side by side, in arrays sorted by n-gram hash."""

    languages: list[str]
    trigrams: np.ndarray
    trigram_logp: np.ndarray
    bigrams: np.ndarray
    bigram_logp: np.ndarray
    backoff: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.trigrams, grams), len(self.trigrams) - 1)
        out = self.trigram_logp[at]
        missing = np.flatnonzero(self.trigrams[at] != grams)
        if len(missing):
            tail, head = grams[missing] & (LETTERS**2 - 1), grams[missing] >> BITS
            out[missing] = self.bigram_logp[np.searchsorted(self.bigrams, tail)] + self.backoff[np.searchsorted(self.bigrams, head)]
        return out


def _kneser_ney(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Interpolated probabilities of trigrams and bigrams, and the weight each context gives to the bigrams."""
    seen = counts > 0
    after = seen.sum(0)  # distinct letters before each bigram
    before_any = after.sum(0)  # distinct contexts of each letter
    single = (before_any + 0.5) / (before_any.sum() + 0.5 * LETTERS)
    context = np.maximum(after.sum(1), 1)[:, None]
    spread = np.where(after.sum(1)[:, None] > 0, DISCOUNT * (after > 0).sum(1)[:, None] / context, 1.0)
    double = np.maximum(after - DISCOUNT, 0) / context + spread * single[None]
    total = counts.sum(2, keepdims=True)
    weight = np.where(total > 0, DISCOUNT * seen.sum(2, keepdims=True) / np.maximum(total, 1), 1.0)
    triple = np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1) + weight * double[None]
    return triple, double, weight[:, :, 0]


def fit_models(counts: DataFrame) -> LanguageModel | None:
    """Models of every language in the counts; None when there is none.

    The counts are at most 2**18 rows a language and are gathered here.
    """
    table = counts.orderBy("lang", "gram").toPandas()
    if table.empty:
        return None
    languages = sorted(table.lang.unique())
    trigrams = np.unique(table.gram.to_numpy())
    bigrams = np.arange(LETTERS**2)
    triples, doubles, weights, means, deviations = [], [], [], [], []
    for name in languages:
        own = table[table.lang == name]
        dense = np.zeros(LETTERS**3)
        dense[own.gram.to_numpy()] = own.n.to_numpy()
        triple, double, weight = _kneser_ney(dense.reshape(LETTERS, LETTERS, LETTERS))
        logp = np.log(triple.ravel())
        triples.append(logp[trigrams])
        doubles.append(np.log(double.ravel()))
        weights.append(np.log(weight.ravel()))
        share = dense / dense.sum()
        means.append(-(share @ logp))
        deviations.append(np.sqrt(share @ (logp + means[-1]) ** 2))
    side = lambda parts: np.stack(parts, 1).astype(np.float32)
    return LanguageModel(languages, trigrams, side(triples), bigrams, side(doubles), side(weights), np.array(means), np.array(deviations))


# How far above its language's mean a text's cross-entropy may lie: nats, and standard errors.
SLACK, TOLERANCE = 1.0, 8.0


def _judge(column: pa.Array, model: LanguageModel | None) -> tuple[np.ndarray, ...]:
    """Language, score, cross-entropy (NaN if there is none) and acceptance of every text."""
    n = len(column)
    names, score = np.full(n, UNKNOWN, object), np.zeros(n)
    entropy, accepted = np.full(n, np.nan), np.zeros(n, bool)
    for first, _, grams, bounds in _trigrams(column) if model else ():
        full = np.flatnonzero(bounds[:-1] < bounds[1:])
        if not len(full):
            continue
        length = np.diff(bounds)[full]
        total = np.add.reduceat(model.log_probabilities(grams), bounds[:-1][full], axis=0, dtype=np.float64)
        best = total.argmax(1)
        rest = np.exp((total - total.max(1, keepdims=True)) / 3).sum(1)
        here = -total[np.arange(len(full)), best] / length
        lettered = np.add.reduceat((grams & (LETTERS - 1)) > 0, bounds[:-1][full], dtype=np.int64) > 0
        limit = model.mean[best] + SLACK + TOLERANCE * model.deviation[best] / np.sqrt(length)
        to = (first + full)[lettered]
        names[to] = np.array(model.languages, object)[best[lettered]]
        score[to], entropy[to], accepted[to] = 1 / rest[lettered], here[lettered], (here <= limit)[lettered]
    return names, score, entropy, accepted


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``accepted`` to every row.

    ``score`` is the language's share of the likelihood, tempered because
    neighbouring trigrams overlap. ``accepted`` is false when the cross-entropy
    lies more than ``SLACK`` nats plus ``TOLERANCE`` standard errors above the
    language's mean. NULL, empty and letterless texts get ``und`` with score 0,
    no cross-entropy and are not accepted; so does every text without a model.
    Columns of these four names are replaced, all others are kept.
    """
    added = ["lang_pred", "score", "cross_entropy", "accepted"]
    rows = docs.drop(*[c for c in added if c != text])
    at = rows.columns.index(text)

    def label(batches):
        for batch in batches:
            names, score, entropy, accepted = _judge(batch.column(at), model)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(score), pa.array(entropy, mask=np.isnan(entropy)), pa.array(accepted)],
                [*batch.schema.names, *added])

    kinds = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(label, f"{kinds}, lang_pred string, score double, cross_entropy double, accepted boolean")


def keep_identified(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is accepted in some language, with their own columns.

    Without a model nothing is known against any text, so all rows stay.
    """
    if model is None:
        return docs
    at = docs.columns.index(text)

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(_judge(batch.column(at), model)[3]))

    return docs.mapInArrow(keep, docs.schema)
