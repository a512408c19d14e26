"""Packing of documents into training sequences by lexical retrieval.

Every document is tokenised once. Its whole windows become sequences of their
own; what is left over is packed with the rests of related documents. For
that, a tree of centres divides the rests of the whole corpus by their weighted
terms until every group fits one shard, and each shard gets a BM25 inverted
index over token ids. A seed document asks the index for unused neighbours,
which fill its window in order of their score; the last one is cut where the
window ends, and its remainder goes on as an unused document. So windows are
full, and the end of a shard is cut into lengths that are powers of two, which
need no padding.

Document frequencies are counted over all documents. A shard holds some
``SHARD_ROWS`` rests of less than one window, whatever the size of the corpus.
The grouping is approximate: a neighbour on the other side of a border between
two groups is not found.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.token_ids import TextEncoder, encoding
from stockcast.session import scratch_path

__all__ = ["default_ranks", "encoding", "pack", "read_ranks"]

SHARD_ROWS = 2_000
SKETCH = 128
BRANCHES = 256
SAMPLE_ROWS = 8_192
K1, B = 1.2, 0.75
END_OF_TEXT = 1
BATCH_TOKENS = 1 << 20
BLOCK = 32  # seeds whose neighbours are scored at once


def read_ranks(path: str) -> bytes:
    """The vocabulary file, to be sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def count_terms(rests: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different token ids of each rest in ascending order, and how often each occurs: places of rests, ids and counts."""
    pair = np.repeat(np.arange(len(rests)) << 32, [len(ids) for ids in rests])
    pair |= np.concatenate([*rests, np.zeros(0, np.uint32)]).astype(np.int64)
    pair.sort()
    opens = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[:len(pair)])
    return pair[opens] >> 32, pair[opens] & 0xFFFFFFFF, np.diff(opens, append=len(pair))


def read_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stored ids and counts of many rests, and where each rest starts."""
    values = [value or b"" for value in column.to_pylist()]
    table = np.frombuffer(b"".join(values), np.uint32).reshape(-1, 2)
    return table[:, 0], table[:, 1], np.cumsum([0, *map(len, values)]) // 8


def _tokenise(docs: DataFrame, key: str, text: str, ranks: bytes, window: int) -> DataFrame:
    """Whole windows (without ids) and rests (with ids, and ``terms``: each different id and its count) of every document.

    ``lot`` is a different random number for every row. It spreads whole windows
    and equal rests evenly over shards.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.schema[key].dataType.simpleString()

    def arrange(batch: pa.RecordBatch, pieces: list[tuple[int, int, int, np.ndarray]]) -> pa.RecordBatch:
        row, start, tokens, ids = zip(*pieces)
        rests = [piece[:0] if len(piece) == window else piece for piece in ids]
        owner, term, count = count_terms(rests)
        table, bounds = np.stack([term, count], 1).astype(np.uint32), np.searchsorted(owner, np.arange(len(rests) + 1)).tolist()
        terms = [table[a:b].tobytes() or None for a, b in zip(bounds, bounds[1:])]
        own = batch.take(pa.array(row))
        numbers = [pa.array(column, pa.int64()) for column in (start, [checksum(piece) for piece in ids], tokens)]
        texts = [pa.array(column, pa.binary()) for column in ([piece.tobytes() or None for piece in rests], terms)]
        return pa.RecordBatch.from_arrays([own.column(0), own.column(1), *numbers, *texts], [key, "lot", "start", "crc", "doc_tokens", "ids", "terms"])

    def encode(batches):
        encoder = TextEncoder(sent.value)
        for batch in batches:
            keys, pieces, size = batch.select([0, 1]), [], 0
            for row, ids in enumerate(encoder.encode(batch.column(2))):
                ids = np.append(ids, np.uint32(END_OF_TEXT))
                pieces += [(row, start, len(ids), ids[start:start + window]) for start in range(0, len(ids), window)]
                size += len(ids)
                if size >= BATCH_TOKENS:
                    yield arrange(keys, pieces)
                    pieces, size = [], 0
            if pieces:
                yield arrange(keys, pieces)

    lot = F.xxhash64(F.monotonically_increasing_id())
    return docs.select(F.col(key), lot.alias("lot"), F.coalesce(F.col(text), F.lit("")).alias("text")).mapInArrow(encode, f"`{key}` {kind}, lot long, start long, crc long, doc_tokens long, ids binary, terms binary")


def document_frequencies(rests: DataFrame, vocabulary: int) -> np.ndarray:
    """How many rests hold each token id."""
    def count(batches):
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            total += np.bincount(read_terms(batch.column(0))[0], minlength=vocabulary)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], ["id", "n"])

    out = np.zeros(vocabulary, np.int64)
    for row in rests.select("terms").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        out[row["id"]] = row["n"]
    return out


@lru_cache(1)
def _axes(vocabulary: int) -> np.ndarray:
    """One random direction per token id, the same in every task."""
    return np.random.default_rng(11).standard_normal((vocabulary, SKETCH), np.float32)


def sketches(column: pa.Array, idf: np.ndarray) -> np.ndarray:
    """One unit vector per rest: a random projection of its weighted terms, so that related rests lie close."""
    axes = _axes(len(idf))
    terms, count, bounds = read_terms(column)
    weights = (idf[terms] * count * (K1 + 1) / (count + K1)).astype(np.float32)
    out = np.zeros((len(column), SKETCH), np.float32)
    for row, (first, stop) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        out[row] = weights[first:stop] @ axes[terms[first:stop]]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def find_centres(rows: np.ndarray, n: int, steps: int = 10) -> np.ndarray:
    """At most ``n`` centres of unit vectors by spherical k-means; one if all rows are alike."""
    centres = np.unique(rows.round(3), axis=0)
    centres = centres[np.random.default_rng(12).permutation(len(centres))[:n]]
    for _ in range(steps):
        nearest = (rows @ centres.T).argmax(1)
        order = np.argsort(nearest, kind="stable")
        sums = np.add.reduceat(rows[order], np.flatnonzero(np.diff(nearest[order], prepend=-1)))
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


class Groups:
    """A tree of centres; its leaves are groups of related rests."""

    def __init__(self):
        self.branches: dict[int, tuple[int, np.ndarray]] = {}  # node: its first child, and the centres of its children
        self.size = 1

    def divide(self, node: int, centres: np.ndarray) -> None:
        self.branches[node] = self.size, centres
        self.size += len(centres)

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of every vector."""
        at, todo = np.zeros(len(rows), np.int64), np.arange(len(rows))
        while len(todo):
            todo = todo[np.isin(at[todo], list(self.branches))]
            todo = todo[np.argsort(at[todo], kind="stable")]
            for own in np.split(todo, np.flatnonzero(np.diff(at[todo])) + 1) if len(todo) else ():
                first, centres = self.branches[int(at[own[0]])]
                at[own] = first + (rows[own] @ centres.T).argmax(1)
        return at


def group_rests(vectors: DataFrame, shard_rows: int) -> tuple[Groups, dict[int, tuple[int, int]], int]:
    """Divide ``vectors`` (``lot``, ``vector``) until groups fit a shard.

    Returns the tree, each leaf's first shard and number of shards, and the
    number of all shards. Small neighbouring leaves share a shard; a leaf has
    several only where its rests are alike. No task chains two Python
    functions, as each would keep a worker process of its own in memory.
    """
    spark, groups, alike = vectors.sparkSession, Groups(), set()

    def read(column) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, SKETCH)

    while True:
        tree = spark.sparkContext.broadcast(groups)

        def place(batches):
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array(tree.value.leaves(read(batch.column(1))))], ["leaf"])

        sizes = {row["leaf"]: row["count"] for row in vectors.mapInArrow(place, "leaf long").groupBy("leaf").count().collect()}
        large = {leaf: n for leaf, n in sizes.items() if n > shard_rows and leaf not in alike}
        if not large:
            break
        sent = spark.sparkContext.broadcast(large)

        def draw(batches):
            for batch in batches:
                leaves = tree.value.leaves(read(batch.column(1)))
                share = np.array([SAMPLE_ROWS / sent.value[leaf] if leaf in sent.value else 0 for leaf in leaves.tolist()])
                chance = (batch.column(0).to_numpy().astype(np.uint64) >> np.uint64(11)) / 2**53
                yield pa.RecordBatch.from_arrays([pa.array(leaves), *batch.columns], ["leaf", "lot", "vector"]).filter(pa.array(chance < share))

        def centres(table: pa.Table) -> pa.Table:
            leaf = table["leaf"][0].as_py()
            found = find_centres(read(table.sort_by("lot")["vector"]), min(BRANCHES, -(-2 * sent.value[leaf] // shard_rows)))
            return pa.table({"leaf": [leaf], "centres": [found.tobytes()]})

        found = vectors.mapInArrow(draw, "leaf long, lot long, vector binary").groupBy("leaf").applyInArrow(centres, "leaf long, centres binary").collect()
        for row in sorted(found):
            table = np.frombuffer(row["centres"], np.float32).reshape(-1, SKETCH)
            if len(table) > 1:
                groups.divide(row["leaf"], table)
            else:
                alike.add(row["leaf"])

    shards, shard, room = {}, 0, shard_rows
    for leaf, n in sorted(sizes.items()):
        if n > room and room < shard_rows:
            shard, room = shard + 1, shard_rows
        parts = -(-n // shard_rows)
        shards[leaf] = shard, parts
        shard, room = (shard + parts, shard_rows) if parts > 1 else (shard, room - n)
    return groups, shards, shard + (room < shard_rows)


class Neighbours:
    """A BM25 inverted index over the rests of one shard.

    Terms that an eighth of the rests or more have are full rows of a table, so
    that one matrix product adds them up for many queries. Whenever a quarter
    of the rests is used up, the index is cut to the others. Weights are
    multiples of 2**-36: their sums are exact in any order, and equal rests tie.
    """

    def __init__(self, rests: list[np.ndarray], idf: np.ndarray):
        lengths = np.array([len(ids) for ids in rests])
        docs, term, count = count_terms(rests)
        weights = idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[docs] / lengths.mean()))
        self.vocabulary = len(idf)
        self.terms = np.split(term, np.searchsorted(docs, np.arange(1, len(rests))))
        order = np.argsort(term, kind="stable")
        self._hold(np.arange(len(rests)), term[order], docs[order], np.round(weights[order] * 2**36) / 2**36)

    def _hold(self, rests: np.ndarray, term: np.ndarray, docs: np.ndarray, weights: np.ndarray) -> None:
        """Index ``rests``; ``docs`` are places among them."""
        self.rests, self.term, self.docs, self.weights = rests, term, docs, weights
        self.starts = np.searchsorted(term, np.arange(self.vocabulary + 1))
        common = np.flatnonzero(8 * np.diff(self.starts) >= max(1, len(rests)))
        self.row = np.full(self.vocabulary, -1)
        self.row[common] = np.arange(len(common))
        own = self.row[term] >= 0
        self.table = np.zeros((len(common), len(rests)))
        self.table[self.row[term[own]], docs[own]] = weights[own]

    def scores(self, queries: list[np.ndarray], unused: np.ndarray) -> np.ndarray:
        """For every query, given as its different ids, the scores of the rests that the index holds from now on."""
        left = unused[self.rests]
        if 4 * np.count_nonzero(left) <= 3 * len(left):
            held = left[self.docs]
            self._hold(self.rests[left], self.term[held], (np.cumsum(left) - 1)[self.docs[held]], self.weights[held])
        query, terms = np.repeat(np.arange(len(queries)), [len(ids) for ids in queries]), np.concatenate(queries)
        row = self.row[terms]
        wanted = np.zeros((len(queries), len(self.table)))
        wanted[query[row >= 0], row[row >= 0]] = 1
        query, terms = query[row < 0], terms[row < 0]
        size = self.starts[terms + 1] - self.starts[terms]
        at = np.repeat(self.starts[terms] - np.cumsum(size) + size, size)
        at += np.arange(len(at))
        shape = len(queries), len(self.rests)
        rare = np.bincount(np.repeat(query * shape[1], size) + self.docs[at], self.weights[at], shape[0] * shape[1])
        return wanted @ self.table + rare.reshape(shape)

    def best(self, score: np.ndarray, unused: np.ndarray, first: int = 16) -> Iterator[np.ndarray]:
        """Unused rests with a score, best first: some ``first`` ones, then all others."""
        found = np.flatnonzero((score > 0) & unused[self.rests])
        score = score[found]
        least = np.partition(score, -first)[-first] if len(score) > first else 0
        for part in (score >= least, score < least):
            yield self.rests[found[part][np.argsort(-score[part], kind="stable")]]

    def ranked(self, ids: np.ndarray, unused: np.ndarray) -> np.ndarray:
        """Unused rests that share a term with ``ids``, best first. Used ones never come back."""
        return np.concatenate([*self.best(self.scores([np.unique(ids)], unused)[0], unused)])


def pack_rests(rests: list[np.ndarray], idf: np.ndarray, window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (rest, start, length); all full but those at the end, which are powers of two."""
    index = Neighbours(rests, idf)
    used, unused = np.zeros(len(rests), np.int64), np.ones(len(rests), bool)
    sequences: list[list[tuple[int, int, int]]] = []
    order, seed = np.argsort([-len(ids) for ids in rests], kind="stable"), 0
    left = sum(len(ids) for ids in rests)
    scores: dict[int, np.ndarray] = {}

    def take(rest: int, sequence: list, room: int) -> int:
        n = min(room, len(rests[rest]) - int(used[rest]))
        sequence.append((rest, int(used[rest]), n))
        used[rest] += n
        unused[rest] = used[rest] < len(rests[rest])
        return room - n

    while left:
        while not unused[order[seed]]:
            seed += 1
        size = window if left >= window else 1 << (left.bit_length() - 1)
        sequence: list[tuple[int, int, int]] = []
        room = take(order[seed], sequence, size)
        if room:
            if seed not in scores:
                following = seed + np.flatnonzero(unused[order[seed:]])[:BLOCK - 1]
                block = [seed, *following[following > seed].tolist()]
                scores = dict(zip(block, index.scores([index.terms[order[at]] for at in block], unused)))
            for rest in chain.from_iterable(index.best(scores[seed], unused)):
                room = take(rest, sequence, room)
                if not room:
                    break
        for rest in order[seed:] if room else ():  # nothing related is left
            if unused[rest]:
                room = take(rest, sequence, room)
                if not room:
                    break
        sequences.append(sequence)
        left -= size
    return sequences


def pack(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text", window: int = 2048, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens, or of a smaller power of two.

    ``ranks`` is the path of a byte-pair vocabulary (base64 tokens and ranks).
    Each document is its token ids and one closing id; NULL counts as empty
    text. Every id lies in one piece. Returns per piece the key, ``start`` (ids
    of its document before it), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.
    """
    vocabulary = read_ranks(ranks)
    spark, staged = docs.sparkSession, scratch_path(docs.sparkSession, "pieces")
    _tokenise(docs, key, text, vocabulary, window).write.parquet(staged)
    pieces = spark.read.parquet(staged)
    rests = pieces.where("terms IS NOT NULL").select("lot", "terms")
    n = rests.count()
    frequencies = document_frequencies(rests, len(vocabulary.splitlines()) + 1)
    idf = np.log(1 + (n - frequencies + 0.5) / (frequencies + 0.5))
    kind = docs.schema[key].dataType.simpleString()

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("lot", "ascending"), ("start", "ascending")])
        shard = table["shard"][0].as_py() << 32
        start, crc = table["start"].to_numpy(), table["crc"].to_numpy()
        whole = np.flatnonzero(table["ids"].is_null().to_numpy())
        rows = [(row, int(start[row]), window, int(crc[row]), number, 0) for number, row in enumerate(whole)]
        open_rows = np.flatnonzero(table["ids"].is_valid().to_numpy())
        rests = [np.frombuffer(value.as_buffer(), np.uint32) for value in table["ids"].combine_chunks().take(open_rows)]
        for number, sequence in enumerate(pack_rests(rests, idf, window) if rests else (), len(whole)):
            offset = 0
            for rest, first, length in sequence:
                row = open_rows[rest]
                rows.append((row, int(start[row]) + first, length, checksum(rests[rest][first:first + length]), number, offset))
                offset += length
        row, first, length, crcs, number, offset = (np.array(column, np.int64) for column in zip(*rows))
        return pa.table({key: table[key].take(row), "start": first, "length": length, "ids_crc32": crcs, "doc_tokens": table["doc_tokens"].take(row), "sequence_id": shard + number, "offset": offset})

    def sketch(batches):
        for batch in batches:
            rows = sketches(batch.column(1), idf)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([row.tobytes() for row in rows], pa.binary())], ["lot", "vector"])

    vectors = scratch_path(spark, "sketches")
    rests.mapInArrow(sketch, "lot long, vector binary").write.parquet(vectors)
    tree, places, shards = group_rests(spark.read.parquet(vectors), shard_rows)
    sent = spark.sparkContext.broadcast((tree, places))

    @F.arrow_udf("long")
    def deal(lot: pa.Array, terms: pa.Array) -> pa.Array:
        lot = lot.to_numpy()
        shard = lot % max(1, shards)
        own = np.flatnonzero(terms.is_valid().to_numpy(zero_copy_only=False))
        if len(own):
            leaves = sent.value[0].leaves(sketches(terms.take(pa.array(own)), idf))
            first, parts = np.array([sent.value[1].get(leaf, (0, 1)) for leaf in leaves.tolist()]).T
            shard[own] = first + lot[own] % parts
        return pa.array(shard)

    dealt = pieces.withColumn("shard", deal("lot", "terms")).drop("terms")
    return dealt.groupBy("shard").applyInArrow(fill, f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def default_ranks() -> str:
    """The byte-pair vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
