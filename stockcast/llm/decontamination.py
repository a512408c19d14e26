"""Finding benchmark items in a training corpus with BM25 and block-max pruning.

The benchmark items are indexed, and every passage of the corpus is a query
against them. Weights are BM25 impacts divided by the item's own total, so a
passage that holds all words of an item scores 1 whatever the item's length.
Items lie in blocks; each term keeps the largest weight it has in a block.
Their sum over a passage bounds the score of every item of the block, and only
blocks whose bound reaches the threshold are scored item by item. A retrieved
item counts as found when enough of its question's word sequences, and of its
answer's where there is one, stand in the document.

The index travels to the tasks, so its size is bounded: items beyond
``INDEX_WORDS`` words go into further indexes, each with its own pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.textscan import chunks, distinct, shingles, words

INDEX_WORDS = 2_000_000
BLOCK_ITEMS = 16
K1, B = 1.2, 0.75
SEQUENCE = 4
LETTERS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


@dataclass
class ItemIndex:
    """An inverted index of benchmark items over hashed words."""

    ids: list
    terms: np.ndarray        # sorted word hashes
    block_max: np.ndarray    # term x block
    blocks: list[tuple[np.ndarray, np.ndarray]]  # per block: its terms, and term x item shares of the item's own score
    window: int              # words of the longest item
    question: list[tuple[int, np.ndarray]]  # words in a sequence, and the sequences
    answer: list[tuple[int, np.ndarray]]


def _hashed(texts: list[str | None]) -> list[np.ndarray]:
    out = []
    for chunk in chunks(pa.array([text and text.lower() for text in texts], pa.string())):
        found = words(chunk, LETTERS)
        out += [found.hashes[a:b] for a, b in zip(found.rows[:-1], found.rows[1:])]
    return out


def build_index(ids: list, questions: list[str | None], answers: list[str | None]) -> ItemIndex | None:
    """Index the items; those without a word are left out. None when no item is left."""
    asked, told = _hashed(questions), _hashed(answers)
    rows = [(i, q, a) for i, q, a in zip(ids, asked, told) if len(q) + len(a)]
    if not rows:
        return None
    n, lengths = len(rows), np.array([len(q) + len(a) for _, q, a in rows])
    item = np.repeat(np.arange(n), lengths)
    terms, term = np.unique(np.concatenate([x for _, q, a in rows for x in (q, a)]), return_inverse=True)
    pair, count = np.unique(term * n + item, return_counts=True)
    term, item = pair // n, pair % n
    holders = np.bincount(term, minlength=len(terms))
    impact = np.log(1 + (n - holders + 0.5) / (holders + 0.5))[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[item] / lengths.mean()))
    weights = (impact / np.bincount(item, impact)[item]).astype(np.float32)
    block_max = np.zeros((len(terms), -(-n // BLOCK_ITEMS)), np.float32)
    np.maximum.at(block_max, (term, item // BLOCK_ITEMS), weights)
    blocks = []
    for block in range(block_max.shape[1]):
        own = np.flatnonzero(item // BLOCK_ITEMS == block)
        held, place = np.unique(term[own], return_inverse=True)
        table = np.zeros((len(held), BLOCK_ITEMS), np.float32)
        table[place, item[own] % BLOCK_ITEMS] = weights[own]
        blocks.append((held, table))
    sequences = lambda hashes: (min(len(hashes), SEQUENCE), np.unique(shingles(hashes, SEQUENCE)))
    return ItemIndex([i for i, _, _ in rows], terms, block_max, blocks,
                     int(lengths.max()), [sequences(q) for _, q, _ in rows], [sequences(a) for _, _, a in rows])


def _retrieve(index: ItemIndex, hashes: np.ndarray, rows: np.ndarray, threshold: float) -> Iterator[tuple[int, int, float, int]]:
    """Passages that reach the threshold: row, item, score and the passage's first word.

    A passage is two neighbouring tiles, each as long as the longest item, so
    every place where an item can stand lies whole in one passage.
    """
    at = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    known = index.terms[at] == hashes
    size = index.window
    tiles = -(-np.diff(rows) // size)
    owner = np.repeat(np.arange(len(tiles)), tiles)
    if not len(owner):
        return
    first_tile = np.cumsum(tiles) - tiles
    opens = rows[owner] + (np.arange(len(owner)) - first_tile[owner]) * size
    hits = np.flatnonzero(known)
    if not len(hits):
        return
    pairs = distinct((np.searchsorted(opens, hits, "right") - 1) * len(index.terms) + at[hits])
    tile, term = pairs // len(index.terms), pairs % len(index.terms)
    first = np.searchsorted(tile, np.arange(len(opens) + 1))
    full = np.flatnonzero(first[:-1] < first[1:])
    follows = np.append(owner[1:] == owner[:-1], False)
    for block, (held, table) in enumerate(index.blocks):
        bound = np.zeros(len(opens) + 1, np.float32)
        bound[full] = np.add.reduceat(index.block_max[:, block][term], first[full])
        passages = np.flatnonzero(bound[:-1] + np.where(follows, bound[1:], 0) >= threshold)
        if not len(passages):
            continue
        size_of = first[passages + 1 + follows[passages]] - first[passages]
        ends = np.cumsum(size_of)
        among = np.arange(ends[-1]) + np.repeat(first[passages] - ends + size_of, size_of)
        both = distinct(np.repeat(np.arange(len(passages)), size_of) * len(index.terms) + term[among])
        passage, word = both // len(index.terms), both % len(index.terms)
        place = np.minimum(np.searchsorted(held, word), len(held) - 1)
        scores = np.add.reduceat(table[place] * (held[place] == word)[:, None], np.searchsorted(passage, np.arange(len(passages))))
        for at_passage, item in zip(*np.nonzero(scores >= threshold)):
            where = passages[at_passage]
            yield int(owner[where]), block * BLOCK_ITEMS + int(item), float(scores[at_passage, item]), int(opens[where] - rows[owner[where]])


def find_items(docs: DataFrame, index: ItemIndex | None, text: str = "text", threshold: float = 0.6, overlap: float = 0.6, into: str = "matches") -> DataFrame:
    """Add ``matches`` to every row: the benchmark items its text holds.

    A match has the item's place in the index, its BM25 share, the share of
    its question's and answer's four-word sequences found in the text (both
    must reach ``overlap``; a part of fewer words is one sequence, a missing
    part counts as found) and the first word of the best passage. Case and punctuation do not count. NULL and empty
    texts have no match. A column named like ``into`` is replaced.
    """
    rows = docs.drop(into) if into != text else docs
    named = rows.schema.fields
    kind = pa.list_(pa.struct([("item", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64()), ("first_word", pa.int64())]))

    def share(part: tuple[int, np.ndarray], passage: np.ndarray) -> float:
        size, sequences = part
        return float(np.isin(sequences, shingles(passage, size)).mean()) if size else 1.0

    def search(batches):
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for chunk in chunks(batch.column(len(named))) if index else ():
                body = words(chunk, LETTERS)
                best: dict[tuple[int, int], tuple[float, float, float, float, int]] = {}
                for row, item, score, first in _retrieve(index, body.hashes, body.rows, threshold):
                    opens = body.rows[row] + first
                    passage = body.hashes[opens:min(opens + 2 * index.window, body.rows[row + 1])]
                    asked, told = share(index.question[item], passage), share(index.answer[item], passage)
                    if min(asked, told) >= overlap:
                        best[row, item] = max(best.get((row, item), (0.0,)), (min(asked, told), score, asked, told, first))
                for (row, item), (_, score, asked, told, first) in sorted(best.items()):
                    found[chunk.first + row].append({"item": item, "score": score, "question_overlap": asked, "answer_overlap": told, "first_word": first})
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, kind)], [*batch.schema.names[:-1], into])

    kinds = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in named)
    return rows.select("*", F.lower(text).alias("_folded")).mapInArrow(search, f"{kinds}, `{into}` array<struct<item: long, score: double, question_overlap: double, answer_overlap: double, first_word: long>>")


def item_indexes(items: DataFrame, key: str = "item_id", question: str = "text", answer: str | None = None) -> Iterator[ItemIndex]:
    """Indexes of all items, each of at most ``INDEX_WORDS`` words or one item, read one after the other."""
    told = F.col(answer) if answer else F.lit(None).cast("string")
    ids, asked, answers, size = [], [], [], 0
    for row in items.select(F.col(key).alias("id"), F.col(question).alias("q"), told.alias("a")).toLocalIterator():
        ids.append(row["id"])
        asked.append(row["q"])
        answers.append(row["a"])
        size += len((row["q"] or "").split()) + len((row["a"] or "").split())
        if size >= INDEX_WORDS:
            if index := build_index(ids, asked, answers):
                yield index
            ids, asked, answers, size = [], [], [], 0
    if index := build_index(ids, asked, answers):
        yield index


def match_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", question: str = "text", answer: str | None = None) -> DataFrame:
    """One row per document and benchmark item found in it.

    Returns the document's key, ``item_id``, ``score``, ``question_overlap``,
    ``answer_overlap`` and ``first_word``; see :func:`find_items`.
    """
    kind = items.schema[item_key].dataType.simpleString()
    fields = "score double, question_overlap double, answer_overlap double, first_word long"
    rows = docs.select(F.col(key), F.col(text).alias("_text"))
    parts = [find_items(rows, index, "_text").select(key, F.explode("matches").alias("m"))
             .select(key, F.get(F.lit(index.ids), F.col("m.item").cast("int")).cast(kind).alias("item_id"), "m.score", "m.question_overlap", "m.answer_overlap", "m.first_word")
             for index in item_indexes(items, item_key, question, answer)]
    if not parts:
        return rows.select(key, F.from_json(F.lit("{}"), f"item_id {kind}, {fields}").alias("m")).select(key, "m.*").where("false")
    return reduce(DataFrame.unionByName, parts)


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", question: str = "text", answer: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with their own columns."""
    for index in item_indexes(items, item_key, question, answer):
        docs = find_items(docs, index, text, into="_matches").where(F.size("_matches") == 0).drop("_matches")
    return docs
