"""Quality rules on repeated text, found with suffix arrays.

The words of each text are put into a suffix array by prefix doubling, many
texts at a time: the first step tells texts apart, so no suffix ever ties with
one of another text. Neighbours in the array that agree on at least
``MIN_REPEAT`` words bound longest-common-prefix intervals, whose strings are
the maximal repeated substrings. Their spans are united per text, and a text
fails when they cover too much of it or when the longest one is too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.textscan import IS_WORD, chunks, words

MIN_REPEAT = 8
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MAX_LONGEST_SHARE = 0.2
SHORT_REPEAT = 50


def suffix_ranks(symbols: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Rank of every suffix by its first 1, 2, 4, ... words, until none tie.

    Row i holds the symbols ``rows[i]`` to ``rows[i + 1]``; suffixes end with
    their row. Equal ranks mean equal words over the whole depth.
    """
    n = len(symbols)
    stop = np.repeat(rows[1:], np.diff(rows))
    order = np.lexsort((symbols, stop))
    head = np.ones(n, bool)
    head[1:] = (symbols[order][1:] != symbols[order][:-1]) | (stop[order][1:] != stop[order][:-1])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    levels, depth = [rank], 1
    lone = head & np.append(head[1:], True)
    tied = order[~lone]
    while len(tied):
        rank = rank.copy()
        ahead = tied + depth
        follow = np.where(ahead < stop[tied], levels[-1][np.minimum(ahead, n - 1)] + 1, 0)
        by = np.lexsort((follow, levels[-1][tied]))
        tied, group, follow = tied[by], levels[-1][tied[by]], follow[by]
        opens = np.ones(len(tied), bool)
        opens[1:] = group[1:] != group[:-1]
        slot = group + np.arange(len(tied)) - np.maximum.accumulate(np.where(opens, np.arange(len(tied)), 0))
        head = opens.copy()
        head[1:] |= follow[1:] != follow[:-1]
        rank[tied] = slot[np.maximum.accumulate(np.where(head, np.arange(len(tied)), 0))]
        levels.append(rank)
        tied = tied[~(head & np.append(head[1:], True))]
        depth *= 2
    return levels


def repeated_lengths(symbols: np.ndarray, rows: np.ndarray, least: int = MIN_REPEAT) -> np.ndarray:
    """For every word, the length of the longest repeated substring that starts there, or 0 below ``least``."""
    out = np.zeros(len(symbols), np.int64)
    if not len(symbols):
        return out
    levels = suffix_ranks(symbols, rows)
    floor = least.bit_length() - 1
    if len(levels) <= floor:
        return out
    stop = np.repeat(rows[1:], np.diff(rows))
    by_rank = np.flatnonzero(np.bincount(levels[floor], minlength=len(symbols))[levels[floor]] > 1)
    order = by_rank[np.argsort(levels[-1][by_rank], kind="stable")]
    left, right = order[:-1], order[1:]
    common = np.zeros(len(left), np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        inside = (a < stop[left]) & (b < stop[right])
        ranks = levels[depth]
        same = inside & (ranks[np.minimum(a, len(symbols) - 1)] == ranks[np.minimum(b, len(symbols) - 1)])
        common += same * (1 << depth)
    common[common < least] = 0
    np.maximum.at(out, left, common)
    np.maximum.at(out, right, common)
    return out


def score_repetition(docs: DataFrame, key: str = "doc_id", text: str = "text", max_covered: float = 0.3, max_longest_share: float = MAX_LONGEST_SHARE, short_repeat: int = SHORT_REPEAT, min_words: int = 20) -> DataFrame:
    """Word, symbol, line and repetition counts of every text, and whether it passes.

    Returns the key, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier one), ``n_repeat_words`` (words
    covered by repeated substrings of at least eight words), ``base_failed``
    (fewer than ``min_words`` words, or more than ``max_covered`` of them
    covered), ``kept`` and ``longest_repeat``. A text that passes the base rule
    is dropped when one substring longer than both ``short_repeat`` words and
    ``max_longest_share`` of the text occurs twice. NULL and empty texts have
    no words and fail.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "longest_repeat"]

    def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[bounds])

    def dup_lines(body: bytes) -> int:
        lines = [line for line in body.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    def score(batches):
        for batch in batches:
            parts = [np.zeros((0, 6), np.int64)]
            for chunk in chunks(batch.column(1)):
                found = words(chunk, fold=False)
                length = repeated_lengths(found.hashes, found.rows)
                n = np.diff(found.rows)
                edges = np.zeros(len(length) + 1, np.int64)
                at = np.flatnonzero(length)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + length[at], -1)
                longest = np.zeros(len(n), np.int64)
                np.maximum.at(longest, np.searchsorted(found.rows, at, "right") - 1, length[at])
                body = chunk.data.tobytes()
                parts.append(np.stack([
                    n, per_row(IS_WORD[chunk.data] & ((chunk.data & 0xC0) != 0x80), chunk.bounds), per_row(SYMBOLS[chunk.data], chunk.bounds),
                    np.array([dup_lines(body[a:b]) for a, b in zip(chunk.bounds[:-1], chunk.bounds[1:])]),
                    per_row(np.cumsum(edges)[:-1] > 0, found.rows), longest], 1))
            table = np.concatenate(parts)
            n, covered, longest = table[:, 0], table[:, 4], table[:, 5]
            failed = (n < min_words) | (100 * covered > round(100 * max_covered) * n)
            kept = ~failed & ~((longest > short_repeat) & (longest > max_longest_share * n))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(table[:, i]) for i in range(5)), pa.array(failed), pa.array(kept), pa.array(longest)], [key, *names])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text)).mapInArrow(score, f"`{key}` {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, longest_repeat long")
