"""Vectorised scanning of Arrow text columns inside Spark tasks.

Texts are handled as one byte array per chunk of rows, so that tokenising and
hashing cost a few NumPy passes instead of Python work per word. Chunks hold
about ``CHUNK_BYTES``; one longer text forms a chunk of its own, which needs
some forty bytes of memory per byte of that text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 256 << 10

# The ASCII white space at which words are split: space and tab to carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
IS_WORD = np.ones(256, bool)
IS_WORD[list(SPACES)] = False

_FOLD = np.arange(256)
_FOLD[65:91] += 32
_RANDOM = np.random.Generator(np.random.PCG64(20_117)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PRIME = 0x9E3779B97F4A7C15
_INVERSE = pow(_PRIME, -1, 2**64)


@dataclass
class Chunk:
    """Rows ``first`` to ``stop`` of a column: their bytes, and where each row starts."""

    first: int
    stop: int
    data: np.ndarray
    bounds: np.ndarray


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into chunks of rows; NULL counts as empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    body = column.buffers()[2] if len(column) else None
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        stop = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        stop = min(stop, len(column))
        yield Chunk(first, stop, data[offsets[first]:offsets[stop]], offsets[first:stop + 1] - offsets[first])
        first = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole range."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_CACHE: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_CACHE.get("up", ())) < n:
        up, down = _powers(_PRIME, n), _powers(_INVERSE, n)
        if n > CHUNK_BYTES + 1:
            return up, down
        _CACHE.update(up=up, down=down)
    return _CACHE["up"], _CACHE["down"]


@dataclass
class Words:
    """Words of a chunk: byte positions, 64-bit hashes, and the first word of each row."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def words(chunk: Chunk, is_word: np.ndarray = IS_WORD, fold: bool = True) -> Words:
    """Find and hash every word; ``fold`` lower-cases A-Z first.

    ``rows`` has one entry more than the chunk has rows: row i holds the words
    ``rows[i]`` to ``rows[i + 1]``.
    """
    data = chunk.data
    inside = is_word[data]
    edge = np.empty(len(data) + 1, bool)
    edge[:-1], edge[-1:] = inside, False
    starts_here = edge.copy()
    starts_here[1:] &= ~edge[:-1]
    cut = chunk.bounds[1:-1]
    starts_here[cut] |= edge[cut]
    starts = np.flatnonzero(starts_here)
    ends_here = np.zeros(len(data) + 1, bool)
    ends_here[1:] = edge[:-1] & ~edge[1:]
    inner = cut[(cut > 0) & (cut < len(data))]
    ends_here[inner] |= edge[inner - 1]
    ends = np.flatnonzero(ends_here)
    up, down = _power_tables(len(data) + 1)
    table = _RANDOM[_FOLD] if fold else _RANDOM
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * up[:len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(starts, ends, hashes, np.searchsorted(starts, chunk.bounds))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each run of ``size`` consecutive words; shorter input gives one hash of all of it."""
    n = len(hashes)
    size = min(size, n)
    if n == 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n - size + 1, np.uint64)
    for i in range(size):
        out = out * np.uint64(_PRIME) + hashes[i:n - size + 1 + i]
    return mix(out + np.uint64(size))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order, by one sort."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values
