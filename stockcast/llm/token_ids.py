"""Byte-pair token ids of whole Arrow text columns.

Texts are cut where the tokenizer cuts them whatever follows: in front of white
space. Each different piece of a chunk of texts is encoded once, and the ids
are then put together with NumPy. The ids equal those of the whole texts.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from stockcast.llm import textscan

CHUNK_BYTES = 8 << 20
END_MARK = "<|endoftext|>"

# How texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for pieces, where white space that stands before the last one in front of a word is a piece of its own.
SPLIT_PIECE = SPLIT.replace(r"|\s+(?!\S)", "")

# The UTF-8 bytes of white space beyond ASCII, as numbers.
WIDE = [int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def encoding(ranks: bytes, split: str = SPLIT) -> tiktoken.Encoding:
    """A byte-pair encoder from lines of base64 tokens and ranks; the mark for the end of a text has the id after them."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=split, mergeable_ranks=table, special_tokens={END_MARK: len(table)})


def blanks(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 texts belong to white space."""
    found = (data == 0x20) | (data - np.uint8(9) < 5)
    for lead, size in ((0xC2, 2), (0xE1, 3), (0xE2, 3), (0xE3, 3)):
        at = np.flatnonzero(data == lead)
        code = np.zeros(len(at), np.int64)
        for i in range(size):
            code = code << 8 | data[at + i]
        at = at[np.isin(code, WIDE)]
        for i in range(size):
            found[at + i] = True
    return found


def cut_pieces(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the pieces of texts start: at white space, and again at the last white space in front of a word.

    End marks count as texts of their own.
    """
    marks = [at for match in re.finditer(re.escape(END_MARK.encode()), data) for at in match.span()]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = edge[marks] = True
    blank = blanks(data)
    cut = edge[:-1] | blank
    cut[1:] &= edge[1:-1] | ~blank[:-1]
    last = np.flatnonzero(blank[:-2] & blank[1:-1] & ~blank[2:] & ~edge[2:-1]) + 1
    for _ in range(2):
        last -= data[last] & 0xC0 == 0x80
    cut[last] = True
    return np.flatnonzero(cut)


class TextEncoder:
    def __init__(self, ranks: bytes):
        self.encoder = encoding(ranks, SPLIT_PIECE)
        self.sizes = np.array([len(self.encoder.decode_single_token_bytes(i)) for i in range(self.encoder.n_vocab)])

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text; NULL counts as empty text."""
        for chunk in textscan.chunks(column, CHUNK_BYTES):
            ids, bounds = self._encode_chunk(chunk.data, chunk.bounds)
            for first, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                yield ids[first:stop]

    def _encode_chunk(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        starts = cut_pieces(data, bounds)
        offsets = np.append(starts, len(data)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        texts, piece = pieces.dictionary, pieces.indices.to_numpy()
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), END_MARK)[0].as_py()
        known = self.encoder.encode_to_numpy(joined, allowed_special="all")
        ends = np.cumsum(self.sizes[known])
        size = np.diff(np.frombuffer(texts.buffers()[1], np.int32)[:len(texts) + 1]).astype(np.int64)
        at = np.cumsum(size + len(END_MARK)) - size - len(END_MARK)
        first = np.searchsorted(ends, at, "right")
        count = (np.searchsorted(ends, at + size, "right") - first)[piece]
        total = np.append(0, np.cumsum(count))
        source = np.repeat((first[piece] - total[:-1]).astype(np.int32), count)
        source += np.arange(len(source), dtype=np.int32)
        return known[source], total[np.searchsorted(starts, bounds)]
