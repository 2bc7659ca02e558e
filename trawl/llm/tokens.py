"""Token ids of whole texts, at the cost of encoding each distinct chunk once.

A tokenizer splits a text into pieces before it merges bytes, and a blank that
a non-blank character follows always starts a new piece. So a text may be cut
there, and the chunks encoded one by one. Most chunks are words that occur
again and again: each task keeps the ids of those that it has met.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from .arrays import BYTE_VALUE, SPACE, Prefix, flat, pieces

KEEP = 4_000_000  # chunks remembered at once
_ENCODERS = {}


def chunk_starts(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Row starts, and single blanks between non-blank characters.

    Outside ASCII, blanks have the lead bytes C2, E1, E2 and E3."""
    solid = ~SPACE & (np.arange(256) > 0x20)
    lead = solid & ~np.isin(np.arange(256), [0x7F, 0xC2, 0xE1, 0xE2, 0xE3])
    cut = np.zeros(len(text), bool)
    cut[1:-1] = (text[1:-1] == 0x20) & lead[text[2:]] & ~SPACE[text[:-2]]
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    last = offsets[1:-1] - 1  # a blank that ends a row
    last = last[last >= 0]
    ends = last[text[last] == 0x20] if len(text) else last
    cut[ends[~np.isin(ends, offsets[:-1])]] = False
    return np.flatnonzero(cut)


class Encoder:
    """Encodes batches of texts with the tokenizer in a file."""

    def __init__(self, data: str):
        self.tokenizer = Tokenizer.from_str(data)
        self.forget()

    def forget(self) -> None:
        self.names = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.n = np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def learn(self, names: np.ndarray, chunks: list) -> None:
        n = np.zeros(len(chunks), np.int64)
        for a in range(0, len(chunks), 20_000):
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(chunks[a: a + 20_000], add_special_tokens=False)]
            n[a: a + len(ids)] = [len(x) for x in ids]
            own = np.fromiter((i for x in ids for i in x), np.uint32, int(n[a: a + len(ids)].sum()))
            while self.used + len(own) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[self.used: self.used + len(own)] = own
            self.used += len(own)
        at = self.used - n.sum() + np.append(0, np.cumsum(n)[:-1]) if len(n) else n
        where = np.searchsorted(self.names, names)
        self.names, self.at, self.n = (np.insert(x, where, y) for x, y in ((self.names, names), (self.at, at), (self.n, n)))

    def encode(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all rows, offset of each row's ids)."""
        starts = chunk_starts(text, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(text))
        names, first, which = np.unique(Prefix(BYTE_VALUE[text]).ranges(starts, ends), return_index=True, return_inverse=True)
        if len(self.names) > KEEP:
            self.forget()
        at = np.searchsorted(self.names, names)
        new = np.ones(len(names), bool)
        inside = at < len(self.names)
        new[inside] = self.names[at[inside]] != names[inside]
        if new.any():
            data = text.tobytes()
            self.learn(names[new], [data[a:b].decode("utf-8", "replace") for a, b in zip(starts[first[new]], ends[first[new]])])
            at = np.searchsorted(self.names, names)
        n = self.n[at][which]
        upto = np.append(0, np.cumsum(n))
        ids = self.ids[np.repeat(self.at[at][which] - upto[:-1], n) + np.arange(upto[-1])]
        return ids, upto[np.searchsorted(starts, offsets)]


def encoder(data: str) -> Encoder:
    """The task's encoder for a tokenizer file's content, kept between tasks."""
    key = hash(data)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(data)
    return _ENCODERS[key]


def encoded(texts: pa.Array, data: str, end: int) -> Iterator[tuple[int, list]]:
    """(first row, ids of each row with ``end`` appended), part by part."""
    text, offsets = flat(texts)
    for a, b in pieces(offsets):
        ids, at = encoder(data).encode(text[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
        ids = np.insert(ids, at[1:], end)
        at = at + np.arange(len(at))
        yield a, [ids[x:y] for x, y in zip(at[:-1], at[1:])]
