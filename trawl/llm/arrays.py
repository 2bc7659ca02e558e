"""Texts as flat byte arrays: the vectorised helpers that the corpus operators share.

A batch of texts is one uint8 array with offsets (Arrow's own layout), so that
words, windows and their hashes come from a few numpy passes and no Python
object is made per word. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
# Odd multiplier of the rolling hash, its inverse modulo 2**64, and the
# constants of the finaliser that spreads a hash over all 64 bits.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
MIX_A, MIX_B = U64(0xFF51AFD7ED558CCD), U64(0xC4CEB9FE1A85EC53)
BYTE_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_POWERS = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = 1 << max(10, int(n - 1).bit_length())
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _POWERS[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values whose result looks random in every bit."""
    x = x ^ (x >> U64(33))
    x *= MIX_A
    x ^= x >> U64(33)
    x *= MIX_B
    x ^= x >> U64(33)
    return x


class Prefix:
    """Hashes of any ranges of a sequence of 64-bit values, in O(1) a range."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * powers(BASE, n), out=self.sums[1:])
        self.inverse = powers(BASE_INVERSE, n + 1)

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of values[start:end] for each pair; equal ranges hash equally."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def windows(self, size: int) -> np.ndarray:
        """Hash of each window of ``size`` values."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.inverse[: len(self.sums) - size])


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks else pa.array([], pa.large_binary())
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    text = np.frombuffer(data, np.uint8)[at[0]: at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return text, at - at[0]


def pieces(offsets: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Runs of whole rows [a, b) with at most ``most`` bytes, or one longer row."""
    a = 0
    while a < len(offsets) - 1:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + most, "right")) - 1)
        yield a, b
        a = b


def words(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words [^\\x20\\x09-\\x0D]+, and per row the index
    of its first word (one more entry at the end). Words never span rows."""
    inside = np.zeros(len(text) + 2, bool)
    inside[1:-1] = ~SPACE[text]
    edge = inside[1:] != inside[:-1]
    starts = np.flatnonzero(edge & inside[1:])
    ends = np.flatnonzero(edge & inside[:-1])
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(text))]
    cut = np.unique(cut[inside[cut] & inside[cut + 1]])
    if len(cut):  # a word touches the next row's first word
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    return starts, ends, np.searchsorted(starts, offsets, "left")


def lower_ascii(text: np.ndarray) -> np.ndarray:
    return np.where((text >= 65) & (text <= 90), text + 32, text).astype(np.uint8)


def word_names(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit name for each word; equal words have equal names."""
    out, a = np.zeros(len(starts), np.uint64), 0
    while a < len(starts):  # a part of the text at a time, so that memory stays small
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + (1 << 20), "right")))
        at = starts[a]
        out[a:b] = Prefix(BYTE_VALUE[text[at: ends[b - 1]]]).ranges(starts[a:b] - at, ends[a:b] - at)
        a = b
    return out


def least_in_windows(x: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each window of ``size`` values, by doubling."""
    if len(x) < size:
        return x[:0]
    have = 1
    while have * 2 <= size:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    rest = size - have
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length as one value; :func:`unpack` reads it back."""
    return b"".join(np.ascontiguousarray(c).tobytes() for c in columns)


def unpack(blocks: list, *kinds) -> list[np.ndarray]:
    """The columns of many packed values, put together."""
    width = sum(np.dtype(k).itemsize for k in kinds)
    out = [[] for _ in kinds]
    for block in blocks:
        n, at = len(block) // width, 0
        for kind, to in zip(kinds, out):
            to.append(np.frombuffer(block, kind, n, at))
            at += n * np.dtype(kind).itemsize
    return [np.concatenate(x) if x else np.zeros(0, k) for x, k in zip(out, kinds)]


def dealt(part: np.ndarray, parts: int, *columns: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """(part, packed columns) for every part that has rows; order is kept."""
    order = np.argsort(part.astype(np.uint16 if parts < 1 << 16 else np.uint32), kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    columns = [c[order] for c in columns]
    for p in np.flatnonzero(np.diff(cuts)):
        yield int(p), pack(*[c[cuts[p]: cuts[p + 1]] for c in columns])


def part_of(key: np.ndarray, parts: int) -> np.ndarray:
    """Part 0 .. parts-1 of a well-mixed 64-bit key, from its high half."""
    return ((key >> U64(32)) * U64(parts)) >> U64(32)
