"""Removal of word passages that an earlier document already has.

The text of each document is recompressed: in every round, runs of one symbol
and pairs of neighbouring symbols become new symbols. Whether two neighbours
merge depends on their names alone, and a name is a hash of what it stands for,
so all tasks name the same symbol alike without a shared dictionary, and equal
passages get the same symbols inside wherever they stand. The borders that
survive most rounds serve as anchors: documents that share the symbols around
one are compared window by window (see repeats.py), which verifies the repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .arrays import U64, Prefix, flat, mix, pieces, word_names, words
from .repeats import covered, keyed, repeated_windows, result

SLICE = 1 << 20  # words worked on at once


def recompressed(v: np.ndarray, prefix: Prefix) -> tuple[np.ndarray, np.ndarray]:
    """Priority and name of the border before each word from the third on.

    Both depend on two words on either side. The priority puts borders that
    survive both rounds first, then those that survive one.
    """
    def merge(left: np.ndarray, right: np.ndarray, turn: int) -> np.ndarray:
        bit = U64(turn)
        return (left == right) | (((left >> bit) & U64(1) == 0) & ((right >> bit) & U64(1) == 1))

    gone = merge(v[:-1], v[1:], 7)  # the border before word i + 1
    # The symbols of the second round that meet at border p: one word, or a merged pair.
    one, odd = v[2:-1], U64(0x9E3779B97F4A7C15)
    left = np.where(gone[:-2], mix(v[:-3] * odd + v[1:-2]), v[1:-2])
    right = np.where(gone[2:], mix(one * odd + v[3:]), one)
    level = 2 - gone[1:-1].astype(np.uint64) - (gone[1:-1] | merge(left, right, 11))
    name = prefix.windows(4)
    return ((U64(2) - level) << U64(62)) | (name >> U64(2)), name


def word_units(size: int):
    def units(batch: pa.RecordBatch) -> Iterator[tuple]:
        text, offsets = flat(batch.column("__text"))
        for a, b in pieces(offsets):
            own = offsets[a: b + 1] - offsets[a]
            own_text = text[offsets[a]: offsets[b]]
            starts, ends, at = words(own_text, own)
            names = word_names(own_text, starts, ends)
            if len(names) <= SLICE or b > a + 1:
                yield a, 0, names, at
                continue
            for skipped in range(0, len(names), SLICE):
                v = names[skipped: skipped + SLICE + size - 1]
                yield a, skipped, v, np.array([0, len(v)])
    return units


def cut_words(size: int):
    def cut(batch: pa.RecordBatch) -> Iterator[tuple]:
        text, offsets = flat(batch.column("__text"))
        found = batch.column("__found").to_pylist()
        for a, b in pieces(offsets):
            own, own_text = offsets[a: b + 1] - offsets[a], text[offsets[a]: offsets[b]]
            starts, ends, at = words(own_text, own)
            gone = covered(found[a:b], at, size)
            row = np.repeat(np.arange(b - a), np.diff(at))
            new = gone.copy()
            new[1:] &= ~gone[:-1] | (row[1:] != row[:-1])
            # Kept bytes: those of kept words, and one blank after each.
            change = np.zeros(len(own_text) + 2, np.int8)
            change[starts[~gone]] += 1
            more = np.minimum(ends[~gone] + 1, own[row[~gone] + 1])
            np.add.at(change, more, -1)
            keep = np.cumsum(change[: len(own_text)], dtype=np.int8) > 0
            blank = np.zeros(len(own_text) + 1, bool)
            blank[ends] = True
            blank[starts] = False  # the next row's first word may begin there
            out = np.where(blank[:-1], np.uint8(32), own_text)[keep]
            to = np.append(0, np.cumsum(keep))[own]
            kept = [out[x:y].tobytes().removesuffix(b" ") for x, y in zip(to[:-1], to[1:])]
            count = lambda x: np.bincount(row[x], minlength=b - a)
            yield a, b, (np.diff(at), count(gone), count(new), kept)
    return cut


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 13) -> DataFrame:
    """``docs`` without the words that a window of ``size`` words covers which
    also starts in a document with a smaller id.

    Adds n_units (words), n_removed, n_spans (removed runs) and kept (the
    remaining words joined by one space, UTF-8). Words are [^\\x20\\x09-\\x0D]+;
    windows are judged on the input. Nulls, repeated rows and long texts: see
    repeats.py. Columns of ``docs`` with those names are replaced.
    """
    rows = keyed(docs, id_col, text_col)
    found = repeated_windows(rows, word_units(size), size, 2, 2, recompressed, "<u8",
                             lambda names: Prefix(names).windows(size))
    return result(docs, found, cut_words(size))
