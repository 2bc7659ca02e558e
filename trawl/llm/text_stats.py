"""Counts of words, symbols, repeated lines and repeated phrases of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .arrays import BYTE_VALUE, SPACE, Prefix, flat, mix, pieces, word_names, words

NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
PHRASE = 5
LOW = np.uint64((1 << 20) - 1)


def later_copies(row: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry: is an earlier one of its row equal, is any other. Rows ascend."""
    later, any_ = np.zeros(len(row), bool), np.zeros(len(row), bool)
    # Few names occur twice in a row; a plain sort of values finds them fast.
    both = name ^ mix(np.arange(row[-1] + 1 if len(row) else 0, dtype=np.uint64))[row]
    found = np.sort(both)
    twice = found[1:][found[1:] == found[:-1]]
    if len(twice):
        marked = np.zeros(int(LOW) + 1, bool)  # by their low bits; a few others come along
        marked[twice & LOW] = True
        at = np.flatnonzero(marked[both & LOW])
        order = at[np.lexsort((name[at], row[at]))]  # stable: equal entries keep their order
        same = (row[order[1:]] == row[order[:-1]]) & (name[order[1:]] == name[order[:-1]])
        later[order[1:]] = same
        any_[order[1:]] |= same
        any_[order[:-1]] |= same
    return later, any_


def text_stats(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, one column of counts for each of NAMES), part by part.

    word_chars: code points in words; n_symbols: characters of #*$%&|<>;
    n_dup_lines: lines with a word that equal an earlier line; n_repeat_words:
    words in phrases of five words that the text has twice or more.
    """
    text, offsets = flat(texts)
    for a, b in pieces(offsets):
        x, own = text[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a]
        starts, ends, first = words(x, own)
        count = lambda flags: np.diff(np.searchsorted(np.flatnonzero(flags), own))
        row = np.repeat(np.arange(b - a), np.diff(first))

        line = np.zeros(len(x) + 1, bool)  # where a line begins
        line[own] = True
        line[1:][x == 10] = True
        begin = np.flatnonzero(line[:-1])
        stop = np.append(begin[1:], len(x))
        ended = (stop > begin) & (x[np.maximum(stop, 1) - 1] == 10) if len(x) else stop > begin
        solid = np.append(0, np.cumsum(~SPACE[x]))
        full = solid[stop] > solid[begin]
        begin, stop = begin[full], (stop - ended)[full]
        line_row = np.searchsorted(own, begin, "right") - 1
        dup, _ = later_copies(line_row, Prefix(BYTE_VALUE[x]).ranges(begin, stop))

        n = max(0, len(row) - PHRASE + 1)
        covered = np.zeros(len(row) + 1, np.int32)
        if n:
            whole = np.flatnonzero(row[:n] == row[PHRASE - 1:])
            _, again = later_copies(row[whole], Prefix(word_names(x, starts, ends)).windows(PHRASE)[whole])
            covered[whole[again]] += 1
            np.subtract.at(covered, whole[again] + PHRASE, 1)
        repeated = np.cumsum(covered[:-1]) > 0
        yield a, np.stack([np.diff(first), np.diff(solid[own]) - count((x & 0xC0) == 0x80), count(SYMBOL[x]),
                           np.bincount(line_row, dup, b - a).astype(np.int64), np.bincount(row, repeated, b - a).astype(np.int64)])
