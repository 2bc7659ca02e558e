"""Benchmark passages inside training documents, found despite changed words.

Spaced seeds: a mask keeps some of a few neighbouring words and ignores the
rest, so a changed word spoils only the seeds that keep it. The words kept at
every place of every benchmark item are hashed, and so are those at every
place of every document; equal hashes propose an alignment, which is then
compared word by word around the hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import U64, flat, lower_ascii, mix, pieces, word_names, words

# Any 13 words with 3 of them changed still match one of these masks somewhere.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 3, 4, 5), (0, 1, 6, 8, 9))
WINDOW, CHANGED = 13, 3
# Items of under 11 words are too short for the masks. Cut into one run more
# than the words that may change, they keep one run whole.
SHORT = 11
TINY = 4  # an item of fewer words is an everyday phrase: only a document that is nothing else leaks it
COMPARED = 2_000_000  # words compared at once
BLOCK_WORDS = 2_000_000  # benchmark words that one pass over the documents carries along


def seeds(names: np.ndarray, mask: tuple, salt: int) -> np.ndarray:
    """Hash of the kept words at each place."""
    n = len(names) - mask[-1]
    total = np.full(max(n, 0), salt, np.uint64)
    for i, at in enumerate(mask):
        total = total * U64(0x9E3779B97F4A7C15) + names[at: at + n] if n > 0 else total
    return mix(total)


class Benchmark:
    """The words of benchmark items, and their seeds sorted by hash."""

    def __init__(self, items: pa.Table):
        text, offsets = flat(items.column("text"))
        text = lower_ascii(text)
        starts, ends, self.first = words(text, offsets)
        self.names, self.ids = word_names(text, starts, ends), items.column("id").to_numpy()
        self.item = np.repeat(np.arange(len(self.ids)), np.diff(self.first))
        self.size = np.diff(self.first)
        parts = CHANGED * self.size // WINDOW + 1
        run = np.where(self.size < SHORT, self.size // parts, 0)[self.item]
        inside = np.arange(len(self.item)) - self.first[self.item]
        self.seeds = []
        for salt, mask in enumerate((*MASKS, *(tuple(range(n)) for n in range(1, SHORT) if (run == n).any()))):
            n = max(0, len(self.names) - mask[-1])
            use = self.item[:n] == self.item[mask[-1]:] if n else np.zeros(0, bool)
            if salt >= len(MASKS):
                use &= (run[:n] == len(mask)) & (inside[:n] % len(mask) == 0)
            place = np.flatnonzero(use)
            hashes = seeds(self.names, mask, salt)[place]
            order = np.argsort(hashes)
            sieve = np.zeros(1 << 22, bool)
            sieve[hashes >> U64(42)] = True
            self.seeds.append((mask, salt, hashes[order], place[order], sieve))

    def hits(self, names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct (row, item, shift) that a seed proposes: word w of the item
        lies at word w + shift of ``names``."""
        row = np.repeat(np.arange(len(first) - 1), np.diff(first))
        found = []
        for mask, salt, hashes, place, sieve in self.seeds:
            own = seeds(names, mask, salt)
            at = np.flatnonzero(sieve[own >> U64(42)])
            at = at[row[at] == row[at + mask[-1]]]
            lo, hi = np.searchsorted(hashes, own[at], "left"), np.searchsorted(hashes, own[at], "right")
            n = hi - lo
            q = place[np.repeat(lo - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())] if len(at) else lo
            p = np.repeat(at, n)
            found.append(np.stack([row[p], self.item[q], p - q]))
        found = np.unique(np.concatenate(found, axis=1), axis=1)
        return found[0], found[1], found[2]

    def verified(self, names: np.ndarray, first: np.ndarray) -> Iterator[np.ndarray]:
        """Columns row, item, start, length, matches of aligned passages in
        which some WINDOW words (or the whole item, if shorter) hold CHANGED
        changed words at most (shorter: in proportion)."""
        row, item, shift = self.hits(names, first)
        a = np.maximum(self.first[item], first[row] - shift)
        n = np.minimum(self.first[item + 1], first[row + 1] - shift) - a
        size = np.minimum(WINDOW, self.size[item])
        fits = (n >= size) & ((size >= TINY) | (np.diff(first)[row] == size))
        row, item, shift, a, n, size = (x[fits] for x in (row, item, shift, a, n, size))
        upto = np.append(0, np.cumsum(n))
        lo = 0
        while lo < len(n):  # alignments of a few million words at a time
            hi = max(lo + 1, int(np.searchsorted(upto, upto[lo] + COMPARED, "right")) - 1)
            k = np.repeat(np.arange(lo, hi), n[lo:hi])
            at = np.arange(len(k)) - (upto[k] - upto[lo])  # place in the alignment
            total = np.append(0, np.cumsum(self.names[a[k] + at] == names[a[k] + at + shift[k]]))
            here = np.flatnonzero(at + size[k] <= n[k])
            w = size[k[here]]
            good = here[total[here + w] - total[here] >= w - CHANGED * w // WINDOW]
            which, x = np.unique(k[good], return_index=True)
            y = np.append(x, len(good))[1:] - 1
            begin, stop = good[x], good[y] + size[which]
            yield np.stack([row[which], item[which], a[which] + at[begin] + shift[which] - first[row[which]], stop - begin, total[stop] - total[begin]])
            lo = hi


def _passages(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_col: str, item_text_col: str) -> DataFrame:
    """(__id, __name, item, start, n_words, n_matched) of every aligned passage;
    __name is a hash of the document's text."""
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(size // (6 * BLOCK_WORDS)) + 1
    rows = docs.select(F.col(id_col).cast("long").alias("__id"), F.xxhash64(text_col).alias("__name"), F.col(text_col).alias("__text"))
    found = None
    for block in range(blocks):
        against = Benchmark(items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow())

        def run(batches: Iterator[pa.RecordBatch], against: Benchmark = against) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text, offsets = flat(batch.column("__text"))
                for a, b in pieces(offsets):
                    own = lower_ascii(text[offsets[a]: offsets[b]])
                    starts, ends, first = words(own, offsets[a: b + 1] - offsets[a])
                    for row, item, *rest in against.verified(word_names(own, starts, ends), first):
                        row = pa.array(row + a)
                        yield pa.record_batch([batch.column("__id").take(row), batch.column("__name").take(row),
                                               pa.Array.from_pandas(against.ids[item]).cast(pa.int64()), *map(pa.array, rest)],
                                              names=["__id", "__name", "item", "start", "n_words", "n_matched"])

        one = rows.mapInArrow(run, "__id long, __name long, item long, start long, n_words long, n_matched long")
        found = one if found is None else found.unionByName(one)
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id_col, item_col, start, n_words, n_matched): per document and benchmark
    item the longest passage of the item that the document holds.

    start counts the document's words [^\\x20\\x09-\\x0D]+ from 0; A-Z match a-z.
    The benchmark travels with the tasks in blocks of about BLOCK_WORDS words,
    one pass over the documents for each, so a large benchmark costs passes,
    not memory. Null and empty texts match nothing. Items of fewer than 4
    words match only documents that hold nothing else. Rows of one id, or
    without id, give their longest passage once.
    """
    found = _passages(docs, benchmark, id_col, text_col, item_col, item_text_col)
    best = found.groupBy("__id", "item").agg(F.max(F.struct("n_matched", -F.col("start"), "n_words")).alias("best"))
    return best.select(F.col("__id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.col2")).alias("start"),
                       F.col("best.n_words").alias("n_words"), F.col("best.n_matched").alias("n_matched"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in which :func:`find_leaks` finds nothing. Rows that
    share an id, or have none, are judged each by its own text."""
    leaks = _passages(docs, benchmark, id_col, text_col, item_col, item_text_col).select("__id", "__name").distinct()
    return docs.join(leaks, F.col(id_col).cast("long").eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__name")), "left_anti")
