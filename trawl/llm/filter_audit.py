"""How five text filters interact: what each removes in every order of them.

Documents are judged once by all filters. With five filters there are 32
subsets, and a document becomes a 32-bit word that has a bit for each subset
it survives. Added up bit by bit, the words give the survivors of every subset,
and every order of the filters is read off these 32 numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .arrays import flat, pieces, word_names, words
from .text_stats import later_copies

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#$%&*|")] = True
SURVIVED = np.array([sum(1 << subset for subset in range(SUBSETS) if not subset & failed) for failed in range(SUBSETS)], np.uint32)

# Every order of the filters, step by step: the filters before it and with it.
_STEPS = [("".join(FILTERS[f] for f in order), step, order[step - 1], sum(1 << f for f in order[: step - 1]))
          for order in permutations(range(len(FILTERS))) for step in range(1, len(FILTERS) + 1)]
ORDER, STEP = [s[0] for s in _STEPS], np.array([s[1] for s in _STEPS], np.int32)
OWN, BEFORE = (np.array([s[i] for s in _STEPS]) for i in (2, 3))
AFTER = BEFORE | (1 << OWN)

LABELS = ("every", "good", "toxic")
RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, bits of the filters A to D that each text fails), part by part."""
    text, offsets = flat(texts)
    for a, b in pieces(offsets):
        x, own = text[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a]
        starts, ends, first = words(x, own)
        row, n = np.repeat(np.arange(b - a), np.diff(first)), np.diff(first)
        again, _ = later_copies(row, word_names(x, starts, ends))
        count = lambda flags: np.diff(np.append(0, np.cumsum(flags))[own])
        distinct = n - np.bincount(row, again, b - a).astype(np.int64)
        failed = (n < 100, 100 * distinct < 80 * n, 100 * count((x >= 65) & (x <= 90)) > 10 * count((x & 0xC0) != 0x80), count(SYMBOL[x]) > 0)
        yield a, sum(f.astype(np.int32) << i for i, f in enumerate(failed))


def positional_counts(survived: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit.

    Carry-save adders turn three words of one weight into a word of that
    weight and one of twice the weight, until two words a weight are left.
    """
    total, weight, now = np.zeros(32, np.int64), 1, survived.astype("<u4")
    while len(now):
        carried = []
        while len(now) > 2:
            third = len(now) // 3
            x, y, z, rest = now[:third], now[third: 2 * third], now[2 * third: 3 * third], now[3 * third:]
            carried.append((x & y) | (z & (x ^ y)))
            now = np.concatenate([x ^ y ^ z, rest])
        total += weight * np.unpackbits(now.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little").sum(0, dtype=np.int64)
        now, weight = np.concatenate(carried) if carried else now[:0], weight * 2
    return total


def survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map task: one row a part, with the survivors of every subset among all,
    good and toxic documents."""
    found = {}
    for batch in batches:
        part = batch.column("part").dictionary_encode()
        code, word = part.indices.to_numpy(), SURVIVED[batch.column("failed").to_numpy()]
        marked = [np.ones(len(word), bool), *(batch.column(c).to_numpy(zero_copy_only=False) for c in LABELS[1:])]
        for i, name in enumerate(part.dictionary.to_pylist()):
            counts = np.stack([positional_counts(word[(code == i) & m]) for m in marked])
            found[name] = found.get(name, 0) + counts
    yield pa.record_batch([pa.array(list(found), pa.string()), *(pa.array([list(c[i]) for c in found.values()], pa.list_(pa.int64())) for i in range(3))],
                          names=["part", *LABELS])


def every_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A part's survivors to its rows for every order and step."""
    for batch in batches:
        for part, *counts in zip(*(batch.column(c).to_pylist() for c in ("part", *LABELS))):
            every, good, toxic = (np.array(c, np.int64) for c in counts)
            removed = every[BEFORE] - every[AFTER]
            failing = every[0] - every[1 << OWN]
            alone = every[(SUBSETS - 1) ^ (1 << OWN)] - every[SUBSETS - 1]
            shared = np.bincount(OWN, removed).astype(np.int64)[OWN]
            yield pa.record_batch([pa.array([part] * len(ORDER), pa.string()), pa.array(ORDER), pa.array(STEP), *map(pa.array, (
                every[AFTER], removed, failing - removed, alone, good[BEFORE] - good[AFTER], toxic[BEFORE] - toxic[AFTER], shared))],
                names=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])


def filter_interactions(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """For every value of ``part_col``, order of the filters and step of it, how
    many documents the filter keeps and removes there.

    A text fails A with under 100 words [^\\x20\\x09-\\x0D]+, B if under 80 % of
    them are distinct, C if over 10 % of its characters are A-Z, D if it holds
    any of #$%&*|, and E if a row with a smaller id has the same text.

    kept, removed: documents after and at the step; redundant: failing, but
    removed earlier; unique_fails: failing no other filter; good_lost,
    toxic_lost: removed ones with quality = 1 or toxic = 1 in ``labels``;
    shapley: removed by the filter in all 120 orders together.

    A null text is empty, a null part is ''. Rows without id never fail E and
    have no labels; rows of one id count each. Of an id's several labels, any
    that says 1 counts. No documents give no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.md5(text)).alias("name"), text.alias("text"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, failed in text_failures(batch.column("text")):
                part = batch.slice(a, len(failed))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(failed, pa.int32())], names=["id", "part", "name", "failed"])

    table = materialize(rows.mapInArrow(judged, "id long, part string, name binary, failed int"))
    first = table.where("id is not null").groupBy("name").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    marks = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    repeats = F.when(F.col("id").isNotNull() & F.col("first").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    whole = table.join(first, ["name", "id"], "left").join(marks, "id", "left").select(
        "part", (F.col("failed") + repeats).alias("failed"), *[F.coalesce(c, F.lit(False)).alias(c) for c in LABELS[1:]])
    counts = whole.mapInArrow(survivors, "part string, " + ", ".join(f"{c} array<long>" for c in LABELS))
    total = counts.groupBy("part").agg(*[F.array(*[F.sum(F.col(c)[i]) for i in range(SUBSETS)]).alias(c) for c in LABELS])
    return total.mapInArrow(every_order, RESULT)
