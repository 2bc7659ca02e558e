"""Training sequences of a fixed length, packed from whole documents.

Bin completion: the largest document left opens a sequence, and the fillings
that could complete it are tried from the fullest on. The first descent takes
the best fit each time and gives the incumbent; from then on a branch is left
as soon as it has wasted more than a better plan could afford. All this runs on
the number of documents of each length, one filling for as many sequences as
the counts allow, so the driver's work depends on the sequence length, not on
the number of documents. Spark then deals the documents of each length out to
the places planned for it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .tokens import encoded


EFFORT = 2_000_000  # lengths looked at after the incumbent; a plan that is proven least ends the search before


def fillings(counts: np.ndarray, room: int, waste: int) -> Iterator[list[int] | None]:
    """Sets of lengths, largest first, that leave at most ``waste`` of ``room``:
    fullest first, and of these the ones with more of the largest lengths.

    None stands for a dominated one: a document left over would still fit, or
    fit in place of a smaller one.
    """
    room, waste = int(room), int(waste)
    have = np.flatnonzero(counts[: room + 1])
    have = [int(x) for x in have[have > 0][::-1]]
    # reach[i]: bit s is set if lengths from the i-th on can sum up to s.
    full = (1 << (room + 1)) - 1
    reach = [1]
    for x in reversed(have):
        sums, k, step = reach[-1], min(int(counts[x]), room // x), 1
        while k > 0:  # 1, 2, 4, ... copies and the rest
            step = min(step, k)
            sums |= (sums << (x * step)) & full
            k -= step
            step *= 2
        reach.append(sums)
    reach.reverse()

    def sets(i: int, left: int) -> Iterator[list[int]]:
        if left == 0:
            yield []
            return
        for j in range(i, len(have)):
            if not reach[j] >> left & 1:
                return
            x = have[j]
            for k in range(min(int(counts[x]), left // x), 0, -1):
                if reach[j + 1] >> (left - k * x) & 1:
                    for rest in sets(j + 1, left - k * x):
                        yield [x] * k + rest

    def dominated(found: list[int], gap: int) -> bool:
        left = [x for x in have if counts[x] > found.count(x)]
        return any(x <= gap or any(y < x <= y + gap for y in found) for x in left)

    for total in range(room, max(room - waste, 0) - 1, -1):
        if reach[0] >> total & 1:
            for found in sets(0, total):
                yield found if total == room or not dominated(found, room - total) else None


def filling(counts: np.ndarray, room: int) -> list[int]:
    """Lengths, largest first, that fill ``room`` as far as ``counts`` allow."""
    return next(fillings(counts, room, room))


def completed(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """(lengths in a sequence, number of such sequences) that take up all
    documents, in as few sequences as the search finds."""
    counts, size = counts.astype(np.int64).copy(), len(counts) - 1
    lengths = np.arange(size + 1)
    total, effort, best, fewest = int(counts @ lengths), EFFORT, [], None
    path, used = [], 0  # (option taken, lengths, times) of each level

    def take(option: int) -> bool:
        """Open sequences with the largest document by the level's option:
        fillings in order, each as often as possible, then once."""
        nonlocal used, effort
        largest = int(np.flatnonzero(counts)[-1])
        spare = size if fewest is None else (fewest - 1) * size - total - (used * size - (total - int(counts @ lengths)))
        if spare < 0:
            return False
        counts[largest] -= 1
        cost, passed, found = 50 + int(np.count_nonzero(counts)), 0, None
        for found in fillings(counts, size - largest, min(spare, size - largest)):
            effort -= cost * (fewest is not None)
            passed += found is not None
            if passed > option // 2 or effort <= 0:
                break
        found = found if passed > option // 2 else None
        counts[largest] += 1
        if found is None:
            return False
        own = np.bincount([largest, *found], minlength=size + 1)
        times = 1 if option % 2 else int((counts[own > 0] // own[own > 0]).min())
        counts[:] -= own * times
        used += times
        path.append((option, [largest, *found], times))
        return True

    option = 0
    while True:
        while counts.any() and take(option):
            option = 0
        if not counts.any() and (fewest is None or used < fewest):
            best, fewest = [(found, times) for _, found, times in path], used
        if effort <= 0 or not path or fewest * size - total < size:
            return best
        option, found, times = path.pop()
        option += 1 if times > 1 or option % 2 else 2  # once is the same as often if there is one
        counts += np.bincount(found, minlength=size + 1) * times
        used -= times


def plan(counts: np.ndarray) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset): the documents of a
    length, from that rank on up to the next row's, lie at ``offset`` of
    consecutive sequences. counts[n] is the number of documents of length n;
    the last index is the sequence length."""
    ranks, sequence, rows = np.zeros(len(counts), np.int64), 0, []
    for lengths, times in completed(counts):
        at = 0
        for n in lengths:
            rows.append((n, ranks[n], sequence, at))
            ranks[n] += times
            at += n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def token_pieces(data: str, end: int, size: int):
    """Map task: documents to pieces of ``size`` tokens at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, rows in encoded(batch.column("__text"), data, end):
                row, piece, start, length, crc = [], [], [], [], []
                for i, ids in enumerate(rows):
                    cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)] if len(ids) > size else [0, len(ids)]
                    for k, (x, y) in enumerate(zip(cuts[:-1], cuts[1:])):
                        row.append(a + i)
                        piece.append(k)
                        start.append(x)
                        length.append(y - x)
                        crc.append(zlib.crc32(ids[x:y].astype("<u4").tobytes()))
                yield pa.record_batch([batch.column("__id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), *[pa.array(x, pa.int64()) for x in (start, length, crc)]],
                                      names=["__id", "piece", "start", "length", "ids_crc32"])
    return run


def pack_sequences(docs: DataFrame, tokenizer_file: str, end: int = 0, size: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, piece, start, length, ids_crc32, sequence_id, offset) for every
    piece of every row of ``docs``.

    A document is the ids of its text and then ``end``; null and empty texts
    are ``end`` alone. Only documents longer than ``size`` are cut, and their
    first piece takes the rest. Rows without id and repeated rows are packed
    like any other.
    """
    with open(tokenizer_file) as f:
        data = f.read()
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("__id"), F.col(text_col).alias("__text"))
    found = materialize(rows.mapInArrow(token_pieces(data, end, size), "__id long, piece int, start long, length long, ids_crc32 long"))
    found = found.withColumn("bucket", F.pmod(F.xxhash64("__id", "piece", "ids_crc32"), F.lit(buckets)))

    # The rank of a piece among those of its length: in its bucket, after the buckets before.
    per = materialize(found.groupBy("length", "bucket").count())
    counts = np.zeros(size + 1, np.int64)
    for r in per.groupBy("length").agg(F.sum("count").alias("n")).collect():  # ``size`` rows at most
        counts[r["length"]] = r.n
    places = plan(counts)
    keys = (places[:, 0] << 48) | places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (length << 48) | rank, "right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(places[at, 2] + rank - places[at, 1]), pa.array(places[at, 3])],
                                             names=[*batch.schema.names[:5], "sequence_id", "offset"])

    starts = per.select("length", "bucket", (F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")).alias("first"))
    inside = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("__id", "piece")) - 1
    ranked = found.withColumn("inside", inside).join(starts, ["length", "bucket"])
    out = ranked.select("__id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("inside")).cast("long").alias("rank"))
    return out.mapInArrow(place, "__id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long").withColumnRenamed("__id", id_col)
