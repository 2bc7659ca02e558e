"""Repeated windows across documents: the engine behind both substring dedups.

A document is a sequence of units (bytes or words). A unit is *removed* when a
window of W units covers it whose content also starts in a document with a
smaller id. Comparing every window would shuffle one row a unit; instead

1. every window picks an anchor, a place chosen from the window's content
   alone, so that equal windows pick equal anchors wherever they stand. The
   windows of one anchor form a span, and only spans travel: packed arrays,
   dealt to partitions by the anchor's name. Equal spans in one task's input
   are settled before the shuffle, so a passage that a third of all documents
   share costs a few rows a task;
2. equal spans are settled there: the smallest document keeps its copy.
   Where one anchor has several different spans (the ends of a passage, an
   edited word), the smallest owner of each sends its units along, and their
   windows are compared one by one;
3. what was found returns to the documents by their id.

Rules for odd rows: a null text is empty; a row without id is left unchanged
and removes nothing; repeated rows with one id never remove one another; rows
of one id with different texts are told apart by a hash of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .arrays import BYTE_VALUE, U64, Prefix, dealt, flat, least_in_windows, mix, pack, part_of, unpack

SPAN = ("<u4", "<u4", "<u2", "<i8", "<u2", "<u4", "u1")  # anchor, span (two parts), id, mark, start, windows
FOUND = np.dtype([("start", "<u4"), ("windows", "<u2")])
ASKED = np.dtype([("start", "<u4"), ("windows", "<u2"), ("anchor", "<u4"), ("part", "<u4")])
FLUSH = 2_000_000  # spans that a task gathers before it deals them out
LOW = U64(0xFFFFFFFF)

# Units of a batch: (values to hash, offset of each row's first unit).
Units = Callable[[pa.RecordBatch], Iterator[tuple[int, int, np.ndarray, np.ndarray]]]


ADDED = ("n_units", "n_removed", "n_spans", "kept")


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """docs with __id, __text and __mark, which tells rows of one id apart, and
    without other columns of the names that the result adds."""
    return docs.drop(*[c for c in ADDED if c not in (id_col, text_col)]).withColumns({
        "__id": F.col(id_col).cast("long"), "__text": F.col(text_col),
        "__mark": F.xxhash64(F.col(text_col)).bitwiseAND(0xFFFF).cast("int")})


def spans(values: np.ndarray, offsets: np.ndarray, size: int, before: int, after: int,
          anchors: Callable) -> tuple[np.ndarray, ...]:
    """(anchor name, span name, row, start in row, windows) of each span.

    ``anchors(values, prefix)`` gives a priority and a name for each place,
    both made from the units [place - before, place + after) alone.
    """
    n = len(values) - size + 1
    if n <= 0:
        e = np.zeros(0, np.int64)
        return e.astype(np.uint64), e.astype(np.uint64), e, e, e
    prefix = Prefix(BYTE_VALUE[values] if values.dtype == np.uint8 else values)
    rank, name = anchors(values, prefix)  # from place ``before`` on
    rank = (rank & ~LOW) | np.arange(len(rank), dtype=np.uint64)
    at = (least_in_windows(rank, size - before - after + 1)[:n] & LOW).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    whole = row[:n] == row[size - 1:]
    new = np.ones(n, bool)
    new[1:] = (at[1:] != at[:-1]) | (row[1:n] != row[: n - 1])
    first = np.flatnonzero(new & whole)
    ends = np.append(np.flatnonzero(new | ~whole), n)
    end = ends[np.searchsorted(ends, first, "right")]
    shift = (at[first] - first).astype(np.uint64)  # where in the span its anchor stands
    span = prefix.ranges(first, end - 1 + size) + shift * U64(0x9E3779B97F4A7C15)
    return name[at[first]], span, row[first].astype(np.int64), first - offsets[row[first]], end - first


def grouped(doc: np.ndarray, mark: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """One entry per document: its rows (a structured array) as one binary."""
    order = np.lexsort((rows["start"], mark, doc))
    doc, mark, rows = doc[order], mark[order], rows[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (mark[1:] != mark[:-1])
    first = np.flatnonzero(new)
    at = (np.append(first, len(doc)) * rows.dtype.itemsize).astype(np.int64)
    packed = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(at.tobytes()), pa.py_buffer(rows.tobytes())])
    return doc[first], mark[first], packed.cast(pa.binary())


def reply(doc, mark, rows, kind: int) -> pa.RecordBatch:
    doc, mark, packed = grouped(doc, mark, rows)
    return pa.record_batch([pa.array(doc), pa.array(mark.astype(np.int32)), pa.array(np.full(len(doc), kind, np.int32)), packed],
                           names=["__id", "__mark", "kind", "rows"])


REPLY = "__id long, __mark int, kind int, rows binary"


def found_rows(start, windows, dtype=FOUND, **more) -> np.ndarray:
    out = np.zeros(len(start), dtype)
    out["start"], out["windows"] = start, windows
    for k, v in more.items():
        out[k] = v
    return out


def send_spans(units: Units, size: int, before: int, after: int, anchors: Callable, parts: int):
    """Map task: documents to packed spans by anchor (kind 0), and what the
    task could settle itself (kind 1), dealt by document."""
    def flush(have: list) -> Iterator[pa.RecordBatch]:
        if not have:
            return
        anchor, span, doc, mark, start, windows = (np.concatenate(x) for x in zip(*have))
        have.clear()
        whole = anchor ^ (span * U64(0xD6E8FEB86659FD93))
        order = np.lexsort((doc, whole))
        new = np.ones(len(order), bool)
        new[1:] = whole[order[1:]] != whole[order[:-1]]
        least = doc[order[np.flatnonzero(new)]][np.cumsum(new) - 1]
        settled = np.zeros(len(order), bool)
        settled[order] = doc[order] > least
        out = []
        s = np.flatnonzero(settled)
        if len(s):
            to = part_of((doc[s].astype(np.uint64) * U64(0x9E3779B97F4A7C15)), parts)
            out += [(p, 1, b) for p, b in dealt(to, parts, doc[s], mark[s].astype(np.uint16), start[s].astype(np.uint32), windows[s].astype(np.uint8))]
        s = np.flatnonzero(~settled)
        out += [(p, 0, b) for p, b in dealt(
            part_of(mix(anchor[s]), parts), parts,  # mixed: anchors are least names, so their high bits are small
            (anchor[s] & LOW).astype(np.uint32), (span[s] & LOW).astype(np.uint32),
            (span[s] >> U64(48)).astype(np.uint16), doc[s], mark[s].astype(np.uint16), start[s].astype(np.uint32), windows[s].astype(np.uint8))]
        for a in range(0, len(out), 64):
            p, k, b = zip(*out[a: a + 64])
            yield pa.record_batch([pa.array(p, pa.int32()), pa.array(k, pa.int32()), pa.array(b, pa.binary())], names=["part", "kind", "block"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        have, n = [], 0
        for batch in batches:
            ids = batch.column("__id")
            known = ids.is_valid().to_numpy(zero_copy_only=False)
            ids = ids.fill_null(0).to_numpy()
            marks = batch.column("__mark").to_numpy()
            for a, skipped, values, offsets in units(batch):
                name, span, row, start, windows = spans(values, offsets, size, before, after, anchors)
                keep = known[row + a]
                if not keep.all():
                    name, span, row, start, windows = (x[keep] for x in (name, span, row, start, windows))
                have.append((name, span, ids[row + a], marks[row + a], start + skipped, windows))
                n += len(name)
                if n >= FLUSH:
                    yield from flush(have)
                    n = 0
        yield from flush(have)
    return run


def settle_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce task: per document the windows found in a smaller one (kind 1)
    and the spans whose units are needed to decide (kind 2)."""
    blocks, done = {}, []
    for batch in batches:
        for p, kind, block in zip(*(batch.column(i).to_pylist() for i in range(3))):
            (done if kind else blocks.setdefault(p, [])).append(block)
    if done:
        doc, mark, start, windows = unpack(done, "<i8", "<u2", "<u4", "u1")
        yield reply(doc, mark, found_rows(start, windows), 1)
    for p in list(blocks):
        anchor, span, more, doc, mark, start, windows = unpack(blocks.pop(p), *SPAN)
        both = (anchor.astype(np.uint64) << U64(32)) | span
        order = np.lexsort((more, both))
        both, more_o, doc_o = both[order], more[order], doc[order]
        new = np.ones(len(order), bool)
        new[1:] = (both[1:] != both[:-1]) | (more_o[1:] != more_o[:-1])
        firsts = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        least = np.minimum.reduceat(doc_o, firsts)[group]
        key = both[firsts] >> U64(32)
        same = key[1:] == key[:-1]
        several = np.zeros(len(firsts), bool)
        several[1:] |= same
        several[:-1] |= same
        s = order[doc_o > least]
        if len(s):
            yield reply(doc[s], mark[s], found_rows(start[s], windows[s]), 1)
        s = order[(doc_o == least) & several[group]]
        if len(s):
            yield reply(doc[s], mark[s], found_rows(start[s], windows[s], ASKED, anchor=anchor[s], part=p), 2)


def send_units(units: Units, size: int, parts: int, kind: str):
    """Map task: the units of the spans that were asked for, by anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("asked").is_valid())
            if not batch.num_rows:
                continue
            asks = [np.frombuffer(b"".join(x), ASKED) for x in batch.column("asked").to_pylist()]
            count = np.array([len(x) for x in asks])
            asks, row = np.concatenate(asks), np.repeat(np.arange(len(count)), count)
            ids, marks = batch.column("__id").to_numpy(), batch.column("__mark").to_numpy()
            out = []
            for a, skipped, values, offsets in units(batch):
                n = len(offsets) - 1
                start = asks["start"].astype(np.int64) - skipped
                s = np.flatnonzero((row >= a) & (row < a + n) & (start >= 0))
                at = start[s] + offsets[row[s] - a]
                length = asks["windows"][s].astype(np.int64) + size - 1
                fits = at + length <= offsets[row[s] - a + 1]
                if skipped or not fits.all():  # a long text comes in slices; each span lies whole in one at least
                    s, at, length = s[fits], at[fits], length[fits]
                to = asks["part"][s]
                order = np.argsort(to, kind="stable")
                s, at, length, to = s[order], at[order], length[order], to[order]
                cuts = np.append(np.flatnonzero(np.diff(to, prepend=-1)), len(to))
                for x, y in zip(cuts[:-1], cuts[1:]):
                    q = s[x:y]
                    index = np.repeat(at[x:y] - np.append(0, np.cumsum(length[x:y])[:-1]), length[x:y]) + np.arange(length[x:y].sum())
                    out.append((int(to[x]), pack(ids[row[q]], marks[row[q]].astype(np.uint16), asks["start"][q], asks["windows"][q].astype(np.uint8)), values[index].astype(kind).tobytes()))
            for a in range(0, len(out), 256):
                p, b, u = zip(*out[a: a + 256])
                yield pa.record_batch([pa.array(p, pa.int32()), pa.array(b, pa.binary()), pa.array(u, pa.binary())], names=["part", "block", "units"])
    return run


def settle_windows(size: int, kind: str, names: Callable):
    """Reduce task: windows of the units sent that a smaller document has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, sent = [], []
        for batch in batches:
            blocks += batch.column("block").to_pylist()
            sent += batch.column("units").to_pylist()
        if not blocks:
            return
        doc, mark, start, windows = unpack(blocks, "<i8", "<u2", "<u4", "u1")
        units = np.frombuffer(b"".join(sent), kind)
        windows = windows.astype(np.int64)
        at = np.append(0, np.cumsum(windows + size - 1))[:-1]
        which = np.repeat(np.arange(len(windows)), windows)
        within = np.arange(len(which)) - np.repeat(np.append(0, np.cumsum(windows)[:-1]), windows)
        name = names(units)[at[which] + within]
        order = np.argsort(name)
        new = np.ones(len(order), bool)
        new[1:] = name[order[1:]] != name[order[:-1]]
        owner = doc[which[order]]
        least = np.minimum.reduceat(owner, np.flatnonzero(new))[np.cumsum(new) - 1]
        s = order[owner > least]
        if len(s):
            yield reply(doc[which[s]], mark[which[s]], found_rows(start[which[s]] + within[s], 1), 1)
    return run


def repeated_windows(docs: DataFrame, units: Units, size: int, before: int, after: int,
                     anchors: Callable, kind: str, names: Callable) -> DataFrame:
    """``docs`` (from :func:`keyed`) with ``__found``: per row a list of packed
    (start, windows) that also start in a document with a smaller id.

    kind: the type in which units travel; names: from units to the name of
    the window that starts at each.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lean = docs.select("__id", "__mark", "__text")
    first = (lean.mapInArrow(send_spans(units, size, before, after, anchors, parts), "part int, kind int, block binary")
             .repartitionById(parts, "part").mapInArrow(settle_spans, REPLY))
    first = materialize(first)
    asked = first.where("kind = 2").groupBy("__id", "__mark").agg(F.collect_list("rows").alias("asked"))
    # Both joins read the documents in the same columns, so that one shuffle of the texts serves both.
    second = (docs.join(asked.hint("shuffle_hash"), ["__id", "__mark"], "left")
              .mapInArrow(send_units(units, size, parts, kind), "part int, block binary, units binary")
              .repartitionById(parts, "part").mapInArrow(settle_windows(size, kind, names), REPLY))
    found = (first.where("kind = 1").unionByName(second)
             .groupBy("__id", "__mark").agg(F.collect_list("rows").alias("__found")))
    return docs.join(found.hint("shuffle_hash"), ["__id", "__mark"], "left")


def result(docs: DataFrame, found: DataFrame, cut: Callable) -> DataFrame:
    """``docs`` columns plus what ``cut(batch)`` makes of each document."""
    docs = docs.drop(*ADDED)
    names = docs.columns
    new = dict(zip(ADDED, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))
    fields = ", ".join(f"`{k}` {t}" for k, t in zip(new, ("long", "long", "long", "binary")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, columns in cut(batch):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(names))] + [pa.array(c, t) for c, t in zip(columns, new.values())],
                    names=[*names, *new])

    old = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return found.select(*[F.col(f"`{c}`") for c in names], "__text", "__found").mapInArrow(run, f"{old}, {fields}")


def covered(found: list, offsets: np.ndarray, size: int) -> np.ndarray:
    """Which units of the rows the found windows cover; found: per row a list
    of packed values or None."""
    change = np.zeros(int(offsets[-1]) + 1, np.int32)
    for row, blocks in enumerate(found):
        if blocks:
            rows = np.frombuffer(b"".join(blocks), FOUND)
            start = rows["start"].astype(np.int64) + offsets[row]
            np.add.at(change, start, 1)
            np.add.at(change, start + rows["windows"] + (size - 1), -1)
    return np.cumsum(change[:-1]) > 0
