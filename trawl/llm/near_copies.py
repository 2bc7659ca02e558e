"""Groups of documents with nearly the same word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The sets are compared by parity sketches: a sketch is a row of wide
blocks, and every shingle flips one bit of one block. The Hamming distance of
two sketches is at most the size of the sets' symmetric difference, and for
sets of a size band that link, this has a bound D. Of D + 1 blocks, one at
least is then equal (pigeonhole), so documents are joined on single blocks.
Spare blocks are added: with S of them, S + 1 blocks are equal. So most blocks
with few bits, which documents with a common passage share, need not be joined
on. Candidates are verified on the shingles themselves.

A group of thousands of copies is not compared pair by pair. Equal sets count
as one. Of the rest, each document is compared with one document of those it
shares blocks with: first the smallest, then the one whose blocks most others
have. Documents that share a block and are still in different components are
joined once more, on single bits of their sketches: two sets that link lack
few of each other's bits, so they share one of the rarest that each has, and
documents that differ from the rest of their group meet only those that differ
alike. So no link between components is missed, and links within one are not
spelled out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .arrays import U64, Prefix, dealt, flat, lower_ascii, mix, pack, part_of, pieces, unpack, word_names, words
from .components import connected_components

ROW_BITS = U64(52)  # a slice's shingles: row number above, 52 hash bits below
SHINGLE = U64((1 << 52) - 1)
FLUSH = 1_500_000
SKETCH = ("<u8", "<u4", "u1")  # key, need, own band
KEYS = ("<u4", "<i8", "<u4", "u1")  # key, id, need, own band


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, distinct shingles of all rows, offset of each row's)."""
    text, offsets = flat(texts)
    for a, most in pieces(offsets):
        for first in range(a, most, 4096):
            last = min(most, first + 4096)
            own = offsets[first: last + 1] - offsets[first]
            x = lower_ascii(text[offsets[first]: offsets[last]])
            starts, ends, at = words(x, own)
            prefix, count = Prefix(word_names(x, starts, ends)), np.diff(at)
            row = np.repeat(np.arange(last - first), count)
            n = max(0, len(row) - width + 1)
            whole = row[:n] == row[width - 1:] if n else np.zeros(0, bool)
            short = np.flatnonzero((count > 0) & (count < width))
            name = np.concatenate([prefix.windows(width)[whole] if n else np.zeros(0, np.uint64), prefix.ranges(at[short], at[short + 1])])
            row = np.concatenate([row[:n][whole], short]).astype(np.uint64)
            found = np.sort((row << ROW_BITS) | (name & SHINGLE))
            found = found[np.append(True, found[1:] != found[:-1])] if len(found) else found
            yield first, found & SHINGLE, np.searchsorted(found, np.arange(last - first + 1, dtype=np.uint64) << ROW_BITS)


def size_bands(most: int) -> np.ndarray:
    """Upper bounds of the size bands, each about a quarter above the last."""
    bounds = [0]
    while bounds[-1] < most:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 5 // 4))
    return np.array(bounds)


BANDS = size_bands(1 << 40)


def sketch_keys(found: np.ndarray, at: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(row, key, need, own) of the sketch blocks to join on: need is the
    number of keys that two linked documents have in common at least (the
    smaller need of both counts), own whether the band is the row's own. The
    band in which a pair is judged is the own band of its larger set."""
    size = np.diff(at)
    own = np.searchsorted(BANDS, size)
    last = np.searchsorted(BANDS, size * 100 // percent)
    row, spread = np.repeat(np.arange(len(size)), size), mix(found + U64(0x51))
    for step in range(int((last - own).max(initial=0)) + 1):
        on = (own + step <= last) & (size > 0)
        band = np.where(on, own + step, 0)
        differ = 2 * BANDS[band] * (100 - percent) // (100 + percent)
        spare = np.where(differ > 0, differ * 7 // 20 + 1, 0)
        blocks = np.where(on, differ + 1 + spare, 0)
        first = np.append(0, np.cumsum(blocks))
        use = on[row]
        r, s = row[use], spread[use]
        # A block has a bit for each name; it is kept as the XOR of the names whose bits are set.
        cells, at_cell = np.zeros(first[-1], np.uint64), first[r] + part_of(s, blocks[r].astype(np.uint64)).astype(np.int64)
        np.bitwise_xor.at(cells, at_cell, mix(s))
        which, bits = np.repeat(np.arange(len(size)), blocks), np.bincount(at_cell, minlength=len(cells))
        # Leave out the blocks with fewest bits, as many as the spare ones allow.
        limit, left_out = np.full(len(size), -1), np.zeros(len(size), np.int64)
        for few in range(4):
            n = np.bincount(which, bits <= few, len(size)).astype(np.int64)
            limit, left_out = np.where(n <= spare, few, limit), np.where(n <= spare, n, left_out)
        keep = bits > limit[which]
        block = np.arange(len(cells)) - first[which]
        key = mix(mix(cells + U64(1)) ^ (band[which].astype(np.uint64) << U64(40)) ^ block.astype(np.uint64))
        which = which[keep]
        yield which, key[keep], (spare + 1 - left_out)[which], np.full(len(which), step == 0)


def sketches(width: int, percent: int):
    """Map task: per document the size of its set, a 128-bit name of it and
    the packed (key, need, own) of its sketch blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, found, at in shingle_sets(batch.column("__text"), width):
                total = lambda odd: np.diff(np.append(U64(0), np.cumsum(mix(found * U64(odd) + U64(1))))[at])
                row, *columns = (np.concatenate(x) for x in zip(*sketch_keys(found, at, percent)))
                order = np.argsort(row, kind="stable")
                columns = [x[order].astype(kind) for x, kind in zip(columns, SKETCH)]
                cut = np.searchsorted(row[order], np.arange(len(at)))
                yield pa.record_batch([batch.column("__id").slice(a, len(at) - 1), pa.array(np.diff(at).astype(np.int64)),
                                       pa.array(total(3).view(np.int64)), pa.array(total(0x9E3779B97F4A7C15).view(np.int64)),
                                       pa.array([pack(*[c[x:y] for c in columns]) for x, y in zip(cut[:-1], cut[1:])], pa.binary())],
                                      names=["__id", "n", "h1", "h2", "sketch"])
    return run


def send_keys(parts: int):
    """Map task: packed (key, id, need, own) of every block, dealt by key."""
    width = sum(np.dtype(kind).itemsize for kind in SKETCH)

    def flush(have: list) -> Iterator[pa.RecordBatch]:
        if have:
            ids, blocks = zip(*have)
            have.clear()
            key, need, own = unpack(blocks, *SKETCH)
            doc = np.repeat(np.array(ids, np.int64), [len(b) // width for b in blocks])
            for p, b in dealt(part_of(key, parts), parts, (key & U64(0xFFFFFFFF)).astype(np.uint32), doc, need, own):
                yield pa.record_batch([pa.array([p], pa.int32()), pa.array([b], pa.binary())], names=["part", "block"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        have, n = [], 0
        for batch in batches:
            for doc, block in zip(batch.column("__id").to_pylist(), batch.column("sketch")):
                have.append((doc, block.as_py()))
                n += len(have[-1][1]) // width
                if n >= FLUSH:
                    yield from flush(have)
                    n = 0
        yield from flush(have)
    return run


def shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce task: the documents of every key that several have, with the
    number of them, their smallest need and their smallest id."""
    blocks = {}
    for batch in batches:
        for p, b in zip(batch.column("part").to_pylist(), batch.column("block").to_pylist()):
            blocks.setdefault(p, []).append(b)
    for p in list(blocks):
        key, doc, need, own = unpack(blocks.pop(p), *KEYS)
        order = np.lexsort((doc, key))
        key, doc, need = key[order], doc[order], need[order]
        new = np.append(True, (key[1:] != key[:-1]))
        first, group = np.flatnonzero(new), np.cumsum(new) - 1
        last = np.append(first[1:], len(key)) - 1
        once = np.append(True, new[1:] | (doc[1:] != doc[:-1]))
        keep = (doc[first] != doc[last])[group] & once
        if keep.any():
            g = group[keep]
            yield pa.record_batch([pa.array((key[keep].astype(np.int64) | (p << 32))), pa.array(doc[keep]), pa.array(np.minimum.reduceat(need, first)[g].astype(np.int64)),
                                   pa.array(own[order[keep]].astype(bool)), pa.array(np.bincount(group, once)[g].astype(np.int64)), pa.array(doc[first][g])],
                                  names=["key", "doc", "need", "own", "having", "hub"])


def stored_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, found, at in shingle_sets(batch.column("__text"), width):
                yield pa.record_batch([batch.column("__id").slice(a, len(at) - 1), pa.array([found[x:y].tobytes() for x, y in zip(at[:-1], at[1:])], pa.binary())],
                                      names=["doc", "shingles"])
    return run


def single_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, n, bit) for every shingle of stored sets."""
    for batch in batches:
        for a in range(0, batch.num_rows, 256):
            part = batch.slice(a, 256)
            sets = [np.frombuffer(x.as_buffer(), np.int64) for x in part.column("shingles")]
            n = np.array([len(x) for x in sets])
            yield pa.record_batch([pa.array(np.repeat(part.column("doc").to_numpy(), n)), pa.array(np.repeat(n, n)), pa.array(np.concatenate(sets))], names=["doc", "n", "bit"])


def linked(percent: int):
    """Keeps the pairs whose sets reach the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def rare_bit_pairs(sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that can link by the first bit they share.

    All sets list their bits in one order, the rarest first. What two sets
    have in common lies at or behind the first common bit in both lists; where
    too little follows it, they don't link, and so late bits aren't joined on.
    """
    bits = materialize(sets.mapInArrow(single_bits, "doc long, n long, bit long"))
    shared = bits.join(bits.groupBy("bit").agg(F.count("*").alias("having")).where("having > 1"), "bit")
    own = Window.partitionBy("doc")
    left = F.count("*").over(own) - F.row_number().over(own.orderBy("having", "bit")) + 1  # this bit and those behind it
    early = shared.withColumn("left", left).where(F.col("left") * 100 >= F.col("n") * percent).join(components, "doc")
    early = materialize(early.select("bit", "doc", "n", "left", "component"))
    x, y = (early.select("bit", *[F.col(c).alias(c + s) for c in ("doc", "n", "left", "component")]) for s in "xy")
    enough = F.least("leftx", "lefty") * (100 + percent) >= (F.col("nx") + F.col("ny")) * percent
    return x.join(y, "bit").where((F.col("docx") > F.col("docy")) & (F.col("componentx") != F.col("componenty")) & enough).select(F.col("docx").alias("a"), F.col("docy").alias("b")).distinct()


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """(id_col, n_shingles, component_id) for every row of ``docs``.

    Texts are lower-cased (A-Z) and split into words [^\\x20\\x09-\\x0D]+; a
    set holds the distinct shingles of ``width`` words, or the whole text as
    one shingle when it has fewer words. Documents link when
    100 * |common| >= percent * |union|; component_id is the least id that
    links reach. Null and empty texts have no shingles and link with nothing;
    a row without id has a null component; rows of one id are one document,
    with the links of each.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("__id"), F.col(text_col).alias("__text"))
    named = materialize(rows.mapInArrow(sketches(width, percent), "__id long, n long, h1 long, h2 long, sketch binary"))
    known = named.where("__id is not null and n > 0")
    least = known.groupBy("n", "h1", "h2").agg(F.min("__id").alias("rep"), F.max("__id").alias("top")).where("rep < top").drop("top")
    equal = materialize(known.select("__id", "n", "h1", "h2").join(least, ["n", "h1", "h2"]).where("__id > rep").select("__id", "h1", "rep").distinct())
    copies = equal.select(F.col("__id").alias("a"), F.col("rep").alias("b"))

    # Of equal sets only the one of the smallest id is compared with others.
    single = known.select("__id", "h1", "sketch").join(equal.select("__id", "h1"), ["__id", "h1"], "left_anti")
    shared = materialize(single.select("__id", "sketch").mapInArrow(send_keys(parts), "part int, block binary")
                         .repartitionById(parts, "part").mapInArrow(shared_keys, "key long, doc long, need long, own boolean, having long, hub long"))
    # Documents that link have ``need`` keys in common, all of one band.
    able = shared.groupBy("doc", "own").agg(F.count("*").alias("met"), F.min("need").alias("need")).where("met >= need").select("doc").distinct()
    sets = materialize(rows.join(able.withColumnRenamed("doc", "__id"), "__id", "left_semi").mapInArrow(stored_sets(width), "doc long, shingles binary"))

    def nearest_hub(met: DataFrame) -> DataFrame:
        """A guess for each document: the hub that it shares most keys with."""
        best = (met.where("doc <> hub").groupBy("doc", "hub").agg(F.count("*").alias("met"), F.min("need").alias("need"))
                .where("2 * met >= need").groupBy("doc").agg(F.max(F.struct("met", (-F.col("hub")).alias("hub"))).alias("best")))
        return best.select(F.col("doc").alias("a"), (-F.col("best.hub")).alias("b"))

    def verified(pairs: DataFrame) -> DataFrame:
        x = pairs.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("x")), "a")
        return materialize(x.join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("y")), "b")
                           .select("a", "b", "x", "y").mapInArrow(linked(percent), "a long, b long"))

    def still_open(met: DataFrame, groups: DataFrame) -> DataFrame:
        """The rows of keys that several components have."""
        member = met.join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
        mixed = member.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("key")
        return materialize(member.join(mixed, "key"))

    links = copies.unionByName(verified(nearest_hub(shared)))
    groups = connected_components(links)
    left = still_open(shared.drop("hub"), groups)
    met = left.join(left.groupBy("doc").agg(F.sum("having").alias("weight")), "doc")
    hubs = met.groupBy("key").agg(F.max(F.struct("weight", (-F.col("doc")).alias("hub"), "component")).alias("best"))
    hubs = hubs.select("key", (-F.col("best.hub")).alias("hub"), F.col("best.component").alias("hub_component"))
    more = verified(nearest_hub(met.join(hubs, "key").where("component <> hub_component")))
    if not more.isEmpty():
        links = links.unionByName(more)
        groups = connected_components(links)

    met = still_open(left.drop("component", "having"), groups)
    rest = (met.groupBy("doc", "own", "component").agg(F.count("*").alias("met"), F.min("need").alias("need"))
            .where("met >= need").select("doc", "component").distinct())
    more = verified(rare_bit_pairs(sets.join(rest, "doc", "left_semi"), rest, percent))
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))
    return (named.select(F.col("__id"), F.col("n").alias("n_shingles"))
            .join(groups.withColumnRenamed("node", "__id"), "__id", "left")
            .select(F.col("__id").alias(id_col), "n_shingles", F.coalesce("component", "__id").alias("component_id")))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the smallest id of each group of :func:`near_copy_groups`
    alone, and one row of each id. Rows without id or without words stay."""
    groups = materialize(near_copy_groups(docs, id_col, text_col, width, percent).where(F.col(id_col).isNotNull()))
    kept = docs.join(groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct(), id_col, "left_anti")
    repeated = groups.groupBy(id_col).count().where("count > 1").select(id_col)
    if not repeated.isEmpty():
        kept = kept.join(repeated, id_col, "left_anti").unionByName(kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col]))
    return kept.select(*docs.columns)
