"""Groups of vectors that point in nearly the same direction.

Cross-polytope hashing: a fast Hadamard rotation with random signs mixes a
vector's components, and the axis it then lies closest to is its hash. Three
hashes name a bucket. Near vectors mostly share the bucket; where they don't,
one hash of one of them fell on the second closest axis, so these buckets are
probed too. Vectors that meet in any of several tables are compared exactly.

A crowd of near copies, which may be a large share of all rows, is never
compared pair by pair: vectors within half the greatest angle of a common
centre are all linked with each other. Such a ball is found around the mean of
a crowded bucket and counts as one from there on. Only vectors of different
balls are compared, a block of a ball with a block of another at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .arrays import U64, flat, mix
from .components import connected_components

HASHES = 3  # of a bucket's name
TABLES = 6  # finds 99 % of the links at a cosine of 0.95
CROWD = 16  # vectors in a bucket from which a ball is tried
BLOCK = 256  # vectors of a ball compared at once
NEGATIVE = U64(1 << 63)  # buckets, and balls named after them, are negative; row numbers aren't


def unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map task: vectors scaled to length 1, as float64 values in one binary;
    null for those that have no direction."""
    for batch in batches:
        column = batch.column("vector")
        lists = column.cast(pa.large_list(pa.float64()))
        values = lists.values.to_numpy(zero_copy_only=False)  # a null is NaN
        at = lists.offsets.to_numpy()
        out = []
        for a, b, known in zip(at[:-1], at[1:], column.is_valid().to_numpy(zero_copy_only=False)):
            x, most = values[a:b], np.abs(values[a:b]).max(initial=0.0)
            if known and 0 < most < np.inf:  # False for NaN
                x = x / most  # its square can't overflow
                out.append((x / np.sqrt(x @ x)).tobytes())
            else:
                out.append(None)
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(out, pa.binary())], names=["row", "id", "unit"])


def by_length(units: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, matrix) of the vectors of each number of components."""
    data, offsets = flat(units)
    size = np.diff(offsets)
    for width in np.unique(size):
        at = np.flatnonzero(size == width)
        own = data if len(at) == len(size) else np.concatenate([data[offsets[i]: offsets[i + 1]] for i in at])
        yield at, np.frombuffer(own.tobytes()).reshape(len(at), -1)


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, a rotation that takes n log n steps."""
    n, half = x.shape[1], 1
    while half < n:
        x = x.reshape(len(x), -1, 2, half)
        x = np.concatenate([x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]], 2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def bucket_names(x: np.ndarray, tables: int) -> np.ndarray:
    """[table, probe, row]: each row's own bucket (probe 0) and those that have
    the second closest axis in place of the closest in one hash."""
    n, width = x.shape
    size = 1 << max(3, (width - 1).bit_length())
    signs = np.random.default_rng(width).choice([-1.0, 1.0], (tables, HASHES, 3, size))
    padded, row = np.pad(x, ((0, 0), (0, size - width))), np.arange(n)
    names = np.empty((tables, 1 + HASHES, n), np.int64)
    for t in range(tables):
        axes = []
        for rounds in signs[t]:
            z = padded
            for s in rounds:
                z = hadamard(z * s)
            length = np.abs(z)
            first = length.argmax(1)
            length[row, first] = -1
            second = length.argmax(1)
            axes.append([(2 * axis + (z[row, axis] > 0)).astype(np.uint64) for axis in (first, second)])
        for probe in range(1 + HASHES):
            name = np.full(n, (t << 32) + width, np.uint64)
            for h, axis in enumerate(axes):
                name = mix(name + axis[probe == h + 1] + U64(1))
            names[t, probe] = (name | NEGATIVE).view(np.int64)
    return names


def bucket_entries(column: str, tables: int):
    """Map task: (bucket, ``column``, own) for each vector's own buckets and probed ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in by_length(batch.column("unit")):
                names = bucket_names(x, tables)
                who = batch.column(column).to_numpy()[at]
                own = np.zeros(names.shape, bool)
                own[:, 0] = True
                yield pa.record_batch([names.ravel(), np.tile(who, names.shape[0] * names.shape[1]), pa.array(own.ravel())], names=["bucket", column, "own"])
    return run


def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each bucket's vectors; one total a bucket is held."""
    total = {}
    for batch in batches:
        bucket = batch.column("bucket").to_numpy()
        for at, x in by_length(batch.column("unit")):
            order = np.argsort(bucket[at], kind="stable")
            names, first = np.unique(bucket[at][order], return_index=True)
            for name, s in zip(names.tolist(), np.add.reduceat(x[order], first)):
                total[name] = total.get(name, 0.0) + s
    yield pa.record_batch([pa.array(list(total), pa.int64()), pa.array([s.tobytes() for s in total.values()], pa.binary())], names=["bucket", "unit"])


def within(cosine: float):
    """Keeps the rows that lie within half the angle of ``cosine`` of their centre."""
    least = np.sqrt((1 + cosine) / 2) + 1e-9  # on the safe side of rounding

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for (at, x), (_, c) in zip(by_length(batch.column("unit")), by_length(batch.column("centre"))):
                keep[at] = np.einsum("ij,ij->i", x, c) >= least * np.sqrt(np.einsum("ij,ij->i", c, c))
            yield batch.select(["row", "ball"]).filter(pa.array(keep))
    return run


def links_between(cosine: float):
    """Map task: for two blocks of different balls, (row, n, a, b) for every
    vector with the number n of links it has to the other block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, units, first = [], [], []
            for side in ("x", "y"):
                lists = batch.column(side)
                flat_rows = lists.flatten()
                rows.append(flat_rows.field("row").to_numpy())
                units.append(flat_rows.field("unit"))
                first.append(np.append(0, np.cumsum(lists.value_lengths().to_numpy())))
            (fx, fy), pair = first, np.arange(batch.num_rows)
            single = (np.diff(fx) == 1) & (np.diff(fy) == 1)
            found = []
            x, y = (np.frombuffer(flat(u)[0].tobytes()) for u in units)
            ax, ay = (flat(u)[1] // 8 for u in units)
            width = np.diff(ax)[fx[:-1]]
            for w in np.unique(width[single]):  # most blocks hold one vector
                p = pair[single & (width == w)]
                places = np.arange(w)
                near = p[np.einsum("ij,ij->i", x[ax[fx[p]][:, None] + places], y[ay[fy[p]][:, None] + places]) >= cosine]
                found += [(rows[0][fx[near]], np.ones(len(near), np.int64), near), (rows[1][fy[near]], np.ones(len(near), np.int64), near)]
            for p in pair[~single]:
                near = x[ax[fx[p]]: ax[fx[p + 1]]].reshape(-1, width[p]) @ y[ay[fy[p]]: ay[fy[p + 1]]].reshape(-1, width[p]).T >= cosine
                for own, n in ((rows[0][fx[p]: fx[p + 1]], near.sum(1)), (rows[1][fy[p]: fy[p + 1]], near.sum(0))):
                    found.append((own[n > 0], n[n > 0], np.full(int((n > 0).sum()), p)))
            if found:
                row, n, p = (np.concatenate(c) for c in zip(*found))
                yield pa.record_batch([row, n.astype(np.int64), batch.column("a").take(pa.array(p)), batch.column("b").take(pa.array(p))], names=["row", "n", "a", "b"])
    return run


def near_vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95, tables: int = TABLES) -> DataFrame:
    """(id_col, n_links, component_id) for every row of ``vectors``.

    Rows link when the cosine of their vectors, in double precision, is at
    least ``cosine`` and they meet in a bucket. n_links counts the other rows
    linked directly; component_id is the least id that links reach. Vectors
    that are null, empty or zero or hold null, NaN or infinite components link
    with nothing, nor do vectors of different lengths. Every row counts for
    itself, also when ids repeat; rows without id have links like others, and
    a null component_id where no row with an id is reached.
    """
    table = materialize(vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
                        .mapInArrow(unit_vectors, "row long, id long, unit binary"))
    known = table.where("unit is not null")

    # Balls: every vector tries the most crowded bucket of those it probes.
    entries = materialize(known.select("row", "unit").mapInArrow(bucket_entries("row", 1), "bucket long, row long, own boolean"))
    crowded = materialize(entries.where("own").groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") >= CROWD))
    tried = entries.join(crowded, "bucket").groupBy("row").agg(F.max(F.struct("n", "bucket")).alias("best")).select("row", "best.bucket")
    tried = materialize(known.join(tried, "row").select("row", "bucket", "unit"))
    centres = materialize(tried.select("bucket", "unit").mapInArrow(summed, "bucket long, unit binary")
                          .repartition("bucket").mapInArrow(summed, "bucket long, unit binary").withColumnsRenamed({"bucket": "ball", "unit": "centre"}))
    inside = materialize(tried.withColumnRenamed("bucket", "ball").join(centres, "ball").mapInArrow(within(cosine), "row long, ball long"))
    size = materialize(inside.groupBy("ball").agg(F.count("*").alias("size")))
    block = F.pmod(F.xxhash64("row"), F.ceil(F.col("size") / BLOCK))
    members = materialize(table.join(inside.join(size, "ball").withColumn("block", block), "row", "left").select(
        "row", "id", "unit", F.coalesce("ball", "row").alias("ball"), F.coalesce("block", F.lit(0)).alias("block"), F.coalesce("size", F.lit(1)).alias("size")))

    # Balls that meet in a bucket, one of them in a bucket of its own.
    met = members.where("unit is not null").select("ball", "unit").mapInArrow(bucket_entries("ball", tables), "bucket long, ball long, own boolean")
    met = materialize(met.groupBy("bucket", "ball").agg(F.max("own").alias("own")))
    pairs = met.where("own").select("bucket", F.col("ball").alias("other")).join(met, "bucket").where("ball <> other")
    pairs = materialize(pairs.select(F.least("ball", "other").alias("a"), F.greatest("ball", "other").alias("b")).distinct())
    packed = members.where("unit is not null").groupBy("ball", "block").agg(F.collect_list(F.struct("row", "unit")).alias("vectors"))
    packed = materialize(packed.select("ball", "vectors"))
    links = materialize(pairs.join(packed.select(F.col("ball").alias("a"), F.col("vectors").alias("x")), "a")
                        .join(packed.select(F.col("ball").alias("b"), F.col("vectors").alias("y")), "b")
                        .mapInArrow(links_between(cosine), "row long, n long, a long, b long"))

    groups = connected_components(links.select("a", "b").distinct()).withColumnRenamed("node", "ball")
    least = members.groupBy("ball").agg(F.min("id").alias("id")).join(groups, "ball", "left").withColumn("component", F.coalesce("component", "ball"))
    least = materialize(least)
    named = materialize(least.select("ball", "component").join(least.groupBy("component").agg(F.min("id").alias("component_id")), "component").drop("component"))
    outside = links.groupBy("row").agg(F.sum("n").alias("n"))
    return (members.select("row", "id", "ball", "size").join(outside, "row", "left").join(named, "ball")
            .select(F.col("id").alias(id_col), (F.coalesce("n", F.lit(0)) + F.col("size") - 1).alias("n_links"), "component_id"))
