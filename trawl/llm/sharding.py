"""Shards of near equal size that hold similar documents.

A k-d tree over the documents' metadata: a node is split along the dimension
in which its documents spread most, at the weighted median of their sizes,
until each leaf is one shard. The medians are found by histograms that Spark
sums over all documents; the driver only sees one border for each node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

DIGIT = 4096  # bins of one histogram
BITS = 12  # of a digit
HASH = 5  # digits of a text's hash


def coordinate(df: DataFrame, name: str) -> Column:
    """Place 0 .. DIGIT-1 of a metadata value; null lies at 0."""
    kind = dict(df.dtypes)[name]
    if kind in ("string", "binary", "boolean"):
        at = F.crc32(F.col(name).cast("string")) % DIGIT
    else:  # numbers spread over many magnitudes
        at = F.least(F.lit(DIGIT - 1), F.floor(F.log2(F.abs(F.col(name).cast("double")) + 1) * 64))
    return F.coalesce(at.cast("long"), F.lit(0))


def by_node(node: Column, values: dict) -> Column:
    """The value that belongs to the row's node."""
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[node]


def borders(df: DataFrame, bin_: Column, targets: dict) -> dict:
    """Per node (bin, size below it, size in it) of the first bin at which the
    sizes summed in bin order reach the node's target."""
    sums = df.groupBy("node", bin_.alias("bin")).agg(F.sum("size").alias("size"))
    order = Window.partitionBy("node").orderBy("bin")
    sums = sums.withColumn("upto", F.sum("size").over(order))
    hit = sums.where(F.col("upto") >= by_node(F.col("node"), targets)).groupBy("node").agg(F.min(F.struct("bin", "upto", "size")).alias("x"))
    return {r.node: (r.x.bin, r.x.upto - r.x["size"], r.x["size"]) for r in hit.collect()}


def shard_by_size(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  dimensions: tuple = ("source", "lang")) -> DataFrame:
    """(id_col, size, text_crc32, shard, slot) for every row of ``docs``.

    size is the text's UTF-8 bytes plus 8; the shards' sums differ by about a
    thousandth of a shard. slot counts a shard's rows from 0 without gaps.
    Equal texts stay in one shard, with the metadata of their smallest id,
    unless the copies of one text outweigh that tolerance where a border falls. A null text has
    size 8 and the checksum of no bytes; rows without id and repeated rows are placed
    like any other. The text's length is a dimension as well.
    """
    kind = F.xxhash64(text_col)
    rows = docs.select(
        F.col(id_col).alias("__id"), (F.coalesce(F.octet_length(text_col), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"), kind.alias("kind"),
        *[coordinate(docs, d).alias(f"d{i}") for i, d in enumerate(dimensions)])
    dims = [f"d{i}" for i in range(len(dimensions) + 1)]
    rows = materialize(rows.withColumn(dims[-1], F.least(F.lit(DIGIT - 1), F.floor(F.log2("size") * 64)).cast("long")))
    shared = materialize(rows.groupBy("kind", "size").agg(F.count("*").alias("n"), F.min(F.struct("__id", *dims)).alias("first")).where("n > 1").drop("n"))
    rows = rows.join(shared, ["kind", "size"], "left").select(
        "__id", "size", "text_crc32", *[F.coalesce(f"first.{d}", d).alias(d) for d in dims],
        F.shiftrightunsigned("kind", 64 - HASH * BITS).alias("t"), F.pmod(F.xxhash64("__id", "kind"), F.lit(DIGIT)).alias("r"))
    rows = materialize(rows)

    tree, spans, total = rows.withColumn("node", F.lit(1).cast("long")), {1: (0, shards)}, rows.agg(F.sum("size")).first()[0] or 0
    weights, leaf = {1: total}, total / shards
    while open_ := {n: s for n, s in spans.items() if s[1] - s[0] > 1}:
        inner = tree.where(F.col("node").isin(list(open_)))
        wide = {r.node: max(dims, key=lambda d: r[d]) for r in inner.groupBy("node").agg(*[(F.max(d) - F.min(d)).alias(d) for d in dims]).collect()}
        if not wide:  # no rows at all
            break
        place = F.array(*dims)[by_node(F.col("node"), {n: dims.index(d) for n, d in wide.items()})]
        want = {n: weights[n] * ((b - a) // 2) / (b - a) for n, (a, b) in open_.items() if n in wide}
        # The border in digits: the dimension, then the text's hash, and the row's only inside a single text.
        digits = [F.col("place"), *[F.shiftright("t", k * BITS).bitwiseAND(DIGIT - 1) for k in reversed(range(HASH))], F.col("r")]
        cut, below, part = dict.fromkeys(want, 0), dict.fromkeys(want, 0), inner.withColumn("place", place.cast("long"))
        left = dict(want)
        for digit, column in enumerate(digits):
            if not left:
                break
            found = borders(part.where(F.col("node").isin(list(left))), column, {n: want[n] - below[n] for n in left})
            for n, (bin_, under, size) in found.items():
                below[n] += under
                cut[n] += bin_ * DIGIT ** (HASH + 1 - digit)
                if size <= leaf / 1000 or digit == HASH + 1:  # the bin goes to the nearer side
                    if want[n] - below[n] > size / 2:
                        cut[n] += DIGIT ** (HASH + 1 - digit)
                        below[n] += size
                    left.pop(n)
            part = part.where(column == by_node(F.col("node"), {n: x[0] for n, x in found.items()}))
        at = [by_node(F.col("node"), {n: c // low % high for n, c in cut.items()})
              for low, high in ((DIGIT ** (HASH + 1), 2 * DIGIT), (DIGIT, DIGIT ** HASH), (1, DIGIT))]
        over = (F.struct(place.cast("long"), "t", F.col("r").cast("long")) >= F.struct(*[x.cast("long") for x in at])).cast("long")
        tree = materialize(tree.withColumn("node", F.when(F.col("node").isin(list(want)), F.col("node") * 2 + over).otherwise(F.col("node"))))
        for n in want:
            a, b = spans.pop(n)
            middle = a + (b - a) // 2
            spans |= {2 * n: (a, middle), 2 * n + 1: (middle, b)}
            weights |= {2 * n: below[n], 2 * n + 1: weights[n] - below[n]}
    placed = materialize(tree.select("__id", "size", "text_crc32", by_node(F.col("node"), {n: s[0] for n, s in spans.items()}).cast("int").alias("shard"), "t", "r"))

    # Slots: rows are numbered in small buckets, which start where the ones before them end.
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.withColumn("bucket", F.pmod(F.col("r") + F.col("t"), F.lit(buckets)))
    starts = placed.groupBy("shard", "bucket").count()
    starts = starts.select("shard", "bucket", (F.sum("count").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("count")).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("__id")) - 1
    return (placed.withColumn("inside", inside).join(starts, ["shard", "bucket"])
            .select(F.col("__id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + F.col("inside")).cast("long").alias("slot")))
