"""Documents whose statistics lie far from those of their language and source.

Fixed limits on single statistics miss odd combinations, and means are drawn
towards the very outliers they should find. The minimum covariance determinant
describes each group by the three quarters of its documents that lie closest
together; a document is rejected by its Mahalanobis distance from them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .text_stats import NAMES, text_stats

FEATURES = ("f0", "f1", "f2", "f3")  # letters a word; symbols, repeated lines and repeated phrases a word, as square roots
# Chance moves the statistics of a text of n words by a variance of NOISE / n:
# word lengths by their own variance, counts (as square roots) by a quarter of
# the words that one finding adds.
NOISE = np.array([6.0, 0.25, 0.25, 5.0])
PRIOR_ROWS = 30  # rows that speak for the language and the corpus in each group
INNER = 0.75
SCALE = 1.485  # of a normal distribution's covariance to that of its inner 75 %, for 4 dimensions
FAR = 28.5  # squared distance that one normal text in 100,000 exceeds
STEPS = 5
SIZE = len(FEATURES)
PAIRS = [(i, j) for i in range(SIZE) for j in range(SIZE)]


def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Squared Mahalanobis distance of each row from its group, whose
    covariance is widened by what chance does to a text of this length."""
    for batch in batches:
        numbers = lambda c: batch.column(c).to_numpy().astype(float)
        lists = lambda c, n: batch.column(c).flatten().to_numpy().reshape(-1, n)
        d = np.stack([numbers(f) for f in FEATURES], 1) - lists("center", SIZE)
        spread = lists("spread", SIZE * SIZE).reshape(-1, SIZE, SIZE) + np.eye(SIZE) * (NOISE / numbers("n_words")[:, None])[:, :, None]
        far = np.einsum("ij,ij->i", d, np.linalg.solve(spread, d[:, :, None])[:, :, 0]) if len(d) else np.zeros(0)
        columns = [c for c in batch.schema.names if c not in ("center", "spread")]
        yield batch.select(columns).append_column("distance", pa.array(far))


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``docs`` rows as (id_col, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, distance, text_hash).

    base_failed: fewer than 10 words, or over 20 % of them in repeated
    phrases; such rows are rejected and take no part in the estimates. A null
    text has no words. Null and empty languages or sources form one group.
    Groups of a few rows lean on their language and on the whole corpus. Rows
    without id and repeated rows are judged like any other.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("__id"), F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
                       F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("__text"))

    def stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, columns in text_stats(batch.column("__text")):
                part = batch.slice(a, columns.shape[1])
                yield pa.RecordBatch.from_arrays([*part.columns[:4], *map(pa.array, columns)], names=["__id", "lang", "source", "text_hash", *NAMES])

    table = rows.mapInArrow(stats, "__id long, lang string, source string, text_hash long, " + ", ".join(f"{n} long" for n in NAMES))
    table = materialize(table.withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")))

    rate = lambda count: F.sqrt(F.col(count) / F.col("n_words"))
    good = table.where("not base_failed").withColumns(dict(zip(FEATURES, (
        F.col("word_chars") / F.col("n_words"), rate("n_symbols"), rate("n_dup_lines"), rate("n_repeat_words")))))
    start = good.agg(*[F.percentile_approx(f, 0.5).alias(f) for f in FEATURES]).first()
    middle = [start[f] or 0.0 for f in FEATURES]
    # A language has its own word length; junk is junk in all of them.
    own = good.groupBy("lang").agg(F.percentile_approx("f0", 0.5).alias("length"))
    prior = materialize(good.select("lang", "source").distinct().join(own, "lang").select(
        "lang", "source", F.array("length", *[F.lit(float(m)) for m in middle[1:]]).alias("prior")))

    def measured(groups: DataFrame) -> DataFrame:
        rows = good.join(groups, ["lang", "source"]).select(*good.columns, "center", "spread")
        return rows.mapInArrow(distances, T.StructType([*good.schema, T.StructField("distance", T.DoubleType())]))

    def estimate(inner: DataFrame) -> DataFrame:
        """lang, source, center, spread from each group's inner rows. A small
        group leans on its language's and the corpus's centre, and on the
        spread that rows have within all groups."""
        d = [F.col(f) - F.col("prior")[i] for i, f in enumerate(FEATURES)]
        per = materialize(inner.join(prior, ["lang", "source"]).groupBy("lang", "source").agg(
            F.count("*").alias("n"), F.first("prior").alias("prior"), F.array(*[F.sum(x) for x in d]).alias("first"),
            F.array(*[F.sum(d[i] * d[j]) for i, j in PAIRS]).alias("second")))
        within = [F.col("second")[k] - F.col("first")[i] * F.col("first")[j] / F.col("n") for k, (i, j) in enumerate(PAIRS)]
        pooled = per.agg(*[F.sum(w) / F.sum("n") for w in within]).first()
        weight = F.col("n") + PRIOR_ROWS
        return per.select("lang", "source", F.array(*[F.col("prior")[i] + F.col("first")[i] / weight for i in range(SIZE)]).alias("center"),
                          F.array(*[SCALE * (w + F.lit(PRIOR_ROWS * (p or 0.0))) / weight for w, p in zip(within, pooled)]).alias("spread"))

    # The first core of a group: the rows nearest to its prior centre.
    groups = prior.select("lang", "source", F.col("prior").alias("center"), F.array_repeat(F.lit(0.0), SIZE * SIZE).alias("spread"))
    for _ in range(STEPS):
        near = materialize(measured(groups).select("lang", "source", *FEATURES, "distance"))
        limit = materialize(near.groupBy("lang", "source").agg(F.percentile_approx("distance", INNER).alias("limit")))
        groups = materialize(estimate(near.join(limit, ["lang", "source"]).where("distance <= limit")))
    out = measured(groups).drop(*FEATURES).unionByName(table.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
    return out.select(F.col("__id").alias(id_col), *NAMES, "base_failed", (~F.col("base_failed") & (F.col("distance") <= FAR)).alias("kept"), "distance", "text_hash")


def without_outliers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **names) -> DataFrame:
    """The rows of ``docs`` that :func:`quality` keeps."""
    kept = quality(docs, id_col, text_col, **names).where("kept").select(F.col(id_col).alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    return docs.join(kept, F.col(id_col).cast("long").eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__hash")), "left_semi")
