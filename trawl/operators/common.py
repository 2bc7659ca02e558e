"""Small building blocks shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.urls import trim_blanks
from ..session import materialize


def newest_delivery(fetched_html: DataFrame, derived: dict) -> DataFrame:
    """page_id + ``derived`` columns, taken from each page's newest delivery
    (greatest fetched_at, ties: greatest html).

    The derived columns (cleaned text, hashes, extracted links, ...) are
    computed on every delivery where it lies, in the one scan of the page
    sources; only those results and an MD5 of the source travel to the
    per-page selection, never the source itself.
    """
    d = fetched_html.select("page_id", "fetched_at", source_key().alias("__k"),
                                    *[c.alias(n) for n, c in derived.items()])
    return pick_newest(d, list(derived), fetched_html)


def source_key() -> F.Column:
    """MD5 of a delivery's page source (null for a null source)."""
    return F.when(F.col("html").isNotNull(), F.md5("html"))


def pick_newest(d: DataFrame, names: list, sources: DataFrame) -> DataFrame:
    """From rows (page_id, fetched_at, __k, names...), one per delivery, keep
    the newest delivery of each page.

    Aggregates only (each combines partially before its shuffle), so a page
    delivered a great many times -- one group of copies may be a large share
    of all rows -- never gathers in one task: the newest time per page, the
    rows of that time, then per page the spread of source keys and one row.
    The per-page rows are materialised. Deliveries of one page at the very
    same time with different sources are rare: only when some exist are the
    competing sources read again from ``sources`` (a small semi-join) to find
    the greatest one.
    """
    top = d.groupBy("page_id").agg(F.max("fetched_at").alias("__top"))
    cur = d.join(top, "page_id").filter(F.col("fetched_at") == F.col("__top"))
    row = F.struct(F.col("__k"), *[F.col(n) for n in names])
    g = cur.groupBy("page_id", "__top").agg(
        F.min("__k").alias("__kmin"), F.max("__k").alias("__kmax"),
        F.max(F.col("__k").isNull()).alias("__knull"), F.max(row).alias("__row"))
    clash = (F.col("__kmin") != F.col("__kmax")) | (F.col("__knull") & F.col("__kmax").isNotNull())
    g = materialize(g.withColumn("__clash", F.coalesce(clash, F.lit(False))))
    plain = g.filter(~F.col("__clash")).select("page_id", *[F.col(f"__row.{n}").alias(n) for n in names])
    tied = g.filter("__clash").select("page_id", F.col("__top").alias("fetched_at"))
    if tied.isEmpty():
        return plain
    best = (sources.join(tied, ["page_id", "fetched_at"], "left_semi")
            .groupBy("page_id").agg(F.max(F.struct(F.col("html").isNotNull(), "html")).alias("b"))
            .select("page_id", F.md5(F.col("b.html")).alias("__win")))
    won = (cur.join(tied.select("page_id"), "page_id", "left_semi").join(best, "page_id")
           .filter(F.col("__k") == F.col("__win"))
           .groupBy("page_id").agg(F.min(row).alias("__row")))
    return plain.unionByName(won.select("page_id", *[F.col(f"__row.{n}").alias(n) for n in names]))


def newest_per_key(df: DataFrame, key, order_cols: list, value_cols: list[str],
                   alias: str = "__best") -> DataFrame:
    """Per key, the values of the row with the greatest ``order_cols`` tuple.

    Expressed as ``max(struct(order..., values...))`` so it aggregates
    partially before the shuffle: a hot key costs one row per map task.
    """
    key_cols = key if isinstance(key, list) else [key]
    packed = F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(v) for v in value_cols])
    out = df.groupBy(*key_cols).agg(F.max(packed).alias(alias))
    return out.select(*key_cols, *[F.col(f"{alias}.{v}").alias(v) for v in value_cols])


def trimmed_candidates(url_candidate: DataFrame) -> DataFrame:
    """Candidate rows with the URL text trimmed of outer ASCII blanks."""
    return url_candidate.withColumn("url", trim_blanks("url"))
