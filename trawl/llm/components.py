"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the least node reachable, for each node of ``edges``
    (a, b: long) that is not itself the least one of its component.

    Alternates the large-star and small-star steps, which turn every component
    into a star around its least node in a number of rounds that grows with
    the logarithm of its size. A round is two partial aggregations and joins
    that adaptive execution can split, so a hub with very many neighbours is
    no single task's work; each round is written to the checkpoint folder.
    """
    def least(pairs: DataFrame) -> DataFrame:
        """To each row (u, v) the least v of u, or u if that is smaller."""
        m = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return pairs.join(m, "u")

    now = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    seen = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        small = least(large)
        now = materialize(small.select("u", F.col("m").alias("v"))
                          .unionByName(small.select(F.col("v").alias("u"), F.col("m").alias("v"))).where("u > v").distinct())
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
