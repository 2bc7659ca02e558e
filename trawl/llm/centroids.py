"""Cluster vectors around centroids, in whole numbers and Spark expressions alone.

Components are scaled to integers, so sums and distances are exact and the
result doesn't depend on how rows are dealt over tasks. The centroids, a few
short arrays, are literals of the next round's plan; all that comes back to the
driver in a round is one row of column sums a cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component x."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the nearest centroid by squared distance; of equally near ones the first."""
    def distance(centroid: list[int]) -> Column:
        squares = F.zip_with(vector, F.lit(centroid).cast("array<bigint>"), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, x: total + x)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]))


def updated(assigned: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid as floor(sum / count) of its vectors; one without any stays."""
    sums = assigned.groupBy("nearest.cluster").agg(F.count("*").alias("n"), *[F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(len(centroids[0]))])
    new = list(centroids)
    for row in sums.collect():  # one row a cluster
        new[row.cluster] = [s // row.n for s in row[2:]]
    return new


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id_col, cluster, distance, cluster_inertia, inertia, centroid) of every
    vector with exactly ``dimensions`` components that are neither null, NaN
    nor infinite; other rows have no place in the result.

    The first centroids are the vectors whose id has the smallest SHA-256 (of
    '1:<id>'), in that order; rows without id come last in it. Each round
    assigns all vectors to the nearest centroid and moves the centroids; then
    vectors are assigned once more. distance is the squared distance in units
    of 1 / scale, the inertias are its sums over the cluster and over all.
    Fewer vectors than clusters give fewer clusters. Repeated rows count each.
    Components must stay below 2**28 / scale, so that distances fit 64 bits;
    vectors with larger ones are left out.
    """
    vector, most = F.col(vector_col), float((1 << 28) // scale)
    valid = (F.size(vector) == dimensions) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < most, F.lit(False)))  # NaN is above all numbers
    table = materialize(vectors.where(valid).select(F.col(id_col).alias("id"), whole_numbers(vector, scale).alias("v")))
    order = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    centroids = [r.v for r in table.orderBy(order.asc_nulls_last(), "v").limit(clusters).select("v").collect()]
    if not centroids:
        nothing = {"cluster": "int", "distance": "bigint", "cluster_inertia": "bigint", "inertia": "bigint", "centroid": "array<bigint>"}
        return table.select(F.col("id").alias(id_col), *[F.lit(None).cast(t).alias(c) for c, t in nothing.items()])
    for _ in range(rounds):
        centroids = updated(table.select("v", nearest(F.col("v"), centroids).alias("nearest")), centroids)
    found = materialize(table.select("id", nearest(F.col("v"), centroids).alias("nearest")).select("id", "nearest.*"))
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    own = lambda values, kind: F.element_at(F.lit(values).cast(f"array<{kind}>"), F.col("cluster") + 1)
    middle = F.element_at(F.array(*[F.lit(c).cast("array<bigint>") for c in centroids]), F.col("cluster") + 1)
    return found.select(F.col("id").alias(id_col), "cluster", "distance", own([inertia.get(i, 0) for i in range(len(centroids))], "bigint").alias("cluster_inertia"),
                        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"), middle.alias("centroid"))
