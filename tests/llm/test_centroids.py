"""Clusters against a plain Python version. Vectors are made up here."""

import hashlib
import math
import random

from trawl.llm.centroids import cluster_vectors


def plain(rows, clusters, rounds, size):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centers = [v for _, v in first[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centers))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        centers = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else centers[k] for k in range(len(centers))]
    out = [(i, *near(v)) for i, v in kept]
    return [(i, k, d, sum(x[1] for x in out if x[2] == k), sum(x[1] for x in out), centers[k]) for i, d, k in out]


def test_equals_plain_version(spark):
    r = random.Random(12)
    rows = [(i, [r.gauss(i % 3, 1) for _ in range(8)]) for i in range(300)]
    rows += [(900 + i, rows[5][1]) for i in range(200)]  # a large group of copies
    rows += [(1, [0.0] * 8), (None, [0.5] * 8), (2000, None), (2001, [1.0] * 7), (2002, [1.0] * 7 + [None]), (2003, [math.nan] * 8), (2004, [-math.inf] * 8), rows[0]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    for n, part in ((6, rows), (16, rows[:4])):
        got = cluster_vectors(table if part is rows else spark.createDataFrame(part, table.schema), clusters=n, dimensions=8)
        assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, plain(part, n, 3, 8)))
    assert cluster_vectors(table.limit(0), dimensions=8).count() == 0
