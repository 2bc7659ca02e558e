"""Near vectors against all pairs. Vectors are made up here."""

import math

import numpy as np

from trawl.llm.near_vectors import near_vector_groups


def brute(rows, cosine):
    ok = [k for k, (_, v) in enumerate(rows) if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    links = {k: set() for k in range(len(rows))}
    for size in {len(rows[k][1]) for k in ok}:
        own = [k for k in ok if len(rows[k][1]) == size]
        x = np.array([rows[k][1] for k in own])
        x /= np.abs(x).max(1)[:, None]
        x /= np.linalg.norm(x, axis=1)[:, None]
        for i, j in zip(*np.nonzero(x @ x.T >= cosine)):
            if i != j:
                links[own[i]].add(own[j])
    out, seen = {}, set()
    for k in links:
        if k in seen:
            continue
        group, todo = {k}, [k]
        while todo:
            new = links[todo.pop()] - group
            group |= new
            todo += new
        seen |= group
        ids = [rows[g][0] for g in group if rows[g][0] is not None]
        for g in group:
            out[g] = (rows[g][0], len(links[g]), min(ids) if ids else None)
    return sorted(map(repr, out.values()))


def test_equals_all_pairs(spark):
    r = np.random.default_rng(11)
    near = lambda base, noise, n: (base + noise * r.normal(size=(n, len(base)))).tolist()
    vectors = r.normal(size=(500, 32)).tolist()
    vectors += near(vectors[0], 0.12, 700)  # a crowd of near copies, more than a third of all
    vectors += [vectors[1]] * 300 + near(vectors[2], 0.15, 5) + near(vectors[3], 0.1, 30)
    rows = [(i * 7 % 5003, v) for i, v in enumerate(vectors)]
    rows += [(6000, None), (6001, []), (6002, [0.0] * 32), (6003, [math.nan] * 32), (6004, [1.0] * 31 + [None]), (6005, [math.inf] + [0.0] * 31),
             (6006, [1.0, 2.0]), (6007, [1e300, 2e300]), (None, vectors[3]), (None, [5.0, 1.0, 1.0]), rows[0]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    got = near_vector_groups(table).collect()
    assert sorted(repr(tuple(g)) for g in got) == brute(rows, 0.95)
    assert near_vector_groups(table.limit(0)).count() == 0


def test_recall_at_the_threshold(spark):
    r = np.random.default_rng(12)
    x = r.normal(size=(1500, 64))
    y = r.normal(size=x.shape)
    y -= ((x * y).sum(1) / (x * x).sum(1))[:, None] * x
    y *= (np.linalg.norm(x, axis=1) / np.linalg.norm(y, axis=1))[:, None]
    rows = [(i, v) for i, v in enumerate(np.concatenate([x, 0.951 * x + np.sqrt(1 - 0.951 ** 2) * y, 0.949 * x - np.sqrt(1 - 0.949 ** 2) * y]).tolist())]
    got = {g.vec_id: g for g in near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert sum(got[1500 + i].component_id == i for i in range(1500)) > 0.97 * 1500
    assert all(got[3000 + i].n_links == 0 for i in range(1500))
