"""Vectors of many tasks add up to one for each key."""

import numpy as np

from trawl.llm.sums import SUMS, added_up


def test_sums(spark):
    rows = [(f"k{i % 3}", i, np.full(4, i, float).tobytes()) for i in range(60)]
    got = {r.key: (r.weight, np.frombuffer(r.sums).tolist()) for r in added_up(spark.createDataFrame(rows, SUMS).repartition(7))}
    assert got == {f"k{k}": (sum(range(k, 60, 3)), [float(sum(range(k, 60, 3)))] * 4) for k in range(3)}
    assert added_up(spark.createDataFrame([], SUMS)) == []
