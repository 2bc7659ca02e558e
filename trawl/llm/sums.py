"""Sums of long vectors over all tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

SUMS = "key string, weight long, sums binary"


def added_up(parts: DataFrame) -> list[Row]:
    """One row for each key of ``parts`` (see SUMS): its weights, and its
    vectors of float64, added up.

    Every task of a job over the corpus may send a vector, so they are added
    in two steps, first those of a few tasks each. A task reads them one after
    another and holds one total a key, however many there are.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, totals = {}, {}
        for batch in batches:
            for key, weight, sums in zip(batch.column("key").to_pylist(), batch.column("weight").to_pylist(), batch.column("sums")):
                weights[key] = weights.get(key, 0) + weight
                totals[key] = totals.get(key, 0.0) + np.frombuffer(sums.as_buffer())
        for key, total in totals.items():
            yield pa.record_batch([[key], [weights[key]], [total.tobytes()]], names=["key", "weight", "sums"])

    some = parts.withColumn("task", F.spark_partition_id()).repartition("task").mapInArrow(add, SUMS)
    return some.repartition("key").mapInArrow(add, SUMS).collect()
