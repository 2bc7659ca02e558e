"""Shard sizes, slots and groups on rows made up here."""

import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from trawl.llm.sharding import shard_by_size


def test_sizes_slots_and_groups(spark):
    r = random.Random(1)
    texts = ["x" * r.randint(0, 300) + str(i) for i in range(4000)]
    texts[100:1700] = ["hot copy " * 20] * 1600  # more than any shard holds
    texts[2000:2006] = [None, None, "", "", "é", "é"]
    rows = [(i, t, r.choice(["a", "b", None]), "src" if i % 3 else f"s{i % 40}") for i, t in enumerate(texts)]
    rows += [(None, "no id", "a", "src"), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(5)
    got = shard_by_size(docs, 24).collect()
    by_id = {i: t for i, t, _, _ in rows}
    size, slots, places = defaultdict(int), defaultdict(list), defaultdict(set)
    for g in got:
        t = by_id[g.doc_id]
        assert g.size == len((t or "").encode()) + 8 and g.text_crc32 == zlib.crc32((t or "").encode())
        size[g.shard] += g.size
        slots[g.shard].append(g.slot)
        places[t].add(g.shard)
    assert len(got) == len(rows) and set(size) == set(range(24))
    assert max(size.values()) - min(size.values()) < 0.02 * sum(size.values()) / 24 + 2 * 310
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(p) > 1 for p in places.values()) <= 3  # the hot one, and few where a border falls


def test_few_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s"), (2, "b", "en", "s")], "doc_id long, text string, lang string, source string")
    assert shard_by_size(docs, 24).count() == 2
    assert shard_by_size(docs.limit(0), 24).count() == 0


def test_small_groups_are_never_split(spark):
    docs = spark.range(120_000).select(F.col("id").alias("doc_id"), F.format_string("text %06d", F.col("id") % 60_000).alias("text"),
                                       F.lit("en").alias("lang"), F.lit("one").alias("source"))
    got = shard_by_size(docs, 24)
    assert got.groupBy("text_crc32", "size").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    sizes = [r["sum(size)"] for r in got.groupBy("shard").sum("size").collect()]
    assert len(sizes) == 24 and max(sizes) - min(sizes) < 0.01 * sum(sizes) / 24
