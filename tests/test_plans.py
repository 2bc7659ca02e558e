"""Physical plans of every batch job: no cross products, no row-at-a-time
Python, no whole-table single-partition windows."""

import inspect
import os

import pytest
from pyspark.sql import functions as F

from trawl.operators import dedup, frontier
from trawl.plans import jobs

NAMES = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
         if f.__module__ == jobs.__name__ and not n.startswith("_")]
# top-n reports rank their n rows in one partition after the limit
BOUNDED_GLOBAL_WINDOW = {"fifo_frontier_top", "top_linked_pages"}


@pytest.fixture(scope="module")
def tiny():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _nodes(plan):
    """All physical plan nodes, looking inside adaptive plan wrappers."""
    out, todo = [], [plan]
    while todo:
        n = todo.pop()
        if n.nodeName() == "AdaptiveSparkPlan":
            todo.append(n.executedPlan())
            continue
        out.append(n)
        kids = n.children()
        todo.extend(kids.apply(i) for i in range(kids.size()))
    return out


def test_global_window_is_detected(spark, tiny):
    nodes = _nodes(jobs.fifo_frontier_top(spark, tiny)._jdf.queryExecution().executedPlan())
    assert any(n.nodeName() == "Window" and n.partitionSpec().isEmpty() for n in nodes)


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, tiny, name):
    df = getattr(jobs, name)(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan()
    nodes = _nodes(plan)
    names = {n.nodeName() for n in nodes}
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in names, (name, bad)
    if name not in BOUNDED_GLOBAL_WINDOW:
        assert not any(n.nodeName() == "Window" and n.partitionSpec().isEmpty() for n in nodes), name


SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_site_join_is_split(spark):
    """A site holding a third of the frontier: with sizes scaled down so that
    its partition counts as skewed, adaptive execution splits the join."""
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        page = spark.range(30000).select(
            "id", F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 500 + 2).alias("site_id"),
            F.lit("FRONTIER").alias("page_type_code"),
            F.concat(F.lit("https://h/"), F.col("id").cast("string")).alias("url"))
        site = spark.range(1, 600).select("id", (F.col("id") % 50).alias("server_id"), F.lit(2).alias("delay"))
        server = spark.range(0, 50).select("id", F.lit("2026-03-01 00:00:00").cast("timestamp_ntz")
                                           .alias("last_visit"), F.lit(False).alias("lock"))
        df = frontier.frontier_eligible_pages(page, site, server)
        assert len(df.collect()) == 30000
        assert "SortMergeJoin(skew=true)" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_hash_join_is_split(spark):
    """The hash of empty text held by most pages: keepers are an aggregate
    joined back, and adaptive execution splits the hot join. (Shuffle sizes
    are compressed and the hot rows repeat one hash, so the test makes the
    hot share large enough to stand out in bytes.)"""
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        pages = spark.range(30000).select(
            F.col("id").alias("page_id"),
            F.when(F.col("id") % 10 != 0, F.lit("d41d8cd98f00b204e9800998ecf8427e"))
            .otherwise(F.md5(F.col("id").cast("string"))).alias("html_hash"))
        registry = spark.range(10**9, 10**9 + 5).select("id", F.md5(F.col("id").cast("string")).alias("html_hash"))
        out = dedup.label_duplicates(pages, registry)
        rows = out.collect()
        assert sum(1 for r in rows if not r.is_duplicate) == 3001
        assert "SortMergeJoin(skew=true)" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
