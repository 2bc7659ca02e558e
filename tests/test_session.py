"""Intermediate results on disk."""

import time

from trawl.session import materialize


def test_materialize_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: disk.getAllFiles().size()
    before = files()
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    was = spark.conf.get(setting)
    made = materialize(spark.range(100_000).repartition(4, "id"))
    ends = time.time() + 20
    while files() > before and time.time() < ends:  # they are removed in the background
        time.sleep(0.1)
    assert files() <= before
    assert made.count() == 100_000 and spark.conf.get(setting) == was
