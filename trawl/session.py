"""Spark session defaults and the shared work folder for lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a crawl job wants on any cluster: adaptive execution (runtime
# broadcast only when the measured side is small, skew-join splitting for hot
# hosts and hot pages, partition coalescing), UTC wall clock for the naive
# timestamps of the store, and the RocksDB state store for streaming state that
# outgrows executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # CPU-heavy per-row work (regex text cleaning, URL canonicalisation) after
    # a shuffle of few rows should still use every core
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "trawl",
                  extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that cut lineage (iterative graph walks, sitemap expansion, reused
    intermediate results) write there. It must be set by whoever runs the
    job (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``);
    a machine-local folder would not survive the loss of an executor.
    """
    d = None
    try:
        d = spark.sparkContext.getCheckpointDir()
    except Exception:
        d = None
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            try:
                spark.sparkContext.setCheckpointDir(d)
            except Exception:
                pass
    if not d and _is_local(spark):
        # A single-machine session (tests, a laptop): its own disk is shared by
        # every task, so a fresh folder there is safe. On a cluster the folder
        # must be given.
        import tempfile

        d = tempfile.mkdtemp(prefix="trawl-checkpoint-")
        spark.sparkContext.setCheckpointDir(d)
    if not d:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder")
    return d


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


# Removes a finished query's shuffle files at once. Otherwise they stay until the
# driver happens to collect its garbage, which a large heap puts off for hours.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders written by materialize() in this process, so that they (and only
# they) can be removed when the application is done with them.
_MADE: list[str] = []


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Used where one intermediate result feeds several branches of a plan (so
    that an expensive pipeline runs once) or where a loop would otherwise grow
    its lineage without bound. Parquet (rather than an RDD checkpoint) keeps
    the data columnar and gives the optimizer its real size, so later joins
    can broadcast it when it is small. The shuffle files of the write go with
    its end, so a job of many steps needs the disk of its largest one only.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/materialized/{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    _MADE.append(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly to as many partitions as a shuffle has.

    For rows that are small but costly to work on, such as URLs: adaptive
    execution would write them as one or two files by their size alone, and
    each later step would then read them in as few tasks.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def drop_materialized(spark: SparkSession) -> int:
    """Remove the folders this process wrote with :func:`materialize`.

    Call it when no DataFrame read from them is used any more (for example at
    the end of an application); returns how many folders were removed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    n = 0
    while _MADE:
        p = jvm.org.apache.hadoop.fs.Path(_MADE.pop())
        if p.getFileSystem(conf).delete(p, True):
            n += 1
    return n
