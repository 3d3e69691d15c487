"""Spark session defaults for migration jobs.

The jobs are plain DataFrame plans, so they run in any session.  These
settings are the ones they rely on: adaptive execution (runtime broadcast of
small join sides, skew splitting, partition coalescing), a UTC session clock
and ANSI casts.  ``scratch_dir`` reads the shared checkpoint folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "formshift", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def scratch_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's shared checkpoint directory.

    Raises when ``spark.checkpoint.dir`` is unset: jobs that cut lineage or
    keep streaming state must write where every executor can read.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, *parts)


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """On-disk size of the given files or folders, summed through Spark's Hadoop file system."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return total


def size_shuffle(spark: SparkSession, paths: list[str], expansion: float = 4.0,
                 target_bytes: int = 256 << 20, floor: int = 200) -> int:
    """Set ``spark.sql.shuffle.partitions`` so a shuffle of these inputs lands near ``target_bytes`` a partition.

    Parquet expands several times when decoded, hence ``expansion``.
    Adaptive execution then coalesces partitions that turn out small, so
    erring high is cheap while erring low spills.
    """
    n = max(floor, -(-int(input_bytes(spark, paths) * expansion) // target_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    return n
