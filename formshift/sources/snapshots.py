"""Snapshots: immutable table versions written to new folders.

Parquet tables cannot be updated in place, and overwriting a folder that a
running job still reads corrupts that job.  Every write here goes to a fresh
folder under the session's shared checkpoint directory (or a root the caller
names) and fails rather than replace an existing one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from formshift.session import scratch_dir


def new_run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A folder no earlier run used: ``<root or checkpoint dir>/<job>/<random id>``."""
    base = root or scratch_dir(spark)
    return os.path.join(base, job, uuid.uuid4().hex)


def write_snapshot(df: DataFrame, run_dir: str, name: str) -> str:
    path = os.path.join(run_dir, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_snapshots(tables: Mapping[str, DataFrame], run_dir: str, order: Sequence[str]) -> dict[str, str]:
    """Write tables in ``order`` (children before parents when undoing), one folder each."""
    return {name: write_snapshot(tables[name], run_dir, name) for name in order}


def read_snapshots(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(p) for name, p in paths.items()}


@dataclass(frozen=True)
class Routed:
    """Rows written in one pass to a folder for each value of ``column``, and how many went where."""

    rows: DataFrame
    column: str
    counts: dict[str, int]

    def part(self, value: str) -> DataFrame:
        """The rows of one route; only its folder is read."""
        return self.rows.where(F.col(self.column) == value).drop(self.column)


def write_routed(df: DataFrame, column: str, values: Sequence[str], run_dir: str, name: str) -> Routed:
    """Write ``df`` once, split by ``column``, which holds one of ``values`` in each row."""
    path, seen = os.path.join(run_dir, name), Observation()
    counts = [F.count_if(F.col(column) == value).alias(f"n{i}") for i, value in enumerate(values)]
    df.observe(seen, *counts).write.mode("errorifexists").partitionBy(column).parquet(path)
    # The schema is given, as a table without rows has no file to tell it.
    rows = df.sparkSession.read.schema(df.schema).parquet(path)
    return Routed(rows, column, {value: seen.get[f"n{i}"] for i, value in enumerate(values)})


ACCEPTED, REJECTED = "accepted", "rejected"


def write_judged(df: DataFrame, reasons: str, run_dir: str, name: str) -> Routed:
    """Write accepted rows, whose ``reasons`` are NULL or empty, and rejects apart, in one pass."""
    outcome = F.when(F.coalesce(reasons, F.lit("")) == "", ACCEPTED).otherwise(REJECTED)
    return write_routed(df.withColumn("outcome", outcome), "outcome", [ACCEPTED, REJECTED], run_dir, name)


def exists(spark: SparkSession, path: str, folder: bool = False) -> bool:
    """Whether ``path`` exists (as a folder), asked through Spark's Hadoop file system (works for any shared store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path)) and (not folder or bool(fs.getFileStatus(hadoop_path).isDirectory()))


def append(df: DataFrame, target: str, fmt: str = "parquet", options: Mapping[str, str] | None = None) -> None:
    """Append rows to a target table by column name (Parquet folder or, with ``fmt='jdbc'``, a database table).

    Columns are put in the target's order first when the target already
    exists, so a reordered DataFrame never lands in the wrong columns.
    """
    spark = df.sparkSession
    if fmt == "parquet" and exists(spark, target):
        df = df.select(*spark.read.parquet(target).columns)
    writer = df.write.mode("append").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if fmt == "jdbc":
        writer.option("dbtable", target).save()
    else:
        writer.save(target)
