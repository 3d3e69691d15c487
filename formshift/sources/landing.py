"""Extracts landed by application, so that later jobs join and group them without a shuffle.

Every table is bucketed by its application number into the same number of
buckets.  Spark then reads the same bucket of each table in one task, and joins
and groupings by application find their rows in place.

A bucket can't be split, so an application with very many rows would outgrow its
task.  Such applications are kept apart in plain files, together with rows that
name no application.  ``Landed.apply`` runs a job over both parts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.operators.joins import HOT_KEY_ROWS
from formshift.sources.snapshots import write_snapshot

APART = "apart"
Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Landed:
    """Bucketed tables, and the rows of very large applications in plain ones."""

    bucketed: Tables
    apart: Tables

    def apply(self, job: Callable[[Tables], DataFrame]) -> DataFrame:
        """What ``job`` makes of all tables, for a job that treats each application by itself."""
        return job(self.bucketed).unionByName(job(self.apart))


def large_applications(tables: Tables, keys: Mapping[str, str], hot_rows: int) -> DataFrame:
    """(of): applications with more than ``hot_rows`` rows in one of the tables, at most rows / ``hot_rows`` each."""
    found = [df.groupBy(F.col(keys[name]).alias("of")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > hot_rows)
             .select("of") for name, df in tables.items()]
    return reduce(DataFrame.union, found).distinct()


def land_by_application(spark: SparkSession, tables: Tables, keys: Mapping[str, str], run_dir: str,
                        buckets: int | None = None, hot_rows: int = HOT_KEY_ROWS) -> Landed:
    """Write ``tables`` below the new folder ``run_dir``, each by the column that ``keys`` names for it.

    Choose ``buckets`` so that a bucket of the largest table fits a task; it is the session's number of shuffle
    partitions if not given.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    large = spark.read.parquet(write_snapshot(large_applications(tables, keys, hot_rows), run_dir, "large_applications"))
    run, bucketed, apart = uuid.uuid4().hex[:12], {}, {}
    for name, df in tables.items():
        key, path = keys[name], os.path.join(run_dir, name)
        marked = df.join(F.broadcast(large), F.col(key) == F.col("of"), "left").withColumn(
            APART, F.col("of").isNotNull() | F.col(key).isNull()).drop("of")
        # One task writes a whole bucket, as one file; rows kept apart are spread over all tasks.
        task = F.pmod(F.when(F.col(APART), F.hash(*df.columns)).otherwise(F.hash(key)), F.lit(n))
        table = f"landed_{name}_{run}"
        (marked.repartitionById(n, task).write.partitionBy(APART).bucketBy(n, key).sortBy(key)
         .option("path", path).saveAsTable(table))
        bucketed[name] = spark.table(table).where(~F.col(APART)).drop(APART)
        # Read as files, these rows are dealt to tasks by size.
        apart[name] = spark.read.schema(marked.schema).parquet(path).where(F.col(APART)).drop(APART)
    return Landed(bucketed, apart)
