"""Reading corpus tables and keeping intermediate ones.

Intermediate tables are Parquet files in the shared folder the session names
in ``spark.checkpoint.dir``, so a lost executor costs only its own tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.session import scratch_dir

ROW = "__row"
#: Folders to remove when the blocks that are open in this thread end, the innermost last.
_passing: ContextVar[tuple[list[str], ...]] = ContextVar("passing", default=())


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder in the shared scratch space that no other run uses."""
    return scratch_dir(spark, f"{name}-{uuid.uuid4().hex}")


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Remove what ``keep`` writes inside the block when it ends, and the folders added to the list it gives.

    Tables marked as lasting are left to the block around this one, if there is one.
    """
    folders: list[str] = []
    outer = _passing.set((*_passing.get(), folders))
    try:
        yield folders
    finally:
        _passing.reset(outer)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def keep(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write a table once and read it back, so that later steps share one computation."""
    path = new_folder(df.sparkSession, name)
    blocks = _passing.get()[:-1] if lasting else _passing.get()
    if blocks:
        blocks[-1].append(path)
    return keep_at(df, path)


def keep_at(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_numbered(df: DataFrame, name: str) -> DataFrame:
    """``keep`` with a unique long per row in ``__row``, whatever ids the rows carry themselves.

    The number is fixed by writing it; repeated rows and null ids get their own.
    """
    return keep(df.withColumn(ROW, F.monotonically_increasing_id()), name)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))
