"""Stored tables of which an update rewrites only the parts that it touches.

Rows are dealt by a hash of their key into a fixed number of parts, which are
folders.  An update finds the parts that its keys fall in, reads those alone and
writes them again under the next version; the newest version of each part is the
table.  No file is ever changed or removed, so running readers are not disturbed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.operators.joins import update_by_key

PARTS = 64
PLACE = ["version", "part"]


def _part(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(parts)).cast("int")


def _write(df: DataFrame, path: str, key: str, version: int, parts: int) -> None:
    (df.withColumns({"version": F.lit(version), "part": _part(key, parts)}).repartition("part")
     .write.partitionBy(*PLACE).mode("append").parquet(path))


def create_keyed(df: DataFrame, path: str, key: str, parts: int = PARTS) -> None:
    """Store ``df`` in the new folder ``path``; keys are not NULL."""
    _write(df, path, key, 0, parts)


def _newest(stored: DataFrame) -> dict[int, int]:
    """The newest version of each part, told by the folders' names."""
    return dict(map(tuple, stored.groupBy("part").agg(F.max("version")).collect()))


def _rows(stored: DataFrame, newest: Mapping[int, int]) -> DataFrame:
    # A condition on folder names alone: other folders are not opened.
    wanted = [f"{version}/{part}" for part, version in newest.items()]
    return stored.where(F.concat_ws("/", *PLACE).isin(wanted)).drop(*PLACE)


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.parquet(path)
    return _rows(stored, _newest(stored))


def update_keyed(spark: SparkSession, path: str, key: str, changes: DataFrame, change_key: str,
                 values: Mapping[str, Column | str], parts: int = PARTS) -> int:
    """``update_by_key`` on the stored table; returns how many parts were written.

    ``changes`` has one row per key, and ``parts`` is the number the table was created with.
    """
    stored = spark.read.parquet(path)
    newest = _newest(stored)
    touched = {r[0] for r in changes.select(_part(change_key, parts)).distinct().collect()} & set(newest)
    if touched:
        old = _rows(stored, {part: newest[part] for part in touched})
        _write(update_by_key(old, changes, key, change_key, values), path, key, max(newest.values()) + 1, parts)
    return len(touched)
