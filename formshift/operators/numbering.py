"""Consecutive numbering without a single-task window.

``row_number()`` over an unpartitioned window, or over a key that holds a
third of all rows, sends that whole group to one task.  Here the rows are
range-partitioned and sorted on the full ordering instead, so a large key
spreads over many partitions.  Each row's index inside its partition comes
from ``monotonically_increasing_id`` (whose low 33 bits count rows of a
partition in iteration order); partition offsets come from a table with one
row per partition, which is the only thing broadcast.  The sorted frame is
checkpointed to the shared checkpoint folder first, so the counts and the
rows come from one materialisation and the numbers survive recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formshift.session import scratch_dir

_LOW_BITS = (1 << 33) - 1


def _cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_positions(df: DataFrame, order: Sequence[str | Column], out: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add ``out``: 0-based position of each row in the total ``order``.

    ``order`` must be a total order over the rows (unique), otherwise tied
    rows are numbered in an arbitrary but consistent order.  With 0
    ``partitions``, adaptive execution sizes them, so few rows take few tasks.
    """
    spark = df.sparkSession
    scratch_dir(spark)  # makes sure the shared checkpoint folder is set
    cols = _cols(order)
    n = int(spark.conf.get("spark.sql.shuffle.partitions")) if partitions is None else partitions
    spread = df.repartitionByRange(n, *cols) if n else df.repartitionByRange(*cols)
    ranged = (spread.sortWithinPartitions(*cols)
              .withColumn("__mid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    ranged = ranged.withColumns({"__part": F.shiftright(F.col("__mid"), 33),
                                 "__local": F.col("__mid").bitwiseAND(F.lit(_LOW_BITS))})
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__off"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (ranged.join(F.broadcast(offsets), "__part")
            .withColumn(out, F.coalesce(F.col("__off"), F.lit(0)) + F.col("__local"))
            .drop("__mid", "__part", "__local", "__off"))


def dense_ids(df: DataFrame, key: str, start: int, out: str = "id") -> DataFrame:
    """``start + rank - 1`` of each distinct ``key`` in ascending binary order."""
    keys = df.select(key).distinct()
    return global_positions(keys, [key], "__pos", partitions=0).select(
        key, (F.col("__pos") + F.lit(start)).cast("bigint").alias(out))


def number_within(df: DataFrame, key: Sequence[str], order: Sequence[str | Column],
                  out: str = "n") -> DataFrame:
    """Number rows 1..n within each key by ``order`` (a total order inside the key).

    The key's first global position is a grouped minimum (partial per
    partition), so a key spanning many partitions is never gathered.
    """
    pos = global_positions(df, [*key, *order], "__pos")
    first = pos.groupBy(*key).agg(F.min("__pos").alias("__first"))
    return (pos.join(first, list(key))
            .withColumn(out, (F.col("__pos") - F.col("__first") + 1).cast("int"))
            .drop("__pos", "__first"))
