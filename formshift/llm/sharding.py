"""Sharding along a Hilbert curve through the metadata.

Each dimension is cut into levels that hold about equally many rows, a row's
levels are its cell in a grid, and the Hilbert curve visits the cells so that
neighbours on the curve are neighbours in every dimension.  Rows sorted by
their place on the curve are cut into runs of equal length.  Each shard then
spans a narrow range of every dimension at once, and a query that filters on
any of them skips most files by their minimum and maximum.

Shards differ by one row at most.  Rows of one cell stay in an order fixed by
their content, so equal texts with equal metadata lie side by side.  Nulls in
a dimension share the lowest level, repeated rows each get a slot, extra
columns are carried, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formshift.llm.tables import keep, read, text_or_empty
from formshift.operators.numbering import global_positions

BITS = 4
SHARDS = 24


def document_dimensions() -> dict[str, Column]:
    """Language, source and length in eighths of a power of two."""
    return {"lang": F.col("lang"), "source": F.col("source"),
            "length": F.floor(F.log2(F.length(text_or_empty()) + 1) * 8)}


def hilbert_index(levels: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``levels`` (rows x dimensions, values below 2**bits).

    Going from the coarsest bit down, each level's half of the cube is entered
    through a reflected or swapped copy of the curve; undoing those leaves the
    Gray code of the index, dimension by dimension.
    """
    cell = levels.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in cell:
            upper_half = (axis >> bit) & 1 == 1
            swapped = np.where(upper_half, 0, (cell[0] ^ axis) & lower)
            cell[0] ^= np.where(upper_half, lower, swapped)
            axis ^= swapped
    for d in range(1, len(cell)):
        cell[d] ^= cell[d - 1]
    flips = np.zeros_like(cell[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((cell[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    cell ^= flips
    index = np.zeros_like(cell[0])
    for bit in range(bits - 1, -1, -1):
        for axis in cell:
            index = index << 1 | (axis >> bit) & 1
    return index


def _levels(docs: DataFrame, name: str, value: Column, bits: int) -> DataFrame:
    """Each distinct value's level: the share of rows at smaller values, as a fraction of the grid's side."""
    counts = docs.select(value.alias("__value")).groupBy("__value").agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.orderBy("__value")  # one row per distinct value
    middle = F.sum("n").over(in_order) - F.col("n") / 2
    return counts.select(F.col("__value").alias(f"__value_{name}"),
                         F.floor(middle / F.sum("n").over(Window.partitionBy()) * (1 << bits)).cast("int")
                         .alias(f"__level_{name}"))


def hilbert_order(docs: DataFrame, dimensions: Mapping[str, Column], bits: int = BITS) -> DataFrame:
    """Add ``hilbert``, each row's place on the curve through ``dimensions``.

    Dimensions are columns with far fewer values than rows; round continuous ones first.
    """
    placed = docs
    for name, value in dimensions.items():
        levels = keep(_levels(docs, name, value, bits), "levels")  # its size is known before it is joined
        placed = placed.withColumn("__at", value).join(
            levels, F.col("__at").eqNullSafe(F.col(f"__value_{name}")), "left").drop("__at", f"__value_{name}")
    names = [f"__level_{name}" for name in dimensions]

    @F.pandas_udf("long")
    def index(levels: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(levels.to_numpy(), bits))

    return placed.withColumn("hilbert", index(F.struct(*names))).drop(*names)


def cut_runs(ordered: DataFrame, shards: int, *ties: str) -> DataFrame:
    """Add shard and slot (0-based place in the shard): runs of equal length along ``hilbert``, then ``ties``."""
    placed = global_positions(ordered, ["hilbert", *ties], "__position")
    rows = placed.count()
    shard = F.expr(f"__position * {shards} div {max(rows, 1)}")
    first = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("__position") - first)
            .withColumn("shard", F.col("shard").cast("int")).drop("__position"))


def shard_rows(docs: DataFrame, shards: int = SHARDS, dimensions: Mapping[str, Column] | None = None) -> DataFrame:
    """``docs`` with hilbert, shard and slot, sorted so that each written file holds one stretch of the curve."""
    keyed = docs.withColumn("__text", F.xxhash64("text"))
    return cut_runs(hilbert_order(keyed, dimensions or document_dimensions()), shards, "__text", "doc_id").drop("__text")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with its size and the checksum of its text."""
    docs = read(spark, folder, "documents")
    narrow = docs.select("doc_id", (F.octet_length(text_or_empty()) + 8).cast("bigint").alias("size"),
                         F.crc32(text_or_empty()).alias("text_crc32"),
                         *[value.alias(name) for name, value in document_dimensions().items()])
    ordered = hilbert_order(narrow, {name: F.col(name) for name in document_dimensions()})
    return cut_runs(ordered, SHARDS, "text_crc32", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "hilbert")
