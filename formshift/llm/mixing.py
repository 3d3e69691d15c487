"""Mixing sources to target weights along a curriculum that changes over time.

Each source has a weight at the start and at the end of training, with a
straight line between.  The weight integrated over training gives the source's
share of all words.  A source can't be repeated without end: its target stops
at ``repeats`` times its own size, and what is left goes to the others by
weight.  Inside a source, documents stand in a fixed pseudo-random order; the
running sum of their words is where the source's cumulative demand must have
come to when the document is due, so inverting the demand curve gives its
training position (0 to 1).  Sorting all copies by position gives the order of
training, in which the mix shifts as scheduled.

``taken`` counts words exactly: the last document that a source's demand
reaches is taken in part, so sources meet their targets however long their
documents are.  A table can't hold part of a row's reading, so ``copies`` and
``positions`` round that one document to whole copies.

A null text has no words, null is a source of its own, repeated rows count
each, extra columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formshift.llm.tables import ROW, keep, read, text_or_empty

#: Weight at the start and at the end, given to sources in code point order, again and again; means 5, 2 and 1.
CURRICULUM = ((7.0, 3.0), (2.0, 2.0), (0.5, 1.5))
REPEATS = 3
GROUP_ROWS = 10_000


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def _sized(*columns: str) -> list[Column | str]:
    return [*columns, word_count(text_or_empty()).alias("size"), F.xxhash64("doc_id", "text").alias(ROW)]


def source_targets(sizes: DataFrame, curriculum: Sequence[tuple[float, float]] = CURRICULUM,
                   repeats: int = REPEATS) -> DataFrame:
    """One row per source: its documents, words, weights at start and end, and target in words."""
    everything = Window.orderBy(F.col("source").isNull(), "source")  # one row per source
    turn = (F.row_number().over(everything) - 1) % len(curriculum)
    weights = F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in curriculum])
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
              .withColumn("weight", F.get(weights, turn.cast("int")))
              .select("source", "source_size", "documents", F.col("weight.start").alias("start"),
                      F.col("weight.end").alias("end"), ((F.col("weight.start") + F.col("weight.end")) / 2).alias("w"),
                      (F.col("source_size") * F.lit(float(repeats))).alias("most")))
    whole = Window.partitionBy()
    # From the source that is exhausted first on: it stops at its limit if an even rate would take it further.
    before = Window.orderBy(F.col("most") / F.col("w"), F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rate = left / (F.sum("w").over(whole) - F.coalesce(F.sum("w").over(before), F.lit(0.0)))
    stopped = totals.withColumn("full", F.col("most") <= F.col("w") * rate)
    rest = (F.sum("source_size").over(whole) - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(whole))
    shared = F.sum(F.when(~F.col("full"), F.col("w")).otherwise(0.0)).over(whole)
    return stopped.withColumn("target", F.when(F.col("full"), F.col("most"))
                              .otherwise(F.least("most", F.try_divide(F.col("w") * rest, shared)))).select(
        "source", "source_size", "documents", "start", "end", "target")


def due(share: Column, start: Column, end: Column) -> Column:
    """The time at which a weight running from ``start`` to ``end`` has used up ``share`` of its integral."""
    slope, used = end - start, share * (start + end) / 2
    # The root of start * t + slope * t^2 / 2 = used, in the form that also holds for no slope.
    return F.least(F.lit(1.0), F.coalesce(
        F.try_divide(2 * used, start + F.sqrt(F.greatest(F.lit(0.0), start * start + 2 * slope * used))), F.lit(0.0)))


def schedule(sizes: DataFrame, curriculum: Sequence[tuple[float, float]] = CURRICULUM,
             repeats: int = REPEATS) -> DataFrame:
    """How often each row of ``sizes`` (__row, source, size and any others) is taken, and when.

    ``__row`` is a hash of the row that doesn't change from run to run; it gives the order inside a source.

    Adds source_size, target, taken (words), copies and positions (one per copy, ascending).
    A source's running sum is taken over groups of about ``GROUP_ROWS`` rows
    first and inside them after, so no task holds a whole source.
    """
    targets = keep(source_targets(sizes, curriculum, repeats), "source-targets")
    spot = F.shiftrightunsigned(F.xxhash64(F.col(ROW)), 11) / F.lit(float(1 << 53))
    placed = (sizes.withColumn("spot", spot)
              .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .withColumn("part", F.floor(F.col("spot") * F.ceil(F.col("documents") / GROUP_ROWS))))
    parts = keep(placed.groupBy("of", "part").agg(F.sum("size").alias("words")).select(
        F.col("of").alias("part_of"), F.col("part").alias("part_no"),
        F.coalesce(F.sum("words").over(Window.partitionBy("of").orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier")), "source-parts")
    inside = F.sum("size").over(Window.partitionBy("of", "part").orderBy("spot", ROW).rowsBetween(
        Window.unboundedPreceding, 0)) - F.col("size") / 2
    size, target = F.col("source_size"), F.col("target")
    rounds = F.coalesce(F.try_divide(target, size), F.lit(0.0))
    middle = F.col("earlier") + F.col("inside")
    last_round = (rounds - F.floor(rounds)) * size
    copies = (F.floor(rounds) + (middle < last_round).cast("bigint")).cast("int")
    partly = F.greatest(F.lit(0.0), F.least(F.col("size").cast("double"),
                                            F.round(last_round) - (middle - F.col("size") / 2)))
    return (placed.withColumn("inside", inside)
            .join(parts, F.col("of").eqNullSafe(F.col("part_of")) & (F.col("part") == F.col("part_no")))
            .withColumn("taken", (F.floor(rounds) * F.col("size") + partly).cast("bigint"))
            .withColumn("middle", middle).withColumn("copies", copies)
            .withColumn("positions", F.when(F.col("copies") > 0, F.transform(
                F.sequence(F.lit(0), F.col("copies") - 1),
                lambda i: due(F.least(F.lit(1.0), F.try_divide(i * size + F.col("middle"), target)),
                              F.col("start"), F.col("end"))))
                .otherwise(F.array().cast("array<double>")))
            .select(*sizes.columns, "source_size", "target", "taken", "copies", "positions"))


def training_order(docs: DataFrame, curriculum: Sequence[tuple[float, float]] = CURRICULUM,
                   repeats: int = REPEATS) -> DataFrame:
    """The rows of ``docs`` as training takes them: repeated or left out to meet the targets, sorted by position."""
    rows = docs.select(F.struct(*docs.columns).alias("document"), *_sized("source"))
    return (schedule(rows, curriculum, repeats).select("document", ROW, F.explode("positions").alias("position"))
            .repartitionByRange("position", ROW).sortWithinPartitions("position", ROW).select("document.*"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes: one row per document, with its source's size and target.

    Rows are sorted by the position at which training first meets them; documents it leaves out come last.
    """
    sizes = keep(read(spark, folder, "documents").select("doc_id", *_sized("source")), "mix-sizes")
    first = F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0))
    return (schedule(sizes).withColumn("first", first).repartitionByRange("first", ROW)
            .sortWithinPartitions("first", ROW).drop("first", ROW))
