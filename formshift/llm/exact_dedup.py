"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  A batch of
documents is first reduced to one row per digest, the digests that the index
lacks are found by an anti-join that reads the index without shuffling it, and
those are appended.  A text seen in an earlier batch keeps its earlier keeper.

Two texts are equal when they are identical after each run of ASCII white
space became one space.  A null text counts as empty.  Of rows with equal texts
the one with the smallest id stays (a null id comes last, and of repeated rows
with that id one stays).  Extra columns are ignored; an empty batch gives no
rows.  Loading a batch again gives the same answer, so a failed run can restart.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.llm.tables import ROW, keep, keep_numbered, new_folder, read, text_or_empty


def normalised(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


class DigestIndex:
    """Digests of every text accepted so far, with the id of the document that stays.

    ``buckets`` is fixed when the index is created; choose it so that a bucket
    of the grown index fits a task.  One writer at a time may add to an index.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} (text_sha256 STRING, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {self.buckets} BUCKETS "
                  f"LOCATION '{path}'")

    def table(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def add(self, digests: DataFrame) -> None:
        """Append digests that the index doesn't hold yet; ``digests`` has one row for each."""
        new = digests.select("text_sha256", "keep_id").join(
            self.table().select("text_sha256").hint("merge"), "text_sha256", "left_anti")
        new.repartition(self.buckets, "text_sha256").write.insertInto(self.name)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Judge each row of ``docs`` (doc_id, text) and add the new texts to ``index``.

    Returns doc_id, keep_id (the document that stays), group_size (rows of this
    batch with that text), kept and text_sha256, one row for each row of ``docs``.
    """
    rows = keep_numbered(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                                     F.sha2(normalised(text_or_empty()), 256).alias("text_sha256")), "digests")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    groups = keep(rows.groupBy("text_sha256")
                  .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size"))
                  .select("text_sha256", F.col("first.doc_id").alias("keep_id"),
                          F.col(f"first.{ROW}").alias("keep_row"), "group_size"), "digest-groups")
    index.add(groups)
    # Written before it meets the rows: both sides are then plain scans, whose hot digests Spark can split.
    known = keep(groups.drop("keep_id").join(index.table().hint("merge"), "text_sha256"), "digest-keepers")
    return rows.join(known, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        ((F.col(ROW) == F.col("keep_row")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256")


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents judged against a new index that starts empty."""
    return deduplicate(read(spark, folder, "documents"), DigestIndex(spark, new_folder(spark, "digest-index")))
