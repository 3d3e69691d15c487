"""Upserted tables maintained from Structured Streaming sources.

Each micro-batch is appended to a Parquet folder, reduced first where that makes
it smaller.  Reading the table groups that folder by key.  The aggregates don't
mind the order of rows or seeing one twice, so late rows, repeats, and a batch
that is replayed after a restart all leave the table right.

``latest_version_intake`` keeps each application's latest form version;
``current_field_values`` keeps the current value of each (application, key).
Both process every file present, in as many micro-batches as
``max_files_per_trigger`` asks for, and go on from there when called again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from formshift.session import scratch_dir
from formshift.sources.snapshots import exists
from formshift.sources.tables import EXTRACT_SCHEMAS

#: Files per micro-batch when a whole folder is taken in at once: enough to keep a cluster's tasks busy.
FILES_AT_ONCE = 64


def run_upserts(stream: DataFrame, reduce_batch: Callable[[DataFrame], DataFrame], root: str,
                processing_time: str | None = None) -> StreamingQuery | None:
    """Append what ``reduce_batch`` makes of each micro-batch to ``<root>/table``.

    By default every available input file is processed and the call returns
    when done; with ``processing_time`` (e.g. ``'1 minute'``) the stream keeps
    running and its query handle is returned.
    """
    def append(batch: DataFrame, _: int) -> None:
        reduce_batch(batch).write.mode("append").parquet(os.path.join(root, "table"))

    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", os.path.join(root, "checkpoint"))
    if processing_time is not None:
        return writer.trigger(processingTime=processing_time).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def extract_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the files of one extract: a ``<name>`` or ``<name>.parquet`` folder, or a file ``<name>.parquet``."""
    reader = spark.readStream.schema(EXTRACT_SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    for folder in (os.path.join(source_dir, name), os.path.join(source_dir, f"{name}.parquet")):
        if exists(spark, folder, folder=True):
            return reader.option("recursiveFileLookup", "true").parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


# -- latest form version per application ------------------------------------------------------

def newest_versions(batch: DataFrame) -> DataFrame:
    """A batch reduced per refid: its greatest (seq, created_on, created_by) row and its set of seqs."""
    best = F.struct("seq", "created_on", "created_by", "status")
    return batch.groupBy("refid").agg(F.max(best).alias("best"), F.collect_set("seq").alias("seqs"))


def intake_table(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each application among all batches so far."""
    merged = spark.read.parquet(os.path.join(root, "table")).groupBy("refid").agg(
        F.max("best").alias("best"), F.size(F.array_distinct(F.flatten(F.collect_list("seqs")))).alias("versions_seen"))
    return merged.select("refid", "best.seq", "best.status", "best.created_by", "best.created_on", "versions_seen")


def start_intake(spark: SparkSession, source_dir: str, root: str, processing_time: str | None = "1 minute",
                 max_files_per_trigger: int = 1) -> StreamingQuery | None:
    """Keep the latest-version table current as form files arrive; ``intake_table`` reads it meanwhile."""
    stream = extract_stream(spark, source_dir, "forms", max_files_per_trigger).select(
        "refid", "seq", "status", "created_by", "created_on")
    return run_upserts(stream, newest_versions, root, processing_time)


def latest_version_intake(spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Take in the forms files that have landed in ``source_dir`` and return the maintained table."""
    start_intake(spark, source_dir, root, None, max_files_per_trigger)
    return intake_table(spark, root)


def incremental_form_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_dir(spark, "incremental_form_intake", uuid.uuid4().hex)
    return latest_version_intake(spark, source_dir, root, FILES_AT_ONCE)


INCREMENTAL_FORM_INTAKE_SQL = """
SELECT v.refid, v.seq, v.status, v.created_by, v.created_on, n.versions_seen
FROM (SELECT DISTINCT ON (refid) * FROM forms ORDER BY refid, seq DESC, created_on DESC, created_by DESC NULLS LAST) v
JOIN (SELECT refid, CAST(count(DISTINCT seq) AS INTEGER) AS versions_seen FROM forms GROUP BY refid) n USING (refid)
"""

# -- current value per (application, key) -----------------------------------------------------

FIELD_VALUE_COLUMNS = ["refid", "data_id", "data_value", "last_row_no", "changes"]


#: Busy pairs are found by counting changes in this many hash slots, so the counts stay few as the table grows.
PAIR_SLOTS = 4096


def latest_values(changes: DataFrame) -> DataFrame:
    """Per (refid, data_id), the value with the greatest row number and how many row numbers there are."""
    return changes.dropDuplicates(["refid", "data_id", "row_no"]).groupBy("refid", "data_id").agg(
        F.max_by("data_value", "row_no").alias("data_value"), F.max("row_no").alias("last_row_no"),
        F.count(F.lit(1)).alias("changes"))


def field_values_table(spark: SparkSession, root: str) -> DataFrame:
    """Current value per (refid, data_id).

    Row numbers stay in the folder, as a repeat may come in any later batch and counts as no change.

    Changes are shuffled once, by pair, which serves both dropping repeats and grouping.  A pair with very
    many changes would overload one task that way, so slots holding over a thousandth of all changes are
    left to Spark's own plan: it spreads them by row number first and shuffles them a second time.
    """
    changes = spark.read.parquet(os.path.join(root, "table"))
    slot = F.pmod(F.xxhash64("refid", "data_id"), F.lit(PAIR_SLOTS))
    total = changes.agg(F.count(F.lit(1))).scalar()
    sizes = changes.groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("size"))
    busy = F.broadcast(sizes.where(F.col("size") * 1000 > total).select("slot"))  # always under a thousand rows
    usual = changes.join(busy, slot == F.col("slot"), "left_anti").repartition("refid", "data_id")
    return latest_values(usual).union(latest_values(changes.join(busy, slot == F.col("slot"), "left_semi")))


def current_field_values(spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Take in the key/value files that have landed in ``source_dir`` and return the maintained table."""
    stream = extract_stream(spark, source_dir, "form_fields", max_files_per_trigger).select(
        "refid", "data_id", "data_value", "row_no")
    # Kept as they come: repeats may span batches, so reading the table has to drop them anyway.
    run_upserts(stream, lambda batch: batch, root)
    return field_values_table(spark, root).select(*FIELD_VALUE_COLUMNS)


def upsert_field_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_field_values(spark, source_dir, scratch_dir(spark, "upsert_field_values", uuid.uuid4().hex), FILES_AT_ONCE)


UPSERT_FIELD_VALUES_SQL = """
SELECT v.refid, v.data_id, v.data_value, v.row_no AS last_row_no, n.changes
FROM (SELECT DISTINCT ON (refid, data_id) refid, data_id, data_value, row_no FROM form_fields
      ORDER BY refid, data_id, row_no DESC) v
JOIN (SELECT refid, data_id, count(DISTINCT row_no) AS changes FROM form_fields GROUP BY 1, 2) n
  USING (refid, data_id)
"""

