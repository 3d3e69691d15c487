"""Uploading attachments and recording what happened.

The stages, each a Spark plan:

1. ``upload_requests`` keeps one request per distinct file of a located
   manifest (a file listed in several slots is sent once) with the metadata
   the document service files it under.
2. ``upload`` sends every found file through a transport inside
   ``mapInPandas``: one file in memory at a time, one failure recorded and
   the rest carried on.  Each request carries an idempotency key derived from
   the file id, so a task retried by Spark, or a resumed run, cannot create a
   second document when the receiver honours the key.  Results are written once and only read afterwards.
3. ``outcomes`` reads the document id from each reply and names one status
   per attempt; ``ledger_rows`` shapes them for the append-only ledger.
4. ``write_back`` stores the document id and label on the file record (last
   successful slot wins) as a new snapshot of the file table.

``resume`` skips files the ledger records as uploaded and retries the rest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formshift.functions import clean
from formshift.operators.joins import update_by_key
from formshift.sources.fileshare import CONTENT, FOUND, MISSING, NO_NAME as NAMELESS, read_bytes, with_content
from formshift.sources.snapshots import exists

UPLOADED, NO_ID, FAILED, NO_NAME, NOT_FOUND, UNMAPPED = (
    "uploaded", "no id in reply", "failed", "no name", "not found", "unmapped key")
RESULT_FIELDS = "reply string, error string"
REQUEST_COLUMNS = ["idempotency_key", "file_id", "file_name", "path", "locate_status", "application_number",
                   "document_type_id", "doc_type_name", "fiscal_year", "regime", "block_name"]


class Transport(Protocol):
    """What sends a file to the document service."""

    def send(self, key: str, file_name: str, content: bytes, fields: Mapping[str, object]) -> str:
        """Send one file and return the service's JSON reply.  The same ``key`` must not store a second document."""


def idempotency_key(file_id: str | Column = "file_id") -> Column:
    return F.concat(F.lit("file-"), F.col(file_id).cast("string") if isinstance(file_id, str) else file_id)


def upload_requests(located: DataFrame) -> DataFrame:
    """One request per distinct file, with the metadata of its first listing (by application, then type)."""
    others = [c for c in located.columns if c != "file_id"]
    one = (located.groupBy("file_id")
           .agg(F.min_by(F.struct(*others), F.struct("application_number", "document_type_id")).alias("__r"))
           .select("file_id", *[F.col(f"__r.{c}").alias(c) for c in others]))
    extra = [c for c in located.columns if c not in REQUEST_COLUMNS]
    return one.withColumn("idempotency_key", idempotency_key()).select(*REQUEST_COLUMNS, *extra)


def _sender(transport: Transport):
    def run(batches):
        for pdf in batches:
            replies, errors = [], []
            for row in pdf.itertuples(index=False):
                if row.locate_status != FOUND:
                    replies.append(None), errors.append(None)
                    continue
                try:
                    content = getattr(row, CONTENT) if CONTENT in pdf else read_bytes(row.path)
                    fields = {"referenceNumber": row.application_number, "block": row.block_name,
                              "regime": row.regime, "financialYear": row.fiscal_year, "label": row.doc_type_name,
                              "process": getattr(row, "process_name", None),
                              "module": getattr(row, "module_name", None)}
                    replies.append(transport.send(row.idempotency_key, row.file_name, content, fields))
                    errors.append(None)
                except Exception as exc:  # one failed file must not stop the others
                    replies.append(None), errors.append(f"{type(exc).__name__}: {exc}")
            out = pdf.drop(columns=CONTENT, errors="ignore")
            out["reply"], out["error"] = replies, errors
            yield out

    return run


def upload(requests: DataFrame, transport: Transport, partitions: int | None = None,
           share: str | DataFrame | None = None) -> DataFrame:
    """Send every found file; one output row per request with ``reply`` or ``error``.

    Requests are spread over ``partitions`` tasks by key, so uploads run in
    parallel and each task holds one file at a time.  Files located in a
    ``share`` that is a table get their bytes from it, a batch of
    ``spark.sql.execution.arrow.maxBytesPerBatch`` at a time.
    """
    n = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = StructType(requests.schema.fields + StructType.fromDDL(RESULT_FIELDS).fields)
    loaded = with_content(requests, share) if isinstance(share, DataFrame) else requests
    spread = loaded.repartition(n, "idempotency_key")
    return spread.mapInPandas(_sender(transport), schema)


def document_id(reply: str | Column = "reply", file_name: str | Column = "file_name") -> Column:
    """``docId`` of the first reply item whose ``fileName`` is ours; NULL when absent or falsy."""
    items = F.from_json(clean.col_of(reply), "responseObject array<struct<fileName string, docId string>>")
    mine = F.filter(items["responseObject"], lambda i: i["fileName"] == clean.col_of(file_name))
    raw = F.try_element_at(mine, F.lit(1))["docId"]
    falsy = raw.isNull() | raw.isin("", "0", "false", "null")
    return F.when(~falsy, raw.try_cast("bigint"))


def outcomes(results: DataFrame) -> DataFrame:
    """Add ``logical_doc_id`` and ``status`` to upload results, one status per attempt."""
    doc = document_id()
    status = (F.when(F.col("locate_status") == NAMELESS, F.lit(NO_NAME))
              .when(F.col("locate_status") == MISSING, F.lit(NOT_FOUND))
              .when(F.col("locate_status") != FOUND, F.lit(FAILED))  # empty or unreadable
              .when(F.col("error").isNotNull(), F.lit(FAILED))
              .when(doc.isNull(), F.lit(NO_ID))
              .otherwise(F.lit(UPLOADED)))
    return results.withColumns({"logical_doc_id": doc, "status": status})


LEDGER_COLUMNS = ["document_name", "status", "doc_type_name", "refid", "file_id", "logical_doc_id", "run_id"]


def ledger_rows(done: DataFrame, run_id: str, unmapped: DataFrame | None = None) -> DataFrame:
    """Ledger rows of one run: upload outcomes plus unmapped upload keys."""
    rows = done.select(F.col("file_name").alias("document_name"), "status", "doc_type_name",
                       F.col("application_number").alias("refid"), "file_id", "logical_doc_id",
                       F.lit(run_id).alias("run_id"))
    if unmapped is not None:
        rows = rows.unionByName(unmapped.select(
            F.col("data_id").alias("document_name"), F.lit(UNMAPPED).alias("status"),
            F.lit(None).cast("string").alias("doc_type_name"), F.col("application_number").alias("refid"),
            F.lit(None).cast("bigint").alias("file_id"), F.lit(None).cast("bigint").alias("logical_doc_id"),
            F.lit(run_id).alias("run_id")))
    return rows


def written_back(listed: DataFrame, uploaded: DataFrame, rank: Column) -> DataFrame:
    """What to store on each uploaded file: ``(of, doc, label)``.

    ``uploaded`` is ``(file_id, logical_doc_id)``.  A file ``listed`` in several slots takes the document type of the
    one with the highest ``rank``.
    """
    ok = uploaded.select(F.col("file_id").alias("__f"), "logical_doc_id")
    last = listed.join(ok, F.col("file_id") == F.col("__f")).groupBy(F.col("file_id").alias("of")).agg(
        F.max_by(F.struct("logical_doc_id", "document_type_id"), rank).alias("w"))
    return last.select("of", F.col("w.logical_doc_id").alias("doc"), F.col("w.document_type_id").cast("int").alias("label"))


#: The columns of the file table that ``written_back`` holds new values of.
FILE_VALUES = {"logical_doc_id": "doc", "label_id": "label"}


def write_back(cms_files: DataFrame, located: DataFrame, uploaded: DataFrame,
               slot_order: Sequence[str]) -> DataFrame:
    """The file table with ``logical_doc_id`` and ``label_id`` set for uploaded files; others keep their values."""
    rank = F.array_position(F.array(*[F.lit(s) for s in slot_order]), F.col("slot"))
    return update_by_key(cms_files, written_back(located, uploaded, rank), "file_id", "of", FILE_VALUES)


def pending_requests(requests: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Requests whose file the ledger does not record as uploaded."""
    if ledger is None:
        return requests
    done = ledger.filter(F.col("status") == UPLOADED).select(F.col("file_id").alias("__done")).distinct()
    return requests.join(done, F.col("file_id") == F.col("__done"), "left_anti")


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    if not exists(spark, path):
        return None
    return spark.read.parquet(path)


def latest_status(ledger: DataFrame) -> DataFrame:
    """Each file's status: 'uploaded' once any attempt succeeded, else its latest attempt."""
    files = ledger.filter(F.col("file_id").isNotNull())
    best = F.struct((F.col("status") == UPLOADED).alias("ok"), F.col("run_id"))
    return files.groupBy("file_id").agg(
        F.max_by(F.struct("status", "logical_doc_id", "refid", "document_name"), best).alias("r"),
        F.count(F.lit(1)).alias("attempts")).select(
        "file_id", "r.refid", "r.document_name", "r.status", "r.logical_doc_id", "attempts")
