"""One attachment migration run, end to end, with every stage's output stored.

manifest -> located files -> upload requests not yet uploaded per the ledger
-> upload results (written once, then only read) -> outcomes appended to the
ledger -> file table with document ids written back as a new snapshot.
Because the ledger is read before uploading and every request carries an
idempotency key, rerunning after an interruption retries only what did not
succeed and never sends a file twice.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.functions import clean
from formshift.operators.attachments import unpivot_slots
from formshift.operators.joins import gate
from formshift.plans import documents, uploads
from formshift.plans.children import WORKFLOW_LABEL, workflow_manifest
from formshift.sources.fileshare import locate_files
from formshift.sources.snapshots import write_snapshot

Tables = Mapping[str, DataFrame]
MANIFEST_COLUMNS = ["application_number", "slot", "document_type_id", "doc_type_name", "file_id", "file_name",
                    "fiscal_year", "regime", "block_name"]


@dataclass
class RunPaths:
    """Where a migration keeps its state: the ledger persists across runs, the rest is per run."""

    root: str

    @property
    def ledger(self) -> str:
        return os.path.join(self.root, "ledger")

    def run_dir(self, run_id: str) -> str:
        return os.path.join(self.root, "runs", run_id)


def new_run_id() -> str:
    """Run ids sort in start order: milliseconds since the epoch, then a random suffix."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def of_form_types(t: Tables, process_codes: list[str]) -> Tables:
    """The tables with the form versions and registry rows of applications that have a version of these form types."""
    wanted = t["forms"].filter(F.col("process_code").isin(process_codes)).select(F.col("refid").alias("application")).distinct()
    return {**t, "forms": gate(t["forms"], wanted, "refid", "application"),
            "work_items": gate(t["work_items"], wanted, "ref_id", "application")}


def combined_manifest(t: Tables, process_codes: list[str] | None = None,
                      form_slots: Mapping[str, tuple[int, str]] = documents.FORM_SLOTS,
                      field_slots: Mapping[str, tuple[int, str]] = documents.FIELD_SLOTS
                      ) -> tuple[DataFrame, DataFrame]:
    """Files behind form cells and upload keys in one manifest, plus the unmapped-key rows.

    Cells and keys are put together first, so that the file tables are joined once for both.
    """
    if process_codes is not None:
        t = of_form_types(t, process_codes)
    versions = documents.migrated_versions(t, ["regime", "blockname", *form_slots])
    cells = unpivot_slots(versions, ["refid"], form_slots, keep=["regime", "blockname"])
    keys = documents.upload_keys(t, field_slots)
    owners = documents.migrated_versions(t, ["regime", "blockname"]).select(F.col("refid").alias("__r"), "regime", "blockname")
    mapped = (keys.filter(F.col("__key").isNotNull()).join(owners, F.col("refid") == F.col("__r"), "left")
              .select("refid", F.col("data_id").alias("slot"), "document_type_id", "doc_type_name",
                      F.col("data_value").alias("set_id"), "regime", "blockname"))
    sets = cells.withColumn("__keyed", F.lit(False)).unionByName(mapped.withColumn("__keyed", F.lit(True)))
    files = documents.files_behind(sets, "set_id", t).dropDuplicates(["__keyed", "refid", "slot", "file_id"])
    manifest = files.withColumnsRenamed({"refid": "application_number", "blockname": "block_name"}).withColumn(
        "fiscal_year", clean.fiscal_year("created_on")).select(*MANIFEST_COLUMNS)
    return manifest, documents.unmapped_keys(keys)


def migrate_attachments(spark: SparkSession, t: Tables, share_root: str | DataFrame, transport, paths: RunPaths,
                        process_codes: list[str] | None = None, run_id: str | None = None,
                        form_slots: Mapping[str, tuple[int, str]] = documents.FORM_SLOTS,
                        field_slots: Mapping[str, tuple[int, str]] = documents.FIELD_SLOTS) -> dict[str, DataFrame]:
    """Run every stage once; returns the stored outputs of this run, read back.

    ``form_slots`` and ``field_slots`` configure the form type's attachment
    cells and upload keys; their order is the slot order of write-back.
    """
    manifest, unmapped = combined_manifest(t, process_codes, form_slots, field_slots)
    return deliver(spark, manifest, t["cms_files"], share_root, transport, paths, list(form_slots) + list(field_slots),
                   unmapped, run_id)


def migrate_workflow_attachments(spark: SparkSession, tasks: DataFrame, workflows: DataFrame, processes: DataFrame,
                                 t: Tables, share_root: str | DataFrame, transport, paths: RunPaths,
                                 run_id: str | None = None) -> dict[str, DataFrame]:
    """Run every stage for the files of active workflow tasks; the files keep their own labels."""
    manifest = workflow_manifest(tasks, workflows, processes, t).withColumn("slot", F.lit(WORKFLOW_LABEL))
    return deliver(spark, manifest, t["cms_files"], share_root, transport, paths, [WORKFLOW_LABEL], run_id=run_id)


def deliver(spark: SparkSession, manifest: DataFrame, cms_files: DataFrame, share_root: str | DataFrame, transport,
            paths: RunPaths, slot_order: list[str], unmapped: DataFrame | None = None,
            run_id: str | None = None) -> dict[str, DataFrame]:
    """Locate, send, log and write back the files of ``manifest``; returns the stored outputs, read back."""
    run_id = run_id or new_run_id()
    run_dir = paths.run_dir(run_id)
    located = spark.read.parquet(write_snapshot(locate_files(manifest, share_root), run_dir, "located"))
    # Files that already hold a document id stay in the manifest, but are not sent and keep their id.
    held = cms_files.filter(F.col("logical_doc_id").isNotNull()).select(F.col("file_id").alias("__held"))
    unsent = located.join(held, F.col("file_id") == F.col("__held"), "left_anti")
    requests = uploads.pending_requests(uploads.upload_requests(unsent), uploads.read_ledger(spark, paths.ledger))
    results = spark.read.parquet(write_snapshot(uploads.upload(requests, transport, share=share_root), run_dir, "results"))
    done = uploads.outcomes(results)
    uploads.ledger_rows(done, run_id, unmapped).write.mode("append").parquet(paths.ledger)
    ledger = spark.read.parquet(paths.ledger)
    status = uploads.latest_status(ledger)
    uploaded = status.filter(F.col("status") == uploads.UPLOADED).select("file_id", "logical_doc_id")
    files = uploads.write_back(cms_files, located, uploaded, slot_order)
    files = spark.read.parquet(write_snapshot(files, run_dir, "cms_files"))
    return {"located": located, "results": results, "outcomes": done, "ledger": ledger, "status": status,
            "cms_files": files}
