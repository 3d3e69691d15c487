"""Attachments by the slots that each form type has, and reports on missing and repeated files.

A form type's slots are rows of a code list: attachment cells of the wide form,
and upload keys of its key/value rows.  Each names the document type and label
that its files get in the target system.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.functions import clean
from formshift.operators.attachments import active_files, active_links, files_of_sets
from formshift.operators.joins import join_any, keep_if_in
from formshift.operators.levels import KEPT, Level, store_levels
from formshift.operators.reshape import first_per_key
from formshift.operators.select import is_live
from formshift.plans import uploads
from formshift.plans.documents import migrated_versions
from formshift.plans.fields import site_restoration_header
from formshift.sources.fileshare import FOUND
from formshift.sources.keyed import create_keyed, update_keyed
from formshift.sources.snapshots import new_run_dir, write_snapshot
from formshift.sources.tables import load, load_many, small_extract

Tables = Mapping[str, DataFrame]
CELLS = ["upload_ocr", "scope_work", "fileref"]

# -- files of every form type -------------------------------------------------------------------


def slots_of_types(t: Tables) -> DataFrame:
    """(type, slot, slot_order, document_type_id, label), one row per form type and slot."""
    rows = small_extract(t["small_extracts"], "slot").select(
        F.col("process_code").alias("type"), "slot", "line_no", "slot_order", "document_type_id", "label")
    return first_per_key(rows, ["type", "slot"], [F.col("line_no")])


def held_sets(t: Tables) -> DataFrame:
    """File sets that migrated applications hold in cells and live upload keys, with the version's columns."""
    v = migrated_versions(t, ["process_code", "regime", "blockname", *CELLS])
    kept = ["refid", "process_code", "regime", "blockname", "created_on"]
    cells = v.select(*kept, F.inline(F.array(*[F.struct(F.lit(c).alias("slot"), F.col(c).alias("set_id")) for c in CELLS])))
    keys = t["form_fields"].where("status = '1'").where(~F.col("data_id").isin(CELLS)).select(
        F.col("refid").alias("of"), F.col("data_id").alias("slot"), F.col("data_value").alias("set_id"))
    keys = v.select(*kept).join(keys, F.col("refid") == F.col("of")).drop("of")
    return cells.unionByName(keys).where("set_id IS NOT NULL AND set_id != ''")


def slot_manifest(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Files to move, one row per (application, slot, file), and upload keys that the form type has no slot for."""
    slots = slots_of_types(t)
    held = held_sets(t).join(slots.withColumnRenamed("slot", "known"), (F.col("process_code") == F.col("type")) & (
        F.col("slot") == F.col("known")), "left")
    files = files_of_sets(held.where("known IS NOT NULL"), "set_id", t["file_links"], t["cms_files"], ["file_id", "file_name"])
    listed = files.dropDuplicates(["refid", "slot", "file_id"]).select(
        F.col("refid").alias("application_number"), "slot", "file_id", "file_name", "document_type_id", "label", "slot_order",
        "regime", F.col("blockname").alias("block_name"), clean.fiscal_year("created_on").alias("financial_year"))
    unmapped = held.where("known IS NULL AND lower(slot) LIKE 'btn@_%' ESCAPE '@'").select(
        F.col("refid").alias("application_number"), F.col("slot").alias("data_id")).distinct()
    return listed, unmapped


MOVED_COLUMNS = ["application_number", "slot", "file_id", "document_type_id", "label", "regime", "block_name",
                 "financial_year", "status", "doc_id"]


def move_attachments(t: Tables, send: Callable[[DataFrame], DataFrame], run_dir: str) -> DataFrame:
    """Send each listed file once, log the outcomes, and store the ids on the file records under ``run_dir``.

    ``send`` gets one row per file and adds locate_status, reply and error, as locating and uploading them does.
    """
    spark = t["cms_files"].sparkSession
    listed, unmapped = slot_manifest(t)
    listed = spark.read.parquet(write_snapshot(listed, run_dir, "manifest"))
    first = F.struct("application_number", "slot_order", "slot")
    requests = listed.groupBy("file_id").agg(F.min_by(F.struct(
        "file_name", "application_number", "document_type_id", F.col("label").alias("doc_type_name"), "regime", "block_name",
        F.col("financial_year").alias("fiscal_year")), first).alias("r")).select("file_id", "r.*")
    done = uploads.outcomes(spark.read.parquet(write_snapshot(send(requests), run_dir, "results")))
    write_snapshot(uploads.ledger_rows(done, os.path.basename(run_dir), unmapped), run_dir, "ledger")
    files = os.path.join(run_dir, "cms_files")
    create_keyed(t["cms_files"], files, "file_id")
    uploaded = done.where(F.col("status") == uploads.UPLOADED).select("file_id", "logical_doc_id")
    update_keyed(spark, files, "file_id", uploads.written_back(listed, uploaded, F.struct("slot_order", "slot")), "of",
                 uploads.FILE_VALUES)
    sent = done.select(F.col("file_id").alias("of"), F.col("logical_doc_id").alias("doc_id"), F.when(
        F.col("locate_status") == FOUND, F.col("status")).otherwise(uploads.NOT_FOUND).alias("status"))
    return listed.join(sent, F.col("file_id") == F.col("of")).select(*MOVED_COLUMNS)


# -- files of site-restoration plans ------------------------------------------------------------

RESTORATION_SOURCES = ["forms", "form_fields", "form_comments", "work_items", "user_map", "file_links", "cms_files"]
DOCUMENT_COLUMNS = ["application_number", "file_id", "document_ref_number", "document_type_id", "document_name"]


def restoration_documents(t: Tables) -> DataFrame:
    """Files that any attachment cell of a live version leads to, once for each application."""
    versions = t["forms"].where(is_live("status") & (F.col("is_active") == "1")).select("refid", *CELLS)
    links = t["file_links"].select("ref_id", F.col("file_id").alias("linked")).distinct()
    linked = join_any(versions, CELLS, links, "ref_id").select("refid", "linked").distinct()
    return linked.join(t["cms_files"], F.col("linked") == F.col("file_id")).select(
        F.col("refid").alias("application_number"), "file_id", F.col("logical_doc_id").alias("document_ref_number"),
        F.col("label_id").alias("document_type_id"), F.col("file_label").alias("document_name"))


def link_restoration_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Document rows, stored with the generated id of their site-restoration header."""
    t = load_many(spark, source_dir, RESTORATION_SOURCES)
    headers = site_restoration_header(t).output.select("application_number").distinct()
    stored = store_levels([Level("restoration_header", headers, "application_number"),
                           Level("document", restoration_documents(t), "application_number", "restoration_header")],
                          new_run_dir(spark, "restoration_documents"))
    return stored["document"].part(KEPT).select(*DOCUMENT_COLUMNS)


# -- upload fields without a usable file --------------------------------------------------------

REASONS = ["empty", "unknown set", "inactive set", "no active file"]


def missing_files(t: Tables) -> DataFrame:
    """(refid, data_id, reason) where no row of an upload key leads to an active file of an active set."""
    usable = active_links(t["file_links"]).join(active_files(t["cms_files"], ["file_id"]), "file_id").select(
        F.col("__set").alias("of")).distinct()
    sets = t["file_sets"].groupBy("fileref").agg(F.max(F.coalesce(F.col("active") == "1", F.lit(False))).alias("active"))
    reach = F.when(~F.col("active"), 2).when(F.col("of").isNull(), 3).otherwise(4)
    sets = sets.join(usable, F.col("fileref") == F.col("of"), "left").select("fileref", reach.alias("reach"))
    upload_keys = keep_if_in(t["form_fields"].select("data_id", "data_value"), "data_value", sets, "fileref").select(
        "data_id").distinct()
    rows = keep_if_in(t["form_fields"].where("status = '1'").select("refid", "data_id", "data_value"), "data_id", upload_keys,
                      "data_id")
    blank = F.coalesce(clean.strip_ws("data_value") == "", F.lit(True))
    best = (rows.join(sets, F.col("data_value") == F.col("fileref"), "left").groupBy("refid", "data_id")
            .agg(F.max(F.coalesce("reach", F.when(blank, 0).otherwise(1))).alias("best")).where("best < 4"))
    return best.select("refid", "data_id", F.array(*map(F.lit, REASONS))[F.col("best")].alias("reason"))


def missing_attachments(spark: SparkSession, source_dir: str) -> DataFrame:
    return missing_files(load_many(spark, source_dir, ["form_fields", "file_sets", "file_links", "cms_files"]))


MISSING_ATTACHMENTS_SQL = """
WITH u AS (SELECT DISTINCT l.ref_id FROM file_links l JOIN cms_files c ON c.file_id = l.file_id
           WHERE l.is_active = 1 AND c.is_active = 1),
k AS (SELECT DISTINCT data_id FROM form_fields WHERE data_value IN (SELECT fileref FROM file_sets)),
r AS (SELECT f.refid, f.data_id, max(CASE
        WHEN f.data_value IN (SELECT fileref FROM file_sets WHERE active = '1')
             THEN CASE WHEN f.data_value IN (SELECT ref_id FROM u) THEN 4 ELSE 3 END
        WHEN f.data_value IN (SELECT fileref FROM file_sets) THEN 2
        WHEN regexp_full_match(coalesce(f.data_value, ''), '\\s*') THEN 0 ELSE 1 END) AS best
      FROM form_fields f WHERE f.status = '1' AND f.data_id IN (SELECT data_id FROM k) GROUP BY 1, 2)
SELECT refid, data_id, (['empty', 'unknown set', 'inactive set', 'no active file'])[best + 1] AS reason FROM r WHERE best < 4
"""

RESTORATION_DOCUMENTS_SQL = """
SELECT DISTINCT f.refid AS application_number, c.file_id, c.logical_doc_id AS document_ref_number,
       c.label_id AS document_type_id, c.file_label AS document_name
FROM forms f JOIN file_links l ON l.ref_id IN (f.upload_ocr, f.scope_work, f.fileref)
JOIN cms_files c ON c.file_id = l.file_id WHERE trim(f.status) = '1' AND f.is_active = '1'
"""

# -- files with equal contents ------------------------------------------------------------------


def duplicate_file_contents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contents that the share holds under several names; each is hashed where it is read, and only digests travel."""
    share = load(spark, source_dir, "share_files").where("octet_length(content) > 0").select(
        "file_name", F.sha2("content", 256).alias("sha256"), F.octet_length("content").cast("bigint").alias("n_bytes"))
    records = load(spark, source_dir, "cms_files").where("is_active = 1").groupBy(F.col("file_name").alias("of")).agg(
        F.count(F.lit(1)).alias("records"))
    found = share.join(records, F.col("file_name") == F.col("of"), "left").groupBy("sha256", "n_bytes").agg(
        F.count(F.lit(1)).alias("n_names"), F.coalesce(F.sum("records"), F.lit(0)).alias("n_records"),
        F.min("file_name").alias("first_name"))
    return found.where("n_names > 1").select("sha256", "n_bytes", "n_names", "n_records", "first_name",
                                             (F.col("n_bytes") * (F.col("n_names") - 1)).alias("spare_bytes"))


DUPLICATE_FILE_CONTENTS_SQL = """
SELECT sha256(s.content) AS sha256, octet_length(any_value(s.content)) AS n_bytes, count(*) AS n_names,
       sum((SELECT count(*) FROM cms_files c WHERE c.is_active = 1 AND c.file_name = s.file_name)) AS n_records,
       min(s.file_name) AS first_name, octet_length(any_value(s.content)) * (count(*) - 1) AS spare_bytes
FROM share_files s WHERE octet_length(s.content) > 0 GROUP BY sha256(s.content) HAVING count(*) > 1
"""
