"""Document links to child rows, and workflow attachments.

Child-level attachment cells of a form version link their files to the
child row migrated from that version (by stored source sequence); the
form-level cell links to the header with a NULL child.  One ``inline`` over
the cells reads each version once, and every link is an equi-join.

Workflow attachments hang off tasks rather than forms: active tasks of
active workflows name a file set, the workflow names the application, and a
process table supplies module and process names.  The task stores the
workflow's process instance as text, so that join compares the number's text
form.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.functions import clean
from formshift.operators.attachments import files_of_sets, unpivot_slots
from formshift.operators.joins import gate
from formshift.operators.reshape import union_all
from formshift.operators.select import is_live
from formshift.sources.tables import load_many, small_extract

Tables = Mapping[str, DataFrame]

# Bank-guarantee cells: detail-level cells link to the detail row of the same version.
GUARANTEE_DETAIL_CELLS = {"upload_ocr": (201, "OCR document"), "scope_work": (202, "Scope of work")}
GUARANTEE_HEADER_CELLS = {"fileref": (203, "Other documents")}
CHILD_LINK_COLUMNS = ["application_number", "child_seq", "slot", "file_id", "document_ref_number",
                      "document_type_id", "document_name"]
LINK_FILE_COLUMNS = ["file_id", "file_label", "logical_doc_id", "label_id"]


def _linked(cells: DataFrame, t: Tables) -> DataFrame:
    return files_of_sets(cells, "set_id", t["file_links"], t["cms_files"], LINK_FILE_COLUMNS)


def guarantee_child_documents(t: Tables) -> DataFrame:
    """Document rows of bank-guarantee details (by source sequence) and headers (NULL child)."""
    versions = t["forms"].filter((F.col("process_code") == "BG") & is_live("status"))
    versions = gate(versions, t["work_items"], "refid", "ref_id").select(
        "refid", "seq", *GUARANTEE_DETAIL_CELLS, *GUARANTEE_HEADER_CELLS).dropDuplicates()
    detail = unpivot_slots(versions, ["refid", "seq"], GUARANTEE_DETAIL_CELLS)
    header = unpivot_slots(versions, ["refid"], GUARANTEE_HEADER_CELLS).withColumn("seq", F.lit(None).cast("int"))
    links = _linked(detail, t).unionByName(_linked(header, t)).dropDuplicates(["refid", "seq", "slot", "file_id"])
    return links.select(F.col("refid").alias("application_number"), F.col("seq").alias("child_seq"), "slot",
                        "file_id", F.col("logical_doc_id").alias("document_ref_number"),
                        F.col("label_id").alias("document_type_id"), F.col("file_label").alias("document_name"))


def link_child_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files of guarantee details, by the version's sequence, and of wells, by name; header files have neither."""
    t = load_many(spark, source_dir, ["forms", "work_items", "file_links", "cms_files", "small_extracts"])
    wells = well_documents({**t, "wells": small_extract(t["small_extracts"], "well")})
    return union_all(guarantee_child_documents(t), wells).select(*CHILD_LINK_COLUMNS, "well_name")


def _child_branch(cell: str, seq: str) -> str:
    return (f"SELECT DISTINCT v.refid AS application_number, {seq} AS child_seq, '{cell}' AS slot, c.file_id, "
            f"c.logical_doc_id AS document_ref_number, c.label_id AS document_type_id, c.file_label AS document_name "
            f"FROM v JOIN file_links l ON l.ref_id = v.{cell} AND l.is_active = 1 "
            f"JOIN cms_files c ON c.file_id = l.file_id AND c.is_active = 1 WHERE v.{cell} <> ''")


# Attachment cells of a well row; the files belong to the well's tasks.
WELL_CELLS = {"upload_ocr": (201, "OCR document"), "well_type_file": (204, "Well type document")}

LINK_CHILD_DOCUMENTS_SQL = (
    "WITH v AS (SELECT DISTINCT * FROM forms WHERE process_code = 'BG' AND trim(status) = '1' "
    "AND refid IN (SELECT ref_id FROM work_items)) "
    + "SELECT *, CAST(NULL AS VARCHAR) AS well_name FROM ("
    + " UNION ".join([_child_branch(c, "v.seq") for c in GUARANTEE_DETAIL_CELLS]
                     + [_child_branch(c, "CAST(NULL AS INTEGER)") for c in GUARANTEE_HEADER_CELLS]) + ")"
    + "".join(" UNION ALL SELECT DISTINCT w.wel_loc_cha_deep_id, CAST(NULL AS INTEGER), "
              f"'{cell}', c.file_id, c.logical_doc_id, c.label_id, c.file_label, w.well_no FROM small_extracts w "
              f"JOIN file_links l ON l.ref_id = w.{cell} AND l.is_active = 1 "
              f"JOIN cms_files c ON c.file_id = l.file_id AND c.is_active = 1 WHERE w.extract = 'well' AND w.{cell} <> ''"
              for cell in WELL_CELLS))

WELL_LINK_COLUMNS = ["application_number", "well_name", "slot", "file_id", "document_ref_number", "document_type_id",
                     "document_name"]


def well_documents(t: Tables) -> DataFrame:
    """Document rows of wells, by application and well name.

    ``wells`` holds (wel_loc_cha_deep_id, well_no, upload_ocr, well_type_file).
    """
    cells = unpivot_slots(t["wells"], ["wel_loc_cha_deep_id", "well_no"], WELL_CELLS)
    links = _linked(cells, t).dropDuplicates(["wel_loc_cha_deep_id", "well_no", "slot", "file_id"])
    return links.select(F.col("wel_loc_cha_deep_id").alias("application_number"), F.col("well_no").alias("well_name"),
                        "slot", "file_id", F.col("logical_doc_id").alias("document_ref_number"),
                        F.col("label_id").alias("document_type_id"), F.col("file_label").alias("document_name"))


# -- workflow attachments ------------------------------------------------------------------------

WORKFLOW_LABEL = "Workflow Documents"


def workflow_manifest(tasks: DataFrame, workflows: DataFrame, processes: DataFrame, t: Tables) -> DataFrame:
    """Files of active tasks in active workflows, with process names and the file's fiscal year.

    ``tasks``: (process_instance_id_task string, file_ref, process_id, is_active);
    ``workflows``: (process_instance_id long, application_reference_number, regime, block_name,
    process_id, is_active); ``processes``: (process_id, process_longname, module_name).
    """
    active_tasks = tasks.filter(F.col("process_id").isNotNull() & (F.col("is_active") == "1"))
    active_flows = workflows.filter(F.col("is_active") == "1").select(
        F.col("process_instance_id").cast("string").alias("__instance"), "application_reference_number", "regime",
        "block_name", F.col("process_id").alias("__flow_process"))
    joined = active_tasks.join(active_flows, F.col("process_instance_id_task") == F.col("__instance"))
    sets = t["file_sets"].filter(F.col("active") == "1").select(F.col("fileref").alias("__set_ok")).distinct()
    joined = joined.join(sets, F.col("file_ref") == F.col("__set_ok"), "left_semi")
    files = files_of_sets(joined, "file_ref", t["file_links"], t["cms_files"],
                          ["file_id", "file_name", "created_on", "label_id"])
    names = processes.select(F.col("process_id").alias("__pid"), "process_longname", "module_name")
    files = files.join(names, F.col("__flow_process") == F.col("__pid"))
    return files.select(F.col("application_reference_number").alias("application_number"), "file_id", "file_name",
                        "regime", "block_name", F.col("process_longname").alias("process_name"), "module_name",
                        clean.fiscal_year("created_on").alias("fiscal_year"), F.col("label_id").alias("document_type_id"),
                        F.lit(WORKFLOW_LABEL).alias("doc_type_name"))
