"""Attachment manifests and document links.

A manifest lists the files a migration must upload, one row per
(application, slot, file), labelled with its document type.  Wide forms are
read once for all their attachment cells (``unpivot_slots``); key/value forms
map upload keys to document types through a small literal table.  Document
rows link each active file to its application, whether or not it was
uploaded yet.  Numbering inside an application uses the range-partitioned
numbering of ``operators.numbering``, so an application with very many files
is never ranked inside one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.functions import clean
from formshift.operators.attachments import active_files, active_links, application_files, unpivot_slots
from formshift.operators.joins import gate
from formshift.operators.numbering import number_within
from formshift.operators.select import current_version
from formshift.plans import sqlparts as q
from formshift.plans.labels import tank_rows
from formshift.sources.tables import load_many

Tables = Mapping[str, DataFrame]

# Attachment cells of wide forms: cell -> (document type id, document type name).
FORM_SLOTS = {
    "upload_ocr": (201, "OCR document"),
    "scope_work": (202, "Scope of work"),
    "fileref": (203, "Other documents"),
}
# Upload keys of key/value forms (matched case-sensitively) -> (document type id, name).
FIELD_SLOTS = {
    "btn_UploadAgreement": (101, "Agreement copy"),
    "btn_uploadagreement": (101, "Agreement copy"),
    "btn_UploadAuditReport": (102, "Audit report"),
}


def migrated_versions(t: Tables, columns: Sequence[str] = ()) -> DataFrame:
    """Registered applications' highest live version, with the named columns."""
    return gate(current_version(t["forms"], columns=columns), t["work_items"], "refid", "ref_id")


def active_sets(file_sets: DataFrame) -> DataFrame:
    return file_sets.filter(F.col("active") == F.lit("1")).select(F.col("fileref").alias("__aset")).distinct()


def files_behind(df: DataFrame, set_col: str, t: Tables, cols=("file_id", "file_name", "created_on")) -> DataFrame:
    """Rows whose set id names an active set, times that set's active files."""
    s = df.join(active_sets(t["file_sets"]), F.col(set_col) == F.col("__aset"), "left_semi")
    s = s.join(active_links(t["file_links"]), F.col(set_col) == F.col("__set"), "inner").drop("__set")
    return s.join(active_files(t["cms_files"], list(cols)), "file_id", "inner")


# -- wide-form manifest ------------------------------------------------------------------------

FORM_MANIFEST_COLUMNS = ["application_number", "slot", "document_type_id", "doc_type_name", "file_id", "file_name",
                         "fiscal_year", "regime", "block_name"]


def form_attachment_manifest(t: Tables, skip_uploaded: bool = False,
                             slots: Mapping[str, tuple[int, str]] = FORM_SLOTS) -> DataFrame:
    """One row per (application, slot, active file) reached through the attachment cells.

    ``slots`` maps each attachment cell to its document type (id, name), so
    each form type can bring its own cells.  ``skip_uploaded`` leaves out
    files that already hold a document id, for reruns after uploads.
    """
    v = migrated_versions(t, ["regime", "blockname", *slots])
    cells = unpivot_slots(v, ["refid"], slots, keep=["regime", "blockname"])
    cols = ("file_id", "file_name", "created_on", "logical_doc_id")
    files = files_behind(cells, "set_id", t, cols)
    if skip_uploaded:
        files = files.filter(F.col("logical_doc_id").isNull())
    files = files.dropDuplicates(["refid", "slot", "file_id"])
    return files.select(F.col("refid").alias("application_number"), "slot", "document_type_id", "doc_type_name",
                        "file_id", "file_name", clean.fiscal_year("created_on").alias("fiscal_year"), "regime",
                        F.col("blockname").alias("block_name"))


def build_form_attachment_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return form_attachment_manifest(load_many(spark, source_dir, [
        "forms", "work_items", "file_sets", "file_links", "cms_files"]))


def _slot_branch(cell: str, type_id: int, name: str) -> str:
    return (f"SELECT v.refid, '{cell}' AS slot, {type_id} AS document_type_id, '{name}' AS doc_type_name, "
            f"v.{cell} AS set_id, v.regime, v.blockname FROM v WHERE v.{cell} IS NOT NULL AND v.{cell} <> ''")


BUILD_FORM_ATTACHMENT_MANIFEST_SQL = f"""
WITH v AS (SELECT * FROM {q.latest_live(None)} x WHERE x.refid IN (SELECT ref_id FROM work_items)),
s AS ({' UNION ALL '.join(_slot_branch(c, i, n) for c, (i, n) in FORM_SLOTS.items())})
SELECT DISTINCT s.refid AS application_number, s.slot, s.document_type_id, s.doc_type_name, c.file_id, c.file_name,
       {q.fiscal_year('c.created_on')} AS fiscal_year, s.regime, s.blockname AS block_name
FROM s JOIN file_links l ON l.ref_id = s.set_id AND l.is_active = 1
JOIN cms_files c ON c.file_id = l.file_id AND c.is_active = 1
WHERE s.set_id IN (SELECT fileref FROM file_sets WHERE active = '1')
"""

# -- key/value manifest ------------------------------------------------------------------------

FIELD_MANIFEST_COLUMNS = ["application_number", "data_id", "document_type_id", "doc_type_name", "file_id",
                          "file_name", "status"]


def field_slots_table(spark: SparkSession, slots: Mapping[str, tuple[int, str]] = FIELD_SLOTS) -> DataFrame:
    rows = [(k, i, n) for k, (i, n) in slots.items()]
    return spark.createDataFrame(rows, "__key string, document_type_id int, doc_type_name string")


def upload_keys(t: Tables, slots: Mapping[str, tuple[int, str]] = FIELD_SLOTS) -> DataFrame:
    """Filled upload keys of registered applications with their document type; ``__key`` is NULL where none is mapped."""
    spark = t["form_fields"].sparkSession
    rows = t["form_fields"].filter(F.lower(F.col("data_id")).startswith("btn_") & (F.col("status") == F.lit("1"))
                                   & F.col("data_value").isNotNull() & (F.col("data_value") != F.lit("")))
    rows = gate(rows, t["work_items"], "refid", "ref_id").select("refid", "data_id", "data_value").distinct()
    # The key map is a literal table of a few rows: broadcasting it is bounded.
    return rows.join(F.broadcast(field_slots_table(spark, slots)), F.col("data_id") == F.col("__key"), "left")


def unmapped_keys(keys: DataFrame) -> DataFrame:
    return keys.filter(F.col("__key").isNull()).select(
        F.col("refid").alias("application_number"), "data_id", F.lit(None).cast("int").alias("document_type_id"),
        F.lit(None).cast("string").alias("doc_type_name"), F.lit(None).cast("bigint").alias("file_id"),
        F.lit(None).cast("string").alias("file_name"), F.lit("unmapped key").alias("status"))


def field_attachment_manifest(t: Tables, slots: Mapping[str, tuple[int, str]] = FIELD_SLOTS) -> DataFrame:
    """Files behind upload keys (status 'listed') and unmapped keys (status 'unmapped key').

    ``slots`` maps upload keys (matched case-sensitively) to document types;
    document-type ids differ between environments, so each run passes its own.
    """
    mapped = upload_keys(t, slots)
    listed = files_behind(mapped.filter(F.col("__key").isNotNull()), "data_value", t, ("file_id", "file_name"))
    listed = listed.dropDuplicates(["refid", "data_id", "file_id"]).select(
        F.col("refid").alias("application_number"), "data_id", "document_type_id", "doc_type_name", "file_id",
        "file_name", F.lit("listed").alias("status"))
    return listed.unionByName(unmapped_keys(mapped))


def build_field_attachment_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return field_attachment_manifest(load_many(spark, source_dir, [
        "form_fields", "work_items", "file_sets", "file_links", "cms_files"]))


_FIELD_KEYS_SQL = " UNION ALL ".join(f"SELECT '{k}' AS k, {i} AS type_id, '{n}' AS type_name"
                                     for k, (i, n) in FIELD_SLOTS.items())

BUILD_FIELD_ATTACHMENT_MANIFEST_SQL = f"""
WITH r AS (SELECT DISTINCT refid, data_id, data_value FROM form_fields
           WHERE lower(data_id) LIKE 'btn\\_%' ESCAPE '\\' AND status = '1' AND data_value IS NOT NULL
             AND data_value <> '' AND refid IN (SELECT ref_id FROM work_items)),
m AS ({_FIELD_KEYS_SQL})
SELECT DISTINCT r.refid AS application_number, r.data_id, m.type_id AS document_type_id,
       m.type_name AS doc_type_name, c.file_id, c.file_name, 'listed' AS status
FROM r JOIN m ON m.k = r.data_id
JOIN file_links l ON l.ref_id = r.data_value AND l.is_active = 1
JOIN cms_files c ON c.file_id = l.file_id AND c.is_active = 1
WHERE r.data_value IN (SELECT fileref FROM file_sets WHERE active = '1')
UNION ALL
SELECT r.refid, r.data_id, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT),
       CAST(NULL AS VARCHAR), 'unmapped key'
FROM r WHERE r.data_id NOT IN (SELECT k FROM m)
"""

# -- header document links ---------------------------------------------------------------------

LINK_COLUMNS = ["application_number", "file_id", "document_ref_number", "document_type_id", "document_name"]


def header_documents(t: Tables) -> DataFrame:
    apps = migrated_versions(t).select("refid")
    files = application_files(t["file_sets"].join(apps, "refid", "left_semi"), t["file_links"], t["cms_files"])
    return files.select(F.col("refid").alias("application_number"), "file_id",
                        F.col("logical_doc_id").alias("document_ref_number"),
                        F.col("label_id").alias("document_type_id"),
                        F.coalesce("file_label", "file_name").alias("document_name"))


def link_header_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return header_documents(load_many(spark, source_dir, [
        "forms", "work_items", "file_sets", "file_links", "cms_files"]))


LINK_HEADER_DOCUMENTS_SQL = f"""
SELECT DISTINCT s.refid AS application_number, c.file_id, c.logical_doc_id AS document_ref_number,
       c.label_id AS document_type_id, coalesce(c.file_label, c.file_name) AS document_name
FROM file_sets s JOIN file_links l ON l.ref_id = s.fileref AND l.is_active = 1
JOIN cms_files c ON c.file_id = l.file_id AND c.is_active = 1
WHERE s.refid IN (SELECT refid FROM {q.latest_live(None)} x WHERE x.refid IN (SELECT ref_id FROM work_items))
"""

# -- certificates ------------------------------------------------------------------------------

CERTIFICATE_COLUMNS = ["application_number", "file_name", "already_uploaded", "fiscal_year", "process_code"]


def certificate_manifest(t: Tables) -> DataFrame:
    reg = t["work_items"].filter(F.col("certificate_file").isNotNull() & (F.trim("certificate_file") != F.lit("")))
    pairs = reg.groupBy("ref_id", "certificate_file").agg(
        F.max(F.col("logical_doc_id").isNotNull()).alias("already_uploaded"))
    v = current_version(t["forms"], columns=["process_code"]).select(
        F.col("refid").alias("__v"), "created_on", "process_code")
    out = pairs.join(v, F.col("ref_id") == F.col("__v"), "inner")
    return out.select(F.col("ref_id").alias("application_number"), F.col("certificate_file").alias("file_name"),
                      "already_uploaded", clean.fiscal_year("created_on").alias("fiscal_year"), "process_code")


def build_certificate_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return certificate_manifest(load_many(spark, source_dir, ["work_items", "forms"]))


BUILD_CERTIFICATE_MANIFEST_SQL = f"""
SELECT w.ref_id AS application_number, w.certificate_file AS file_name, bool_or(w.logical_doc_id IS NOT NULL)
       AS already_uploaded, {q.fiscal_year('any_value(v.created_on)')} AS fiscal_year,
       any_value(v.process_code) AS process_code
FROM work_items w JOIN {q.latest_live(None)} v ON v.refid = w.ref_id
WHERE w.certificate_file IS NOT NULL AND trim(w.certificate_file) <> ''
GROUP BY w.ref_id, w.certificate_file
"""

# -- tanks paired with calibration charts ------------------------------------------------------

TANK_CHART_LABEL = "Tank calibration chart"
PAIR_COLUMNS = ["application_number", "position", "tank_no", "file_id", "document_ref_number"]


def tanks_with_files(t: Tables) -> DataFrame:
    """The nth tank of a form with its nth tank-chart file; surplus on either side dropped."""
    tanks = tank_rows(t).select("refid", "tank_no").distinct()
    tanks = number_within(tanks, ["refid"], [F.col("tank_no").asc_nulls_last()], "position")
    # Few files are tank charts: they are picked before files meet their sets.
    charts = application_files(t["file_sets"], t["file_links"],
                               t["cms_files"].filter(F.col("file_label") == F.lit(TANK_CHART_LABEL)),
                               cols=["file_id", "logical_doc_id"])
    charts = number_within(charts, ["refid"], ["file_id"], "position")
    paired = tanks.join(charts, ["refid", "position"], "inner")
    return paired.select(F.col("refid").alias("application_number"), "position", "tank_no", "file_id",
                         F.col("logical_doc_id").alias("document_ref_number"))


def pair_tanks_with_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return tanks_with_files(load_many(spark, source_dir, [
        "form_labels", "forms", "work_items", "file_sets", "file_links", "cms_files"]))


PAIR_TANKS_WITH_FILES_SQL = """
WITH l AS (SELECT * FROM form_labels WHERE refid IN (SELECT refid FROM forms WHERE process_code = 'MOP')
           AND refid IN (SELECT ref_id FROM work_items)),
a AS (SELECT refid, min(num_seq) AS anchor FROM l WHERE label_text = 'Tank Details' GROUP BY refid),
t AS (SELECT DISTINCT x.refid, CAST(trunc((x.num_seq - a.anchor) / 5) AS INTEGER) AS tank_no
      FROM l x LEFT JOIN a ON a.refid = x.refid
      WHERE x.label_text IN ('Tank number', 'Tank capacity', 'Tank type', 'Calibration date')),
tr AS (SELECT *, CAST(row_number() OVER (PARTITION BY refid ORDER BY tank_no NULLS LAST) AS INTEGER) AS position FROM t),
f AS (SELECT DISTINCT s.refid, c.file_id, c.logical_doc_id
      FROM file_sets s JOIN file_links k ON k.ref_id = s.fileref AND k.is_active = 1
      JOIN cms_files c ON c.file_id = k.file_id AND c.is_active = 1 WHERE c.file_label = 'Tank calibration chart'),
fr AS (SELECT *, CAST(row_number() OVER (PARTITION BY refid ORDER BY file_id) AS INTEGER) AS position FROM f)
SELECT tr.refid AS application_number, tr.position, tr.tank_no, fr.file_id, fr.logical_doc_id AS document_ref_number
FROM tr JOIN fr ON fr.refid = tr.refid AND fr.position = tr.position
"""

# -- numbered documents ------------------------------------------------------------------------


def numbered_documents(t: Tables) -> DataFrame:
    files = application_files(t["file_sets"], t["file_links"], t["cms_files"],
                              cols=["file_id", "file_label", "created_on"])
    numbered = number_within(files, ["refid"], ["created_on", "file_id"], "doc_no")
    return numbered.select(F.col("refid").alias("application_number"), "file_id", "doc_no", "file_label")


def number_form_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return numbered_documents(load_many(spark, source_dir, ["file_sets", "file_links", "cms_files"]))


NUMBER_FORM_DOCUMENTS_SQL = """
SELECT refid AS application_number, file_id,
       CAST(row_number() OVER (PARTITION BY refid ORDER BY created_on, file_id) AS INTEGER) AS doc_no, file_label
FROM (SELECT DISTINCT s.refid, c.file_id, c.created_on, c.file_label
      FROM file_sets s JOIN file_links l ON l.ref_id = s.fileref AND l.is_active = 1
      JOIN cms_files c ON c.file_id = l.file_id AND c.is_active = 1)
"""


# -- files listed more than once -------------------------------------------------------------------

SHARED_FILE_COLUMNS = ["file_id", "file_name", "applications", "slots", "listings"]


def shared_attachment_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active files reached through more than one (application, attachment cell) of migrated forms.

    These are the files whose document id and label write-back must choose
    between slots, and that a per-slot upload would send more than once.
    """
    t = load_many(spark, source_dir, ["forms", "work_items", "file_sets", "file_links", "cms_files"])
    manifest = form_attachment_manifest(t)
    per_file = manifest.groupBy("file_id").agg(
        F.max("file_name").alias("file_name"), F.count_distinct("application_number").alias("applications"),
        F.count_distinct("slot").alias("slots"), F.count(F.lit(1)).alias("listings"))
    return per_file.filter(F.col("listings") > 1).select(*SHARED_FILE_COLUMNS)


SHARED_ATTACHMENT_FILES_SQL = f"""
SELECT file_id, max(file_name) AS file_name, count(DISTINCT application_number) AS applications,
       count(DISTINCT slot) AS slots, count(*) AS listings
FROM ({BUILD_FORM_ATTACHMENT_MANIFEST_SQL}) m GROUP BY file_id HAVING count(*) > 1
"""
