"""Migrating one form type end to end.

``run_form_migration`` chains the jobs of one form type and stores every
output before the next step reads it:

1. headers (skipping applications an earlier run loaded) and their rejects;
2. generated header ids, numbered above the highest id already used, stored
   before anything refers to them;
3. child rows carrying their header's id, and that of the child row they belong to where there is a level between;
4. the attachment run (manifest, lookup, upload, ledger, write-back);
5. document rows linking each active file to its header id, and files of child rows to those;
6. self-certificates: uploaded, then the registry and the header updated;
7. a summary of rows written per output, read back from storage.

``FORM_JOBS`` configures every form type with its child tables.  Header rows
of one application (one per remark, for some forms) share its header id.  Some
child tables come from sources outside the usual extracts; they are written
when the caller brings the source (``FormJob.brought``).

Each run writes under ``<root>/<form>/runs/<run id>``; the ledger and the
loaded-header list persist under ``<root>/<form>`` so reruns resume.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.operators.joins import attach_parent, gate, only_new, update_by_key
from formshift.operators.lineage import Relation, cascade_delete, delete_order, removal_counts
from formshift.operators.numbering import dense_ids
from formshift.operators.select import Result
from formshift.plans import attachment_run as ar
from formshift.plans import (children, documents, extension, fields, headers, labels, quarterly, statement_levels,
                             statements, uploads, wells)
from formshift.plans.steps import HEADER_ID_START
from formshift.sources.fileshare import locate_files
from formshift.sources.snapshots import exists, read_snapshots, write_snapshot, write_snapshots
from formshift.sources.tables import load_many, small_extract

Tables = Mapping[str, DataFrame]
RUN_TABLES = ["forms", "form_fields", "form_labels", "form_comments", "work_items", "user_map", "block_map",
              "file_sets", "file_links", "cms_files", "form_json", "statement_lines", "small_extracts"]


CERTIFICATE = "Self certificate"


@dataclass
class FormJob:
    process_code: str
    header: Callable[[Tables], Result]
    children: dict[str, Callable[[Tables], Result]] = field(default_factory=dict)
    # Child tables whose rows stay when their application has no header (NULL header id).
    keep_unmatched: tuple[str, ...] = ()
    # Document rows of child rows, made after the files have their document ids.
    documents: dict[str, Callable[[Tables], DataFrame]] = field(default_factory=dict)
    # Child tables whose rows belong to a row of another child table, which has one row per application and comes first.
    below: dict[str, str] = field(default_factory=dict)
    # Outputs that need a source table from the caller, and its name.
    brought: dict[str, str] = field(default_factory=dict)
    # The column naming the application in headers and child rows.
    key: str = "application_number"

    def outputs(self, made: Mapping[str, Callable], t: Tables) -> dict[str, Callable]:
        """Those of ``made`` whose sources are at hand."""
        return {name: job for name, job in made.items() if self.brought.get(name, "forms") in t}


def _activities(target: str) -> Callable[[Tables], Result]:
    return lambda t: Result(quarterly.quarterly_activities(t["report_lines"], t).output.filter(F.col("target") == target))


def _sales(form: str) -> Callable[[Tables], Result]:
    def rows(t: Tables) -> Result:
        made = statements.pricing_sales(t["statement_lines"])
        return Result(made.output.filter(F.col("form") == form),
                      made.rejects.filter(F.col("table_class") == f"FORM{form}"))
    return rows


# Form types with their child tables.
FORM_JOBS = {
    "AOA": FormJob("AOA", headers.auditor_header),
    "INS": FormJob("INS", headers.insurance_header),
    "CPP": FormJob("CPP", headers.cost_profit_header),
    "CFM": FormJob("CFM", headers.calibration_header, {"calibration_equipment": labels.calibration_equipment},
                   keep_unmatched=("calibration_equipment",)),
    "BG": FormJob("BG", headers.bank_guarantee_header, {"bank_guarantee_detail": headers.bank_guarantee_detail},
                  documents={"detail_documents": children.guarantee_child_documents}),
    "EOY": FormJob("EOY", fields.year_end_header),
    "NNP": FormJob("NNP", headers.notice_header, {
        "next_phase": lambda t: Result(headers.notice_children(t)["next_phase"]),
        "relinquishment": lambda t: Result(headers.notice_children(t)["relinquishment"])}),
    "LQD": FormJob("LQD", labels.damages_fields),
    "INV": FormJob("INV", labels.inventory_header),
    "EXP": FormJob("EXP", labels.exploration_extension),
    "MOP": FormJob("MOP", labels.measurement_header, {
        "custody_meters": lambda t: labels.counted_meters(t, "Custody Transfer Meter"),
        "internal_meters": lambda t: labels.counted_meters(t, "Internal Meter"),
        "flare_meters": labels.flare_meters, "tank_details": labels.tank_details},
        documents={"tank_documents": documents.tanks_with_files}),
    "ATP": FormJob("ATP", fields.interest_transfer),
    "SRP": FormJob("SRP", fields.site_restoration_header, {"relinquished_fields": fields.relinquished_fields},
                   brought={"relinquished_fields": "relinquished_fields"}),
    "FMC": FormJob("FMC", headers.discovery_header, {"discovery_wells": headers.discovery_wells},
                   brought={"discovery_wells": "discovery_wells"}),
    "WLC": FormJob("WLC", wells.well_location_header, {"well_tasks": lambda t: wells.well_tasks(t["wells"])},
                   documents={"well_documents": children.well_documents},
                   brought={"well_tasks": "wells", "well_documents": "wells"}),
    "QPR": FormJob("QPR", quarterly.quarterly_header, {name: _activities(name) for name in quarterly.ROUTES},
                   brought=dict.fromkeys(quarterly.ROUTES, "report_lines")),
    "EPS": FormJob("EPS", extension.extension_header, {"staging": extension.staged_extensions}),
    "VPP": FormJob("VPP", lambda t: statements.production_statement(t["statement_lines"]), {
        "field_header": lambda t: Result(statement_levels.field_headers(t, statement_levels.live_statements(t))),
        "pricing_header": lambda t: Result(statement_levels.pricing_headers(t)),
        "field_details": lambda t: statements.production_field_details(t["statement_lines"]),
        "levies": lambda t: statements.pricing_levies(t["statement_lines"]),
        "sales_6a": _sales("6A"), "sales_6b": _sales("6B")},
        below={"field_details": "field_header", "levies": "pricing_header", "sales_6a": "pricing_header",
               "sales_6b": "pricing_header"}, key="statement_id"),
}


def _loaded_headers(spark: SparkSession, form_root: str) -> DataFrame | None:
    """Applications an earlier run loaded and no rollback has removed since."""
    path = os.path.join(form_root, "loaded")
    if not exists(spark, path):
        return None
    loaded = spark.read.parquet(path)
    undone = os.path.join(form_root, "rolled_back")
    if exists(spark, undone):
        gone = spark.read.parquet(undone).select(F.col("header_id").alias("__gone"))
        loaded = loaded.join(gone, F.col("id") == F.col("__gone"), "left_anti")
    return loaded


def certificate_run(spark: SparkSession, t: Tables, code: str, share_root: str | DataFrame, transport,
                    run_dir: str, ledger_path: str, run_id: str) -> tuple[DataFrame, DataFrame]:
    """Upload the form type's self-certificates; returns the updated registry and ``(refid, doc id)``.

    Attempts go to the same ledger as other files, so a certificate is sent until it succeeds once.
    """
    certs = documents.certificate_manifest(ar.of_form_types(t, [code])).filter(
        (F.col("process_code") == code) & ~F.col("already_uploaded"))
    manifest = certs.select("application_number", "file_name", "fiscal_year",
                            F.lit(None).cast("string").alias("regime"), F.lit(None).cast("string").alias("block_name"),
                            F.lit(None).cast("int").alias("document_type_id"),
                            F.lit(CERTIFICATE).alias("doc_type_name"),
                            # Certificates have no file id of their own; negative ids never meet those of other files.
                            (-1 - F.shiftrightunsigned(F.xxhash64("application_number", "file_name"), 2)).alias("file_id"))
    located = locate_files(manifest, share_root)
    requests = uploads.pending_requests(uploads.upload_requests(located), uploads.read_ledger(spark, ledger_path))
    results = spark.read.parquet(write_snapshot(uploads.upload(requests, transport, share=share_root), run_dir, "certificate_results"))
    uploads.ledger_rows(uploads.outcomes(results), run_id).write.mode("append").parquet(ledger_path)
    done = spark.read.parquet(ledger_path).filter(
        (F.col("status") == uploads.UPLOADED) & (F.col("doc_type_name") == CERTIFICATE))
    by_name = done.groupBy(F.col("document_name").alias("__n")).agg(F.max("logical_doc_id").alias("__doc"))
    registry = update_by_key(t["work_items"], by_name, "certificate_file", "__n",
                             {"logical_doc_id": F.col("__doc")})
    by_app = done.groupBy("refid").agg(
        F.max("logical_doc_id").alias("certificate_doc_id"))
    return registry, by_app


def migrate_form(spark: SparkSession, t: Tables, job: FormJob, share_root: str | DataFrame, transport, root: str,
                 run_id: str | None = None) -> DataFrame:
    """Run every step for one form type; returns ``(step, rows)`` counted from what was written."""
    run_id = run_id or ar.new_run_id()
    form_root = os.path.join(root, job.process_code)
    run_dir = os.path.join(form_root, "runs", run_id)
    written: dict[str, str] = {}

    result = job.header(t)
    loaded = _loaded_headers(spark, form_root)
    fresh = result.output if loaded is None else only_new(result.output, loaded, job.key, "application_number")
    if result.rejects is not None:
        written["header_rejects"] = write_snapshot(result.rejects, run_dir, "header_rejects")

    # Ids are never reused: start above every id any run issued, rolled back or not.
    start = HEADER_ID_START
    issued = os.path.join(form_root, "loaded")
    if exists(spark, issued):
        start = max(HEADER_ID_START, (spark.read.parquet(issued).agg(F.max("id")).first()[0] or 0) + 1)
    numbered = dense_ids(fresh, job.key, start).withColumnRenamed(job.key, "application_number")
    ids_path = write_snapshot(numbered, run_dir, "header_ids")
    ids = spark.read.parquet(ids_path)
    written["header_ids"] = ids_path
    written["headers"] = write_snapshot(attach_parent(fresh, ids, job.key, "application_number"), run_dir, "headers")

    for name, child in job.outputs(job.children, t).items():
        made = child(t)
        if made.rejects is not None:
            written[f"{name}_rejects"] = write_snapshot(made.rejects, run_dir, f"{name}_rejects")
        rows = made.output
        if name in job.keep_unmatched:
            # Rows without a header are written by the first run that meets them; loaded applications have theirs.
            known = os.path.join(form_root, "unmatched", name)
            for earlier in [loaded, spark.read.parquet(known) if exists(spark, known) else None]:
                if earlier is not None:
                    rows = rows.join(earlier.select(F.col("application_number").alias("__e")).distinct(),
                                     F.col("application_number") == F.col("__e"), "left_anti")
            late = attach_parent(made.output, ids, "application_number", "application_number", "id", "header_id")
            alone = rows.join(ids.select(F.col("application_number").alias("__i")),
                              F.col("application_number") == F.col("__i"), "left_anti")
            rows = late.unionByName(alone.withColumn("header_id", F.lit(None).cast("bigint")))
        else:
            rows = attach_parent(rows, ids, job.key, "application_number")
        if name in job.below.values():
            # One row per header, so the header's number tells the rows of this level apart as well.
            rows = rows.withColumn(f"{name}_id", F.col("header_id"))
        elif name in job.below:
            above = spark.read.parquet(written[job.below[name]])
            rows = attach_parent(rows, above, job.key, job.key, f"{job.below[name]}_id", f"{job.below[name]}_id", "left")
        written[name] = write_snapshot(rows, run_dir, name)
        if name in job.keep_unmatched:
            (spark.read.parquet(written[name]).filter(F.col("header_id").isNull()).select("application_number").distinct()
             .write.mode("append").parquet(known))

    paths = ar.RunPaths(form_root)
    att = ar.migrate_attachments(spark, t, share_root, transport, paths, [job.process_code], run_id)
    t_after = {**t, "cms_files": att["cms_files"]}
    migrated = {**t_after, "forms": gate(t["forms"], ids, "refid", "application_number")}
    links = documents.header_documents(migrated).join(
        ids.select(F.col("application_number").alias("__a"), F.col("id").alias("header_id")),
        F.col("application_number") == F.col("__a")).drop("__a")
    written["document_links"] = write_snapshot(links, run_dir, "document_links")
    for name, linked in job.outputs(job.documents, t).items():
        written[name] = write_snapshot(attach_parent(linked(t_after), ids, job.key, "application_number"), run_dir, name)

    registry, certificates = certificate_run(spark, t, job.process_code, share_root, transport, run_dir,
                                             paths.ledger, run_id)
    written["work_items"] = write_snapshot(registry, run_dir, "work_items")
    header_rows = spark.read.parquet(written["headers"])
    with_cert = header_rows.join(certificates.withColumnRenamed("refid", "__r"),
                                 F.col(job.key) == F.col("__r"), "left").drop("__r")
    written["headers_with_certificates"] = write_snapshot(with_cert, run_dir, "headers_with_certificates")

    ids.select("application_number", "id").write.mode("append").parquet(os.path.join(form_root, "loaded"))

    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(step).alias("step"), "rows")
             for step, p in written.items()]
    parts.append(att["outcomes"].groupBy(F.concat(F.lit("attachments: "), F.col("status")).alias("step"))
                 .agg(F.count(F.lit(1)).alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_form_migration(spark: SparkSession, source_dir: str, share_root: str | DataFrame, transport, root: str,
                       process_code: str = "AOA", brought: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Migrate one form type; ``brought`` adds sources outside the extracts, by the names in ``FORM_JOBS``."""
    t = load_many(spark, source_dir, RUN_TABLES)
    t |= {"wells": small_extract(t["small_extracts"], "well"),
          "report_lines": quarterly.report_lines(t["small_extracts"])} | dict(brought or {})
    return migrate_form(spark, t, FORM_JOBS[process_code], share_root, transport, root)


def rollback_form_run(spark: SparkSession, root: str, process_code: str, run_id: str) -> DataFrame:
    """Undo one run of a form type: remove its migrated headers and every row hanging off them.

    Headers with ``is_migrated = 1`` are the roots; child tables and document
    rows go with their header id (deepest tables are written first).  The
    surviving rows are written as new snapshots beside the run, and the
    removed applications are recorded so a later run migrates them again.
    Returns ``(table_name, rows_before, rows_removed, rows_after)``.
    """
    job = FORM_JOBS[process_code]
    form_root = os.path.join(root, process_code)
    run_dir = os.path.join(form_root, "runs", run_id)
    made = [n for n in [*job.children, *job.documents] if exists(spark, os.path.join(run_dir, n))]
    names = ["headers", *made, "document_links"]
    tables = {n: spark.read.parquet(os.path.join(run_dir, n)) for n in names}
    relations = [Relation(n, "header_id", "headers", "header_id") for n in names[1:]]
    marked = tables["headers"].filter(F.col("is_migrated") == 1).select("header_id")
    undo_dir = os.path.join(form_root, "rollbacks", ar.new_run_id())
    result = cascade_delete(tables, relations, "headers", "header_id", marked, undo_dir)
    order = list(reversed(delete_order(relations, "headers")))
    written = read_snapshots(spark, write_snapshots({n: r.survivors for n, r in result.items()}, undo_dir, order))
    # By header id: the application may be loaded again under a new one.
    result["headers"].removed.select(
        F.col(job.key).alias("application_number"), "header_id").distinct().write.mode("append").parquet(
        os.path.join(form_root, "rolled_back"))
    return removal_counts(tables, written)
