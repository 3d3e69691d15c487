"""Locating, uploading and recording attachments on a small hand-built share."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from formshift.plans import uploads
from formshift.plans.attachment_run import combined_manifest
from formshift.sources.fileshare import locate_files
from tests.document_store import FolderDocumentStore

MANIFEST = "application_number string, slot string, document_type_id int, doc_type_name string, " \
           "file_id bigint, file_name string, fiscal_year string, regime string, block_name string"


def _share() -> str:
    root = tempfile.mkdtemp(prefix="run-")
    for name, data in (("a.pdf", b"A"), ("_hidden.pdf", b"H"), ("empty.pdf", b""), ("trail.PDF ", b"T"),
                       ("b.pdf", b"B")):
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(data)
    return root


def _manifest(spark):
    rows = [("APP/1", "upload_ocr", 201, "OCR document", 1, "a.pdf", "2020-2021", "PSC", "B1"),
            ("APP/1", "fileref", 203, "Other documents", 1, "a.pdf", "2020-2021", "PSC", "B1"),
            ("APP/1", "scope_work", 202, "Scope of work", 2, "_hidden.pdf", "2020-2021", "PSC", "B1"),
            ("APP/2", "fileref", 203, "Other documents", 3, "empty.pdf", "2019-2020", None, None),
            ("APP/2", "fileref", 203, "Other documents", 4, "trail.PDF ", "2019-2020", None, None),
            ("APP/2", "fileref", 203, "Other documents", 5, "gone.pdf", "2019-2020", None, None),
            ("APP/3", "fileref", 203, "Other documents", 6, "", "2019-2020", None, None),
            ("APP/3", "fileref", 203, "Other documents", 7, None, "2019-2020", None, None),
            ("APP/3", "upload_ocr", 201, "OCR document", 8, "b.pdf", "2019-2020", None, None),
            # Made up for the test: names that try to leave the share.
            ("APP/3", "fileref", 203, "Other documents", 9, "../a.pdf", "2019-2020", None, None),
            ("APP/3", "fileref", 203, "Other documents", 10, "/etc/hostname", "2019-2020", None, None)]
    return spark.createDataFrame(rows, MANIFEST)


class NoIdStore(FolderDocumentStore):
    """Answers without a document id for one made-up file name."""

    def send(self, key, file_name, content, fields):
        if file_name == "b.pdf":
            return json.dumps({"responseObject": [{"fileName": file_name, "docId": None}]})
        return super().send(key, file_name, content, fields)


def test_locate_marks_every_kind_of_file(spark):
    got = {r.file_id: r.locate_status for r in locate_files(_manifest(spark), _share()).collect()}
    assert got == {1: "found", 2: "found", 3: "empty file", 4: "found", 5: "file not found",
                   6: "no file name", 7: "no file name", 8: "found", 9: "unreadable", 10: "unreadable"}


def test_upload_outcomes_and_idempotent_store(spark):
    share, store_root = _share(), tempfile.mkdtemp(prefix="run-")
    located = locate_files(_manifest(spark), share)
    requests = uploads.upload_requests(located)
    assert requests.count() == 10
    done = uploads.outcomes(uploads.upload(requests, NoIdStore(store_root), partitions=3))
    status = {r.file_id: r.status for r in done.collect()}
    assert status == {1: "uploaded", 2: "uploaded", 3: "failed", 4: "uploaded", 5: "not found",
                      6: "no name", 7: "no name", 8: "no id in reply", 9: "failed",
                      10: "failed"}
    store = FolderDocumentStore(store_root)
    keys = store.stored_keys()
    uploads.outcomes(uploads.upload(requests, NoIdStore(store_root), partitions=2)).count()
    assert store.stored_keys() == keys == ["file-1", "file-2", "file-4"]


def test_failures_do_not_stop_the_rest(spark):
    class Broken(FolderDocumentStore):
        def send(self, key, file_name, content, fields):
            if file_name == "a.pdf":
                raise ConnectionError("refused")
            return super().send(key, file_name, content, fields)

    located = locate_files(_manifest(spark), _share())
    done = uploads.outcomes(uploads.upload(uploads.upload_requests(located), Broken(tempfile.mkdtemp())))
    status = {r.file_id: (r.status, r.error) for r in done.collect()}
    assert status[1][0] == "failed" and "refused" in status[1][1]
    assert status[2][0] == "uploaded"


def test_write_back_takes_the_last_slot(spark):
    files = spark.createDataFrame([(1, "a.pdf", None, 0), (9, "z.pdf", 77, 5)],
                                  "file_id bigint, file_name string, logical_doc_id bigint, label_id int")
    located = _manifest(spark).filter(F.col("file_id") == 1)
    uploaded = spark.createDataFrame([(1, 1234)], "file_id bigint, logical_doc_id bigint")
    out = {r.file_id: (r.logical_doc_id, r.label_id)
           for r in uploads.write_back(files, located, uploaded, ["upload_ocr", "scope_work", "fileref"]).collect()}
    assert out == {1: (1234, 203), 9: (77, 5)}


def test_reply_parsing(spark):
    replies = spark.createDataFrame([
        ('{"responseObject": [{"fileName": "x", "docId": "5"}, {"fileName": "a", "docId": "9"}]}', "a"),
        ('{"responseObject": [{"fileName": "a", "docId": 0}]}', "a"),
        ('{"responseObject": []}', "a"), ("not json", "a")], "reply string, file_name string")
    assert [r.d for r in replies.select(uploads.document_id().alias("d")).collect()] == [9, None, None, None]


def test_uri_shares_behave_like_mounted_ones(spark):
    root = _share()
    local = {r.file_id: r.locate_status for r in locate_files(_manifest(spark), root).collect()}
    located = locate_files(_manifest(spark), "file://" + root)
    remote = {r.file_id: r.locate_status for r in located.collect()}
    assert remote == local
    done = uploads.outcomes(uploads.upload(uploads.upload_requests(located), FolderDocumentStore(
        tempfile.mkdtemp(prefix="run-"))))
    assert {r.file_id for r in done.filter("status = 'uploaded'").collect()} == {1, 2, 4, 8}


def test_shares_landed_as_tables_behave_like_folders(spark):
    folder = _share()
    rows = [(name, open(os.path.join(folder, name), "rb").read()) for name in os.listdir(folder)]
    share = spark.createDataFrame(rows, "file_name string, content binary")
    root = tempfile.mkdtemp(prefix="run-")
    stores = {kind: FolderDocumentStore(os.path.join(root, kind)) for kind in ("folder", "table")}
    seen = {}
    for kind, held in (("folder", folder), ("table", share)):
        located = locate_files(_manifest(spark), held)
        done = uploads.outcomes(uploads.upload(uploads.upload_requests(located), stores[kind], share=held))
        assert "share_content" not in done.columns
        seen[kind] = (sorted((r.file_id, r.locate_status, r.size) for r in located.collect()),
                      sorted((r.file_id, r.status, r.logical_doc_id) for r in done.collect()))
    assert seen["table"] == seen["folder"]
    for key in ("file-1", "file-2", "file-4", "file-8"):
        kept = [open(os.path.join(s.root, key, "content"), "rb").read() for s in stores.values()]
        assert kept[0] == kept[1] != b""


def _extracts(spark):
    """Made up for the test: two applications, each with a file behind a form cell and one behind an upload key."""
    codes = {"AOA/1": "AOA", "BG/1": "BG"}
    forms = [(a, 1, c, "1", dt.datetime(2020, 5, 1), None, "PSC", "B1", f"{a}-cell", None, None) for a, c in codes.items()]
    tables = {
        "forms": (forms, "refid string, seq int, process_code string, status string, created_on timestamp, created_by string, "
                         "regime string, blockname string, upload_ocr string, scope_work string, fileref string"),
        "work_items": ([(a,) for a in codes], "ref_id string"),
        "form_fields": ([(a, k, v, "1") for a in codes for k, v in (("btn_UploadAgreement", f"{a}-key"), ("btn_Other", "x"))],
                        "refid string, data_id string, data_value string, status string"),
        "file_sets": ([(f"{a}-{s}", a, "1") for a in codes for s in ("cell", "key")], "fileref string, refid string, active string"),
        "file_links": ([("AOA/1-cell", 1, 1), ("AOA/1-key", 2, 1), ("BG/1-cell", 3, 1), ("BG/1-key", 4, 1)],
                       "ref_id string, file_id bigint, is_active int"),
        "cms_files": ([(i, name, 1, dt.datetime(2020, 5, 1), None) for i, name in enumerate(["a", "b", "c", " "], 1)],
                      "file_id bigint, file_name string, is_active int, created_on timestamp, logical_doc_id bigint")}
    root = tempfile.mkdtemp(prefix="run-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}")
    return {name: spark.read.parquet(f"{root}/{name}") for name in tables}


def test_one_form_type_lists_its_own_files_and_keys(spark):
    manifest, unmapped = combined_manifest(_extracts(spark), ["BG"])
    assert {(r.application_number, r.slot, r.file_id, r.fiscal_year, r.regime) for r in manifest.collect()} == {
        ("BG/1", "upload_ocr", 3, "2020-2021", "PSC"), ("BG/1", "btn_UploadAgreement", 4, "2020-2021", "PSC")}
    assert [(r.application_number, r.data_id) for r in unmapped.collect()] == [("BG/1", "btn_Other")]


def test_the_file_table_is_read_once_to_list_and_locate_files(spark):
    share = spark.createDataFrame([("a", b"A"), ("b", b""), (" ", b"S")], "file_name string, content binary")
    manifest, _ = combined_manifest(_extracts(spark))
    located = locate_files(manifest, share)
    assert located._jdf.queryExecution().executedPlan().toString().count("/cms_files") == 1
    assert {r.file_id: r.locate_status for r in located.collect()} == {
        1: "found", 2: "empty file", 3: "file not found", 4: "no file name"}
