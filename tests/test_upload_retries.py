"""Tasks that fail half-way are repeated by Spark: what they had sent is neither logged nor stored twice.

Repeated tasks need a session that allows them, so the run has a process of its own.
"""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from formshift.plans.attachment_run import RunPaths, deliver
from formshift.session import build_session
from tests.document_store import FolderDocumentStore

FILES = 12


class DyingStore(FolderDocumentStore):
    """Takes a file, then ends the worker process at the first try.  Made up for the test."""

    def send(self, key, file_name, content, fields):
        reply, died = super().send(key, file_name, content, fields), self.root + "-died"
        if file_name == "5.pdf" and not os.path.exists(died):
            open(died, "w").close()
            os._exit(1)
        return reply


def main(root: str) -> None:
    spark = build_session("upload-retries", master="local[2,3]", conf={"spark.sql.shuffle.partitions": "2"})
    share, store = os.path.join(root, "share"), DyingStore(os.path.join(root, "store"))
    os.makedirs(share)
    for n in range(FILES):
        with open(os.path.join(share, f"{n}.pdf"), "wb") as fh:
            fh.write(b"content")
    files = spark.range(FILES).selectExpr("id AS file_id", "concat(id, '.pdf') AS file_name",
                                          "CAST(NULL AS BIGINT) AS logical_doc_id", "0 AS label_id")
    manifest = files.selectExpr("'APP/1' AS application_number", "'fileref' AS slot", "203 AS document_type_id",
                                "'Other documents' AS doc_type_name", "file_id", "file_name", "'2020-2021' AS fiscal_year",
                                "'PSC' AS regime", "'B1' AS block_name")
    made = deliver(spark, manifest, files, share, store, RunPaths(os.path.join(root, "state")), ["fileref"])
    logged = sorted((r.file_id, r.status) for r in made["ledger"].collect())
    assert os.path.exists(store.root + "-died")
    assert logged == [(n, "uploaded") for n in range(FILES)]
    assert len(store.stored_keys()) == FILES
    assert made["cms_files"].where("logical_doc_id IS NULL").count() == 0
    spark.stop()


def test_a_dying_task_leaves_one_ledger_row_per_file():
    made = subprocess.run([sys.executable, "-m", "tests.test_upload_retries", tempfile.mkdtemp(prefix="run-")],
                          capture_output=True, text=True, timeout=300)
    assert made.returncode == 0, made.stderr[-3000:]


if __name__ == "__main__":
    main(sys.argv[1])
