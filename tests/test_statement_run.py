"""Statements migrated end to end: figures, levies and sales lead to the level between them and their statement."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from formshift.plans.run import FORM_JOBS, run_form_migration
from formshift.sources.snapshots import new_run_dir
from tests.document_store import FolderDocumentStore


def test_rows_carry_the_ids_above_them(spark, tiny_dir):
    root, empty = new_run_dir(spark, "statement-run"), tempfile.mkdtemp(prefix="run-")
    steps = {r.step: r.rows for r in run_form_migration(spark, tiny_dir, empty, FolderDocumentStore(root + "/store"), root,
                                                        "VPP").collect()}
    runs = os.path.join(root, "VPP", "runs")
    stored = {name: spark.read.parquet(os.path.join(runs, os.listdir(runs)[0], name))
              for name in ["headers", *FORM_JOBS["VPP"].children]}
    for name, above in FORM_JOBS["VPP"].below.items():
        column, tops = f"{above}_id", stored[above]
        assert tops.count() == tops.select(column).distinct().count() == steps[above] > 0
        rows = stored[name]
        linked = rows.join(tops.select("statement_id", F.col(column).alias("top")), "statement_id")
        assert linked.count() == linked.where(F.col(column) == F.col("top")).count() > 0
        assert rows.where(F.col(column).isNotNull()).count() == linked.count()
        assert rows.where("header_id IS NULL").count() == 0
