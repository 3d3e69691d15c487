"""Results do not depend on how many shuffle partitions a run uses."""

from __future__ import annotations

import pytest

from formshift.plans import documents, labels, reports, steps
from tests.compare import spark_rows

JOBS = {
    "assign_header_ids": steps.assign_header_ids,
    "number_form_documents": documents.number_form_documents,
    "pair_tanks_with_files": documents.pair_tanks_with_files,
    "migrate_custody_meters": labels.migrate_custody_meters,
    "pivot_form_fields": steps.pivot_form_fields,
    "duplicate_row_report": reports.duplicate_row_report,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_result_at_any_partition_count(spark, sf_dir, name):
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(spark_rows(JOBS[name](spark, sf_dir)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
