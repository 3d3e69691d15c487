"""Jobs read only the columns of the wide form table that they use."""

from __future__ import annotations

import re

import pytest

from formshift.plans import documents, fields, headers, labels

JOBS = [
    headers.migrate_auditor_header, headers.migrate_insurance_header, headers.migrate_cost_profit_header,
    headers.migrate_bank_guarantee_header, headers.migrate_bank_guarantee_detail, headers.migrate_calibration_header,
    headers.migrate_notice_header, headers.route_notice_children, headers.migrate_damages_header,
    headers.migrate_discovery_header, fields.migrate_interest_transfer, fields.migrate_year_end_header,
    fields.migrate_site_restoration_header, labels.migrate_exploration_extension, labels.apply_damages_fields,
    documents.build_form_attachment_manifest, documents.build_certificate_manifest,
]


def form_columns(df) -> list[set[str]]:
    """Columns that each scan of the form table reads."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [re.findall(r"(\w+)#\d+", found) for found in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)]
    return [set(columns) for columns in scans if {"refid", "seq", "status"} <= set(columns) or {"refid", "seq", "process_code"} <= set(columns)]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_forms_are_read_in_part(spark, tiny_dir, job):
    scans = form_columns(job(spark, tiny_dir))
    width = len(spark.read.parquet(f"{tiny_dir}/forms.parquet").columns)
    assert scans and all(len(columns) <= 15 < width for columns in scans)


def test_certificates_need_six_form_columns(spark, tiny_dir):
    assert form_columns(documents.build_certificate_manifest(spark, tiny_dir)) == [
        {"refid", "seq", "process_code", "status", "created_by", "created_on"}]
