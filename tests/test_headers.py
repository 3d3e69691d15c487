"""Header migrations of wide forms against the DuckDB SQL stating their results."""

from __future__ import annotations

import pytest

from formshift.plans import headers as h
from tests.compare import assert_same, duck

CASES = {
    "auditor": (h.migrate_auditor_header, h.AUDITOR_HEADER_SQL),
    "insurance": (h.migrate_insurance_header, h.INSURANCE_HEADER_SQL),
    "cost_profit": (h.migrate_cost_profit_header, h.COST_PROFIT_HEADER_SQL),
    "bank_guarantee": (h.migrate_bank_guarantee_header, h.BANK_GUARANTEE_HEADER_SQL),
    "bank_guarantee_detail": (h.migrate_bank_guarantee_detail, h.BANK_GUARANTEE_DETAIL_SQL),
    "calibration": (h.migrate_calibration_header, h.CALIBRATION_HEADER_SQL),
    "notice": (h.migrate_notice_header, h.NOTICE_HEADER_SQL),
    "notice_children": (h.route_notice_children, h.NOTICE_CHILDREN_SQL),
    "damages": (h.migrate_damages_header, h.DAMAGES_HEADER_SQL),
    "discovery": (h.migrate_discovery_header, h.DISCOVERY_HEADER_SQL),
    "first_comment": (h.first_active_comment, h.FIRST_ACTIVE_COMMENT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_result_sql(spark, sf_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)
