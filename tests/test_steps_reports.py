"""Single steps and reports against the DuckDB SQL stating their results, plus approximate reports
against exact brute-force counts."""

from __future__ import annotations

import math

import pytest

from formshift.plans import reports as r
from formshift.plans import steps as s
from formshift.sources.snapshots import ACCEPTED, REJECTED, new_run_dir
from formshift.sources.tables import load_many
from tests.compare import assert_same, duck

CASES = {
    "latest_form_version": (s.latest_form_version, s.LATEST_FORM_VERSION_SQL),
    "pivot_form_fields": (s.pivot_form_fields, s.PIVOT_FORM_FIELDS_SQL),
    "latest_statement_batch": (s.latest_statement_batch, s.LATEST_STATEMENT_BATCH_SQL),
    "parse_legacy_dates": (s.parse_legacy_dates, s.PARSE_LEGACY_DATES_SQL),
    "recode_consortium_shares": (s.recode_consortium_shares, s.RECODE_CONSORTIUM_SHARES_SQL),
    "split_signatory_names": (s.split_signatory_names, s.SPLIT_SIGNATORY_NAMES_SQL),
    "resolve_creators": (s.resolve_creators, s.RESOLVE_CREATORS_SQL),
    "resolve_blocks": (s.resolve_blocks, s.RESOLVE_BLOCKS_SQL),
    "assign_header_ids": (s.assign_header_ids, s.ASSIGN_HEADER_IDS_SQL),
    "quarantine_form_rows": (s.quarantine_form_rows, s.QUARANTINE_FORM_ROWS_SQL),
    "migration_reconciliation": (r.migration_reconciliation, r.MIGRATION_RECONCILIATION_SQL),
    "attachment_coverage": (r.attachment_coverage, r.ATTACHMENT_COVERAGE_SQL),
    "field_key_inventory": (r.field_key_inventory, r.FIELD_KEY_INVENTORY_SQL),
    "clean_label_text": (r.clean_label_text, r.CLEAN_LABEL_TEXT_SQL),
    "orphan_report": (r.orphan_report, r.ORPHAN_REPORT_SQL),
    "duplicate_row_report": (r.duplicate_row_report, r.DUPLICATE_ROW_REPORT_SQL),
    "creator_workload": (r.creator_workload, r.CREATOR_WORKLOAD_SQL),
    "check_meter_counts": (r.check_meter_counts, r.CHECK_METER_COUNTS_SQL),
    "application_readiness": (r.application_readiness, r.APPLICATION_READINESS_SQL),
    "legacy_date_formats": (r.legacy_date_formats, r.LEGACY_DATE_FORMATS_SQL),
    "key_skew_profile": (r.key_skew_profile, r.KEY_SKEW_PROFILE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_result_sql(spark, sf_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)


def test_approx_distinct_within_tolerance(spark, sf_dir):
    got = {row.form_type: row for row in r.approx_distinct_applications(spark, sf_dir).collect()}
    exact = duck(sf_dir).sql(
        "SELECT split_part(refid, '/', 1), count(DISTINCT refid), count(DISTINCT data_id), count(*) "
        "FROM form_fields GROUP BY 1").fetchall()
    assert set(got) == {e[0] for e in exact}
    for ftype, forms, keys, rows in exact:
        g = got[ftype]
        assert g.rows == rows
        for est, true in ((g.approx_forms, forms), (g.approx_keys, keys)):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


def test_fee_quantiles_are_values_within_rank_error(spark, sf_dir):
    con = duck(sf_dir)
    values = {}
    for code, v in con.sql(
            "SELECT process_code, CAST(trim(total_feespay) AS DOUBLE) FROM forms "
            "WHERE regexp_full_match(trim(total_feespay), '-?[0-9]+(\\.[0-9]+)?')").fetchall():
        values.setdefault(code, []).append(v)
    got = {row.process_code: row for row in r.approx_fee_quantiles(spark, sf_dir).collect()}
    assert set(got) == set(values)
    for code, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[code].n == n
        for q, est in ((0.5, got[code].p50), (0.9, got[code].p90), (0.99, got[code].p99)):
            assert est in vs
            want = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert min(abs(k - want) for k in ranks) <= max(1, 0.01 * n)


def test_form_rows_are_dealt_to_accepted_and_rejected_in_one_pass(spark, sf_dir):
    t = load_many(spark, sf_dir, ["forms", "user_map"])
    stored = s.quarantine_forms(t["forms"], t["user_map"], new_run_dir(spark, "form_rows"))
    accepted, rejected = stored.part(ACCEPTED), stored.part(REJECTED)
    assert stored.counts == {ACCEPTED: accepted.count(), REJECTED: rejected.count()} and min(stored.counts.values()) > 0
    assert sum(stored.counts.values()) == t["forms"].count()
    assert accepted.where("reasons != ''").count() == rejected.where("reasons = ''").count() == 0
    none = s.quarantine_forms(t["forms"].limit(0), t["user_map"], new_run_dir(spark, "form_rows"))
    assert none.counts == {ACCEPTED: 0, REJECTED: 0} and none.part(REJECTED).count() == 0


def test_references_are_counted_before_they_are_checked(spark, sf_dir):
    """One application with very many fields reaches the join as one row."""
    plan = r.orphan_report(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1
    assert plan.index("Join") < plan.index("count(1)")
