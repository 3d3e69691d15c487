"""Every job with result SQL, on the small odd-data tables (NULLs, repeated rows and keys)."""

from __future__ import annotations

import os

import pytest

from tests import test_documents, test_headers, test_jobs, test_steps_reports
from tests.compare import assert_same, duck

CASES = {**test_headers.CASES, **test_steps_reports.CASES, **test_jobs.CASES, **test_documents.CASES}


@pytest.fixture(scope="module")
def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows_match_result_sql(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
