"""Files by form type, missing files and repeated contents."""

from __future__ import annotations

from formshift.plans import attachment_slots as slots
from formshift.plans.fields import migrate_site_restoration_header
from tests.compare import assert_same, duck


def test_reports_match_result_sql(spark, sf_dir):
    con = duck(sf_dir)
    assert_same(slots.missing_attachments(spark, sf_dir), con, slots.MISSING_ATTACHMENTS_SQL)
    assert_same(slots.duplicate_file_contents(spark, sf_dir), con, slots.DUPLICATE_FILE_CONTENTS_SQL)


def test_restoration_documents(spark, sf_dir):
    con = duck(sf_dir)
    headers = [r[0] for r in migrate_site_restoration_header(spark, sf_dir).select("application_number").distinct().collect()]
    con.execute("CREATE TABLE headers AS SELECT unnest($1) AS h", [headers])
    assert_same(slots.link_restoration_documents(spark, sf_dir), con,
                f"SELECT * FROM ({slots.RESTORATION_DOCUMENTS_SQL}) WHERE application_number IN (SELECT h FROM headers)")
