"""Attachment manifests and document links against the DuckDB SQL stating their results."""

from __future__ import annotations

import pytest

from formshift.plans import documents as d
from tests.compare import assert_same, duck

CASES = {
    "form_manifest": (d.build_form_attachment_manifest, d.BUILD_FORM_ATTACHMENT_MANIFEST_SQL),
    "field_manifest": (d.build_field_attachment_manifest, d.BUILD_FIELD_ATTACHMENT_MANIFEST_SQL),
    "header_links": (d.link_header_documents, d.LINK_HEADER_DOCUMENTS_SQL),
    "certificates": (d.build_certificate_manifest, d.BUILD_CERTIFICATE_MANIFEST_SQL),
    "tank_pairs": (d.pair_tanks_with_files, d.PAIR_TANKS_WITH_FILES_SQL),
    "numbered": (d.number_form_documents, d.NUMBER_FORM_DOCUMENTS_SQL),
    "shared_files": (d.shared_attachment_files, d.SHARED_ATTACHMENT_FILES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_result_sql(spark, sf_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)


def test_child_document_links(spark, sf_dir):
    from formshift.plans import children

    out = children.link_child_documents(spark, sf_dir)
    assert_same(out, duck(sf_dir), children.LINK_CHILD_DOCUMENTS_SQL)
    assert out.filter("child_seq IS NULL").count() > 0 and out.filter("child_seq IS NOT NULL").count() > 0
