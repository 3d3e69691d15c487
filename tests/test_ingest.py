"""Landing extracts: counts read back, schema checks stop bad sources."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from formshift.plans import ingest as ing
from tests.compare import assert_same, duck


def test_ingest_counts_match_sources(spark, sf_dir):
    assert_same(ing.ingest_legacy_extracts(spark, sf_dir), duck(sf_dir), ing.INGEST_LEGACY_EXTRACTS_SQL)


def test_legacy_spellings_are_normalised(spark):
    df = spark.createDataFrame([("A", "C1", 1)], "REF_ID string, COMMENT_ID string, SEQ int")
    assert ing.normalise_columns(df).columns == ["refid", "commentid", "seq"]


def test_type_mismatch_stops_the_run(spark):
    bad = spark.createDataFrame([("x", "not a number", 1)], "ref_id string, certificate_file string, logical_doc_id string")
    with pytest.raises(ing.SchemaMismatch):
        ing.validated(bad, "work_items")
    missing = spark.createDataFrame([("x",)], "ref_id string")
    with pytest.raises(ing.SchemaMismatch):
        ing.validated(missing.withColumn("certificate_file", F.lit("c")), "work_items")


def test_two_spellings_of_one_column_stop_the_run(spark):
    df = spark.createDataFrame([("A", "B")], "REF_ID string, refid string")
    with pytest.raises(ing.SchemaMismatch):
        ing.normalise_columns(df)
