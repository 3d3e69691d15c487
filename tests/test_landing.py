"""Extracts landed by application: no shuffle afterwards, and very large applications kept apart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from formshift.operators.reshape import latest_per_key, pivot_fields
from formshift.plans import landed as la
from formshift.sources.landing import land_by_application
from formshift.sources.snapshots import new_run_dir
from formshift.sources.tables import load_many
from tests.compare import assert_same, duck


@pytest.fixture
def sort_merge(spark):
    """Joins as they are between tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _land(spark, folder, hot_rows):
    return land_by_application(spark, load_many(spark, folder, la.APPLICATION_KEYS), la.APPLICATION_KEYS,
                               new_run_dir(spark, "landed"), buckets=6, hot_rows=hot_rows)


def test_sizes_match_result_sql(spark, sf_dir):
    assert_same(la.size_applications(spark, sf_dir), duck(sf_dir), la.SIZE_APPLICATIONS_SQL)


def test_jobs_over_buckets_have_no_shuffle(spark, tiny_dir, sort_merge):
    t = _land(spark, tiny_dir, 10**6).bucketed
    jobs = [la.application_sizes(t), latest_per_key(t["forms"], ["refid"], [F.col("seq")]),
            pivot_fields(t["form_fields"], ["refid"], {"remarks": "txt_Remarks"})]
    for job in jobs:
        assert "Exchange" not in job._jdf.queryExecution().executedPlan().toString()


def test_large_applications_are_kept_apart(spark, tiny_dir, sort_merge):
    landed = _land(spark, tiny_dir, 50)
    for name, key in la.APPLICATION_KEYS.items():
        usual, apart = landed.bucketed[name], landed.apart[name]
        assert usual.count() + apart.count() == load_many(spark, tiny_dir, [name])[name].count()
        assert usual.groupBy(key).count().where("count > 50").count() == 0
    assert landed.apart["form_fields"].count() > 50
    assert_same(landed.apply(la.application_sizes), duck(tiny_dir), la.SIZE_APPLICATIONS_SQL)


def test_rows_without_application_and_empty_tables(spark):
    rows = spark.createDataFrame([("a", 1), (None, 2), (None, 2)], "refid string, n int")
    landed = land_by_application(spark, {"some": rows, "none": rows.limit(0)}, {"some": "refid", "none": "refid"},
                                 new_run_dir(spark, "landed"), buckets=3)
    assert [r.n for r in landed.bucketed["some"].collect()] == [1]
    assert [r.n for r in landed.apart["some"].collect()] == [2, 2]
    assert landed.bucketed["none"].count() == landed.apart["none"].count() == 0
