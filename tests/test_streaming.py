"""Upserted tables from streams: any batch order and size, restarts, repeats."""

from __future__ import annotations

import os
import random
import re
import tempfile

from formshift.sources.tables import load
from formshift.streaming import upserts as up
from tests.compare import assert_same, duck


def _split_into_files(spark, df, folder: str, parts: int, seed: int) -> None:
    """Write the rows in a shuffled order as ``parts`` separate files (one micro-batch each)."""
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    size = len(rows) // parts + 1
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))


def test_intake_matches_latest_version_in_one_batch(spark, sf_dir):
    assert_same(up.incremental_form_intake(spark, sf_dir), duck(sf_dir), up.INCREMENTAL_FORM_INTAKE_SQL)


def test_field_values_match_in_one_batch(spark, sf_dir):
    assert_same(up.upsert_field_values(spark, sf_dir), duck(sf_dir), up.UPSERT_FIELD_VALUES_SQL)


def test_intake_with_shuffled_batches_and_a_restart(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(work, "src")
    forms = load(spark, sf_dir, "forms")
    staging = os.path.join(work, "staging")
    _split_into_files(spark, forms, staging, 6, seed=7)
    os.makedirs(os.path.join(source, "forms"))
    names = sorted(os.listdir(staging))
    for n in names[:2]:
        os.rename(os.path.join(staging, n), os.path.join(source, "forms", n))
    up.latest_version_intake(spark, source, os.path.join(work, "state"))
    for n in names[2:]:
        os.rename(os.path.join(staging, n), os.path.join(source, "forms", n))
    final = up.latest_version_intake(spark, source, os.path.join(work, "state"))
    assert_same(final, duck(sf_dir), up.INCREMENTAL_FORM_INTAKE_SQL)


def test_field_values_with_shuffled_batches(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="run-")
    fields = load(spark, sf_dir, "form_fields")
    _split_into_files(spark, fields, os.path.join(work, "src", "form_fields"), 11, seed=11)
    final = up.current_field_values(spark, os.path.join(work, "src"), os.path.join(work, "state"))
    assert_same(final, duck(sf_dir), up.UPSERT_FIELD_VALUES_SQL)


def test_extracts_written_as_folders_are_read(spark):
    source = tempfile.mkdtemp(prefix="run-")
    forms = spark.createDataFrame([("A", 1), ("A", 2), ("B", 1)], "refid string, seq int").selectExpr(
        "*", "'1' AS status", "'u' AS created_by", "TIMESTAMP_NTZ '2020-01-01 00:00:00' AS created_on")
    forms.repartition(3).write.parquet(os.path.join(source, "forms.parquet"))
    fields = spark.createDataFrame([("A", "k", "old", 1), ("A", "k", "new", 2)],
                                   "refid string, data_id string, data_value string, row_no long")
    fields.repartition(2).write.parquet(os.path.join(source, "form_fields.parquet"))
    latest = up.incremental_form_intake(spark, source).select("refid", "seq", "versions_seen")
    assert sorted(map(tuple, latest.collect())) == [("A", 2, 2), ("B", 1, 1)]
    assert [tuple(r) for r in up.upsert_field_values(spark, source).collect()] == [("A", "k", "new", 2, 2)]


def test_replayed_batch_counts_once(spark):
    root = tempfile.mkdtemp(prefix="run-")
    schema = "refid string, data_id string, data_value string, row_no long"
    rows = spark.createDataFrame([("A", "k", "v1", 1), ("A", "k", None, 2)], schema)
    later = spark.createDataFrame([("A", "k", "v0", 0)], schema)
    for batch in (rows, rows, later):  # the first batch comes again after a restart
        batch.write.mode("append").parquet(os.path.join(root, "table"))
    r = up.field_values_table(spark, root).first()
    assert (r.data_value, r.last_row_no, r.changes) == (None, 2, 3)


def _stored_changes(spark, pairs: int, busy: int) -> str:
    """A folder with one change for each of many pairs, ``busy`` changes of one more pair, and every row twice."""
    root = tempfile.mkdtemp(prefix="run-")
    one_each = spark.range(pairs).selectExpr(
        "concat('A', id div 5) AS refid", "concat('k', id % 5) AS data_id", "'v' AS data_value", "id AS row_no")
    many = spark.range(pairs, pairs + busy).selectExpr(
        "'busy' AS refid", "'k' AS data_id", "concat('v', id) AS data_value", "id AS row_no")
    for _ in range(2):
        one_each.union(many).write.mode("append").parquet(os.path.join(root, "table"))
    return root


def _plan_as_run(df) -> str:
    """The plan that adaptive execution settled on for the last action on ``df``."""
    return df._jdf.queryExecution().executedPlan().toString().split("\n+- == Initial Plan ==")[0]


def test_field_values_are_shuffled_once(spark):
    table = up.field_values_table(spark, _stored_changes(spark, 20_000, busy=3))
    rows = {(r.refid, r.data_id): (r.data_value, r.last_row_no, r.changes) for r in table.collect()}
    assert len(rows) == 20_001 and rows["A1", "k2"] == ("v", 7, 1) and rows["busy", "k"] == ("v20002", 20_002, 3)
    assert _plan_as_run(table).count("Exchange hashpartitioning") == 1


def test_changes_of_a_busy_pair_are_spread_by_row_number(spark):
    table = up.field_values_table(spark, _stored_changes(spark, 20_000, busy=5_000))
    rows = {(r.refid, r.data_id): (r.data_value, r.last_row_no, r.changes) for r in table.collect()}
    assert len(rows) == 20_001 and rows["A1", "k2"] == ("v", 7, 1) and rows["busy", "k"] == ("v24999", 24_999, 5_000)
    assert re.search(r"Exchange hashpartitioning\(refid#\d+, data_id#\d+, row_no#\d+L", _plan_as_run(table))


def test_missing_keys_and_values_are_kept(spark):
    root = tempfile.mkdtemp(prefix="run-")
    rows = [(None, "k", "a", 1), (None, "k", None, 2), ("A", None, "b", 3), ("A", "", "", 4), ("A", "", "", 4)]
    spark.createDataFrame(rows, "refid string, data_id string, data_value string, row_no long").write.parquet(
        os.path.join(root, "table"))
    assert {tuple(r) for r in up.field_values_table(spark, root).collect()} == {
        (None, "k", None, 2, 2), ("A", None, "b", 3, 1), ("A", "", "", 4, 1)}


def test_taking_in_field_values_moves_no_rows_between_tasks(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="run-")
    schema = "refid string, data_id string, data_value string, row_no long"
    rows = [("A", "k", "old", 1), ("A", "k", "", 2), ("A", "K", None, 3), ("B", "k", "x", 4)]
    for name, part in (("p0", rows[:3] + rows[:2]), ("p1", rows[1:])):  # repeats within a batch and across batches
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(os.path.join(work, "src", "form_fields", name))
    plans = []
    run_upserts = up.run_upserts

    def noting_plans(stream, reduce_batch, root):
        def noted(batch):
            reduced = reduce_batch(batch)
            plans.append(reduced._jdf.queryExecution().executedPlan().toString())
            return reduced
        return run_upserts(stream, noted, root)

    monkeypatch.setattr(up, "run_upserts", noting_plans)
    table = up.current_field_values(spark, os.path.join(work, "src"), os.path.join(work, "state"))
    assert {tuple(r) for r in table.collect()} == {("A", "k", "", 2, 2), ("A", "K", None, 3, 1), ("B", "k", "x", 4, 1)}
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)


def test_continuous_intake_keeps_up_with_arrivals(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="run-")
    forms = load(spark, sf_dir, "forms")
    _split_into_files(spark, forms, os.path.join(work, "src", "forms"), 3, seed=3)
    query = up.start_intake(spark, os.path.join(work, "src"), os.path.join(work, "state"), "1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same(up.intake_table(spark, os.path.join(work, "state")), duck(sf_dir), up.INCREMENTAL_FORM_INTAKE_SQL)
