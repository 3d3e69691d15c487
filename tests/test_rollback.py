"""Rollback of one form type, cascading deletes and dependency levels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from formshift.operators.lineage import (Relation, cascade_delete, cascade_rows, delete_order, dependency_levels,
                                         dependents)
from formshift.plans import rollback as rb
from formshift.sources.tables import load, load_many
from tests.compare import assert_same, duck


def test_rollback_matches_result_sql(spark, sf_dir):
    assert_same(rb.rollback_process_forms(spark, sf_dir), duck(sf_dir), rb.ROLLBACK_PROCESS_FORMS_SQL)


def test_rollback_leaves_no_reference_to_a_root(spark, sf_dir):
    tables = load_many(spark, sf_dir, rb.ROLLBACK_TABLES)
    result = rb.rollback_process(tables, "AOA")
    roots = tables["forms"].filter(F.col("process_code") == "AOA").select(F.col("refid").alias("root"))
    for name, col in (("forms", "refid"), ("form_fields", "refid"), ("work_items", "ref_id"), ("file_sets", "refid")):
        assert result[name].survivors.join(roots, F.col(col) == F.col("root"), "left_semi").count() == 0
    again = rb.rollback_process({n: r.survivors for n, r in result.items()}, "AOA")
    assert all(r.removed.count() == 0 for r in again.values())


def test_levels_on_a_small_graph_with_a_cycle(spark):
    edges = spark.createDataFrame(
        [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "e"), ("e", "b"), ("x", "y")],
        "parent_table string, child_table string")
    got = {r.table_name: (r.depth, r.parent) for r in dependency_levels(edges, ["a"]).collect()}
    assert got == {"a": (1, None), "b": (2, "a"), "c": (2, "a"), "d": (3, "b"), "e": (4, "d")}


def test_cascade_keeps_null_and_unmatched_references(spark):
    parent = spark.createDataFrame([(1,), (2,), (3,)], "pk int")
    child = spark.createDataFrame([(10, 1), (11, 2), (12, None), (13, 9)], "ck int, pk_ref int")
    grand = spark.createDataFrame([(100, 10), (101, 11), (102, 10), (103, None)], "gk int, ck_ref int")
    rels = [Relation("child", "pk_ref", "parent", "pk"), Relation("grand", "ck_ref", "child", "ck")]
    keys = spark.createDataFrame([(1,)], "pk int")
    out = cascade_delete({"parent": parent, "child": child, "grand": grand}, rels, "parent", "pk", keys)
    assert sorted(r.ck for r in out["child"].survivors.collect()) == [11, 12, 13]
    assert sorted(r.gk for r in out["grand"].removed.collect()) == [100, 102]
    assert delete_order(rels, "parent") == ["parent", "child", "grand"]


def test_cascade_follows_every_reference_of_a_table(spark):
    order = spark.createDataFrame([(1,), (2,)], "pk int")
    item = spark.createDataFrame([(10, 1), (20, 2)], "ik int, order_ref int")
    note = spark.createDataFrame([("order", 1, 20), ("item", 2, 10), ("both", 1, 10), ("none", 2, 20), ("loose", None, None)],
                                 "name string, order_ref int, item_ref int")
    rels = [Relation("item", "order_ref", "order", "pk"), Relation("note", "order_ref", "order", "pk"),
            Relation("note", "item_ref", "item", "ik")]
    out = cascade_delete({"order": order, "item": item, "note": note}, rels, "order", "pk",
                         spark.createDataFrame([(1,)], "pk int"))
    assert sorted(r.name for r in out["note"].removed.collect()) == ["both", "item", "order"]
    assert sorted(r.name for r in out["note"].survivors.collect()) == ["loose", "none"]
    assert out["note"].survivors.columns == note.columns


def test_cascade_refuses_a_cycle():
    with pytest.raises(ValueError):
        delete_order([Relation("a", "x", "b", "y"), Relation("b", "y", "a", "x")], "a")


def test_workflows_match_result_sql(spark, sf_dir):
    assert_same(rb.rollback_workflows(spark, sf_dir), duck(sf_dir), rb.ROLLBACK_WORKFLOWS_SQL)


def test_second_workflow_rollback_removes_nothing(spark, sf_dir):
    stay = rb.inactive_workflows(load(spark, sf_dir, "workflow_items")).survivors
    assert stay.count() > 0
    assert rb.inactive_workflows(stay).removed.count() == 0


def test_rings_of_rows_and_tables(spark):
    # a1 is removed; b1 refers to it, a2 to b1, and a1 to a2 again.  a3 and b3 only refer to each other.
    a = spark.createDataFrame([(1, 2, None), (2, 1, None), (3, 3, None), (4, None, 4), (5, None, 2)], "a int, b_ref int, a_ref int")
    b = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (9, None), (8, 77)], "b int, a_ref int")
    out = cascade_rows({"a": a, "b": b}, {"a": "a", "b": "b"}, [
        Relation("a", "b_ref", "b", "b"), Relation("a", "a_ref", "a", "a"), Relation("b", "a_ref", "a", "a")],
        "a", spark.createDataFrame([(1,)], "a int"))
    assert sorted((r.a, r.depth) for r in out["a"].removed.collect()) == [(1, 0), (2, 2), (5, 3)]
    assert sorted((r.b, r.depth) for r in out["b"].removed.collect()) == [(1, 1), (2, 3)]
    assert sorted(r.a for r in out["a"].survivors.collect()) == [3, 4]
    assert sorted(r.b for r in out["b"].survivors.collect()) == [3, 8, 9]


def test_chain_longer_than_one_job(spark):
    links = spark.range(30).selectExpr("id + 1 AS node", "id AS refers_to")
    found = dependents(links, spark.createDataFrame([(0,)], "node long")).collect()
    assert sorted(map(tuple, found)) == [(i, i) for i in range(31)]
