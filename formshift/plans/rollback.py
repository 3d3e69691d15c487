"""Rollback of one form type from the legacy extracts, for a clean re-migration.

The roots are the applications that have a forms row of the process code;
every extract row of those applications goes, and a file link goes when no
surviving file set still names its set.  Survivors are written as new
snapshots, children first, and the counts are read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.operators.lineage import (Relation, Removal, cascade_delete, cascade_rows, delete_order,
                                         removal_counts)
from formshift.sources.snapshots import new_run_dir, read_snapshots, write_routed, write_snapshots
from formshift.sources.tables import load, load_many

EXTRACT_RELATIONS = [
    Relation("form_fields", "refid", "forms", "refid"),
    Relation("form_labels", "refid", "forms", "refid"),
    Relation("form_json", "refid", "forms", "refid"),
    Relation("work_items", "ref_id", "forms", "refid"),
    Relation("file_sets", "refid", "forms", "refid"),
    Relation("file_links", "ref_id", "file_sets", "fileref"),
]
ROLLBACK_TABLES = ("forms", "form_fields", "form_labels", "form_json", "work_items", "file_sets", "file_links")


def rollback_process(tables: dict[str, DataFrame], process_code: str,
                     workdir: str | None = None) -> dict[str, Removal]:
    roots = tables["forms"].filter(F.col("process_code") == F.lit(process_code)).select("refid").distinct()
    return cascade_delete(tables, EXTRACT_RELATIONS, "forms", "refid", roots, workdir)


def persist_rollback(spark: SparkSession, tables: dict[str, DataFrame], result: dict[str, Removal],
                     run_dir: str) -> DataFrame:
    """Write survivors deepest first; count from the sources and the written snapshots."""
    order = list(reversed(delete_order(EXTRACT_RELATIONS, "forms")))
    paths = write_snapshots({n: r.survivors for n, r in result.items()}, run_dir, order)
    return removal_counts(tables, read_snapshots(spark, paths))


def rollback_process_forms(spark: SparkSession, source_dir: str, process_code: str = "AOA") -> DataFrame:
    tables = load_many(spark, source_dir, ROLLBACK_TABLES)
    run_dir = new_run_dir(spark, "rollback_process_forms")
    return persist_rollback(spark, tables, rollback_process(tables, process_code, run_dir), run_dir)


def _count_sql(table: str, removed_where: str) -> str:
    return (f"SELECT '{table}' AS table_name, count(*) AS rows_before, "
            f"count(*) FILTER (WHERE {removed_where}) AS rows_removed, "
            f"count(*) - count(*) FILTER (WHERE {removed_where}) AS rows_after FROM {table}")


_ROOTS = "(SELECT refid FROM forms WHERE process_code = 'AOA')"
ROLLBACK_PROCESS_FORMS_SQL = " UNION ALL ".join([
    _count_sql("forms", f"refid IN {_ROOTS}"),
    _count_sql("form_fields", f"refid IN {_ROOTS}"),
    _count_sql("form_labels", f"refid IN {_ROOTS}"),
    _count_sql("form_json", f"refid IN {_ROOTS}"),
    _count_sql("work_items", f"ref_id IN {_ROOTS}"),
    _count_sql("file_sets", f"refid IN {_ROOTS}"),
    _count_sql("file_links", f"ref_id IN (SELECT fileref FROM file_sets WHERE refid IN {_ROOTS}) "
                             f"AND ref_id NOT IN (SELECT fileref FROM file_sets WHERE refid NOT IN {_ROOTS})"),
])

# -- workflows and tasks, which refer to each other in rings -----------------------------------

WORKFLOW_KINDS = ("workflow", "task")
WORKFLOW_RELATIONS = [Relation("workflow_items", column, "workflow_items", "item_id") for column in ("workflow_id", "parent_id")]


def inactive_workflows(items: DataFrame, workdir: str | None = None) -> Removal:
    """Inactive workflows and everything that depends on them, at any distance."""
    roots = items.where("kind = 'workflow' AND is_active = '0'").select("item_id")
    return cascade_rows({"workflow_items": items}, {"workflow_items": "item_id"}, WORKFLOW_RELATIONS, "workflow_items",
                        roots, workdir)["workflow_items"]


def rollback_workflows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The removed rows; those that stay are written as new tables of workflows and tasks, in one pass."""
    run_dir = new_run_dir(spark, "rollback_workflows")
    removal = inactive_workflows(load(spark, source_dir, "workflow_items"), run_dir)
    write_routed(removal.survivors, "kind", WORKFLOW_KINDS, run_dir, "survivors")
    return removal.removed.select("kind", "item_id", "depth")


ROLLBACK_WORKFLOWS_SQL = """
WITH RECURSIVE refs AS (
    SELECT item_id, workflow_id AS above FROM workflow_items WHERE workflow_id IS NOT NULL
    UNION SELECT item_id, parent_id FROM workflow_items WHERE parent_id IS NOT NULL),
gone AS (
    SELECT item_id, 0 AS depth FROM workflow_items WHERE kind = 'workflow' AND is_active = '0'
    UNION SELECT r.item_id, g.depth + 1 FROM gone g JOIN refs r ON r.above = g.item_id
    WHERE g.depth < 100)
SELECT any_value(i.kind) AS kind, i.item_id, min(g.depth) AS depth
FROM gone g JOIN workflow_items i USING (item_id) GROUP BY i.item_id
"""
