"""Foreign-key lineage: dependency levels and cascading deletes.

``dependency_levels`` walks a parent/child edge table breadth-first from the
roots, one join per level, keeping a visited set so cycles end the walk
instead of looping.  The edge table describes tables, not rows, so it is
small; each level is still a plain Spark join.

``cascade_delete`` removes marked root rows and, table by table in
dependency order, every row whose reference no surviving parent row holds
any more.  Marking is a semi-join on the reference, keeping is an anti-join:
NULL references never match and so are never removed.

That needs an order of tables.  Where rows of one table refer to each other, or
tables refer to each other in rings, ``cascade_rows`` follows the references row
by row instead, until no newly removed row is referred to.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formshift.session import scratch_dir


def dependency_levels(edges: DataFrame, roots: Sequence[str], parent_col: str = "parent_table",
                      child_col: str = "child_table") -> DataFrame:
    """``(table_name, depth, parent)`` for every node reachable from ``roots``.

    depth is the shortest path length plus one (a root is 1); parent is the
    smallest parent name on a shortest path, NULL for roots.  The edge table
    and each level's frontier are checkpointed, so no level recomputes the
    edges or the levels before it.
    """
    spark = edges.sparkSession
    scratch_dir(spark)
    e = (edges.select(F.col(parent_col).alias("__parent"), F.col(child_col).alias("__child")).distinct()
         .checkpoint(eager=True))
    frontier = spark.createDataFrame([(r, 1, None) for r in roots], "table_name string, depth int, parent string")
    visited = frontier
    while True:
        step = (frontier.join(e, F.col("table_name") == F.col("__parent"))
                .select(F.col("__child").alias("table_name"), (F.col("depth") + 1).alias("depth"),
                        F.col("__parent").alias("parent")))
        step = step.join(visited.select("table_name"), "table_name", "left_anti")
        step = (step.groupBy("table_name").agg(F.min("depth").alias("depth"), F.min("parent").alias("parent"))
                .checkpoint(eager=True))
        if step.isEmpty():
            break
        visited = visited.unionByName(step).checkpoint(eager=True)
        frontier = step
    return visited


@dataclass(frozen=True)
class Relation:
    """``child.child_col`` refers to ``parent.parent_col``."""

    child: str
    child_col: str
    parent: str
    parent_col: str


@dataclass
class Removal:
    survivors: DataFrame
    removed: DataFrame


def delete_order(relations: Sequence[Relation], root: str) -> list[str]:
    """Tables in dependency order from ``root`` (parents before children); fails on a cycle."""
    children: dict[str, list[str]] = {}
    for r in relations:
        children.setdefault(r.parent, []).append(r.child)
    order: list[str] = []
    state: dict[str, int] = {}

    def visit(node: str) -> None:
        if state.get(node) == 1:
            raise ValueError(f"foreign-key cycle through {node}; a cascade needs an acyclic graph")
        if state.get(node) == 2:
            return
        state[node] = 1
        for c in children.get(node, []):
            visit(c)
        state[node] = 2
        order.append(node)

    visit(root)
    return list(reversed(order))


def _materialised(keys: DataFrame, workdir: str | None, name: str) -> DataFrame:
    """Compute a key set once: write it under ``workdir`` and read it back (or checkpoint it)."""
    if workdir is None:
        scratch_dir(keys.sparkSession)
        return keys.checkpoint(eager=True)
    path = f"{workdir.rstrip('/')}/keys/{name}"
    keys.write.mode("errorifexists").parquet(path)
    return keys.sparkSession.read.parquet(path)


def cascade_delete(tables: Mapping[str, DataFrame], relations: Sequence[Relation], root: str,
                   root_col: str, root_keys: DataFrame, workdir: str | None = None) -> dict[str, Removal]:
    """Remove root rows whose ``root_col`` is in ``root_keys`` and every dependent row, transitively.

    A child row goes when any of its references is held by a removed parent row
    and by no surviving one.  Each table's doomed key set is computed once and
    checkpointed (it is read by the table's survivors, its removed rows and
    every child's key set); with ``workdir`` the key sets are written there
    as tables, otherwise checkpointed.  Returns survivors and removed rows per
    table, in dependency order (parents first).
    """
    keys = _materialised(root_keys.select(F.col(root_keys.columns[0]).alias("__k")).distinct(), workdir, root)
    base = tables[root]
    out: dict[str, Removal] = {root: Removal(
        base.join(keys, F.col(root_col) == F.col("__k"), "left_anti"),
        base.join(keys, F.col(root_col) == F.col("__k"), "left_semi"))}
    for name in delete_order(relations, root)[1:]:
        doomed: dict[str, DataFrame] = {}
        for r in relations:
            if r.child != name or r.parent not in out:
                continue
            gone = out[r.parent].removed.select(F.col(r.parent_col).alias("__k")).distinct()
            kept = out[r.parent].survivors.select(F.col(r.parent_col).alias("__k")).distinct()
            orphaned = gone.join(kept, "__k", "left_anti")
            earlier = doomed.get(r.child_col)
            doomed[r.child_col] = orphaned if earlier is None else earlier.unionByName(orphaned)
        # Keys are distinct per reference column, so the joins tag rows and never repeat them.
        tagged, gone = tables[name], F.lit(False)
        for ref, keys in doomed.items():
            keys = _materialised(keys.select(F.col("__k").alias(f"__{ref}")).distinct(), workdir, f"{name}.{ref}")
            tagged = tagged.join(keys, F.col(ref) == F.col(f"__{ref}"), "left")
            gone = gone | F.col(f"__{ref}").isNotNull()
        columns = tables[name].columns
        out[name] = Removal(tagged.filter(~gone).select(*columns), tagged.filter(gone).select(*columns))
    return out


#: References followed in one job: long chains then take few jobs.
HOPS = 8


def dependents(references: DataFrame, roots: DataFrame, workdir: str | None = None) -> DataFrame:
    """``(node, depth)`` for ``roots`` (node) and all that leads to them by ``references`` (node, refers_to).

    ``depth`` is the smallest number of references from the node to a root.  Rings end the walk, as a
    node is followed once only.
    """
    links = _materialised(references.where("node IS NOT NULL AND refers_to IS NOT NULL").distinct()
                          .select(F.col("node").alias("__from"), F.col("refers_to").alias("__to")), workdir, "references")
    found = _materialised(roots.select("node", F.lit(0).alias("depth")).distinct(), workdir, "found-0")
    frontier, depth = found, 0
    while not frontier.isEmpty():
        hop, reached = frontier.select("node"), []
        for _ in range(HOPS):
            depth += 1
            hop = hop.join(links, F.col("node") == F.col("__to")).select(F.col("__from").alias("node")).distinct()
            reached.append(hop.withColumn("depth", F.lit(depth)))
        step = reduce(DataFrame.unionByName, reached).groupBy("node").agg(F.min("depth").alias("depth"))
        step = _materialised(step.join(found.select("node"), "node", "left_anti"), workdir, f"found-{depth}")
        found, frontier = found.unionByName(step), step.where(F.col("depth") == depth)
    return found


def cascade_rows(tables: Mapping[str, DataFrame], keys: Mapping[str, str], relations: Sequence[Relation], root: str,
                 root_keys: DataFrame, workdir: str | None = None) -> dict[str, Removal]:
    """Remove the ``root_keys`` rows of ``root`` and every row that refers to a removed one, through any rings.

    ``keys`` names each table's unique key, which all references hold.  Removed rows carry their ``depth``.
    """
    def node(table: str, column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.struct(F.lit(table).alias("table"), F.col(column).cast("string").alias("key")))

    references = reduce(DataFrame.unionByName, [
        tables[r.child].select(node(r.child, keys[r.child]).alias("node"), node(r.parent, r.child_col).alias("refers_to"))
        for r in relations])
    found = dependents(references, root_keys.select(node(root, root_keys.columns[0]).alias("node")), workdir)
    found = _materialised(found.select("node.table", F.col("node.key").alias("__key"), "depth"), workdir, "removed")
    out = {}
    for name, rows in tables.items():
        gone, same = found.where(F.col("table") == name).drop("table"), F.col(keys[name]).cast("string") == F.col("__key")
        out[name] = Removal(rows.join(gone, same, "left_anti"), rows.join(gone, same).drop("__key"))
    return out


def removal_counts(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, rows_before, rows_removed, rows_after)`` from each source and its surviving snapshot."""
    parts = []
    for name in after:
        b = before[name].agg(F.count(F.lit(1))).scalar()
        a = after[name].agg(F.count(F.lit(1))).scalar()
        parts.append(after[name].sparkSession.range(1).select(
            F.lit(name).alias("table_name"), b.alias("rows_before"), (b - a).alias("rows_removed"),
            a.alias("rows_after")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
