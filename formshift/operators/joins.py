"""Join operators used by migration jobs.

Every lookup side is first reduced to one row per key, so joins never fan out
by accident and the large side keeps its own partitioning.  Broadcasting is
left to adaptive execution, which measures the reduced side at run time and
falls back to a sort-merge join when it is large; skewed keys on the large
side (one legacy user owning a tenth of the forms) are split by AQE's skew
handling.  Where a hot key sits on the side adaptive execution cannot split
(the right of a left join), ``skew_join`` salts it explicitly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formshift.operators.reshape import first_per_key


def gate(df: DataFrame, registry: DataFrame, key: str, registry_key: str,
         fan_out: bool = False) -> DataFrame:
    """Keep rows whose key is in the registry; repeated registry rows do not multiply."""
    reg = registry.select(F.col(registry_key).alias("__gate_key"))
    if fan_out:
        return df.join(reg, F.col(key) == F.col("__gate_key"), "inner").drop("__gate_key")
    return df.join(reg, F.col(key) == F.col("__gate_key"), "left_semi")


def creator_crosswalk(user_map: DataFrame, migrated_only: bool = True) -> DataFrame:
    """Legacy user id to the smallest new user id: ``(legacy_user, new_user_id)``."""
    um = user_map
    if migrated_only:
        um = um.filter(F.col("is_migrated") == 1)
    return um.groupBy(F.col("migrated_user_id").alias("legacy_user")).agg(
        F.min("user_id").alias("new_user_id"))


def remap_key(df: DataFrame, crosswalk: DataFrame, on: str, out: str,
              on_missing: str | int = "null") -> DataFrame:
    """Replace a legacy id by its new id.

    ``on_missing`` is ``"drop"`` (inner join), ``"null"`` (left join) or an
    integer default user for misses.  The match is exact: case and padding count.
    """
    cw = crosswalk.select(F.col("legacy_user").alias("__legacy"), F.col("new_user_id").alias("__new"))
    how = "inner" if on_missing == "drop" else "left"
    joined = df.join(cw, F.col(on) == F.col("__legacy"), how)
    new = F.col("__new")
    if isinstance(on_missing, int) and not isinstance(on_missing, bool):
        new = F.coalesce(new, F.lit(on_missing).cast("bigint"))
    return joined.withColumn(out, new.cast("bigint")).drop("__legacy", "__new")


def lookup(df: DataFrame, dim: DataFrame, left: Sequence[Column], right: Sequence[str],
           how: str = "left") -> DataFrame:
    """Composite or computed-key lookup; ``dim`` must be unique on ``right``."""
    cond = None
    for lc, rc in zip(left, right):
        c = lc == dim[rc]
        cond = c if cond is None else cond & c
    return df.join(dim, cond, how)


def lookup_one(df: DataFrame, dim: DataFrame, left_key: str, dim_key: str,
               order: Sequence[Column], how: str = "left") -> DataFrame:
    """At most one ``dim`` row per key (the first by ``order``), then join."""
    one = first_per_key(dim, [dim_key], order)
    return df.join(one, df[left_key] == one[dim_key], how)


def only_new(df: DataFrame, target: DataFrame, key: str, target_key: str) -> DataFrame:
    """Skip rows already loaded into ``target`` (rerun guard)."""
    t = target.select(F.col(target_key).alias("__loaded"))
    return df.join(t, F.col(key) == F.col("__loaded"), "left_anti")


def join_any(df: DataFrame, cols: Sequence[str], other: DataFrame, other_key: str,
             out: str = "__any_key") -> DataFrame:
    """``other_key IN (c1, c2, ...)`` with one match when two columns hold one value."""
    exploded = df.withColumn(out, F.explode(F.array_distinct(F.array(*[F.col(c) for c in cols]))))
    return exploded.join(other, exploded[out] == other[other_key], "inner")


def keep_if_in(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    o = other.select(F.col(other_col).alias("__in"))
    return df.join(o, F.col(col) == F.col("__in"), "left_semi")


def orphans(child: DataFrame, parent: DataFrame, child_col: Column, parent_col: Column) -> DataFrame:
    """Child rows whose non-NULL reference has no parent (all child columns kept).

    Not an anti join, which Spark moves below a grouping of the child rows: it would then sort every
    row of a heavily repeated value in one task, instead of the one row that counts them.
    """
    p = parent.select(parent_col.alias("__p")).filter(F.col("__p").isNotNull()).distinct()
    c = child.filter(child_col.isNotNull())
    return c.join(p, child_col == F.col("__p"), "left").filter(F.col("__p").isNull()).drop("__p")


def attach_parent(child: DataFrame, parent_ids: DataFrame, key: str, parent_key: str,
                  id_col: str = "id", out: str = "header_id", how: str = "inner") -> DataFrame:
    """Swap an application number for the parent's generated id."""
    p = parent_ids.select(F.col(parent_key).alias("__pk"), F.col(id_col).alias(out))
    return child.join(p, F.col(key) == F.col("__pk"), how).drop("__pk")


def update_by_key(target: DataFrame, changes: DataFrame, key: str, change_key: str,
                  values: Mapping[str, Column | str]) -> DataFrame:
    """Overwrite ``values`` on target rows that have a change row (even with NULL); never insert.

    ``values`` are change columns or expressions over them.  The change side has
    one row per key, so the left join keeps the target's row count.
    """
    marked = changes.withColumn("__matched", F.lit(True))
    joined = target.join(marked, F.col(key) == F.col(change_key), "left")
    hit = F.coalesce(F.col("__matched"), F.lit(False))
    new = {c: F.col(v) if isinstance(v, str) else v for c, v in values.items()}
    return joined.select(*[F.when(hit, new[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
                           for c in target.columns])


HOT_KEY_ROWS = 1_000_000


def skew_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner",
              buckets: int = 32, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Equi-join that spreads keys holding more than ``hot_rows`` right-side rows over ``buckets`` tasks.

    A hot key's right rows are salted by a hash of the row into ``buckets``
    and its left rows are copied once per bucket, so no single task receives
    the whole group.  The hot-key list has at most ``rows / hot_rows``
    entries, a proven bound, and is broadcast.  For ``how='left'`` the left
    rows without any right match are added back with NULL right columns, so
    the result equals a plain left join.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_join supports inner and left joins")
    hot = (right.groupBy(F.col(right_key).alias("__hot")).agg(F.count(F.lit(1)).alias("__n"))
           .filter(F.col("__n") > hot_rows).select("__hot", F.lit(True).alias("__is_hot")))
    rs = (right.join(F.broadcast(hot), F.col(right_key) == F.col("__hot"), "left")
          .withColumn("__rs", F.when(F.col("__is_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in right.columns]),
                                                               F.lit(buckets))).otherwise(F.lit(0)))
          .drop("__hot", "__is_hot"))
    copies = F.when(F.col("__is_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    ls = (left.join(F.broadcast(hot), F.col(left_key) == F.col("__hot"), "left")
          .withColumn("__ls", F.explode(copies)).drop("__hot", "__is_hot"))
    matched = ls.join(rs, (F.col(left_key) == F.col(right_key)) & (F.col("__ls") == F.col("__rs")), "inner") \
        .drop("__ls", "__rs")
    if how == "inner":
        return matched
    keys = right.select(F.col(right_key).alias("__rk")).filter(F.col("__rk").isNotNull()).distinct()
    unmatched = left.join(keys, F.col(left_key) == F.col("__rk"), "left_anti")
    for field in right.schema.fields:
        unmatched = unmatched.withColumn(field.name, F.lit(None).cast(field.dataType))
    return matched.unionByName(unmatched.select(*matched.columns))
