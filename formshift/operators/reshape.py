"""Pivots, unpivots and per-key selection.

Top-1-per-key selections are written as grouped ``max_by``/``min_by`` over a
struct of the ordering columns rather than a window: the aggregate is partial
on the map side, so a key holding a third of all rows collapses before the
shuffle instead of landing whole in one task.  Pivots are one grouped
aggregate of ``max(when(...))`` expressions, again partial per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _struct(cols: Sequence[Column]) -> Column:
    return F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(cols)])


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The row with the greatest ``order`` per key (NULLs in the order sort lowest)."""
    payload = [c for c in df.columns if c not in key]
    row = F.struct(*[F.col(c) for c in payload])
    return (df.groupBy(*key).agg(F.max_by(row, _struct(order)).alias("__row"))
            .select(*key, *[F.col("__row")[c].alias(c) for c in payload]))


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The row with the smallest ``order`` per key (``DISTINCT ON``)."""
    payload = [c for c in df.columns if c not in key]
    row = F.struct(*[F.col(c) for c in payload])
    return (df.groupBy(*key).agg(F.min_by(row, _struct(order)).alias("__row"))
            .select(*key, *[F.col("__row")[c].alias(c) for c in payload]))


def pivot_fields(df: DataFrame, key: Sequence[str], fields: Mapping[str, str],
                 key_col: str = "data_id", value_col: str = "data_value",
                 convert: Callable[[Column], Column] | None = None,
                 default=None, extra: Sequence[Column] = ()) -> DataFrame:
    """Key/value rows to one wide row per key, greatest (converted) value winning.

    ``fields`` maps output column to source key, matched case-sensitively.
    ``convert`` runs before the ``max`` (so NA=2 beats YES=1); ``default``
    replaces a NULL result (an absent key).
    """
    aggs = []
    for out, k in fields.items():
        v = F.col(value_col) if convert is None else convert(F.col(value_col))
        e = F.max(F.when(F.col(key_col) == F.lit(k), v))
        if default is not None:
            e = F.coalesce(e, F.lit(default))
        aggs.append(e.alias(out))
    return df.groupBy(*key).agg(*aggs, *extra)


def pivot_last(df: DataFrame, key: Sequence[str], fields: Mapping[str, str], match_col: str,
               value_col: str, order: Sequence[Column]) -> DataFrame:
    """Dictionary-style pivot: the last row (by ``order``) per field wins, even when NULL."""
    o = _struct(order)
    aggs = [F.max_by(F.col(value_col), F.when(F.col(match_col) == F.lit(m), o)).alias(out)
            for out, m in fields.items()]
    present = [F.max(F.when(F.col(match_col) == F.lit(m), F.lit(True))).alias(f"__has_{out}")
               for out, m in fields.items()]
    return df.groupBy(*key).agg(*aggs, *present)


def latest_batch(df: DataFrame, key: str, seq: str, eligible: Column) -> DataFrame:
    """All rows at the highest ``seq`` among eligible rows of each key.

    The batch number per key is a small grouped aggregate joined back, so no
    window has to hold a whole key in one task.
    """
    batch = (df.filter(eligible).groupBy(F.col(key).alias("__k"))
             .agg(F.max(seq).alias("__b")))
    return (df.join(batch, (F.col(key) == F.col("__k")) & (F.col(seq) == F.col("__b")), "inner")
            .drop("__k", "__b"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by name, padding absent columns with typed NULLs."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def with_children(header: DataFrame, children: DataFrame, key: str = "application_number",
                  kind: str = "row_kind") -> DataFrame:
    """Header rows and the child rows under them in one table, told apart by ``kind`` (header, child)."""
    keys = header.select(F.col(key).alias("__header"))
    under = children.join(keys, F.col(key) == F.col("__header"), "left_semi")
    return union_all(header.withColumn(kind, F.lit("header")), under.withColumn(kind, F.lit("child")))


def unpivot_measures(df: DataFrame, spec: DataFrame, match: Sequence[str],
                     measures: Sequence[str] | Mapping[str, Column],
                     measure_col: str = "measure", value_col: str = "amount") -> DataFrame:
    """Rows times matching spec rows, picking the named measure per spec row.

    One scan of ``df``: ``spec`` (a small literal table) is broadcast and joined on
    ``match``; the measure named by the spec row is chosen with a CASE
    expression.  ``measures`` lists measure columns, or maps measure names to
    expressions (to convert while picking).  NULL measures are kept.
    """
    exprs = measures if isinstance(measures, Mapping) else {m: F.col(m) for m in measures}
    joined = df.join(F.broadcast(spec), list(match), "inner")
    pick = None
    for name, expr in exprs.items():
        cond = F.col(measure_col) == F.lit(name)
        pick = F.when(cond, expr) if pick is None else pick.when(cond, expr)
    return joined.withColumn(value_col, pick)


def unpivot_families(df: DataFrame, families: Mapping[str, Mapping[str, str]],
                     keep: Sequence[str], family_col: str = "family") -> DataFrame:
    """Several column families of one row become one row per family.

    ``families`` maps family name to ``{output column: source column}``; every
    family must list the same output columns.
    """
    names = list(next(iter(families.values())).keys())
    structs = [F.struct(F.lit(fam).alias(family_col), *[F.col(src[n]).alias(n) for n in names])
               for fam, src in families.items()]
    return df.select(*keep, F.inline(F.array(*structs)))


def repeat_stats(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact ``(by..., total_rows, distinct_rows, max_copies)`` of rows equal in every column.

    Two phases keep the shuffle small when rows are wide: first every row is
    reduced to a 64-bit hash and counted per hash (a few bytes per row cross
    the network); only rows whose hash occurs more than once are then
    compared in full.  Hash collisions land in the second phase, so counts
    stay exact.  NULLs compare equal, as in ``distinct``.
    """
    cols = list(df.columns)
    keys = list(by)
    hashed = df.withColumn("__h", F.xxhash64(*[F.col(c) for c in cols]))
    per_hash = hashed.groupBy(*keys, "__h").agg(F.count(F.lit(1)).alias("__n"))
    singles = per_hash.filter(F.col("__n") == 1).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.lit(1).cast("bigint").alias("max_copies"))
    shared = per_hash.filter(F.col("__n") > 1).select(*keys, "__h")
    candidates = hashed.join(shared, [*keys, "__h"], "left_semi")
    groups = candidates.groupBy(*keys, *[c for c in cols if c not in keys]).agg(F.count(F.lit(1)).alias("__copies"))
    multi = groups.groupBy(*keys).agg(F.sum("__copies").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"),
                                      F.max("__copies").alias("max_copies"))
    # Both sides have one row per group: a union and a sum combine them without a join.
    both = singles.unionByName(multi)
    return both.groupBy(*keys).agg(F.sum("total_rows").cast("bigint").alias("total_rows"),
                                   F.sum("distinct_rows").cast("bigint").alias("distinct_rows"),
                                   F.max("max_copies").cast("bigint").alias("max_copies"))
