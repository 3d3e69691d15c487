"""Landing the legacy extracts as validated columnar snapshots.

Every extract is read whole, its column spellings normalised (lower case;
upper-case legacy key spellings mapped to their usual names) and checked
against the declared schema before anything is written: a missing column or
a different type stops the run instead of being coerced.  Each table lands in
its own folder of a fresh run directory, so a job still reading an earlier
snapshot is never disturbed.  The returned counts are read back from what
was written.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formshift.sources.snapshots import new_run_dir, write_snapshot
from formshift.sources.tables import EXTRACT_SCHEMAS, check_schema, load

# Upper-case key spellings of some legacy sources and the names jobs use, where the extract declares that name.
LEGACY_KEY_SPELLINGS = {"REF_ID": "refid", "COMMENT_ID": "commentid"}


class SchemaMismatch(ValueError):
    pass


def normalise_columns(df: DataFrame, declared: Collection[str] | None = None) -> DataFrame:
    """Lower-case names and map upper-case legacy key spellings; two spellings of one name stop the run.

    With the extract's ``declared`` columns, a key that is declared under its own name keeps it.
    """
    own = set(declared or ())
    renamed = {c: c.lower() if c.lower() in own else LEGACY_KEY_SPELLINGS.get(c, c.lower()) for c in df.columns}
    targets = list(renamed.values())
    clashes = sorted({t for t in targets if targets.count(t) > 1})
    if clashes:
        raise SchemaMismatch("columns spelled more than one way: " + ", ".join(clashes))
    return df.withColumnsRenamed({k: v for k, v in renamed.items() if k != v})


def declared_columns(name: str) -> list[str]:
    return StructType.fromDDL(EXTRACT_SCHEMAS[name]).names


def validated(df: DataFrame, name: str) -> DataFrame:
    problems = check_schema(df, EXTRACT_SCHEMAS[name])
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df


def ingest(spark: SparkSession, source_dir: str, names: Iterable[str] = tuple(EXTRACT_SCHEMAS),
           root: str | None = None) -> DataFrame:
    """Validate and land each extract; ``(table_name, rows, columns)`` per written snapshot."""
    run_dir = new_run_dir(spark, "ingest", root)
    checked = {n: validated(normalise_columns(load(spark, source_dir, n), declared_columns(n)), n) for n in names}
    parts = []
    for name, df in checked.items():
        path = write_snapshot(df, run_dir, name)
        landed = spark.read.parquet(path)
        parts.append(landed.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(landed.columns)).alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_legacy_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest(spark, source_dir)


INGEST_LEGACY_EXTRACTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS rows, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE {n})) AS columns"
    for n in EXTRACT_SCHEMAS)
