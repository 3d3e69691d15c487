"""Row selection, routing and stamping.

Flags in legacy extracts are text with stray padding (``' 1'``, ``'1 '``), so
"live" comparisons trim and compare as strings; they never cast a flag to a
number, which would fail on ``'Y'`` under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formshift.operators.reshape import first_per_key, latest_per_key


@dataclass
class Result:
    """Output of a job step: accepted rows and the rejects with reasons."""

    output: DataFrame
    rejects: DataFrame | None = None


def is_live(status: str = "status") -> Column:
    """Trimmed status equals '1'."""
    return F.coalesce(F.trim(F.col(status)) == F.lit("1"), F.lit(False))


def live_rows(df: DataFrame, flags: Mapping[str, str], trim: bool = True) -> DataFrame:
    """Keep rows whose flag columns equal the given text values."""
    cond = F.lit(True)
    for c, v in flags.items():
        x = F.trim(F.col(c)) if trim else F.col(c)
        cond = cond & F.coalesce(x == F.lit(v), F.lit(False))
    return df.filter(cond)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Drop rows where the predicate is true; NULL keeps the row."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


# What tells the versions of an application apart, most significant first.
VERSION_ORDER = ["seq", "created_on", "created_by"]


def current_version(forms: DataFrame, process_codes: Sequence[str] | None = None,
                    live: bool = True, earliest: bool = False,
                    extra: Column | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """One version per application: the live one with the highest (or lowest) seq.

    ``columns`` names what the caller uses besides the key and the order.  A
    whole row travels through the grouping, so only the named columns are then
    read from storage and shuffled.
    Identical repeated rows collapse in the grouped aggregate; equal
    ``(refid, seq)`` rows are copies, so the choice is deterministic.
    """
    f = forms
    if process_codes is not None:
        f = f.filter(F.col("process_code").isin(list(process_codes)))
    if live:
        f = f.filter(is_live("status"))
    if extra is not None:
        f = f.filter(F.coalesce(extra, F.lit(False)))
    if columns is not None:
        f = f.select(*dict.fromkeys(["refid", *VERSION_ORDER, *columns]))
    order = [F.col(c) for c in VERSION_ORDER]
    return first_per_key(f, ["refid"], order) if earliest else latest_per_key(f, ["refid"], order)


def stamp(df: DataFrame, constants: Mapping[str, tuple[object, str]]) -> DataFrame:
    """Add constant columns ``{name: (value, type)}``."""
    return df.withColumns({k: F.lit(v).cast(t) for k, (v, t) in constants.items()})


def map_columns(df: DataFrame, mapping: Mapping[str, Column | str],
                constants: Mapping[str, tuple[object, str]] | None = None,
                order: Sequence[str] | None = None) -> DataFrame:
    """Rename and compute target columns, add constants, in the target's column order."""
    cols = {k: (F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()}
    for k, (v, t) in (constants or {}).items():
        cols[k] = F.lit(v).cast(t).alias(k)
    names = list(order) if order is not None else list(cols)
    return df.select(*[cols[n] for n in names])


HEADER_STAMP = {"current_status": ("DRAFT", "string"), "is_active": (1, "int"), "is_migrated": (1, "int")}


def header_stamp(process_id: int | None) -> dict[str, tuple[object, str]]:
    s: dict[str, tuple[object, str]] = {}
    if process_id is not None:
        s["process_id"] = (process_id, "int")
    s.update(HEADER_STAMP)
    return s


def split_rejects(df: DataFrame, rules: Mapping[str, Column], key: Sequence[str]) -> Result:
    """Name every failed rule; rows with none are accepted.

    Returns accepted rows (original columns) and rejects as ``key + reasons``.
    """
    reasons = F.concat_ws(",", *[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in rules.items()])
    tagged = df.withColumn("__reasons", reasons)
    ok = tagged.filter(F.col("__reasons") == "").drop("__reasons")
    bad = tagged.filter(F.col("__reasons") != "").select(*key, F.col("__reasons").alias("reasons"))
    return Result(ok, bad)


def range_tag(col: str, ranges: Mapping[str, tuple[int, int]]) -> Column:
    """The name of the range (bounds included) that the value falls in, else NULL."""
    return F.coalesce(*[F.when(F.col(col).between(lo, hi), F.lit(name)) for name, (lo, hi) in ranges.items()])


def evolve(df: DataFrame, add: Mapping[str, tuple[object, str]] | None = None,
           rename: Mapping[str, str] | None = None) -> DataFrame:
    """Bring rows to a newer schema: rename columns, then add typed columns holding their defaults."""
    out = df.withColumnsRenamed(dict(rename or {}))
    return out.withColumns({k: F.lit(v).cast(t) for k, (v, t) in (add or {}).items()})


def with_defaults(df: DataFrame, constants: Mapping[str, tuple[object, str]] | None = None,
                  fallbacks: Mapping[str, object] | None = None, run_ts: str | None = None,
                  run_ts_columns: Sequence[str] = ()) -> DataFrame:
    """Stamp constants, replace NULLs by fallbacks, and stamp the run's clock.

    The clock is a parameter (``run_ts``, ``yyyy-MM-dd HH:mm:ss``), never read
    per row, so recomputed partitions carry the same time.
    """
    out = stamp(df, constants or {})
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in (fallbacks or {}).items()})
    if run_ts is not None:
        out = out.withColumns({c: F.lit(run_ts).cast("timestamp_ntz") for c in run_ts_columns})
    return out
