"""Attachment graph operators.

A form cell (or a key/value row) holds a file-set id; ``file_sets`` maps a
set to its owning application, ``file_links`` a set to its files and
``cms_files`` describes each file.  These helpers walk that graph with
equi-joins only, so every step is a shuffle on one key and none of them
gathers an application's files in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE_COLUMNS = ["file_id", "file_name", "file_label", "created_on", "logical_doc_id", "label_id"]


def active_links(file_links: DataFrame) -> DataFrame:
    """Active set-to-file links: ``(__set, file_id)``, repeats removed."""
    return (file_links.filter(F.col("is_active") == 1)
            .select(F.col("ref_id").alias("__set"), "file_id").distinct())


def active_files(cms_files: DataFrame, cols: Sequence[str] = FILE_COLUMNS) -> DataFrame:
    return cms_files.filter(F.col("is_active") == 1).select(*cols)


def files_of_sets(sets: DataFrame, set_col: str, file_links: DataFrame, cms_files: DataFrame,
                  cols: Sequence[str] = FILE_COLUMNS) -> DataFrame:
    """Each row of ``sets`` times the active files of its set (inner joins)."""
    linked = sets.join(active_links(file_links), F.col(set_col) == F.col("__set"), "inner").drop("__set")
    return linked.join(active_files(cms_files, cols), "file_id", "inner")


def application_files(file_sets: DataFrame, file_links: DataFrame, cms_files: DataFrame,
                      set_active: Column | None = None, cols: Sequence[str] = FILE_COLUMNS) -> DataFrame:
    """Distinct ``(refid, file_id)`` pairs of active files owned through file sets, with file columns.

    ``set_active`` optionally filters ``file_sets`` (e.g. ``active = '1'``);
    by default any set counts.
    """
    sets = file_sets if set_active is None else file_sets.filter(F.coalesce(set_active, F.lit(False)))
    sets = sets.select("refid", "fileref").distinct()
    files = files_of_sets(sets, "fileref", file_links, cms_files, cols)
    return files.drop("fileref").dropDuplicates(["refid", "file_id"])


def unpivot_slots(df: DataFrame, key: Sequence[str], slots: Mapping[str, tuple[int, str]],
                  keep: Sequence[str] = ()) -> DataFrame:
    """One row per (row, attachment cell) with a non-blank value: ``slot``, type id and name.

    A single ``inline`` over a literal array reads each row once for all slots.
    """
    structs = [F.struct(F.lit(cell).alias("slot"), F.lit(type_id).alias("document_type_id"),
                        F.lit(name).alias("doc_type_name"), F.col(cell).alias("set_id"))
               for cell, (type_id, name) in slots.items()]
    out = df.select(*key, *keep, F.inline(F.array(*structs)))
    return out.filter(F.col("set_id").isNotNull() & (F.col("set_id") != F.lit("")))
