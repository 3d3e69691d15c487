"""Well-location applications: header rows and one task row per well family.

A well row carries up to three records side by side (review, change and
deepening columns).  ``well_tasks`` turns each row into one row per family
with a single ``inline`` over an array of structs (no self-union, one scan),
keeping the families whose course type is '1' or '2'.  Depths are strict
numbers: text that is not a number rejects the row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.functions import clean
from formshift.operators.joins import creator_crosswalk, gate, lookup_one, remap_key
from formshift.operators.reshape import unpivot_families, with_children
from formshift.operators.select import Result, current_version, header_stamp, map_columns, split_rejects
from formshift.sources.tables import load_many, small_extract

Tables = Mapping[str, DataFrame]

WELL_HEADER_COLUMNS = ["application_number", "contractor_name", "block_name", "date_of_contract_signature",
                       "block_category", "is_declared", "signatory_name", "designation", "created_by",
                       "creation_date", "remarks", "process_id", "current_status", "is_active", "is_migrated"]


def well_location_header(t: Tables) -> Result:
    v = current_version(t["forms"], ["WLC"], columns=[
        "contractname", "blockname", "dos_contract", "blockcategory", "name_auth_sig_contra", "designation", "commentid"])
    v = gate(v, t["work_items"], "refid", "ref_id")
    v = remap_key(v, creator_crosswalk(t["user_map"]), "created_by", "new_created_by", "null")
    comments = t["form_comments"].select("comment_id", "id", F.col("comment_data").alias("remarks"))
    v = lookup_one(v, comments, "commentid", "comment_id", [F.col("id")])
    out = map_columns(v, {
        "application_number": "refid", "contractor_name": "contractname", "block_name": "blockname",
        "date_of_contract_signature": clean.parse_date("dos_contract"), "block_category": "blockcategory",
        "is_declared": F.lit(1), "signatory_name": "name_auth_sig_contra", "designation": "designation",
        "created_by": "new_created_by", "creation_date": "created_on", "remarks": "remarks",
    }, header_stamp(13), WELL_HEADER_COLUMNS)
    return Result(out)


# Task type of each family of columns in the legacy well table, by the columns' prefix.
FAMILY_PREFIXES = {"Review": "rew", "Change": "chan", "Deepening": "deep"}
# What a family holds, and the rest of its columns' names.
FAMILY_COLUMNS = {"surface_latitude": "surface_lati", "surface_longitude": "surface_long",
                  "sub_surface_latitude": "sub_surface_lati", "sub_surface_longitude": "sub_surface_long",
                  "course_type": "course_type", "target_depth": "target_depth", "intended_depth": "intended_depth",
                  "geological_objective": "geo_objective"}
WELL_FAMILIES = {task: {role: f"{prefix}_{name}" for role, name in FAMILY_COLUMNS.items()}
                 for task, prefix in FAMILY_PREFIXES.items()}
# Well type codes of the legacy well table and their names.
WELL_TYPES = {"1": "Exploratory", "2": "Appraisal", "3": "Development"}
WELL_TASK_COLUMNS = ["application_number", "well_type", "task_type", "well_name", "surface_latitude",
                     "surface_longitude", "sub_surface_latitude", "sub_surface_longitude", "well_course",
                     "target_well_depth", "intended_well_depth", "geological_objective", "ocr_available",
                     "ocr_unavailable_text", "is_active", "is_migrated"]


def well_tasks(wells: DataFrame) -> Result:
    """One task row per family with course type '1' or '2'; rows with non-numeric depths rejected.

    ``wells``: (wel_loc_cha_deep_id, well_type, well_no, ocr_avail, ocr_unavail_text, family columns).
    """
    keep = ["wel_loc_cha_deep_id", "well_type", "well_no", "ocr_avail", "ocr_unavail_text"]
    tasks = unpivot_families(wells, WELL_FAMILIES, keep, "task_type")
    tasks = tasks.filter(F.col("course_type").isin("1", "2"))
    bad = (clean.bad_number("target_depth", 30, 2) | clean.bad_number("intended_depth", 30, 2))
    checked = split_rejects(tasks, {"non_numeric_depth": bad}, ["wel_loc_cha_deep_id", "well_no", "task_type"])
    out = map_columns(checked.output, {
        "application_number": "wel_loc_cha_deep_id", "well_type": clean.decode("well_type", WELL_TYPES),
        "task_type": "task_type", "well_name": "well_no", "surface_latitude": "surface_latitude",
        "surface_longitude": "surface_longitude", "sub_surface_latitude": "sub_surface_latitude",
        "sub_surface_longitude": "sub_surface_longitude",
        "well_course": F.when(F.col("course_type") == "1", F.lit("Vertical")).otherwise(F.lit("Inclined")),
        "target_well_depth": clean.to_decimal("target_depth", 30, 2),
        "intended_well_depth": clean.to_decimal("intended_depth", 30, 2),
        "geological_objective": "geological_objective",
        "ocr_available": F.when(F.col("ocr_avail") == "1", 1).otherwise(0), "ocr_unavailable_text": "ocr_unavail_text",
    }, {"is_active": (1, "int"), "is_migrated": (1, "int")}, WELL_TASK_COLUMNS)
    return Result(out, checked.rejects)


def migrate_well_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header rows of well-location applications, and the task rows of their wells."""
    t = load_many(spark, source_dir, ["forms", "work_items", "user_map", "form_comments", "small_extracts"])
    return with_children(well_location_header(t).output, well_tasks(small_extract(t["small_extracts"], "well")).output)
