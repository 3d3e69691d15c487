"""Quarterly work-programme reports: header, activity rows by catalogued label, quantities.

Line items carry a section (EXPLORATION, DEVELOPMENT, PRODUCTION) and a label.
A label listed in the catalogue for its section gets the catalogue's activity
id; other labels keep a NULL id and a readable name (underscores to spaces),
and rows without a label go nowhere.  Rows are then routed by activity id
range, and uncatalogued rows by their own section, to the exploration,
production, development or quantity table.  The catalogue is a small literal
table, broadcast into one join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.functions import clean
from formshift.operators.joins import creator_crosswalk, gate, remap_key
from formshift.operators.reshape import with_children
from formshift.operators.select import Result, current_version, header_stamp, map_columns, range_tag
from formshift.plans.headers import first_active_comments
from formshift.sources.tables import load_many, small_extract

Tables = Mapping[str, DataFrame]

# Activity catalogue of the quarterly report: section -> labels, in activity-id order.
EXPLORATION_ACTIVITIES = [
    "2D_LKM_Acquired", "2D_LKM_Processed", "2D_LKM_Interpreted", "3D_Sqkm_Acquired", "3D_Sqkm_Processed",
    "3D_Sqkm_Interpreted", "High_Resolution_3D_Survey_Acquired", "High_Resolution_3D_Survey_Processed",
    "High_Resolution_3D_Survey_Interpreted", "2D_Reprocessed_Processed", "2D_Reprocessed_Interpreted",
    "Exploration_Wells_To_Be_Drilled", "Appraisal_Wells_To_Be_Drilled", "Well_Testing_DST_Pressure_Transient",
    "Fluid_Sampling_Analysis_PVT_Analysis", "Core_Analysis_Lab_Studies", "Reservoir_Modelling_Studies",
]  # ids 1-17
PRODUCTION_ACTIVITIES = [
    "Work_Over_Operations", "Well_Testing", "BHP_Survey", "Slick_Line_Services", "Steaming_Services",
    "CTUoperations", "No_Of_Wells_Planned_To_Be_On_Production_For_The_Year", "Studies_To_Be_Carried_Out",
]  # ids 18-25
DEVELOPMENT_ACTIVITIES = [
    "Sand_Control", "Well_Completion", "Artificial_lift_Installation", "Well_Testing_DST_Pressure_Transient",
    "Fluid_Sampling_Analysis_PVT_Analysis", "Core_Analysis_Lab_Studies", "Reservoir_Modelling_Studies",
    "Development_Wells_To_Be_Drilled", "Surface_Facilities_To_Be_Deployed", "Studies_To_Be_Carried_Out",
]  # ids 26-35
PROGRAMME_QUANTITIES = ["Oil", "Gas", "Condensate"]  # ids 36-38

# Headings of the sections, which stand among the activity rows.
SECTION_HEADINGS = ["Exploration_Activities", "Production_Activities", "Development_Activities"]

# Target table of each activity-id range; uncatalogued rows follow SECTION_ROUTES by section.
ROUTES = {"exploration": (1, 17), "production": (18, 25), "development": (26, 35), "quantity": (36, 38)}
SECTION_ROUTES = {"EXPLORATION": "exploration", "PRODUCTION": "production", "DEVELOPMENT": "development",
                  "QUANTITY": "quantity"}


def catalogue_rows() -> list[tuple[str, str, int]]:
    """(section, label, activity id): ids run on from 1 across the sections in order."""
    rows, next_id = [], 1
    for section, labels in (("EXPLORATION", EXPLORATION_ACTIVITIES), ("PRODUCTION", PRODUCTION_ACTIVITIES),
                            ("DEVELOPMENT", DEVELOPMENT_ACTIVITIES), ("QUANTITY", PROGRAMME_QUANTITIES)):
        for label in labels:
            rows.append((section, label, next_id))
            next_id += 1
    return rows


def catalogue(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(catalogue_rows(), "__section string, __label string, activity_id int")


QUARTERLY_HEADER_COLUMNS = ["application_number", "created_by", "creation_date", "block_name", "remarks",
                            "process_id", "current_status", "is_active", "is_migrated"]


def quarterly_header(t: Tables) -> Result:
    """Live registered reports with a known creator and an active comment (lowest id)."""
    v = current_version(t["forms"], ["QPR"], columns=["blockname", "commentid"])
    v = gate(v, t["work_items"], "refid", "ref_id")
    v = remap_key(v, creator_crosswalk(t["user_map"]), "created_by", "new_created_by", "drop")
    c = first_active_comments(t["form_comments"]).select(F.col("comment_id").alias("__cid"),
                                                          F.col("comment_data").alias("remarks"))
    v = v.join(c, F.col("commentid") == F.col("__cid"), "inner")
    out = map_columns(v, {"application_number": "refid", "created_by": "new_created_by",
                          "creation_date": "created_on", "block_name": "blockname", "remarks": "remarks"},
                      header_stamp(1), QUARTERLY_HEADER_COLUMNS)
    return Result(out)


ACTIVITY_COLUMNS = ["application_number", "target", "section", "activity_id", "activity_name", "planned", "actual",
                    "reason_for_variance", "cumulative", "remarks", "created_by"]


def quarterly_activities(lines: DataFrame, t: Tables, activities: DataFrame | None = None) -> Result:
    """Catalogued and other activity rows, each tagged with its target table.

    ``lines``: (refid, section, label, planned, actual, reason_for_variance, cumulative, remarks,
    status, created_by).  Labels match the catalogue untrimmed and exactly.
    ``activities`` (section, label, activity_id) is a catalogue with ids of its own, whose rows go by section.
    """
    spark = lines.sparkSession
    rows = lines.filter((F.trim("status") == "1") & F.col("label").isNotNull()
                        & ~F.col("label").isin(SECTION_HEADINGS))
    rows = gate(rows, t["work_items"], "refid", "ref_id")
    rows = remap_key(rows, creator_crosswalk(t["user_map"]), "created_by", "new_created_by", "drop")
    section = F.when(F.col("label").isin(PROGRAMME_QUANTITIES), F.lit("QUANTITY")).otherwise(F.col("section"))
    rows = rows.withColumn("__sec", section)
    cat = catalogue(spark) if activities is None else activities.select(
        F.col("section").alias("__section"), F.col("label").alias("__label"), "activity_id")
    # The catalogue has a few dozen rows: broadcasting it is bounded.
    rows = rows.join(F.broadcast(cat), (F.col("__sec") == F.col("__section")) & (F.col("label") == F.col("__label")),
                     "left")
    by_section = clean.decode("__sec", SECTION_ROUTES)
    by_id = by_section if activities is not None else range_tag("activity_id", ROUTES)
    target = F.when(F.col("activity_id").isNotNull(), by_id).otherwise(by_section)
    out = map_columns(rows.withColumn("target", target).filter(F.col("target").isNotNull()), {
        "application_number": "refid", "target": "target", "section": "__sec", "activity_id": "activity_id",
        "activity_name": F.when(F.col("activity_id").isNull(), clean.clean_text("label")).otherwise(F.col("label")),
        "planned": "planned", "actual": "actual", "reason_for_variance": "reason_for_variance",
        "cumulative": "cumulative", "remarks": "remarks", "created_by": "new_created_by",
    }, order=ACTIVITY_COLUMNS)
    return Result(out)


def report_lines(small_extracts: DataFrame) -> DataFrame:
    """Line items of quarterly reports as ``quarterly_activities`` takes them."""
    return small_extract(small_extracts, "quarterly").select(
        "refid", F.col("type").alias("section"), "label", F.col("planned_act").alias("planned"),
        F.col("actual_act").alias("actual"), F.col("reason_act").alias("reason_for_variance"),
        F.col("cumulative_act").alias("cumulative"), F.col("remark_act").alias("remarks"), "status", "created_by")


def migrate_quarterly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header rows of quarterly reports, and their activity and quantity rows."""
    t = load_many(spark, source_dir, ["forms", "work_items", "user_map", "form_comments", "small_extracts"])
    catalogued = small_extract(t["small_extracts"], "activity").where("activity_id IS NOT NULL").select(
        F.col("type").alias("section"), "label", "activity_id")
    made = quarterly_activities(report_lines(t["small_extracts"]), t, catalogued)
    return with_children(quarterly_header(t).output, made.output)
