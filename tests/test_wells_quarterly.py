"""Well-family unpivot and quarterly routing on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from formshift.plans import quarterly, wells


def test_families_keep_course_one_or_two_and_reject_bad_depths(spark):
    cols = ["wel_loc_cha_deep_id", "well_type", "well_no", "ocr_avail", "ocr_unavail_text"]
    fam = [c for f in wells.WELL_FAMILIES.values() for c in f.values()]
    base = dict.fromkeys(cols + fam)
    # Made up for the test: application numbers, wells and depths are invented.
    row1 = {**base, "wel_loc_cha_deep_id": "WLC/1", "well_type": "1", "well_no": "W-1", "ocr_avail": "1",
            "rew_course_type": "1", "rew_target_depth": "12.345", "rew_intended_depth": "",
            "chan_course_type": "2", "chan_target_depth": "7", "deep_course_type": "3"}
    row2 = {**base, "wel_loc_cha_deep_id": "WLC/2", "well_type": "9", "well_no": "W-2",
            "rew_course_type": "2", "rew_target_depth": "nil"}
    df = spark.createDataFrame([tuple(r[c] for c in base) for r in (row1, row2)],
                               ", ".join(f"{c} string" for c in base))
    result = wells.well_tasks(df)
    got = {(r.application_number, r.task_type): r for r in result.output.collect()}
    assert set(got) == {("WLC/1", "Review"), ("WLC/1", "Change")}
    assert str(got[("WLC/1", "Review")].target_well_depth) == "12.35"
    assert got[("WLC/1", "Review")].intended_well_depth is None
    assert got[("WLC/1", "Change")].well_course == "Inclined" and got[("WLC/1", "Review")].well_type == "Exploratory"
    assert [r.wel_loc_cha_deep_id for r in result.rejects.collect()] == ["WLC/2"]


def test_catalogue_ids_run_from_one_to_thirty_eight():
    rows = quarterly.catalogue_rows()
    assert [r[2] for r in rows] == list(range(1, 39))
    assert rows[17] == ("PRODUCTION", "Work_Over_Operations", 18)
    assert rows[-1] == ("QUANTITY", "Condensate", 38)


def test_wells_of_the_extracts(spark, sf_dir):
    rows = wells.migrate_well_location(spark, sf_dir)
    headers, tasks = rows.filter("row_kind = 'header'"), rows.filter("row_kind = 'child'")
    assert headers.count() > 0 and tasks.join(headers, "application_number", "left_anti").count() == 0
    assert {r.task_type for r in tasks.select("task_type").distinct().collect()} == {"Review", "Change", "Deepening"}
    assert tasks.filter(~F.col("well_course").isin("Vertical", "Inclined")).count() == 0


def test_quarterly_rows_of_the_extracts(spark, sf_dir):
    rows = quarterly.migrate_quarterly_report(spark, sf_dir)
    headers, acts = rows.filter("row_kind = 'header'"), rows.filter("row_kind = 'child'")
    assert headers.count() > 0 and acts.join(headers, "application_number", "left_anti").count() == 0
    assert {r.target for r in acts.select("target").distinct().collect()} == {
        "exploration", "production", "development", "quantity"}
    # Ids come from the catalogue, in which each belongs to one section; other labels get a readable name.
    listed = spark.read.parquet(f"{sf_dir}/small_extracts.parquet").where("extract = 'activity'").select(
        F.lower("type").alias("target"), "activity_id")
    assert acts.where("activity_id IS NOT NULL").join(listed, ["target", "activity_id"], "left_anti").count() == 0
    assert acts.where("activity_id IS NOT NULL").count() > 0
    assert acts.filter(F.col("activity_id").isNull() & F.col("activity_name").contains("_")).count() == 0
