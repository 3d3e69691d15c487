"""Key/value, label-list and statement jobs against the DuckDB SQL stating their results."""

from __future__ import annotations

import pytest

from formshift.plans import fields as f
from formshift.plans import labels as lb
from formshift.plans import statements as st
from tests.compare import assert_same, duck

CASES = {
    "interest_transfer": (f.migrate_interest_transfer, f.INTEREST_TRANSFER_SQL),
    "year_end": (f.migrate_year_end_header, f.YEAR_END_HEADER_SQL),
    "site_restoration": (f.migrate_site_restoration_header, f.SITE_RESTORATION_HEADER_SQL),
    "measurement_header": (lb.migrate_measurement_header, lb.MEASUREMENT_HEADER_SQL),
    "custody_meters": (lb.migrate_custody_meters, lb.CUSTODY_METERS_SQL),
    "internal_meters": (lb.migrate_internal_meters, lb.INTERNAL_METERS_SQL),
    "flare_meters": (lb.migrate_flare_meters, lb.FLARE_METERS_SQL),
    "tank_details": (lb.migrate_tank_details, lb.TANK_DETAILS_SQL),
    "calibration_equipment": (lb.migrate_calibration_equipment, lb.CALIBRATION_EQUIPMENT_SQL),
    "inventory_header": (lb.migrate_inventory_header, lb.INVENTORY_HEADER_SQL),
    "exploration_extension": (lb.migrate_exploration_extension, lb.EXPLORATION_EXTENSION_SQL),
    "apply_damages_fields": (lb.apply_damages_fields, lb.APPLY_DAMAGES_FIELDS_SQL),
    "production_statement": (st.migrate_production_statement, st.PRODUCTION_STATEMENT_SQL),
    "production_field_details": (st.migrate_production_field_details, st.PRODUCTION_FIELD_DETAILS_SQL),
    "pricing_levies": (st.migrate_pricing_levies, st.PRICING_LEVIES_SQL),
    "pricing_sales": (st.migrate_pricing_sales, st.PRICING_SALES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_result_sql(spark, sf_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)


def test_extension_json(spark, sf_dir):
    from formshift.plans import extension as ex

    con = duck(sf_dir)
    assert_same(ex.shred_extension_json(spark, sf_dir), con, ex.SHRED_EXTENSION_JSON_SQL)
    assert_same(ex.migrate_extension_header(spark, sf_dir), con, ex.EXTENSION_HEADER_SQL)


def test_extension_accepted_plus_rejected_is_input(spark, sf_dir):
    from formshift.plans import extension as ex
    from formshift.sources.tables import load

    src = load(spark, sf_dir, "form_json")
    result = ex.shred(src)
    assert result.output.count() + result.rejects.count() == src.dropDuplicates().count()
    assert result.rejects.filter("reason = 'malformed'").count() > 0
    assert result.rejects.filter("reason LIKE 'missing keys:%'").count() > 0


def test_label_lists_scan_and_sort_the_extract_once(spark, sf_dir):
    from formshift.sources.tables import load_many

    t = load_many(spark, sf_dir, ["form_labels", "forms", "work_items"])
    lists = lb.label_lists(t, ["MOP"])
    plan = lists._jdf.queryExecution().executedPlan().toString()
    assert plan.count("form_labels.parquet") == 1
    # Read off the stored lists, every table is the same as from the extract.
    stored = {"label_lists": lists.checkpoint(), "user_map": spark.read.parquet(f"{sf_dir}/user_map.parquet")}
    for table in (lb.flare_meters, lb.tank_details, lambda t: lb.counted_meters(t, "Internal Meter")):
        apart = table({**t, "user_map": stored["user_map"]}).output
        assert table(stored).output.exceptAll(apart).count() == apart.exceptAll(table(stored).output).count() == 0
