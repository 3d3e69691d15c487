"""Migrations of positional label lists (measurement, calibration, inventory, damages).

A label list is ``(refid, num_seq, label_text, label_value, ...)`` where a
repeated group (a meter, a tank) is defined by its position after an anchor
row.  ``label_lists`` adds to each row what stands around it, all in one pass
over the extract, and the tables of meters, tanks and equipment are read off that.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.functions import clean
from formshift.operators.joins import creator_crosswalk, gate, remap_key, update_by_key
from formshift.operators.positions import all_anchors, first_position, greatest_near, lowest_value
from formshift.operators.reshape import pivot_last
from formshift.operators.select import Result, current_version, header_stamp, map_columns, split_rejects
from formshift.plans import sqlparts as q
from formshift.plans.headers import damages_header
from formshift.sources.tables import load_many

Tables = Mapping[str, DataFrame]


def labels_in_scope(t: Tables, codes: Sequence[str]) -> DataFrame:
    """Label rows of applications that have a forms row of ``codes`` and are registered."""
    apps = t["forms"].filter(F.col("process_code").isin(list(codes))).select("refid")
    apps = gate(apps, t["work_items"], "refid", "ref_id").distinct()
    return t["form_labels"].join(apps, "refid", "left_semi")


def greatest_by_label(df: DataFrame, key: Sequence[str | Column], fields: Mapping[str, str],
                      extra: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the greatest ``label_value`` of each listed label text."""
    aggs = [F.max(F.when(F.col("label_text") == F.lit(lbl), F.col("label_value"))).alias(out)
            for out, lbl in fields.items()]
    return df.groupBy(*key).agg(*aggs, *extra)


def _in_scope_sql(codes: Sequence[str]) -> str:
    codes_sql = ", ".join(f"'{c}'" for c in codes)
    return (f"(SELECT * FROM form_labels WHERE refid IN (SELECT refid FROM forms WHERE process_code IN ({codes_sql})) "
            f"AND refid IN (SELECT ref_id FROM work_items))")


def _greatest_sql(fields: Mapping[str, str], alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return ", ".join(f"max(CASE WHEN {p}label_text = '{lbl}' THEN {p}label_value END) AS {out}"
                     for out, lbl in fields.items())


# -- measurement header ------------------------------------------------------------------------

MEASUREMENT_FIELDS = {"contractor_name": "Name of Contractor", "block_name": "Name of Block",
                      "field_name": "Field name", "period_from_text": "Period from", "period_to_text": "Period to"}
MEASUREMENT_COLUMNS = ["application_number", "created_by", "creation_date", *MEASUREMENT_FIELDS, "process_id",
                       "current_status", "is_active", "is_migrated"]


def measurement_header(t: Tables) -> Result:
    labels = labels_in_scope(t, ["MOP"])
    h = greatest_by_label(labels, ["refid"], MEASUREMENT_FIELDS,
                          [F.max("created_on").alias("__created_on"), F.max("created_by").alias("__creator")])
    h = remap_key(h, creator_crosswalk(t["user_map"]), "__creator", "new_created_by", "drop")
    out = map_columns(h, {"application_number": "refid", "created_by": "new_created_by",
                          "creation_date": "__created_on", **{c: c for c in MEASUREMENT_FIELDS}},
                      header_stamp(25), MEASUREMENT_COLUMNS)
    return Result(out)


def migrate_measurement_header(spark: SparkSession, source_dir: str) -> DataFrame:
    return measurement_header(load_many(spark, source_dir, ["form_labels", "forms", "work_items", "user_map"])).output


MEASUREMENT_HEADER_SQL = f"""
SELECT l.refid AS application_number, u.user_id AS created_by, l.creation_date,
       {', '.join('l.' + c for c in MEASUREMENT_FIELDS)},
       25 AS process_id, 'DRAFT' AS current_status, 1 AS is_active, 1 AS is_migrated
FROM (SELECT refid, {_greatest_sql(MEASUREMENT_FIELDS)}, max(created_on) AS creation_date, max(created_by) AS creator
      FROM {_in_scope_sql(['MOP'])} GROUP BY refid) l
JOIN {q.CREATORS_MIGRATED} u ON u.migrated_user_id = l.creator
"""

# -- meters counted after an anchor ------------------------------------------------------------

METER_FIELDS = {"meter_type": "Type of meter", "make": "Make", "size": "Size", "meter_range": "Range",
                "percentage_error": "Percentage error"}
METER_COLUMNS = ["application_number", "anchor_seq", "meter_no", "created_by", *METER_FIELDS, "standby", "is_migrated"]
METER_STRIDE = 6
STANDBY_PREFIX = "Stand by meter availability"


COUNTED_ANCHORS = ("Custody Transfer Meter", "Internal Meter")
FLARE_SPAN = 5


def _labelled(label: str) -> Column:
    return F.when(F.col("label_text") == F.lit(label), F.col("label_value"))


def _near(label: str, first: int, last: int | None = None) -> Column:
    return greatest_near(_labelled(label), "refid", "num_seq", first, last)


def label_lists(t: Tables, codes: Sequence[str]) -> DataFrame:
    """Label rows in scope with what stands around each; columns that a caller doesn't use cost nothing.

    ``count_text``, ``agency`` and ``date_text`` come from fixed places behind the row, ``after`` from the five rows
    behind it.  ``anchors`` (all counted, switched-on meter anchors), ``standby`` and ``first_tank`` are the list's.
    """
    if "label_lists" in t:
        return t["label_lists"]
    rows = labels_in_scope(t, codes).withColumns({
        "count_text": _near("Number of meters", 1), "agency": _near("Calibration agency", 1),
        "date_text": _near("Date of calibration", 2),
        "after": F.struct(*(_near(label, 1, FLARE_SPAN).alias(out) for out, label in METER_FIELDS.items()))})
    meters = clean.to_int_if_digits("count_text", strip=True)
    counted = F.col("label_text").isin(*COUNTED_ANCHORS) & (F.col("label_value") == "1") & meters.isNotNull()
    anchor = F.struct(F.col("label_text").alias("kind"), F.col("num_seq").alias("anchor_seq"), meters.alias("meters"))
    return rows.withColumns({
        "anchors": all_anchors(anchor, counted, "refid"),
        "standby": lowest_value(F.col("label_text").startswith(STANDBY_PREFIX), "refid", "num_seq", "label_value"),
        "first_tank": first_position(F.col("label_text") == "Tank Details", "refid", "num_seq")})


def switched_on(lists: DataFrame, anchor: str, *columns: str) -> DataFrame:
    """Anchor rows with value '1' as refid, anchor_seq and ``columns``, repeats removed."""
    return (lists.filter((F.col("label_text") == F.lit(anchor)) & (F.col("label_value") == F.lit("1")))
            .select("refid", F.col("num_seq").alias("anchor_seq"), *columns).distinct())


def counted_meters(t: Tables, anchor: str) -> Result:
    """Meters after each switched-on ``anchor``: a count at anchor+1, six rows per meter.

    Anchors whose count is missing or not an integer are rejected.  A meter row
    belongs to every anchor whose count reaches it (anchor+2 .. anchor+1+6n).
    """
    lists = label_lists(t, ["MOP"])
    meters = clean.to_int_if_digits("count_text", strip=True)
    checked = split_rejects(switched_on(lists, anchor, "count_text"),
                            {"missing_count": F.col("count_text").isNull(),
                             "count_not_integer": F.col("count_text").isNotNull() & meters.isNull()},
                            ["refid", "anchor_seq"])
    reached = F.filter("anchors", lambda a: (a["kind"] == F.lit(anchor)) & F.col("num_seq").between(
        a["anchor_seq"] + 2, a["anchor_seq"] + 1 + a["meters"].cast("bigint") * METER_STRIDE))
    rows = (lists.filter(F.col("label_text").isin(list(METER_FIELDS.values())))
            .withColumn("anchor", F.explode(reached)).withColumn("anchor_seq", F.col("anchor.anchor_seq"))
            .withColumn("meter_no", F.expr(f"(num_seq - anchor_seq - 2) div {METER_STRIDE}").cast("int") + 1))
    rows = remap_key(rows, creator_crosswalk(t["user_map"]), "created_by", "new_created_by", "null")
    grouped = greatest_by_label(rows, ["refid", "anchor_seq", "meter_no", "new_created_by"], METER_FIELDS,
                                [F.max("standby").alias("standby")])
    out = map_columns(grouped, {
        "application_number": "refid", "anchor_seq": "anchor_seq", "meter_no": "meter_no",
        "created_by": "new_created_by", **{c: c for c in METER_FIELDS},
        "standby": F.when(F.col("standby") == F.lit("1"), F.lit("Yes")).otherwise(F.lit("No")),
    }, {"is_migrated": (1, "int")}, METER_COLUMNS)
    return Result(out, checked.rejects)


def migrate_custody_meters(spark: SparkSession, source_dir: str) -> DataFrame:
    return counted_meters(load_many(spark, source_dir, ["form_labels", "forms", "work_items", "user_map"]),
                          "Custody Transfer Meter").output


def migrate_internal_meters(spark: SparkSession, source_dir: str) -> DataFrame:
    return counted_meters(load_many(spark, source_dir, ["form_labels", "forms", "work_items", "user_map"]),
                          "Internal Meter").output


def _meters_sql(anchor: str) -> str:
    return f"""
WITH l AS {_in_scope_sql(['MOP'])},
a AS (SELECT DISTINCT refid, num_seq AS anchor_seq FROM l WHERE label_text = '{anchor}' AND label_value = '1'),
c AS (SELECT a.refid, a.anchor_seq,
             (SELECT max(x.label_value) FROM l x WHERE x.refid = a.refid AND x.num_seq = a.anchor_seq + 1
                AND x.label_text = 'Number of meters') AS count_text FROM a),
n AS (SELECT refid, anchor_seq, CAST(trim(count_text) AS INTEGER) AS meters FROM c
      WHERE regexp_full_match(trim(count_text), '[0-9]+') AND TRY_CAST(trim(count_text) AS INTEGER) IS NOT NULL),
s AS (SELECT DISTINCT ON (refid) refid, label_value AS standby FROM l
      WHERE starts_with(label_text, '{STANDBY_PREFIX}') ORDER BY refid, num_seq, label_value NULLS FIRST)
SELECT m.refid AS application_number, m.anchor_seq,
       CAST((m.num_seq - (m.anchor_seq + 2)) // {METER_STRIDE} + 1 AS INTEGER) AS meter_no, u.user_id AS created_by,
       {_greatest_sql(METER_FIELDS, 'm')},
       CASE WHEN any_value(s.standby) = '1' THEN 'Yes' ELSE 'No' END AS standby, 1 AS is_migrated
FROM (SELECT n.anchor_seq, x.* FROM n JOIN l x ON x.refid = n.refid
        AND x.num_seq BETWEEN n.anchor_seq + 2 AND n.anchor_seq + 1 + n.meters * {METER_STRIDE}
        AND x.label_text IN {tuple(METER_FIELDS.values())}) m
LEFT JOIN {q.CREATORS_MIGRATED} u ON u.migrated_user_id = m.created_by
LEFT JOIN s ON s.refid = m.refid
GROUP BY m.refid, m.anchor_seq, 3, u.user_id
"""


CUSTODY_METERS_SQL = _meters_sql("Custody Transfer Meter")
INTERNAL_METERS_SQL = _meters_sql("Internal Meter")

# -- flare meters: five rows after each anchor ------------------------------------------------

FLARE_COLUMNS = ["application_number", "anchor_seq", *METER_FIELDS, "is_migrated"]


def flare_meters(t: Tables) -> Result:
    anchors = switched_on(label_lists(t, ["MOP"]), "Flare Meter", "after")
    out = map_columns(anchors, {"application_number": "refid", "anchor_seq": "anchor_seq",
                                **{c: f"after.{c}" for c in METER_FIELDS}}, {"is_migrated": (1, "int")}, FLARE_COLUMNS)
    return Result(out)


def migrate_flare_meters(spark: SparkSession, source_dir: str) -> DataFrame:
    return flare_meters(load_many(spark, source_dir, ["form_labels", "forms", "work_items"])).output


FLARE_METERS_SQL = f"""
WITH l AS {_in_scope_sql(['MOP'])},
a AS (SELECT DISTINCT refid, num_seq AS anchor_seq FROM l WHERE label_text = 'Flare Meter' AND label_value = '1')
SELECT a.refid AS application_number, a.anchor_seq, {_greatest_sql(METER_FIELDS, 'x')}, 1 AS is_migrated
FROM a LEFT JOIN l x ON x.refid = a.refid AND x.num_seq BETWEEN a.anchor_seq + 1 AND a.anchor_seq + {FLARE_SPAN}
GROUP BY a.refid, a.anchor_seq
"""

# -- tanks in five-position buckets ------------------------------------------------------------

TANK_FIELDS = {"tank_number": "Tank number", "tank_capacity": "Tank capacity", "tank_type": "Tank type",
               "calibration_date_text": "Calibration date"}
TANK_COLUMNS = ["application_number", "tank_no", *TANK_FIELDS, "is_migrated"]
TANK_BUCKET = 5


def tank_rows(t: Tables) -> DataFrame:
    """Tank label rows with their bucket: ``(refid, tank_no, label_text, label_value)``.

    Buckets count from the list's first 'Tank Details'; without one, all tank rows are in a NULL bucket.
    """
    rows = label_lists(t, ["MOP"]).filter(F.col("label_text").isin(list(TANK_FIELDS.values())))
    bucket = F.expr(f"(num_seq - first_tank) div {TANK_BUCKET}").cast("int")
    return rows.select("refid", bucket.alias("tank_no"), "label_text", "label_value")


def tank_details(t: Tables) -> Result:
    grouped = greatest_by_label(tank_rows(t), ["refid", "tank_no"], TANK_FIELDS)
    out = map_columns(grouped, {"application_number": "refid", "tank_no": "tank_no", **{c: c for c in TANK_FIELDS}},
                      {"is_migrated": (1, "int")}, TANK_COLUMNS)
    return Result(out.orderBy("application_number", F.col("tank_no").asc_nulls_last()))


def migrate_tank_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return tank_details(load_many(spark, source_dir, ["form_labels", "forms", "work_items"])).output


TANK_DETAILS_SQL = f"""
WITH l AS {_in_scope_sql(['MOP'])},
a AS (SELECT refid, min(num_seq) AS anchor FROM l WHERE label_text = 'Tank Details' GROUP BY refid)
SELECT x.refid AS application_number, CAST(trunc((x.num_seq - a.anchor) / {TANK_BUCKET}) AS INTEGER) AS tank_no,
       {_greatest_sql(TANK_FIELDS, 'x')}, 1 AS is_migrated
FROM l x LEFT JOIN a ON a.refid = x.refid
WHERE x.label_text IN {tuple(TANK_FIELDS.values())}
GROUP BY 1, 2
"""

# -- calibration equipment ---------------------------------------------------------------------

EQUIPMENT_COLUMNS = ["application_number", "anchor_seq", "agency", "calibration_date", "is_migrated"]


def calibration_equipment(t: Tables) -> Result:
    rows = (label_lists(t, ["CFM", "MOP"]).filter(F.col("label_text") == F.lit("Meter calibration"))
            .select("refid", F.col("num_seq").alias("anchor_seq"), "agency", "date_text").distinct())
    out = map_columns(rows, {"application_number": "refid", "anchor_seq": "anchor_seq", "agency": "agency",
                             "calibration_date": clean.parse_date("date_text")},
                      {"is_migrated": (1, "int")}, EQUIPMENT_COLUMNS)
    return Result(out)


def migrate_calibration_equipment(spark: SparkSession, source_dir: str) -> DataFrame:
    return calibration_equipment(load_many(spark, source_dir, ["form_labels", "forms", "work_items"])).output


CALIBRATION_EQUIPMENT_SQL = f"""
WITH l AS {_in_scope_sql(['CFM', 'MOP'])},
a AS (SELECT DISTINCT refid, num_seq AS anchor_seq FROM l WHERE label_text = 'Meter calibration')
SELECT a.refid AS application_number, a.anchor_seq,
       (SELECT max(x.label_value) FROM l x WHERE x.refid = a.refid AND x.num_seq = a.anchor_seq + 1
          AND x.label_text = 'Calibration agency') AS agency,
       {q.parse_date('''(SELECT max(x.label_value) FROM l x WHERE x.refid = a.refid AND x.num_seq = a.anchor_seq + 2
          AND x.label_text = 'Date of calibration')''')} AS calibration_date,
       1 AS is_migrated
FROM a
"""

# -- last value wins: inventory, exploration extension, damages ---------------------------------

INVENTORY_FIELDS = {"contractor_name": "1", "block_name": "2", "field_name": "3", "period_from": "4",
                    "period_to": "5"}
INVENTORY_COLUMNS = ["application_number", "created_by", "creation_date", "contractor_name", "block_name",
                     "field_name", "period_from", "period_to", "process_id", "is_migrated"]


def label_order() -> list[Column]:
    """List order of label rows: position, ties by value (NULL first)."""
    return [F.col("num_seq"), F.col("label_value")]


def inventory_header(t: Tables) -> Result:
    labels = labels_in_scope(t, ["INV"])
    last = pivot_last(labels, ["refid"], INVENTORY_FIELDS, "label_no", "label_value", label_order())
    first = labels.groupBy(F.col("refid").alias("__fr")).agg(
        F.min_by(F.struct("created_by", "created_on"), F.struct(*label_order())).alias("__first"))
    h = last.join(first, F.col("refid") == F.col("__fr")).withColumns(
        {"__creator": F.col("__first.created_by"), "__created_on": F.col("__first.created_on")})
    h = remap_key(h, creator_crosswalk(t["user_map"]), "__creator", "new_created_by", "drop")
    out = map_columns(h, {
        "application_number": "refid", "created_by": "new_created_by", "creation_date": "__created_on",
        "contractor_name": "contractor_name", "block_name": "block_name", "field_name": "field_name",
        "period_from": clean.parse_date("period_from", clean.DATE_FORMATS_SHORT),
        "period_to": clean.parse_date("period_to", clean.DATE_FORMATS_SHORT),
    }, {"process_id": (17, "int"), "is_migrated": (1, "int")}, INVENTORY_COLUMNS)
    return Result(out)


def migrate_inventory_header(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory_header(load_many(spark, source_dir, ["form_labels", "forms", "work_items", "user_map"])).output


def _last_sql(match_col: str, fields: Mapping[str, str], source: str) -> str:
    parts = []
    for out, m in fields.items():
        parts.append(f"(SELECT x.label_value FROM {source} x WHERE x.refid = r.refid AND x.{match_col} = '{m}' "
                     f"ORDER BY x.num_seq DESC, x.label_value DESC NULLS LAST LIMIT 1) AS {out}")
    return ", ".join(parts)


INVENTORY_HEADER_SQL = f"""
WITH l AS {_in_scope_sql(['INV'])},
r AS (SELECT DISTINCT ON (refid) refid, created_by, created_on FROM l ORDER BY refid, num_seq, label_value NULLS FIRST),
p AS (SELECT r.*, {_last_sql('label_no', INVENTORY_FIELDS, 'l')} FROM r)
SELECT p.refid AS application_number, u.user_id AS created_by, p.created_on AS creation_date,
       p.contractor_name, p.block_name, p.field_name,
       {q.parse_date('p.period_from', q.SHORT_FORMATS)} AS period_from,
       {q.parse_date('p.period_to', q.SHORT_FORMATS)} AS period_to, 17 AS process_id, 1 AS is_migrated
FROM p JOIN {q.CREATORS_MIGRATED} u ON u.migrated_user_id = p.created_by
"""

PERIOD_FIELDS = {"period_from_text": "Period from", "period_to_text": "Period to"}
EXPLORATION_COLUMNS = ["application_number", "created_by", "creation_date", "ocr_available", "period_from",
                       "period_to", "process_id", "current_status", "is_active", "is_migrated"]


def exploration_extension(t: Tables) -> Result:
    v = gate(current_version(t["forms"], ["EXP"], columns=["ocr_avaiable"]), t["work_items"], "refid", "ref_id")
    v = remap_key(v, creator_crosswalk(t["user_map"]), "created_by", "new_created_by", "drop")
    periods = pivot_last(t["form_labels"].filter(F.col("label_text").isin(list(PERIOD_FIELDS.values()))),
                         ["refid"], PERIOD_FIELDS, "label_text", "label_value", label_order())
    v = v.join(periods.withColumnRenamed("refid", "__pr"), F.col("refid") == F.col("__pr"), "left")
    out = map_columns(v, {
        "application_number": "refid", "created_by": "new_created_by", "creation_date": "created_on",
        "ocr_available": clean.to_flag("ocr_avaiable", "yes", whitespace=True),
        "period_from": clean.parse_date("period_from_text"), "period_to": clean.parse_date("period_to_text"),
    }, header_stamp(31), EXPLORATION_COLUMNS)
    return Result(out)


def migrate_exploration_extension(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration_extension(load_many(spark, source_dir, ["forms", "form_labels", "work_items", "user_map"])).output


EXPLORATION_EXTENSION_SQL = f"""
WITH r AS (SELECT v.* FROM {q.latest_live(['EXP'])} v WHERE v.refid IN (SELECT ref_id FROM work_items)),
p AS (SELECT r.*, {_last_sql('label_text', PERIOD_FIELDS, 'form_labels')} FROM r)
SELECT p.refid AS application_number, u.user_id AS created_by, p.created_on AS creation_date,
       CASE WHEN upper({q.strip_ws('p.ocr_avaiable')}) = 'YES' THEN 1 ELSE 0 END AS ocr_available,
       {q.parse_date('p.period_from_text')} AS period_from, {q.parse_date('p.period_to_text')} AS period_to,
       31 AS process_id, 'DRAFT' AS current_status, 1 AS is_active, 1 AS is_migrated
FROM p JOIN {q.CREATORS_MIGRATED} u ON u.migrated_user_id = p.created_by
"""

DAMAGES_FIELDS = {"__from": "Period from", "__to": "Period to", "__penalty": "Item 3"}


def damages_fields(t: Tables) -> Result:
    target = damages_header(t).output
    labels = t["form_labels"].filter(F.col("label_text").isin(list(DAMAGES_FIELDS.values())))
    changes = pivot_last(labels, ["refid"], DAMAGES_FIELDS, "label_text", "label_value", label_order())
    changes = changes.select(F.col("refid").alias("__cr"), *DAMAGES_FIELDS)
    out = update_by_key(target, changes, "application_number", "__cr", {
        "period_from": clean.parse_date("__from", clean.DATE_FORMATS_SHORT),
        "period_to": clean.parse_date("__to", clean.DATE_FORMATS_SHORT),
        "penalty_amount": clean.to_decimal("__penalty", 30, 2),
    })
    return Result(out)


def apply_damages_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return damages_fields(load_many(spark, source_dir, ["forms", "user_map", "form_labels"])).output


APPLY_DAMAGES_FIELDS_SQL = f"""
WITH h AS ({q.latest_live(['LQD'], extra="trim(is_active) = '1'")}),
t AS (SELECT h.refid, u.user_id, h.created_on, h.blockname, h.contractname FROM h
      JOIN {q.CREATORS_MIGRATED} u ON u.migrated_user_id = h.created_by),
c AS (SELECT r.refid, {_last_sql('label_text', DAMAGES_FIELDS, 'form_labels').replace(' AS __', ' AS c_')}
      FROM (SELECT DISTINCT refid FROM form_labels WHERE label_text IN {tuple(DAMAGES_FIELDS.values())}) r)
SELECT t.refid AS application_number, t.user_id AS created_by, t.created_on AS creation_date,
       t.blockname AS block_name, t.contractname AS contract_name,
       {q.to_decimal('c.c_penalty', 30, 2)} AS penalty_amount,
       {q.parse_date('c.c_from', q.SHORT_FORMATS)} AS period_from,
       {q.parse_date('c.c_to', q.SHORT_FORMATS)} AS period_to,
       32 AS process_id, 'DRAFT' AS current_status, 1 AS is_active, 1 AS is_migrated
FROM t LEFT JOIN c ON c.refid = t.refid
"""
