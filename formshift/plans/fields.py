"""Header migrations that pivot key/value form rows.

The key/value extract is the largest table and holds one application with a
tenth of its rows.  Each job filters it to the keys it needs (pushed into the
Parquet scan), pivots with one grouped ``max(when(...))`` aggregate, which is
partial per partition so the large application collapses before the
shuffle, and joins the one-row-per-application result to the chosen version.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.functions import clean
from formshift.operators.joins import creator_crosswalk, gate, only_new, remap_key
from formshift.operators.reshape import pivot_fields
from formshift.operators.select import Result, current_version, header_stamp, live_rows, map_columns, split_rejects
from formshift.plans import sqlparts as q
from formshift.plans.headers import with_all_active_remarks
from formshift.plans.steps import resolve_block_ids
from formshift.sources.tables import load_many

Tables = Mapping[str, DataFrame]


def live_field_pivot(form_fields: DataFrame, fields: Mapping[str, str], convert=None, default=None) -> DataFrame:
    """Pivot the rows with status exactly '1' for the listed keys: one row per refid."""
    rows = form_fields.filter((F.col("status") == F.lit("1")) & F.col("data_id").isin(list(fields.values())))
    return pivot_fields(rows, ["refid"], fields, convert=convert, default=default).withColumnRenamed("refid", "__fr")


def _attach(df: DataFrame, pivot: DataFrame) -> DataFrame:
    return df.join(pivot, F.col("refid") == F.col("__fr"), "left").drop("__fr")


def _pivot_sql(fields: Mapping[str, str], value: str = "data_value") -> str:
    return ", ".join(f"max(CASE WHEN data_id = '{k}' THEN {value} END) AS {c}" for c, k in fields.items())


# -- participating-interest transfer -------------------------------------------------------------

TRANSFER_FIELDS = {
    "assignor": "txt_AssignorName", "assignee": "txt_AssigneeName", "interest_pct": "txt_PercentageInterest",
    "transfer_type": "ddl_TransferType", "agreement_date_text": "txt_DateOfAgreement",
    "approval_status": "ddl_Approval_Status", "fund_amount": "txt_FundAmount", "wells_count": "txt_NoOfWells",
}
TRANSFER_COLUMNS = ["application_number", "created_by", "creation_date", "block_id", *TRANSFER_FIELDS, "remarks",
                    "process_id", "is_migrated"]


def interest_transfer(t: Tables) -> Result:
    forms = t["forms"].filter(F.col("process_code") == F.lit("ATP"))
    latest = current_version(forms, live=False, columns=["block_id", "regime", "commentid"])
    v = gate(latest, t["work_items"], "refid", "ref_id")
    v = remap_key(v, creator_crosswalk(t["user_map"]), "created_by", "new_created_by", "drop")
    v = resolve_block_ids(v.withColumnRenamed("block_id", "__block_text"), t["block_map"], "__block_text", "regime")
    v = _attach(v, live_field_pivot(t["form_fields"], TRANSFER_FIELDS))
    v = with_all_active_remarks(v, t["form_comments"])
    out = map_columns(v, {"application_number": "refid", "created_by": "new_created_by",
                          "creation_date": "created_on", "block_id": "new_block_id",
                          **{c: c for c in TRANSFER_FIELDS}, "remarks": "remarks"},
                      {"process_id": (11, "int"), "is_migrated": (1, "int")}, TRANSFER_COLUMNS)
    return Result(out)


def migrate_interest_transfer(spark: SparkSession, source_dir: str) -> DataFrame:
    return interest_transfer(load_many(spark, source_dir, [
        "forms", "form_fields", "work_items", "user_map", "block_map", "form_comments"])).output


INTEREST_TRANSFER_SQL = f"""
WITH v AS (SELECT DISTINCT ON (refid) * FROM forms WHERE process_code = 'ATP'
           ORDER BY refid, seq DESC, created_on DESC, created_by DESC NULLS LAST),
f AS (SELECT refid, {_pivot_sql(TRANSFER_FIELDS)} FROM form_fields WHERE status = '1' GROUP BY refid)
SELECT v.refid AS application_number, u.user_id AS created_by, v.created_on AS creation_date, b.block_id,
       {', '.join('f.' + c for c in TRANSFER_FIELDS)}, c.comment_data AS remarks, 11 AS process_id, 1 AS is_migrated
FROM v
JOIN {q.CREATORS_MIGRATED} u ON u.migrated_user_id = v.created_by
LEFT JOIN block_map b ON regexp_full_match(trim(v.block_id), '[0-9]+')
     AND TRY_CAST(trim(v.block_id) AS DECIMAL(38,0)) = b.migrated_block_id AND b.regime = v.regime
LEFT JOIN f ON f.refid = v.refid
LEFT JOIN form_comments c ON c.comment_id = v.commentid AND c.is_active = '1'
WHERE v.refid IN (SELECT ref_id FROM work_items)
"""

# -- year-end accounts ---------------------------------------------------------------------------

YEAR_END_FIELDS = {"audit_qualified": "ddl_AuditQualified", "reserve_audit": "ddl_ReserveAudit",
                   "accounts_adopted": "ddl_AccountsAdopted", "declaration": "ddl_Declaration"}
YEAR_END_COLUMNS = ["application_number", "created_by", "creation_date", *YEAR_END_FIELDS, "remarks", "process_id",
                    "current_status", "is_active", "is_migrated"]


def greatest_active_comment(form_comments: DataFrame) -> DataFrame:
    """Greatest active comment text per thread: ``(__cid, remarks)``."""
    return (form_comments.filter(F.col("is_active") == F.lit("1"))
            .groupBy(F.col("comment_id").alias("__cid")).agg(F.max("comment_data").alias("remarks")))


def year_end_header(t: Tables) -> Result:
    v = gate(current_version(t["forms"], ["EOY"], columns=["commentid"]), t["work_items"], "refid", "ref_id")
    v = remap_key(v, creator_crosswalk(t["user_map"], migrated_only=False), "created_by", "new_created_by", "drop")
    v = _attach(v, live_field_pivot(t["form_fields"], YEAR_END_FIELDS, convert=clean.to_tristate))
    v = v.join(greatest_active_comment(t["form_comments"]), F.col("commentid") == F.col("__cid"), "left")
    out = map_columns(v, {"application_number": "refid", "created_by": "new_created_by",
                          "creation_date": "created_on",
                          **{c: F.coalesce(F.col(c), F.lit(0)) for c in YEAR_END_FIELDS}, "remarks": "remarks"},
                      header_stamp(8), YEAR_END_COLUMNS)
    return Result(out)


def migrate_year_end_header(spark: SparkSession, source_dir: str) -> DataFrame:
    return year_end_header(load_many(spark, source_dir, [
        "forms", "form_fields", "work_items", "user_map", "form_comments"])).output


_TRISTATE_SQL = "CASE upper(trim(data_value)) WHEN 'YES' THEN 1 WHEN 'NO' THEN 0 WHEN 'NA' THEN 2 END"

YEAR_END_HEADER_SQL = f"""
WITH f AS (SELECT refid, {_pivot_sql(YEAR_END_FIELDS, _TRISTATE_SQL)} FROM form_fields WHERE status = '1' GROUP BY refid),
c AS (SELECT comment_id, max(comment_data) AS remarks FROM form_comments WHERE is_active = '1' GROUP BY comment_id)
SELECT v.refid AS application_number, u.user_id AS created_by, v.created_on AS creation_date,
       {', '.join(f'coalesce(f.{c}, 0) AS {c}' for c in YEAR_END_FIELDS)}, c.remarks,
       8 AS process_id, 'DRAFT' AS current_status, 1 AS is_active, 1 AS is_migrated
FROM {q.latest_live(['EOY'])} v
JOIN {q.CREATORS_ANY} u ON u.migrated_user_id = v.created_by
LEFT JOIN f ON f.refid = v.refid
LEFT JOIN c ON c.comment_id = v.commentid
WHERE v.refid IN (SELECT ref_id FROM work_items)
"""

# -- site restoration ----------------------------------------------------------------------------

SITE_FIELDS = {"relinquished_text": "txt_RelinquishedArea", "retained_text": "txt_RetainedArea",
               "fund_text": "ddl_SiteRestorationFund"}
SITE_COLUMNS = ["application_number", "created_by", "creation_date", "relinquished_area", "retained_area",
                "fund_created", "remarks", "process_id", "current_status", "is_active", "is_migrated"]


def strict_decimal_problem(c: str):
    """Text that is neither NULL, '' nor (space-trimmed) a plain number: a strict cast would fail."""
    v = F.col(c)
    return v.isNotNull() & (v != F.lit("")) & ~clean.is_plain_number(F.trim(v))


def site_restoration_header(t: Tables, loaded: DataFrame | None = None) -> Result:
    v = gate(current_version(t["forms"], ["SRP"], columns=["commentid"]), t["work_items"], "refid", "ref_id")
    if loaded is not None:
        v = only_new(v, loaded, "refid", "application_number")
    v = remap_key(v, creator_crosswalk(t["user_map"], migrated_only=False), "created_by", "new_created_by", "drop")
    v = _attach(v, live_field_pivot(t["form_fields"], SITE_FIELDS))
    checked = split_rejects(v, {"bad_relinquished_area": strict_decimal_problem("relinquished_text"),
                                "bad_retained_area": strict_decimal_problem("retained_text")}, ["refid"])
    v = with_all_active_remarks(checked.output, t["form_comments"])
    out = map_columns(v, {"application_number": "refid", "created_by": "new_created_by",
                          "creation_date": "created_on",
                          "relinquished_area": clean.to_decimal("relinquished_text", 30, 2),
                          "retained_area": clean.to_decimal("retained_text", 30, 2),
                          "fund_created": clean.canonicalize_yes_no("fund_text"), "remarks": "remarks"},
                      header_stamp(24), SITE_COLUMNS)
    return Result(out, checked.rejects)


RELINQUISHED_COLUMNS = ["application_number", "field_name", "date_of_relinquishment", "is_active", "is_migrated"]


def relinquished_fields(t: Tables) -> Result:
    """Live relinquished fields of site-restoration plans.

    ``relinquished_fields``: (refid, field_name, date_relinquishment, status, is_active), all text.
    """
    rows = live_rows(t["relinquished_fields"], {"status": "1", "is_active": "1"})
    bad = clean.strip_ws("date_relinquishment") != F.lit("")
    checked = split_rejects(rows, {"bad_date": bad & clean.parse_date("date_relinquishment").isNull()},
                            ["refid", "field_name"])
    out = map_columns(checked.output, {"application_number": "refid", "field_name": "field_name",
                                       "date_of_relinquishment": clean.parse_date("date_relinquishment")},
                      {"is_active": (1, "int"), "is_migrated": (1, "int")}, RELINQUISHED_COLUMNS)
    return Result(out, checked.rejects)


def migrate_site_restoration_header(spark: SparkSession, source_dir: str) -> DataFrame:
    return site_restoration_header(load_many(spark, source_dir, [
        "forms", "form_fields", "work_items", "user_map", "form_comments"])).output


def _strict_bad_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND {x} <> '' AND NOT {q.plain_number(f'trim({x})')})"


SITE_RESTORATION_HEADER_SQL = f"""
WITH f AS (SELECT refid, {_pivot_sql(SITE_FIELDS)} FROM form_fields WHERE status = '1' GROUP BY refid)
SELECT v.refid AS application_number, u.user_id AS created_by, v.created_on AS creation_date,
       {q.to_decimal('f.relinquished_text', 30, 2)} AS relinquished_area,
       {q.to_decimal('f.retained_text', 30, 2)} AS retained_area,
       CASE upper(trim(f.fund_text)) WHEN 'YES' THEN 'Yes' WHEN 'NO' THEN 'No' WHEN 'NA' THEN 'NA' END AS fund_created,
       c.comment_data AS remarks, 24 AS process_id, 'DRAFT' AS current_status, 1 AS is_active, 1 AS is_migrated
FROM {q.latest_live(['SRP'])} v
JOIN {q.CREATORS_ANY} u ON u.migrated_user_id = v.created_by
LEFT JOIN f ON f.refid = v.refid
LEFT JOIN form_comments c ON c.comment_id = v.commentid AND c.is_active = '1'
WHERE v.refid IN (SELECT ref_id FROM work_items)
  AND NOT coalesce({_strict_bad_sql('f.relinquished_text')}, FALSE)
  AND NOT coalesce({_strict_bad_sql('f.retained_text')}, FALSE)
"""
