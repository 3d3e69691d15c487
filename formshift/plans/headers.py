"""Header migrations of wide legacy forms.

Each job picks one version per application (``current_version``), gates it
on the work-item registry (semi-join, so repeated registry rows never
multiply), remaps the creator through the user crosswalk under the job's
policy, attaches one remark and stamps the target constants.  The jobs are
pure ``tables -> Result`` functions; the ``migrate_*`` runners load the
extracts from a folder and return the header DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.functions import clean
from formshift.operators.joins import creator_crosswalk, gate, remap_key, skew_join
from formshift.operators.reshape import pivot_fields
from formshift.operators.select import Result, current_version, header_stamp, live_rows, map_columns, split_rejects
from formshift.plans import sqlparts as q
from formshift.sources.tables import load_many

Tables = Mapping[str, DataFrame]


def first_active_comments(form_comments: DataFrame) -> DataFrame:
    """Lowest-id active comment per thread: ``(comment_id, id, comment_data, created_on, active_count)``."""
    active = form_comments.filter(F.col("is_active") == F.lit("1"))
    row = F.struct("id", "comment_data", "created_on")
    return (active.groupBy("comment_id")
            .agg(F.min_by(row, F.col("id")).alias("r"), F.count(F.lit(1)).cast("int").alias("active_count"))
            .select("comment_id", "r.id", "r.comment_data", "r.created_on", "active_count"))


def with_remark(df: DataFrame, form_comments: DataFrame) -> DataFrame:
    """Attach ``remarks`` from the first active comment of the form's thread."""
    c = first_active_comments(form_comments).select(
        F.col("comment_id").alias("__cid"), F.col("comment_data").alias("remarks"))
    return df.join(c, F.col("commentid") == F.col("__cid"), "left").drop("__cid")


def with_all_active_remarks(df: DataFrame, form_comments: DataFrame, active_only: bool = True) -> DataFrame:
    """One row per matching comment (a form with none keeps one row with NULL remarks).

    A comment thread holding very many rows is spread over several tasks
    (``skew_join``), since it sits on the side of the left join that
    adaptive execution cannot split.
    """
    c = form_comments
    if active_only:
        c = c.filter(F.col("is_active") == F.lit("1"))
    c = c.select(F.col("comment_id").alias("__cid"), F.col("comment_data").alias("remarks"))
    return skew_join(df, c, "commentid", "__cid", "left").drop("__cid")


def _gated_version(t: Tables, code: str, columns: Sequence[str], earliest: bool = False) -> DataFrame:
    v = current_version(t["forms"], [code], earliest=earliest, columns=columns)
    return gate(v, t["work_items"], "refid", "ref_id")


# -- auditor appointment ------------------------------------------------------------------

AUDITOR_COLUMNS = ["application_number", "created_by", "creation_date", "contract_name", "block_name",
                   "block_category", "bid_round", "signatory_name", "designation", "ocr_available",
                   "total_fees", "remarks", "process_id", "current_status", "is_active", "is_migrated"]


def auditor_header(t: Tables) -> Result:
    v = _gated_version(t, "AOA", ["contractname", "blockname", "blockcategory", "bid_round", "name_auth_sig_contra",
                                  "designation", "ocr_avaiable", "total_feespay", "commentid"])
    checked = split_rejects(v, {"bad_fee": clean.bad_number("total_feespay", 30, 2)}, ["refid"])
    v = remap_key(checked.output, creator_crosswalk(t["user_map"]), "created_by", "new_created_by", "null")
    v = with_remark(v, t["form_comments"])
    out = map_columns(v, {
        "application_number": "refid", "created_by": "new_created_by", "creation_date": "created_on",
        "contract_name": "contractname", "block_name": "blockname", "block_category": "blockcategory",
        "bid_round": "bid_round", "signatory_name": "name_auth_sig_contra", "designation": "designation",
        "ocr_available": clean.to_flag("ocr_avaiable"),
        "total_fees": clean.to_decimal("total_feespay", 30, 2), "remarks": "remarks",
    }, header_stamp(30), AUDITOR_COLUMNS)
    return Result(out, checked.rejects)


def migrate_auditor_header(spark: SparkSession, source_dir: str) -> DataFrame:
    return auditor_header(load_many(spark, source_dir, ["forms", "work_items", "user_map", "form_comments"])).output


AUDITOR_HEADER_SQL = f"""
SELECT v.refid AS application_number, u.user_id AS created_by, v.created_on AS creation_date,
       v.contractname AS contract_name, v.blockname AS block_name, v.blockcategory AS block_category,
       v.bid_round, v.name_auth_sig_contra AS signatory_name, v.designation,
       CASE WHEN upper(trim(v.ocr_avaiable)) = 'YES' THEN 1 ELSE 0 END AS ocr_available,
       {q.to_decimal('v.total_feespay', 30, 2)} AS total_fees, c.comment_data AS remarks,
       30 AS process_id, 'DRAFT' AS current_status, 1 AS is_active, 1 AS is_migrated
FROM {q.latest_live(['AOA'])} v
LEFT JOIN {q.CREATORS_MIGRATED} u ON u.migrated_user_id = v.created_by
LEFT JOIN {q.FIRST_COMMENT} c ON c.comment_id = v.commentid
WHERE v.refid IN (SELECT ref_id FROM work_items)
  AND NOT coalesce(trim(v.total_feespay) <> '' AND NOT {q.plain_number('trim(v.total_feespay)')}, FALSE)
"""


# -- insurance --------------------------------------------------------------------------

INSURANCE_COLUMNS = ["application_number", "created_by", "creation_date", "contract_name", "block_name",
                     "signatory_name", "designation", "currency", "remarks", "process_id", "current_status",
                     "is_active", "is_migrated"]


def insurance_header(t: Tables) -> Result:
    v = _gated_version(t, "INS", ["contractname", "blockname", "name_auth_sig_contra", "designation", "commentid"])
    v = remap_key(v, creator_crosswalk(t["user_map"]), "created_by", "new_created_by", "null")
    v = with_remark(v, t["form_comments"])
    out = map_columns(v, {
        "application_number": "refid", "created_by": "new_created_by", "creation_date": "created_on",
        "contract_name": "contractname", "block_name": "blockname", "signatory_name": "name_auth_sig_contra",
        "designation": "designation", "currency": F.lit("INR"), "remarks": "remarks",
    }, header_stamp(23), INSURANCE_COLUMNS)
    return Result(out)


def migrate_insurance_header(spark: SparkSession, source_dir: str) -> DataFrame:
    return insurance_header(load_many(spark, source_dir, ["forms", "work_items", "user_map", "form_comments"])).output


INSURANCE_HEADER_SQL = f"""
SELECT v.refid AS application_number, u.user_id AS created_by, v.created_on AS creation_date,
       v.contractname AS contract_name, v.blockname AS block_name, v.name_auth_sig_contra AS signatory_name,
       v.designation, 'INR' AS currency, c.comment_data AS remarks,
       23 AS process_id, 'DRAFT' AS current_status, 1 AS is_active, 1 AS is_migrated
FROM {q.latest_live(['INS'])} v
LEFT JOIN {q.CREATORS_MIGRATED} u ON u.migrated_user_id = v.created_by
LEFT JOIN {q.FIRST_COMMENT} c ON c.comment_id = v.commentid
WHERE v.refid IN (SELECT ref_id FROM work_items)
"""


# -- cost and profit petroleum ------------------------------------------------------------

COST_PROFIT_COLUMNS = ["application_number", "created_by", "creation_date", "block_name", "consortium_shares",
                       "ocr_available", "contract_date", "remarks", "process_id", "current_status", "is_active",
                       "is_migrated"]


def cost_profit_header(t: Tables) -> Result:
    v = _gated_version(t, "CPP", ["blockname", "consortium", "ocr_avaiable", "dos_contract", "commentid"])
    bad_date = F.col("dos_contract").isNotNull() & clean.strict_date("dos_contract").isNull()
    checked = split_rejects(v, {"bad_date": bad_date}, ["refid"])
    v = remap_key(checked.output, creator_crosswalk(t["user_map"]), "created_by", "new_created_by", 5)
    v = with_remark(v, t["form_comments"])
    out = map_columns(v, {
        "application_number": "refid", "created_by": "new_created_by", "creation_date": "created_on",
        "block_name": "blockname", "consortium_shares": clean.recode_shares_integer("consortium"),
        "ocr_available": F.when(F.upper(F.trim("ocr_avaiable")) == "YES", F.lit("Yes"))
        .when(F.upper(F.trim("ocr_avaiable")) == "NO", F.lit("No")),
        "contract_date": clean.strict_date("dos_contract"), "remarks": "remarks",
    }, header_stamp(34), COST_PROFIT_COLUMNS)
    return Result(out, checked.rejects)


def migrate_cost_profit_header(spark: SparkSession, source_dir: str) -> DataFrame:
    return cost_profit_header(load_many(spark, source_dir, ["forms", "work_items", "user_map", "form_comments"])).output


COST_PROFIT_HEADER_SQL = f"""
SELECT v.refid AS application_number, coalesce(u.user_id, 5) AS created_by, v.created_on AS creation_date,
       v.blockname AS block_name, {q.integer_shares('v.consortium')} AS consortium_shares,
       CASE upper(trim(v.ocr_avaiable)) WHEN 'YES' THEN 'Yes' WHEN 'NO' THEN 'No' END AS ocr_available,
       {q.one_date('v.dos_contract', 'd/M/yyyy')} AS contract_date, c.comment_data AS remarks,
       34 AS process_id, 'DRAFT' AS current_status, 1 AS is_active, 1 AS is_migrated
FROM {q.latest_live(['CPP'])} v
LEFT JOIN {q.CREATORS_MIGRATED} u ON u.migrated_user_id = v.created_by
LEFT JOIN {q.FIRST_COMMENT} c ON c.comment_id = v.commentid
WHERE v.refid IN (SELECT ref_id FROM work_items)
  AND NOT (v.dos_contract IS NOT NULL AND {q.one_date('v.dos_contract', 'd/M/yyyy')} IS NULL)
"""


# -- bank guarantee -----------------------------------------------------------------------

BANK_GUARANTEE_COLUMNS = ["application_number", "created_by", "creation_date", "block_name", "consortium_shares",
                          "remarks", "process_id", "current_status", "is_active", "is_migrated"]


def bank_guarantee_header(t: Tables) -> Result:
    v = _gated_version(t, "BG", ["blockname", "consortium", "commentid"], earliest=True)
    v = remap_key(v, creator_crosswalk(t["user_map"], migrated_only=False), "created_by", "new_created_by", "null")
    v = with_remark(v, t["form_comments"])
    out = map_columns(v, {
        "application_number": "refid", "created_by": "new_created_by", "creation_date": "created_on",
        "block_name": "blockname", "consortium_shares": clean.recode_shares_lenient("consortium"),
        "remarks": "remarks",
    }, header_stamp(18), BANK_GUARANTEE_COLUMNS)
    return Result(out)


def migrate_bank_guarantee_header(spark: SparkSession, source_dir: str) -> DataFrame:
    return bank_guarantee_header(load_many(spark, source_dir, ["forms", "work_items", "user_map", "form_comments"])).output



BANK_GUARANTEE_HEADER_SQL = f"""
SELECT v.refid AS application_number, u.user_id AS created_by, v.created_on AS creation_date,
       v.blockname AS block_name, {q.lenient_shares('v.consortium')} AS consortium_shares,
       c.comment_data AS remarks, 18 AS process_id, 'DRAFT' AS current_status, 1 AS is_active, 1 AS is_migrated
FROM {q.latest_live(['BG'], earliest=True)} v
LEFT JOIN {q.CREATORS_ANY} u ON u.migrated_user_id = v.created_by
LEFT JOIN {q.FIRST_COMMENT} c ON c.comment_id = v.commentid
WHERE v.refid IN (SELECT ref_id FROM work_items)
"""

BANK_GUARANTEE_DETAIL_COLUMNS = ["application_number", "source_seq", "fee_text", "signatory_name", "designation",
                                 "guarantee_date", "is_active", "is_migrated"]


def bank_guarantee_detail(t: Tables) -> Result:
    f = t["forms"].filter((F.col("process_code") == "BG") & F.coalesce(F.trim("status") == "1", F.lit(False)))
    # Repeated rows are copies in every column, so those used here tell them from other versions.
    f = f.select("refid", "seq", "total_feespay", "name_auth_sig_contra", "designation", "dos_contract").dropDuplicates()
    f = gate(f, t["work_items"], "refid", "ref_id")
    out = map_columns(f, {
        "application_number": "refid", "source_seq": "seq", "fee_text": "total_feespay",
        "signatory_name": "name_auth_sig_contra", "designation": "designation",
        "guarantee_date": clean.parse_date("dos_contract"),
    }, {"is_active": (1, "int"), "is_migrated": (1, "int")}, BANK_GUARANTEE_DETAIL_COLUMNS)
    return Result(out)


def migrate_bank_guarantee_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return bank_guarantee_detail(load_many(spark, source_dir, ["forms", "work_items"])).output


BANK_GUARANTEE_DETAIL_SQL = f"""
SELECT refid AS application_number, seq AS source_seq, total_feespay AS fee_text,
       name_auth_sig_contra AS signatory_name, designation,
       {q.parse_date('dos_contract')} AS guarantee_date, 1 AS is_active, 1 AS is_migrated
FROM (SELECT DISTINCT * FROM forms WHERE process_code = 'BG' AND trim(status) = '1'
      AND refid IN (SELECT ref_id FROM work_items))
"""


# -- meter calibration --------------------------------------------------------------------

CALIBRATION_COLUMNS = ["application_number", "created_by", "creation_date", "block_name", "contract_name",
                       "remarks", "process_id", "current_status", "is_active", "is_migrated"]


def calibration_header(t: Tables) -> Result:
    v = _gated_version(t, "CFM", ["blockname", "contractname", "commentid"])
    v = remap_key(v, creator_crosswalk(t["user_map"]), "created_by", "new_created_by", "null")
    v = with_remark(v, t["form_comments"])
    out = map_columns(v, {
        "application_number": "refid", "created_by": "new_created_by", "creation_date": "created_on",
        "block_name": "blockname", "contract_name": "contractname", "remarks": "remarks",
    }, header_stamp(33), CALIBRATION_COLUMNS)
    return Result(out)


def migrate_calibration_header(spark: SparkSession, source_dir: str) -> DataFrame:
    return calibration_header(load_many(spark, source_dir, ["forms", "work_items", "user_map", "form_comments"])).output


CALIBRATION_HEADER_SQL = f"""
SELECT v.refid AS application_number, u.user_id AS created_by, v.created_on AS creation_date,
       v.blockname AS block_name, v.contractname AS contract_name, c.comment_data AS remarks,
       33 AS process_id, 'DRAFT' AS current_status, 1 AS is_active, 1 AS is_migrated
FROM {q.latest_live(['CFM'])} v
LEFT JOIN {q.CREATORS_MIGRATED} u ON u.migrated_user_id = v.created_by
LEFT JOIN {q.FIRST_COMMENT} c ON c.comment_id = v.commentid
WHERE v.refid IN (SELECT ref_id FROM work_items)
"""


# -- next-phase notice ----------------------------------------------------------------------

NOTICE_COLUMNS = ["application_number", "created_by", "creation_date", "option", "period_value", "remarks",
                  "process_id", "current_status", "is_active", "is_migrated"]
# Option codes of the next-phase notice, their labels and the child table each one needs.
NOTICE_OPTIONS = {"1": "Next Phase", "2": "Relinquishment"}
NOTICE_CHILD_TABLES = {"1": "next_phase", "2": "relinquishment"}


def notice_header(t: Tables) -> Result:
    v = current_version(t["forms"], ["NNP"], columns=["option_code", "extension_note"])
    v = remap_key(v, creator_crosswalk(t["user_map"]), "created_by", "new_created_by", 5)
    out = map_columns(v, {
        "application_number": "refid", "created_by": "new_created_by", "creation_date": "created_on",
        "option": clean.decode(F.trim("option_code"), NOTICE_OPTIONS),
        "period_value": clean.extract_number("extension_note", 10, 2),
        "remarks": F.lit(None).cast("string"),
    }, header_stamp(20), NOTICE_COLUMNS)
    return Result(out)


def migrate_notice_header(spark: SparkSession, source_dir: str) -> DataFrame:
    return notice_header(load_many(spark, source_dir, ["forms", "user_map"])).output


NOTICE_HEADER_SQL = f"""
SELECT v.refid AS application_number, coalesce(u.user_id, 5) AS created_by, v.created_on AS creation_date,
       CASE trim(v.option_code) WHEN '1' THEN 'Next Phase' WHEN '2' THEN 'Relinquishment' END AS option,
       TRY_CAST(nullif(regexp_extract(v.extension_note, '[0-9]+(\\.[0-9]+)?', 0), '') AS DECIMAL(10,2)) AS period_value,
       CAST(NULL AS VARCHAR) AS remarks, 20 AS process_id, 'DRAFT' AS current_status, 1 AS is_active, 1 AS is_migrated
FROM {q.latest_live(['NNP'])} v
LEFT JOIN {q.CREATORS_MIGRATED} u ON u.migrated_user_id = v.created_by
"""

NOTICE_CHILD_COLUMNS = ["application_number", "child_table", "period_value", "block_name", "is_active", "is_migrated"]


def notice_children(t: Tables) -> dict[str, DataFrame]:
    """Child rows routed by option: ``{'next_phase': df, 'relinquishment': df}``."""
    v = current_version(t["forms"], ["NNP"], columns=["option_code", "extension_note", "blockname"])
    v = v.withColumn("__opt", F.trim("option_code"))
    out = {}
    for code, table in NOTICE_CHILD_TABLES.items():
        out[table] = map_columns(v.filter(F.col("__opt") == code), {
            "application_number": "refid", "child_table": F.lit(table),
            "period_value": clean.extract_number("extension_note", 10, 2), "block_name": "blockname",
        }, {"is_active": (1, "int"), "is_migrated": (1, "int")}, NOTICE_CHILD_COLUMNS)
    return out


def route_notice_children(spark: SparkSession, source_dir: str) -> DataFrame:
    routed = notice_children(load_many(spark, source_dir, ["forms"]))
    return routed["next_phase"].unionByName(routed["relinquishment"])


NOTICE_CHILDREN_SQL = f"""
SELECT v.refid AS application_number,
       CASE trim(v.option_code) WHEN '1' THEN 'next_phase' ELSE 'relinquishment' END AS child_table,
       TRY_CAST(nullif(regexp_extract(v.extension_note, '[0-9]+(\\.[0-9]+)?', 0), '') AS DECIMAL(10,2)) AS period_value,
       v.blockname AS block_name, 1 AS is_active, 1 AS is_migrated
FROM {q.latest_live(['NNP'])} v WHERE trim(v.option_code) IN ('1', '2')
"""


# -- damages --------------------------------------------------------------------------------

DAMAGES_COLUMNS = ["application_number", "created_by", "creation_date", "block_name", "contract_name",
                   "penalty_amount", "period_from", "period_to", "process_id", "current_status", "is_active",
                   "is_migrated"]


def damages_header(t: Tables) -> Result:
    v = current_version(t["forms"], ["LQD"], extra=F.trim("is_active") == F.lit("1"),
                        columns=["blockname", "contractname"])
    v = remap_key(v, creator_crosswalk(t["user_map"]), "created_by", "new_created_by", "drop")
    out = map_columns(v, {
        "application_number": "refid", "created_by": "new_created_by", "creation_date": "created_on",
        "block_name": "blockname", "contract_name": "contractname",
        "penalty_amount": F.lit(None).cast("decimal(30,2)"), "period_from": F.lit(None).cast("date"),
        "period_to": F.lit(None).cast("date"),
    }, header_stamp(32), DAMAGES_COLUMNS)
    return Result(out)


def migrate_damages_header(spark: SparkSession, source_dir: str) -> DataFrame:
    return damages_header(load_many(spark, source_dir, ["forms", "user_map"])).output


DAMAGES_HEADER_SQL = f"""
SELECT v.refid AS application_number, u.user_id AS created_by, v.created_on AS creation_date,
       v.blockname AS block_name, v.contractname AS contract_name, CAST(NULL AS DECIMAL(30,2)) AS penalty_amount,
       CAST(NULL AS DATE) AS period_from, CAST(NULL AS DATE) AS period_to,
       32 AS process_id, 'DRAFT' AS current_status, 1 AS is_active, 1 AS is_migrated
FROM {q.latest_live(['LQD'], extra="trim(is_active) = '1'")} v
JOIN {q.CREATORS_MIGRATED} u ON u.migrated_user_id = v.created_by
"""


# -- commercial discovery -----------------------------------------------------------------

DISCOVERY_COLUMNS = ["application_number", "created_by", "creation_date", "field_name", "regime_code",
                     "onland_tick", "offshore_tick", "no_field_flag", "application_date", "remarks", "process_id",
                     "current_status", "is_migrated"]


def discovery_header(t: Tables) -> Result:
    v = current_version(t["forms"], ["FMC"], columns=["commentid"])
    fields = pivot_fields(
        t["form_fields"].filter(F.col("data_id").isin("txt_FieldName", "ddl_Regime", "txt_ApplicationDate")),
        ["refid"], {"field_name": "txt_FieldName", "regime_code": "ddl_Regime", "app_date_text": "txt_ApplicationDate"})
    v = v.join(fields.withColumnRenamed("refid", "__fr"), F.col("refid") == F.col("__fr"), "left").drop("__fr")
    v = remap_key(v, creator_crosswalk(t["user_map"]), "created_by", "new_created_by", 5)
    v = with_all_active_remarks(v, t["form_comments"], active_only=False)
    out = map_columns(v, {
        "application_number": "refid", "created_by": "new_created_by", "creation_date": "created_on",
        "field_name": "field_name", "regime_code": "regime_code",
        "onland_tick": F.when(F.col("regime_code") == "PSC", 1).otherwise(0),
        "offshore_tick": F.when(F.col("regime_code") == "NELP", 1).otherwise(0),
        "no_field_flag": clean.filled_flag("field_name"),
        "application_date": clean.parse_date("app_date_text"), "remarks": "remarks",
    }, {"process_id": (14, "int"), "current_status": ("DRAFT", "string"), "is_migrated": (1, "int")},
        DISCOVERY_COLUMNS)
    return Result(out)


DISCOVERY_WELL_COLUMNS = ["application_number", "well_name", "is_active", "is_migrated"]


def discovery_wells(t: Tables) -> Result:
    """At most one well per commercial discovery: the greatest active name.

    ``discovery_wells``: (refid, well_name, active), all text.
    """
    rows = live_rows(t["discovery_wells"], {"active": "1"}).filter(F.col("well_name") != F.lit(""))
    one = rows.groupBy("refid").agg(F.max("well_name").alias("well_name"))
    return Result(map_columns(one, {"application_number": "refid", "well_name": "well_name"},
                              {"is_active": (1, "int"), "is_migrated": (1, "int")}, DISCOVERY_WELL_COLUMNS))


def migrate_discovery_header(spark: SparkSession, source_dir: str) -> DataFrame:
    return discovery_header(load_many(spark, source_dir, ["forms", "form_fields", "user_map", "form_comments"])).output


DISCOVERY_HEADER_SQL = f"""
WITH f AS (
  SELECT refid,
         max(CASE WHEN data_id = 'txt_FieldName' THEN data_value END) AS field_name,
         max(CASE WHEN data_id = 'ddl_Regime' THEN data_value END) AS regime_code,
         max(CASE WHEN data_id = 'txt_ApplicationDate' THEN data_value END) AS app_date_text
  FROM form_fields GROUP BY refid)
SELECT v.refid AS application_number, coalesce(u.user_id, 5) AS created_by, v.created_on AS creation_date,
       f.field_name, f.regime_code,
       CASE WHEN f.regime_code = 'PSC' THEN 1 ELSE 0 END AS onland_tick,
       CASE WHEN f.regime_code = 'NELP' THEN 1 ELSE 0 END AS offshore_tick,
       CASE WHEN f.field_name IS NOT NULL AND f.field_name <> '' THEN 0 ELSE 1 END AS no_field_flag,
       {q.parse_date('f.app_date_text')} AS application_date, c.comment_data AS remarks,
       14 AS process_id, 'DRAFT' AS current_status, 1 AS is_migrated
FROM {q.latest_live(['FMC'])} v
LEFT JOIN f ON f.refid = v.refid
LEFT JOIN {q.CREATORS_MIGRATED} u ON u.migrated_user_id = v.created_by
LEFT JOIN form_comments c ON c.comment_id = v.commentid
"""


def first_active_comment(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_active_comments(load_many(spark, source_dir, ["form_comments"])["form_comments"])


FIRST_ACTIVE_COMMENT_SQL = """
SELECT f.comment_id, f.id, f.comment_data, f.created_on, n.active_count
FROM (SELECT DISTINCT ON (comment_id) comment_id, id, comment_data, created_on
      FROM form_comments WHERE is_active = '1' ORDER BY comment_id, id) f
JOIN (SELECT comment_id, CAST(count(*) AS INTEGER) AS active_count
      FROM form_comments WHERE is_active = '1' GROUP BY comment_id) n USING (comment_id)
"""

