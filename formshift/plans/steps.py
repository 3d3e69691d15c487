"""Single migration steps, runnable on their own over the legacy extracts.

Each ``*(spark, source_dir)`` function applies one operator of the library to
the whole extract and returns its result, so a team can inspect what a job
step does to real data before wiring it into a job.  The ``*_SQL`` constants
state the same results in DuckDB SQL over the extracts registered as views;
the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.functions import clean
from formshift.operators.joins import creator_crosswalk, gate, only_new
from formshift.operators.numbering import dense_ids
from formshift.operators.reshape import latest_batch, pivot_fields
from formshift.operators.select import current_version, is_live
from formshift.plans import sqlparts as q
from formshift.sources.snapshots import ACCEPTED, Routed, new_run_dir, write_judged
from formshift.sources.tables import load, load_many

# -- versions ----------------------------------------------------------------------------------


def latest_versions(forms: DataFrame) -> DataFrame:
    """Highest version of every application, status ignored, with its version count.

    ``max_by`` over (seq, created_on, created_by) is a partial aggregate, so
    an application with many rows collapses before the shuffle.
    """
    order = F.struct("seq", "created_on", "created_by")
    row = F.struct("seq", "process_code", "status", "created_by", "created_on", "blockname")
    return (forms.groupBy("refid")
            .agg(F.max_by(row, order).alias("r"), F.count_distinct("seq").cast("int").alias("version_count"))
            .select("refid", "r.seq", "r.process_code", "r.status", "r.created_by", "r.created_on",
                    "r.blockname", "version_count"))


def latest_form_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_versions(load(spark, source_dir, "forms"))


LATEST_FORM_VERSION_SQL = """
SELECT v.refid, v.seq, v.process_code, v.status, v.created_by, v.created_on, v.blockname, n.version_count
FROM (SELECT DISTINCT ON (refid) * FROM forms
      ORDER BY refid, seq DESC, created_on DESC, created_by DESC NULLS LAST) v
JOIN (SELECT refid, CAST(count(DISTINCT seq) AS INTEGER) AS version_count FROM forms GROUP BY refid) n
  USING (refid)
"""

# -- key/value pivot ---------------------------------------------------------------------------

PIVOT_KEYS = {
    "assignor_name": "txt_AssignorName", "percentage_interest": "txt_PercentageInterest",
    "transfer_type": "ddl_TransferType", "remarks": "txt_Remarks", "remarks_upper": "TXT_Remarks",
    "field_name": "txt_FieldName",
}


def pivot_form_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide rows for a fixed key list, plus each application's row count.

    The count is a hash aggregate reading only ``refid``; the pivot (a sort
    aggregate, as ``max`` on text is) sees only rows of the listed keys, so
    long values of other keys are never sorted or shuffled.
    """
    fields = load(spark, source_dir, "form_fields")
    counts = fields.groupBy("refid").agg(F.count(F.lit(1)).alias("field_rows"))
    wide = pivot_fields(fields.filter(F.col("data_id").isin(list(PIVOT_KEYS.values()))), ["refid"], PIVOT_KEYS)
    return counts.join(wide, "refid", "left").select("refid", *PIVOT_KEYS, "field_rows")


PIVOT_FORM_FIELDS_SQL = "SELECT refid, " + ", ".join(
    f"max(CASE WHEN data_id = '{k}' THEN data_value END) AS {c}" for c, k in PIVOT_KEYS.items()
) + ", count(*) AS field_rows FROM form_fields GROUP BY refid"

# -- statement batches -------------------------------------------------------------------------

STATEMENT_COLUMNS = ["prod_val_sta_id", "seq", "active", "table_class", "label_no", "label_text", "label_value"]


def latest_statement_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = load(spark, source_dir, "statement_lines").select(*STATEMENT_COLUMNS)
    return latest_batch(lines, "prod_val_sta_id", "seq", F.col("active") == F.lit("17"))


LATEST_STATEMENT_BATCH_SQL = """
SELECT s.prod_val_sta_id, s.seq, s.active, s.table_class, s.label_no, s.label_text, s.label_value
FROM statement_lines s
WHERE s.seq = (SELECT max(l.seq) FROM statement_lines l
               WHERE l.prod_val_sta_id = s.prod_val_sta_id AND l.active = '17')
"""

# -- legacy text cleaning ----------------------------------------------------------------------


def parse_legacy_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    forms = load(spark, source_dir, "forms")
    texts = (forms.filter(F.col("dos_contract").isNotNull())
             .groupBy(F.col("dos_contract").alias("date_text")).agg(F.count(F.lit(1)).alias("rows")))
    return texts.select("date_text", clean.parse_date("date_text").alias("parsed"),
                        clean.matched_format("date_text").alias("matched_format"), "rows")


PARSE_LEGACY_DATES_SQL = f"""
SELECT dos_contract AS date_text, {q.parse_date('dos_contract')} AS parsed,
       CASE {' '.join(f"WHEN {q.one_date(q.strip_ws('dos_contract'), f)} IS NOT NULL THEN '{f}'"
                      for f in q.ALL_FORMATS)} END AS matched_format,
       count(*) AS rows
FROM forms WHERE dos_contract IS NOT NULL GROUP BY dos_contract
"""


def recode_consortium_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    forms = load(spark, source_dir, "forms")
    texts = forms.filter(F.col("consortium").isNotNull()).select("consortium").distinct()
    return texts.select("consortium", clean.recode_shares_lenient("consortium").alias("lenient"),
                        clean.recode_shares_integer("consortium").alias("integer_style"))


RECODE_CONSORTIUM_SHARES_SQL = f"""
SELECT consortium, {q.lenient_shares('consortium')} AS lenient, {q.integer_shares('consortium')} AS integer_style
FROM (SELECT DISTINCT consortium FROM forms WHERE consortium IS NOT NULL)
"""


def split_signatory_names(spark: SparkSession, source_dir: str) -> DataFrame:
    forms = load(spark, source_dir, "forms")
    names = forms.select(F.col("name_auth_sig_contra").alias("full_name")).distinct()
    first, middle, last = clean.split_names("full_name")
    return names.select("full_name", first.alias("first_name"), middle.alias("middle_name"),
                        last.alias("last_name"))


def _words_sql(x: str) -> str:
    return f"list_filter(regexp_split_to_array(coalesce({x}, ''), '{clean.WORD_SPACE}+'), lambda w: w <> '')"


SPLIT_SIGNATORY_NAMES_SQL = f"""
SELECT full_name, coalesce(w[1], '') AS first_name,
       CASE WHEN len(w) >= 3 THEN array_to_string(w[2:len(w) - 1], ' ') ELSE '' END AS middle_name,
       CASE WHEN len(w) >= 2 THEN w[len(w)] ELSE '' END AS last_name
FROM (SELECT full_name, {_words_sql('full_name')} AS w
      FROM (SELECT DISTINCT name_auth_sig_contra AS full_name FROM forms))
"""

# -- crosswalks --------------------------------------------------------------------------------


def resolve_creators(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_many(spark, source_dir, ["forms", "user_map"])
    creators = t["forms"].groupBy(F.col("created_by").alias("legacy_user")).agg(
        F.count_distinct("refid").alias("form_count"))
    migrated = creator_crosswalk(t["user_map"]).withColumnsRenamed(
        {"legacy_user": "__m", "new_user_id": "migrated_user"})
    anyone = creator_crosswalk(t["user_map"], migrated_only=False).withColumnsRenamed(
        {"legacy_user": "__a", "new_user_id": "any_user"})
    out = (creators.join(migrated, F.col("legacy_user") == F.col("__m"), "left")
           .join(anyone, F.col("legacy_user") == F.col("__a"), "left"))
    return out.select("legacy_user", "migrated_user", "any_user",
                      F.coalesce("migrated_user", F.lit(5).cast("bigint")).alias("with_default"),
                      F.col("migrated_user").isNotNull().alias("kept_when_dropping"), "form_count")


RESOLVE_CREATORS_SQL = f"""
SELECT f.legacy_user, m.user_id AS migrated_user, a.user_id AS any_user,
       coalesce(m.user_id, 5) AS with_default, m.user_id IS NOT NULL AS kept_when_dropping, f.form_count
FROM (SELECT created_by AS legacy_user, count(DISTINCT refid) AS form_count FROM forms GROUP BY 1) f
LEFT JOIN {q.CREATORS_MIGRATED} m ON m.migrated_user_id = f.legacy_user
LEFT JOIN {q.CREATORS_ANY} a ON a.migrated_user_id = f.legacy_user
"""


def block_number(c) -> "F.Column":
    """Legacy block text as a number when, space-trimmed, it is all digits; else NULL."""
    v = F.trim(clean.col_of(c))
    return F.when(v.rlike(clean.ALL_DIGITS), v.try_cast("decimal(38,0)"))


def resolve_block_ids(df: DataFrame, block_map: DataFrame, text_col: str, regime_col: str) -> DataFrame:
    """Add ``new_block_id`` and ``block_name`` by (number, regime).

    ``block_map`` is a fixed-size dimension (a few hundred blocks, unique per
    number and regime), so it is broadcast explicitly.
    """
    bm = block_map.select(F.col("migrated_block_id").alias("__num"), F.col("regime").alias("__reg"),
                          F.col("block_id").alias("new_block_id"), "block_name")
    cond = (block_number(text_col) == F.col("__num")) & (F.col(regime_col) == F.col("__reg"))
    return df.join(F.broadcast(bm), cond, "left").drop("__num", "__reg")


def resolve_blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_many(spark, source_dir, ["forms", "block_map"])
    pairs = t["forms"].select(F.col("block_id").alias("block_text"), "regime").distinct()
    return resolve_block_ids(pairs, t["block_map"], "block_text", "regime").select(
        "block_text", "regime", "new_block_id", "block_name")


RESOLVE_BLOCKS_SQL = """
SELECT p.block_text, p.regime, b.block_id AS new_block_id, b.block_name
FROM (SELECT DISTINCT block_id AS block_text, regime FROM forms) p
LEFT JOIN block_map b
  ON regexp_full_match(trim(p.block_text), '[0-9]+')
 AND TRY_CAST(trim(p.block_text) AS DECIMAL(38,0)) = b.migrated_block_id
 AND p.regime = b.regime
"""

# -- generated ids -----------------------------------------------------------------------------

HEADER_ID_START = 1000001


def applications_to_migrate(forms: DataFrame, work_items: DataFrame) -> DataFrame:
    """Distinct registered applications that have a live version."""
    live = forms.filter(is_live("status")).select("refid")
    return gate(live, work_items, "refid", "ref_id").distinct()


def assign_header_ids(spark: SparkSession, source_dir: str, start: int = HEADER_ID_START) -> DataFrame:
    t = load_many(spark, source_dir, ["forms", "work_items"])
    apps = applications_to_migrate(t["forms"], t["work_items"])
    return dense_ids(apps, "refid", start).withColumnRenamed("refid", "application_number")


ASSIGN_HEADER_IDS_SQL = f"""
SELECT refid AS application_number, CAST({HEADER_ID_START} + row_number() OVER (ORDER BY refid) - 1 AS BIGINT) AS id
FROM (SELECT DISTINCT refid FROM forms WHERE trim(status) = '1' AND refid IN (SELECT ref_id FROM work_items))
"""

# -- validation --------------------------------------------------------------------------------


def form_row_rules() -> dict[str, Column]:
    """Rule columns for wide form rows; ``__known`` must be joined in first."""
    fee = F.trim("total_feespay")
    date_text = clean.strip_ws("dos_contract")
    return {
        "bad_fee": (fee != F.lit("")) & ~clean.is_plain_number(fee),
        "bad_date": F.col("dos_contract").isNotNull() & (date_text != F.lit(""))
        & clean.parse_date("dos_contract").isNull(),
        "unknown_creator": F.col("created_by").isNull() | F.col("__known").isNull(),
    }


def quarantine_forms(forms: DataFrame, user_map: DataFrame, run_dir: str) -> Routed:
    """Check every form row; accepted rows and rejects are written apart, the latter with all ``reasons``."""
    known = user_map.select(F.col("migrated_user_id").alias("__uid")).distinct().withColumn("__known", F.lit(True))
    tagged = forms.join(known, F.col("created_by") == F.col("__uid"), "left")
    reasons = F.concat_ws(",", *[F.when(F.coalesce(broken, F.lit(False)), F.lit(name))
                                 for name, broken in form_row_rules().items()])
    return write_judged(tagged.withColumn("reasons", reasons).drop("__uid", "__known"), "reasons", run_dir, "forms")


def quarantine_form_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_many(spark, source_dir, ["forms", "user_map"])
    stored = quarantine_forms(t["forms"], t["user_map"], new_run_dir(spark, "form_rows"))
    return stored.rows.select("refid", "seq", "reasons", (F.col(stored.column) == ACCEPTED).alias("accepted"))


QUARANTINE_FORM_ROWS_SQL = f"""
SELECT refid, seq, reasons, reasons = '' AS accepted FROM (
  SELECT refid, seq, concat_ws(',',
    CASE WHEN trim(total_feespay) <> '' AND NOT {q.plain_number('trim(total_feespay)')} THEN 'bad_fee' END,
    CASE WHEN dos_contract IS NOT NULL AND {q.strip_ws('dos_contract')} <> ''
              AND {q.parse_date('dos_contract')} IS NULL THEN 'bad_date' END,
    CASE WHEN created_by IS NULL OR created_by NOT IN (SELECT migrated_user_id FROM user_map)
         THEN 'unknown_creator' END) AS reasons
  FROM forms)
"""

# -- rerun guard ---------------------------------------------------------------------------------


def pending_applications(forms: DataFrame, work_items: DataFrame, target: DataFrame) -> DataFrame:
    """Registered live applications not yet in ``target``, with their process code (the rerun guard)."""
    v = gate(current_version(forms, columns=["process_code"]), work_items, "refid", "ref_id")
    return only_new(v, target, "refid", "application_number").select(
        F.col("refid").alias("application_number"), "process_code")
