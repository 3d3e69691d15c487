"""Data-quality and reconciliation reports over the legacy extracts.

These reports tell a migration team what the source holds before and after a
run: how many applications pass each gate, which keys and labels are in use,
which references dangle, how many rows repeat and where the work is skewed.
Every report is a handful of grouped aggregates (partial on the map side) and
equi-joins; the small per-group tables they produce are the only inputs to
windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formshift.functions import clean
from formshift.operators.attachments import application_files
from formshift.operators.joins import creator_crosswalk, orphans
from formshift.operators.reshape import repeat_stats, union_all
from formshift.operators.select import is_live
from formshift.plans import sqlparts as q
from formshift.sources.tables import load, load_many


def form_type(refid_col: str = "refid"):
    """Form type of an application number: its text before the first '/'."""
    return F.substring_index(F.col(refid_col), "/", 1)


# -- reconciliation ----------------------------------------------------------------------------


def reconcile(forms: DataFrame, work_items: DataFrame, user_map: DataFrame) -> DataFrame:
    """Applications at each migration gate per process code."""
    volume = forms.groupBy("process_code").agg(F.count(F.lit(1)).alias("versions"),
                                               F.count_distinct("refid").alias("source_apps"))
    distinct = repeat_stats(forms, ["process_code"]).select("process_code", F.col("distinct_rows").alias("__distinct"))
    volume = volume.join(distinct, "process_code")
    order = F.struct("seq", "created_on", "created_by")
    live = (forms.filter(is_live("status")).groupBy("process_code", "refid")
            .agg(F.max_by("created_by", order).alias("__creator")))
    registry = work_items.select(F.col("ref_id").alias("__reg")).distinct().withColumn("__gated", F.lit(True))
    users = creator_crosswalk(user_map).select(F.col("legacy_user").alias("__u"), F.lit(True).alias("__known"))
    live = (live.join(registry, F.col("refid") == F.col("__reg"), "left")
            .join(users, F.col("__creator") == F.col("__u"), "left"))
    gated = F.coalesce(F.col("__gated"), F.lit(False))
    stages = live.groupBy("process_code").agg(
        F.count(F.lit(1)).alias("live_apps"),
        F.count(F.when(gated, 1)).alias("gated_apps"),
        F.count(F.when(gated & F.col("__known").isNotNull(), 1)).alias("creator_known"))
    out = volume.join(stages, "process_code", "left")
    return out.select("process_code", "source_apps",
                      F.coalesce("live_apps", F.lit(0)).alias("live_apps"),
                      F.coalesce("gated_apps", F.lit(0)).alias("gated_apps"),
                      F.coalesce("creator_known", F.lit(0)).alias("creator_known"),
                      "versions", (F.col("versions") - F.col("__distinct")).alias("duplicate_rows"))


def migration_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_many(spark, source_dir, ["forms", "work_items", "user_map"])
    return reconcile(t["forms"], t["work_items"], t["user_map"])


MIGRATION_RECONCILIATION_SQL = f"""
WITH live AS (
  SELECT DISTINCT ON (process_code, refid) process_code, refid, created_by FROM forms
  WHERE trim(status) = '1' ORDER BY process_code, refid, seq DESC, created_on DESC, created_by DESC NULLS LAST),
stage AS (
  SELECT process_code, count(*) AS live_apps,
         count(*) FILTER (WHERE refid IN (SELECT ref_id FROM work_items)) AS gated_apps,
         count(*) FILTER (WHERE refid IN (SELECT ref_id FROM work_items)
                          AND created_by IN (SELECT migrated_user_id FROM {q.CREATORS_MIGRATED})) AS creator_known
  FROM live GROUP BY process_code),
vol AS (
  SELECT process_code, count(DISTINCT refid) AS source_apps, count(*) AS versions FROM forms GROUP BY process_code),
dist AS (SELECT process_code, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM forms) GROUP BY process_code)
SELECT v.process_code, v.source_apps, coalesce(s.live_apps, 0) AS live_apps, coalesce(s.gated_apps, 0) AS gated_apps,
       coalesce(s.creator_known, 0) AS creator_known, v.versions, v.versions - d.distinct_rows AS duplicate_rows
FROM vol v JOIN dist d USING (process_code) LEFT JOIN stage s USING (process_code)
"""

# -- attachment coverage -----------------------------------------------------------------------


def attachment_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_many(spark, source_dir, ["forms", "file_sets", "file_links", "cms_files"])
    files = application_files(t["file_sets"], t["file_links"], t["cms_files"],
                              cols=["file_id", "file_name", "logical_doc_id"])
    types = t["forms"].groupBy(F.col("refid").alias("__r")).agg(F.max("process_code").alias("__code"))
    typed = files.join(types, F.col("refid") == F.col("__r"), "left").withColumn(
        "process_code", F.coalesce("__code", F.lit("UNKNOWN")))
    unnamed = F.col("file_name").isNull() | (F.trim("file_name") == F.lit(""))
    out = typed.groupBy("process_code").agg(
        F.count_distinct("refid").alias("apps_with_files"), F.count(F.lit(1)).alias("files"),
        F.count(F.when(unnamed, 1)).alias("unnamed"),
        F.count(F.when(F.col("logical_doc_id").isNotNull(), 1)).alias("uploaded"))
    return out.withColumn("pending", F.col("files") - F.col("uploaded"))


ATTACHMENT_COVERAGE_SQL = """
WITH pairs AS (
  SELECT DISTINCT s.refid, c.file_id, c.file_name, c.logical_doc_id
  FROM file_sets s JOIN file_links l ON l.ref_id = s.fileref AND l.is_active = 1
  JOIN cms_files c ON c.file_id = l.file_id AND c.is_active = 1),
types AS (SELECT refid, max(process_code) AS process_code FROM forms GROUP BY refid)
SELECT coalesce(t.process_code, 'UNKNOWN') AS process_code, count(DISTINCT p.refid) AS apps_with_files,
       count(*) AS files, count(*) FILTER (WHERE p.file_name IS NULL OR trim(p.file_name) = '') AS unnamed,
       count(*) FILTER (WHERE p.logical_doc_id IS NOT NULL) AS uploaded,
       count(*) - count(*) FILTER (WHERE p.logical_doc_id IS NOT NULL) AS pending
FROM pairs p LEFT JOIN types t USING (refid) GROUP BY 1
"""

# -- key and label inventories -----------------------------------------------------------------


def field_key_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    fields = load(spark, source_dir, "form_fields")
    blank = F.col("data_value").isNull() | (F.trim("data_value") == F.lit(""))
    keys = fields.groupBy(form_type().alias("form_type"), "data_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("refid").alias("forms"),
        F.count(F.when(blank, 1)).alias("blank_values"))
    variants = Window.partitionBy("form_type", F.lower("data_id"))
    return keys.select("form_type", "data_id", "rows", "forms", "blank_values",
                       F.lower(F.substring_index("data_id", "_", 1)).alias("prefix"),
                       F.count(F.lit(1)).over(variants).cast("int").alias("case_variants"))


FIELD_KEY_INVENTORY_SQL = """
SELECT form_type, data_id, rows, forms, blank_values, lower(split_part(data_id, '_', 1)) AS prefix,
       CAST(count(*) OVER (PARTITION BY form_type, lower(data_id)) AS INTEGER) AS case_variants
FROM (SELECT split_part(refid, '/', 1) AS form_type, data_id, count(*) AS rows, count(DISTINCT refid) AS forms,
             count(*) FILTER (WHERE data_value IS NULL OR trim(data_value) = '') AS blank_values
      FROM form_fields GROUP BY 1, 2)
"""


def clean_label_text(spark: SparkSession, source_dir: str) -> DataFrame:
    labels = load(spark, source_dir, "form_labels")
    texts = labels.groupBy("label_text").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "clean", clean.clean_text("label_text"))
    return texts.select("label_text", "clean", "rows",
                        F.count(F.lit(1)).over(Window.partitionBy("clean")).cast("int").alias("spellings"))


CLEAN_LABEL_TEXT_SQL = """
SELECT label_text, clean, rows, CAST(count(*) OVER (PARTITION BY clean) AS INTEGER) AS spellings
FROM (SELECT label_text, trim(replace(label_text, '_', ' ')) AS clean, count(*) AS rows
      FROM form_labels GROUP BY label_text)
"""

# -- referential integrity and repeats ---------------------------------------------------------

RELATIONS = {
    "fields_form": ("form_fields", "refid", "forms", "refid"),
    "form_comment": ("forms", "commentid", "form_comments", "comment_id"),
    "set_form": ("file_sets", "refid", "forms", "refid"),
    "link_set": ("file_links", "ref_id", "file_sets", "fileref"),
    "link_file": ("file_links", "file_id", "cms_files", "file_id"),
}


def orphan_report(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_many(spark, source_dir, {n for r in RELATIONS.values() for n in (r[0], r[2])})

    def references(table: int, column: int) -> DataFrame:
        """One side of all relations as ``<relation>:<value>``, so that a single join checks them."""
        return union_all(*[t[r[table]].filter(F.col(r[column]).isNotNull()).select(
            F.concat(F.lit(f"{name}:"), F.col(r[column]).cast("string")).alias("reference")) for name, r in RELATIONS.items()])

    # Counted per value first: partial aggregation shrinks a heavily repeated value to one row before the shuffle.
    counted = references(0, 1).groupBy("reference").agg(F.count(F.lit(1)).alias("child_rows"))
    found = orphans(counted, references(2, 3).withColumnRenamed("reference", "parent"), F.col("reference"), F.col("parent"))
    relation = F.substring_index("reference", ":", 1)
    return found.select(relation.alias("relation"), F.expr("substring(reference, instr(reference, ':') + 1)").alias("orphan_value"),
                        "child_rows")


ORPHAN_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS relation, CAST(c.{ccol} AS VARCHAR) AS orphan_value, count(*) AS child_rows "
    f"FROM {child} c WHERE c.{ccol} IS NOT NULL AND CAST(c.{ccol} AS VARCHAR) NOT IN "
    f"(SELECT CAST({pcol} AS VARCHAR) FROM {parent} WHERE {pcol} IS NOT NULL) GROUP BY 2"
    for name, (child, ccol, parent, pcol) in RELATIONS.items())

DUPLICATE_TABLES = ("forms", "form_fields", "form_labels", "form_json", "work_items", "file_sets", "file_links")


def repeat_profile(df: DataFrame, name: str) -> DataFrame:
    """``(table_name, total_rows, distinct_rows, repeated, max_copies)`` of one table."""
    stats = repeat_stats(df)
    return stats.select(F.lit(name).alias("table_name"), "total_rows", "distinct_rows",
                        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated"), "max_copies")


def duplicate_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_many(spark, source_dir, DUPLICATE_TABLES)
    out = None
    for name in DUPLICATE_TABLES:
        p = repeat_profile(t[name], name)
        out = p if out is None else out.unionByName(p)
    return out


DUPLICATE_ROW_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, sum(c) AS total_rows, count(*) AS distinct_rows, sum(c) - count(*) AS repeated, "
    f"max(c) AS max_copies FROM (SELECT *, count(*) AS c FROM {n} GROUP BY ALL)"
    for n in DUPLICATE_TABLES)

# -- workload ----------------------------------------------------------------------------------


def creator_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_many(spark, source_dir, ["forms", "user_map"])
    cw = creator_crosswalk(t["user_map"]).select(F.col("legacy_user").alias("__u"), F.col("new_user_id").alias("user_id"))
    # Per (legacy user, application) first: partial aggregation shrinks the
    # heavy creator's rows before the crosswalk join.
    per_app = t["forms"].groupBy("created_by", "refid").agg(
        F.count(F.lit(1)).alias("__v"), F.min("created_on").alias("__f"), F.max("created_on").alias("__l"))
    joined = per_app.join(cw, F.col("created_by") == F.col("__u"), "left")
    per_user = joined.groupBy("user_id").agg(
        F.count_distinct("refid").alias("applications"), F.sum("__v").alias("versions"),
        F.min("__f").alias("first_created"), F.max("__l").alias("last_created"))
    # The total is a scalar subquery: computed once, no window over one partition.
    total = t["forms"].agg(F.count(F.lit(1))).scalar()
    return per_user.withColumn("share", F.col("versions") / total)


CREATOR_WORKLOAD_SQL = f"""
SELECT u.user_id, count(DISTINCT f.refid) AS applications, count(*) AS versions, min(f.created_on) AS first_created,
       max(f.created_on) AS last_created, count(*) / (SELECT count(*) FROM forms) AS share
FROM forms f LEFT JOIN {q.CREATORS_MIGRATED} u ON u.migrated_user_id = f.created_by GROUP BY u.user_id
"""

# -- approximate profiles ----------------------------------------------------------------------

SKETCH_LG_K = 14


def approx_distinct_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct applications and keys per form type from mergeable HLL sketches.

    DataSketches HLL keeps exact coupons for small groups and switches to
    the 2^14-register estimator (about 0.8% standard error) only past a few
    hundred distinct values, so small counts come out exact.
    """
    fields = load(spark, source_dir, "form_fields")

    def est(c: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K))

    return fields.groupBy(form_type().alias("form_type")).agg(
        est("refid").alias("approx_forms"), est("data_id").alias("approx_keys"), F.count(F.lit(1)).alias("rows"))


FEE_ACCURACY = 10000


def approx_fee_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of declared fees per form type.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group whose
    answers are actual values with rank error at most n / ``FEE_ACCURACY``.
    """
    forms = load(spark, source_dir, "forms")
    fee = F.trim("total_feespay")
    values = forms.filter(clean.is_plain_number(fee)).select("process_code", fee.cast("double").alias("fee"))
    qs = F.percentile_approx("fee", [0.5, 0.9, 0.99], FEE_ACCURACY)
    out = values.groupBy("process_code").agg(F.count(F.lit(1)).alias("n"), qs.alias("__q"))
    return out.select("process_code", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                      F.col("__q")[2].alias("p99"))


# -- meter counts --------------------------------------------------------------------------------

METER_ANCHORS = ("Custody Transfer Meter", "Internal Meter")
METER_FIELDS = ("Type of meter", "Make", "Size", "Range", "Percentage error", "Calibration frequency")
STANDBY_PREFIX = "Stand by meter availability"


def meter_count_check(labels: DataFrame) -> DataFrame:
    """Declared meter counts against the meter rows found up to the next boundary.

    Anchors per application are few, so the anchor-to-boundary band join is
    small; the meter rows meet their anchor through an equi-join on the
    application with a position range, which adaptive execution splits when
    one application holds a large share of the rows.
    """
    rows = labels.select("refid", "num_seq", "label_text", "label_value").distinct()
    anchors = rows.filter(F.col("label_text").isin(*METER_ANCHORS)).select(
        "refid", F.col("num_seq").alias("anchor_seq"), F.col("label_text").alias("anchor"))
    bounds = rows.filter(F.col("label_text").isin(*METER_ANCHORS) | F.col("label_text").startswith(STANDBY_PREFIX))
    bounds = bounds.select(F.col("refid").alias("__br"), F.col("num_seq").alias("__bp")).distinct()
    nxt = (anchors.join(bounds, (F.col("refid") == F.col("__br")) & (F.col("__bp") > F.col("anchor_seq")), "left")
           .groupBy("refid", "anchor_seq", "anchor").agg(F.min("__bp").alias("__next")))
    counts = (rows.filter(F.col("label_text") == F.lit("Number of meters"))
              .groupBy(F.col("refid").alias("__cr"), F.col("num_seq").alias("__cp"))
              .agg(F.max("label_value").alias("declared_text")))
    nxt = nxt.join(counts, (F.col("refid") == F.col("__cr")) & (F.col("__cp") == F.col("anchor_seq") + 1), "left")
    meters = (rows.filter(F.col("label_text").isin(*METER_FIELDS))
              .select(F.col("refid").alias("__mr"), F.col("num_seq").alias("__mp")).distinct())
    in_range = ((F.col("refid") == F.col("__mr")) & (F.col("__mp") > F.col("anchor_seq") + 1)
                & (F.col("__next").isNull() | (F.col("__mp") < F.col("__next"))))
    # Inner band join (adaptive execution may split a large application on
    # either side); anchors with no meter rows come back through the counts join.
    counts = (nxt.join(meters, in_range, "inner").groupBy(F.col("refid").alias("__fr"), F.col("anchor_seq").alias("__fa"))
              .agg(F.count(F.lit(1)).alias("__found")))
    found = (nxt.join(counts, (F.col("refid") == F.col("__fr")) & (F.col("anchor_seq") == F.col("__fa")), "left")
             .withColumn("found_rows", F.coalesce(F.col("__found"), F.lit(0)).cast("bigint")))
    declared = clean.to_int_if_digits("declared_text", strip=True)
    return found.select("refid", "anchor", "anchor_seq", "declared_text", declared.alias("declared"), "found_rows",
                        (declared.isNotNull() & (F.col("found_rows") == declared.cast("bigint") * 6)).alias("consistent"))


def check_meter_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return meter_count_check(load(spark, source_dir, "form_labels"))


CHECK_METER_COUNTS_SQL = f"""
WITH rows AS (SELECT DISTINCT refid, num_seq, label_text, label_value FROM form_labels),
anchors AS (SELECT refid, num_seq AS anchor_seq, label_text AS anchor FROM rows
            WHERE label_text IN {METER_ANCHORS}),
nxt AS (SELECT a.*, (SELECT min(b.num_seq) FROM rows b WHERE b.refid = a.refid AND b.num_seq > a.anchor_seq
                     AND (b.label_text IN {METER_ANCHORS} OR starts_with(b.label_text, '{STANDBY_PREFIX}'))) AS nxt,
               (SELECT max(c.label_value) FROM rows c WHERE c.refid = a.refid AND c.num_seq = a.anchor_seq + 1
                     AND c.label_text = 'Number of meters') AS declared_text
        FROM anchors a)
SELECT refid, anchor, anchor_seq, declared_text, declared, found_rows,
       coalesce(declared * 6 = found_rows, FALSE) AS consistent
FROM (SELECT n.refid, n.anchor, n.anchor_seq, n.declared_text,
             CASE WHEN regexp_full_match(trim(n.declared_text), '[0-9]+')
                  THEN TRY_CAST(trim(n.declared_text) AS INTEGER) END AS declared,
             (SELECT count(DISTINCT m.num_seq) FROM rows m WHERE m.refid = n.refid AND m.num_seq > n.anchor_seq + 1
                AND (n.nxt IS NULL OR m.num_seq < n.nxt) AND m.label_text IN {METER_FIELDS}) AS found_rows
      FROM nxt n)
"""


# -- per-application readiness -------------------------------------------------------------------

READINESS_COLUMNS = ["application_number", "process_code", "live", "registered", "creator_known", "files",
                     "unnamed_files", "uploaded_files", "blocked_by"]


def application_readiness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per application: which migration gates it passes and the first one that stops it.

    Gates in order: a live version, a registry entry, a creator known to the
    user crosswalk (on the highest live version).  File counts cover active
    files reached through the application's file sets.
    """
    t = load_many(spark, source_dir, ["forms", "work_items", "user_map", "file_sets", "file_links", "cms_files"])
    order = F.struct("seq", "created_on", "created_by")
    apps = t["forms"].groupBy("refid").agg(
        F.max("process_code").alias("process_code"),
        F.max_by(F.when(is_live("status"), F.col("created_by")), F.when(is_live("status"), order)).alias("__creator"),
        F.max(is_live("status")).alias("live"))
    registry = t["work_items"].select(F.col("ref_id").alias("__reg")).distinct()
    users = creator_crosswalk(t["user_map"]).select(F.col("legacy_user").alias("__u"))
    apps = (apps.join(registry.withColumn("registered", F.lit(True)), F.col("refid") == F.col("__reg"), "left")
            .join(users.withColumn("__known", F.lit(True)), F.col("__creator") == F.col("__u"), "left"))
    files = application_files(t["file_sets"], t["file_links"], t["cms_files"],
                              cols=["file_id", "file_name", "logical_doc_id"])
    unnamed = F.col("file_name").isNull() | (F.trim("file_name") == F.lit(""))
    per_app = files.groupBy(F.col("refid").alias("__fr")).agg(
        F.count(F.lit(1)).alias("files"), F.count(F.when(unnamed, 1)).alias("unnamed_files"),
        F.count(F.when(F.col("logical_doc_id").isNotNull(), 1)).alias("uploaded_files"))
    apps = apps.join(per_app, F.col("refid") == F.col("__fr"), "left")
    registered = F.coalesce(F.col("registered"), F.lit(False))
    known = F.col("live") & F.col("__known").isNotNull()
    blocked = (F.when(~F.col("live"), F.lit("no live version")).when(~registered, F.lit("not registered"))
               .when(~known, F.lit("unknown creator")))
    return apps.select(F.col("refid").alias("application_number"), "process_code", "live",
                       registered.alias("registered"), known.alias("creator_known"),
                       *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("files", "unnamed_files", "uploaded_files")],
                       blocked.alias("blocked_by"))


APPLICATION_READINESS_SQL = f"""
WITH apps AS (
  SELECT refid, max(process_code) AS process_code, bool_or(coalesce(trim(status) = '1', FALSE)) AS live
  FROM forms GROUP BY refid),
lv AS (
  SELECT DISTINCT ON (refid) refid, created_by FROM forms WHERE trim(status) = '1'
  ORDER BY refid, seq DESC, created_on DESC, created_by DESC NULLS LAST),
f AS (
  SELECT refid, count(*) AS files, count(*) FILTER (WHERE file_name IS NULL OR trim(file_name) = '') AS unnamed_files,
         count(*) FILTER (WHERE logical_doc_id IS NOT NULL) AS uploaded_files
  FROM (SELECT DISTINCT s.refid, c.file_id, c.file_name, c.logical_doc_id FROM file_sets s
        JOIN file_links l ON l.ref_id = s.fileref AND l.is_active = 1
        JOIN cms_files c ON c.file_id = l.file_id AND c.is_active = 1) GROUP BY refid)
SELECT a.refid AS application_number, a.process_code, a.live,
       a.refid IN (SELECT ref_id FROM work_items) AS registered,
       coalesce(a.live AND lv.created_by IN (SELECT migrated_user_id FROM {q.CREATORS_MIGRATED}), FALSE) AS creator_known,
       coalesce(f.files, 0) AS files, coalesce(f.unnamed_files, 0) AS unnamed_files,
       coalesce(f.uploaded_files, 0) AS uploaded_files,
       CASE WHEN NOT a.live THEN 'no live version'
            WHEN a.refid NOT IN (SELECT ref_id FROM work_items) THEN 'not registered'
            WHEN NOT coalesce(lv.created_by IN (SELECT migrated_user_id FROM {q.CREATORS_MIGRATED}), FALSE)
              THEN 'unknown creator' END AS blocked_by
FROM apps a LEFT JOIN lv USING (refid) LEFT JOIN f USING (refid)
"""


# -- date spellings by source ----------------------------------------------------------------------

DATE_FIELD_KEYS = ("txt_DateOfAgreement", "txt_ApplicationDate")
DATE_LABELS = ("Period from", "Period to", "Date of calibration", "Calibration date")


def legacy_date_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per date-bearing source and matched format: rows and distinct texts (format NULL: nothing fits).

    Sources are the contract-date column of wide forms, the date keys of
    key/value forms and the date labels of label lists; each text is matched
    after trimming white space against the formats the jobs accept.
    """
    t = load_many(spark, source_dir, ["forms", "form_fields", "form_labels"])
    texts = (t["forms"].select(F.lit("forms.dos_contract").alias("source"), F.col("dos_contract").alias("text"))
             .unionByName(t["form_fields"].filter(F.col("data_id").isin(*DATE_FIELD_KEYS))
                          .select(F.concat(F.lit("form_fields."), F.col("data_id")).alias("source"),
                                  F.col("data_value").alias("text")))
             .unionByName(t["form_labels"].filter(F.col("label_text").isin(*DATE_LABELS))
                          .select(F.concat(F.lit("form_labels."), F.col("label_text")).alias("source"),
                                  F.col("label_value").alias("text"))))
    texts = texts.filter(F.col("text").isNotNull())
    per_text = texts.groupBy("source", "text").agg(F.count(F.lit(1)).alias("__n"))
    return (per_text.withColumn("matched_format", clean.matched_format("text"))
            .groupBy("source", "matched_format")
            .agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("texts")))


LEGACY_DATE_FORMATS_SQL = f"""
WITH t AS (
  SELECT 'forms.dos_contract' AS source, dos_contract AS text FROM forms
  UNION ALL SELECT 'form_fields.' || data_id, data_value FROM form_fields WHERE data_id IN {DATE_FIELD_KEYS}
  UNION ALL SELECT 'form_labels.' || label_text, label_value FROM form_labels WHERE label_text IN {DATE_LABELS}),
p AS (SELECT source, text, count(*) AS n FROM t WHERE text IS NOT NULL GROUP BY 1, 2)
SELECT source, CASE {' '.join(f"WHEN {q.one_date(q.strip_ws('text'), f)} IS NOT NULL THEN '{f}'"
                              for f in q.ALL_FORMATS)} END AS matched_format,
       sum(n) AS rows, count(*) AS texts
FROM p GROUP BY 1, 2
"""


# -- key skew ----------------------------------------------------------------------------------------

# (table, key column) pairs that jobs group or join on.
SKEW_KEYS = (("forms", "refid"), ("forms", "created_by"), ("form_fields", "refid"), ("form_labels", "refid"),
             ("form_comments", "comment_id"), ("file_sets", "refid"), ("file_links", "ref_id"),
             ("statement_lines", "prod_val_sta_id"))


def key_skew_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (table, key): rows, distinct keys, the heaviest key, its rows and its share of the table.

    NULL keys count as one group.  The heaviest key is the one with most rows
    (the smallest value on ties); its share tells whether joins on the key
    need salting.  Each profile is two grouped aggregates.
    """
    t = load_many(spark, source_dir, {name for name, _ in SKEW_KEYS})
    parts = []
    for name, key in SKEW_KEYS:
        per_key = t[name].groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
        stats = per_key.agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("keys"),
                            F.max("__n").alias("top_rows"),
                            F.min_by("__k", F.struct((-F.col("__n")).alias("n"), F.col("__k").alias("k")))
                            .alias("top_key"))
        parts.append(stats.select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "rows", "keys",
                                  F.col("top_key").cast("string").alias("top_key"), "top_rows",
                                  (F.col("top_rows") / F.col("rows")).alias("top_share")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


KEY_SKEW_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{key}' AS key_column, sum(n) AS rows, count(*) AS keys, "
    f"CAST(arg_min(k, (-n, k)) AS VARCHAR) AS top_key, max(n) AS top_rows, max(n) / sum(n) AS top_share "
    f"FROM (SELECT {key} AS k, count(*) AS n FROM {name} GROUP BY 1)"
    for name, key in SKEW_KEYS)
