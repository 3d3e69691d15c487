"""Contract-extension payloads: JSON text shredded into staging rows, then headers.

Each payload is one flat JSON object, parsed once into a map.  The map tells an
absent key (a reject) from an explicit JSON null (accepted); text that is no
single object from start to end gives no map.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.functions import clean
from formshift.operators.joins import creator_crosswalk, remap_key
from formshift.operators.select import Result, map_columns
from formshift.plans import sqlparts as q
from formshift.sources.snapshots import ACCEPTED, new_run_dir, write_judged
from formshift.sources.tables import load, load_many

# Keys of an extension payload, in their documented order.
PAYLOAD_KEYS = (
    "REF_ID", "PROCESS_ID", "PROCESS_NAME", "STATUS_ID", "CREATED_BY", "CREATED_ON", "FORM_REF", "BLOCK_ID",
    "FILEREF", "COMMENTS_ID", "BLOCK_TYPE", "BID_ROUND", "BLOCK_NAME", "CONSORTIUM", "APPLICATION_DATE",
    "BALANCE_RESERVE", "FISCAL_PARAMETERS_1", "FISCAL_PARAMETERS_2", "FISCAL_PARAMETERS_3", "FISCAL_PARAMETERS_4",
    "REVISED_FIELD_DEVELOPMENT_PLAN", "COMMENTS", "DECLARATION", "NAME_AUTHORISED_SIGNATORY_CONTRACTOR",
    "DESIGNATION", "EXTENSION_START_DATE", "EXTENSION_END_DATE",
)
OPTIONAL_KEYS = ("EXTENSION_START_DATE", "EXTENSION_END_DATE")
REQUIRED_KEYS = tuple(k for k in PAYLOAD_KEYS if k not in OPTIONAL_KEYS)
STAGING_COLUMNS = ["refid", "process_id", "block_name", "consortium", "created_by_legacy", "application_date",
                   "extension_start", "extension_end", "fiscal_1", "fiscal_2", "fiscal_3", "fiscal_4", "declaration"]


def parse_payload(df: DataFrame, col: str) -> DataFrame:
    """Add ``__p`` (key to value) and ``__missing`` (required keys absent), both NULL when the text is malformed."""
    # The parser stops at the end of the first value.  So the text is put into a list before an object that holds the
    # text's own hash: only a text that is one value throughout gives a list of these two.
    mark = F.xxhash64(col).cast("string")
    listed = F.from_json(F.concat(F.lit("["), F.col(col), F.lit(',{"mark":"'), mark, F.lit('"}]')),
                         "array<map<string,string>>", {"allowSingleQuotes": "false"})
    # Filters on what a generator makes stay behind it; else each would parse the text again.
    parsed = df.select("*", F.explode_outer(F.array(listed)).alias("__l"))
    whole = (F.size("__l") == 2) & (F.try_element_at("__l", F.lit(2))["mark"] == mark)
    payload = F.when(whole, F.try_element_at("__l", F.lit(1)))
    missing = F.array_except(F.array(*[F.lit(k) for k in REQUIRED_KEYS]), F.map_keys(payload))
    return parsed.withColumns({"__p": payload, "__missing": missing}).drop("__l")


def judged_payloads(form_json: DataFrame) -> DataFrame:
    """A staging row for each distinct input row, with the ``reason`` to turn it away or NULL."""
    rows = parse_payload(form_json.dropDuplicates(), "sc_form_data_a")
    reason = (F.when(F.col("__missing").isNull(), F.lit("malformed"))
              .when(F.size("__missing") > 0, F.concat(F.lit("missing keys: "), F.array_join("__missing", ","))))
    p = F.col("__p")

    def fiscal(n: int) -> Column:
        return clean.to_flag(p[f"FISCAL_PARAMETERS_{n}"], "YES", whitespace=True)

    return map_columns(rows, {
        "refid": "refid", "process_id": p["PROCESS_ID"].try_cast("int"), "block_name": p["BLOCK_NAME"],
        "consortium": p["CONSORTIUM"], "created_by_legacy": p["CREATED_BY"],
        "application_date": clean.parse_date(p["APPLICATION_DATE"], clean.DATE_FORMATS_SHORT),
        "extension_start": clean.parse_date(p["EXTENSION_START_DATE"], clean.DATE_FORMATS_SHORT),
        "extension_end": clean.parse_date(p["EXTENSION_END_DATE"], clean.DATE_FORMATS_SHORT),
        **{f"fiscal_{n}": fiscal(n) for n in range(1, 5)},
        "declaration": F.when(p["DECLARATION"] == F.lit("Y"), 1).otherwise(0), "reason": reason,
    }, order=[*STAGING_COLUMNS, "reason"])


def shred(form_json: DataFrame) -> Result:
    """Accepted payloads as staging rows; rejects as ``(refid, reason)``."""
    rows = judged_payloads(form_json)
    return Result(rows.where("reason IS NULL").drop("reason"), rows.where("reason IS NOT NULL").select("refid", "reason"))


def shred_extension_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging table of accepted payloads; rejects are stored beside it."""
    stored = write_judged(judged_payloads(load(spark, source_dir, "form_json")), "reason",
                          new_run_dir(spark, "extension_payloads"), "staging")
    return stored.part(ACCEPTED).drop("reason")


def _key_sql(k: str) -> str:
    return f"json_extract_string(j, '$.{k}')"


_VALID_SQL = "coalesce(json_valid(j), FALSE) AND json_type(j) = 'OBJECT'"
_HAS_ALL_SQL = " AND ".join(f"list_contains(json_keys(j), '{k}')" for k in REQUIRED_KEYS)


def _flag_sql(x: str, value: str) -> str:
    return f"CASE WHEN upper({q.strip_ws(x)}) = '{value}' THEN 1 ELSE 0 END"


SHRED_EXTENSION_JSON_SQL = f"""
SELECT refid, TRY_CAST({_key_sql('PROCESS_ID')} AS INTEGER) AS process_id, {_key_sql('BLOCK_NAME')} AS block_name,
       {_key_sql('CONSORTIUM')} AS consortium, {_key_sql('CREATED_BY')} AS created_by_legacy,
       {q.parse_date(_key_sql('APPLICATION_DATE'), q.SHORT_FORMATS)} AS application_date,
       {q.parse_date(_key_sql('EXTENSION_START_DATE'), q.SHORT_FORMATS)} AS extension_start,
       {q.parse_date(_key_sql('EXTENSION_END_DATE'), q.SHORT_FORMATS)} AS extension_end,
       {', '.join(f"{_flag_sql(_key_sql(f'FISCAL_PARAMETERS_{n}'), 'YES')} AS fiscal_{n}" for n in range(1, 5))},
       CASE WHEN {_key_sql('DECLARATION')} = 'Y' THEN 1 ELSE 0 END AS declaration
FROM (SELECT DISTINCT refid, sc_form_data_a AS j, created_on FROM form_json)
WHERE {_VALID_SQL} AND {_HAS_ALL_SQL}
"""

EXTENSION_HEADER_COLUMNS = ["application_number", "created_by", "block_name", "extension_start", "extension_end",
                            "declaration_checkbox", "current_status", "is_active", "is_migrated"]


def extension_header(t: Mapping[str, DataFrame]) -> Result:
    rows = parse_payload(t["form_json"].select("refid", "sc_form_data_a").dropDuplicates(), "sc_form_data_a")
    ok = rows.filter(F.size("__missing") == 0)
    p = F.col("__p")
    ok = ok.withColumn("__creator", p["CREATED_BY"])
    ok = remap_key(ok, creator_crosswalk(t["user_map"]), "__creator", "new_created_by", "null")
    out = map_columns(ok, {
        "application_number": "refid", "created_by": "new_created_by", "block_name": p["BLOCK_NAME"],
        "extension_start": clean.parse_date(p["EXTENSION_START_DATE"], clean.DATE_FORMATS_SHORT),
        "extension_end": clean.parse_date(p["EXTENSION_END_DATE"], clean.DATE_FORMATS_SHORT),
        "declaration_checkbox": F.coalesce(p["DECLARATION"] == F.lit("Y"), F.lit(False)),
    }, {"current_status": ("DRAFT", "string"), "is_active": (1, "int"), "is_migrated": (1, "int")},
        EXTENSION_HEADER_COLUMNS)
    return Result(out)


def staged_extensions(t: Mapping[str, DataFrame]) -> Result:
    """The staging rows and the payloads turned away, by application number."""
    staged = shred(t["form_json"])
    return Result(staged.output.withColumnRenamed("refid", "application_number"), staged.rejects)


def migrate_extension_header(spark: SparkSession, source_dir: str) -> DataFrame:
    return extension_header(load_many(spark, source_dir, ["form_json", "user_map"])).output


EXTENSION_HEADER_SQL = f"""
SELECT refid AS application_number, u.user_id AS created_by, {_key_sql('BLOCK_NAME')} AS block_name,
       {q.parse_date(_key_sql('EXTENSION_START_DATE'), q.SHORT_FORMATS)} AS extension_start,
       {q.parse_date(_key_sql('EXTENSION_END_DATE'), q.SHORT_FORMATS)} AS extension_end,
       coalesce({_key_sql('DECLARATION')} = 'Y', FALSE) AS declaration_checkbox,
       'DRAFT' AS current_status, 1 AS is_active, 1 AS is_migrated
FROM (SELECT DISTINCT refid, sc_form_data_a AS j FROM form_json) s
LEFT JOIN {q.CREATORS_MIGRATED} u ON u.migrated_user_id = {_key_sql('CREATED_BY')}
WHERE {_VALID_SQL} AND {_HAS_ALL_SQL}
"""
