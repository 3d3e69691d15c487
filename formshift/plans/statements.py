"""Production and pricing statements from the sparse multi-grid extract.

``statement_lines`` holds several grids per statement, told apart by
``table_class`` and ``label_no``.  The levy unpivot reads the extract once:
each source row meets a small literal specification (six rows, broadcast)
that names the measure, hydrocarbon and units of every output row, and a
CASE expression picks the named measure.  Measures are text; blank or NULL
becomes NULL and any other non-numeric text rejects its row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.functions import clean
from formshift.operators.reshape import latest_batch, unpivot_measures
from formshift.operators.select import Result, header_stamp, map_columns, split_rejects
from formshift.plans import sqlparts as q
from formshift.sources.tables import load

LIVE = "17"


def live_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("active") == F.lit(LIVE))


def measure_problem(cols: Sequence[str]):
    """True when any listed measure holds text other than NULL, '' or a plain number."""
    bad = F.lit(False)
    for c in cols:
        v = F.col(c)
        bad = bad | F.coalesce(v.isNotNull() & (v != F.lit("")) & ~clean.is_plain_number(F.trim(v)), F.lit(False))
    return bad


def measure(c: str):
    return clean.to_decimal(c, 38, 10)


def _measure_sql(x: str) -> str:
    return q.to_decimal(x, 38, 10)


def _problem_sql(cols: Sequence[str]) -> str:
    return " OR ".join(f"coalesce({c} IS NOT NULL AND {c} <> '' AND NOT {q.plain_number(f'trim({c})')}, FALSE)"
                       for c in cols)


# -- production statement header ---------------------------------------------------------------

PRODUCTION_COLUMNS = ["statement_id", "batch_seq", "month_name", "year", "process_id", "current_status",
                      "is_active", "is_migrated"]


def production_statement(lines: DataFrame) -> Result:
    batch = latest_batch(lines.select("prod_val_sta_id", "seq", "active", "table_class", "label_no", "label_value"),
                         "prod_val_sta_id", "seq", F.col("active") == F.lit(LIVE))
    month = F.max(F.when((F.col("table_class") == "STATEMENT") & (F.col("label_no") == "1"), F.col("label_value")))
    year = F.max(F.when(F.col("label_no") == "2", F.col("label_value")))
    h = batch.groupBy("prod_val_sta_id", "seq").agg(month.alias("__month"), year.alias("__year"))
    out = map_columns(h, {"statement_id": "prod_val_sta_id", "batch_seq": "seq",
                          "month_name": clean.month_name("__month"),
                          "year": F.when(F.col("__year").rlike(clean.ALL_DIGITS), F.col("__year").try_cast("int"))},
                      header_stamp(35), PRODUCTION_COLUMNS)
    return Result(out)


def migrate_production_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    return production_statement(load(spark, source_dir, "statement_lines")).output


_MONTHS_SQL = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in clean.MONTH_NAMES.items())

PRODUCTION_STATEMENT_SQL = f"""
WITH b AS (SELECT prod_val_sta_id, max(seq) AS seq FROM statement_lines WHERE active = '17' GROUP BY 1),
r AS (SELECT s.prod_val_sta_id, s.seq,
             max(CASE WHEN s.table_class = 'STATEMENT' AND s.label_no = '1' THEN s.label_value END) AS m,
             max(CASE WHEN s.label_no = '2' THEN s.label_value END) AS y
      FROM statement_lines s JOIN b USING (prod_val_sta_id, seq) GROUP BY 1, 2)
SELECT prod_val_sta_id AS statement_id, seq AS batch_seq, CASE m {_MONTHS_SQL} END AS month_name,
       CASE WHEN regexp_full_match(y, '[0-9]+') THEN TRY_CAST(y AS INTEGER) END AS year,
       35 AS process_id, 'DRAFT' AS current_status, 1 AS is_active, 1 AS is_migrated
FROM r
"""

# -- production field details ------------------------------------------------------------------

FIELD_MEASURES = ("oil_mt", "oil_bbl", "a_gas_m3", "na_gas_m3")
FIELD_DETAIL_COLUMNS = ["statement_id", "seq", "label_no", "field_name", *FIELD_MEASURES, "remarks", "is_active",
                        "is_migrated"]


def production_field_details(lines: DataFrame) -> Result:
    rows = live_lines(lines).filter(F.col("table_class") == F.lit("FORM4")).dropDuplicates()
    checked = split_rejects(rows, {"non_numeric_measure": measure_problem(FIELD_MEASURES)},
                            ["prod_val_sta_id", "seq", "label_no"])
    out = map_columns(checked.output, {"statement_id": "prod_val_sta_id", "seq": "seq", "label_no": "label_no",
                                       "field_name": "label_text", **{m: measure(m) for m in FIELD_MEASURES},
                                       "remarks": "remarks"},
                      {"is_active": (1, "int"), "is_migrated": (1, "int")}, FIELD_DETAIL_COLUMNS)
    return Result(out, checked.rejects)


def migrate_production_field_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return production_field_details(load(spark, source_dir, "statement_lines")).output


PRODUCTION_FIELD_DETAILS_SQL = f"""
SELECT prod_val_sta_id AS statement_id, seq, label_no, label_text AS field_name,
       {', '.join(f'{_measure_sql(m)} AS {m}' for m in FIELD_MEASURES)}, remarks, 1 AS is_active, 1 AS is_migrated
FROM (SELECT DISTINCT * FROM statement_lines WHERE active = '17' AND table_class = 'FORM4')
WHERE NOT ({_problem_sql(FIELD_MEASURES)})
"""

# -- pricing form 5C levies --------------------------------------------------------------------

# Particulars of the levy grid, by label text, and their ids.
PARTICULARS = {"Crude and Natural gas": 1, "Royalty": 2, "CESS": 3, "NCCD": 4, "Ed & H.Ed Cess on cess": 5}
# Levy unpivot: (label_no, measure, hydrocarbon id, unit for particular 1, unit for the others).
LEVY_SPEC = [
    ("28", "OIL_USD", 25, 28, 31),
    ("28", "OIL_INR", 25, 29, 32),
    ("28", "GAS_USD", 26, 28, 31),
    ("28", "GAS_INR", 26, 29, 32),
    ("32", "GAS_USD", 27, 30, 31),
    ("32", "GAS_INR", 27, 124, 32),
]
LEVY_COLUMNS = ["statement_id", "seq", "label_no", "field_name", "particular_id", "measure", "hydrocarbon_id",
                "unit_id", "amount"]


def measure_column(name: str) -> str:
    return "mthly_roy_" + name.lower()


def levy_spec(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(LEVY_SPEC, "label_no string, measure string, hydrocarbon_id int, "
                                            "unit_first int, unit_other int")


def pricing_levies(lines: DataFrame) -> Result:
    spark = lines.sparkSession
    live = live_lines(lines)
    rows = live.filter((F.col("table_class") == "FORM5C") & F.col("label_no").isin("28", "32")
                       & F.col("label_text").isin(list(PARTICULARS)))
    used = {no: sorted({measure_column(m) for n, m, *_ in LEVY_SPEC if n == no}) for no in ("28", "32")}
    bad = F.when(F.col("label_no") == "28", measure_problem(used["28"])).otherwise(measure_problem(used["32"]))
    checked = split_rejects(rows, {"non_numeric_measure": bad}, ["prod_val_sta_id", "seq", "label_no", "label_text"])
    names = (live.filter((F.col("table_class") == "FORM5C") & (F.col("label_no") == "27"))
             .select(F.col("prod_val_sta_id").alias("__ns"), F.col("seq").alias("__nq"),
                     F.col("label_value").alias("field_name")))
    named = checked.output.join(names, (F.col("prod_val_sta_id") == F.col("__ns")) & (F.col("seq") == F.col("__nq")),
                                "left")
    # The specification is a six-row literal table: broadcasting it is bounded.
    picked = {m: measure(measure_column(m)) for m in sorted({m for _, m, *_ in LEVY_SPEC})}
    spread = unpivot_measures(named, levy_spec(spark), ["label_no"], picked, "measure", "__amount")
    particular = clean.decode("label_text", PARTICULARS)
    out = map_columns(spread, {
        "statement_id": "prod_val_sta_id", "seq": "seq", "label_no": "label_no", "field_name": "field_name",
        "particular_id": particular.cast("int"), "measure": "measure", "hydrocarbon_id": "hydrocarbon_id",
        "unit_id": F.when(particular == 1, F.col("unit_first")).otherwise(F.col("unit_other")),
        "amount": "__amount",
    })
    return Result(out, checked.rejects)


def migrate_pricing_levies(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing_levies(load(spark, source_dir, "statement_lines")).output


def _levy_branch(no: str, m: str, hc: int, u1: int, u2: int) -> str:
    col = measure_column(m)
    particulars = ", ".join(f"'{k}'" for k in PARTICULARS)
    pid = "CASE s.label_text " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in PARTICULARS.items()) + " END"
    used = sorted({measure_column(x) for n, x, *_ in LEVY_SPEC if n == no})
    return (f"SELECT s.prod_val_sta_id AS statement_id, s.seq, s.label_no, f.label_value AS field_name, "
            f"{pid} AS particular_id, '{m}' AS measure, {hc} AS hydrocarbon_id, "
            f"CASE WHEN s.label_text = 'Crude and Natural gas' THEN {u1} ELSE {u2} END AS unit_id, "
            f"{_measure_sql('s.' + col)} AS amount "
            f"FROM statement_lines s LEFT JOIN statement_lines f ON f.prod_val_sta_id = s.prod_val_sta_id "
            f"AND f.seq = s.seq AND f.active = '17' AND f.table_class = 'FORM5C' AND f.label_no = '27' "
            f"WHERE s.active = '17' AND s.table_class = 'FORM5C' AND s.label_no = '{no}' "
            f"AND s.label_text IN ({particulars}) AND NOT ({_problem_sql(['s.' + c for c in used])})")


PRICING_LEVIES_SQL = "\nUNION ALL\n".join(_levy_branch(*spec) for spec in LEVY_SPEC)

# -- pricing forms 6A and 6B sales -------------------------------------------------------------

# Sales grid rows: role flag -> (table class, label number).
SALES_TAGS = {"is_customer": ("FORM6A", "42"), "is_refinery": ("FORM6A", "50"), "is_sales": ("FORM6B", "65"),
              "is_appropriation": ("FORM6B", "67")}
# Sales amounts -> source measure columns.
SALES_MEASURES = {"roy_oil_usd": "mthly_roy_oil_usd", "roy_oil_inr": "mthly_roy_oil_inr",
                  "roy_gas_usd": "mthly_roy_gas_usd", "roy_gas_inr": "mthly_roy_gas_inr", "qty_mt": "oil_mt"}
SALES_COLUMNS = ["statement_id", "seq", "form", "label_no", "buyer", *SALES_TAGS, *SALES_MEASURES]


def pricing_sales(lines: DataFrame) -> Result:
    keep = F.lit(False)
    tags = {}
    for tag, (cls, no) in SALES_TAGS.items():
        hit = (F.col("table_class") == cls) & (F.col("label_no") == no)
        keep = keep | hit
        tags[tag] = F.when(hit, 1).otherwise(0)
    rows = live_lines(lines).filter(keep)
    checked = split_rejects(rows, {"non_numeric_measure": measure_problem(list(SALES_MEASURES.values()))},
                            ["prod_val_sta_id", "seq", "table_class", "label_no"])
    out = map_columns(checked.output, {
        "statement_id": "prod_val_sta_id", "seq": "seq",
        "form": F.when(F.col("table_class") == "FORM6A", F.lit("6A")).otherwise(F.lit("6B")),
        "label_no": "label_no", "buyer": "label_value", **tags,
        **{out: measure(src) for out, src in SALES_MEASURES.items()},
    })
    return Result(out, checked.rejects)


def migrate_pricing_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing_sales(load(spark, source_dir, "statement_lines")).output


def sales_by_form(lines: DataFrame) -> dict[str, DataFrame]:
    """The 6A and 6B rows as separate outputs, one per target table."""
    out = pricing_sales(lines).output
    return {form: out.filter(F.col("form") == form) for form in ("6A", "6B")}


PRICING_SALES_SQL = f"""
SELECT prod_val_sta_id AS statement_id, seq, CASE table_class WHEN 'FORM6A' THEN '6A' ELSE '6B' END AS form,
       label_no, label_value AS buyer,
       {', '.join(f"CASE WHEN table_class = '{c}' AND label_no = '{n}' THEN 1 ELSE 0 END AS {t}"
                  for t, (c, n) in SALES_TAGS.items())},
       {', '.join(f'{_measure_sql(src)} AS {o}' for o, src in SALES_MEASURES.items())}
FROM statement_lines
WHERE active = '17' AND ((table_class = 'FORM6A' AND label_no IN ('42', '50'))
                         OR (table_class = 'FORM6B' AND label_no IN ('65', '67')))
  AND NOT ({_problem_sql(list(SALES_MEASURES.values()))})
"""
