"""Production and pricing statements with the headers between statement and figures.

A statement has one field header, which its production figures belong to, and one
pricing header for its levies and sales.  ``store_production`` and
``store_pricing`` write these tables with generated ids that lead from each row
to its statement.  Figures that have no header to belong to are kept apart.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.functions import clean
from formshift.operators.levels import KEPT, Level, store_levels
from formshift.operators.reshape import first_per_key
from formshift.plans import statements as st
from formshift.sources.snapshots import Routed, new_run_dir, write_snapshot
from formshift.sources.tables import load_many, small_extract

Tables = Mapping[str, DataFrame]
SOURCES = ["small_extracts", "statement_lines"]


def live_statements(t: Tables) -> DataFrame:
    """The first line of each statement that is in force."""
    lines = small_extract(t["small_extracts"].where("status = '1' AND refid IS NOT NULL").select(
        "extract", "line_no", "refid", "created_on", "contractname", "blockname", "dos_contract", "basin", "state",
        "licensee"), "statement")
    return first_per_key(lines, ["refid"], [F.col("line_no")]).withColumnRenamed("refid", "statement_id")


def _stored(df: DataFrame, run_dir: str, name: str) -> DataFrame:
    return df.sparkSession.read.parquet(write_snapshot(df, run_dir, name))


def _rows_of(rows: DataFrame, out: str) -> DataFrame:
    """(of, out): number of ``rows`` per statement."""
    return rows.groupBy(F.col("statement_id").alias("of")).agg(F.count(F.lit(1)).alias(out))


FIELD_HEADER_COLUMNS = ["statement_id", "field_name", "days_operated", "created_on", "n_figures"]


def field_headers(t: Tables, statements: DataFrame) -> DataFrame:
    """Field name and days operated of each of ``statements`` that has a field line in force."""
    fields = t["small_extracts"].where(F.col("active") == st.LIVE).where("extract = 'field'")
    days = F.when(F.col("label_value").rlike(clean.ALL_DIGITS), F.col("label_value").try_cast("decimal(38,0)"))
    found = fields.groupBy(F.col("prod_val_sta_id").alias("of")).agg(
        F.max(F.when(F.col("label_no") == "6", F.col("label_value"))).alias("field_name"),
        F.max(F.when(F.col("label_no") == "9", days)).try_cast("int").alias("days_operated"))
    return (statements.select("statement_id", "created_on").join(found, F.col("statement_id") == F.col("of"))
            .select("statement_id", "field_name", "days_operated", "created_on"))


def store_production(t: Tables, run_dir: str) -> dict[str, Routed]:
    """Write statement headers, field headers and figures, each with the ids of what is above."""
    statements = _stored(live_statements(t), run_dir, "statements")
    details = st.production_field_details(t["statement_lines"])
    write_snapshot(details.rejects, run_dir, "figure_rejects")
    figures = _stored(details.output, run_dir, "read_figures")
    headers = st.production_statement(t["statement_lines"]).output.withColumnRenamed("statement_id", "of")
    fields = (field_headers(t, statements).join(_rows_of(figures, "n_figures"), F.col("statement_id") == F.col("of"), "left")
              .withColumn("n_figures", F.coalesce("n_figures", F.lit(0).cast("bigint"))).drop("of"))
    return store_levels([
        Level("statement_header", statements.select("statement_id", "created_on")
              .join(headers, F.col("statement_id") == F.col("of"), "left").drop("of"), "statement_id"),
        Level("field_header", fields, "statement_id", "statement_header"),
        Level("figure", figures, "statement_id", "field_header"),
    ], run_dir)


def migrate_field_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    stored = store_production(load_many(spark, source_dir, SOURCES), new_run_dir(spark, "production_statements"))
    return stored["field_header"].part(KEPT).select(*FIELD_HEADER_COLUMNS)


FIELD_HEADERS_SQL = f"""
WITH s AS (SELECT DISTINCT ON (refid) refid, created_on FROM small_extracts
           WHERE extract = 'statement' AND status = '1' AND refid IS NOT NULL ORDER BY refid, line_no),
f AS (SELECT prod_val_sta_id, max(CASE WHEN label_no = '6' THEN label_value END) AS field_name,
             max(CASE WHEN label_no = '9' AND regexp_full_match(label_value, '[0-9]+')
                      THEN CAST(label_value AS INTEGER) END) AS days_operated
      FROM small_extracts WHERE extract = 'field' AND active = '17' GROUP BY 1),
d AS (SELECT statement_id, count(*) AS n FROM ({st.PRODUCTION_FIELD_DETAILS_SQL}) GROUP BY 1)
SELECT s.refid AS statement_id, f.field_name, f.days_operated, s.created_on, coalesce(d.n, 0) AS n_figures
FROM s JOIN f ON f.prod_val_sta_id = s.refid LEFT JOIN d ON d.statement_id = s.refid
"""

PRICING_HEADER_COLUMNS = ["statement_id", "block_name", "basin", "contractor_name", "contract_date_text", "state",
                          "lessee_or_licensee", "n_levies", "n_sales", "is_active", "is_migrated"]


def pricing_headers(t: Tables) -> DataFrame:
    """What the pricing form of each statement in force says about its block and licensee."""
    return live_statements(t).selectExpr(
        "statement_id", "blockname AS block_name", "basin", "contractname AS contractor_name",
        "dos_contract AS contract_date_text", "state", "licensee AS lessee_or_licensee", "1 AS is_active", "1 AS is_migrated")


def store_pricing(t: Tables, run_dir: str) -> dict[str, Routed]:
    """Write pricing headers, levies and sales, the latter with their pricing header's id."""
    levies, sales = st.pricing_levies(t["statement_lines"]), st.pricing_sales(t["statement_lines"])
    write_snapshot(levies.rejects, run_dir, "levy_rejects")
    write_snapshot(sales.rejects, run_dir, "sale_rejects")
    levy_rows, sale_rows = _stored(levies.output, run_dir, "read_levies"), _stored(sales.output, run_dir, "read_sales")
    headers = pricing_headers(t)
    for rows, out in ((levy_rows, "n_levies"), (sale_rows, "n_sales")):
        headers = (headers.join(_rows_of(rows, out), F.col("statement_id") == F.col("of"), "left").drop("of")
                   .withColumn(out, F.coalesce(out, F.lit(0).cast("bigint"))))
    return store_levels([
        Level("pricing_header", headers, "statement_id"),
        Level("levy", levy_rows, "statement_id", "pricing_header"),
        Level("sale", sale_rows, "statement_id", "pricing_header"),
    ], run_dir)


def migrate_pricing_header(spark: SparkSession, source_dir: str) -> DataFrame:
    stored = store_pricing(load_many(spark, source_dir, SOURCES), new_run_dir(spark, "pricing_statements"))
    return stored["pricing_header"].part(KEPT).select(*PRICING_HEADER_COLUMNS)


PRICING_HEADER_SQL = f"""
WITH s AS (SELECT DISTINCT ON (refid) * FROM small_extracts
           WHERE extract = 'statement' AND status = '1' AND refid IS NOT NULL ORDER BY refid, line_no),
l AS (SELECT statement_id, count(*) AS n FROM ({st.PRICING_LEVIES_SQL}) GROUP BY 1),
b AS (SELECT statement_id, count(*) AS n FROM ({st.PRICING_SALES_SQL}) GROUP BY 1)
SELECT s.refid AS statement_id, s.blockname AS block_name, s.basin, s.contractname AS contractor_name,
       s.dos_contract AS contract_date_text, s.state, s.licensee AS lessee_or_licensee,
       coalesce(l.n, 0) AS n_levies, coalesce(b.n, 0) AS n_sales, 1 AS is_active, 1 AS is_migrated
FROM s LEFT JOIN l ON l.statement_id = s.refid LEFT JOIN b ON b.statement_id = s.refid
"""
