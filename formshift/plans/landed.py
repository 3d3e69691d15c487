"""Jobs over extracts landed by application.

Landing costs one shuffle of each table.  It pays as soon as several jobs join or
group the same extracts by application, as each of them then works bucket by bucket.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.operators.joins import gate
from formshift.operators.reshape import latest_per_key
from formshift.sources.landing import land_by_application
from formshift.sources.snapshots import new_run_dir
from formshift.sources.tables import load_many

# The column that names the application in each extract.
APPLICATION_KEYS = {"forms": "refid", "form_fields": "refid", "form_labels": "refid", "work_items": "ref_id"}
SIZE_COLUMNS = ["refid", "process_code", "last_seq", "n_fields", "n_labels"]


def application_sizes(t: Mapping[str, DataFrame]) -> DataFrame:
    """Latest version, key/value rows and label rows of each registered application; repeated rows count once."""
    latest = latest_per_key(gate(t["forms"].select("refid", "process_code", "seq"), t["work_items"], "refid", "ref_id"),
                            ["refid"], [F.col("seq")]).withColumnRenamed("seq", "last_seq")
    for name, row, out in (("form_fields", "row_no", "n_fields"), ("form_labels", "num_seq", "n_labels")):
        counted = t[name].groupBy(F.col("refid").alias("of")).agg(F.count_distinct(row).alias(out))
        latest = (latest.join(counted, F.col("refid") == F.col("of"), "left").drop("of")
                  .withColumn(out, F.coalesce(out, F.lit(0).cast("bigint"))))
    return latest.select(*SIZE_COLUMNS)


def size_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each registered application holds, so that runs can be planned and large ones moved by themselves."""
    landed = land_by_application(spark, load_many(spark, source_dir, APPLICATION_KEYS), APPLICATION_KEYS,
                                 new_run_dir(spark, "landed"))
    return landed.apply(application_sizes)


SIZE_APPLICATIONS_SQL = """
WITH f AS (SELECT refid, arg_max(process_code, seq) AS process_code, max(seq) AS last_seq FROM forms
           WHERE refid IN (SELECT ref_id FROM work_items) GROUP BY 1),
d AS (SELECT refid, count(DISTINCT row_no) AS n FROM form_fields GROUP BY 1),
l AS (SELECT refid, count(DISTINCT num_seq) AS n FROM form_labels GROUP BY 1)
SELECT f.refid, f.process_code, f.last_seq, coalesce(d.n, 0) AS n_fields, coalesce(l.n, 0) AS n_labels
FROM f LEFT JOIN d ON d.refid = f.refid LEFT JOIN l ON l.refid = f.refid
"""
