"""Single odd values are rejected or read as nothing; they never stop a job.  All values are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from formshift.functions import clean
from formshift.plans import extension, ingest, users
from formshift.session import scratch_dir
from formshift.sources.tables import load


def test_numbers_that_do_not_fit(spark):
    rows = spark.createDataFrame([("9" * 32,), ("12.50",), ("x",), ("",), (None,)], "v string")
    found = rows.select(clean.to_decimal("v", 30, 2), clean.bad_number("v", 30, 2)).collect()
    assert [(None if a is None else float(a), b) for a, b in found] == [
        (None, True), (12.5, False), (None, True), (None, False), (None, False)]


def test_long_days_and_months(spark):
    texts = ["005/04/2021", "5/004/2021", "05/04/2021", "2021-4-05", "2021-004-05"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(clean.parse_date("t")).collect()
    assert [r[0] is not None for r in found] == [False, False, True, True, False]


def test_only_one_whole_json_object_is_well_formed(spark):
    good = "{" + ",".join(f'"{k}":"a"' for k in extension.PAYLOAD_KEYS) + "}"
    texts = [good, f" {good}\n", good + " tail", good + good, f"{good},{good}", f"{good}] [{good}", f'{good},"b":{good}',
             good[:-1], f"[{good}]"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    found = extension.parse_payload(rows, "t").orderBy("i").select(F.col("__missing").isNotNull()).collect()
    assert [r[0] for r in found] == [True, True] + [False] * 7


def test_payload_keys_may_be_null_but_not_absent_and_text_is_parsed_once(spark):
    good = "{" + ",".join(f'"{k}":null' for k in extension.REQUIRED_KEYS) + "}"
    texts = [good, "{}", good.replace('"REF_ID":null,', ""), None, "", "null"]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "refid string, sc_form_data_a string")
    made = extension.shred(rows)
    reasons = {r.refid: r.reason for r in made.rejects.collect()}
    assert [r.refid for r in made.output.collect()] == ["0"]
    assert reasons["1"] == "missing keys: " + ",".join(extension.REQUIRED_KEYS) and reasons["2"] == "missing keys: REF_ID"
    assert [reasons[i] for i in "345"] == ["malformed"] * 3
    assert made.output._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_invalid_rows_claim_no_login(spark):
    columns = ("userid string, name string, email string, phone string, role string, designation string, "
               "is_locked string, user_status string, appid int")
    rest = ("1", "r", "d", "0", "ACTIVE", users.EXTERNAL_APP)
    master = spark.createDataFrame([("", "A B", "a@b.cd", *rest), ("7", "A B", "a@b.cd", *rest), ("8", "C", "A@b.cd", *rest),
                                    ("9", "D", None, *rest)], columns)
    found = users.external_users(master)
    assert [r.migrated_user_id for r in found.output.collect()] == ["7"] and found.rejects.count() == 3


def test_extracts_as_folders_behind_a_uri(spark):
    folder = os.path.join(scratch_dir(spark), "uri-extracts")
    spark.range(3).write.mode("overwrite").parquet(f"{folder}/forms")
    assert load(spark, folder if "://" in folder else f"file://{folder}", "forms").count() == 3


def test_declared_keys_keep_their_names(spark):
    items = spark.createDataFrame([("a",)], "REF_ID string")
    assert ingest.normalise_columns(items, ingest.declared_columns("work_items")).columns == ["ref_id"]
    assert ingest.normalise_columns(items, ingest.declared_columns("forms")).columns == ["refid"]
