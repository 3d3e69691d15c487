"""Stored tables that are updated part by part."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from formshift.sources.keyed import create_keyed, read_keyed, update_keyed


def _files(path):
    return {os.path.join(d, f) for d, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_an_update_writes_only_the_parts_it_touches(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    rows = spark.range(10_000).selectExpr("id", "id * 2 AS v", "'x' AS note")
    create_keyed(rows, path, "id")
    before, reader = _files(path), read_keyed(spark, path)
    changes = spark.createDataFrame([(7, None), (8, 80), (99_999, 1)], "k long, new long")
    assert 1 <= update_keyed(spark, path, "id", changes, "k", {"v": F.col("new")}) <= 3
    assert before < _files(path) and len(_files(path) - before) <= 3
    assert reader.where("id = 8").first().v == 16  # a reader from before still sees its rows
    after = {r.id: r.v for r in read_keyed(spark, path).collect()}
    assert len(after) == 10_000 and (after[7], after[8], after[9]) == (None, 80, 18)
    update_keyed(spark, path, "id", spark.createDataFrame([(8, 81)], "k long, new long"), "k", {"v": F.col("new")})
    again = {r.id: r.v for r in read_keyed(spark, path).collect()}
    assert again == after | {8: 81}
    assert update_keyed(spark, path, "id", changes.limit(0), "k", {"v": F.col("new")}) == 0
