"""Edge cases of the library's operators on small hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from formshift.functions import clean
from formshift.operators import joins, numbering, positions, reshape, select


def test_repeat_stats_counts_exactly_with_nulls(spark):
    rows = [("a", None), ("a", None), (None, "a"), ("b", "c"), ("b", "c"), ("b", "c"), ("d", "e")]
    df = spark.createDataFrame(rows, "x string, y string")
    r = reshape.repeat_stats(df).first()
    assert (r.total_rows, r.distinct_rows, r.max_copies) == (7, 4, 3)
    by = {x.g: x for x in reshape.repeat_stats(df.withColumn("g", F.coalesce("x", F.lit("z"))), ["g"]).collect()}
    assert by["b"].total_rows == 3 and by["b"].distinct_rows == 1 and by["d"].max_copies == 1


def test_numbering_spreads_a_hot_key_and_ignores_partitioning(spark):
    rows = [("hot", i) for i in range(500)] + [("cold", i) for i in (5, 3, 9)]
    df = spark.createDataFrame(rows, "k string, v int")
    a = {(r.k, r.v): r.n for r in numbering.number_within(df.repartition(7), ["k"], ["v"], "n").collect()}
    b = {(r.k, r.v): r.n for r in numbering.number_within(df.repartition(2), ["k"], ["v"], "n", ).collect()}
    assert a == b
    assert a[("hot", 0)] == 1 and a[("hot", 499)] == 500 and a[("cold", 3)] == 1 and a[("cold", 9)] == 3
    ids = numbering.dense_ids(df, "k", 100).collect()
    assert sorted((r.k, r.id) for r in ids) == [("cold", 100), ("hot", 101)]


def test_last_value_pivot_keeps_null_and_orders_ties(spark):
    rows = [("r", 1, "Period from", "1/1/2020"), ("r", 2, "Period from", None),
            ("r", 3, "Period to", "b"), ("r", 3, "Period to", None), ("s", 1, "Other", "x")]
    df = spark.createDataFrame(rows, "refid string, num_seq int, label_text string, label_value string")
    out = {r.refid: r for r in reshape.pivot_last(df, ["refid"], {"f": "Period from", "t": "Period to"},
                                                  "label_text", "label_value",
                                                  [F.col("num_seq"), F.col("label_value")]).collect()}
    assert out["r"].f is None and out["r"].t == "b" and out["r"]["__has_f"]
    assert out["s"].f is None and out["s"]["__has_f"] is None


def test_first_and_latest_per_key_with_null_order(spark):
    rows = [("a", 1, None, "x"), ("a", 1, "2", "y"), ("a", 0, "9", "z")]
    df = spark.createDataFrame(rows, "k string, s int, c string, v string")
    latest = reshape.latest_per_key(df, ["k"], [F.col("s"), F.col("c")]).first()
    first = reshape.first_per_key(df, ["k"], [F.col("s"), F.col("c")]).first()
    assert latest.v == "y" and first.v == "z"


def test_positions_do_not_bridge_gaps(spark):
    rows = [("r", 1, "Anchor", "x"), ("r", 4, "Date", "d"), ("q", 1, "Anchor", "y"), ("q", 3, "Date", "e"), ("q", 3, "Date", "f")]
    labels = spark.createDataFrame(rows, "refid string, pos int, label string, value string")
    date, anchor = F.when(F.col("label") == "Date", F.col("value")), F.col("label") == "Anchor"
    found = labels.select("refid", "label", positions.greatest_near(date, "refid", "pos", 2).alias("at"),
                          positions.greatest_near(date, "refid", "pos", 1, 3).alias("within"),
                          positions.lowest_value(~anchor, "refid", "pos", "value").alias("lowest"),
                          positions.first_position(~anchor, "refid", "pos").alias("first"),
                          positions.all_anchors(F.col("value"), ~anchor, "refid").alias("all"))
    assert {tuple(r)[0]: tuple(r)[2:] for r in found.filter("label = 'Anchor'").collect()} == {
        "r": (None, "d", "d", 4, ["d"]), "q": ("f", "f", "e", 3, ["e", "f"])}


def test_update_by_key_overwrites_with_null_and_never_inserts(spark):
    from formshift.operators.joins import update_by_key

    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    changes = spark.createDataFrame([("a", None), ("z", 9)], "__k string, __v int")
    out = {r.k: r.v for r in update_by_key(target, changes, "k", "__k", {"v": F.col("__v")}).collect()}
    assert out == {"a": None, "b": 2}


def test_join_any_matches_once(spark):
    df = spark.createDataFrame([("w1", "A", "A", "B")], "id string, c1 string, c2 string, c3 string")
    other = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "name string, n int")
    got = sorted(r.n for r in joins.join_any(df, ["c1", "c2", "c3"], other, "name").collect())
    assert got == [1, 2]


def test_unpivot_keeps_null_measures(spark):
    df = spark.createDataFrame([("28", "1.5", None)], "label_no string, m1 string, m2 string")
    spec = spark.createDataFrame([("28", "m1"), ("28", "m2")], "label_no string, measure string")
    got = {r.measure: r.amount for r in reshape.unpivot_measures(df, spec, ["label_no"], ["m1", "m2"]).collect()}
    assert got == {"m1": "1.5", "m2": None}


def test_routes_and_rejects(spark):
    df = spark.createDataFrame([(1,), (18,), (40,), (None,)], "a int")
    tagged = df.select("a", select.range_tag("a", {"x": (1, 17), "p": (18, 25)}).alias("route")).collect()
    assert dict(map(tuple, tagged)) == {1: "x", 18: "p", 40: None, None: None}
    res = select.split_rejects(df, {"big": F.col("a") > 10, "missing": F.col("a").isNull()}, ["a"])
    assert res.output.count() == 1 and {r.reasons for r in res.rejects.collect()} == {"big", "missing"}
    assert select.delete_where(df, F.col("a") > 10).count() == 2


def test_cleaning_helpers(spark):
    # Made up for the test: legacy spellings seen in form cells.
    rows = [(" 5/4/2021 ", "A (60%), B", "A(60),B(40)", " yes\t", "Rs 12.50 due", "2021-04-01 10:00:00")]
    df = spark.createDataFrame(rows, "d string, s1 string, s2 string, f string, n string, ts string")
    r = df.select(clean.parse_date("d").alias("d"), clean.recode_shares_lenient("s1").alias("s1"),
                  clean.recode_shares_integer("s2").alias("s2"), clean.to_flag("f", whitespace=True).alias("f"),
                  clean.extract_number("n").alias("n"),
                  clean.fiscal_year(F.to_timestamp("ts")).alias("fy")).first()
    assert str(r.d) == "2021-04-05" and r.s1 == "A>>60>>20>>,B>>100>>20>>" and r.s2 == "A>>60>>0, B>>40>>0"
    assert r.f == 1 and str(r.n) == "12.50" and r.fy == "2021-2022"


def test_strict_dates_have_short_days_and_months(spark):
    texts = ["5/4/2021", "05/04/2021", "010/2/2020", "1/002/2020", " 5/4/2021", "31/2/2021", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    assert [r[0] and str(r[0]) for r in df.select(clean.strict_date("d")).collect()] == ["2021-04-05"] * 2 + [None] * 5


def test_append_by_name_and_defaults(spark):
    import os
    import tempfile

    from formshift.sources.snapshots import append

    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    append(spark.createDataFrame([(1, "a")], "id int, name string"), target)
    append(spark.createDataFrame([("b", 2)], "name string, id int"), target)
    assert sorted((r.id, r.name) for r in spark.read.parquet(target).collect()) == [(1, "a"), (2, "b")]
    df = spark.createDataFrame([(None,), ("x",)], "note string")
    out = select.with_defaults(df, {"is_migrated": (1, "int")}, {"note": "none"}, "2024-04-01 00:00:00",
                               ["created_on"]).collect()
    assert [(r.note, r.is_migrated, str(r.created_on)) for r in out] == [
        ("none", 1, "2024-04-01 00:00:00"), ("x", 1, "2024-04-01 00:00:00")]


def test_skew_join_equals_plain_join(spark):
    left = spark.createDataFrame([(1, "hot"), (2, "hot"), (3, "cold"), (4, "none"), (5, None)], "id int, k string")
    right = spark.createDataFrame([("hot", i) for i in range(40)] + [("cold", 1), ("cold", 2), (None, 9)],
                                  "rk string, v int")
    for how in ("inner", "left"):
        want = sorted(map(tuple, left.join(right, left["k"] == right["rk"], how).collect()), key=repr)
        got = sorted(map(tuple, joins.skew_join(left, right, "k", "rk", how, buckets=4, hot_rows=5).collect()),
                     key=repr)
        assert got == want


def test_canonical_answers_fiscal_text_and_filled_flags(spark):
    df = spark.createDataFrame([(" yes ", "2021-03-31 23:59:59"), ("0", "not a time"), ("maybe", None), (None, "")],
                               "a string, t string")
    rows = df.select(clean.canonicalize("a").alias("strict"),
                     clean.canonicalize("a", null_values=["0"], keep_other=True).alias("lenient"),
                     clean.fiscal_year("t", fallback="NA").alias("fy"), clean.filled_flag("a").alias("f")).collect()
    assert [(r.strict, r.lenient, r.fy, r.f) for r in rows] == [
        ("Yes", "Yes", "2020-2021", 0), (None, None, "NA", 0), (None, "maybe", "NA", 0), (None, None, "NA", 1)]


def test_shuffle_sizing_follows_input_size(spark, sf_dir):
    import os

    from formshift.session import input_bytes, size_shuffle

    paths = [os.path.join(sf_dir, "form_fields.parquet")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert input_bytes(spark, paths) == os.path.getsize(paths[0])
        assert size_shuffle(spark, paths, floor=3) == 3
        assert size_shuffle(spark, paths, expansion=1.0, target_bytes=1 << 16, floor=1) > 3
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_lookups_membership_tags_and_unions(spark):
    df = spark.createDataFrame([("A", " 12 ", "PSC"), ("B", "12", "NELP"), ("C", None, "PSC")],
                               "k string, num string, regime string")
    dim = spark.createDataFrame([(12, "PSC", 500), (12, "NELP", 501)], "n int, r string, block bigint")
    got = {r.k: r.block for r in joins.lookup(df, dim, [F.trim("num").try_cast("int"), F.col("regime")],
                                              ["n", "r"]).collect()}
    assert got == {"A": 500, "B": 501, "C": None}
    labels = spark.createDataFrame([("A",), ("A",), ("Z",)], "v string")
    assert sorted(r.k for r in joins.keep_if_in(df, "k", labels, "v").collect()) == ["A"]
    padded = reshape.union_all(df.select("k"), spark.createDataFrame([(1,)], "extra int"))
    assert padded.columns == ["k", "extra"] and padded.count() == 4
    flags = select.live_rows(spark.createDataFrame([(" 1",), ("1 ",), ("Y",), (None,)], "s string"), {"s": "1"})
    assert flags.count() == 2


def test_command_line_lists_and_runs_a_job(spark, sf_dir, capsys):
    import os
    import tempfile

    from formshift import cli

    assert cli.main(["list"], spark) == 0
    listed = capsys.readouterr().out.split()
    assert "migrate_auditor_header" in listed and "pivot_form_fields" in listed and len(listed) > 50
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "auditor")
    assert cli.main(["run", "migrate_auditor_header", "--source", sf_dir, "--out", out], spark) == 0
    assert int(capsys.readouterr().out.strip()) == spark.read.parquet(out).count() > 0


def test_numbering_an_empty_input(spark):
    empty = spark.createDataFrame([], "k string, v int")
    assert numbering.dense_ids(empty, "k", 1).count() == 0
    assert numbering.number_within(empty, ["k"], ["v"], "n").count() == 0
