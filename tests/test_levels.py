"""Tables of several levels: linked ids, and rows kept apart."""

from __future__ import annotations

from formshift.operators.levels import KEPT, Level, store_levels
from formshift.plans import statement_levels as sl
from formshift.sources.snapshots import new_run_dir
from formshift.sources.tables import load_many
from tests.compare import assert_same, duck


def test_three_levels(spark):
    tops = spark.createDataFrame([("b", 1), ("a", 2)], "key string, x int")
    middles = spark.createDataFrame([("a", "north"), ("b", "south"), ("z", "lost")], "key string, name string")
    leaves = spark.createDataFrame([("a", 1), ("a", 1), ("z", 3), (None, 4)], "key string, n int")
    stored = store_levels([Level("top", tops, "key"), Level("middle", middles, "key", "top"),
                           Level("leaf", leaves, "key", "middle")], new_run_dir(spark, "levels"), first_id=100)
    assert sorted(map(tuple, stored["middle"].part(KEPT).select("name", "top_id", "middle_id").collect())) == [
        ("north", 100, 101), ("south", 101, 102)]  # numbered behind the lost row, which sorts first
    assert sorted(map(tuple, stored["leaf"].part(KEPT).select("n", "top_id", "middle_id").collect())) == [(1, 100, 101)] * 2
    assert sorted(r.n for r in stored["leaf"].part("no middle").collect()) == [3, 4]
    assert stored["leaf"].counts == {KEPT: 2, "no middle": 2}
    none = store_levels([Level("top", tops.limit(0), "key")], new_run_dir(spark, "levels"))
    assert none["top"].part(KEPT).count() == 0 and none["top"].counts == {KEPT: 0}


def test_headers_match_result_sql(spark, sf_dir):
    con = duck(sf_dir)
    assert_same(sl.migrate_field_headers(spark, sf_dir), con, sl.FIELD_HEADERS_SQL)
    assert_same(sl.migrate_pricing_header(spark, sf_dir), con, sl.PRICING_HEADER_SQL)


def test_every_figure_leads_to_its_statement_or_is_kept_apart(spark, sf_dir):
    t = load_many(spark, sf_dir, sl.SOURCES)
    stored = sl.store_production(t, new_run_dir(spark, "production"))
    figures, fields = stored["figure"], stored["field_header"].part(KEPT)
    assert sum(figures.counts.values()) == sl.st.production_field_details(t["statement_lines"]).output.count()
    assert min(figures.counts.values()) > 0
    linked = figures.part(KEPT).join(fields, "field_header_id")
    assert linked.where(figures.part(KEPT)["statement_id"] == fields["statement_id"]).count() == figures.counts[KEPT]
    assert fields.agg({"n_figures": "sum"}).first()[0] == figures.counts[KEPT]
