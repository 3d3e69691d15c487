from __future__ import annotations

import pytest

from formshift.llm.mixing import CURRICULUM, mix_documents, schedule, source_targets, training_order, word_count
from formshift.llm.tables import ROW, keep_numbered, text_or_empty
from tests.llm.rows import documents, prose


def _docs(spark, per_source: dict, extra=""):
    rows, i = [], 0
    for source, sizes in per_source.items():
        for size in sizes:
            i += 1
            rows.append((i, " ".join(prose(i, size)) if size else None, "en", source))
    return documents(spark, rows, extra)


def _targets(sizes: dict, repeats: int = 3) -> dict:
    """Share by weight again and again, stopping sources at their limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: sum(CURRICULUM[i % 3]) / 2 for i, s in enumerate(order)}
    left, full = sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in full]
        even = {s: left * weight[s] / sum(weight[t] for t in open_) for s in open_}
        over = [s for s in open_ if even[s] > repeats * sizes[s]]
        if not over:
            return full | even
        for s in over:
            full[s] = repeats * sizes[s]
            left -= full[s]


def test_targets_and_words_taken(spark):
    per_source = {"a": [10, 0, 5], "b": [500] * 40, "c": [7, 9, 300], "d": [1], None: [50, 60], "Z": [2000, 3, 3]}
    docs = _docs(spark, per_source)
    sizes = keep_numbered(docs.select("doc_id", "source", word_count(text_or_empty()).alias("size")), "sizes")
    rows = schedule(sizes).collect()
    expected = _targets({s: sum(v) for s, v in per_source.items()})
    assert len(rows) == docs.count()
    for source, sizes_of in per_source.items():
        own = [r for r in rows if r.source == source]
        assert all(r.source_size == sum(sizes_of) and r.target == pytest.approx(expected[source]) for r in own)
        assert sum(r.taken for r in own) == pytest.approx(expected[source], abs=1)
        assert all(0 <= r.taken <= 3 * r.size for r in own)
        assert all(len(r.positions) == r.copies and sorted(r.positions) == r.positions for r in own)


def test_mix_shifts_over_training(spark):
    docs = _docs(spark, {"a": [20] * 300, "b": [20] * 300, "c": [20] * 300})
    sizes = keep_numbered(docs.select("source", word_count(text_or_empty()).alias("size")), "sizes")
    times = [(t, r.source) for r in schedule(sizes).collect() for t in r.positions]
    early = sum(s == "a" for t, s in times if t < 0.2) / sum(t < 0.2 for t, _ in times)
    late = sum(s == "a" for t, s in times if t > 0.8) / sum(t > 0.8 for t, _ in times)
    assert early > late + 0.1


def test_documents_come_in_order_of_first_use(spark, tmp_path):
    _docs(spark, {"a": [20] * 40, "b": [20] * 40, "c": [20] * 40}).write.parquet(f"{tmp_path}/documents.parquet")
    first = [r.positions[0] if r.positions else 2.0 for r in mix_documents(spark, str(tmp_path)).collect()]
    assert len(first) == 120 and first == sorted(first)


def test_training_rows_keep_their_columns(spark):
    docs = _docs(spark, {"a": [50] * 30, "b": [10] * 30}, "size copies target spot")
    taken = training_order(docs)
    assert taken.columns == docs.columns and taken.subtract(docs).count() == 0 and taken.count() > 0
    assert sorted(map(tuple, taken.collect())) == sorted(map(tuple, training_order(docs).collect()))


def test_no_rows_and_no_words(spark):
    assert training_order(documents(spark, [])).count() == 0
    empty = keep_numbered(documents(spark, [(1, None), (2, "")]).selectExpr("source", "0L AS size"), "sizes")
    assert [r.taken for r in schedule(empty).collect()] == [0, 0]
    assert source_targets(empty.drop(ROW)).first().target == 0
