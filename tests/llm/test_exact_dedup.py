from __future__ import annotations

import hashlib
import re

from formshift.llm.exact_dedup import DigestIndex, deduplicate
from formshift.llm.tables import new_folder
from tests.llm.rows import documents, odd_texts


def _index(spark):
    return DigestIndex(spark, new_folder(spark, "index"), buckets=4)


def test_groups_equal_brute_force(spark):
    rows = [(i, t) for i, t in odd_texts() if i is not None and i != 4] + [(8, "a  b"), (9, "a\tb"), (10, "a b "), (11, "A b")]
    groups: dict[str, list[int]] = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    found = deduplicate(documents(spark, rows, "kept keep_id text_sha256"), _index(spark)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(rows)


def test_one_row_stays_of_repeated_rows_and_missing_ids(spark):
    found = deduplicate(documents(spark, [(4, "x"), (4, "x"), (None, "x"), (None, "y"), (None, "y")]), _index(spark))
    assert sorted((r.keep_id or 0, r.group_size) for r in found.collect() if r.kept) == [(0, 2), (4, 3)]


def test_later_batches_meet_earlier_ones(spark):
    path = new_folder(spark, "index")
    first = documents(spark, [(5, "seen"), (6, "also seen")])
    deduplicate(first, DigestIndex(spark, path, 4)).collect()
    again = deduplicate(first, DigestIndex(spark, path, 4)).collect()
    assert all(r.kept for r in again)
    later = {r.doc_id: (r.keep_id, r.kept)
             for r in deduplicate(documents(spark, [(1, "seen"), (2, "new")]), DigestIndex(spark, path, 4)).collect()}
    assert later == {1: (5, False), 2: (2, True)}
    assert DigestIndex(spark, path, 4).table().count() == 3


def test_no_rows(spark):
    assert deduplicate(documents(spark, []), _index(spark)).count() == 0


def test_index_is_read_without_a_shuffle(spark):
    index = _index(spark)
    deduplicate(documents(spark, [(1, "a")]), index).collect()
    joined = index.table().alias("l").hint("merge").join(index.table().alias("r"), "text_sha256")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
