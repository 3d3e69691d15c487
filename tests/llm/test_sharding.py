from __future__ import annotations

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest

from formshift.llm.sharding import SHARDS, hilbert_index, shard_documents, shard_rows
from tests.llm.rows import documents, odd_texts, prose


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_each_cell_once_and_moves_one_step(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_shards_are_even_and_narrow(spark):
    rows = [(i, " ".join(prose(i, 1 + i % 97)), f"l{i % 7}", f"s{i % 31:02}") for i in range(2000)]
    docs = documents(spark, rows, "position level")
    found = shard_rows(docs, 16)
    assert set(docs.columns) < set(found.columns)
    found = found.collect()
    sizes = Counter(r.shard for r in found)
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
    spans = [len({r.source for r in found if r.shard == s}) + len({r.lang for r in found if r.shard == s}) for s in sizes]
    assert np.mean(spans) < 0.7 * (31 + 7)  # unordered shards would hold all of both


def test_odd_rows_and_no_rows(spark):
    rows = [(*r, None, None) for r in odd_texts()]
    assert sorted((r.shard, r.slot) for r in shard_rows(documents(spark, rows), 4).collect()) == [
        (s, i) for s, n in enumerate((3, 2, 3, 2)) for i in range(n)]
    assert shard_rows(documents(spark, []), 4).count() == 0


def test_documents_table(spark, tiny_dir, sf_dir):
    for folder in (tiny_dir, sf_dir):
        texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        found = sorted(shard_documents(spark, folder).collect(), key=lambda r: (r.shard, r.slot))
        assert {r.doc_id: (r.size, r.text_crc32) for r in found} == {
            doc: (len(text) + 8, zlib.crc32(text)) for doc, text in texts.items()}
        assert len(found) == len(texts) and {r.law for r in found} == {"rows"}
        places = [(r.hilbert, r.text_crc32, r.doc_id) for r in found]
        assert places == sorted(places)  # one way along the curve through all shards
        sizes = Counter(r.shard for r in found)
        assert sorted(sizes) == list(range(SHARDS)) and max(sizes.values()) - min(sizes.values()) <= 1
        assert [r.slot for r in found] == [slot for shard in range(SHARDS) for slot in range(sizes[shard])]
