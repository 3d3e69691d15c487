from __future__ import annotations

import re

from pyspark.sql import functions as F

from formshift.llm import decontamination
from formshift.llm.decontamination import find_contamination, uncontaminated
from formshift.llm.tables import ROW
from tests.llm.rows import documents, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _brute(rows, items):
    found = []
    for i, text in rows:
        words, hit, named = _words(text), set(), set()
        for item, passage in items:
            own = _words(passage)
            for at in range(max(1, len(own) - 9) if own else 0):
                window = own[at:at + 10]
                for start in range(len(words) - len(window) + 1):
                    if words[start:start + len(window)] == window:
                        hit |= set(range(start, start + len(window)))
                        named |= {str(item)} - {"None"}
        found.append((i, len(words), len(hit), sorted(named), bool(hit)))
    return sorted(found, key=repr)


ITEMS = [(1, " ".join(prose(1, 25, 30))), (2, "Only Three Words!"), (10, " ".join(prose(3, 12, 30))), (4, None), (5, "..."),
         (None, " ".join(prose(5, 11, 30))), (1, " ".join(prose(6, 10, 30))), (7, "É l'été"), (8, "solo")]


def _rows():
    passage = ITEMS[0][1]
    texts = [passage, passage.upper().replace(" ", "--"), " ".join(passage.split()[3:14]), " ".join(passage.split()[:9]),
             f"{passage} and {passage}", "x only three words only three words", ITEMS[2][1] + " " + ITEMS[5][1],
             "solo " * 30, "É L'ÉTÉ é l'été", ITEMS[6][1][:-1], "only three"]
    return [(100 + i, t) for i, t in enumerate(texts)] + [r for r in odd_texts() if r[0] not in (5, 7)] + [
        (200 + i, " ".join(prose(i, 60, 30))) for i in range(20)]


def _found(spark, rows, items):
    docs = documents(spark, rows).select("doc_id", "text").withColumn(ROW, F.monotonically_increasing_id())
    found = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    return sorted(((r.doc_id, r.n_words, r.n_hit, list(r["items"]), r.contaminated) for r in found.collect()), key=repr)


def test_equals_brute_force(spark):
    assert _found(spark, _rows(), ITEMS) == _brute(_rows(), ITEMS)


def test_large_benchmarks_go_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 3000)
    assert _found(spark, _rows(), ITEMS) == _brute(_rows(), ITEMS)


def test_empty_tables(spark):
    assert _found(spark, [], ITEMS) == []
    assert _found(spark, [(1, "a b")], []) == [(1, 2, 0, [], False)]


def test_clean_rows_stay_whole(spark):
    docs = documents(spark, [(1, ITEMS[0][1]), (2, "clean"), (2, "clean"), (3, None)], "items n_hit spaced contaminated")
    kept = uncontaminated(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 2, 3]
