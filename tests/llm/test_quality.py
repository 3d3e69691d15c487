from __future__ import annotations

import numpy as np

from formshift.llm.quality import FactorisationMachine, accepted, features, learn, score, score_documents
from tests.llm.rows import documents, odd_texts, prose


def test_pairs_by_the_identity():
    random = np.random.default_rng(1)
    slots, structure = features("Some words, and some MORE words!")
    width = len(structure)
    size = (1 << 15) + width * 16
    machine = FactorisationMachine(np.sort(random.random((width, 15)), 1), 0.1, random.normal(0, .1, size), random.normal(0, .1, (size, 8)))
    index, x = machine.row(slots, structure)
    total = 0.1 + machine.weights[index] @ x
    for i in range(len(index)):
        for j in range(i):
            total += machine.vectors[index[i]] @ machine.vectors[index[j]] * x[i] * x[j]
    assert np.isclose(machine.score(slots, structure), 1 / (1 + np.exp(-total)))


def test_held_out_accuracy(spark, tiny_dir, sf_dir):
    scored = score_documents(spark, sf_dir)
    rows = scored.join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id").where("held_out").collect()
    good, bad = [r.score for r in rows if r.quality == 1], [r.score for r in rows if r.quality == 0]
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert scored.count() == spark.read.parquet(f"{sf_dir}/documents.parquet").count()


def test_odd_rows(spark):
    docs = documents(spark, odd_texts() + [(10 + i, " ".join(prose(i, 50)).upper()) for i in range(20)], "score label")
    labels = spark.createDataFrame([(i, int(i < 10)) for i in range(1, 30)] + [(None, 1), (3, None)], "doc_id long, quality int")
    scores = score(docs.select("doc_id", "text", "score"), learn(docs, labels)).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert accepted(docs, labels).columns == docs.columns
    assert accepted(documents(spark, []), labels).count() == 0
    assert [r.score for r in score(docs.limit(1).select("text"), learn(docs, labels.limit(0))).collect()] == [0.5]
