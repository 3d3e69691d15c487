from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import documents, odd_texts


def test_stages_in_turn(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, tiny_dir)
    assert set(result.columns) == {*docs.columns, "hilbert", "shard", "slot"}
    assert 0 < result.count() < docs.count() and result.select(*docs.columns).subtract(docs).count() == 0


def test_each_stage_takes_odd_rows(spark, tiny_dir):
    docs = documents(spark, odd_texts(), "label")
    for _, stage in corpus_pipeline.STAGES:
        assert set(docs.columns) <= set(stage(spark, docs, tiny_dir).columns)
        assert stage(spark, docs, tiny_dir).count() <= 3 * docs.count()
        assert stage(spark, docs.limit(0), tiny_dir).count() == 0
