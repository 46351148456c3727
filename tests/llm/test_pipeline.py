"""The corpus pipeline over small tables."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_keeps_clean_documents_and_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "test-stage")
        assert 0 < docs.count() <= left, name
        left = docs.count()
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    assert docs.where("size(ids) = 0 or not round_trip").count() == 0
