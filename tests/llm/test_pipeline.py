"""The stages from raw documents to the mix."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_hand_on_documents(spark, small_book):
    docs = spark.read.parquet(os.path.join(small_book, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.store(stage(spark, docs, small_book))
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    mixed = corpus_pipeline.run(spark, small_book)
    assert mixed.select("doc_id").distinct().join(docs, "doc_id", "left_anti").count() == 0
