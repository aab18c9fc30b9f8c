"""The corpus pipeline end to end over the small tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_drop_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    left = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, medium_dir).checkpoint()
        assert kept.schema.names == docs.schema.names
        assert kept.count() <= left
        docs, left = kept, kept.count()
    assert 500 < left < spark.read.parquet(f"{medium_dir}/documents.parquet").count()
    packed = corpus_pipeline.packed(spark, docs, medium_dir)
    assert packed.select("doc_id").distinct().count() == left


def test_run_over_odd_rows(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
