"""What the pipeline's stages do with missing, empty and very short texts, made up for this test."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_treat_missing_and_empty_texts_as_documented(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = [(1, None), (2, ""), (3, None), (4, ""), (5, "one two three four five six")]
    columns = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    docs = columns.unionByName(spark.createDataFrame(texts, "doc_id bigint, text string"), allowMissingColumns=True)
    assert corpus_pipeline.quality_rules(spark, docs, folder).count() == 0
    for stage in (corpus_pipeline.near_dedup, corpus_pipeline.repeated_passages):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == texts
