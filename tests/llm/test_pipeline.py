"""The whole pipeline on a small corpus."""

import os

import corpus_pipeline


def test_stages_keep_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        left = docs.count()
        assert 0.8 * n <= left <= n
        n = left
