import os

import corpus_pipeline


def test_stages_keep_columns_and_remove_copies(spark, sf001, odd):
    for root in (sf001, odd):
        docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
        copies = corpus_pipeline.exact_copies(spark, docs, root)
        assert copies.columns == docs.columns
        assert copies.selectExpr("translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') t").distinct().count() == copies.count()
        packed = corpus_pipeline.run(spark, root)
        assert {"doc_id", "start", "length", "sequence_id", "offset", "ids"} <= set(packed.columns)
        assert packed.selectExpr("sum(length)").first()[0] > 100_000


def test_empty_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
        assert docs.count() == 0
