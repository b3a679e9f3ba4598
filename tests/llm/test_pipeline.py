"""The corpus pipeline over the stored tables."""

import corpus_pipeline


def test_each_stage_keeps_the_document_columns(spark, data_root):
    root = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, root), "stage")
        assert docs.columns == columns and 0 < docs.count() <= before, name
        before = docs.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert tokens.count() == before and tokens.where("NOT exact").count() == 0
