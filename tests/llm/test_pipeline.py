"""The corpus pipeline over the smallest data folder."""

from __future__ import annotations

import corpus_pipeline
from conftest import data_folder


def test_stages_keep_the_columns_of_documents_and_shrink_the_corpus(spark):
    folder = data_folder("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema, before = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert sorted(docs.dtypes) == sorted(schema), name
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == before
