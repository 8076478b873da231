"""The pipeline's stages on awkward rows and on the documents."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import table_root


def test_stages_take_awkward_rows(spark, clashing, no_docs):
    root = table_root("sf0.001")
    for docs in (clashing, no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, root).columns == docs.columns
        assert (corpus_pipeline.pack(spark, docs, root).count() > 0) == (docs is clashing)


def test_stages_only_drop_documents(spark):
    root = table_root("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert left * 0.7 < docs.count() <= left, name
        left = docs.count()
    packed = corpus_pipeline.run(spark, root)
    assert packed.select("doc_id").distinct().count() == left
