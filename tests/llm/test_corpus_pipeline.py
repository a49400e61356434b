"""The corpus pipeline on tables with odd rows."""

import os

import corpus_pipeline
from stationkit.sources.readings import read_table


def test_stages_keep_the_columns_of_documents(spark, data_root):
    d = os.path.join(data_root, "odd")
    docs = read_table(spark, d, "documents")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, d)
        assert out.columns == docs.columns
        assert {r.doc_id for r in out.select("doc_id").collect()} <= ids
    packed = corpus_pipeline.run(spark, d)
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").count() == 0
    assert 0 < packed.select("doc_id").distinct().count() < len(ids)
