"""The corpus pipeline on a small table set: each stage's effect shows in the sequences."""

import os

import corpus_pipeline
from salvage.llm import simhash


def test_pipeline(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    columns = docs.columns
    clean = corpus_pipeline.drop_toxic(spark, docs, small)
    assert clean.columns == columns and 0 < clean.count() <= docs.count()
    packed = corpus_pipeline.run(spark, small).collect()
    kept = {r.doc_id for r in packed}
    assert kept <= {r.doc_id for r in simhash.keep_first(clean).collect()} and len(kept) > docs.count() / 2
    filled = {}
    for r in packed:
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert max(filled.values()) <= 2048
