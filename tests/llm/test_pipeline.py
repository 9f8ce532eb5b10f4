"""The corpus pipeline over a small data folder."""

import os

import corpus_pipeline
import pytest
from creditscope.llm.tables import read_table, stored


def test_stages_keep_columns_and_lose_only_what_they_drop(spark, small_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = read_table(spark, small_dir, "documents")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, small_dir), name)
        assert docs.columns == columns
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= ids and len(left) > 0.5 * len(ids)
        ids = left
    packed = stored(corpus_pipeline.STAGES[-1][1](spark, docs, small_dir), "packing")
    assert {d.doc_id for r in packed.collect() for d in r.documents} == ids
