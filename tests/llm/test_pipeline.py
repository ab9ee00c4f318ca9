import os

import pytest

import corpus_pipeline
from matchframe.llm.tasks import read_table

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no model file")


def test_stages_keep_the_columns_and_drop_their_share(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns
        docs = docs.persist()
        assert 0 < docs.count() <= before
    last = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert last.count() == docs.count() and last.columns == ["doc_id", "ids"]
