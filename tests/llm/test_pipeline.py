"""Stages of the corpus pipeline on odd rows. All texts are made up."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import DOCS


def test_one_row_stays_of_copies_and_repeated_rows(spark, sentence):
    copied, other, late = sentence(40), sentence(40), sentence(40)
    rows = [(1, copied), (1, copied), (2, copied), (3, other), (3, late), (4, None), (4, None), (None, sentence(9)), (5, "")]
    docs = spark.createDataFrame([(k, text, "a", "x", "y") for k, text in rows], DOCS)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert found == sorted([(1, copied), (3, other), (3, late), (4, None), rows[7], (5, "")], key=str)


def test_stages_keep_the_columns_of_their_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), sf0001).count() == 0
