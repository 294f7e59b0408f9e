"""The thumbs predictor reads the store once."""

from __future__ import annotations

from tracelake.plans import jobs


def test_scores_do_not_read_the_spans_again(spark, sf001):
    found = jobs.feedback_predictor(spark, sf001)
    assert found.inputFiles() == []
    assert found.count() == found.select("trace_id").distinct().count() > 0
