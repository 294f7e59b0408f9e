"""Reports run over the odd store (nulls, repeated rows, repeated keys) and keep the
invariants that do not depend on the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tracelake.plans import jobs

CHEAP = [
    "span_latency_by_name",
    "recent_root_spans",
    "error_spans",
    "trace_metadata",
    "trace_completeness",
    "agent_success_counts",
    "request_to_query",
    "keyword_retrieve",
    "eval_metrics",
    "assessment_latest",
    "metric_rollup",
    "experiment_summary",
    "duplicate_span_report",
    "cost_by_feature_flag",
    "signal_route",
]


@pytest.mark.parametrize("name", CHEAP)
def test_runs_on_odd_rows(spark, odd, name):
    assert getattr(jobs, name)(spark, odd).count() >= 0


def test_odd_keys_are_unique(spark, odd):
    meta = jobs.trace_metadata(spark, odd)
    assert meta.count() == meta.select("trace_id").distinct().count()
    latest = jobs.assessment_latest(spark, odd)
    assert latest.count() == latest.select("trace_id", "name").distinct().count()
    hits = jobs.keyword_retrieve(spark, odd)
    assert hits.groupBy("question_id", "rank").count().where(F.col("count") > 1).count() == 0
