"""Span and trace reports compared with reference SQL over the sf0.01 store."""

from __future__ import annotations

import pytest

from oracle import compare
from tracelake.operators.sql import reference_sql
from tracelake.plans import jobs

ORDERED = ["span_latency_by_name", "recent_root_spans", "error_spans"]
UNORDERED = [
    "spans_by_type",
    "root_spans",
    "span_durations",
    "assessment_latest",
    "eval_metrics",
    "token_usage_by_model_day",
    "late_span_report",
    "experiment_summary",
    "orphan_annotations",
    "volume_latency_timeseries",
    "kb_entry_usage",
    "duplicate_span_report",
    "latency_by_customer_tier",
    "cost_by_feature_flag",
    "judge_human_agreement",
    "ingest_health",
    "agent_success_counts",
    "trace_metadata",
    "error_rate_by_span",
    "trace_completeness",
    "span_latency_percentiles_exact",
]


@pytest.mark.parametrize("name", ORDERED)
def test_ordered_report_matches_sql(spark, sf001, name):
    compare(getattr(jobs, name)(spark, sf001), sf001, reference_sql(name), ordered=True)
