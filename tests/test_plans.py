"""Physical plans: filters reach the scan, only used columns are read, top-k avoids a
global sort, and native reports run no Python."""

from __future__ import annotations

from tracelake.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_root_filter_is_pushed_to_parquet(spark, sf001):
    p = plan(jobs.root_spans(spark, sf001))
    assert "PushedFilters: [Or(IsNull(parent_span_id),EqualTo(parent_span_id,))]" in p


def test_error_filter_on_nested_field_is_pushed(spark, sf001):
    p = plan(jobs.error_spans(spark, sf001))
    assert "EqualTo(status.code,STATUS_CODE_ERROR)" in p
    assert "TakeOrderedAndProject" in p


def test_flagship_reads_four_columns_and_no_python(spark, sf001):
    p = plan(jobs.span_latency_by_name(spark, sf001))
    assert "ReadSchema: struct<name:string,start_time_unix_nano:bigint,end_time_unix_nano:bigint>" in p
    assert "Python" not in p and "ArrowEval" not in p
    assert p.count("Aggregate") >= 2


def test_dedupe_prunes_wide_columns(spark, sf001):
    p = plan(jobs.error_rate_by_span(spark, sf001))
    assert "attributes" not in p and "events" not in p
