"""Tree walks, summaries and completeness on small traces with odd shapes."""

from __future__ import annotations

from spanrows import span, spans_df
from tracelake.operators import traces as tr


def odd_trees(spark):
    rows = [
        # A normal trace: root, two children, a grandchild.
        span("t1", "r", None, "agent", 0, 100, attrs={"span.type": "AGENT", "user.id": "u1"}),
        span("t1", "a", "r", "search", 10, 20, attrs={"span.type": "RETRIEVER"}),
        span("t1", "b", "r", "llm", 20, 90, attrs={"span.type": "LLM", "tokens.input": "5", "tokens.output": "x"}),
        span("t1", "c", "b", "http", 30, 95),
        # A re-delivered copy of b with a later ingest time and an error status.
        span("t1", "b", "r", "llm", 20, 90, code="STATUS_CODE_ERROR", ingest_s=60,
             attrs={"span.type": "LLM", "tokens.input": "5", "tokens.output": "x"}),
        # An orphan and a cycle.
        span("t2", "r2", "", "agent", 0, 10),
        span("t2", "o", "missing", "lost", 1, 2),
        span("t2", "x", "y", "loop1", 1, 2),
        span("t2", "y", "x", "loop2", 1, 2),
        # The same span id in another trace; an unfinished root.
        span("t3", "a", None, "agent", 0, None),
    ]
    # A chain deeper than the walk limit.
    rows.append(span("t4", "d0", None, "deep", 0, 1000))
    for i in range(1, 40):
        rows.append(span("t4", f"d{i}", f"d{i-1}", "deep", i, 1000 - i))
    return spans_df(spark, rows)


def test_span_tree_states(spark):
    got = {(r["trace_id"], r["span_id"]): r for r in tr.span_tree(odd_trees(spark)).collect()}
    assert got[("t1", "c")]["depth"] == 2 and got[("t1", "c")]["path"] == ["agent", "llm", "http"]
    assert got[("t1", "c")]["parent_name"] == "llm" and got[("t1", "c")]["root_span_id"] == "r"
    assert got[("t1", "r")]["depth"] == 0 and got[("t1", "r")]["parent_name"] is None
    assert got[("t2", "o")]["state"] == "orphan" and got[("t2", "o")]["depth"] is None
    assert got[("t2", "x")]["state"] == "cycle" and got[("t2", "x")]["parent_name"] == "loop2"
    assert got[("t3", "a")]["state"] == "ok"
    assert got[("t4", "d32")]["state"] == "ok" and got[("t4", "d32")]["depth"] == 32
    assert got[("t4", "d33")]["state"] == "too_deep"
    assert len(got) == 4 + 4 + 1 + 40


def test_trace_metadata_uses_latest_rows(spark):
    got = {r["trace_id"]: r for r in tr.trace_metadata(odd_trees(spark)).collect()}
    assert got["t1"]["span_count"] == 4 and got["t1"]["error_span_count"] == 1
    assert got["t1"]["duration_ms"] == 100.0 and got["t1"]["state"] == "OK"
    assert got["t3"]["state"] == "IN_PROGRESS"
    assert got["t2"]["root_name"] == "agent"


def test_completeness(spark):
    got = {r["trace_id"]: r for r in tr.trace_completeness(odd_trees(spark)).collect()}
    assert got["t1"]["dup_rows"] == 1 and got["t1"]["status"] == "complete"
    assert got["t2"]["missing_parents"] == 1 and got["t2"]["status"] == "broken"


def test_critical_path_and_rollup(spark):
    df = odd_trees(spark)
    cp = {r["trace_id"]: r for r in tr.critical_path(df).collect()}
    assert cp["t1"]["path_span_ids"] == ["r", "b", "c"]
    assert abs(cp["t1"]["path_ms"] - (70.0 + 65.0)) < 1e-9
    assert cp["t4"]["length"] == 33
    roll = {(r["trace_id"], r["span_id"]): r for r in tr.subtree_token_rollup(df).collect()}
    assert roll[("t1", "r")]["subtree_spans"] == 4 and roll[("t1", "r")]["llm_calls"] == 1
    assert roll[("t1", "r")]["subtree_tokens_in"] == 5 and roll[("t1", "r")]["subtree_tokens_out"] == 0


def test_self_time_merges_overlapping_children(spark):
    rows = [
        span("s", "p", None, "parent", 0, 100),
        span("s", "c1", "p", "child", 10, 50),
        span("s", "c2", "p", "child", 40, 60),
        span("s", "c3", "p", "child", 90, 150),
    ]
    got = {r["name"]: r for r in tr.span_self_time(spans_df(spark, rows)).collect()}
    assert abs(got["parent"]["total_self_ms"] - (100 - 50 - 10)) < 1e-9


def test_unified_view_has_empty_arrays(spark):
    from tracelake import schemas

    df = odd_trees(spark)
    logs = spark.createDataFrame([], schemas.LOGS)
    ann = spark.createDataFrame([], schemas.ANNOTATIONS)
    got = {r["trace_id"]: r for r in tr.trace_unified(df, logs, ann).collect()}
    assert [s["span_id"] for s in got["t1"]["spans"]] == ["r", "a", "b", "c"]
    assert got["t1"]["logs"] == [] and got["t1"]["assessments"] == []
