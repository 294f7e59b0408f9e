"""Streaming jobs restarted from their checkpoint give the batch result, counting each
span once across micro-batches. Rows are made up for the test."""

from __future__ import annotations

import tempfile

from spanrows import span, spans_df
from tracelake import schemas
from tracelake.streaming import jobs as sj


def _llm(trace, sid, model, tin, tout, ingest_s):
    return span(trace, sid, "r", "llm", 0, 10, ingest_s=ingest_s,
                attrs={"span.type": "LLM", "model": model, "tokens.input": tin, "tokens.output": tout})


def test_token_totals_survive_restart(spark):
    run = tempfile.mkdtemp(prefix="tracelake-stream-test-")
    src, out, ckpt = f"{run}/src", f"{run}/out", f"{run}/ckpt"
    first = [_llm("t1", "a", "m1", "10", "1", 0), _llm("t1", "b", "m2", "x", "2", 1)]
    spans_df(spark, first).coalesce(1).write.mode("append").parquet(src)

    def stream():
        return spark.readStream.schema(schemas.SPANS).option("maxFilesPerTrigger", 1).parquet(src)

    sj.stream_token_totals(spark, stream(), out, ckpt)
    # A re-delivery of span a with other token counts, and a new span, in a later file.
    later = [_llm("t1", "a", "m1", "999", "999", 50), _llm("t2", "c", "m1", "5", "", 60), span("t2", "r", None, "agent", 0, 1)]
    spans_df(spark, later).coalesce(1).write.mode("append").parquet(src)
    got = {r["model"]: r for r in sj.stream_token_totals(spark, stream(), out, ckpt).collect()}
    assert got["m1"]["calls"] == 2 and got["m1"]["tokens_in"] == 15 and got["m1"]["tokens_out"] == 1
    assert got["m2"]["calls"] == 1 and got["m2"]["tokens_in"] == 0 and got["m2"]["tokens_out"] == 2


def _files(spark, src, rows):
    """Let ``rows`` arrive in one file."""
    spans_df(spark, rows).coalesce(1).write.mode("append").parquet(src)


def _stream(spark, src):
    return spark.readStream.schema(schemas.SPANS).option("maxFilesPerTrigger", 1).parquet(src)


def test_traces_appear_once_quiet_and_only_once(spark):
    run = tempfile.mkdtemp(prefix="tracelake-stream-test-")
    src, out, ckpt = f"{run}/src", f"{run}/out", f"{run}/ckpt"

    def arrived():
        rows = sj.stream_trace_assembly(spark, _stream(spark, src), out, ckpt).collect()
        return sorted((r.trace_id, (r.session_end - r.session_start).total_seconds(), r.rows, r.spans, r.has_root, r.first) for r in rows)

    _files(spark, src, [span("a", "r", "", "agent", 0, 1), span("a", "x", "r", "llm", 0, 1, ingest_s=300), span("a", "x", "r", "llm", 0, 1, ingest_s=300)])
    assert arrived() == []
    # exactly five minutes after the last row continues the trace, a moment more does not
    _files(spark, src, [span("a", "y", "r", "llm", 0, 1, ingest_s=600), span("b", "r", None, "agent", 0, 1, ingest_s=650), span("", "z", None, "agent", 0, 1, ingest_s=700)])
    assert arrived() == []
    _files(spark, src, [span("a", "late", "r", "llm", 0, 1, ingest_s=900.001), span("c", "c", "r", "llm", 0, 1, ingest_s=960)])
    expected = [("a", 600.0, 4, 3, True, True), ("b", 0.0, 1, 1, True, True)]
    assert arrived() == expected
    assert arrived() == expected
    _files(spark, src, [span("end", "e", None, "agent", 0, 1, ingest_s=9000)])
    assert arrived() == sorted([*expected, ("a", 0.0, 1, 1, False, False), ("c", 0.0, 1, 1, False, True)])


def test_alerts_do_not_depend_on_micro_batches(spark):
    """Two errors among the first five calls raise an alert, although the window ends well."""
    codes = ["STATUS_CODE_ERROR"] * 2 + ["STATUS_CODE_OK"] * 18
    calls = [span(f"t{k}", "r", None, "agent", k, k + 1, code=c, ingest_s=k) for k, c in enumerate(codes)]
    quiet = [span(f"q{k}", "r", None, "calm", k, k + 1, code=c, ingest_s=k) for k, c in enumerate(["STATUS_CODE_OK"] * 8 + ["STATUS_CODE_ERROR"] * 2)]
    results = []
    for size in (30, 5, 1000):
        run = tempfile.mkdtemp(prefix="tracelake-stream-test-")
        rows = sorted(calls + quiet, key=lambda r: r[-2])
        for k in range(0, len(rows), size):
            _files(spark, f"{run}/src", rows[k : k + size])
        found = sj.stream_error_rate_alerts(spark, _stream(spark, f"{run}/src"), f"{run}/out", f"{run}/ckpt")
        results.append([(r.name, r.roots, r.errors, r.error_rate) for r in found.collect()])
    assert results == [[("agent", 20, 2, 0.1)]] * 3


def test_a_stop_between_a_root_and_its_retrieval_changes_no_verdict(spark):
    root = span("t", "r", None, "agent", 0, 9, attrs={"span.type": "AGENT", "span.inputs": '{"question": "blue whales"}', "span.outputs": "blue whales sing"})
    hits = '[{"id": "w", "text": "blue whales sing"}]'
    found = span("t", "s", "r", "retrieve", 1, 2, ingest_s=60, attrs={"span.type": "RETRIEVER", "span.inputs": "{}", "span.outputs": hits})
    verdicts = []
    for stopped in (False, True):
        run = tempfile.mkdtemp(prefix="tracelake-stream-test-")
        _files(spark, f"{run}/src", [root])
        if stopped:
            early = sj.online_eval_stream(spark, _stream(spark, f"{run}/src"), f"{run}/out", f"{run}/ckpt")
            assert early.count() == 0
        _files(spark, f"{run}/src", [found])
        rows = sj.online_eval_stream(spark, _stream(spark, f"{run}/src"), f"{run}/out", f"{run}/ckpt", ended=True).collect()
        verdicts.append(sorted((r.name, r.value) for r in rows))
    assert verdicts[0] == verdicts[1]
    assert ("grounded_in_context", True) in verdicts[0] and len(verdicts[0]) == 3


def test_a_very_large_trace_is_merged_where_it_is_read(spark, tmp_path, monkeypatch):
    rows = spark.range(20_000).selectExpr(
        "'large' as trace_id", "cast(id div 2 as string) as span_id", "if(id = 7, null, 'p') as parent_span_id",
        "timestamp_seconds(1772000000 + id * 10) as ingest_time",
    )
    rows.repartition(4).write.parquet(f"{tmp_path}/in")
    settings, sessions = [], sj.trace_sessions
    monkeypatch.setattr(sj, "trace_sessions", lambda *args: settings.append(spark.conf.get(sj.MERGE_WHERE_READ)) or sessions(*args))
    late = rows.limit(1).selectExpr("'end' as trace_id", "span_id", "parent_span_id", "ingest_time + INTERVAL 30 DAYS as ingest_time")
    late.write.mode("append").parquet(f"{tmp_path}/in")
    found = sj.stream_trace_assembly(spark, spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/at")
    assert [(r.trace_id, r.rows, r.spans, r.has_root, r.first) for r in found.collect()] == [("large", 20_000, 10_000, True, True)]
    assert settings == ["true"] and spark.conf.get(sj.MERGE_WHERE_READ) == "false"
