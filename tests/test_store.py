"""Maintenance of a trace location: removal of copies, feedback, scans by name, and failures part-way. All rows are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from spanrows import span, spans_df
from tracelake import schemas
from tracelake.session import cut_lineage, scratch_path
from tracelake.sources import copies, feedback, store

DAY = dt.date(2026, 3, 1)
NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


@pytest.fixture
def location(spark):
    name = f"tl_{uuid.uuid4().hex[:10]}"
    loc = store.TraceLocation(schema=name, prefix="store", path=scratch_path(spark, name))
    store.ensure_location(spark, loc)
    return loc


def _metric(attributes, value=1.0, bounds=None):
    return ("t", "m", "gauge", NOON, value, bounds, None, attributes, DAY)


def _note(k, trace, value=True, source="HUMAN"):
    return (k, trace, None, "user_feedback", source, "u", value, None, None, NOON, DAY)


def test_copies_go_and_versions_stay(spark, location):
    versions = [
        span("t", "a", None, "x", 0, 1, attrs={"k": "1", "j": None}, ingest_s=5),
        span("t", "a", None, "x", 0, 1, attrs={"j": None, "k": "1"}, ingest_s=9),
        span("t", "a", None, "x", 0, 2, attrs={"k": "1", "j": None}, ingest_s=5),
        span("t", "a", "", "x", 0, 1, attrs={"k": "1", "j": None}, ingest_s=5),
        span("t", "b", None, "x", 90_000_000, 90_000_001),
    ]
    store.append(spark, spans_df(spark, versions), location)
    nan = float("nan")
    metrics = [
        _metric({"a": "1", "b": "2"}), _metric({"b": "2", "a": "1"}), _metric({"a": "1"}),
        _metric({}, nan, [1.0, 2.0]), _metric({}, nan, [1.0, 2.0]), _metric({}, nan, [2.0, 1.0]), _metric({}, None), _metric({}, None),
    ]
    store.append(spark, spark.createDataFrame(metrics, schemas.METRICS), location, "otel_metrics")
    found = {r.table_name: tuple(r)[1:] for r in copies.remove_copies(spark, location).collect()}
    assert found == {"spans": (5, 1, 4), "logs": (0, 0, 0), "metrics": (8, 3, 5), "annotations": (0, 0, 0)}
    kept = spark.table(location.table("otel_spans"))
    assert kept.where("span_id = 'b'").count() == 1
    same = kept.where("end_time_unix_nano - start_time_unix_nano = 1000000 and span_id = 'a' and parent_span_id is null").collect()
    assert [(r.ingest_time - r.time).total_seconds() for r in same] == [9.0]
    assert all(r.rows_removed == 0 for r in copies.remove_copies(spark, location).collect())


def test_rows_that_occur_once_are_not_shuffled(spark):
    rows = spark.createDataFrame([_note("a", "t"), _note("a", "t"), _note("b", "t")], schemas.ANNOTATIONS)
    kept = copies.without_copies(rows, cut_lineage(copies.repeated_hashes(rows)))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.annotation_id for r in kept.collect()) == ["a", "b"]
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


@pytest.mark.parametrize("lost_days", [False, True])
def test_a_replacement_that_failed_is_completed_before_the_next_append(spark, location, monkeypatch, lost_days):
    notes = [_note("a", "t"), _note("a", "t"), _note("b", "t")]
    store.append(spark, spark.createDataFrame(notes, schemas.ANNOTATIONS), location, "otel_annotations")
    name = location.table("otel_annotations")

    def fails(spark, rows, table):
        if lost_days:
            spark.sql(f"ALTER TABLE {table} DROP PARTITION (day = DATE'{DAY.isoformat()}')")
        raise RuntimeError("made up for this test")

    with monkeypatch.context() as patch:
        patch.setattr(store, "_write_days", fails)
        with pytest.raises(RuntimeError):
            copies.remove_copies(spark, location)
    store.append(spark, spark.createDataFrame([_note("c", "t")], schemas.ANNOTATIONS), location, "otel_annotations")
    report = {r.table_name: r.rows_removed for r in copies.remove_copies(spark, location).collect()}
    assert sorted(r.annotation_id for r in spark.table(name).collect()) == ["a", "b", "c"]
    assert report["annotations"] == 0


def test_feedback_is_added_once_also_after_a_failure(spark, location, monkeypatch):
    store.append(spark, spans_df(spark, [span("t", "a", None, "x", 0, 1), span("", "b", None, "x", 0, 1)]), location)
    store.append(spark, spark.createDataFrame([_note("old", "t")], schemas.ANNOTATIONS), location, "otel_annotations")
    sent = [_note("old", "t"), _note("new", "t", None), _note("new", "t", None), _note("lost", "gone"), _note("empty", ""), _note("null", None)]
    sent = spark.createDataFrame(sent, schemas.ANNOTATIONS)

    def fails(*args):
        raise RuntimeError("made up for this test")

    with monkeypatch.context() as patch:
        patch.setattr(store, "append", fails)
        with pytest.raises(RuntimeError):
            feedback.append_feedback(spark, sent, location)
    first = {r.annotation_id: r.outcome for r in feedback.append_feedback(spark, sent, location).collect()}
    assert first == {"old": "already_stored", "new": "appended", "lost": "unknown_trace", "empty": "unknown_trace", "null": "unknown_trace"}
    again = {r.annotation_id: r.outcome for r in feedback.append_feedback(spark, sent, location).collect()}
    assert again == first | {"new": "already_stored"}
    assert sorted(r.annotation_id for r in spark.table(location.table("otel_annotations")).collect()) == ["new", "old"]
    assert sorted(r.annotation_id for r in spark.table(location.table("feedback_quarantine")).collect()) == ["empty", "lost", "null"]


def test_scan_reads_flat_and_nested_status(spark, location):
    store.append(spark, spans_df(spark, [span("t", "a", None, "x", 0, 1, code=None), span("t", "b", "", "x", 0, 1, message="m")]), location)
    assert sorted((r.span_id, r.status and tuple(r.status)) for r in store.span_scan(spark, location).collect()) == [("a", None), ("b", ("STATUS_CODE_OK", "m"))]
    flat = store.TraceLocation(schema=location.schema, prefix="flat")
    rows = [("a", "Ok", None), ("b", "STATUS_CODE_ERROR", "late")]
    spark.createDataFrame(rows, "span_id string, status_code string, status_message string").write.saveAsTable(flat.table("otel_spans"))
    found = sorted((r.span_id, tuple(r.status)) for r in store.span_scan(spark, flat).collect())
    assert found == [("a", ("STATUS_CODE_OK", None)), ("b", ("STATUS_CODE_ERROR", "late"))]


def test_metadata_upsert_replaces_touched_traces_only_and_keeps_few_files(spark):
    path = scratch_path(spark, "metadata") + "/table"
    first = spans_df(spark, [span(f"t{k}", "a", None, "x", 0, 1) for k in range(200)])
    store.upsert_trace_metadata(spark, first, first, path, buckets=4)
    late = spans_df(spark, [span("t7", "b", "a", "y", 0, 5), span("new", "a", None, "x", 0, 1)])
    # the spans of all traces but t7 are gone by now; their summaries stay
    current = first.where("trace_id = 't7'").unionByName(late)
    for _ in range(2):
        store.upsert_trace_metadata(spark, current, late, path, buckets=4)
        table = spark.read.parquet(path)
        assert {r.trace_id: r.span_count for r in table.collect()} == {f"t{k}": 1 for k in range(200)} | {"t7": 2, "new": 1}
        assert table.count() == 201 and len(table.inputFiles()) == 4
