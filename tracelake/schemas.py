"""Declared schemas of the trace store tables and the constants shared by the operators.

Every table is read with one of these schemas, never with inference, so a malformed file
fails at the scan rather than producing silently different column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

STATUS = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("message", T.StringType())]
)
STRING_MAP = T.MapType(T.StringType(), T.StringType())
SPAN_EVENT = T.StructType(
    [
        T.StructField("time_unix_nano", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("attributes", STRING_MAP),
    ]
)

SPANS = T.StructType(
    [
        T.StructField("trace_id", T.StringType()),
        T.StructField("span_id", T.StringType()),
        T.StructField("parent_span_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("start_time_unix_nano", T.LongType()),
        T.StructField("end_time_unix_nano", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("status", STATUS),
        T.StructField("attributes", STRING_MAP),
        T.StructField("events", T.ArrayType(SPAN_EVENT)),
        T.StructField("experiment_id", T.StringType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("day", T.DateType()),
    ]
)

LOGS = T.StructType(
    [
        T.StructField("trace_id", T.StringType()),
        T.StructField("span_id", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("severity", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("day", T.DateType()),
    ]
)

METRICS = T.StructType(
    [
        T.StructField("trace_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("metric_type", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("bounds", T.ArrayType(T.DoubleType())),
        T.StructField("bucket_counts", T.ArrayType(T.LongType())),
        T.StructField("attributes", STRING_MAP),
        T.StructField("day", T.DateType()),
    ]
)

ANNOTATIONS = T.StructType(
    [
        T.StructField("annotation_id", T.StringType()),
        T.StructField("trace_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("value", T.BooleanType()),
        T.StructField("rationale", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("day", T.DateType()),
    ]
)

TELEMETRY_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("signal", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

LEGACY_SPANS = T.StructType(
    [
        T.StructField("trace_id", T.StringType()),
        T.StructField("span_id", T.StringType()),
        T.StructField("parent_span_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("span_type", T.StringType()),
        T.StructField("start_time_unix_nano", T.LongType()),
        T.StructField("end_time_unix_nano", T.LongType()),
        T.StructField("status_code", T.StringType()),
        T.StructField("status_message", T.StringType()),
        T.StructField("attributes", T.StringType()),
        T.StructField("experiment_id", T.StringType()),
    ]
)

KNOWLEDGE_BASE = T.StructType(
    [
        T.StructField("pos", T.LongType()),
        T.StructField("entry_id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

QUESTIONS = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("question", T.StringType()),
    ]
)

USER_ACCOUNTS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("signup_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

FLAG_ASSIGNMENTS = T.StructType(
    [
        T.StructField("assignment_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("flag", T.StringType()),
        T.StructField("variant", T.StringType()),
        T.StructField("assigned_at", T.TimestampType()),
    ]
)

MODEL_PRICES = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("input_price_per_1k", T.DecimalType(12, 6)),
        T.StructField("output_price_per_1k", T.DecimalType(12, 6)),
        T.StructField("currency", T.StringType()),
        T.StructField("effective_from", T.DateType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "otel_spans": SPANS,
    "otel_logs": LOGS,
    "otel_metrics": METRICS,
    "otel_annotations": ANNOTATIONS,
    "telemetry_batches": TELEMETRY_BATCHES,
    "legacy_spans": LEGACY_SPANS,
    "knowledge_base": KNOWLEDGE_BASE,
    "questions": QUESTIONS,
    "user_accounts": USER_ACCOUNTS,
    "flag_assignments": FLAG_ASSIGNMENTS,
    "model_prices": MODEL_PRICES,
}

# Status codes written by the OpenTelemetry exporters.
STATUS_OK = "STATUS_CODE_OK"
STATUS_UNSET = "STATUS_CODE_UNSET"
STATUS_ERROR = "STATUS_CODE_ERROR"

# Attribute keys carried by spans.
SPAN_TYPE = "span.type"
SPAN_INPUTS = "span.inputs"
SPAN_OUTPUTS = "span.outputs"
USER_ID = "user.id"
SESSION_ID = "session.id"
AGENT_VERSION = "agent.version"
MODEL = "model"
TOKENS_INPUT = "tokens.input"
TOKENS_OUTPUT = "tokens.output"

# Scorer names used by evaluation runs and human feedback.
RELEVANCE = "relevance_to_query"
SAFETY = "safety"
GROUNDED = "grounded_in_context"
USER_FEEDBACK = "user_feedback"
HAS_CITATION = "has_citation"
ASSESSMENT_NAMES = [RELEVANCE, SAFETY, GROUNDED, USER_FEEDBACK, HAS_CITATION]

# The entry returned by keyword retrieval when nothing matches.
FALLBACK_ID = "fallback"
FALLBACK_TEXT = "(no relevant context found)"
