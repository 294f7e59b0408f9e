"""Ready-to-run jobs over a trace store folder.

Each job takes a session and the folder holding the store's Parquet tables, reads the
tables it needs with their declared schemas, and returns the result DataFrame without
collecting it. Parameters default to the values the reports are specified with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from tracelake.operators import enrich
from tracelake.operators import evaluation as ev
from tracelake.operators import failures
from tracelake.operators import metrics as mt
from tracelake.operators import rag, ranking
from tracelake.operators import reports as rp
from tracelake.operators import spans as sp
from tracelake.operators import traces as tr
from tracelake.session import scratch_path
from tracelake.sources import collector
from tracelake.sources.tables import TraceStore


def _store(spark: SparkSession, root: str) -> TraceStore:
    return TraceStore(spark, root)


# --- spans -----------------------------------------------------------------------------


def span_durations(spark: SparkSession, root: str) -> DataFrame:
    return sp.span_durations(_store(spark, root).otel_spans)


def root_spans(spark: SparkSession, root: str) -> DataFrame:
    return sp.root_spans(_store(spark, root).otel_spans)


def recent_root_spans(spark: SparkSession, root: str) -> DataFrame:
    return sp.recent_root_spans(_store(spark, root).otel_spans, n=10)


def span_latency_by_name(spark: SparkSession, root: str) -> DataFrame:
    # accuracy 1e6 makes the sketch exact at these group sizes
    return sp.span_latency_by_name(_store(spark, root).otel_spans, p=0.95, accuracy=1_000_000)


def error_spans(spark: SparkSession, root: str) -> DataFrame:
    return sp.error_spans(_store(spark, root).otel_spans, n=20)


def spans_by_type(spark: SparkSession, root: str) -> DataFrame:
    return sp.spans_by_type(_store(spark, root).otel_spans, "LLM")


def error_rate_by_span(spark: SparkSession, root: str) -> DataFrame:
    return sp.error_rate_by_span(_store(spark, root).otel_spans)


def span_latency_percentiles_exact(spark: SparkSession, root: str) -> DataFrame:
    return sp.span_latency_percentiles_exact(_store(spark, root).otel_spans)


# --- traces ----------------------------------------------------------------------------


def trace_metadata(spark: SparkSession, root: str) -> DataFrame:
    return tr.trace_metadata(_store(spark, root).otel_spans)


def trace_completeness(spark: SparkSession, root: str) -> DataFrame:
    return tr.trace_completeness(_store(spark, root).otel_spans)


def trace_unified(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return tr.trace_unified(st.otel_spans, st.otel_logs, st.otel_annotations)


def span_tree(spark: SparkSession, root: str) -> DataFrame:
    return tr.span_tree(_store(spark, root).otel_spans)


def failure_origin(spark: SparkSession, root: str) -> DataFrame:
    """For every failed trace, the span at which the failure began."""
    return failures.failure_origin(_store(spark, root).otel_spans)


def critical_path(spark: SparkSession, root: str) -> DataFrame:
    return tr.critical_path(_store(spark, root).otel_spans)


def span_self_time(spark: SparkSession, root: str) -> DataFrame:
    return tr.span_self_time(_store(spark, root).otel_spans)


def subtree_token_rollup(spark: SparkSession, root: str) -> DataFrame:
    return tr.subtree_token_rollup(_store(spark, root).otel_spans)


def trace_shape_patterns(spark: SparkSession, root: str) -> DataFrame:
    return tr.trace_shape_patterns(_store(spark, root).otel_spans)


def tool_loop_detection(spark: SparkSession, root: str) -> DataFrame:
    return tr.tool_loop_detection(_store(spark, root).otel_spans, min_calls=10)


def slowest_traces_topk(spark: SparkSession, root: str) -> DataFrame:
    return tr.slowest_traces_topk(_store(spark, root).otel_spans, k=20)


def slo_breach_daily(spark: SparkSession, root: str) -> DataFrame:
    return tr.slo_breach_daily(_store(spark, root).otel_spans, latency_ms=5000.0, max_bad_rate=0.05)


# --- evaluation ------------------------------------------------------------------------

# The experiments searched by the evaluation examples.
SEARCH_EXPERIMENTS = ["3418820000000000", "3418820000007919"]


def search_traces(spark: SparkSession, root: str) -> DataFrame:
    return ev.search_traces(_store(spark, root).otel_spans, SEARCH_EXPERIMENTS, max_results=None)


def request_to_query(spark: SparkSession, root: str) -> DataFrame:
    return ev.request_queries(_store(spark, root).otel_spans)


def eval_dataset(spark: SparkSession, root: str) -> DataFrame:
    spans = _store(spark, root).otel_spans
    return ev.eval_dataset(ev.search_traces(spans, SEARCH_EXPERIMENTS), spans, nulls="keep")


def _all_experiments_dataset(spans: DataFrame) -> DataFrame:
    traces = tr.traces_with_root(spans).select(
        "trace_id", "experiment_id", "start_time", "state", "request", "response"
    )
    return ev.eval_dataset(traces, spans, nulls="keep")


def trace_evaluation_run(spark: SparkSession, root: str, run_id: str = "offline-eval-1") -> DataFrame:
    spans = _store(spark, root).otel_spans
    out = scratch_path(spark, "evaluation")
    return ev.run_evaluation(
        spark,
        _all_experiments_dataset(spans),
        run_id,
        f"{out}/otel_annotations",
        f"{out}/eval_metrics",
    )


def eval_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ev.eval_metrics(_store(spark, root).otel_annotations)


def assessment_latest(spark: SparkSession, root: str) -> DataFrame:
    return ev.assessment_latest(_store(spark, root).otel_annotations)


def promotion_gate(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return ev.promotion_gate(st.otel_annotations, st.otel_spans, ev.DEFAULT_THRESHOLDS)


def eval_run_comparison(spark: SparkSession, root: str) -> DataFrame:
    return ev.eval_run_comparison(_store(spark, root).otel_annotations)


def judge_human_agreement(spark: SparkSession, root: str) -> DataFrame:
    return ev.judge_human_agreement(_store(spark, root).otel_annotations)


def trace_assessment_matrix(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return ev.trace_assessment_matrix(st.otel_spans, st.otel_annotations)


def judge_model_scoring(spark: SparkSession, root: str, run_id: str = "judge-run-1") -> DataFrame:
    spans = _store(spark, root).otel_spans
    dataset = _all_experiments_dataset(spans)
    return ev.model_judge_scores(dataset, ev.KeywordJudgeModel, run_id)


# --- retrieval and generation ------------------------------------------------------------


def keyword_retrieve(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return rag.keyword_retrieve(rag.distinct_questions(st.questions), st.knowledge_base, k=2)


def ranked_retrieve(spark: SparkSession, root: str) -> DataFrame:
    """The two most relevant knowledge entries per question."""
    st = _store(spark, root)
    return ranking.ranked_retrieve(rag.distinct_questions(st.questions), st.knowledge_base, k=2)


def _found(st: TraceStore) -> DataFrame:
    return rag.hit_positions(rag.keyword_retrieve(rag.distinct_questions(st.questions), st.knowledge_base, k=2))


def context_assemble(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    asked = rag.with_entries(_found(st), st.knowledge_base)
    return asked.select("question_id", rag.context_assemble(F.col("hits")).alias("context"))


def prompt_build(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    q = rag.distinct_questions(st.questions).select("question_id", "question")
    asked = rag.with_entries(q.join(_found(st), "question_id"), st.knowledge_base)
    return asked.select(
        "question_id", rag.prompt_build(rag.context_assemble(F.col("hits")), F.col("question")).alias("messages")
    )


def batch_generate(spark: SparkSession, root: str) -> DataFrame:
    prompts = prompt_build(spark, root)
    return rag.batch_generate(prompts, rag.ContextEchoModel, ["question_id"], max_tokens=200, temperature=0.2)


def batch_agent_answer(spark: SparkSession, root: str, run_id: str = "agent-run-1") -> DataFrame:
    st = _store(spark, root)
    return rag.answer_questions(
        spark, st.questions, st.knowledge_base, rag.ContextEchoModel, run_id, scratch_path(spark, "agent"),
        rate_per_s=2000.0, partitions=8,
    )


def retrieval_regression_diff(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return rag.retrieval_regression_diff(st.otel_spans, st.knowledge_base, k=2)


def kb_entry_usage(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return rag.kb_entry_usage(st.otel_spans, st.knowledge_base)


def fallback_rate_by_agent(spark: SparkSession, root: str) -> DataFrame:
    return rag.fallback_rate_by_agent(_store(spark, root).otel_spans)


def question_frequency_topk(spark: SparkSession, root: str) -> DataFrame:
    return rag.question_frequency_topk(_store(spark, root).questions, k=20)


def near_duplicate_questions(spark: SparkSession, root: str) -> DataFrame:
    return rag.near_duplicate_questions(_store(spark, root).questions, threshold=0.8)


# --- business joins ----------------------------------------------------------------------


def latency_by_customer_tier(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return enrich.latency_by_customer_tier(st.otel_spans, st.user_accounts)


def cost_by_feature_flag(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return enrich.cost_by_feature_flag(st.otel_spans, st.flag_assignments, st.model_prices, flag="reranker_v2")


def feature_flag_effect(spark: SparkSession, root: str) -> DataFrame:
    """What the reranker's flag changed for the users who had it on."""
    st = _store(spark, root)
    return enrich.feature_flag_effect(st.otel_spans, st.flag_assignments, st.otel_annotations, flag="reranker_v2")


def cost_by_user_day(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return enrich.cost_by_user_day(st.otel_spans, st.model_prices)


def token_usage_by_model_day(spark: SparkSession, root: str) -> DataFrame:
    return enrich.token_usage_by_model_day(_store(spark, root).otel_spans)


def agent_version_comparison(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return enrich.agent_version_comparison(st.otel_spans, st.otel_annotations)


# --- metrics -----------------------------------------------------------------------------


def metric_rollup(spark: SparkSession, root: str) -> DataFrame:
    return mt.metric_rollup(_store(spark, root).otel_metrics)


def histogram_percentile_estimate(spark: SparkSession, root: str) -> DataFrame:
    return mt.histogram_percentile_estimate(_store(spark, root).otel_metrics)


def token_metric_reconcile(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return mt.token_metric_reconcile(st.otel_spans, st.otel_metrics)


# --- operational reports -----------------------------------------------------------------


def volume_latency_timeseries(spark: SparkSession, root: str) -> DataFrame:
    return rp.volume_latency_timeseries(_store(spark, root).otel_spans, bucket_seconds=3600)


def latency_anomaly_hours(spark: SparkSession, root: str) -> DataFrame:
    return rp.latency_anomaly_hours(_store(spark, root).otel_spans)


def concurrency_peak(spark: SparkSession, root: str) -> DataFrame:
    return rp.concurrency_peak(_store(spark, root).otel_spans)


def ingest_health(spark: SparkSession, root: str) -> DataFrame:
    return rp.ingest_health(_store(spark, root).otel_spans, limit_per_minute=120)


def late_span_report(spark: SparkSession, root: str) -> DataFrame:
    return rp.late_span_report(_store(spark, root).otel_spans)


def duplicate_span_report(spark: SparkSession, root: str) -> DataFrame:
    return rp.duplicate_span_report(_store(spark, root).otel_spans)


def attribute_key_catalog(spark: SparkSession, root: str) -> DataFrame:
    return rp.attribute_key_catalog(_store(spark, root).otel_spans)


def experiment_summary(spark: SparkSession, root: str) -> DataFrame:
    return rp.experiment_summary(_store(spark, root).otel_spans)


def error_message_clusters(spark: SparkSession, root: str) -> DataFrame:
    return rp.error_message_clusters(_store(spark, root).otel_spans)


def pii_exposure_scan(spark: SparkSession, root: str) -> DataFrame:
    return rp.pii_exposure_scan(_store(spark, root).otel_spans)


def log_span_error_consistency(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return rp.log_span_error_consistency(st.otel_spans, st.otel_logs)


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return rp.user_sessions(_store(spark, root).otel_spans, gap_minutes=30.0)


def session_transcripts(spark: SparkSession, root: str) -> DataFrame:
    return rp.session_transcripts(_store(spark, root).otel_spans)


def eval_sample_traces(spark: SparkSession, root: str) -> DataFrame:
    return rp.eval_sample_traces(_store(spark, root).otel_spans, fraction=0.05)


def distinct_users_approx(spark: SparkSession, root: str) -> DataFrame:
    return rp.distinct_users_approx(_store(spark, root).otel_spans)


def latency_quantiles_approx_by_day(spark: SparkSession, root: str) -> DataFrame:
    return rp.latency_quantiles_approx_by_day(_store(spark, root).otel_spans)


def heavy_hitter_users_approx(spark: SparkSession, root: str) -> DataFrame:
    return rp.heavy_hitter_users_approx(_store(spark, root).otel_spans, share=0.01)


def legacy_overlap_report(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return rp.legacy_overlap_report(st.legacy_spans, st.otel_spans)


def orphan_annotations(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return rp.orphan_annotations(st.otel_annotations, st.otel_spans, st.legacy_spans)


# --- collector ---------------------------------------------------------------------------


def collector_batch_ingest(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return collector.ingest_batches(spark, st.telemetry_batches, scratch_path(spark, "collector")).select(
        *collector.OUTCOME_COLUMNS
    )


def signal_route(spark: SparkSession, root: str) -> DataFrame:
    """Route all batches to the four tables of a new store, and count what each table got by day."""
    out = scratch_path(spark, "routed")
    collector.ingest_batches(spark, _store(spark, root).telemetry_batches, out)
    return collector.signal_route(spark, out)


def batch_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return collector.batch_reject_summary(collector.decode_batches(_store(spark, root).telemetry_batches))


# --- learned reports ---------------------------------------------------------------------


def feedback_predictor(spark: SparkSession, root: str) -> DataFrame:
    from tracelake.operators import learning

    st = _store(spark, root)
    return learning.feedback_predictor(
        spark, st.otel_spans, st.otel_annotations, scratch_path(spark, "feedback-model") + "/model"
    )


def question_topic_clusters(spark: SparkSession, root: str) -> DataFrame:
    from tracelake.operators import learning

    st = _store(spark, root)
    return learning.question_topic_clusters(spark, st.questions, st.otel_spans, k=8)


def agent_success_counts(spark: SparkSession, root: str) -> DataFrame:
    return sp.agent_success_counts(_store(spark, root).otel_spans)
