"""Trace-level operators: summaries, completeness, the unified view and tree walks.

A trace is an adjacency list on (trace_id, span_id, parent_span_id). Nothing here
gathers a whole trace into one task except where the output row itself is the whole
trace (``trace_unified``); summaries are partial aggregates and tree walks are
pointer-doubling joins keyed by (trace_id, span_id), so a runaway trace with a large
share of all spans is spread like any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake import schemas
from tracelake.functions.columns import attr, duration_ms, is_error, is_root, status_code, to_long_or_zero
from tracelake.operators.graph import DANGLING, END, first_repeat_index, pointer_chains
from tracelake.operators.relational import latest_spans

MAX_DEPTH = 32

def distinct_trace_spans(spans: DataFrame, columns=None) -> DataFrame:
    """Distinct spans of real traces: latest row per (trace_id, span_id), trace_id not ''."""
    return latest_spans(spans.where(F.col("trace_id") != ""), columns)


def trace_summary(spans: DataFrame) -> DataFrame:
    """One row per trace with the trace_metadata fields and the root's attributes.

    Extra columns: root_span_id, experiment_id, user_id, session_id, agent_version,
    last_ingest_time.
    """
    # Attributes are read before duplicates are removed, and only on roots: whole maps hold
    # long inputs and outputs and would all be shuffled.
    own = F.struct(
        F.col("span_id").alias("span_id"),
        F.col("name").alias("name"),
        status_code().alias("code"),
        F.col("end_time_unix_nano").alias("end"),
        attr(schemas.SPAN_INPUTS).alias("request"),
        attr(schemas.SPAN_OUTPUTS).alias("response"),
        F.col("experiment_id").alias("experiment_id"),
        attr(schemas.USER_ID).alias("user_id"),
        attr(schemas.SESSION_ID).alias("session_id"),
        attr(schemas.AGENT_VERSION).alias("agent_version"),
    )
    narrow = spans.select(
        "trace_id", "span_id", "name", "time", "start_time_unix_nano", "end_time_unix_nano", "ingest_time",
        is_error().alias("_error"), F.when(is_root(), own).alias("_own"),
    )
    s = distinct_trace_spans(narrow, ["time", "start_time_unix_nano", "end_time_unix_nano", "ingest_time", "_error", "_own"])
    root_key = F.when(F.col("_own").isNotNull(), F.struct("start_time_unix_nano", "span_id"))
    agg = s.groupBy("trace_id").agg(
        F.min("time").alias("start_time"),
        F.min("start_time_unix_nano").alias("_start"),
        F.max("end_time_unix_nano").alias("_end"),
        F.min_by("_own", root_key).alias("_root"),
        F.count(F.lit(1)).alias("span_count"),
        F.count_if("_error").alias("error_span_count"),
        F.max("ingest_time").alias("last_ingest_time"),
    )
    state = (
        F.when(F.col("_root").isNull(), F.lit(None).cast("string"))
        .when(F.col("_root.code") == F.lit(schemas.STATUS_ERROR), F.lit("ERROR"))
        .when(F.col("_root.end").isNull(), F.lit("IN_PROGRESS"))
        .otherwise(F.lit("OK"))
    )
    return agg.select(
        "trace_id",
        "start_time",
        duration_ms("_start", "_end").alias("duration_ms"),
        F.col("_root.name").alias("root_name"),
        state.alias("state"),
        F.col("_root.request").alias("request"),
        F.col("_root.response").alias("response"),
        "span_count",
        "error_span_count",
        F.col("_root.span_id").alias("root_span_id"),
        F.col("_root.experiment_id").alias("experiment_id"),
        F.col("_root.user_id").alias("user_id"),
        F.col("_root.session_id").alias("session_id"),
        F.col("_root.agent_version").alias("agent_version"),
        "last_ingest_time",
    )


TRACE_METADATA_COLUMNS = [
    "trace_id",
    "start_time",
    "duration_ms",
    "root_name",
    "state",
    "request",
    "response",
    "span_count",
    "error_span_count",
]


def trace_metadata(spans: DataFrame) -> DataFrame:
    """One summary row per trace: start, duration, root name, state, request, response,
    span and error counts. State is ERROR, IN_PROGRESS (root unfinished) or OK; NULL
    when the trace has no root."""
    return trace_summary(spans).select(*TRACE_METADATA_COLUMNS)


def traces_with_root(spans: DataFrame) -> DataFrame:
    return trace_summary(spans).where(F.col("root_span_id").isNotNull())


def trace_completeness(spans: DataFrame) -> DataFrame:
    """Readiness check per trace_id ('' included): distinct spans, duplicated rows,
    roots, parents that are not spans of the trace, and a status."""
    rows = spans.select("trace_id", "span_id", "parent_span_id")
    per_span = rows.groupBy("trace_id", "span_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(is_root().cast("int")).alias("_root")
    )
    counts = per_span.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("spans"),
        F.sum("_rows").alias("_rows"),
        F.sum("_root").cast("bigint").alias("roots"),
    )
    parents = (
        rows.where(~is_root())
        .select("trace_id", F.col("parent_span_id").alias("span_id"))
        .distinct()
        .join(per_span.select("trace_id", "span_id"), ["trace_id", "span_id"], "left_anti")
        .groupBy("trace_id")
        .agg(F.count(F.lit(1)).alias("missing_parents"))
    )
    out = counts.join(parents, "trace_id", "left").select(
        "trace_id",
        "spans",
        (F.col("_rows") - F.col("spans")).alias("dup_rows"),
        "roots",
        F.coalesce("missing_parents", F.lit(0).cast("bigint")).alias("missing_parents"),
    )
    status = (
        F.when(F.col("roots") == 0, "no_root")
        .when(F.col("roots") > 1, "multi_root")
        .when(F.col("missing_parents") > 0, "broken")
        .otherwise("complete")
    )
    return out.withColumn("status", status)


def trace_unified(spans: DataFrame, logs: DataFrame, annotations: DataFrame) -> DataFrame:
    """One row per trace with its ordered spans, logs and assessments.

    Each side is aggregated to one row per trace before the two left joins, so a
    trace's spans are never multiplied by its logs or assessments.
    """
    s = distinct_trace_spans(
        spans, ["parent_span_id", "name", "start_time_unix_nano", "end_time_unix_nano", "status"]
    )
    span_arr = s.groupBy("trace_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("start_time_unix_nano").alias("_k1"),
                    F.col("span_id").alias("_k2"),
                    F.struct(
                        F.col("span_id").alias("span_id"),
                        F.col("parent_span_id").alias("parent_span_id"),
                        F.col("name").alias("name"),
                        F.col("start_time_unix_nano").alias("start"),
                        F.col("end_time_unix_nano").alias("end"),
                        status_code().alias("status_code"),
                    ).alias("v"),
                )
            )
        ).alias("_spans")
    )
    log_arr = (
        logs.where(F.col("trace_id").isNotNull() & (F.col("trace_id") != ""))
        .groupBy("trace_id")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        F.col("time").alias("_k1"),
                        F.col("body").alias("_k2"),
                        F.col("severity").alias("_k3"),
                        F.struct("time", "severity", "body").alias("v"),
                    )
                )
            ).alias("_logs")
        )
    )
    ann = (
        annotations.where(F.col("trace_id") != "")
        .groupBy("annotation_id")
        .agg(F.first(F.struct("trace_id", "name", "source", "value", "time"), ignorenulls=True).alias("a"))
        .select("annotation_id", "a.*")
    )
    ann_arr = ann.groupBy("trace_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("time").alias("_k1"),
                    F.col("annotation_id").alias("_k2"),
                    F.struct("name", "source", "value", "time").alias("v"),
                )
            )
        ).alias("_ann")
    )
    log_type = "array<struct<time:timestamp,severity:string,body:string>>"
    ann_type = "array<struct<name:string,source:string,value:boolean,time:timestamp>>"
    return (
        span_arr.join(log_arr, "trace_id", "left")
        .join(ann_arr, "trace_id", "left")
        .select(
            "trace_id",
            F.transform("_spans", lambda x: x["v"]).alias("spans"),
            F.coalesce(F.transform("_logs", lambda x: x["v"]), F.array().cast(log_type)).alias("logs"),
            F.coalesce(F.transform("_ann", lambda x: x["v"]), F.array().cast(ann_type)).alias("assessments"),
        )
    )


def _tree_nodes(spans: DataFrame, *more: str) -> DataFrame:
    return distinct_trace_spans(spans, ["parent_span_id", "name", "start_time_unix_nano", "end_time_unix_nano", "status", *more])


def span_tree(spans: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Depth, parent name, root and name path for every distinct span.

    state is 'ok' when a root is reached within ``max_depth`` steps, 'orphan' when a
    parent is not a span of the trace, 'cycle' when the walk repeats a span, and
    'too_deep' otherwise. Parents are looked up only within the same trace.
    """
    return _span_tree_full(_tree_nodes(spans), max_depth).select(
        "trace_id", "span_id", "name", "parent_name", "depth", "root_span_id", "path", "state"
    )


def _span_tree_full(s: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    nodes = s.select(
        "trace_id",
        F.col("span_id").alias("node"),
        F.when(~is_root(), F.col("parent_span_id")).alias("next"),
        F.col("name").alias("label"),
    )
    chains = pointer_chains(nodes, max_depth)
    cap = max_depth + 1
    rep = first_repeat_index("ids")
    n = F.size("ids")
    state = (
        F.when(rep.isNotNull(), F.lit("cycle"))
        .when((F.col("stop") == END) & (n <= cap), F.lit("ok"))
        .when((F.col("stop") == DANGLING) & (n <= cap), F.lit("orphan"))
        .otherwise(F.lit("too_deep"))
    )
    ok = F.col("state") == "ok"
    out = chains.select(
        "trace_id",
        F.col("node").alias("span_id"),
        F.col("labels")[0].alias("name"),
        F.when(n >= 2, F.col("labels")[1]).alias("parent_name"),
        state.alias("state"),
        "ids",
        "labels",
    )
    return out.select(
        "trace_id",
        "span_id",
        "name",
        "parent_name",
        F.when(ok, F.size("ids") - 1).cast("int").alias("depth"),
        F.when(ok, F.element_at("ids", -1)).alias("root_span_id"),
        F.when(ok, F.reverse("labels")).alias("path"),
        "state",
        F.when(ok, F.col("ids")).alias("ancestors"),
    )


def critical_path(spans: DataFrame, max_steps: int = MAX_DEPTH) -> DataFrame:
    """From each trace's root, repeatedly step to the child that finished last (ties:
    greatest start, then smallest span_id), ignoring unfinished children."""
    s = _tree_nodes(spans)
    best = (
        s.where(~is_root() & F.col("end_time_unix_nano").isNotNull())
        .groupBy("trace_id", F.col("parent_span_id").alias("span_id"))
        .agg(
            F.min_by(
                F.col("span_id"),
                F.struct(
                    (-F.col("end_time_unix_nano")).alias("e"),
                    (-F.col("start_time_unix_nano")).alias("st"),
                    F.col("span_id").alias("sid"),
                ),
            ).alias("next")
        )
    )
    nodes = s.join(best, ["trace_id", "span_id"], "left").select(
        "trace_id",
        F.col("span_id").alias("node"),
        "next",
        F.struct(
            "name", duration_ms().alias("ms")
        ).alias("label"),
    )
    chains = pointer_chains(nodes, max_steps)
    roots = traces_with_root(spans).select("trace_id", F.col("root_span_id").alias("node"))
    rep = first_repeat_index("ids")
    cut = F.coalesce(rep - 1, F.size("ids"))
    cut = F.least(cut, F.lit(max_steps + 1))
    walked = chains.join(roots, ["trace_id", "node"], "inner").select(
        "trace_id", F.slice("ids", 1, cut).alias("ids"), F.slice("labels", 1, cut).alias("labels")
    )
    return walked.select(
        "trace_id",
        F.col("ids").alias("path_span_ids"),
        F.transform("labels", lambda x: x["name"]).alias("path_names"),
        F.size("ids").cast("int").alias("length"),
        F.aggregate(
            F.slice("labels", 2, max_steps + 1),
            F.lit(0.0).cast("double"),
            lambda acc, x: acc + F.coalesce(x["ms"], F.lit(0.0)),
        ).alias("path_ms"),
    )


def span_self_time(spans: DataFrame) -> DataFrame:
    """Per span name, the time spans spend in themselves rather than in their children.

    Children intervals are clipped to the parent's interval and merged, so overlapping
    children count once.
    """
    s = _tree_nodes(spans).where(F.col("end_time_unix_nano") >= F.col("start_time_unix_nano"))
    parents = s.select(
        "trace_id",
        "span_id",
        "name",
        F.col("start_time_unix_nano").alias("ps"),
        F.col("end_time_unix_nano").alias("pe"),
    )
    kids = s.where(~is_root()).select(
        "trace_id",
        F.col("parent_span_id").alias("span_id"),
        F.col("start_time_unix_nano").alias("cs"),
        F.col("end_time_unix_nano").alias("ce"),
    )
    clipped = (
        kids.join(parents.select("trace_id", "span_id", "ps", "pe"), ["trace_id", "span_id"])
        .select(
            "trace_id",
            "span_id",
            F.greatest("cs", "ps").alias("cs"),
            F.least("ce", "pe").alias("ce"),
        )
        .where(F.col("ce") > F.col("cs"))
    )
    w = Window.partitionBy("trace_id", "span_id").orderBy("cs", "ce")
    prev_end = F.max("ce").over(w.rowsBetween(Window.unboundedPreceding, -1))
    covered = (
        clipped.withColumn("_prev", prev_end)
        .withColumn(
            "_add",
            F.when(F.col("_prev").isNull() | (F.col("cs") >= F.col("_prev")), F.col("ce") - F.col("cs"))
            .when(F.col("ce") > F.col("_prev"), F.col("ce") - F.col("_prev"))
            .otherwise(F.lit(0)),
        )
        .groupBy("trace_id", "span_id")
        .agg(F.sum("_add").alias("_covered"))
    )
    self_ns = parents.join(covered, ["trace_id", "span_id"], "left").select(
        "name",
        ((F.col("pe") - F.col("ps")) - F.coalesce("_covered", F.lit(0))).alias("_self"),
    )
    return self_ns.groupBy("name").agg(
        F.count(F.lit(1)).alias("spans"),
        (F.sum("_self").cast("double") / 1e6).alias("total_self_ms"),
        (F.sum("_self").cast("double") / 1e6 / F.count(F.lit(1))).alias("avg_self_ms"),
        (F.max("_self").cast("double") / 1e6).alias("max_self_ms"),
    )


def subtree_token_rollup(spans: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Tokens and model calls summed over every 'ok' span's subtree."""
    s = _tree_nodes(spans, "attributes")
    tree = _span_tree_full(s, max_depth).where(F.col("state") == "ok")
    tokens = s.select(
        "trace_id",
        "span_id",
        to_long_or_zero(attr(schemas.TOKENS_INPUT)).alias("tin"),
        to_long_or_zero(attr(schemas.TOKENS_OUTPUT)).alias("tout"),
        (attr(schemas.SPAN_TYPE) == "LLM").cast("int").alias("llm"),
    )
    per_span = tree.select("trace_id", "span_id", "ancestors").join(tokens, ["trace_id", "span_id"])
    rolled = (
        per_span.select("trace_id", F.explode("ancestors").alias("span_id"), "tin", "tout", "llm")
        .groupBy("trace_id", "span_id")
        .agg(
            F.count(F.lit(1)).alias("subtree_spans"),
            F.coalesce(F.sum("llm"), F.lit(0)).cast("bigint").alias("llm_calls"),
            F.sum("tin").cast("bigint").alias("subtree_tokens_in"),
            F.sum("tout").cast("bigint").alias("subtree_tokens_out"),
        )
    )
    return tree.select("trace_id", "span_id", "name").join(rolled, ["trace_id", "span_id"]).select(
        "trace_id", "span_id", "name", "subtree_spans", "llm_calls", "subtree_tokens_in", "subtree_tokens_out"
    )


def trace_shape_patterns(spans: DataFrame) -> DataFrame:
    """How often each agent ran each sequence of direct steps, and how long it took."""
    summary = traces_with_root(spans)
    s = _tree_nodes(spans).select("trace_id", "span_id", "parent_span_id", "name", "start_time_unix_nano")
    kids = (
        s.join(
            summary.select("trace_id", F.col("root_span_id").alias("parent_span_id")),
            ["trace_id", "parent_span_id"],
        )
        .groupBy("trace_id")
        .agg(
            F.array_sort(F.collect_list(F.struct("start_time_unix_nano", "span_id", "name"))).alias("_k")
        )
    )
    shaped = summary.join(kids, "trace_id", "left").select(
        "root_name",
        F.coalesce(F.array_join(F.transform("_k", lambda x: x["name"]), ">"), F.lit("")).alias("shape"),
        "state",
        "duration_ms",
    )
    return shaped.groupBy("root_name", "shape").agg(
        F.count(F.lit(1)).alias("traces"),
        F.count_if(F.col("state") == "ERROR").alias("error_traces"),
        F.avg("duration_ms").alias("avg_ms"),
    )


def tool_loop_detection(spans: DataFrame, min_calls: int = 10) -> DataFrame:
    """Traces calling the same tool or model step at least ``min_calls`` times."""
    s = distinct_trace_spans(spans, ["name", "time", "status", "attributes"]).select(
        "trace_id", "name", "time", is_error().alias("_err"), attr(schemas.SPAN_TYPE).alias("_type")
    ).where(F.col("_type").isin("TOOL", "LLM"))
    per_type = s.groupBy("trace_id", "name", "_type").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("_err").alias("_e"),
        F.min("time").alias("_first"),
        F.max("time").alias("_last"),
    )
    out = per_type.groupBy("trace_id", "name").agg(
        F.sum("_n").alias("calls"),
        F.sum("_e").alias("errors"),
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
        F.min_by("_type", F.struct((-F.col("_n")).alias("n"), F.col("_type").alias("t"))).alias("span_type"),
    )
    return out.where(F.col("calls") >= min_calls).select(
        "trace_id",
        "name",
        "span_type",
        F.col("calls").cast("bigint").alias("calls"),
        F.col("errors").cast("bigint").alias("errors"),
        "first_time",
        "last_time",
    )


def slowest_traces_topk(spans: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` slowest traces with their agent, user and size."""
    top = (
        trace_summary(spans)
        .where(F.col("duration_ms").isNotNull())
        .orderBy(F.desc("duration_ms"), F.asc("trace_id"))
        .limit(k)
    )
    w = Window.orderBy(F.desc("duration_ms"), F.asc("trace_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "trace_id",
        "duration_ms",
        "root_name",
        "user_id",
        "span_count",
        "state",
    )


def slo_breach_daily(
    spans: DataFrame, latency_ms: float = 5000.0, max_bad_rate: float = 0.05
) -> DataFrame:
    """Per UTC day and agent: calls slower than the objective or failed, and whether the
    day misses the objective."""
    from tracelake.functions.columns import utc_day

    t = traces_with_root(spans).select(
        utc_day("start_time").alias("day"),
        "root_name",
        F.coalesce(F.col("duration_ms") > latency_ms, F.lit(False)).alias("_slow"),
        (F.col("state") == "ERROR").alias("_failed"),
    )
    out = t.groupBy("day", "root_name").agg(
        F.count(F.lit(1)).alias("traces"),
        F.count_if("_slow").alias("slow"),
        F.count_if("_failed").alias("failed"),
        F.count_if(F.col("_slow") | F.col("_failed")).alias("bad"),
    )
    return out.withColumn("bad_rate", F.col("bad") / F.col("traces")).withColumn(
        "breached", F.col("bad_rate") > max_bad_rate
    )
