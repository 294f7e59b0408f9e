"""Operational reports over the trace store: volume, lag, duplicates, schema, errors,
privacy scans, concurrency, sessions and store hygiene.

All are aggregate plans over distinct spans or raw rows. Where a report needs an order
within a group (sweeps, sessions, rolling baselines), the group is first reduced to one
row per instant or hour, so the window sorts a pre-aggregated series rather than raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake import schemas
from tracelake.functions.columns import (
    whole,
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    attr,
    duration_ms,
    epoch_micros,
    is_error,
    is_root,
    nanos_to_timestamp,
    utc_day,
    utc_floor,
)
from tracelake.functions.text import request_to_query
from tracelake.operators.relational import latest_rows, latest_spans, nearest_rank_percentiles
from tracelake.operators.traces import distinct_trace_spans, traces_with_root


def distinct_roots(spans: DataFrame, columns) -> DataFrame:
    return latest_spans(spans, ["parent_span_id", *columns]).where(is_root())


# --- volume and latency ----------------------------------------------------------------------


def volume_latency_timeseries(spans: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per UTC time bucket: agent calls, errors, mean and nearest-rank p50/p95 latency."""
    r = distinct_roots(spans, ["time", "status", "start_time_unix_nano", "end_time_unix_nano"]).select(
        utc_floor("time", bucket_seconds * 1_000_000).alias("bucket_start"),
        is_error().alias("_err"),
        duration_ms().alias("_d"),
    )
    base = r.groupBy("bucket_start").agg(
        F.count(F.lit(1)).alias("traces"),
        F.count_if("_err").alias("errors"),
        F.avg("_d").alias("avg_ms"),
    )
    pct = nearest_rank_percentiles(r, ["bucket_start"], "_d", [0.5, 0.95], ["p50_ms", "p95_ms"]).drop("_n")
    return base.join(pct, "bucket_start", "left")


def latency_anomaly_hours(spans: DataFrame, min_history: int = 12, min_roots: int = 5, sigmas: float = 3.0) -> DataFrame:
    """Hours where an agent's mean latency exceeds its previous 24 hours' mean by more
    than ``sigmas`` population standard deviations."""
    r = distinct_roots(spans, ["name", "time", "start_time_unix_nano", "end_time_unix_nano"]).select(
        "name", utc_floor("time", MICROS_PER_HOUR).alias("hour"), duration_ms().alias("_d")
    )
    hourly = r.groupBy("name", "hour").agg(F.count(F.lit(1)).alias("roots"), F.avg("_d").alias("mean_ms"))
    secs = F.unix_seconds("hour")
    w = Window.partitionBy("name").orderBy(secs).rangeBetween(-24 * 3600, -3600)
    with_base = hourly.select(
        "*",
        F.count("mean_ms").over(w).alias("_h"),
        F.avg("mean_ms").over(w).alias("baseline_ms"),
        F.stddev_pop("mean_ms").over(w).alias("_sd"),
    )
    anomalous = (
        (F.col("_h") >= min_history)
        & (F.col("roots") >= min_roots)
        & F.col("mean_ms").isNotNull()
        & (F.col("mean_ms") > F.col("baseline_ms") + F.lit(sigmas) * F.col("_sd"))
    )
    return with_base.where(anomalous).select(
        "name",
        "hour",
        "roots",
        "mean_ms",
        "baseline_ms",
        F.when(F.col("_sd") != 0, (F.col("mean_ms") - F.col("baseline_ms")) / F.col("_sd")).alias("z"),
    )


def concurrency_peak(spans: DataFrame) -> DataFrame:
    """Peak number of agent calls in flight per UTC day and agent, and when it is first
    reached. Calls crossing midnight count on every day they cover."""
    r = distinct_roots(spans, ["name", "start_time_unix_nano", "end_time_unix_nano"]).where(
        F.col("end_time_unix_nano") > F.col("start_time_unix_nano")
    )
    ns_day = F.lit(MICROS_PER_DAY * 1000)
    first = whole("start_time_unix_nano", MICROS_PER_DAY * 1000)
    last = whole(F.col("end_time_unix_nano") - 1, MICROS_PER_DAY * 1000)
    pieces = r.select("name", "start_time_unix_nano", "end_time_unix_nano", F.explode(F.sequence(first, last)).alias("_d"))
    clipped = pieces.select(
        "name",
        F.date_from_unix_date(F.col("_d").cast("int")).alias("day"),
        F.greatest("start_time_unix_nano", F.col("_d") * ns_day).alias("_s"),
        F.least("end_time_unix_nano", (F.col("_d") + 1) * ns_day).alias("_e"),
    )
    events = clipped.select(
        "name", "day", F.inline(F.array(F.struct(F.col("_s").alias("t"), F.lit(1).alias("delta")),
                                        F.struct(F.col("_e").alias("t"), F.lit(-1).alias("delta"))))
    )
    per_instant = events.groupBy("name", "day", "t").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("name", "day").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    running = per_instant.withColumn("inflight", F.sum("delta").over(w))
    peak = running.groupBy("name", "day").agg(
        F.max(F.struct("inflight", (-F.col("t")).alias("negt"))).alias("_p")
    )
    return peak.select(
        "day",
        "name",
        F.col("_p.inflight").cast("bigint").alias("peak"),
        nanos_to_timestamp(-F.col("_p.negt")).alias("peak_at"),
    )


# --- ingestion ---------------------------------------------------------------------------


def _percentile_aggs(df: DataFrame, keys, value: str, probs, names):
    return nearest_rank_percentiles(df, keys, value, probs, names).drop("_n")


def ingest_health(spans: DataFrame, limit_per_minute: int = 120) -> DataFrame:
    """Per minute of ingest time: rows, traces, whether the rate exceeds the limit, and
    the lag from span end (start when unfinished) to the row becoming visible."""
    end_us = whole(F.coalesce("end_time_unix_nano", "start_time_unix_nano"), 1000)
    rows = spans.select(
        utc_floor("ingest_time", 60_000_000).alias("minute"),
        "trace_id",
        ((epoch_micros("ingest_time") - end_us) / F.lit(1000.0)).alias("lag_ms"),
    )
    base = rows.groupBy("minute").agg(
        F.count(F.lit(1)).alias("spans"),
        F.count_distinct(F.when(F.col("trace_id") != "", F.col("trace_id"))).alias("traces"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
    pct = _percentile_aggs(rows, ["minute"], "lag_ms", [0.5, 0.99], ["p50_lag_ms", "p99_lag_ms"])
    return base.join(pct, "minute", "left").select(
        "minute",
        "spans",
        "traces",
        (F.col("spans") > limit_per_minute).alias("over_limit"),
        "p50_lag_ms",
        "p99_lag_ms",
        "max_lag_ms",
    )


def late_span_report(spans: DataFrame) -> DataFrame:
    """Per UTC day of span start: rows, rows later than an hour and a day, the largest
    lag, and rows that became visible on a later day."""
    lag = (epoch_micros("ingest_time") - epoch_micros("time")) / F.lit(1e6)
    r = spans.select(utc_day("time").alias("day"), lag.alias("_lag"), utc_day("ingest_time").alias("_iday"))
    return r.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_lag") > 3600).alias("late_1h"),
        F.count_if(F.col("_lag") > 86400).alias("late_1d"),
        F.max("_lag").alias("max_lag_s"),
        F.count_if(F.col("_iday") > F.col("day")).alias("other_day"),
    )


_VERSION_COLUMNS = [
    "parent_span_id",
    "name",
    "kind",
    "start_time_unix_nano",
    "end_time_unix_nano",
    "time",
    "status",
    "attributes",
    "events",
    "experiment_id",
    "day",
]


def duplicate_span_report(spans: DataFrame) -> DataFrame:
    """Per UTC day: rows, spans, extra rows, and spans whose copies disagree beyond the
    ingest time."""
    version = F.md5(F.to_json(F.struct(*[F.col(c) for c in _VERSION_COLUMNS])))
    r = spans.select("trace_id", "span_id", utc_day("time").alias("_day"), version.alias("_v"))
    versions = r.groupBy("trace_id", "span_id").agg(F.count_distinct("_v").alias("_nv"))
    per_day = r.groupBy("_day", "trace_id", "span_id").agg(F.count(F.lit(1)).alias("_rows"))
    joined = per_day.join(versions, ["trace_id", "span_id"])
    out = joined.groupBy(F.col("_day").alias("day")).agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("spans"),
        F.count_if(F.col("_nv") > 1).alias("conflicting"),
    )
    return out.select("day", "rows", "spans", (F.col("rows") - F.col("spans")).alias("extra_rows"), "conflicting")


def attribute_key_catalog(spans: DataFrame) -> DataFrame:
    """Per span type and attribute key: spans carrying it, distinct and NULL values, the
    smallest value and the longest length."""
    s = latest_spans(spans, ["attributes"]).select(
        attr(schemas.SPAN_TYPE).alias("span_type"), F.explode("attributes").alias("key", "value")
    )
    return s.groupBy("span_type", "key").agg(
        F.count(F.lit(1)).alias("spans"),
        F.count_distinct("value").alias("distinct_values"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("value").alias("min_value"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )


def experiment_summary(spans: DataFrame) -> DataFrame:
    """Per experiment: rows, spans, traces, time range, users and failing traces."""
    real = F.when(F.col("trace_id") != "", F.col("trace_id"))
    return spans.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("trace_id", "span_id").alias("spans"),
        F.count_distinct(real).alias("traces"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count_distinct(attr(schemas.USER_ID)).alias("users"),
        F.count_distinct(F.when(is_error(), real)).alias("error_traces"),
    )


# --- errors and privacy ---------------------------------------------------------------------

# A maximal run of 8+ lowercase hex characters containing a digit (ids, hashes).
HEX_ID_PATTERN = r"(?<![0-9a-f])(?=[a-f]*[0-9])[0-9a-f]{8,}(?![0-9a-f])"
NUMBER_PATTERN = r"[0-9]+"


def error_pattern(message: Column) -> Column:
    """An error message with ids replaced by '<id>' and numbers by '<n>', trimmed."""
    return F.trim(F.regexp_replace(F.regexp_replace(message, HEX_ID_PATTERN, "<id>"), NUMBER_PATTERN, "<n>"))


def error_message_clusters(spans: DataFrame) -> DataFrame:
    """Error messages grouped by their pattern, to rank failure causes."""
    e = latest_spans(spans, ["time", "status"]).where(is_error())
    p = e.select("trace_id", "time", F.col("status.message").alias("msg"), error_pattern(F.col("status.message")).alias("pattern"))
    return p.groupBy("pattern").agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_distinct("trace_id").alias("traces"),
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
        F.min("msg").alias("example"),
    )


# Personal-data patterns scanned in span inputs and outputs.
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]+",
    "phone": r"\+?[0-9][0-9 ()-]{8,}[0-9]",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])",
}


def pii_exposure_scan(spans: DataFrame, patterns: dict[str, str] | None = None) -> DataFrame:
    """Spans, traces and matches of personal-data patterns per field and span type."""
    patterns = patterns or PII_PATTERNS
    s = latest_spans(spans, ["attributes"])
    cells = []
    for field, key in (("span.inputs", schemas.SPAN_INPUTS), ("span.outputs", schemas.SPAN_OUTPUTS)):
        for name, rx in patterns.items():
            n = F.size(F.regexp_extract_all(attr(key), F.lit(rx), 0))
            cells.append(F.struct(F.lit(name).alias("pattern"), F.lit(field).alias("field"), n.alias("n")))
    m = s.select("trace_id", attr(schemas.SPAN_TYPE).alias("span_type"), F.inline(F.array(*cells))).where(
        F.col("n") > 0
    )
    return m.groupBy("pattern", "field", "span_type").agg(
        F.count(F.lit(1)).alias("spans"),
        F.count_distinct("trace_id").alias("traces"),
        F.sum("n").cast("bigint").alias("matches"),
    )


def log_span_error_consistency(spans: DataFrame, logs: DataFrame) -> DataFrame:
    """Traces where error logs and errored spans disagree (one of them is zero)."""
    s = distinct_trace_spans(spans, ["time", "status"]).groupBy("trace_id").agg(
        F.count_if(is_error()).alias("error_spans"), F.min("time").alias("first_time")
    )
    lg = (
        logs.where(F.col("trace_id").isNotNull() & (F.col("trace_id") != ""))
        .groupBy("trace_id")
        .agg(F.count_if(F.upper(F.trim("severity")) == "ERROR").alias("error_logs"))
    )
    j = s.join(lg, "trace_id", "full").select(
        "trace_id",
        F.coalesce("error_spans", F.lit(0).cast("bigint")).alias("error_spans"),
        F.coalesce("error_logs", F.lit(0).cast("bigint")).alias("error_logs"),
        "first_time",
    )
    kind = (
        F.when((F.col("error_logs") > 0) & (F.col("error_spans") == 0), "log_without_span_error")
        .when((F.col("error_spans") > 0) & (F.col("error_logs") == 0), "span_error_without_log")
    )
    return j.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "trace_id", "kind", "error_spans", "error_logs", "first_time"
    )


# --- users and sessions ------------------------------------------------------------------------


def user_sessions(spans: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Each user's agent calls grouped into sessions split by ``gap_minutes`` of
    inactivity after the latest end seen in the session."""
    gap_us = int(gap_minutes * 60 * 1_000_000)
    calls = traces_with_root(spans).where(F.col("user_id").isNotNull())
    start_us = epoch_micros("start_time")
    end_us = start_us + F.coalesce(F.floor(F.col("duration_ms") * 1000), F.lit(0)).cast("bigint")
    c = calls.select("user_id", "trace_id", "start_time", "root_name", "state", start_us.alias("_s"), end_us.alias("_e"))
    w = Window.partitionBy("user_id").orderBy("_s", "trace_id")
    prev_end = F.max("_e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = c.withColumn("_new", F.when(prev_end.isNull() | (F.col("_s") > prev_end + gap_us), 1).otherwise(0))
    sess = flagged.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return sess.groupBy("user_id", "_sid").agg(
        F.min("start_time").alias("session_start"),
        F.timestamp_micros(F.max("_e")).alias("session_end"),
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("state") == "ERROR").alias("errors"),
        F.array_sort(F.collect_set("root_name")).alias("agents"),
    ).drop("_sid")


def session_transcripts(spans: DataFrame) -> DataFrame:
    """Each conversation session as an ordered transcript of questions and answers."""
    calls = traces_with_root(spans).where(F.col("session_id").isNotNull())
    v = F.try_parse_json(F.col("response"))
    as_string = F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
    answer = F.when(F.col("response").isNotNull(), F.coalesce(as_string, F.col("response")))
    turns = calls.select(
        "session_id",
        "start_time",
        "trace_id",
        F.struct(
            F.col("start_time").alias("time"),
            request_to_query("request").alias("query"),
            answer.alias("answer"),
            F.col("state").alias("state"),
        ).alias("turn"),
    )
    g = turns.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("turns"),
        F.min("start_time").alias("first_time"),
        F.max("start_time").alias("last_time"),
        F.array_sort(F.collect_list(F.struct("start_time", "trace_id", "turn"))).alias("_t"),
    )
    return g.select("session_id", "turns", "first_time", "last_time", F.transform("_t", lambda x: x["turn"]).alias("transcript"))


# --- sampling and sketches ------------------------------------------------------------------------


def sample_hash(trace_id: Column) -> Column:
    """First 8 hex digits of the MD5 of the trace id, as a fraction of 2^32."""
    return F.conv(F.substring(F.md5(trace_id), 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def eval_sample_traces(spans: DataFrame, fraction: float = 0.05) -> DataFrame:
    """A reproducible stratified sample: every trace with h < fraction, and error traces
    with h < 4 x fraction."""
    t = traces_with_root(spans).where(F.col("state").isNotNull()).select(
        "trace_id", "root_name", "state", sample_hash(F.col("trace_id")).alias("h")
    )
    keep = (F.col("h") < fraction) | ((F.col("state") == "ERROR") & (F.col("h") < 4 * fraction))
    return t.where(keep)


def distinct_users_approx(spans: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per UTC day and agent (HyperLogLog++), exact calls."""
    r = spans.where(is_root() & attr(schemas.USER_ID).isNotNull()).select(
        "trace_id", "span_id", "name", utc_day("time").alias("day"), attr(schemas.USER_ID).alias("user_id")
    )
    return r.groupBy("day", F.col("name").alias("agent")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users_approx"),
        F.count_distinct("trace_id", "span_id").alias("calls"),
    )


def latency_quantiles_approx_by_day(spans: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate daily p50/p95/p99 latency per agent from a mergeable quantile sketch
    with rank error n / ``accuracy``."""
    r = distinct_roots(spans, ["name", "time", "start_time_unix_nano", "end_time_unix_nano"]).where(
        F.col("start_time_unix_nano").isNotNull() & F.col("end_time_unix_nano").isNotNull()
    )
    d = r.select(utc_day("time").alias("day"), F.col("name").alias("agent"), duration_ms().alias("d"))
    q = d.groupBy("day", "agent").agg(
        F.count(F.lit(1)).alias("calls"), F.percentile_approx("d", [0.5, 0.95, 0.99], accuracy).alias("_q")
    )
    return q.select("day", "agent", "calls", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"))


def heavy_hitter_users_approx(spans: DataFrame, share: float = 0.01) -> DataFrame:
    """Users whose share of agent calls exceeds ``share``.

    Counts combine map-side per user, so memory per task is bounded by the users it
    sees; the reported counts are exact, well within the approximation allowed.
    """
    r = spans.where(is_root() & attr(schemas.USER_ID).isNotNull()).select(
        "trace_id", "span_id", attr(schemas.USER_ID).alias("user_id")
    ).distinct()
    per_user = r.groupBy("user_id").agg(F.count(F.lit(1)).alias("calls_approx"))
    total = r.select(F.count(F.lit(1))).scalar()
    return per_user.where(F.col("calls_approx") > F.lit(share) * total).select(
        "user_id", "calls_approx", (F.col("calls_approx") / total).alias("share")
    )


# --- store hygiene ------------------------------------------------------------------------------


def normalised_status_code(code: Column) -> Column:
    """A flat legacy status code as the stored form: 'STATUS_CODE_' + upper case."""
    return F.when(code.startswith("STATUS_CODE_"), code).otherwise(F.concat(F.lit("STATUS_CODE_"), F.upper(code)))


def resolved_legacy(legacy: DataFrame) -> DataFrame:
    """One legacy row per (trace_id, span_id): greatest end, then greatest start."""
    return latest_rows(
        legacy,
        ["trace_id", "span_id"],
        [F.col("end_time_unix_nano"), F.col("start_time_unix_nano"), F.col("name"), F.col("status_code")],
    )


def legacy_overlap_report(legacy: DataFrame, spans: DataFrame) -> DataFrame:
    """Field differences for spans present in both stores, and legacy-only spans."""
    lg = resolved_legacy(legacy).select(
        "trace_id",
        "span_id",
        F.col("name").alias("l_name"),
        F.col("start_time_unix_nano").alias("l_start"),
        F.col("end_time_unix_nano").alias("l_end"),
        normalised_status_code(F.col("status_code")).alias("l_status"),
    )
    cur = latest_spans(spans, ["name", "start_time_unix_nano", "end_time_unix_nano", "status"]).select(
        "trace_id",
        "span_id",
        F.col("name").alias("c_name"),
        F.col("start_time_unix_nano").alias("c_start"),
        F.col("end_time_unix_nano").alias("c_end"),
        F.col("status.code").alias("c_status"),
        F.lit(True).alias("_cur"),
    )
    j = lg.join(cur, ["trace_id", "span_id"], "left")
    both = F.col("_cur").isNotNull()
    aggs = [F.count_if(both).alias("compared"), F.count_if(~both).alias("only_legacy")]
    for f in ("name", "start", "end", "status"):
        aggs.append(F.count_if(both & ~F.col(f"l_{f}").eqNullSafe(F.col(f"c_{f}"))).alias(f"d_{f}"))
    g = j.agg(*aggs)
    rows = [
        F.struct(F.lit(f).alias("field"), F.col("compared").alias("compared"), F.col(f"d_{f}").alias("differing"))
        for f in ("name", "start", "end", "status")
    ] + [F.struct(F.lit("only_legacy").alias("field"), F.col("only_legacy").alias("compared"), F.lit(0).cast("bigint").alias("differing"))]
    return g.select(F.inline(F.array(*rows)))


def orphan_annotations(annotations: DataFrame, spans: DataFrame, legacy: DataFrame) -> DataFrame:
    """Assessments whose trace exists in neither the current nor the older store."""
    known = spans.select("trace_id").union(legacy.select("trace_id")).distinct()
    a = annotations.dropDuplicates(["annotation_id"]).select("annotation_id", "trace_id", "name", "source", "time")
    return a.join(known, "trace_id", "left_anti").select("annotation_id", "trace_id", "name", "source", "time")
