"""Streaming jobs: live dashboards, alerts, trace assembly, rollups, totals, the current
assessments, the continuous collector and online evaluation.

Each takes a streaming DataFrame (rows of a store table arriving in order), an output
folder and the stream's checkpoint folder, runs the incremental job until the available
input is processed, and returns the result table. Results equal the batch operators over
all arrived rows and survive stopping and restarting from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelake import schemas
from tracelake.functions.columns import attr, duration_ms, is_error, is_root, to_long_or_zero, utc_day
from tracelake.operators import evaluation as ev
from tracelake.operators import metrics as mt
from tracelake.operators.relational import latest_rows
from tracelake.sources import collector
from tracelake.sources.store import path_exists
from tracelake.streaming.incremental import run_incremental, upsert_partitions


def first_arrivals(rows: DataFrame, keys=("trace_id", "span_id")) -> DataFrame:
    """The first arriving row per key: least ingest_time (then the least end and start, so that
    the pick does not depend on how the stream was cut)."""
    return latest_rows(
        rows,
        list(keys),
        [
            -F.unix_micros("ingest_time"),
            -F.coalesce(F.col("end_time_unix_nano"), F.lit(0)),
            -F.col("start_time_unix_nano"),
        ],
    )


def _windows(ts, length_s: int, slide_s: int):
    return F.window(ts, f"{length_s} seconds", f"{slide_s} seconds")


# --- latency dashboard and alerts ---------------------------------------------------------


def _window_stats(roots: DataFrame, length_s: int, slide_s: int, by=()) -> DataFrame:
    w = roots.select(
        _windows("time", length_s, slide_s).alias("w"), *by, is_error().alias("_err"), duration_ms().alias("_d")
    )
    return w.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *by).agg(
        F.count(F.lit(1)).alias("traces"),
        F.count_if("_err").alias("errors"),
        F.avg("_d").alias("avg_ms"),
    )


def stream_latency_dashboard(
    spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, length_s: int = 300, slide_s: int | None = None
) -> DataFrame:
    """Agent-call volume and latency per time window, upserted as roots arrive (late
    roots correct their windows)."""
    slide_s = slide_s or length_s
    results = f"{out}/windows"

    def on_batch(spark, batch, all_rows, batch_id):
        new_keys = batch.where(is_root()).select("trace_id", "span_id").distinct()
        if new_keys.isEmpty():
            return
        roots = first_arrivals(all_rows.where(is_root()))
        touched = _window_stats(roots.join(new_keys, ["trace_id", "span_id"], "left_semi"), length_s, slide_s).select(
            "window_start"
        )
        fresh = _window_stats(roots, length_s, slide_s).join(touched, "window_start", "left_semi")
        upsert_partitions(spark, fresh.withColumn("day", utc_day("window_start")), results, ["window_start"], "day")

    run_incremental(stream, checkpoint, f"{out}/landing", on_batch)
    return spark.read.parquet(results).drop("day")


def stream_error_rate_alerts(
    spark: SparkSession,
    stream: DataFrame,
    out: str,
    checkpoint: str,
    min_roots: int = 5,
    max_error_rate: float = 0.2,
    length_s: int = 300,
) -> DataFrame:
    """Alerts per (five-minute window, agent) whose error share crosses the threshold;
    appended once when raised, never withdrawn.

    The share is checked at every arrival time with the roots that had arrived by then, so the alerts do
    not depend on how the stream is cut into micro-batches. The result carries the final counts.
    """
    alerts = f"{out}/alerts"
    window = ["window_start", "name"]

    def arrived(all_rows):
        """Roots and errors per window, agent and arrival time."""
        roots = first_arrivals(all_rows.where(is_root()))
        start = _windows("time", length_s, length_s).getField("start")
        return roots.select(start.alias("window_start"), "name", "ingest_time", is_error().alias("_err")).groupBy(
            *window, "ingest_time"
        ).agg(F.count(F.lit(1)).alias("roots"), F.count_if("_err").alias("errors"))

    def raised(counts):
        so_far = Window.partitionBy(*window).orderBy("ingest_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running = counts.select(*window, F.sum("roots").over(so_far).alias("roots"), F.sum("errors").over(so_far).alias("errors"))
        over = (F.col("roots") >= min_roots) & (F.col("errors") / F.col("roots") > max_error_rate)
        return running.where(over).select(*window).distinct()

    def on_batch(spark, batch, all_rows, batch_id):
        touched = arrived(batch).select(*window).distinct()
        new = raised(arrived(all_rows).join(touched, window, "left_semi"))
        if path_exists(spark, alerts):
            before = spark.read.parquet(alerts).where(F.col("mb") < batch_id).select(*window)
            new = new.join(before, window, "left_anti")
        new.write.mode("overwrite").parquet(f"{alerts}/mb={batch_id}")

    run_incremental(stream, checkpoint, f"{out}/landing", on_batch)
    final = arrived(spark.read.schema(stream.schema).parquet(f"{out}/landing")).groupBy(*window).agg(
        F.sum("roots").alias("roots"), F.sum("errors").alias("errors")
    )
    keys = spark.read.parquet(alerts).select(*window).distinct() if path_exists(spark, alerts) else final.select(*window).limit(0)
    return final.join(keys, window, "left_semi").withColumn("error_rate", F.col("errors") / F.col("roots"))


# --- trace assembly ------------------------------------------------------------------------

MERGE_WHERE_READ = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def trace_sessions(stream: DataFrame, gap_s: int = 300, lateness: str = "0 seconds") -> DataFrame:
    """A stream of assembled traces: one row per run of a trace's rows that arrived at most ``gap_s`` apart.

    Open traces are kept in Spark's state store, and a trace leaves it, as a row, once the newest arrival is more than
    ``gap_s`` (and ``lateness``) past its last row. A micro-batch reads its own rows and
    the open traces that they belong to, nothing else. Traces that are still open when the input ends stay open until
    something later arrives.
    """
    quiet = f"{gap_s * 1_000_000 + 1} microseconds"  # a gap of exactly gap_s does not split a trace
    return (
        stream.where("trace_id != ''")
        .select("trace_id", "span_id", "parent_span_id", "ingest_time")
        .withWatermark("ingest_time", lateness)
        .groupBy("trace_id", F.session_window("ingest_time", quiet))
        .agg(
            F.min("ingest_time").alias("session_start"),
            F.max("ingest_time").alias("session_end"),
            F.count(F.lit(1)).alias("rows"),
            F.size(F.collect_set("span_id")).cast("bigint").alias("spans"),
            F.max(is_root()).alias("has_root"),
        )
        .drop("session_window")
    )


def stream_trace_assembly(
    spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, gap_s: int = 300
) -> DataFrame:
    """Append traces to a table as they go quiet; a late span gives its trace a second row.

    Each micro-batch writes its rows under its own id, so one that is repeated after a failure replaces them. ``first``
    marks the earliest row of each trace. See ``trace_sessions`` for what is still open at the end.
    """
    results = f"{out}/sessions"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{results}/mb={batch_id}")

    # The rows of one trace are merged where they are read. Merged in one task, their cost grows with the square of their number.
    previous = spark.conf.get(MERGE_WHERE_READ)
    spark.conf.set(MERGE_WHERE_READ, "true")
    try:
        sessions = trace_sessions(stream, gap_s)
        query = sessions.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(MERGE_WHERE_READ, previous)
    query.awaitTermination()
    if not path_exists(spark, results):
        return spark.createDataFrame([], sessions.schema).withColumn("first", F.lit(True))
    found = spark.read.parquet(results)
    return found.drop("mb").withColumn("first", F.col("session_start") == F.min("session_start").over(Window.partitionBy("trace_id")))


# --- metric rollup, token totals, current assessments -----------------------------------------


def stream_metric_rollup(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """The hourly metric rollup kept current from the metrics stream."""
    results = f"{out}/rollup"
    cols = [f.name for f in schemas.METRICS.fields]

    def on_batch(spark, batch, all_rows, batch_id):
        keyed = mt.metric_rollup(batch.select(*cols)).select(*mt.ROLLUP_KEYS).distinct()
        if keyed.isEmpty():
            return
        fresh = mt.metric_rollup(all_rows.select(*cols)).join(keyed, mt.ROLLUP_KEYS, "left_semi")
        upsert_partitions(spark, fresh.withColumn("day", utc_day("bucket_start")), results, mt.ROLLUP_KEYS, "day")

    run_incremental(stream, checkpoint, f"{out}/landing", on_batch)
    return spark.read.parquet(results).drop("day")


def stream_token_totals(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Running model-call and token totals per model; each span counts once, by its
    first arriving row."""
    results = f"{out}/totals"

    def totals(all_rows):
        calls = first_arrivals(all_rows).where(attr(schemas.SPAN_TYPE) == "LLM")
        return calls.groupBy(attr(schemas.MODEL).alias("model")).agg(
            F.count(F.lit(1)).alias("calls"),
            F.sum(to_long_or_zero(attr(schemas.TOKENS_INPUT))).cast("bigint").alias("tokens_in"),
            F.sum(to_long_or_zero(attr(schemas.TOKENS_OUTPUT))).cast("bigint").alias("tokens_out"),
            F.max("ingest_time").alias("last_seen"),
        )

    def on_batch(spark, batch, all_rows, batch_id):
        # One row per model: the whole totals table is small and rewritten each batch.
        totals(all_rows).write.mode("overwrite").parquet(f"{results}/mb={batch_id}")

    run_incremental(stream, checkpoint, f"{out}/landing", on_batch)
    latest = spark.read.parquet(results)
    last = latest.agg(F.max("mb")).first()[0]
    return latest.where(F.col("mb") == last).drop("mb")


def stream_feedback_latest(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """The current assessment per trace and name, kept up to date as annotations arrive;
    an older row arriving late never replaces a newer one."""
    results = f"{out}/current"
    cols = [f.name for f in schemas.ANNOTATIONS.fields]
    keys = ["trace_id", "name"]

    def on_batch(spark, batch, all_rows, batch_id):
        touched = batch.select(*keys).distinct()
        if touched.isEmpty():
            return
        rows = all_rows.select(*cols).join(touched, keys, "left_semi").dropDuplicates(["annotation_id"])
        fresh = ev.assessment_latest(rows).select(
            "trace_id", "name", "annotation_id", "value", "time", "versions"
        ).withColumn("bucket", F.pmod(F.xxhash64("trace_id"), F.lit(64)))
        upsert_partitions(spark, fresh, results, keys, "bucket")

    run_incremental(stream, checkpoint, f"{out}/landing", on_batch)
    return spark.read.parquet(results).drop("bucket")


# --- the continuous collector ------------------------------------------------------------------


STREAM_SPAN_COLUMNS = [
    "trace_id",
    "span_id",
    "parent_span_id",
    "name",
    "start_time_unix_nano",
    "end_time_unix_nano",
    "status_code",
    "status_message",
    "time",
    "day",
    "batch_id",
]


def collector_stream_ingest(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """The collector over a stream of raw batches: retried batches contribute nothing,
    accepted spans land once per (trace_id, span_id), the earliest batch winning."""
    outcomes = f"{out}/outcomes"
    spans_out = f"{out}/spans"

    def on_batch(spark, batch, all_rows, batch_id):
        decoded = collector.decode_batches(
            batch.select(*[f.name for f in schemas.TELEMETRY_BATCHES.fields]),
            seen=_earlier_batch_ids(spark, out, batch_id),
        )
        decoded.select(*collector.OUTCOME_COLUMNS).write.mode("overwrite").parquet(f"{outcomes}/mb={batch_id}")
        collector.accepted_spans(decoded).write.mode("overwrite").parquet(f"{spans_out}/mb={batch_id}")
        for name, fn in (("logs", collector.accepted_logs), ("metrics", collector.accepted_metrics),
                         ("annotations", collector.accepted_annotations)):
            fn(decoded).write.mode("overwrite").parquet(f"{out}/{name}/mb={batch_id}")
        decoded.where(F.col("outcome").isin("rejected", "bad_payload", "unknown_signal")).select(
            *collector.OUTCOME_COLUMNS, "raw"
        ).write.mode("overwrite").parquet(f"{out}/quarantine/mb={batch_id}")

    run_incremental(stream, checkpoint, f"{out}/landing", on_batch)
    landed_spans = spark.read.parquet(spans_out)
    first = latest_rows(
        landed_spans,
        ["trace_id", "span_id"],
        [-F.unix_micros("received_at"), -F.col("record_index").cast("bigint")],
    )
    return first.select(
        "trace_id",
        "span_id",
        "parent_span_id",
        "name",
        "start_time_unix_nano",
        "end_time_unix_nano",
        F.col("status.code").alias("status_code"),
        F.col("status.message").alias("status_message"),
        "time",
        "day",
        "batch_id",
    )


def _earlier_batch_ids(spark: SparkSession, out: str, batch_id: int):
    path = f"{out}/outcomes"
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("mb") < batch_id).select("batch_id")


# --- online evaluation ---------------------------------------------------------------------------


def online_eval_stream(
    spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, context_window_s: int = 600, ended: bool = False
) -> DataFrame:
    """Scores each trace once, from its first arriving root row and the RETRIEVER spans
    arriving within ``context_window_s`` after it. A trace is scored as soon as the
    stream has moved past that window. A stop changes nothing: traces still inside their window wait for
    the next start. Only with ``ended``, when no more rows will ever come, are they scored at once."""
    scored = f"{out}/assessments"

    def pending_scores(all_rows, horizon, batch_id):
        roots = first_arrivals(all_rows.where(is_root()), keys=("trace_id",))
        if path_exists(spark, scored):
            # All other passes count, the last one of an earlier run too; a repeated pass replaces its own rows.
            done = spark.read.parquet(scored).where(F.col("mb") != batch_id).select("trace_id").distinct()
            roots = roots.join(done, "trace_id", "left_anti")
        limit = F.col("ingest_time") + F.expr(f"INTERVAL {context_window_s} SECONDS")
        ready = roots.where(limit <= F.lit(horizon)) if horizon is not None else roots
        ready = ready.select(
            "trace_id",
            F.col("ingest_time").alias("scored_from_ingest"),
            attr(schemas.SPAN_INPUTS).alias("request"),
            F.coalesce(attr(schemas.SPAN_OUTPUTS), F.lit("None")).alias("outputs"),
        )
        retr = all_rows.where(attr(schemas.SPAN_TYPE) == "RETRIEVER").join(
            ready.select("trace_id", "scored_from_ingest"), "trace_id"
        ).where(F.col("ingest_time") <= F.col("scored_from_ingest") + F.expr(f"INTERVAL {context_window_s} SECONDS"))
        ctx = ev.retrieval_context(retr.drop("scored_from_ingest", "mb"))
        ds = ready.select(
            "trace_id",
            "scored_from_ingest",
            F.struct(ev.request_to_query("request").alias("query")).alias("inputs"),
            "outputs",
        ).join(ctx, "trace_id", "left")
        s = ev.score(ds, ev.OFFLINE_SCORERS, "online")
        return s.join(ds.select("trace_id", "scored_from_ingest"), "trace_id").select(
            "trace_id", "name", "value", "scored_from_ingest"
        )

    def on_batch(spark, batch, all_rows, batch_id):
        horizon = all_rows.agg(F.max("ingest_time")).first()[0]
        pending_scores(all_rows, horizon, batch_id).write.mode("overwrite").parquet(f"{scored}/mb={batch_id}")

    run_incremental(stream, checkpoint, f"{out}/landing", on_batch)
    if not ended:
        return spark.read.parquet(scored).drop("mb")
    last = spark.read.parquet(f"{out}/landing").agg(F.max("mb")).first()[0]
    final_id = (last or 0) + 1_000_000
    pending_scores(spark.read.parquet(f"{out}/landing"), None, final_id).write.mode("overwrite").parquet(
        f"{scored}/mb={final_id}"
    )
    return spark.read.parquet(scored).drop("mb")
