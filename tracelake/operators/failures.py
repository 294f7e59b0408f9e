"""Where failed agent calls began to fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake import schemas
from tracelake.functions.columns import attr, is_error, is_root
from tracelake.operators.relational import latest_spans
from tracelake.operators.traces import trace_summary
from tracelake.session import cut_lineage


def chain_ends(steps: DataFrame, starts: DataFrame) -> DataFrame:
    """Follow ``steps`` (trace_id, node, next) from each of ``starts`` (trace_id, node) to the node without a step.

    Returns trace_id, node, end and depth, the number of steps taken. Each round joins every node with the one it
    points to and so doubles the distance covered; only the end and the depth are kept, so a chain may
    have any length. Nodes that point in a circle never reach an end; no start may lead into one.
    """
    nexts = steps.select("trace_id", F.col("next").alias("node"))
    ends = nexts.union(starts.select("trace_id", "node")).distinct().join(steps, ["trace_id", "node"], "left_anti")
    jumps = cut_lineage(
        steps.select("trace_id", "node", F.col("next").alias("end"), F.lit(1).cast("bigint").alias("depth"))
        .union(ends.select("trace_id", "node", F.col("node").alias("end"), F.lit(0).cast("bigint").alias("depth")))
    )
    while True:
        reached = starts.join(jumps, ["trace_id", "node"])
        last = steps.select("trace_id", F.col("node").alias("end"))
        if reached.join(last, ["trace_id", "end"], "left_semi").isEmpty():
            return reached.select("trace_id", "node", "end", "depth")
        further = jumps.select("trace_id", F.col("node").alias("end"), F.col("end").alias("_end"), F.col("depth").alias("_depth"))
        # A circle's depth would double without limit; what counts there is only that it has no end.
        depth = F.least(F.col("depth") + F.col("_depth"), F.lit(1 << 60))
        jumps = cut_lineage(jumps.join(further, ["trace_id", "end"]).select("trace_id", "node", F.col("_end").alias("end"), depth.alias("depth")))


def failure_origin(spans: DataFrame) -> DataFrame:
    """For every failed trace, the failed span at which the failure began.

    From the root the search steps to the failed child that ended last (then the one that started last, then the
    smallest span_id) until a span has no failed child. A failed span below a successful one is not reached.
    """
    narrow = spans.select(
        "trace_id", "span_id", "parent_span_id", "name", "start_time_unix_nano", "end_time_unix_nano", "ingest_time",
        is_error().alias("failed"), F.col("status.message").alias("message"), attr(schemas.SPAN_TYPE).alias("type"),
    )
    known = ["parent_span_id", "failed", "message", "type", "name", "start_time_unix_nano", "end_time_unix_nano"]
    failed = cut_lineage(latest_spans(narrow.where("trace_id != ''"), known).where("failed"))
    order = F.struct(-F.coalesce("end_time_unix_nano", F.lit(-1)), -F.col("start_time_unix_nano"), F.col("span_id"))
    steps = failed.where(~is_root()).groupBy("trace_id", "parent_span_id").agg(F.min_by("span_id", order).alias("next"))
    parents = failed.select("trace_id", F.col("span_id").alias("node"))
    steps = cut_lineage(steps.withColumnRenamed("parent_span_id", "node").join(parents, ["trace_id", "node"], "left_semi"))
    calls = cut_lineage(trace_summary(spans).where("state = 'ERROR'").select("trace_id", F.col("root_span_id").alias("node"), "root_name"))
    found = chain_ends(steps, calls.select("trace_id", "node"))
    origin = failed.select("trace_id", F.col("span_id").alias("end"), F.col("name").alias("origin_name"), F.col("type").alias("origin_type"), "message")
    return found.join(origin, ["trace_id", "end"]).join(calls.drop("node"), "trace_id").select(
        "trace_id", "root_name", F.col("end").alias("origin_span_id"), "origin_name", "origin_type", "message", F.col("depth").cast("int").alias("depth")
    )
