"""Metric rollups: counters, gauges and bucketed histograms to hourly series.

Histogram buckets are summed element-wise by exploding positions and grouping on
(group, position), a partial aggregate, then re-assembling the short bucket array; no
group's raw points are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.columns import MICROS_PER_HOUR, attr, utc_day, utc_floor
from tracelake.operators.enrich import llm_calls

ROLLUP_KEYS = ["name", "metric_type", "bucket_start", "attrs"]


def distinct_points(metrics: DataFrame) -> DataFrame:
    """Metric rows with exact duplicates removed (maps compared by their sorted entries)."""
    maps = {f.name for f in metrics.schema.fields if f.dataType.typeName() == "map"}
    entries = {f"_{name}": F.array_sort(F.map_entries(name)) for name in maps}
    keys = [c for c in metrics.columns if c not in maps] + list(entries)
    return metrics.withColumns(entries).dropDuplicates(keys).drop(*entries)


def attribute_set(attributes: Column) -> Column:
    """Attributes as 'key=value' pairs sorted by key and joined by ','."""
    entries = F.array_sort(F.map_entries(attributes))
    return F.coalesce(
        F.array_join(F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("")))), ","),
        F.lit(""),
    )


def _sum_buckets(df: DataFrame, keys) -> DataFrame:
    """Element-wise sum of ``bucket_counts`` per group of ``keys``."""
    exploded = df.select(*keys, F.posexplode("bucket_counts").alias("_i", "_c"))
    per_pos = exploded.groupBy(*keys, "_i").agg(F.sum("_c").alias("_c"))
    return per_pos.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_i", "_c"))), lambda x: x["_c"]).cast("array<bigint>").alias("hist_counts")
    )


def metric_rollup(metrics: DataFrame) -> DataFrame:
    """Hourly rollup per metric and attribute set: counters summed (negative deltas
    rejected), the last non-NaN gauge, histogram buckets summed element-wise (points
    whose bucket count does not fit their bounds, or whose bounds differ from the
    group's first valid point, are rejected)."""
    m = distinct_points(metrics).select(
        "name",
        "metric_type",
        utc_floor("time", MICROS_PER_HOUR).alias("bucket_start"),
        attribute_set(F.col("attributes")).alias("attrs"),
        "time",
        "value",
        "bounds",
        "bucket_counts",
    )
    counters = m.where(F.col("metric_type") == "counter").groupBy(*ROLLUP_KEYS).agg(
        F.sum(F.when(F.col("value") >= 0, F.col("value"))).alias("value"),
        F.count_if(F.col("value") >= 0).alias("points"),
        F.count_if(~(F.col("value") >= 0) | F.col("value").isNull()).alias("rejected"),
    )
    ok_gauge = ~F.isnan("value") & F.col("value").isNotNull()
    gauges = m.where(F.col("metric_type") == "gauge").groupBy(*ROLLUP_KEYS).agg(
        F.max_by(F.when(ok_gauge, F.col("value")), F.when(ok_gauge, F.struct("time", "value"))).alias("value"),
        F.count_if(ok_gauge).alias("points"),
        F.count_if(~ok_gauge).alias("rejected"),
    )
    h = m.where(F.col("metric_type") == "histogram")
    fits = F.coalesce(F.size("bucket_counts") == F.size("bounds") + 1, F.lit(False))
    first_bounds = h.where(fits).groupBy(*ROLLUP_KEYS).agg(
        F.min_by("bounds", F.struct("time", "value")).alias("_first")
    )
    hj = h.join(first_bounds, ROLLUP_KEYS, "left").withColumn(
        "_ok", fits & F.coalesce(F.col("bounds") == F.col("_first"), F.lit(False))
    )
    hist_base = hj.groupBy(*ROLLUP_KEYS).agg(
        F.sum(F.when(F.col("_ok"), F.col("value"))).alias("hist_sum"),
        F.count_if("_ok").alias("points"),
        F.count_if(~F.col("_ok")).alias("rejected"),
    )
    hist = hist_base.join(_sum_buckets(hj.where("_ok"), ROLLUP_KEYS), ROLLUP_KEYS, "left")
    typed_null = {
        "value": F.lit(None).cast("double"),
        "hist_counts": F.lit(None).cast("array<bigint>"),
        "hist_sum": F.lit(None).cast("double"),
    }
    cols = ["value", "hist_counts", "hist_sum", "points", "rejected"]

    def shape(df, present):
        return df.select(*ROLLUP_KEYS, *[(F.col(c) if c in present else typed_null[c]).alias(c) for c in cols])

    return (
        shape(counters, {"value", "points", "rejected"})
        .unionByName(shape(gauges, {"value", "points", "rejected"}))
        .unionByName(shape(hist, {"hist_counts", "hist_sum", "points", "rejected"}))
    )


def histogram_percentile_estimate(
    metrics: DataFrame, name: str = "agent.request.duration_ms", probs=(0.5, 0.95, 0.99)
) -> DataFrame:
    """Latency percentiles per UTC day and agent estimated from bucketed histograms by
    linear interpolation inside the bucket that reaches each target."""
    h = distinct_points(metrics).where(
        (F.col("metric_type") == "histogram")
        & (F.col("name") == name)
        & F.coalesce(F.size("bucket_counts") == F.size("bounds") + 1, F.lit(False))
    )
    g = h.select(utc_day("time").alias("day"), attr("agent").alias("agent"), "bounds", "bucket_counts")
    keys = ["day", "agent"]
    bounds = g.groupBy(*keys).agg(F.min_by("bounds", F.size("bounds")).alias("bounds"))
    summed = _sum_buckets(g, keys).join(bounds, keys)
    cum = F.transform(
        F.sequence(F.lit(1), F.size("hist_counts")),
        lambda i: F.aggregate(F.slice("hist_counts", 1, i), F.lit(0).cast("bigint"), lambda a, x: a + x),
    )
    s = summed.select(*keys, "bounds", "hist_counts", cum.alias("_cum")).withColumn("total", F.element_at("_cum", -1))

    def estimate(p: float) -> Column:
        target = F.lit(p) * F.col("total")
        idx = F.array_position(F.transform("_cum", lambda c: c >= target), True).cast("int")
        n_bounds = F.size("bounds")
        lower = F.when(idx == 1, F.lit(0.0)).otherwise(F.element_at("bounds", F.greatest(idx - 1, F.lit(1))))
        upper = F.element_at("bounds", F.least(idx, n_bounds))
        before = F.when(idx == 1, F.lit(0)).otherwise(F.element_at("_cum", F.greatest(idx - 1, F.lit(1))))
        count = F.element_at("hist_counts", idx)
        inside = lower + (upper - lower) * (target - before) / count
        return F.when(F.col("total") <= 0, F.lit(None).cast("double")).when(idx > n_bounds, lower).otherwise(inside)

    names = ["p50_est", "p95_est", "p99_est"]
    return s.select(*keys, "total", *[estimate(p).alias(n) for p, n in zip(probs, names)])


def token_metric_reconcile(spans: DataFrame, metrics: DataFrame) -> DataFrame:
    """Tokens recorded on model spans against the token counters, per UTC day and model."""
    span_side = llm_calls(spans).groupBy("day", "model").agg(
        F.sum("tokens_in").cast("bigint").alias("span_tokens_in"),
        F.sum("tokens_out").cast("bigint").alias("span_tokens_out"),
    )
    c = distinct_points(metrics).where(
        (F.col("metric_type") == "counter") & F.col("name").isin("llm.tokens.input", "llm.tokens.output")
    )
    metric_side = c.groupBy(utc_day("time").alias("day"), attr("model").alias("model")).agg(
        F.coalesce(F.sum(F.when(F.col("name") == "llm.tokens.input", F.col("value"))), F.lit(0.0)).alias("metric_tokens_in"),
        F.coalesce(F.sum(F.when(F.col("name") == "llm.tokens.output", F.col("value"))), F.lit(0.0)).alias("metric_tokens_out"),
    )
    j = span_side.join(
        metric_side,
        span_side["day"].eqNullSafe(metric_side["day"]) & span_side["model"].eqNullSafe(metric_side["model"]),
        "full",
    )
    zero_l, zero_d = F.lit(0).cast("bigint"), F.lit(0.0)
    out = j.select(
        F.coalesce(span_side["day"], metric_side["day"]).alias("day"),
        F.coalesce(span_side["model"], metric_side["model"]).alias("model"),
        F.coalesce("span_tokens_in", zero_l).alias("span_tokens_in"),
        F.coalesce("span_tokens_out", zero_l).alias("span_tokens_out"),
        F.coalesce("metric_tokens_in", zero_d).alias("metric_tokens_in"),
        F.coalesce("metric_tokens_out", zero_d).alias("metric_tokens_out"),
    )
    out = out.withColumn("diff_in", F.col("metric_tokens_in") - F.col("span_tokens_in")).withColumn(
        "diff_out", F.col("metric_tokens_out") - F.col("span_tokens_out")
    )
    return out.withColumn("matched", (F.col("diff_in") == 0) & (F.col("diff_out") == 0))
