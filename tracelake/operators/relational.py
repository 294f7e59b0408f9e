"""Generic relational building blocks used by the trace operators.

``latest_rows``
    One row per key, chosen by an ordering: a hash aggregate with ``max_by``, which
    combines map-side, so a key repeated many times never reaches one task whole.

``nearest_rank_percentiles``
    Exact nearest-rank percentiles per group without holding a group's values in one
    place. A mergeable quantile sketch brackets each target rank; a second pass counts
    the values below the bracket exactly and keeps only the distinct values inside it,
    whose number the sketch's rank error bounds. The answer is the value whose
    cumulative count first reaches the rank. Hot groups are split by the partial
    aggregation like any other.

``possible_matches``
    Tells, without a shuffle, which rows can't have their key in a large set of keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Words of 64 bits that stand for a set of keys: 8 MB of bits.
MATCH_WORDS = 1 << 20


def latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per ``keys``: the one with the greatest ``order`` (NULL is lowest).

    ``order`` is compared left to right as a struct. Only ``columns`` (default: all
    others) are carried through the shuffle, so callers prune before the exchange.
    """
    keys = list(keys)
    carry = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    if not carry:
        return df.select(*keys).distinct()
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    picked = F.max_by(F.struct(*[F.col(c) for c in carry]), ordering).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in carry])


def latest_spans(spans: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct spans: per (trace_id, span_id) the row with the greatest ingest_time,
    then the greatest end time (NULL lowest), then the greatest start and name."""
    return latest_rows(
        spans,
        ["trace_id", "span_id"],
        [
            F.col("ingest_time"),
            F.col("end_time_unix_nano"),
            F.col("start_time_unix_nano"),
            F.col("name"),
        ],
        columns,
    )


def in_force(
    rows: DataFrame, history: DataFrame, keys: Sequence[str], at: str, since: str, tie: str | None = None
) -> DataFrame:
    """``rows`` with the entry of ``history`` that was in force for its ``keys`` at the time ``at``.

    An entry holds from ``since`` until the next entry of its keys begins; of entries that begin together
    the one with the greatest ``tie`` counts. The other columns of ``history`` are added, NULL where none was in
    force. Each row meets at most one interval, so nothing has to be grouped after the join.
    """
    keys = list(keys)
    added = [c for c in history.columns if c not in (*keys, since, tie)]
    entries = latest_rows(history, [*keys, since], [F.col(tie or since)], added)
    until = F.lead(since).over(Window.partitionBy(*keys).orderBy(since))
    spans = entries.select(*[F.col(k).alias(f"_h_{k}") for k in keys], F.col(since).alias("_since"), until.alias("_until"), *added)
    match = (F.col("_since") <= F.col(at)) & (F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    for k in keys:
        match = match & (F.col(k) == F.col(f"_h_{k}"))
    return rows.join(spans, match, "left").drop("_since", "_until", *[f"_h_{k}" for k in keys])


def possible_matches(rows: DataFrame, among: DataFrame, key: str) -> DataFrame:
    """``rows`` plus a boolean ``_possible``: false only where ``key`` is not in the column of that name in ``among``.

    The keys of ``among`` set bits of ``MATCH_WORDS`` 64-bit words, and only these words go to every task, however
    many keys there are. A few other rows are marked as possible too, so these still need an exact comparison.
    """
    hashed = F.xxhash64(key)
    word = F.pmod(hashed, F.lit(MATCH_WORDS).cast("bigint"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.shiftright(hashed, 32), F.lit(64)).cast("int"))
    words = among.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    found = rows.withColumns({"_word": word, "_bit": bit}).join(F.broadcast(words), "_word", "left")
    return found.withColumn("_possible", F.coalesce(F.col("_bits").bitwiseAND(F.col("_bit")) != 0, F.lit(False))).select(*rows.columns, "_possible")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other; keeps the left's keys."""
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_rk_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_rk_{k}" for k in keys])


def nearest_rank_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group of ``keys``: the value at rank ceil(p x n) of the ascending non-NULL
    ``value``s, for each p of ``probs``, as columns ``names``; plus ``_n``, the count.

    Exact, and the memory per group is bounded by ``accuracy`` rather than the group.
    """
    keys = list(keys)
    probs = list(probs)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull()
    )
    eps = 4.0 / accuracy
    lows = [p - eps for p in probs]
    highs = [p + eps for p in probs]
    sketch_ps = [min(max(q, 0.0), 1.0) for q in lows + highs]
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", sketch_ps, accuracy).alias("_q"),
    )
    k = len(probs)
    bracket_cols = []
    for i, p in enumerate(probs):
        lo = F.col("_min") if lows[i] <= 0 else F.col("_q")[i]
        hi = F.col("_max") if highs[i] >= 1 else F.col("_q")[k + i]
        rank = F.greatest(F.ceil(F.lit(p) * F.col("_n")), F.lit(1)).cast("bigint")
        bracket_cols += [lo.alias(f"_lo{i}"), hi.alias(f"_hi{i}"), rank.alias(f"_r{i}")]
    stats = stats.select(*keys, "_n", *bracket_cols)

    joined = join_null_safe(vals, stats, keys)
    # Exact count of values below each bracket, combined map-side.
    below = joined.groupBy(*keys).agg(
        *[F.count_if(F.col("_v") < F.col(f"_lo{i}")).alias(f"_b{i}") for i in range(k)]
    )
    # Distinct values inside each bracket with their multiplicities.
    inside = (
        joined.select(
            *keys,
            "_v",
            F.explode(
                F.array(
                    *[
                        F.when(
                            (F.col("_v") >= F.col(f"_lo{i}")) & (F.col("_v") <= F.col(f"_hi{i}")),
                            F.lit(i),
                        )
                        for i in range(k)
                    ]
                )
            ).alias("_i"),
        )
        .where(F.col("_i").isNotNull())
        .groupBy(*keys, "_i", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(*keys, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    target = F.element_at(F.array(*[F.col(f"_r{i}") - F.col(f"_b{i}") for i in range(k)]), F.col("_i") + 1)
    picked = (
        join_null_safe(join_null_safe(inside, stats.select(*keys, *[f"_r{i}" for i in range(k)]), keys), below, keys)
        .withColumn("_cum", F.sum("_c").over(w))
        .withColumn("_t", target)
        .where(F.col("_cum") >= F.col("_t"))
        .groupBy(*keys, "_i")
        .agg(F.min("_v").alias("_pv"))
    )
    pivoted = picked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_pv"))).alias(names[i]) for i in range(k)]
    )
    return join_null_safe(stats.select(*keys, "_n"), pivoted, keys, "left")
