"""Shards of equal size that keep linked documents together.

Balanced label propagation: every document starts in some shard. In each round it asks for the
shard in which most of its neighbours are, and the shards accept as many as their quota
allows, those already there first. Documents that find no room, and documents without
neighbours, fill the places left. Shard sizes are therefore exact after every round.

Links are given as (document, hub) pairs: documents with a common hub, such as a text, are
neighbours. A hub with very many documents costs no more than one row per shard.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.llm.staging import cut

_IN_TASK = 50_000


def ranked(rows: DataFrame, group: str, order: list[str], rank: str, n: int) -> DataFrame:
    """Add the rank (from 0) of each row within ``group``, without one task per group.

    ``order`` is a small integer column, then a column of evenly spread longs. The spread
    is cut into ranges of some ten thousand rows; rows are ranked in their range, and the
    running total of the ranges before is added. ``n`` is the number of rows.
    """
    first, spread = order
    bits = max(1, ceil(log2(max(2, n / _IN_TASK))))
    keys = [group, first, "_range"]
    rows = rows.withColumn("_range", F.shiftrightunsigned(F.col(spread).bitwiseXOR(F.lit(-(1 << 63))), 64 - bits))
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.withColumn("_before", F.sum("_n").over(Window.partitionBy(group).orderBy(first, "_range")) - F.col("_n")).drop("_n")
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(spread, "id"))
    return rows.withColumn("_inside", inside).join(before, keys).withColumn(rank, F.col("_before") + F.col("_inside") - 1).drop("_range", "_inside", "_before")


def _place(rank: Column, room: list[int]) -> Column:
    """The shard of the free place with this number, shards having ``room`` places each."""
    shard, total = F.lit(len(room) - 1), sum(room)
    for k in reversed(range(len(room) - 1)):
        total -= room[k + 1]
        shard = F.when(rank < total, k).otherwise(shard)
    return shard


def assign_shards(docs: DataFrame, links: DataFrame, shards: int = 16, rounds: int = 4) -> DataFrame:
    """Rows (id, shard, slot) for the rows (id) of ``docs``, from ``links`` (id, hub).

    Shards hold equally many documents, give or take one; slots count from 0 in each. A row with
    a null id is placed like any other, without neighbours. Rows that repeat an id count
    each, but have the same neighbours. A hub of more documents than a shard can hold fills one shard
    and spreads the rest. The rounds end early when no more documents join their neighbours.
    """
    start = cut(docs.select("id", F.xxhash64("id").alias("spread")))
    n = start.count()
    quota = [n // shards + (k < n % shards) for k in range(shards)]
    alone = F.lit(0)
    now = cut(ranked(start.withColumn("whole", alone).withColumn("first", alone), "whole", ["first", "spread"], "rank", n).select("id", "spread", _place(F.col("rank"), quota).alias("shard")))
    hubs = links.where("id is not null and hub is not null").distinct()
    hubs = cut(hubs.join(hubs.groupBy("hub").count().where("count > 1").select("hub"), "hub"))

    together = -1
    for _ in range(rounds):
        counts = hubs.join(now.select("id", "shard"), "id").groupBy("hub", "shard").agg(F.count(F.lit(1)).alias("n"))
        votes = hubs.join(counts, "hub").groupBy("id", "shard").agg(F.sum("n").alias("n"))
        wish = votes.groupBy("id").agg(F.max(F.struct("n", (-F.col("shard")).alias("back"))).alias("best")).select("id", (-F.col("best.back")).alias("wish"))
        asked = now.join(wish, "id", "left").select(
            "id", "spread", "shard", F.coalesce("wish", "shard").alias("wish"),
            F.when(F.col("wish").isNull(), 2).when(F.col("wish") == F.col("shard"), 0).otherwise(1).alias("first"),
        )
        asked = cut(ranked(asked, "wish", ["first", "spread"], "rank", n))
        size = dict(asked.groupBy("wish").count().collect())  # a number for each shard
        limit = F.element_at(F.array(*map(F.lit, quota)), F.col("wish") + 1)
        settled = asked.where(F.col("rank") < limit).select("id", "spread", F.col("wish").alias("shard"), "first")
        room = [max(0, q - size.get(k, 0)) for k, q in enumerate(quota)]
        over = asked.where(F.col("rank") >= limit).select("id", "spread", "first").withColumn("whole", alone)
        placed = ranked(over, "whole", ["first", "spread"], "rank", n).select("id", "spread", _place(F.col("rank"), room).alias("shard"), F.lit(3).alias("first"))
        moved = cut(settled.union(placed))
        before, together = together, moved.where("first < 2").count()
        now = moved.select("id", "spread", "shard")
        if together <= before:
            break
    return ranked(now.withColumn("first", alone), "shard", ["first", "spread"], "slot", n).select("id", "shard", "slot")
