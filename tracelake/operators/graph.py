"""Walking pointer chains inside traces by pointer doubling.

Every node of a trace points to at most one next node (its parent, or its critical
child). ``pointer_chains`` gives each node the sequence of nodes reached by following
the pointers, up to ``max_len`` nodes, and how the walk ended. Round r joins each open
chain with the chain of its last node's successor, doubling the covered length, so a
walk of length L needs about log2(L) rounds. Each round is one equi-join on
(trace_id, node), which has no hot key however large a trace is, and each round's result
is checkpointed so the plan never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.session import cut_lineage

END = "end"  # the last node has no successor
DANGLING = "dangling"  # the successor is not a node of the trace


def pointer_chains(nodes: DataFrame, max_len: int) -> DataFrame:
    """Follow ``next`` pointers from every node.

    ``nodes`` has columns trace_id, node, next (NULL when the node has no successor) and
    label (any type). Returns trace_id, node, ids, labels, stop: ``ids``/``labels`` list
    the nodes of the walk starting with the node itself, at most ``max_len + 1`` of them;
    ``stop`` is 'end' or 'dangling' when the walk finished within that length, NULL if
    it was cut (too long, or it repeats a node).
    """
    cap = max_len + 1
    known = nodes.select("trace_id", F.col("node").alias("next"), F.lit(True).alias("_known"))
    base = (
        nodes.join(known, ["trace_id", "next"], "left")
        .select(
            "trace_id",
            "node",
            F.array(F.col("node")).alias("ids"),
            F.array(F.col("label")).alias("labels"),
            F.col("next").alias("tail_next"),
            F.when(F.col("next").isNull(), F.lit(END))
            .when(F.col("_known").isNull(), F.lit(DANGLING))
            .alias("stop"),
        )
    )
    state = cut_lineage(base)
    length = 1
    while length < cap:
        is_open = F.col("stop").isNull() & (F.size("ids") < cap) & (
            F.size(F.array_distinct("ids")) == F.size("ids")
        )
        opened = state.where(is_open)
        if opened.isEmpty():
            break
        closed = state.where(~is_open)
        succ = state.select(
            "trace_id",
            F.col("node").alias("tail_next"),
            F.col("ids").alias("_ids"),
            F.col("labels").alias("_labels"),
            F.col("tail_next").alias("_tail"),
            F.col("stop").alias("_stop"),
        )
        merged = opened.join(succ, ["trace_id", "tail_next"], "inner").select(
            "trace_id",
            "node",
            F.slice(F.concat("ids", "_ids"), 1, cap).alias("ids"),
            F.slice(F.concat("labels", "_labels"), 1, cap).alias("labels"),
            F.col("_tail").alias("tail_next"),
            F.when(F.size("ids") + F.size("_ids") <= cap, F.col("_stop")).alias("stop"),
        )
        state = cut_lineage(closed.unionByName(merged))
        length *= 2
    return state.select("trace_id", "node", "ids", "labels", "stop")


def first_repeat_index(ids: str = "ids"):
    """1-based position of the first element equal to an earlier one, or NULL."""
    return F.expr(
        f"""aggregate(
              sequence(1, size({ids})),
              CAST(NULL AS INT),
              (acc, i) -> CASE WHEN acc IS NULL AND array_position(slice({ids}, 1, i - 1), {ids}[i - 1]) > 0
                               THEN i ELSE acc END)"""
    )
