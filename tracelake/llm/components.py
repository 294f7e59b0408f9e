"""Connected components of a graph as DataFrame joins.

Alternates two steps until nothing changes: every node first points its larger
neighbours at the smallest node it knows, then itself and its smaller neighbours. The
number of rounds grows with the logarithm of the longest chain. Where nodes are numbers,
``merged_in_tasks`` first joins what one task reads, which saves rounds. No adjacency list is
ever gathered: each step takes a minimum per node, which combines before the shuffle,
and joins it back, so a node with very many neighbours can be split over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.staging import cut


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def _all_settled(edges: DataFrame) -> bool:
    """Whether each u has one v only, and no v is a u as well."""
    ends = edges.selectExpr("u as node", "1 as up", "0 as down").union(edges.selectExpr("v", "0", "1"))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up = 1 and down = 1").isEmpty()


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For edges between ``a`` and ``b``: each node but the smallest of its component, and that smallest node."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    top = np.arange(len(nodes))
    while len(a):
        x, y = top[a], top[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(top, np.maximum(x, y), np.minimum(x, y))
        while (top[top] != top).any():
            top = top[top]
    below = top != np.arange(len(nodes))
    return nodes[below], nodes[top[below]]


def merged_in_tasks(edges: DataFrame, per_task: int = 200_000) -> DataFrame:
    """A stored table of edges (u, v) between numbers, replaced by fewer edges with the same
    components: each task joins what it reads, about ``per_task`` edges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            table = pa.Table.from_batches(held)
            found = forest(table["u"].to_numpy(), table["v"].to_numpy())
            yield from pa.table(dict(zip("uv", found))).to_batches(max_chunksize=per_task)

    return cut(edges.coalesce(1 + edges.count() // per_task).mapInArrow(run, "u long, v long"))


def smallest_reachable(edges: DataFrame, src: str = "src", dst: str = "dst", merged: Callable[[DataFrame], DataFrame] = lambda edges: edges) -> DataFrame:
    """Rows (node, component) like those of ``connected_components``, without the nodes that are
    themselves the smallest. The result is a stored table."""
    a, b = F.col(src), F.col(dst)
    now = merged(cut(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()))
    while not _all_settled(now):
        now = merged(cut(_small_star(_large_star(now))))
    return now.toDF("node", "component")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Rows (node, component): each node that has an edge to another node, and the smallest
    node that it can reach.

    Edges with a null end or with equal ends are ignored, repeated edges and either
    direction count once; without edges the result is empty. Nodes may have any type
    that Spark can order.
    """
    found = smallest_reachable(edges, src, dst)
    return found.union(found.selectExpr("component", "component").distinct())
