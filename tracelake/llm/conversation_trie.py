"""The trie of conversation beginnings: which conversations share their first turns, and what sharing saves.

Conversations are cut into blocks of a few turns. The digest of all turns up to a block says which
conversations have been equal so far, so one grouping of blocks finds the shared ones.
Turn by turn the work goes on only inside blocks where siblings diverge or end; elsewhere
all turns of a block have the members of the block.

Each node belongs to its smallest member. A conversation then owns the last nodes of its own path,
and every sum over a subtree becomes a sum over the members of its top: each member adds what it
owns from that depth on. No level of the trie has to wait for another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.llm.staging import staged

#: Groups with more than this share of all rows are joined by broadcast; there are at most so many of them.
_HOT = 10_000
#: Ends of one node are put together for so many neighbouring ids before they are hashed.
_IDS = 4096
_NODE = "first long, depth int, ends_sha256 string"


def _with_group(rows: DataFrame, groups: DataFrame, keys: list[str], total: int) -> DataFrame:
    """``rows`` joined with their group, which has their number ``n``. The rows of a large group stay where they are."""
    large = F.broadcast(groups.where(F.col("n") * _HOT > total))
    small = groups.where(F.col("n") * _HOT <= total)
    return rows.join(large, keys).union(rows.join(large.select(keys), keys, "left_anti").join(small, keys))


def _blocks(turns: DataFrame, size: int) -> DataFrame:
    """Stored rows (conv, length, k, turns, before_a, before_b, end_a, end_b): block k of a conversation, with the digests
    of all turns before it and up to its end. A digest is the XOR of two hashes per turn and place."""
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    rows = turns.select("conv", "turn", "role", digest.alias("digest"), F.octet_length("text").cast("long").alias("bytes"))
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "digest")
    rows = rows.withColumn("depth", F.row_number().over(order)).withColumn("length", F.count("*").over(Window.partitionBy("conv")).cast("int"))
    rows = rows.withColumn("a", F.xxhash64("depth", "digest")).withColumn("b", F.xxhash64("digest", "depth", F.lit(1)))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("end_a", F.bit_xor("a").over(so_far)).withColumn("end_b", F.bit_xor("b").over(so_far))
    turn = F.struct("depth", "end_a", "end_b", "bytes", "a", "b")
    found = rows.groupBy("conv", "length", F.expr(f"(depth - 1) div {size}").alias("k")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return staged(found.selectExpr(
        "conv", "length", "k", "transform(turns, t -> struct(t.depth, t.bytes, t.end_a, t.end_b)) as turns",
        "turns[0].end_a ^ turns[0].a as before_a", "turns[0].end_b ^ turns[0].b as before_b",
        "element_at(turns, -1).end_a as end_a", "element_at(turns, -1).end_b as end_b",
    ), "blocks")


def _members(blocks: DataFrame) -> DataFrame:
    """Rows (conv, depth, bytes, first, done): each turn of each conversation with the smallest conversation that shares
    all turns so far, and whether no member goes on from there."""
    keys = ["k", "before_a", "before_b"]
    same = F.expr("min(end_a) = max(end_a) and min(end_b) = max(end_b)")
    groups = blocks.groupBy(keys).agg(F.count("*").alias("n"), F.min("conv").alias("first"), same.alias("same"), F.count_if(F.expr("length = element_at(turns, -1).depth")).alias("ended"))
    held = staged(_with_group(blocks.drop("end_a", "end_b"), groups, keys, blocks.count()), "grouped-blocks")
    turn = ["conv", "length", F.inline("turns"), "first", "n", "ended"]
    whole = held.where("same").select(turn).selectExpr("conv", "depth", "bytes", "first", "ended = n and depth = length as done")

    apart = held.where("not same").select(turn).select("conv", "length", "depth", "bytes", "end_a", "end_b")
    keys = ["depth", "end_a", "end_b"]
    nodes = apart.groupBy(keys).agg(F.count("*").alias("n"), F.min("conv").alias("first"), F.count_if(F.expr("depth = length")).alias("ended"))
    split = _with_group(apart, nodes, keys, apart.count())
    return whole.union(split.selectExpr("conv", "depth", "bytes", "first", "ended = n as done"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of the comma-joined pieces of each node; the pieces of one node follow each other."""
    node, digest = None, None
    for batch in batches:
        done = []
        for first, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("first", "depth", "ids"))):
            if (first, depth) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (first, depth), hashlib.sha256(ids.encode())
        yield _node_rows(done)
    if node:
        yield _node_rows([(*node, digest.hexdigest())])


def _node_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.string()))], names=["first", "depth", "ends_sha256"])


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, block: int = 4) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text), the empty one included.

    - ``conv_id``: the smallest conversation that begins so; ``depth``: the number of turns; both name the node;
    - ``parent_conv_id``: that of the beginning one turn shorter, null at the root;
    - ``n_convs``: the conversations that begin so; ``n_children``: the ways they go on;
    - ``n_leaves``: beginnings in the subtree, itself included, that nobody continues;
    - ``saved_tokens``: over the subtree, the bytes of each node's last text times the conversations that need not repeat it;
    - ``ends_sha256``: of the comma-joined ids of the conversations that end here, in ascending order.

    Turns are ordered by ``turn``, null first, then by role and digest; equal rows are turns of their own.
    A null role or text counts as empty, and rows with a null ``conv_id`` belong to no conversation.
    ``ids`` (conv_id) adds conversations without turns. Without any conversation the result is empty.
    One conversation is put in order by one task, which can spill; no list of members is ever gathered.
    """
    known = turns.where("conv_id is not null")
    named = known.select(F.col("conv_id").cast("long").alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = _blocks(named, block)
    convs = blocks.select("conv") if ids is None else blocks.select("conv").union(ids.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    convs = convs.distinct()
    top = convs.agg(F.min("conv").alias("first"))
    ends_at_root = F.lit(False) if blocks.limit(1).count() else F.lit(True)
    root = convs.crossJoin(F.broadcast(top)).select("conv", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("bytes"), "first", ends_at_root.alias("done"))

    order = Window.partitionBy("conv").orderBy(F.desc("depth"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paths = root.union(_members(blocks)).select(
        "conv", "depth", "first", F.lead("first").over(order).alias("parent"), F.lag("first").over(order).alias("next"),
        F.sum(F.expr("if(first = conv, 0, bytes)")).over(so_far).alias("saved"),
        F.max(F.expr("first = conv and done")).over(so_far).cast("long").alias("leaf"),
    )
    paths = staged(paths, "paths")
    nodes = paths.groupBy("first", "depth").agg(
        F.min("parent").alias("parent"), F.count("*").alias("n_convs"), F.count_if(F.expr("next = conv")).alias("n_children"),
        F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
    )
    ends = paths.where("next is null").groupBy("first", "depth", F.expr(f"conv div {_IDS}").alias("piece")).agg(F.array_sort(F.collect_list("conv")).alias("ids"))
    ends = ends.select("first", "depth", "piece", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    ends = ends.repartition("first", "depth").sortWithinPartitions("first", "depth", "piece").drop("piece").mapInArrow(_digests, _NODE)
    return nodes.join(ends, ["first", "depth"], "left").select(
        F.col("first").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
