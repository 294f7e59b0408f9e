"""Near-duplicate texts by an exact similarity join over word shingles.

A document's set holds its distinct word shingles; two documents link when the
intersection of their sets is at least a given share of the union. No pair above the
threshold is missed:

1. *Parity sketch.* The set is dealt into k pieces by hash and each piece keeps the XOR of
   its members. A shingle that only one of two documents has changes one piece, so the
   number of differing pieces is a lower bound of the symmetric difference.
2. *Pigeonhole.* Linked documents differ in at most D shingles, where D follows from
   their sizes and the threshold. With more than D pieces, some piece is equal. Pieces
   are put in one fixed order (fullest first), and the first D + 1 of each document are
   enough to meet. Sizes fall into bands with a k of their own; a document also
   takes part in the bands that its larger partners may lie in.
3. *Verify.* Documents that share a piece are compared by their exact sets.

Groups of copies never become all pairs: equal sets collapse by fingerprint and one of them
stands for all, and members of a piece link to one hub. Only where that fails are members outside
the piece's largest component compared with the members of other components, after parity bits of
the whole sets have ruled out most pairs. Linked texts mostly share many pieces, so a few of the
pieces go first and their links spare the others most comparisons. Each task first combines what it has itself, so a piece that a
third of all documents share reaches the shuffle a few times per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.llm.components import merged_in_tasks, smallest_reachable
from tracelake.llm.shingles import mix, shingle_sets
from tracelake.llm.staging import cut, few_or_shuffled, staged

#: Parity bits of a set, in 64-bit integers: a short sketch that rules out most pairs, and a long one.
_SHORT, _LONG = 4, 32
#: Members of one piece that a task compares with all others of the piece.
_BLOCK = 2500
#: The pieces compared across components in each turn; the last turn takes all that are still split.
_TURNS = ("pmod(key, 16) = 0", "true")
#: Piece keys that a task holds before it combines and passes them on.
_HELD = 2_000_000
_SIZE, _WHOLE, _PIECE = 0, 1, 2
_ROWS = "kind int, key long, id long, hub long"


def band_of(size: int) -> int:
    """The size band: band b holds sizes from 2**b up to 2**(b+1) - 1."""
    return size.bit_length() - 1


def most_different(size: int, percent: int, top: int) -> int:
    """The largest symmetric difference of a set of ``size`` and a linked set of at most ``top``."""
    other = min(size * 100 // percent, top)
    return (100 - percent) * (size + other) // (100 + percent)


def piece_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """The pieces of one set by which linked sets are certain to meet, as 64-bit keys."""
    size = len(found)
    keys = []
    for band in range(band_of(size), band_of(max(size, size * 100 // percent)) + 1):
        top = 2 ** (band + 1) - 1
        differ = most_different(size, percent, top)
        if differ == 0:
            continue  # only equal sets can link here, and those meet by fingerprint
        pieces = most_different(top, percent, top) * 5 // 4 + 1
        piece = ((found >> np.uint64(32)) * np.uint64(pieces)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], piece[1:] != piece[:-1])))
        at = piece[starts].astype(np.int64)
        value, bits = np.zeros(pieces, np.uint64), np.zeros(pieces, np.uint64)
        value[at] = np.bitwise_xor.reduceat(found, starts)
        bits[at] = np.bitwise_xor.reduceat(np.uint64(1) << (found & np.uint64(63)), starts)
        key = mix(value ^ mix(np.arange(pieces, dtype=np.uint64) + np.uint64((band + 1) << 40)))
        fullest_first = ((np.uint64(64) - np.bitwise_count(bits)) << np.uint64(57)) | (key >> np.uint64(7))
        take = min(pieces, differ + 1)
        keys.append(key[np.argpartition(fullest_first, take - 1)[:take]])
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def parity_bits(found: np.ndarray) -> np.ndarray:
    """The short and then the long sketch of a set: each bit is the parity of the members that
    hash to it. The bits in which the sketches of two sets differ are never more than the
    symmetric difference of the sets."""
    counts = np.bincount((found % np.uint64(64 * _LONG)).astype(np.int64), minlength=64 * _LONG)
    bits = np.packbits((counts & 1).astype(np.uint8), bitorder="little").view(np.int64)
    return np.concatenate((np.bitwise_xor.reduce(bits.reshape(-1, _SHORT), axis=0), bits))


def _firsts(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row the id of the first row with the same key."""
    _, first, where = np.unique(keys, return_index=True, return_inverse=True)
    return ids[first][where]


def _rows(kind: int, keys: np.ndarray, ids: np.ndarray, hubs: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(keys), 200_000):
        part = slice(at, at + 200_000)
        columns = [np.full(len(keys[part]), kind, np.int32), keys[part].view(np.int64), ids[part], hubs[part]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["kind", "key", "id", "hub"])


def _pieces(keys: list[np.ndarray], owners: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    piece, owner = np.concatenate(keys), np.concatenate(owners)
    yield from _rows(_PIECE, piece, owner, _firsts(piece, owner))


def _sketches(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, whole, keys, owners, held = [], [], [], [], [], 0
        seen: set[int] = set()
        for batch in batches:
            own = batch.column("id").to_numpy(zero_copy_only=False)
            for doc, found in zip(own, shingle_sets((t.as_py() for t in batch.column("text")), words)):
                mark = int(np.bitwise_xor.reduce(mix(found ^ np.uint64(len(found))))) if len(found) else 0
                ids.append(doc)
                sizes.append(len(found))
                whole.append(mark)
                if len(found) and mark not in seen:
                    seen.add(mark)
                    keys.append(got := piece_keys(found, percent))
                    owners.append(np.full(len(got), doc, np.int64))
                    held += len(got)
                if held >= _HELD:
                    yield from _pieces(keys, owners)
                    keys, owners, held = [], [], 0
        if keys:
            yield from _pieces(keys, owners)
        if ids:
            all_ids, size, mark = np.array(ids, np.int64), np.array(sizes, np.uint64), np.array(whole, np.uint64)
            yield from _rows(_SIZE, size, all_ids, all_ids)
            full = size > 0
            yield from _rows(_WHOLE, mark[full], all_ids[full], _firsts(mark[full], all_ids[full]))

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("id"), batch.column("text")
            for at in range(0, len(ids), 200):
                found = list(shingle_sets((t.as_py() for t in texts.slice(at, 200)), words))
                columns = [pa.array([s.tobytes() for s in found], pa.binary()), pa.array([len(s) for s in found], pa.int64())]
                columns.append(pa.array([parity_bits(s) for s in found], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays([ids.slice(at, 200), *columns], names=["id", "found", "n", "bits"])

    return run


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a"), batch.column("b")):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.sort(np.concatenate((x, y)), kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays(
                [batch.column("src"), batch.column("dst"), pa.array(keep, pa.bool_())], names=["src", "dst", "linked"]
            )

    return run


def _hubs(rows: DataFrame) -> DataFrame:
    """Rows (key, id, hub) that join the first rows of all tasks under each key; a key has
    few such rows per task."""
    first = F.min("id").over(Window.partitionBy("key"))
    return rows.where("id = hub").select("key", "id", first.alias("hub")).where("id != hub")


def _labelled(rows: DataFrame, labels: DataFrame, column: str, label: str) -> DataFrame:
    """``rows`` with ``label``: what ``labels`` (node, component) say of ``column``, else its own value."""
    of = few_or_shuffled(labels).select(F.col("node").alias(column), F.col("component").alias("_label"))
    return rows.join(of, column, "left").withColumn(label, F.coalesce("_label", column)).drop("_label")


def _without_inner(pairs: DataFrame, component: DataFrame) -> DataFrame:
    """Pairs (src, dst) whose ends are not yet known to lie in one component."""
    ends = _labelled(_labelled(pairs, component, "src", "_a"), component, "dst", "_b")
    return ends.where("_a != _b").select(*pairs.columns)


def _split_pieces(member: DataFrame) -> DataFrame:
    """The rows (key, id, c) of pieces whose members lie in several components c."""
    several = member.groupBy("key").agg(F.min("c").alias("a"), F.max("c").alias("b")).where("a != b")
    return member.join(several.select("key"), "key", "left_semi")


def _possible_pairs(member: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (src, dst) of members of a piece in different components whose parity bits allow a
    link. One of the two is always outside the piece's largest component."""
    sizes = member.groupBy("key", "c").count().groupBy("key").agg(
        F.max_by("c", "count").alias("most"), F.expr(f"sum(count) div {_BLOCK} + 1").alias("blocks")
    )
    member = member.join(sizes, "key").join(sets.select("id", "n", "bits"), "id")
    outside = member.where("c != most").withColumn("block", F.expr("pmod(xxhash64(id), blocks)")).withColumnRenamed("id", "src")
    other = member.selectExpr("key", "explode(sequence(0L, blocks - 1)) as block", "id as dst", "c as d", "n as m", "bits as others")

    def may_link(start: int, stop: int) -> str:
        differ = " + ".join(f"bit_count(bits[{k}] ^ others[{k}])" for k in range(start, stop))
        return f"{100 + percent} * ({differ}) <= {100 - percent} * (n + m)"

    apart = f"c != d and (d = most or src > dst) and 100 * least(n, m) >= {percent} * greatest(n, m)"
    close = f"{apart} and {may_link(0, _SHORT)} and {may_link(_SHORT, _SHORT + _LONG)}"
    return outside.join(other, ["key", "block"]).where(close).select("src", "dst").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id_col, n_shingles, component_id), one per document.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. Two
    documents link when ``100 * |A and B| >= percent * |A or B|`` over their distinct
    ``words``-word shingles, and ``component_id`` is the smallest id reachable by links.
    A text with fewer words counts as one shingle. A null, empty or blank text has none
    and links with nothing. Other columns are ignored. Rows with a null id are left
    out; rows that repeat an id give one row, with the smallest of their set sizes.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    rows = staged(docs.mapInArrow(_sketches(words, percent), _ROWS), "sketches")
    whole, pieces = rows.where(F.col("kind") == _WHOLE), rows.where(F.col("kind") == _PIECE)
    copies = cut(_hubs(whole).select(F.col("id").alias("node"), F.col("hub").alias("component")))
    equal = copies.toDF("src", "dst").union(whole.where("id != hub").select("id", "hub"))
    links = _hubs(pieces).union(pieces.where("id != hub").select("key", "id", "hub"))
    links = _labelled(_labelled(links, copies, "id", "src"), copies, "hub", "dst")
    links = cut(links.where("src != dst").select("key", "src", "dst"))

    pairs = cut(links.select("src", "dst").distinct())
    involved = cut(pairs.select(F.col("src").alias("id")).union(pairs.select("dst")).distinct())
    sets = staged(docs.join(few_or_shuffled(involved), "id", "left_semi").mapInArrow(_sets(words), "id long, found binary, n long, bits array<long>"), "sets")

    def linked(some: DataFrame) -> DataFrame:
        """The pairs (src, dst) that link. Only sets that take part are moved, once each side."""
        some = cut(some)
        ends = some.select(F.col("dst").alias("id"))
        a = sets.join(few_or_shuffled(some.withColumnRenamed("src", "id")), "id").select(F.col("id").alias("src"), "dst", F.col("found").alias("a"))
        b = sets.join(few_or_shuffled(ends), "id", "left_semi").select(F.col("id").alias("dst"), F.col("found").alias("b"))
        compared = a.join(b, "dst").select("src", "dst", "a", "b").mapInArrow(_linked(percent), "src long, dst long, linked boolean")
        return compared.where("linked").select("src", "dst")

    def joined(found: DataFrame) -> DataFrame:
        """The components after adding the links ``found`` to those known."""
        return smallest_reachable(component.toDF("src", "dst").union(found), merged=merged_in_tasks)

    component = equal.toDF("node", "component")
    component = joined(linked(pairs.groupBy("src").agg(F.min("dst").alias("dst"))))
    component = joined(linked(_without_inner(pairs, component)))

    failed = _without_inner(links, component).select("key").distinct()
    member = links.join(failed, "key")
    member = cut(member.select("key", F.col("src").alias("id")).union(member.select("key", "dst")).distinct())
    for some in _TURNS:
        member = cut(_split_pieces(_labelled(member.select("key", "id"), component, "id", "c")))
        component = joined(linked(_possible_pairs(member.where(some), sets, percent)))

    sizes = rows.where(F.col("kind") == _SIZE).groupBy("id").agg(F.min("key").alias("n_shingles"))
    return sizes.join(component.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
