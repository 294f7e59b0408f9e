"""Mining of word phrases that occur together more often than their parts would suggest.

Each task folds its texts into shards and stores an FM-index of every shard over word ids: the
vocabulary, and for each suffix, sorted by its first three words, the word before it. Narrowing an
interval of suffixes extends a phrase to the right; mapping it from last to first column extends it to the
left. All intervals of one length are extended at once with numpy, and their lengths are
the counts, which Spark sums across shards.

A phrase is at least as rare as any part of it. Only phrases whose words, then whose word
pairs, are frequent in the whole corpus are therefore counted further. The frequent ones reach
the tasks as a bitmap of fixed size: a clash of two phrases there costs a row that is
summed in vain, never a count. Phrases are first summed by hash and only the likely ones then by their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.llm.bitmaps import BITS, broadcast_bitmap, is_set, slots_of
from tracelake.llm.shingles import mix
from tracelake.llm.staging import small_batches, staged

_UPPER, _MARKS = bytes(range(65, 91)), b".,;:!?\n\x0b\x0c\r"
_BREAK = b"\xff"  # never part of a text in UTF-8
_FOLD = bytes.maketrans(_UPPER + _MARKS + b"\t", _UPPER.lower() + _BREAK * len(_MARKS) + b" ")
_PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("f", pa.int64())])
_PHRASES_SQL = "lang string, phrase string, f long"
#: Hashes are summed by so many of their highest bits. A clash lets a rare phrase through to the exact count.
KEY_BITS = 40
_INDEX_SQL = "lang string, n_words long, words string, last binary"


class ShardIndex:
    """An FM-index over word ids; id 0 separates pieces of text.

    ``words`` holds the word of each id and ``last`` the word before each suffix. ``step`` leads from a row
    to that of the suffix one word shorter, and ``first`` is the word that a row's suffix starts with.
    """

    def __init__(self, words: np.ndarray, last: np.ndarray):
        self.words, self.last = words, last
        self.step = np.argsort(last, kind="stable")
        self.first = last[self.step]

    @staticmethod
    def last_column(ids: np.ndarray, size: int) -> np.ndarray:
        """The word before each suffix of ``ids``, which are below ``size``; the text is taken as a ring."""
        one = ids.astype(np.int64)
        two, three = np.roll(one, -1), np.roll(one, -2)
        order = np.argsort((one << 42) | (two << 21) | three) if size <= 1 << 21 else np.lexsort((three, two, one))
        return ids[order - 1]

    def extended(self, intervals: np.ndarray) -> np.ndarray:
        """The numbers of the intervals that arise when each phrase in ``intervals`` (one number for each row) gets a word in front."""
        behind = intervals[self.step]
        new = np.concatenate(([True], (self.first[1:] != self.first[:-1]) | (behind[1:] != behind[:-1])))
        return np.cumsum(new) - 1

    def counted(self, intervals: np.ndarray, wanted: np.ndarray, length: int, at_once: int = 50_000) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        """The phrases of ``length`` words whose first row is ``wanted``, some at a time: the ids of their first, second and further words, and their counts."""
        starts = np.flatnonzero(np.diff(intervals, prepend=-1))
        sizes = np.diff(starts, append=len(intervals))
        keep = wanted[starts]
        starts, sizes = starts[keep], sizes[keep]
        for k in range(0, len(starts), at_once):
            at, found = starts[k : k + at_once], []
            for _ in range(length):
                found.append(self.first[at])
                at = self.step[at]
            yield found, sizes[k : k + at_once]


def _indexed(lang: str, texts: list[bytes]) -> pa.RecordBatch:
    ids: dict[bytes, int] = {_BREAK: 0}
    known = count(1)
    words = (_BREAK + b" " + (b" " + _BREAK + b" ").join(texts)).replace(_BREAK, b" " + _BREAK + b" ").split()
    for word in dict.fromkeys(words):
        if word != _BREAK:
            ids[word] = next(known)
    row = np.fromiter(map(ids.__getitem__, words), np.int32, len(words))
    row = row[np.concatenate(([True], (row[1:] != 0) | (row[:-1] != 0)))]
    vocabulary = b" ".join([b"", *list(ids)[1:]]).decode()
    last = ShardIndex.last_column(row, len(ids)).astype("<i4").tobytes()
    return pa.RecordBatch.from_pydict({"lang": [lang], "n_words": [int((row != 0).sum())], "words": [vocabulary], "last": [last]})


def _shards(shard_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                lang, raw = lang.as_py(), (text.as_py() or "").encode("utf-8", "replace").translate(_FOLD)
                held.setdefault(lang, []).append(raw)
                sizes[lang] = sizes.get(lang, 0) + len(raw) + 1
                if sum(sizes.values()) >= 2 * shard_bytes or sizes[lang] >= shard_bytes:
                    most = max(sizes, key=sizes.get)
                    del sizes[most]
                    yield _indexed(most, held.pop(most))
        for lang, texts in held.items():
            yield _indexed(lang, texts)

    return run


def _hashes(words: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(words.astype(object), categorize=False) if len(words) else np.zeros(0, np.uint64)


def _keys(lang: str, parts: list[np.ndarray]) -> np.ndarray:
    """The hashes of phrases, from those of their words in order."""
    found = np.full(len(parts[0]), _hashes(np.array([lang]))[0])
    for one in parts:
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + one)
    return found


def _bitmap(phrases: DataFrame):
    """A bitmap of ``phrases`` (lang, phrase), which have equally many words."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, rows in batch.to_pandas().groupby("lang"):
                parts = zip(*(phrase.split(" ") for phrase in rows["phrase"]))
                yield pa.RecordBatch.from_arrays([pa.array(slots_of(_keys(lang, [_hashes(np.array(p, object)) for p in parts])))], names=["slot"])

    return broadcast_bitmap(phrases.select("lang", "phrase").mapInArrow(placed, "slot long"))


def _words(index: DataFrame) -> DataFrame:
    """Rows (lang, phrase, f) for the words of each shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, last in zip(*(batch.column(c) for c in ("lang", "words", "last"))):
                words = words.as_py().split(" ")
                sizes = np.bincount(np.frombuffer(last.as_buffer(), "<i4"), minlength=len(words))[1:]
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(sizes), pa.string()), pa.array(words[1:], pa.string()), pa.array(sizes)], schema=_PHRASES)

    return index.select("lang", "words", "last").mapInArrow(run, _PHRASES_SQL)


def _combined(counts: Iterator[tuple[np.ndarray, np.ndarray]], at_once: int = 1 << 20, rows: int = 100_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``counts`` (keys, numbers) with equal keys summed over up to ``at_once`` of them, in order of the keys.

    They are copied into one buffer, since many small arrays kept between large ones would scatter the memory.
    """
    held_keys, held_numbers, size = np.empty(at_once, np.uint64), np.empty(at_once, np.int64), 0

    def summed() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        order = np.argsort(held_keys[:size])
        keys, numbers = held_keys[order], held_numbers[order]
        starts = np.flatnonzero(np.concatenate((keys[:1] == keys[:1], keys[1:] != keys[:-1])))
        keys, numbers = keys[starts], np.add.reduceat(numbers, starts) if size else numbers
        for k in range(0, len(keys), rows):
            yield keys[k : k + rows], numbers[k : k + rows]

    for keys, numbers in counts:
        if size + len(keys) > at_once:
            yield from summed()
            size = 0
        held_keys[size : size + len(keys)], held_numbers[size : size + len(keys)] = keys, numbers
        size += len(keys)
    yield from summed()


def _phrases(index: DataFrame, frequent: Broadcast, longer: bool, likely: Broadcast | None = None) -> DataFrame:
    """The phrases of each shard: pairs of ``frequent`` words, or with ``longer`` all of three and four words made of ``frequent`` pairs.

    The rows are (key, f) with a hash of the phrase, or with ``likely`` (lang, phrase, f) for the phrases whose hash is set there.
    """

    def chosen(own: ShardIndex, known) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Lengths, with the intervals of that length and the rows of those that are wanted."""
        pairs = own.extended(own.first)
        if not longer:
            single = known(np.arange(len(own.words)))
            single[0] = False
            yield 2, pairs, single[own.first] & single[own.first[own.step]]
            return
        heads = np.flatnonzero(np.diff(pairs, prepend=-1))
        a, b = own.first[heads], own.first[own.step[heads]]
        good = (known(a, b) & (a != 0) & (b != 0))[pairs]
        triples = own.extended(pairs)
        good_triples = good & good[own.step]
        yield 3, triples, good_triples
        yield 4, own.extended(triples), good & good_triples[own.step]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, list[np.ndarray], np.ndarray, np.ndarray]]:
        """Language, vocabulary, word ids, hashes and counts of the wanted phrases, some at a time."""
        for batch in batches:
            for lang, words, last in zip(*(batch.column(c) for c in ("lang", "words", "last"))):
                lang, words = lang.as_py(), np.array(words.as_py().split(" "), object)
                own, hashed, texts = ShardIndex(words, np.frombuffer(last.as_buffer(), "<i4")), _hashes(words), pa.array(words, pa.string())

                def keys(*ids: np.ndarray) -> np.ndarray:
                    return _keys(lang, [hashed[one] for one in ids])

                for length, intervals, wanted in chosen(own, lambda *ids: is_set(frequent, slots_of(keys(*ids)))):
                    for ids, sizes in own.counted(intervals, wanted, length):
                        yield lang, texts, ids, keys(*ids), sizes

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sizes in _combined((keys >> np.uint64(64 - KEY_BITS), sizes) for _, _, _, keys, sizes in found(batches)):
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(sizes)], names=["key", "f"])

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts, ids, keys, sizes in found(batches):
            kept = np.flatnonzero(is_set(likely, slots_of(keys)))
            joined = pc.binary_join_element_wise(*(pc.take(texts, pa.array(one[kept])) for one in ids), " ")
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(kept), pa.string()), joined, pa.array(sizes[kept])], schema=_PHRASES)

    return index.select("lang", "words", "last").mapInArrow(*((phrases, _PHRASES_SQL) if likely else (hashes, "key long, f long")))


def phrase_counts(docs: DataFrame, least: int = 30, lang_col: str = "lang", text_col: str = "text", shard_bytes: int = 1 << 21) -> tuple[DataFrame, DataFrame]:
    """Stored tables: (lang, phrase, f, length) with every phrase of one to four words that occurs at least
    ``least`` times in its language, and (lang, n) with the words of each language.

    A-Z are lower-cased. Texts are split at ``. , ; : ! ?`` and line ends into pieces, and those at blanks and
    tabs into words. A null text has no words, and a null language is ``und``. Repeated rows count each time.
    """
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    index = staged(docs.mapInArrow(_shards(shard_bytes), _INDEX_SQL), "word-index")

    def summed(rows: DataFrame, label: str) -> DataFrame:
        found = rows.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
        return staged(found.withColumn("length", F.size(F.split("phrase", " "))), label)

    def frequent(parts: Broadcast, longer: bool, label: str) -> DataFrame:
        """Hashes are summed first, so that only phrases with a frequent hash travel as text."""
        keys = _phrases(index, parts, longer).repartition("key").groupBy("key").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
        likely = broadcast_bitmap(keys.select(F.shiftrightunsigned("key", KEY_BITS - BITS).alias("slot")))
        return summed(_phrases(index, parts, longer, likely), label)

    with small_batches(docs.sparkSession):
        single = summed(_words(index), "words")
        pairs = frequent(_bitmap(single), False, "word-pairs")
        longer = frequent(_bitmap(pairs), True, "phrases")
    return single.union(pairs).union(longer), index.groupBy("lang").agg(F.sum("n_words").alias("n"))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered_percent: int = 80, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of two to four words of each language (lang, rank, phrase, a, l, r, n, score).

    A phrase that occurs ``a`` times is cut where the score floor(2000000 * a / (l + r)) is lowest, l and r being the
    counts of its two parts; of equal cuts the first counts. A phrase goes when a longer one that holds it
    has at least ``covered_percent`` of its count. Equal scores are ordered by ``a``, then by the
    bytes of the phrase. See ``phrase_counts`` for words and odd rows; without phrases the result is empty.
    """
    counts, totals = phrase_counts(docs, least, lang_col, text_col)
    phrases = counts.where("length > 1").select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("w"), "length")

    parts = counts.select("lang", "phrase", "f")
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")).selectExpr(
        "lang", "phrase", "a", "k", "array_join(slice(w, 1, k), ' ') as head", "array_join(slice(w, k + 1, length), ' ') as tail"
    )
    cut = cut.join(parts.toDF("lang", "head", "l"), ["lang", "head"]).join(parts.toDF("lang", "tail", "r"), ["lang", "tail"])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)").alias("score")
    lowest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    inner = phrases.where("length > 2").selectExpr("lang", "a", "w", "length", "explode(sequence(2, length - 1)) as size").selectExpr(
        "lang", "a", "w", "size", "explode(sequence(1, length - size + 1)) as start"
    )
    holders = inner.groupBy("lang", F.expr("array_join(slice(w, start, size), ' ')").alias("phrase")).agg(F.max("a").alias("longest"))
    covered = F.expr(f"cast(longest as decimal(20, 0)) * 100 >= cast(a as decimal(20, 0)) * {int(covered_percent)}")
    left = lowest.join(holders, ["lang", "phrase"], "left").where(F.col("longest").isNull() | ~covered)

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").selectExpr("lang", "cast(rank as long) as rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
