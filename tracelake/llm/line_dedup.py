"""Removal of boilerplate that recurs across documents, found as log-like templates.

Each sentence is parsed down a tree of fixed depth: its number of words, then its leading words, then the
rest. Words that look variable (they hold a digit, an @ or ://) become a wildcard on the way.
A longer sentence also stands for templates in which three neighbouring words behind
the leading ones are a wildcard, so sentences that differ in one field share a template although no pair is ever
compared. By its sentences a passage is recognised wherever in a line it begins.

Of the documents that share a template, the one with the smallest id keeps its sentence, and so do near copies of that
document; all others lose theirs. Each sentence that goes thus has its like in a document with a smaller id, and whole
copies are left to the near-duplicate join. Near copies are told by a short sketch of each document's word pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.bitmaps import BITS, broadcast_bitmap, is_set, slots_of
from tracelake.llm.chunks import in_groups
from tracelake.llm.shingles import mix
from tracelake.llm.staging import few_or_shuffled, staged

_LEADING = 3
_FIELD = 3
#: A sentence ends before the blank that follows its full stop, so sentences put together give the line.
_SENTENCE_END = r"(?<=[.!?])(?= )"
#: The place of sentence k of line n is n * _LINE + k, both counted from 0.
_LINE = 1 << 32
#: Never part of a text in UTF-8; ends a document.
_DOC = b"\xfd"
_WILD = np.uint64(0x51ED2701)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BITS = 256
#: Sketches that differ in more bits belong to different documents; word pairs with a Jaccard similarity of 0.8 differ in so many.
_APART = 26



def _of(chars: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(chars)] = True
    return found


_WHITE, _STOPS, _VARIABLE = _of(b" \t\n\r\x0b\x0c" + _DOC), _of(b".!?"), _of(b"0123456789@")
#: The numbers of the ends of sentences, lines and documents; those of words are larger.
_STOP, _NEXT, _END = 1, 2, 3
_BLOCK = 1 << 16
_BLANK = re.compile(rb"[ \t\n\r\x0b\x0c\xfd]")


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number and of its inverse, modulo 2 ** 64."""
    return tuple(np.cumprod(np.full(size, base, np.uint64)) for base in (int(_ODD), pow(int(_ODD), -1, 1 << 64)))


def _block_numbers(raw: bytes) -> np.ndarray:
    """The words and ends in a block of text, which ends with white space, as numbers.

    Sums of bytes times powers up to each place give the hash of any word by one subtraction, so no word is ever taken out of the text.
    """
    b = np.frombuffer(raw, np.uint8)
    white = _WHITE[b]
    start = ~white
    start[1:] &= white[:-1]
    stop = np.zeros(len(b), bool)
    stop[1:] = _STOPS[b[:-1]] & (b[1:] == 32)
    starts, ends = np.flatnonzero(start), np.flatnonzero(white & ~np.concatenate(([True], white[:-1])))
    up, down = _powers(1 << max(21, len(b).bit_length()))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((b + np.uint64(1)) * up[: len(b)])))
    variable = _VARIABLE[b]
    variable[:-2] |= (b[:-2] == 58) & (b[1:-1] == 47) & (b[2:] == 47)
    seen = np.concatenate(([0], np.cumsum(variable, dtype=np.int32)))
    words = np.where(seen[ends] > seen[starts], _WILD, mix((total[ends] - total[starts]) * down[starts]) | np.uint64(1 << 63))

    at = np.flatnonzero(start | stop | (b == 10) | (b == _DOC[0]))
    found = np.select([b[at] == 10, b[at] == _DOC[0]], [_NEXT, _END], _STOP).astype(np.uint64)
    found[start[at]] = words
    return found


def _numbers(texts: list[str | None]) -> np.ndarray:
    """The words of many texts as numbers, each text followed by the end of a document. Words that look variable have one number."""
    raw = b"".join((t or "").encode("utf-8", "replace") + _DOC for t in texts).lower()
    found, at = [np.zeros(0, np.uint64)], 0
    while at < len(raw):
        cut = _BLANK.search(raw, min(at + _BLOCK, len(raw) - 1)).end()
        found.append(_block_numbers(raw[at:cut]))
        at = cut
    return np.concatenate(found)


def templates(numbers: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For texts from ``_numbers``: the document, the place and the hashes of all templates of each sentence with at least ``min_words`` words."""
    ends = np.flatnonzero(numbers <= 3)
    kind = numbers[ends]
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = ends - starts
    doc = np.cumsum(kind == 3) - (kind == 3)
    line = np.cumsum(kind >= 2) - (kind >= 2)
    first_line = np.concatenate(([0], (line + 1)[kind == 3]))[doc]
    at = np.arange(len(ends))
    first_of_line = np.maximum.accumulate(np.where(np.concatenate(([True], kind[:-1] >= 2)), at, 0))
    place = (line - first_line) * _LINE + at - first_of_line

    within = np.arange(len(numbers)) - np.repeat(starts, size + 1)
    power = np.cumprod(np.full(int(size.max(initial=0)) + 1, _ODD))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(numbers) * power[within])))
    long = np.flatnonzero(size >= min_words)
    start, n = starts[long], size[long]
    whole = total[start + n] - total[start] + n.astype(np.uint64)

    fields = np.where(n >= _LEADING + 3 * _FIELD, -(-(n - _LEADING) // _FIELD), 0)
    owner = np.repeat(np.arange(len(long)), fields)
    field = np.arange(len(owner)) - np.repeat(np.cumsum(fields) - fields, fields)
    a = start[owner] + _LEADING + field * _FIELD
    b = np.minimum(a + _FIELD, start[owner] + n[owner])
    varied = whole[owner] - (total[b] - total[a]) + _WILD * (field + 1).astype(np.uint64)
    ends = np.concatenate(([0], np.cumsum(fields + 1)))
    keys = np.empty(ends[-1], np.uint64)
    keys[ends[:-1]] = whole
    keys[ends[owner] + 1 + field] = varied
    return doc[long], place[long], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(mix(keys).view(np.int64)))


def sketches(numbers: np.ndarray) -> np.ndarray:
    """For texts from ``_numbers``: a row of bits for the word pairs of each, packed into integers; similar texts differ in few.
    Each bit belongs to the smallest hash in one range. An empty range takes the next one that is not; without pairs all bits are 0."""
    text = np.cumsum(numbers == 3)
    texts, at = int(text[-1]), np.flatnonzero(numbers > 3)
    words, text = numbers[at], text[at]
    pair = np.flatnonzero(text[1:] == text[:-1])
    pairs = mix(words[pair] * _ODD + words[pair + 1])
    none = np.iinfo(np.uint64).max
    least = np.full(texts * _BITS, none)
    falling = np.argsort(~pairs)
    least[(text[pair] * _BITS + (pairs >> np.uint64(56)).astype(np.int64))[falling]] = pairs[falling]  # of several, the last one stays
    least = least.reshape(texts, _BITS)
    twice = np.where(np.hstack((least, least)) != none, np.arange(2 * _BITS), 2 * _BITS)
    source = np.minimum.accumulate(twice[:, ::-1], axis=1)[:, ::-1][:, :_BITS] % _BITS
    bits = mix(np.take_along_axis(least, source, 1) + np.arange(_BITS, dtype=np.uint64)) & np.uint64(1)
    bits[(least == none).all(axis=1)] = 0
    return np.packbits(bits.astype(np.uint8), axis=1).view(np.int64)


def _parsed(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in in_groups(batch.column("text").to_pylist()):
                part = batch.slice(at, len(texts))
                at += len(texts)
                numbers = _numbers(texts)
                doc, place, keys = templates(numbers, min_words)
                bits = pa.array(list(sketches(numbers)), pa.list_(pa.int64()))
                owner = np.concatenate((doc, np.arange(len(part))))
                columns = [[pa.array(place), pa.nulls(len(part), pa.int64())], [keys, pa.nulls(len(part), keys.type)], [pa.nulls(len(doc), bits.type), bits]]
                ids = part.column("id").take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.concat_arrays, columns)], names=["id", "place", "keys", "sketch"])

    return run


def _matched(likely: Broadcast):
    """Rows (id, place, key) of the templates whose bit is set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys")
            flat = keys.flatten().to_numpy(zero_copy_only=False)
            kept = np.flatnonzero(is_set(likely, slots_of(flat.view(np.uint64))))
            row = pa.array(pc.list_parent_indices(keys).to_numpy()[kept])
            yield pa.RecordBatch.from_arrays([batch.column("id").take(row), batch.column("place").take(row), pa.array(flat[kept])], names=["id", "place", "key"])

    return run


def recurring_sentences(docs: DataFrame, min_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, drop): for each document with boilerplate the places of the sentences that it loses.

    A sentence counts from ``min_words`` words on.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    kind = docs.schema["id"].dataType.simpleString()
    parsed = staged(docs.mapInArrow(_parsed(min_words), f"id {kind}, place long, keys array<long>, sketch array<long>"), "sentences")
    sentences = parsed.where("keys is not null").select("id", "place", "keys")
    ids = sentences.select("id", F.explode("keys").alias("key")).groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    shared = staged(ids.where("first < last").select("key", "first"), "templates")
    likely = broadcast_bitmap(shared.select(F.shiftrightunsigned("key", 64 - BITS).alias("slot")))
    candidates = sentences.mapInArrow(_matched(likely), f"id {kind}, place long, key long")
    held = staged(candidates.join(shared, "key").where("id != first").select("id", "place", "first").distinct(), "shared-sentences")

    pairs = held.select("id", "first").distinct()
    sketches = few_or_shuffled(parsed.where("keys is null").groupBy("id").agg(F.min("sketch").alias("sketch")))
    both = pairs.join(sketches, "id").join(sketches.toDF("first", "other"), "first")
    distance = "aggregate(zip_with(sketch, other, (a, b) -> bit_count(a ^ b)), 0, (n, x) -> n + x)"
    apart = staged(both.where(f"{distance} > {_APART}").select("id", "first"), "different-documents")
    return held.join(apart, ["id", "first"]).groupBy("id").agg(F.collect_set("place").alias("drop"))


def without_recurring_lines(docs: DataFrame, min_words: int = 5, id_col: str = "doc_id", text_col: str = "text", count_col: str = "n_dropped_lines") -> DataFrame:
    """``docs`` with boilerplate cut out of the text, and ``count_col`` as last column: how many
    lines lost all or some of their sentences. A column of that name is replaced.

    All rows and all other columns stay, also when no line is left (the text is then
    empty). A null text stays null and a row with a null id stays as it is. Rows that repeat an id
    are treated as one document whose rows all lose the sentences found in any of them. The line
    feed that ended a dropped line goes with it, and so do the blanks before a dropped sentence.
    """
    kept = [c for c in docs.columns if c != count_col]
    row = F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row")
    found = recurring_sentences(docs, min_words, id_col, text_col)
    text, drop = F.col("row").getField(text_col), F.col("drop")

    def left(line: Column, n: Column) -> Column:
        """The sentences that stay of line n."""
        start = n.cast("long") * _LINE
        return F.filter(F.split(line, _SENTENCE_END), lambda x, k: ~F.array_contains(drop, start + k))

    lines = F.filter(F.transform(F.split(text, "\n"), left), lambda x: F.size(x) > 0)
    cut = F.when(drop.isNull(), text).otherwise(F.array_join(F.transform(lines, lambda x: F.array_join(x, "")), "\n"))
    columns = [(cut if c == text_col else F.col("row").getField(c)).alias(c) for c in kept]
    touched = F.size(F.array_distinct(F.transform(drop, lambda x: F.shiftright(x, 32))))
    joined = docs.select(F.col(f"`{id_col}`").alias("id"), row).join(found, "id", "left")
    return joined.select(*columns, F.when(drop.isNull(), 0).otherwise(touched).alias(count_col))
