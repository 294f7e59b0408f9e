"""Benchmark items inside training documents, by SimHash of item-sized windows.

1. *Windows.* Five-word shingles of all documents meet those of the benchmark. A shared
   shingle says where an item would have to start, which gives one window of the
   item's own length. Windows without a shared shingle have similarity 0 and are never made.
2. *Fingerprints.* Each window and item gets a 64-bit SimHash of its weighted shingles. The
   bits are cut into more blocks than the allowed Hamming distance, so every fingerprint
   within that radius agrees with the item's in at least one block; an equality join on
   blocks finds them all.
3. *Verify.* What is left is compared exactly: the weight of common shingles over the
   weight of all shingles of window and item. A shingle weighs as many points as it has
   letters and digits.

Everything is column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.staging import staged

_WORDS = 5
#: Texts at the similarity asked for differ in about 10 of 64 bits, rarely in more than 18.
_RADIUS = 20
#: Items up to this many shingles are sent to every task; larger benchmarks are shuffled.
_SMALL = 2_000_000


def words_of(text: Column) -> Column:
    """Runs of letters and digits in lower case, so that marks and line breaks don't matter."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(each: str) -> str:
    """SQL for one value for each five-word shingle of the column ``words``, in order."""
    return f"if(size(words) < {_WORDS}, array(), transform(sequence(0, size(words) - {_WORDS}), k -> {each}))"


_HASH = f"xxhash64({', '.join(f'words[k + {j}]' for j in range(_WORDS))})"
_WEIGHT = " + ".join(f"length(words[k + {j}])" for j in range(_WORDS))
_WEIGHTED = f"named_struct('h', {_HASH}, 'w', {_WEIGHT})"


def simhash(shingles: str) -> str:
    """SQL for the 64-bit fingerprint of an array of (h, w): each bit is the weighted majority
    of that bit among the hashes."""
    return f"""
        aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if(
            aggregate({shingles}, 0L, (sum, s) -> sum + if((shiftright(s.h, b) & 1) = 1, s.w, -s.w)) > 0,
            shiftleft(1L, b), 0L))
    """


def _blocks(fingerprint: str) -> str:
    """SQL for the blocks of a fingerprint, one more than the radius, each with its number."""
    cuts = [64 * k // (_RADIUS + 1) for k in range(_RADIUS + 2)]
    each = (f"{k * 16} + cast(shiftrightunsigned({fingerprint}, {lo}) & {(1 << hi - lo) - 1} as int)" for k, (lo, hi) in enumerate(zip(cuts, cuts[1:])))
    return f"array({', '.join(each)})"


def leaks(docs: DataFrame, items: DataFrame, least: float = 0.8, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Rows (id_col, item_col, start_word, similarity): each item found in a document, at its most
    similar place.

    Case, punctuation and white space don't count. Null and empty texts, items of fewer than five
    words and rows with a null id match nothing. Repeated rows of either table
    don't repeat results, and other columns are ignored.
    """
    items = items.select(F.col(item_col).alias("item"), words_of(F.col(text_col)).alias("words")).where(f"item is not null and size(words) >= {_WORDS}").distinct()
    items = staged(items.selectExpr("item", "size(words) as n", f"{_shingles(_WEIGHTED)} as own"), "items")
    places = items.select("item", "n", F.posexplode("own").alias("at", "s")).selectExpr("item", "n", "at", "s.h as h")
    if places.count() <= _SMALL:
        places = F.broadcast(places)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    hashes = texts.select("id", words_of(F.col("text")).alias("words")).selectExpr("id", f"{_shingles(_HASH)} as hashes")
    met = hashes.select("id", F.posexplode_outer("hashes").alias("pos", "h")).join(places, "h")
    windows = met.select("id", "item", "n", (F.col("pos") - F.col("at")).alias("start")).distinct()
    wanted = windows.groupBy("id").agg(F.collect_list(F.struct("item", "n", "start")).alias("windows"))  # as many as the text has shingles at most

    near = texts.join(wanted, "id").select("id", "windows", words_of(F.col("text")).alias("words")).selectExpr("id", "windows", f"{_shingles(_WEIGHTED)} as s")
    cut = f"array_distinct(slice(s, greatest(w.start, 0) + 1, w.n - {_WORDS - 1} + least(w.start, 0)))"
    cuts = near.selectExpr("id", f"transform(windows, w -> named_struct('item', w.item, 'start', greatest(w.start, 0), 's', {cut})) as cuts")
    found = cuts.select("id", F.explode_outer("cuts").alias("c")).select("id", "c.*").selectExpr("*", f"{simhash('s')} as print")
    found = staged(found.selectExpr("*", f"{_blocks('print')} as blocks"), "windows")
    known = items.selectExpr("item", "array_distinct(own) as own").selectExpr("*", f"{simhash('own')} as own_print")

    index = known.selectExpr("item", f"explode({_blocks('own_print')}) as block")
    agree = found.select("id", "item", "start", F.explode("blocks").alias("block")).join(index, ["item", "block"], "left_semi").select("id", "item", "start").distinct()
    close = found.join(agree, ["id", "item", "start"]).join(known, "item").where(f"bit_count(print ^ own_print) <= {_RADIUS}")
    weight = "aggregate({}, 0L, (sum, x) -> sum + x.w)"
    similar = close.selectExpr("id", "item", "start", f"{weight.format('array_intersect(s, own)')} / {weight.format('array_union(s, own)')} as similarity").where(F.col("similarity") >= least)
    best = similar.groupBy("id", "item").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.back")).alias("start_word"), "best.similarity")


def without_leaks(docs: DataFrame, items: DataFrame, least: float = 0.8, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; rows with a null id stay."""
    return docs.join(leaks(docs, items, least, id_col).select(id_col).distinct(), id_col, "left_anti").select(*docs.columns)
