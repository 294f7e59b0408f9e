"""Ranked retrieval of knowledge entries through an inverted index."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake import schemas

# Entries, and sets of query words, that one task scores against each other at a time.
BLOCK = 4096


def words(text: str) -> Column:
    """The runs of letters and decimal digits in the lowercased text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))


def word_index(kb: DataFrame, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Rows (word, pos, weight): what each word of each entry adds to the entry's BM25 score."""
    entries = kb.select("pos", words("text").alias("words"))
    totals = entries.agg(F.count("*").alias("entries"), F.avg(F.size("words")).alias("mean"))
    counts = entries.select("pos", F.size("words").alias("len"), F.explode("words").alias("word")).groupBy("word", "pos", "len").agg(F.count("*").alias("f"))
    spread = counts.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log1p((F.col("entries") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weight = rarity * (k1 + 1) * F.col("f") / (F.col("f") + k1 * (1 - b + b * F.col("len") / F.col("mean")))
    return counts.join(spread, "word").crossJoin(F.broadcast(totals)).select("word", "pos", weight.alias("weight"))


def _best_in_block(k: int):
    """A function that scores sets of words against one block of the word index and keeps the ``k`` best entries of each."""

    def score(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        pos, slots = np.unique(index["pos"].to_numpy(), return_inverse=True)
        weights = index["weight"].to_numpy()
        postings = {word: (slots[rows], weights[rows]) for word, rows in index.groupby("word").indices.items()}
        best, found = {}, []
        for words in asked["words"]:
            known = tuple(w for w in words if w in postings)
            if not known:
                continue
            if known not in best:
                total = np.bincount(
                    np.concatenate([postings[w][0] for w in known]), np.concatenate([postings[w][1] for w in known]), len(pos)
                )
                scores = np.where(total > 0, np.round(total, 6), -1.0)
                least = max(np.partition(scores, -k)[-k] if len(scores) > k else 0.0, 0.0)
                hits = np.flatnonzero(scores >= least)
                hits = hits[np.argsort(-scores[hits], kind="stable")][:k]
                best[known] = list(zip(pos[hits].tolist(), scores[hits].tolist()))
            found += [(words, *hit) for hit in best[known]]
        return pd.DataFrame(found, columns=["words", "pos", "score"])

    return score


def best_entries(sets: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """Rows (words, pos, score): candidates for the ``k`` best entries of each set of words, the ``k`` best among them.

    Sets and entries are dealt into blocks, and each pair of blocks is scored by itself. A task thus holds two blocks at most, and only
    the best entries of each leave it, not every entry that shares a word.
    """
    index = index.where("pos is not null")
    blocks = index.agg(F.ceil(F.count_distinct("pos") / BLOCK).alias("blocks"))
    chunks = sets.agg(F.ceil(F.count("*") / BLOCK).alias("chunks"))
    sizes = F.broadcast(blocks.crossJoin(chunks))

    def dealt(rows: DataFrame, key: str, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        at = F.pmod(F.xxhash64(key), F.greatest(own_count, F.lit(1)))
        return rows.crossJoin(sizes).select(*rows.columns, at.alias(own), F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(other_count, F.lit(1)) - 1)).alias(other))

    left = dealt(sets, "words", "chunk", "chunks", "block", "blocks").groupBy("chunk", "block")
    right = dealt(index, "pos", "block", "blocks", "chunk", "chunks").groupBy("chunk", "block")
    return left.cogroup(right).applyInPandas(_best_in_block(k), "words array<string>, pos bigint, score double")


def ranked_retrieve(queries: DataFrame, kb: DataFrame, k: int = 2, key: str = "question_id", text: str = "question") -> DataFrame:
    """For each query the ``k`` entries with the highest BM25 score among those that share a word with it.

    Returns ``key``, rank, pos, entry_id, text and score, like the keyword retriever and with the same fallback row where no
    word is shared. Ties go to the smaller ``pos``. Queries with the same set of words are
    scored once, so popular questions cost no more than rare ones.
    """
    asked = queries.select(key, F.array_sort(F.array_distinct(words(text))).alias("words"))
    scores = best_entries(asked.select("words").where("size(words) > 0").distinct(), word_index(kb), k)
    order = Window.partitionBy("words").orderBy(F.desc("score"), "pos")
    best = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(kb.select("pos", "entry_id", "text"), "pos")
    return asked.join(best, "words", "left").select(
        key,
        F.coalesce("rank", F.lit(1)).cast("int").alias("rank"),
        "pos",
        F.coalesce("entry_id", F.lit(schemas.FALLBACK_ID)).alias("entry_id"),
        F.when(F.col("pos").isNull(), schemas.FALLBACK_TEXT).otherwise(F.col("text")).alias("text"),
        "score",
    )
