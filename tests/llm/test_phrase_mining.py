"""Phrases and their scores against a plain count over the same texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tests.llm.conftest import ODD
from tracelake.llm import phrase_mining
from tracelake.llm.staging import small_batches


def plain_collocations(rows, least, top):
    """The same result by counting every phrase of every piece in one dictionary."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for k in range(len(words) - size + 1):
                    counts[lang, tuple(words[k : k + size])] += 1
    found = {}
    good = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    for (lang, words), a in good.items():
        inside = any(
            100 * b >= 80 * a and any(other[k : k + len(words)] == words for k in range(len(other) - len(words) + 1))
            for (its, other), b in good.items() if its == lang and len(other) > len(words)
        )
        if not inside:
            cuts = []
            for k in range(1, len(words)):
                l, r = counts[lang, words[:k]], counts[lang, words[k:]]
                cuts.append((2000000 * a // (l + r), k, l, r))
            score, _, l, r = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, rows in found.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)
    }


def test_phrases_equal_a_plain_count(spark):
    rng = random.Random(3)
    words = ["New", "york", "city", "of", "the", "é", "日本", "a", "bb", "c'd", " x", "z "]

    def text(n):
        return "".join(rng.choice(words) + rng.choice([" "] * 12 + ["\t", ". ", ",", "\n", "  ", "!? "]) for _ in range(n))

    rows = [(rng.choice(["en", "de", None, "und"]), text(rng.randint(0, 120))) for _ in range(150)]
    rows += [("en", "New york city hall " * 40), ("en", "in the big apple. " * 9)] + [("de", t) for t in ODD] + [("xx", None)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for shard_bytes in (1 << 21, 500):
        index_size = phrase_mining.phrase_counts.__defaults__
        phrase_mining.phrase_counts.__defaults__ = (*index_size[:3], shard_bytes)
        try:
            found = phrase_mining.collocations(docs, least=8, top=60)
            assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
            assert {tuple(r) for r in found.collect()} == plain_collocations(rows, 8, 60)
        finally:
            phrase_mining.phrase_counts.__defaults__ = index_size


def test_no_phrases_without_texts(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrase_mining.collocations(docs).count() == 0


def test_intervals_of_the_index_count_phrases():
    rng = np.random.default_rng(1)
    ids = np.concatenate(([0], rng.integers(0, 4, 300))).astype(np.int32)
    index = phrase_mining.ShardIndex(np.array(["", "a", "b", "c"], object), phrase_mining.ShardIndex.last_column(ids, 4))
    ring = np.concatenate((ids, ids[:3])).tolist()
    intervals, wanted = index.first, np.ones(len(ids), bool)
    for length in (2, 3, 4):
        intervals = index.extended(intervals)
        rows = [(*ids, n) for parts, sizes in index.counted(intervals, wanted, length, 7) for *ids, n in zip(*parts, sizes)]
        assert {tuple(map(int, r[:-1])): r[-1] for r in rows} == Counter(tuple(ring[k : k + length]) for k in range(len(ids)))


def test_counts_are_summed_whatever_the_size_of_the_buffer():
    rng = np.random.default_rng(1)
    parts = [(rng.integers(0, 50, n).astype(np.uint64), rng.integers(1, 9, n)) for n in (0, 7, 40, 0, 33, 40)]
    expected = Counter()
    for keys, numbers in parts:
        for key, number in zip(keys.tolist(), numbers.tolist()):
            expected[key] += number
    for at_once in (40, 64, 1000):
        found = Counter()
        for keys, numbers in phrase_mining._combined(iter(parts), at_once, rows=9):
            assert len(keys) == len(numbers) <= 9
            for key, number in zip(keys.tolist(), numbers.tolist()):
                found[key] += number
        assert found == expected
    assert list(phrase_mining._combined(iter([]))) == []


def test_long_rows_are_read_a_few_at_a_time(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(0, 100, 1, 1).write.parquet(path)

    def batches():
        plan = spark.read.parquet(path).selectExpr("id + 1")._jdf.queryExecution().executedPlan()
        plan.executeCollect()
        while plan.nodeName() != "ColumnarToRow":
            plan = plan.children().apply(0)
        return plan.metrics().apply("numInputBatches").value()

    with small_batches(spark):
        assert batches() == 25
    assert batches() == 1
