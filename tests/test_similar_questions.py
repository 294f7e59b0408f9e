"""Keyword matches and near-duplicate questions against plain loops. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tracelake.operators import rag

KB = "pos long, entry_id string, text string"
QUESTIONS = "question_id long, question string"


def test_near_duplicates_equal_all_pairs_where_words_are_frequent(spark, monkeypatch):
    monkeypatch.setattr(rag, "PART", 5)
    rng = random.Random(4)
    pool = [f"w{k}" for k in range(14)]
    texts = {" ".join(rng.sample(pool, rng.randint(2, 12))) for _ in range(150)}
    asked = spark.createDataFrame(list(enumerate(sorted(texts))), QUESTIONS)
    sets = {t: set(re.findall(r"\w+", t)) for t in texts}
    expected = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a in texts for b in texts
        if a < b and min(len(sets[a]), len(sets[b])) >= 3 and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    found = rag.near_duplicate_questions(asked).collect()
    assert len(found) == len(expected) > 50
    assert {(r.question_a, r.question_b): r.jaccard for r in found} == expected


def test_keyword_hits_equal_a_plain_search(spark):
    rng = random.Random(5)
    parts = ["Pond", "pon", "fish.", "x", "É", "sea-fish", " ", "\t", " ", " ", "\n"]
    kb = [(2 * k, rng.choice(["Fish_", "a b", "id"]) + str(k), "".join(rng.choices(parts, k=9))) for k in range(40)]
    questions = ["".join(rng.choices(parts, k=5)) for _ in range(60)] + ["", "  ", "Fish_1", "fish_1", "id3 nothing", "b"]
    found = rag.keyword_retrieve(spark.createDataFrame(list(enumerate(questions)), QUESTIONS), spark.createDataFrame(kb, KB), k=3).collect()
    for k, question in enumerate(questions):
        hits = [e for e in kb if any(t in e[2].lower() or t in e[1] for t in question.lower().split())][:3]
        expected = [(rank, *e) for rank, e in enumerate(hits, 1)] or [(1, None, "fallback", "(no relevant context found)")]
        assert sorted((r.rank, r.pos, r.entry_id, r.text) for r in found if r.question_id == k) == expected


def test_a_frequent_token_keeps_its_first_entries_only(spark):
    """Nothing but positions is kept per token, however many and long the entries that hold it."""
    kb = spark.range(500).select(F.col("id").alias("pos"), F.concat(F.lit("e"), "id").alias("entry_id"), F.lit("the pond " * 50).alias("text"))
    tokens = spark.createDataFrame([("the",), ("on",), ("e499",), ("none",)], "token string")
    found = {r.token: sorted(r.entries) for r in rag._first_entries(tokens, kb, 2).collect()}
    assert found == {"the": [0, 1], "on": [0, 1], "e499": [499]}
