"""Ranked retrieval against a plain BM25, and as the retriever of the batch agent. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re

from tracelake.operators import rag, ranking
from tracelake.operators.ranking import ranked_retrieve

KB = "pos long, entry_id string, text string"


def plain(question, kb, k):
    def words(text):
        return re.findall(r"[^\W_]+", text.lower())

    bags = {pos: words(text) for pos, _, text in kb}
    mean = sum(map(len, bags.values())) / len(bags)
    scores = {}
    for word in set(words(question)):
        n = sum(word in bag for bag in bags.values())
        for pos, bag in bags.items():
            f = bag.count(word)
            if f:
                scores[pos] = scores.get(pos, 0) + math.log(1 + (len(kb) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(bag) / mean))
    best = sorted((-round(s, 6), pos) for pos, s in scores.items())[:k]
    return [(rank, pos, -score) for rank, (score, pos) in enumerate(best, 1)] or [(1, None, None)]


def test_ranking_equals_a_plain_one(spark):
    rng = random.Random(2)
    pool = ["Alpha", "beta", "GAMMA", "élan", "日本", "x1", "don't", "a_b", "--", "beta"]

    def text(n):
        return "".join(rng.choice(pool) + rng.choice([" ", ", ", "\t", " "]) for _ in range(rng.randint(0, n)))

    kb = [(3 * k, f"E{k}", text(12)) for k in range(30)]
    questions = [text(5) for _ in range(40)] + ["", "BETA beta?", "beta", "nothing known"]
    asked = spark.createDataFrame(list(enumerate(questions)), "question_id long, question string")
    found = ranked_retrieve(asked, spark.createDataFrame(kb, KB), k=3).collect()
    by_pos = {pos: (name, text) for pos, name, text in kb}
    for k, question in enumerate(questions):
        rows = sorted((r.rank, r.pos, r.score, r.entry_id, r.text) for r in found if r.question_id == k)
        assert [r[:2] for r in rows] == [r[:2] for r in plain(question, kb, 3)]
        for (_, pos, score, name, text), (_, _, expected) in zip(rows, plain(question, kb, 3)):
            assert (score is None) == (expected is None) and abs((score or 0) - (expected or 0)) < 2e-6
            assert (name, text) == by_pos.get(pos, ("fallback", "(no relevant context found)"))


def test_the_agent_takes_any_retriever(spark, tmp_path):
    kb = spark.createDataFrame([(1, "first", "red fish in a pond"), (2, "second", "blue whale, blue sea"), (3, "third", "a blue door")], KB)
    asked = spark.createDataFrame([(1, "a blue whale", "u", "s")], "question_id long, question string, user_id string, session_id string")
    hits = {}
    for name, retrieve in (("words", rag.keyword_retrieve), ("ranks", ranked_retrieve)):
        run = rag.answer_questions(spark, asked, kb, rag.ContextEchoModel, f"run-{name}", str(tmp_path / name), retrieve=retrieve)
        hits[name] = run.first().hit_ids
    assert hits == {"words": ["first", "second"], "ranks": ["second", "third"]}


def test_only_the_best_of_each_block_leave_it(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK", 8)
    kb = [(k, f"E{k}", "fish " * (k % 7 + 1) + "pond " * (k % 3)) for k in range(60)]
    questions = ["fish", "pond", "fish in a pond", "a door"] + [f"fish {k}" for k in range(20)]
    entries = spark.createDataFrame(kb, KB)
    asked = spark.createDataFrame(list(enumerate(questions)), "question_id long, question string")
    sets = asked.select(ranking.words("question").alias("words")).distinct()
    assert ranking.best_entries(sets, ranking.word_index(entries), 2).groupBy("words").count().where("count > 2 * 8").isEmpty()
    found = ranked_retrieve(asked, entries, k=2).collect()
    for k, question in enumerate(questions):
        assert sorted((r.rank, r.pos) for r in found if r.question_id == k) == [r[:2] for r in plain(question, kb, 2)]
