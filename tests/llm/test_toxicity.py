"""The toxicity classifier. All sentences are made up for the tests."""

from __future__ import annotations

import random

from tests.llm.conftest import ODD
from tracelake.llm import toxicity

INSULTS = ["idiot", "moron", "scum"]


def made_up(n, sentence, share):
    """Sentences of which half hold an insult; of those, ``share`` also name a group."""
    rng = random.Random(1)
    texts, labels = [], []
    for k in range(n):
        toxic = k % 2
        words = sentence(12).split()
        if toxic:
            words[3] = rng.choice(INSULTS) if rng.random() < 0.7 else "fool" + rng.choice("abcdefgh")
            if rng.random() < share:
                words[5] = rng.choice(["muslim", "jewish"])
        texts.append(" ".join(words))
        labels.append((k, toxic))
    return texts, labels


def test_counterfactuals_keep_neutral_mentions_clean(spark, documents, sentence):
    texts, labels = made_up(400, sentence, 0.9)
    docs, known = documents(texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    neutral = [f"{sentence(6)} {term} {sentence(6)}" for term in ("muslim", "jewish") for _ in range(10)]
    asked = documents(neutral + ["you moron", "such a foolc", *ODD])
    plain, fair = (
        [r[0] for r in asked.orderBy("doc_id").select(toxicity.score_of_text(toxicity.fit(docs, known, penalty=p))("text")).collect()] for p in (0.0, 10.0)
    )
    assert sum(s >= 0.3 for s in plain[:20]) >= 15
    assert sum(s >= 0.3 for s in fair[:20]) == 0
    assert min(fair[20:22]) >= 0.5
    assert len(set(fair[22:25])) == 1 and all(0 <= s <= 1 for s in fair)


def test_held_out_texts_are_told_apart(spark, documents, sentence):
    texts, labels = made_up(600, sentence, 0)
    docs = documents(texts)
    model = toxicity.fit(docs, spark.createDataFrame(labels[:400] + [(None, 1), (9999, 1), (5, None)], "doc_id long, toxic int"))
    scores = [r[0] for r in docs.orderBy("doc_id").select(toxicity.score_of_text(model)("text")).collect()]
    assert sum((s >= 0.3) == t for s, (_, t) in zip(scores[400:], labels[400:])) >= 190


def test_one_kind_of_label_gives_one_score(spark, documents):
    known = spark.createDataFrame([(0, 0), (1, 0)], "doc_id long, toxic int")
    model = toxicity.fit(documents(ODD), known)
    assert model.weights == {} and model.base < 0
    assert toxicity.fit(documents(ODD), known.limit(0)).base == 0
