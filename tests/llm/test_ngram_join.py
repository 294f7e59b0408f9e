"""The near-duplicate join against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from tests.llm.conftest import DOCS, ODD
from tracelake.llm.components import connected_components
from tracelake.llm.ngram_join import near_duplicates


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if len(words) >= size else ({tuple(words)} if words else set())


def by_all_pairs(texts, size, percent):
    sets = [shingles(t, size) for t in texts]
    parent = list(range(len(texts)))

    def top(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = top(a), top(b)
                parent[max(x, y)] = min(x, y)
    return {k: (len(sets[k]), top(k)) for k in range(len(sets))}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_equals_all_pairs(documents, sentence, size, percent):
    rng = random.Random(percent)
    texts = list(ODD)
    for length in (4, 7, 12, 30, 63, 64, 65, 200, 700):
        base = sentence(length).split()
        for edits in (0, 1, 1, 2, 3, length // 40, length // 20):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = sentence(1)
            texts.append(" ".join(copy).upper() if edits == 1 else " ".join(copy))
        texts.append(" ".join(base[: length * 9 // 10]))
    found = near_duplicates(documents(texts).repartition(5), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == by_all_pairs(texts, size, percent)


def test_chain_of_copies_is_one_group(documents, sentence):
    words = sentence(60).split()
    texts = []
    for _ in range(12):  # each differs from the one before in its first word only
        words = [*words[1:], sentence(1)]
        texts.append(" ".join(words))
    assert {r.component_id for r in near_duplicates(documents(texts), 3, 90).collect()} == {0}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_chains_and_loops(spark):
    edges = [(k, k + 1) for k in range(50)] + [(100, 101), (101, 100), (7, 7), (None, 3), (200, 150)]
    found = dict(connected_components(spark.createDataFrame(edges, "src long, dst long")).collect())
    assert found == {**dict.fromkeys(range(51), 0), 100: 100, 101: 100, 150: 150, 200: 150}
