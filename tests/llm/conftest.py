"""Helpers for tests over small document tables. All texts in these tests are made up for them."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, source string, id string, key string"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a table of documents from texts, with columns whose names operators use inside."""

    def build(texts, sources=None):
        rows = [(k, t, sources[k] if sources else "a", "x", "y") for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS)

    return build


@pytest.fixture(scope="session")
def sentence():
    """Made-up sentences that hardly ever share three words in a row."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(2000)]
    return lambda n: " ".join(rng.choice(words) for _ in range(n))


#: Odd texts that every operator has to live with.
ODD = [None, "", " \n\t ", "one", "one two", "ß ÄÖ 日本語 🙂", "a  b   c", "\n\nline\n\nline", "x" * 5000, "same words here", "same words here"]
