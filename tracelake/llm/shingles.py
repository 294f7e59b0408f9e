"""Hashed word shingles of texts, vectorised over a batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def shingle_sets(texts: Iterable[str | None], size: int, at_once: int = 400_000) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole word sequence as one shingle; a null text or
    one without words has none. Words are hashed together for many texts, ``at_once`` at
    a time, so memory stays bounded whatever the number of texts.
    """
    words: list[bytes] = []
    ends: list[int] = []
    for text in texts:
        words += words_of(text)
        ends.append(len(words))
        if len(words) >= at_once:
            yield from _sets(words, ends, size)
            words, ends = [], []
    yield from _sets(words, ends, size)


def _sets(words: list[bytes], ends: list[int], size: int) -> Iterator[np.ndarray]:
    column = np.empty(len(words), dtype=object)
    column[:] = words
    one = pd.util.hash_array(column) if words else np.zeros(0, np.uint64)
    many = max(0, len(one) - size + 1)
    rolled = one[:many]
    for k in range(1, size):
        rolled = rolled * _ODD + one[k : many + k]
    rolled = mix(rolled)
    start = 0
    for end in ends:
        n = end - start
        if n >= size:
            found = np.sort(rolled[start : end - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif n:
            whole = np.uint64(n)
            with np.errstate(over="ignore"):
                for word in one[start:end]:
                    whole = whole * _ODD + word
            yield mix(np.array([whole], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
        start = end
