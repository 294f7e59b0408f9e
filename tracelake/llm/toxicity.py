"""Toxicity scores of texts from a linear classifier that does not react to who is mentioned.

A text is described by its words and word beginnings. Spark counts them by label over the
training texts, keeps those that tell most, and fits a logistic regression on them.

Where toxic sentences often name a group, a plain classifier learns the group's name as a sign of
toxicity. So each training text that names a group gets counterfactuals: the same text
with each name swapped for that of another group, and for a neutral word. The difference in marks between the text and its
counterfactual enters the fit as one more row with both labels. Its loss is least
when the difference scores zero, and grows with the score change, which is the penalty wanted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.staging import staged

#: Names of groups of people by kind. A name is swapped for the next one of its kind.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "african", "european", "latino", "arab", "indigenous"),
    ("woman", "man"), ("women", "men"), ("female", "male"), ("girl", "boy"), ("girls", "boys"),
    ("gay", "straight", "lesbian", "bisexual", "queer", "transgender"),
    ("immigrant", "refugee", "foreigner", "native"), ("immigrants", "refugees", "foreigners", "natives"),
    ("blind", "deaf", "disabled", "autistic"), ("old", "young", "elderly"),
)
_NEUTRAL = "person"
_SWAPS = {term: terms[(k + 1) % len(terms)] for terms in IDENTITY_TERMS for k, term in enumerate(terms)}
_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = range(3, 9)
#: Among millions of marks, hardly one that has nothing to do with the label reaches this statistic.
_LEAST_CHI = 25


@lru_cache(maxsize=500_000)
def _marks_of_word(word: str) -> tuple[str, ...]:
    return (word, *(word[:k] + "*" for k in _BEGINNINGS if len(word) > k))


def marks(words: set[str]) -> set[str]:
    """The marks of a text's words: each word itself and its beginnings."""
    return {mark for word in words for mark in _marks_of_word(word)}


def words_in(text: str | None) -> set[str]:
    """The distinct runs of letters in a text, in lower case."""
    return set(_WORD.findall(text.lower())) if text else set()


def counterfactuals(words: set[str]) -> list[set[str]]:
    """The words of a text with all names of groups swapped, and with all made neutral; none if it names no group."""
    if words.isdisjoint(_SWAPS):
        return []
    return [{_SWAPS.get(w, w) for w in words}, {_NEUTRAL if w in _SWAPS else w for w in words}]


@dataclass(frozen=True)
class LinearScorer:
    """The weight of each mark that counts, and the score in log-odds of a text without any."""

    weights: dict[str, float]
    base: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        """The probability of label 1 for each whole text."""
        weights, cache = self.weights, {}

        def telling(word: str) -> tuple[str, ...]:
            found = tuple(mark for mark in _marks_of_word(word) if mark in weights)
            cache[word] = found
            return found

        odds = np.empty(len(texts))
        for k, text in enumerate(texts):
            hits: set[str] = set()
            for word in words_in(text):
                found = cache.get(word)
                hits.update(telling(word) if found is None else found)
            odds[k] = self.base + sum(weights[mark] for mark in sorted(hits))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _mark_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["mark", "toxic", "clean"]
    found = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            found[int(label)].update(marks(words_in(text)))
        if len(found[0]) + len(found[1]) > 2_000_000:
            yield _counts(found, names)
            found = Counter(), Counter()
    yield _counts(found, names)


def _counts(found: tuple[Counter, Counter], names: list[str]) -> pa.RecordBatch:
    keys = list(found[0] | found[1])
    columns = [pa.array(keys, pa.string()), *(pa.array([one[k] for k in keys], pa.int64()) for one in (found[1], found[0]))]
    return pa.RecordBatch.from_arrays(columns, names=names)


def _telling_marks(rows: DataFrame, toxic: int, clean: int, most: int) -> list[str]:
    """The marks whose presence depends most on the label, by the chi-square statistic; at most ``most``."""
    n = toxic + clean
    seen, missed = "(toxic + clean)", f"({n} - toxic - clean)"
    chi = f"{n}D * power(toxic * {float(clean)} - clean * {float(toxic)}, 2) / ({float(toxic)} * {float(clean)} * {seen} * greatest({missed}, 1))"
    counts = rows.mapInArrow(_mark_counts, "mark string, toxic long, clean long").groupBy("mark").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    best = counts.where("toxic + clean >= 3").withColumn("chi", F.expr(chi)).where(f"chi >= {_LEAST_CHI}").orderBy(F.desc("chi"), "mark").limit(most)
    return sorted(row.mark for row in best.select("mark").collect())


def _training_rows(place: dict[str, int], penalty: float):
    """Vectors over the telling marks, the first entry being the constant; differences to counterfactuals have none."""
    size = len(place) + 1

    def vector(words: set[str]) -> np.ndarray:
        out = np.zeros(size)
        out[[place[m] for m in marks(words) if m in place]] = 1.0
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                rows, labels, weights = [], [], []
                for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
                    words = words_in(text)
                    own = vector(words)
                    for other in counterfactuals(words):
                        change = own - vector(other)
                        if change.any():
                            rows += [change, change]
                            labels += [0.0, 1.0]
                            weights += [penalty, penalty]
                    own[0] = 1.0
                    rows.append(own)
                    labels.append(label)
                    weights.append(1.0)
                yield pa.RecordBatch.from_pydict({"x": pa.array(rows, pa.list_(pa.float64())), "label": labels, "weight": weights})

    return run


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most_rows: int = 20_000, most_marks: int = 1000, penalty: float = 10.0) -> LinearScorer:
    """Learn from the documents that ``labels`` (id_col, label_col 0 or 1) names.

    At most ``most_rows`` labels are used, chosen by a hash of the id; this bounds the cost of the fit, whatever the number
    of labels. ``penalty`` weighs a score change against a wrong label; 0 gives the plain classifier. Rows with a null or
    other label, and labels without a document, are ignored. With labels of one kind only, or with none, every text
    gets one score: the share of 1 among them, drawn a little towards one half.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where("label in (0, 1) and id is not null")
    chosen = known.orderBy(F.xxhash64("id"), "id", "label").limit(most_rows)
    rows = staged(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("text", "label"), "labelled-texts")
    n, toxic = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    toxic = int(toxic)
    found = _telling_marks(rows, toxic, n - toxic, most_marks) if 0 < toxic < n else []
    if not found:
        return LinearScorer({}, float(np.log((toxic + 1) / (n - toxic + 1))))
    vectors = rows.mapInArrow(_training_rows({mark: k for k, mark in enumerate(found, 1)}, penalty), "x array<double>, label double, weight double")
    # Spark gives no weight to a column that never varies. An empty row varies the constant; whatever the weights, its loss is the same.
    empty = rows.sparkSession.createDataFrame([([0.0] * (len(found) + 1), 0.0, float(n))], vectors.schema)
    vectors = staged(vectors.union(empty), "training-rows").select(array_to_vector("x").alias("features"), "label", "weight")
    model = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-4, weightCol="weight", maxIter=60).fit(vectors)
    weights = model.coefficients.toArray()
    return LinearScorer(dict(zip(found, weights[1:].tolist())), float(weights[0]))


def score_of_text(model: LinearScorer):
    """A column function: the score (0 to 1) of a column of texts. A null or empty text gets that of a text without marks."""

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(model.scores(text))

    return score
