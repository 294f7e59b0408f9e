"""Quality scores of texts from gradient-boosted trees over document statistics.

The statistics are computed once per text and stored as a narrow table. Spark's
histogram-based boosting fits the trees on the labelled rows; the trees are then
flattened into arrays of equal length, and each batch of documents walks through all of
them level by level with numpy indexing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm.staging import scratch_path, staged

STATISTICS = (
    "log_bytes", "log_words", "word_length", "distinct_words", "upper", "digits", "symbols", "bars",
    "exclamations", "stops", "other_marks", "lines_per_word", "repeated_lines", "non_ascii", "longest_word", "edge_marks",
)
_CLASS = np.zeros(256, np.int64)
for _k, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>", b"|", b"!", b".,", b"\"'()/:;=?@[\\]^_`{}~+-"), 1):
    _CLASS[list(_chars)] = _k
_CLASS[ord("a") : ord("z") + 1] = 8
_CLASS[128:] = 9


def statistics(text: str | None) -> list[float]:
    """The values named by ``STATISTICS`` for the whole text; all are 0 for an empty one."""
    if not text or text.isspace():
        return [0.0] * len(STATISTICS)
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    kinds = np.bincount(_CLASS, weights=np.bincount(np.frombuffer(raw, np.uint8), minlength=256), minlength=10)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n, size = len(words), len(raw)
    letters = max(1.0, kinds[1] + kinds[8] + kinds[9])
    return [
        float(np.log1p(size)), float(np.log1p(n)), size / n, len(set(words)) / n, kinds[1] / letters,
        *(kinds[k] / size for k in (2, 3, 4, 5, 6, 7)), len(lines) / n, 1 - len(set(lines)) / max(1, len(lines)),
        kinds[9] / size, float(np.log1p(max(map(len, words)))), sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / n,
    ]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([statistics(t.as_py()) for t in batch.column("text")], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), found], names=["id", "stats"])


@dataclass(frozen=True)
class FlatTrees:
    """All trees of a model as (tree, node) arrays; a leaf points at itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    weight: np.ndarray
    depth: int

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        tree = np.arange(len(self.weight))
        at = np.zeros((len(x), len(tree)), np.int64)
        for _ in range(self.depth):
            below = np.take_along_axis(x, self.feature[tree, at], 1) <= self.threshold[tree, at]
            at = np.where(below, self.left[tree, at], self.right[tree, at])
        return 1 / (1 + np.exp(-2 * self.value[tree, at] @ self.weight))


def flatten(spark: SparkSession, model, depth: int) -> FlatTrees:
    """Read the trees of a fitted boosting model into arrays, from its saved form. The
    number of nodes follows from the number and depth of the trees alone."""
    path = scratch_path(spark, "trees")
    model.write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").select(
        "treeID", "id", "prediction", "leftChild", "rightChild", "split.featureIndex",
        F.get(F.col("split.leftCategoriesOrThreshold"), F.lit(0)).alias("threshold"),
    ).toPandas()
    shape = (len(model.treeWeights), int(nodes["id"].max()) + 1)
    at = (nodes["treeID"].to_numpy(), nodes["id"].to_numpy())
    leaf = nodes["leftChild"] < 0

    def filled(values, kind) -> np.ndarray:
        out = np.zeros(shape, kind)
        out[at] = values
        return out

    return FlatTrees(
        filled(nodes["featureIndex"].clip(lower=0), np.int64),
        filled(nodes["threshold"].fillna(0), np.float64),
        filled(nodes["leftChild"].where(~leaf, nodes["id"]), np.int64),
        filled(nodes["rightChild"].where(~leaf, nodes["id"]), np.int64),
        filled(nodes["prediction"], np.float64),
        np.array(model.treeWeights),
        depth,
    )


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A stored table (id, stats) with the statistics of every text."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return staged(docs.mapInArrow(_measured, f"id {kind}, stats array<double>"), "statistics")


def fit(stats: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", trees: int = 20, depth: int = 4) -> FlatTrees:
    """Fit boosted trees on the rows of ``labels`` (id_col, label_col 0 or 1).

    Rows with a null or other label and labels without a document are ignored. With labels
    of one kind only, or with none, every text gets one score: the share of 1 among them, drawn
    a little towards one half.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where("label in (0, 1)")
    rows = stats.join(known, "id").select(array_to_vector("stats").alias("features"), "label")
    n, good = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < good < n:
        model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, maxBins=64, minInstancesPerNode=5, seed=1).fit(rows)
        return flatten(stats.sparkSession, model, depth)
    one, half_odds = np.zeros((1, 1)), np.log((good + 1) / (n - good + 1)) / 2
    return FlatTrees(one.astype(int), one, one.astype(int), one.astype(int), one + half_odds, np.ones(1), 0)


def score_of_statistics(model: FlatTrees):
    """A column function: the score (0 to 1) of a column of statistics."""

    @F.pandas_udf("double")
    def score(stats: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array(stats.tolist(), np.float64).reshape(len(stats), len(STATISTICS))))

    return score


def score_of_text(model: FlatTrees):
    """A column function: the score (0 to 1) of a column of texts."""

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([statistics(t) for t in text]).reshape(len(text), len(STATISTICS))))

    return score
