"""Text quality classifier: naive Bayes support vectors over n-gram indicators.

A text's features say which n-grams it has, not how often. Each is scaled by
the log ratio of its frequencies in good and poor texts (the naive Bayes part),
and a linear model with hinge loss is fitted to the scaled features by dual
coordinate descent.

N-grams are runs of 1 to 4 bytes, hashed to a fixed number of buckets, and word
n-grams that say one word 2, 3 or 4 times in a row, in buckets of their own.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.common import stored

BUCKETS = 1 << 18
SAMPLE_ROWS = 8000  # labelled texts the model is fitted to, at most
SAMPLE_FEATURES = 40_000_000  # features that these texts have together, at most: about 0.5 GB while the model is fitted
RUNS = (1, 2, 3)
PIECE = 1 << 20  # bytes handled at a time, whatever the length of a text


@dataclass
class QualityModel:
    """Per bucket the weight of its indicator and the square of its scale, and the constant term."""

    weights: np.ndarray
    squares: np.ndarray
    constant: float

    def margin(self, features: np.ndarray) -> float:
        length = float(np.sqrt(self.squares[features].sum())) or 1.0
        return float(self.weights[features].sum()) / length + self.constant


def features(text: str | None) -> np.ndarray:
    """Sorted buckets of the n-grams that a text has."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    seen = np.zeros(BUCKETS + len(RUNS), bool)
    for start in range(0, len(data), PIECE):
        part = data[start : start + PIECE + 3].astype(np.uint32)
        gram = np.zeros(len(part), np.uint32)
        for n in range(1, 5):
            if len(part) < n:
                break
            gram = (gram[: len(part) - n + 1] << np.uint32(8)) | part[n - 1 :]
            seen[((gram + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(14)] = True
    words = (text or "").split()
    same = bytes(map(eq, words, words[1:]))
    for i, run in enumerate(RUNS):
        seen[BUCKETS + i] = b"\1" * run in same
    return np.flatnonzero(seen).astype(np.int32)


def fit(rows: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0, cost: float = 1.0, epochs: int = 20) -> QualityModel:
    """Fit the model to feature lists and 0/1 labels.

    Classes weigh the same in total. With one class or no rows, the model
    gives every text the same verdict: that class, or good.
    """
    good = labels == 1
    if not len(rows) or good.all() or not good.any():
        empty = np.zeros(BUCKETS + len(RUNS))
        return QualityModel(empty, empty, 1.0 if good.all() else -1.0)
    counts = [np.bincount(np.concatenate([r for r, g in zip(rows, good, strict=True) if g == side]), minlength=BUCKETS + len(RUNS)) for side in (True, False)]
    p, q = ((c + smoothing) / (n + 2 * smoothing) for c, n in zip(counts, (good.sum(), (~good).sum()), strict=True))
    ratio = np.log(p / q)
    ratio[counts[0] + counts[1] < 2] = 0  # seen in one text only: says nothing about others

    values = [(v := ratio[r]) / (np.linalg.norm(v) or 1.0) for r in rows]
    sign = np.where(good, 1.0, -1.0)
    most = cost * len(rows) / (2 * np.where(good, good.sum(), (~good).sum()))
    weights, constant, dual = np.zeros(BUCKETS + len(RUNS)), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slack = 1 - sign[i] * (weights[rows[i]] @ values[i] + constant)
            new = min(max(dual[i] + slack / 2, 0.0), most[i])  # a row's squared length is 2: its features and the constant
            if new != dual[i]:
                step = sign[i] * (new - dual[i])
                weights[rows[i]] += step * values[i]
                constant += step
                dual[i] = new
    return QualityModel(weights * ratio, ratio**2, constant)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, sample_features: int = SAMPLE_FEATURES) -> QualityModel:
    """Fit the model to documents (doc_id, text) with a quality label (doc_id, quality).

    At most ``sample_rows`` labels are used, chosen by a hash of doc_id, so
    their ids can be broadcast. Of documents with the same id and label, one
    counts. If the texts have more than ``sample_features`` features together,
    those with the fewest are used, as many as fit. So the features fit the
    driver, however long the texts are.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)

    @F.pandas_udf("array<int>")
    def extract(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts])

    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "quality", extract("text").alias("features"))
    found = stored(found.groupBy("doc_id", "quality").agg(F.min("features").alias("features")), "quality-sample")
    smallest = Window.orderBy("size", "doc_id", "quality").rowsBetween(Window.unboundedPreceding, 0)
    sizes = found.select("doc_id", "quality", F.size("features").cast("bigint").alias("size"))
    fitting = sizes.withColumn("total", F.sum("size").over(smallest)).where(F.col("total") <= sample_features)
    rows = found.join(F.broadcast(fitting.select("doc_id", "quality")), ["doc_id", "quality"]).select("features", "quality").toArrow()
    lists = rows["features"].combine_chunks()
    split = np.split(lists.values.to_numpy(), lists.offsets.to_numpy()[1:-1]) if len(lists) else []
    return fit(split, rows["quality"].to_numpy())


def quality_udf(model: QualityModel):
    """Column function: text to a score from 0 (poor) to 1 (good); 0.5 is the model's border.

    A null or empty text has no features and gets the score of the constant term.
    """
    weights, squares = model.weights.astype(np.float32), model.squares.astype(np.float32)
    small = QualityModel(weights, squares, model.constant)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        margins = np.array([small.margin(features(t)) for t in texts], dtype=float)
        return pd.Series(1 / (1 + np.exp(-2 * margins.clip(-50, 50))))

    return score
