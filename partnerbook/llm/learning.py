"""What the trained text classifiers share: labelled samples, hashed features, word caches."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> pd.DataFrame:
    """Up to ``rows`` labelled texts as a pandas frame (text, label), always the same ones.

    Rows are chosen by a hash of their id. Rows without an id or label are left out, a
    null text is empty. This bounds what one process trains on; scoring covers all rows.
    """
    marked = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id")
    sample = found.toPandas().sort_values(["doc_id", "text"])
    return sample[["text", "label"]].reset_index(drop=True)


def bucket(feature: str) -> int:
    """The weight that a feature shares with others of the same hash."""
    return zlib.crc32(feature.encode("utf-8", "replace")) % BUCKETS


class WordCache(dict):
    """Remembers a function of single words, for up to ``most`` words at a time."""

    def __init__(self, compute: Callable[[str], float], most: int = 400_000) -> None:
        self.compute, self.most = compute, most

    def __missing__(self, word: str) -> float:
        if len(self) >= self.most:
            self.clear()
        self[word] = value = self.compute(word)
        return value

    def values_of(self, words: list[str]) -> np.ndarray:
        """The value of each word, in order."""
        return np.fromiter(map(self.__getitem__, words), np.float64, len(words))


def sigmoid(x: np.ndarray | float) -> np.ndarray:
    """The logistic function, safe for large arguments."""
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def logistic_fit(features: np.ndarray, label: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the last one the intercept, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    ridge = np.diag([penalty] * features.shape[1] + [1e-3])
    for _ in range(25):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - label) + ridge @ weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge
        weights -= np.linalg.solve(curve, slope)
    return weights


def score_columns(score: Column) -> list[Column]:
    """A score and the label that it predicts."""
    return [score.alias("score"), (score >= 0.5).cast("int").alias("predicted")]


def distinct_buckets(features: Iterable[str]) -> list[int]:
    """Buckets of the features, each once."""
    return list({bucket(feature) for feature in features})
