"""Document quality from supervised subword embeddings.

A word's vector is the mean of learned vectors for the word and for its character
n-grams, found by hash; a document's vector is the mean over its words; a softmax layer
turns it into the chance of good quality. Everything is trained by stochastic gradient
descent in numpy on a bounded sample. Since the layer is linear in the document's
vector, a word's share of the outcome can be worked out once and looked up afterwards.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerbook.llm.learning import BUCKETS, WordCache, distinct_buckets, labelled_sample, sigmoid

SAMPLE_ROWS = 6000
DIMENSIONS = 12
EPOCHS = 12
RATE = 0.5


def subwords(word: str) -> list[int]:
    """Buckets of a word and of its character n-grams of 3 and 4, its ends marked."""
    marked = f"<{word}>"
    grams = [marked[i : i + n] for n in (3, 4) for i in range(len(marked) - n + 1)]
    return distinct_buckets([marked, *grams])


class QualityModel:
    """Vectors of all buckets and a two-class softmax layer over their mean."""

    def __init__(self, seed: int = 5) -> None:
        draw = np.random.default_rng(seed)
        self.vectors = draw.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
        self.layer = np.zeros((DIMENSIONS, 2), np.float32)
        self.bias = np.zeros(2, np.float32)

    def fit(self, texts: list[str], labels: np.ndarray, seed: int = 6) -> QualityModel:
        """Train on one document at a time, in a new order in every epoch."""
        examples = [self._example(text) for text in texts]
        draw = np.random.default_rng(seed)
        steps = EPOCHS * max(1, len(examples))
        for step, i in enumerate(np.concatenate([draw.permutation(len(examples)) for _ in range(EPOCHS)])):
            buckets, shares = examples[i]
            rate = RATE * (1 - step / steps)
            mean = shares @ self.vectors[buckets]
            odds = np.exp(mean @ self.layer + self.bias)
            error = odds / odds.sum()
            error[int(labels[i])] -= 1
            back = self.layer @ error
            self.layer -= rate * np.outer(mean, error)
            self.bias -= rate * 0.1 * error
            # Shares are small in long texts; scaling by the largest keeps steps alike.
            self.vectors[buckets] -= np.outer(rate * shares / max(shares.max(initial=0), 1e-9), back)
        return self

    @staticmethod
    def _example(text: str) -> tuple[np.ndarray, np.ndarray]:
        words = text.split()
        weights: dict[int, float] = {}
        for word, count in Counter(words).items():
            parts = subwords(word)
            for part in parts:
                weights[part] = weights.get(part, 0.0) + count / (len(parts) * len(words))
        return np.array(list(weights), np.int64), np.array(list(weights.values()), np.float32)

    def scorer(self) -> Column:
        """A function of a text column: the chance of good quality."""
        effect = (self.vectors @ (self.layer[:, 1] - self.layer[:, 0])).astype(np.float32)
        offset = float(self.bias[1] - self.bias[0])

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            effects = effect.tolist()

            def word_effect(word: str) -> float:
                parts = subwords(word)
                return sum(map(effects.__getitem__, parts)) / len(parts)

            cache = WordCache(word_effect)
            for batch in batches:
                means = [
                    sum(map(cache.__getitem__, words)) / len(words) if (words := text.split()) else 0.0
                    for text in batch
                ]
                yield pd.Series(sigmoid(np.array(means, np.float64) + offset))

        return scored


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn ``labels.quality`` (0 or 1) from at most ``sample_rows`` labelled documents.

    With no labelled rows the model is indifferent and scores every text 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", sample_rows)
    return QualityModel().fit(sample["text"].tolist(), sample["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``: the chance that its text is good, from the whole text.

    Empty and null texts get the score of the layer's bias alone. A column named
    ``score`` is replaced; nothing but ``text`` is used.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("score", model.scorer()(text))
