"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents carry labels, so token labels are derived first: a token of a toxic
document is toxic if its word, or the beginning of its word, is clearly more frequent in
toxic documents than in others. A two-state chain then learns how words and their
neighbours' states decide a token's state. Forward and backward messages give each
token's chance of being toxic; how many such tokens a document has, in number and in
proportion, gives its score.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerbook.llm.learning import (
    BUCKETS,
    WordCache,
    distinct_buckets,
    labelled_sample,
    logistic_fit,
    sigmoid,
)

SAMPLE_ROWS = 8000
WORD = re.compile(r"\w+")
#: A feature marks toxic tokens if it is surely this many times as frequent in toxic documents.
CLEAR_RATIO = 4.0
EPOCHS = 30
RATE = 0.5
#: Tokens that training works on at a time, which bounds its memory.
PORTION_TOKENS = 400_000


def word_buckets(word: str) -> list[int]:
    """Buckets of a lower-case word and of its beginnings of 3 to 7 characters."""
    return distinct_buckets([f"<{word}>", *(f"<{word[:n]}" for n in range(3, 8) if n <= len(word))])


def tokens(text: str) -> list[str]:
    """Runs of letters and digits, in lower case."""
    return WORD.findall(text.lower())


def _portions(lengths: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Consecutive documents of about ``PORTION_TOKENS`` tokens together, and their tokens."""
    ends = np.cumsum(lengths)
    first = start = 0
    while first < len(lengths):
        last = max(first + 1, int(np.searchsorted(ends, start + PORTION_TOKENS, "right")))
        yield slice(first, last), slice(start, int(ends[last - 1]))
        first, start = last, int(ends[last - 1])


class Batch:
    """Token sequences laid end to end, longest first, so that steps run over all at once."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.order = np.argsort(-lengths, kind="stable")
        self.lengths = lengths[self.order]
        self.starts = (np.cumsum(lengths) - lengths)[self.order]

    def steps(self, backward: bool = False) -> Iterator[np.ndarray]:
        """For each position, the indices of the tokens there; counted from the end if backward."""
        origin = self.starts + self.lengths - 1 if backward else self.starts
        active = len(self.lengths)
        for step in range(int(self.lengths.max(initial=0))):
            while self.lengths[active - 1] <= step:
                active -= 1
            yield origin[:active] - step if backward else origin[:active] + step


class Chain:
    """Two states, 0 and 1; ``moves[i, j]`` is the log weight of state j after i."""

    def __init__(self) -> None:
        self.moves = np.zeros((2, 2))
        self.first = 0.0

    def messages(self, evidence: np.ndarray, batch: Batch) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of state 1 from the tokens up to each one, and from those after it."""
        m = self.moves
        ahead, behind = np.empty_like(evidence), np.zeros_like(evidence)
        last = None
        for at in batch.steps():
            if last is None:
                ahead[at] = evidence[at] + self.first
            else:
                z = ahead[last[: len(at)]]
                ahead[at] = evidence[at] + (
                    np.logaddexp(m[0, 1], m[1, 1] + z) - np.logaddexp(m[0, 0], m[1, 0] + z)
                )
            last = at
        last = None
        for at in batch.steps(backward=True):
            if last is not None:
                later = last[: len(at)]
                v = behind[later] + evidence[later]
                behind[at] = np.logaddexp(m[1, 0], m[1, 1] + v) - np.logaddexp(m[0, 0], m[0, 1] + v)
            last = at
        return ahead, behind


class ToxicityModel:
    """Weights of word features, the chain, and the map from tokens to a document's score."""

    def __init__(self) -> None:
        self.weights = np.zeros(BUCKETS)
        self.offset = -4.0
        self.chain = Chain()
        self.document = np.zeros(4)

    def fit(self, texts: list[str], labels: np.ndarray) -> ToxicityModel:
        """Derive token labels, train the chain on them, then the document score."""
        ids: dict[str, int] = {}
        docs = [np.array([ids.setdefault(w, len(ids)) for w in tokens(text)], np.int32) for text in texts]
        if not ids:
            return self
        words, lengths = np.concatenate(docs), np.array([len(doc) for doc in docs])
        buckets, sizes = array("i"), array("i")
        for word in ids:
            parts = word_buckets(word)
            buckets.extend(parts)
            sizes.append(len(parts))
        feature, owner = np.array(buckets), np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        telling = self._telling(words, np.repeat(labels.astype(np.float32), lengths), feature, owner)
        truth = telling[words] & np.repeat(labels == 1, lengths)
        self._train_chain(words, truth, feature, owner, lengths)
        effect = np.bincount(owner, self.weights[feature]) + self.offset
        summaries = [self._summary(effect[words[at]], lengths[of]) for of, at in _portions(lengths)]
        self.document = logistic_fit(np.concatenate(summaries), labels)
        return self

    @staticmethod
    def _telling(words, toxic_token, feature, owner) -> np.ndarray:
        """Which words have a feature that is clearly more frequent in toxic documents."""
        n_words = owner.max() + 1
        toxic = np.bincount(words, toxic_token, n_words)
        clean = np.bincount(words, 1 - toxic_token, n_words)
        in_toxic = np.bincount(feature, toxic[owner], BUCKETS) + 0.5
        in_clean = np.bincount(feature, clean[owner], BUCKETS) + 0.5
        ratio = np.log(in_toxic / in_clean) - np.log((toxic.sum() + 1) / (clean.sum() + 1))
        surely = ratio - 2 * np.sqrt(1 / in_toxic + 1 / in_clean) > np.log(CLEAR_RATIO)
        return np.bincount(owner, surely[feature], n_words) > 0

    def _train_chain(self, words, truth, feature, owner, lengths) -> None:
        """Gradient ascent on the likelihood of the token labels, with a step size per weight."""
        n_words = owner.max() + 1
        moved, squares = np.zeros((2, 2)), np.full(BUCKETS, 1e-6)
        for _ in range(EPOCHS):
            effect = np.bincount(owner, self.weights[feature], n_words) + self.offset
            errors, gap, n_pairs = np.zeros(n_words), np.zeros((2, 2)), 0
            for of, at in _portions(lengths):
                error, more, pairs = self._errors(effect[words[at]], truth[at], lengths[of])
                errors += np.bincount(words[at], error, n_words)
                gap, n_pairs = gap + more, n_pairs + pairs
            slope = np.bincount(feature, errors[owner], BUCKETS) - 0.01 * self.weights
            squares += slope**2
            self.weights += RATE * slope / np.sqrt(squares)
            gap = gap / max(1, n_pairs) - 1e-4 * self.chain.moves
            moved += gap**2
            self.chain.moves += 0.2 * gap / np.sqrt(moved + 1e-12)

    def _errors(self, evidence, truth, lengths) -> tuple[np.ndarray, np.ndarray, int]:
        """What the token labels have beyond what the chain expects: per token, and per pair of states."""
        ahead, behind = self.chain.messages(evidence, Batch(lengths))
        follows = np.ones(len(truth), bool)
        starts = np.cumsum(lengths) - lengths
        follows[starts[lengths > 0]] = False
        second = np.flatnonzero(follows)
        seen = np.bincount(2 * truth[second - 1] + truth[second], minlength=4)
        z, v = ahead[second - 1], (behind + evidence)[second]
        pairs = np.stack([np.zeros_like(z), v, z, z + v]) + self.chain.moves.reshape(4, 1)
        pairs = np.exp(pairs - pairs.max(axis=0))
        expected = (pairs / pairs.sum(axis=0)).sum(axis=1)
        return truth - sigmoid(ahead + behind), (seen - expected).reshape(2, 2), len(second)

    def _summary(self, evidence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Per document: its toxic tokens expected, in number and per thousand, and the surest one."""
        chance = self.chances(evidence, lengths)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        expected = np.bincount(owner, chance, len(lengths))
        surest = np.zeros(len(lengths))
        np.maximum.at(surest, owner, chance)
        share = 1000 * expected / np.maximum(lengths, 1)
        return np.column_stack([np.log1p(expected), np.log1p(share), surest])

    def chances(self, evidence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each token's chance of being toxic, given its whole document."""
        ahead, behind = self.chain.messages(evidence, Batch(lengths))
        return sigmoid(ahead + behind)

    def scorer(self) -> Column:
        """A function of a text column: (score, starts, ends of toxic tokens in characters)."""
        weights = self.weights.astype(np.float32)

        @F.pandas_udf("score double, starts array<int>, ends array<int>")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            weight = weights.tolist()
            cache = WordCache(lambda w: sum(map(weight.__getitem__, word_buckets(w))) + self.offset)
            for batch in batches:
                docs = [tokens(text) for text in batch]
                lengths = np.array([len(doc) for doc in docs], np.int64)
                evidence = np.concatenate([cache.values_of(doc) for doc in docs] or [np.empty(0)])
                del docs
                summary = self._summary(evidence, lengths)
                toxic = self.chances(evidence, lengths) >= 0.5
                ends = np.cumsum(lengths)
                spans = [
                    _spans(text, toxic[end - n : end]) for text, n, end in zip(batch, lengths, ends)
                ]
                yield pd.DataFrame(
                    {
                        "score": sigmoid(summary @ self.document[:-1] + self.document[-1]),
                        "starts": [s for s, _ in spans],
                        "ends": [e for _, e in spans],
                    }
                )

        return scored


def _spans(text: str, toxic: np.ndarray) -> tuple[list[int], list[int]]:
    """Character offsets of the toxic tokens of a text; neighbours form one span."""
    starts: list[int] = []
    ends: list[int] = []
    if toxic.any():
        before = False
        for match, marked in zip(WORD.finditer(text.lower()), toxic):
            if marked and before:
                ends[-1] = match.end()
            elif marked:
                starts.append(match.start())
                ends.append(match.end())
            before = marked
    return starts, ends


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn ``labels.toxic`` (0 or 1) from at most ``sample_rows`` labelled documents.

    With no labelled rows or words the model knows nothing and scores every text 0.5.
    """
    sample = labelled_sample(docs, labels, "toxic", sample_rows)
    return ToxicityModel().fit(sample["text"].tolist(), sample["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``spans`` of toxic words, from the whole text.

    ``spans`` holds character offsets (start, end) into the text. Empty and null texts
    have no spans and the score of a text without toxic words. Columns with these names
    are replaced; nothing but ``text`` is used.
    """
    tagged = docs.withColumn("spans", model.scorer()(F.coalesce("text", F.lit(""))))
    return tagged.withColumn("score", F.col("spans")["score"]).withColumn(
        "spans",
        F.zip_with(F.col("spans")["starts"], F.col("spans")["ends"], lambda s, e: F.struct(s.alias("start"), e.alias("end"))),
    )
