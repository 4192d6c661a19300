"""Hard negatives: vectors with another label that score almost as high as a positive.

Scores are inner products. Anchors in blocks meet all vectors in stripes. A stripe is kept
in buckets of similar length, each with its unit vectors sorted by every coordinate. How
high a vector must score gives the least angle to the anchor, and with it a range for each
coordinate. The ranges of the anchor's largest coordinates are looked up and intersected;
only what lies in all of them is scored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from partnerbook.llm.components import stored

#: Coordinates of an anchor whose ranges are intersected.
FOCUS = 4
BUCKET_ROWS = 2048
STRIPE_ROWS = 32768
#: Small tables are cut into as many stripes as this, to keep several tasks busy.
LEAST_STRIPES = 16
BLOCK_ANCHORS = 1024
_SLACK = 1e-9


@dataclass(frozen=True)
class Mining:
    """How many positives and negatives to return, and how high negatives may score.

    Components are multiplied by ``scale`` and rounded down first, so that scores are
    whole numbers. Negatives score from ``least`` to ``most`` percent of the positive.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 10
    least: int = 30
    most: int = 90


class Bucket:
    """Vectors of similar length with a sorted list of each coordinate of their unit vectors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths.max()
        self.unit = vectors / np.maximum(lengths, _SLACK)[:, None]
        self.order = self.unit.argsort(axis=0)
        self.sorted = np.take_along_axis(self.unit, self.order, axis=0).T.copy()

    def feasible(self, unit: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray:
        """The rows whose focus coordinates allow this cosine with ``unit``, or more."""
        if cosine <= -1:
            return np.arange(len(self.ids))
        own = unit[focus]
        spread = math.sqrt(max(1 - cosine * cosine, 0)) * np.sqrt(np.maximum(1 - own * own, 0)) + _SLACK
        low = np.where(own < -cosine, -1, own * cosine - spread) - _SLACK
        high = np.where(own > cosine, 1, own * cosine + spread) + _SLACK
        spans = [np.searchsorted(self.sorted[f], (a, b)) for f, a, b in zip(focus, low, high)]
        least = min(range(len(focus)), key=lambda i: spans[i][1] - spans[i][0])
        rows = self.order[spans[least][0] : spans[least][1], focus[least]]
        for i, f in enumerate(focus):
            if i != least and spans[i][1] - spans[i][0] < len(self.ids):
                value = self.unit[rows, f]
                rows = rows[(value >= low[i]) & (value <= high[i])]
        return rows


def _buckets(rows: pd.DataFrame) -> list[Bucket]:
    """Buckets from the longest vectors to the shortest."""
    vectors = np.stack(rows["vector"])
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    parts = [order[i : i + BUCKET_ROWS] for i in range(0, len(order), BUCKET_ROWS)]
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    return [Bucket(ids[p], labels[p], vectors[p], lengths[p]) for p in parts]


def best_partners(anchors: pd.DataFrame, rows: pd.DataFrame, keep: int, same_label: bool) -> pd.DataFrame:
    """The ``keep`` best rows for each anchor and band of scores: (anchor_id, band, other_id, score).

    ``anchors`` have arrays ``least`` and ``most``, the lowest and highest score of each band.
    """
    buckets, found = _buckets(rows), []
    for anchor in anchors.itertuples():
        vector = np.asarray(anchor.vector)
        length = math.sqrt(vector @ vector)
        unit = vector / max(length, _SLACK)
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        floors = np.array(anchor.least, float)
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(floors)
        for bucket in buckets:
            needed, reach = floors.min(), length * bucket.longest
            if needed > reach * (1 + _SLACK):
                break
            others = bucket.feasible(unit, focus, needed / reach if needed > 0 else -1)
            others = others[((bucket.labels[others] == anchor.label) == same_label) & (bucket.ids[others] != anchor.vec_id)]
            scores = bucket.vectors[others] @ vector
            for band, most in enumerate(anchor.most):
                fits = (scores >= floors[band]) & (scores <= most)
                if not fits.any():
                    continue
                ids = np.concatenate([best[band][0], bucket.ids[others[fits]]])
                values = np.concatenate([best[band][1], scores[fits]])
                first = np.lexsort((ids, -values))[:keep]
                best[band] = ids[first], values[first]
                if len(first) == keep:
                    floors[band] = values[first[-1]]
        found += [(anchor.vec_id, band, i, s) for band, (ids, values) in enumerate(best) for i, s in zip(ids, values)]
    return pd.DataFrame(found, columns=["anchor_id", "band", "other_id", "score"]).astype("int64")


def _search(anchors: DataFrame, rows: DataFrame, blocks: int, stripes: int, keep: int, same_label: bool) -> DataFrame:
    """The ``keep`` best partners of each anchor and band among all rows, with their ``rank``."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("stripe", every(stripes))
    # New names for the columns: both sides come from the same rows.
    left, right = left.toDF(*left.columns), rows.withColumn("block", every(blocks))

    def meet(block: pd.DataFrame, stripe: pd.DataFrame) -> pd.DataFrame:
        if block.empty or stripe.empty:
            return pd.DataFrame(columns=["anchor_id", "band", "other_id", "score"], dtype="int64")
        return best_partners(block, stripe, keep, same_label)

    cells = left.groupBy("block", "stripe").cogroup(right.groupBy("block", "stripe"))
    met = cells.applyInPandas(meet, "anchor_id long, band long, other_id long, score long")
    order = W.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "other_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(vectors: DataFrame, is_anchor: Column, mining: Mining = Mining()) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` picks the
    anchors. An anchor's positives are the best-scoring other rows of its label; each gets
    the best-scoring rows of other labels within the asked share of its score. Of equal
    scores the smaller id comes first. All rows are searched.

    Rows without id, label or vector, or with a component that is null or not finite,
    take no part. Repeated rows count once; anchors that share an id are one anchor with
    the partners of all. Shorter vectors are filled up with zeros. Scores are exact below
    2^53. Anchors without positives or fitting negatives have no rows.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * mining.scale).cast("double"))
    rows = vectors.where(whole & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    rows = rows.select("vec_id", "label", scaled.alias("vector"), is_anchor.alias("anchor")).distinct()
    n, n_anchors, width = rows.agg(F.count("*"), F.count_if(F.col("anchor")), F.max(F.size("vector"))).first()
    blocks, stripes = max(1, math.ceil(n_anchors / BLOCK_ANCHORS)), max(LEAST_STRIPES, math.ceil(n / STRIPE_ROWS))
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width or 0) - F.size("vector")))
    stripe = F.pmod(F.xxhash64("vec_id", "label", "vector"), F.lit(stripes)).cast("int")
    rows = stored(rows.select("vec_id", "label", filled.alias("vector"), "anchor", stripe.alias("stripe")), "vectors")
    anchors, rows = rows.where("anchor").select("vec_id", "label", "vector"), rows.drop("anchor")

    anything = {"least": F.array(F.lit(-math.inf)), "most": F.array(F.lit(math.inf))}
    positives = stored(_search(anchors.withColumns(anything), rows, blocks, stripes, mining.positives, True), "positives")
    bands = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("bands"))
    limits = {
        "least": F.transform("bands", lambda b: F.ceil(b["score"] * mining.least / 100).cast("double")),
        "most": F.transform("bands", lambda b: F.floor(b["score"] * mining.most / 100).cast("double")),
    }
    asking = anchors.join(bands.withColumns(limits).drop("bands"), "vec_id")
    negatives = _search(asking, rows, blocks, stripes, mining.negatives, False)
    positives = positives.select(
        "anchor_id", (F.col("rank") - 1).cast("long").alias("band"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return negatives.join(positives, ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
