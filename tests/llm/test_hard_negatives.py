"""Hard negatives against a comparison of each anchor with all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from partnerbook.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def _expected(rows: list[tuple]) -> list[tuple]:
    whole = {i: (np.floor(256 * np.array(v, np.float32).astype(float)), label) for i, v, label, _ in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    result = []
    for a, (vector, label) in whole.items():
        if a % 10:
            continue
        scores = sorted((-int(vector @ v), i, own == label) for i, (v, own) in whole.items() if i != a)
        for minus, positive, _ in [s for s in scores if s[2]][:5]:
            fits = [s for s in scores if not s[2] and -30 * minus <= -100 * s[0] <= -90 * minus][:10]
            result += [(a, positive, rank, i, -minus, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return result


@pytest.mark.parametrize("rows_a_bucket", [2048, 7])
def test_finds_what_a_full_comparison_finds(spark, monkeypatch, rows_a_bucket):
    monkeypatch.setattr(hn, "BUCKET_ROWS", rows_a_bucket)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 16)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 12))
    # Made-up vectors: clusters of different lengths, one vector many times, and odd rows.
    rows = [(i, (centres[i % 6] * draw.uniform(0.05, 2) + draw.normal(size=12) * 0.2).tolist(), int(draw.integers(4)), "x") for i in range(500)]
    rows += [(500 + i, rows[0][1], i % 3, None) for i in range(80)]
    rows += [(1000, None, 1, None), (1010, [1.0] * 12, None, None), (1020, [math.nan] + [1.0] * 11, 1, None)]
    rows += [(1030, [None] + [1.0] * 11, 1, None), (1040, [math.inf] + [1.0] * 11, 1, None), (1050, [0.0] * 12, 2, None)]
    df = spark.createDataFrame([*rows, rows[3]], SCHEMA)
    found = hn.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(_expected(rows))


def test_ranges_prune_but_lose_nothing():
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(3000, 4))
    lengths = np.sqrt((vectors**2).sum(axis=1))
    bucket = hn.Bucket(np.arange(3000), np.zeros(3000), vectors, lengths)
    unit = vectors[0] / lengths[0]
    rows = bucket.feasible(unit, np.argsort(-np.abs(unit)), 0.9)
    near = np.flatnonzero(bucket.unit @ unit >= 0.9)
    assert set(near) <= set(rows) and len(rows) < 600


def test_no_vectors_give_no_negatives(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    mixed = spark.createDataFrame([(0, [1.0], 1, ""), (1, [1.0, 2.0], 1, ""), (2, [0.5, 9.0], 2, ""), (3, [], 2, "")], SCHEMA)
    assert [r.negative_id for r in hn.hard_negatives(mixed, F.col("vec_id") == 0).collect()] == [2]
