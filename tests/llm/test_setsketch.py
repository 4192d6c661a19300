"""Near-duplicate groups by shingle sets against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from partnerbook.llm import setsketch
from partnerbook.llm.setsketch import REGISTERS, near_duplicates, shingle_set, similarity, sketch


def _shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))) if words else frozenset()


def _groups(rows: list[tuple]) -> dict:
    """Smallest reachable id by comparing all pairs."""
    sets = {i: _shingles(text) for i, text in rows}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return {i: top(i) for i in sets}


@pytest.mark.parametrize("crowd", [64, 1])
def test_groups_match_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(setsketch, "CROWD", crowd)
    draw = random.Random(4)
    # Made-up texts: copies with some words changed, about as similar as asked for, and odd rows.
    base = [[f"w{draw.randrange(5000)}" for _ in range(400)] for _ in range(6)]
    rows = []
    for i in range(150):
        words = list(base[i % 6])
        for _ in range(draw.choice([0, 1, 5, 8, 11, 14])):
            words[draw.randrange(400)] = f"n{draw.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    odd = [None, "", " \t", "One two", "one  TWO", "a b c", "A B c", "a b c a b c a b c", "b c a b c a", "É b c", "é b c"]
    rows += [(1000 + i, text) for i, text in enumerate(odd)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(_shingles(t)) for i, t in rows}
    assert {r.doc_id: r.component_id for r in found} == _groups(rows)


def test_repeated_rows_and_rows_without_an_id_are_kept(spark):
    rows = [(3, "a b c d"), (3, "a b c d"), (3, "other words here"), (None, "a b c d"), (None, "alone it stays"), (None, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (0, 3), (3, 3), (3, 3), (3, 3)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_merge_and_estimate():
    text = lambda low, high: " ".join(f"x{i}" for i in range(low, high)).encode()
    a, b = shingle_set(text(0, 3000)), shingle_set(text(200, 3200))
    one, two, both = sketch([a, b, np.union1d(a, b)])
    assert (np.maximum(one, two) == both).all() and one.shape == (REGISTERS,)
    found = similarity(one[None], two[None], np.array([len(a)]), np.array([len(b)]))[0]
    assert abs(found - len(np.intersect1d(a, b)) / len(np.union1d(a, b))) < 0.1
    far = sketch([shingle_set(text(2000, 5000))])
    assert np.isnan(similarity(one[None], far, np.array([len(a)]), np.array([2998])))[0]
