"""Near-duplicate groups against a comparison of all pairs, and piecewise fingerprints."""

from __future__ import annotations

import random

import pytest

from partnerbook.llm import simhash
from partnerbook.llm.piecewise import likeness, piecewise_hash
from partnerbook.llm.simhash import keep_one, near_duplicates


@pytest.mark.parametrize("bucket", [64, 2])
def test_groups_match_all_pairs(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "PAIR_BUCKET", bucket)
    draw = random.Random(1)
    # Made-up texts: near copies with one word changed, exact copies, and odd rows.
    base = [[f"w{draw.randrange(900)}" for _ in range(300)] for _ in range(12)]
    texts = []
    for i in range(120):
        words = list(base[i % 12])
        words[draw.randrange(300)] = "changed" if i % 3 else words[0]
        texts.append(" ".join(words))
    rows = [*enumerate(texts), (500, None), (501, " \t"), (502, "One"), (503, "one"), (502, "One")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    prints = {r.doc_id: r.fingerprint & (2**64 - 1) for r in found}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    assert {r.doc_id: r.component_id for r in found} == root
    assert sorted(r.doc_id for r in keep_one(docs).collect()) == sorted(set(root.values()))


def test_edits_change_only_their_pieces():
    draw = random.Random(2)
    text = bytes(draw.randrange(32, 120) for _ in range(6000))
    size, signature, _ = piecewise_hash(text).split(":")
    edited = piecewise_hash(text[:3000] + b"an edit" + text[3000:]).split(":")
    assert edited[0] == size and edited[1][:12] == signature[:12] and edited[1][-12:] == signature[-12:]
    assert piecewise_hash(b"") == "0::" and piecewise_hash(b"a" * 50_000) == piecewise_hash(b"a" * 50_000)


def test_texts_that_repeat_a_word_stay_comparable(spark):
    draw = random.Random(4)
    # Made-up texts: one word over and over, and the same with its last half replaced.
    words = ["".join(draw.choice("abcdefgh") for _ in range(3 + i % 6)) + " " for i in range(40)]
    other = "".join(chr(draw.randrange(32, 120)) for _ in range(10_000))
    texts = [(word * 5000)[:20_000] for word in words]
    prints = [piecewise_hash(text.encode()) for text in texts]
    edited = [piecewise_hash((text[:10_000] + other).encode()) for text in texts]
    rows = spark.createDataFrame(list(zip(prints, edited, prints[1:] + prints[:1])), "a string, edited string, unrelated string")
    found = rows.select(likeness(rows.a, rows.edited).alias("edited"), likeness(rows.a, rows.unrelated).alias("unrelated")).collect()
    assert min(r.edited for r in found) > 0.25
    assert max(r.unrelated for r in found) < 0.25
    assert len(set(prints)) == len(set(words))
