"""Trained scores on made-up texts: accuracy on texts held out of training, and odd texts."""

from __future__ import annotations

import random

from partnerbook.llm import quality, toxicity

WORDS = "river stone walks under quiet morning light and the old bridge holds many stories of rain".split()
INSULTS = "blockhead nitwit numbskull".split()


def _tables(spark, spoil):
    draw = random.Random(8)
    docs, labels = [], []
    for i in range(500):
        words = [draw.choice(WORDS) for _ in range(draw.randint(20, 60))]
        marked = i % 4 == 0
        docs.append((i, " ".join(spoil(draw, words) if marked else words)))
        labels.append((i, int(not marked), int(marked)))
    docs += [(900, None), (901, ""), (902, "river " * 30_000), (902, "river " * 30_000)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


def test_toxic_words_are_found(spark):
    spoil = lambda draw, words: [draw.choice(INSULTS) if i % 9 == 4 else w for i, w in enumerate(words)]
    docs, labels = _tables(spark, spoil)
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels.where("doc_id < 300"))).collect()
    assert len(scored) == 504
    for r in scored:
        assert (r.score >= 0.5) == (r.doc_id < 500 and r.doc_id % 4 == 0)
        found = {word for s in r.spans for word in r.text[s.start : s.end].split()}
        assert found == {w for w in (r.text or "").split() if w in INSULTS}
    untrained = toxicity.train(docs, labels.limit(0))
    assert {r.score for r in toxicity.score_toxicity(docs, untrained).collect()} == {0.5}


def test_junk_scores_low(spark):
    docs, labels = _tables(spark, lambda draw, words: [f"{w}{draw.choice(['$$$', '%%%'])}" for w in words])
    scored = quality.score_quality(docs, quality.train(docs, labels.where("doc_id < 300"))).collect()
    assert len(scored) == 504 and all(0 <= r.score <= 1 for r in scored)
    held_out = [r for r in scored if 300 <= r.doc_id < 500]
    assert all((r.score >= 0.5) == (r.doc_id % 4 != 0) for r in held_out)
    assert quality.score_quality(docs.limit(0), quality.train(docs, labels.limit(0))).count() == 0
