"""Benchmark passages found through the index, against a plain scan of all windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from partnerbook.llm import decontamination
from partnerbook.llm.decontamination import drop_contaminated, mark_contamination
from partnerbook.llm.fm_index import FMIndex


def _words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _by_scan(text, items):
    words, hit, names = _words(text), set(), set()
    for name, item in items:
        item = _words(item)
        for i in range(max(1, len(item) - 9) if item else 0):
            window = item[i : i + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


def test_index_finds_and_locates_all_occurrences():
    draw = np.random.default_rng(2)
    text = draw.integers(0, 4, 3000)
    index = FMIndex(text)
    phrases = draw.integers(0, 5, (200, 4))
    phrases[:50, :2] = -1
    low, high = index.search(phrases)
    for phrase, a, b in zip(phrases, low, high):
        wanted = phrase[phrase >= 0]
        places = [i for i in range(3001 - len(wanted)) if (text[i : i + len(wanted)] == wanted).all()]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == places


@pytest.mark.parametrize("bytes_per_pass", [1 << 22, 150])
def test_matches_a_plain_scan(spark, monkeypatch, bytes_per_pass):
    monkeypatch.setattr(decontamination, "ITEM_BYTES_PER_PASS", bytes_per_pass)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 4000)
    draw = random.Random(4)
    # Made-up words, few enough that windows repeat by chance.
    vocabulary = ["aa", "Bb", "é1", "d-d", "漢字", "zz."]
    text = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    items = [(i, text(draw.choice([0, 3, 9, 10, 25]))) for i in range(12)] + [(3, text(14)), (90, None)]
    docs = [(i, text(draw.choice([0, 5, 40, 300]))) for i in range(60)]
    for i in range(0, 60, 3):
        docs[i] = (i, f"{docs[i][1]}\n{items[i % 12][1].upper()}! {text(8)}")
    docs += [(100, None), (101, ""), (3, docs[3][1]), (102, "aa " * 5000)]
    found = mark_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    got = sorted((r.doc_id, r.found.n_words, r.found.n_hit, r.found["items"]) for r in found.collect())
    assert got == sorted((i, *_by_scan(t, items)) for i, t in docs)


def test_spans_cover_the_passage_and_clean_documents_stay(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame(
        [(1, f"Älter: {passage.title()}. The end", 5), (2, "nothing here", 6), (3, None, 7)],
        "doc_id long, text string, found int",
    )
    items = spark.createDataFrame([(7, passage)], "item_id long, text string")
    row = mark_contamination(docs, items).where("doc_id = 1").first()
    assert docs.first().text[row.found.starts[0] : row.found.ends[0]] == passage.title()
    assert sorted(map(tuple, drop_contaminated(docs, items).collect())) == [
        (2, "nothing here", 6),
        (3, None, 7),
    ]
    assert drop_contaminated(docs.limit(0), items).count() == 0
    assert drop_contaminated(docs, items.limit(0)).count() == 3
