"""The tree of shared beginnings against one built from all beginnings in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from partnerbook.llm import prefix_trie
from partnerbook.llm.prefix_trie import ZFastTrie, fattest, path_of, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string"


def _tree(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members = {}
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(i)
    below = lambda top: [n for n in members if n[: len(top)] == top]
    leaves = {n for n in members if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)}
    rows = []
    for node, ids in members.items():
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(m) == len(node) + 1 for m in below(node)), len(leaves.intersection(below(node))),
            sum((len(members[m]) - 1) * len(m[-1][1]) for m in below(node) if m),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("size", [1 << 18, 20])
def test_tree_matches_all_beginnings(spark, monkeypatch, size):
    monkeypatch.setattr(prefix_trie, "TRIE_TURNS", size)
    draw = random.Random(3)
    # Made-up chat turns from few texts, so that many conversations begin alike.
    conversations = {i: [(draw.choice(["user", ""]), draw.choice(["", "é", "yes"])) for _ in range(draw.randrange(7))] for i in range(200)}
    conversations |= {i: [("user", "again")] * 40 for i in (900, 7000, 7001)}
    rows = [(i, t, role or None, text or None) for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "belongs to none")]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = prefix_tree(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, _tree(conversations)))


def test_no_conversations_have_no_tree(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_finds_where_a_path_leaves():
    assert [fattest(0, 9), fattest(8, 11), fattest(4, 7)] == [8, 10, 6]
    trie = ZFastTrie(1)
    paths = [path_of([bytes([c]) for c in word]) for word in (b"abcdefgh", b"abcdxyz", b"abc", b"q")]
    trie.insert((path, i, (1,)) for i, path in enumerate(paths))
    ends = [trie.exit_node(path_of([bytes([c]) for c in word])) for word in (b"abcdefgh", b"ab", b"abcdxq", b"zz", b"abcdefghi")]
    assert [(n.top, n.depth) for n in ends] == [(4, 8), (0, 3), (4, 7), (0, 0), (4, 8)]
