"""Sharding and mixing: exact counts, all rows kept, and draws that follow their distribution."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from partnerbook.llm.columns import uniform
from partnerbook.llm.hypergeometric import contingency_table, hypergeometric
from partnerbook.llm.mixing import Mix, mix_sources, plan_mix
from partnerbook.llm.sharding import shard_rows


def test_draws_follow_the_distribution(spark):
    draw = hypergeometric(F.lit(1000), F.lit(300), F.lit(50), uniform(F.lit(7), F.col("id")))
    mean, variance = spark.range(20_000).select(draw.alias("x")).selectExpr("avg(x)", "variance(x)").first()
    assert abs(mean - 15) < 0.1 and abs(variance - 50 * 0.3 * 0.7 * 950 / 999) < 0.4


def test_table_keeps_its_margins(spark):
    parts, kinds = [5, 0, 17, 40, 1], [30, 0, 33]
    margins = spark.createDataFrame([(parts, kinds)], "parts array<bigint>, kinds array<bigint>")
    rows = [r.counts for r in contingency_table(margins, len(parts), 1).orderBy("part").collect()]
    assert [sum(r) for r in rows] == parts and [sum(c) for c in zip(*rows)] == kinds


def test_shards_are_even_and_hold_every_row(spark):
    # Made-up rows: nulls, repeats, and columns named like those added.
    rows = [(i if i % 9 else None, "t" * (i % 3), "old") for i in range(1003)] + [(1, "same", "x")] * 40
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    placed = shard_rows(df, 16, block_rows=100).collect()
    slots = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(slots) == 16 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter((r.doc_id, r.text) for r in placed) == Counter(r[:2] for r in rows)
    again = shard_rows(df.repartition(5), 16, block_rows=100).collect()
    assert Counter(map(tuple, placed)) == Counter(map(tuple, again))
    assert shard_rows(df.limit(0), 16).count() == 0


def _targets(sizes, mix):
    """Share by weight, cut at the limit and share the excess again, until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: mix.weights[i % len(mix.weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), mix.volume * sum(sizes.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > mix.epochs * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = float(mix.epochs * sizes[s])
            left -= target[s]
        open_ -= full
    return target


def test_mix_meets_its_targets(spark):
    sources = ["b", "a", None, "é", "Z", ""]
    docs = [(i, "w " * (i * 7 % 90), sources[min(i % 11, 5)]) for i in range(900)] + [(2000, None, "a")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    mix = Mix(range_rows=100, block_words=50)
    plan = plan_mix(df, mix).collect()
    assert len(plan) == len(docs)
    sizes, taken = Counter(), Counter()
    for r in plan:
        assert r.size == len((r.text or "").split()) and r.taken == r.size * len(r.shards) <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    expected = _targets(sizes, mix)
    for r in plan:
        assert r.source_size == sizes[r.source] and abs(r.target - expected[r.source]) < 1e-6
    assert all(abs(taken[s] - expected[s]) <= 90 for s in sizes)
    copies = mix_sources(df, mix)
    assert copies.columns == [*df.columns, "shard"]
    mixed = Counter()
    for r in copies.collect():
        mixed[r.source] += len((r.text or "").split())
    assert all(abs(mixed[s] - expected[s]) <= 90 for s in sizes)
    assert plan_mix(df.limit(0), mix).count() == 0
