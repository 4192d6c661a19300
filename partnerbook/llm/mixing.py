"""Mix the sources of a corpus to target weights.

Each source gets a target number of words: its weight's share of the mix, but no more
than a stated number of epochs over what it has. Its documents, in random order and
over again where the target exceeds its size, form a stream that is cut at the target
and into blocks of words. A splitting tree then divides all sources' blocks among the
output shards: each split draws how many blocks of every source go left, so that each
shard's composition is a random sample of the mix while every source's quota stays
exact. A source's blocks go to the shards as disjoint runs of its stream, and each
shard is shuffled on its own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from partnerbook.llm.columns import ROW, bound, packed, unpacked, word_count
from partnerbook.llm.hypergeometric import contingency_table
from partnerbook.llm.sharding import running_ends


@dataclass(frozen=True)
class Mix:
    """What a mix is to hold.

    Sources in code point order, null last, take the ``weights`` in turn. The mix holds
    ``volume`` times the words of the corpus, at most ``epochs`` times those of a source.
    """

    weights: tuple[int, ...] = (5, 2, 1)
    volume: float = 1.5
    epochs: int = 2
    shards: int = 16
    block_words: int = 4096
    seed: int = 3
    #: Rows whose order one task works out at a time, about.
    range_rows: int = 4096


def plan_mix(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """Which documents the mix takes, how often, and into which shards.

    ``docs`` needs ``text`` and ``source``. Returns its columns and ``size`` (words),
    ``source_size``, ``target`` (of the source, in words), ``taken`` (words taken,
    repeats counted) and ``shards`` (one for each copy taken; empty when left out).
    Old columns of these names are replaced. A null text has no words; a document
    without words is taken with its neighbours in the stream. If no source has words,
    all targets are 0. Repeated rows count one by one. An empty table gives no rows.
    """
    bits = max(0, math.ceil(math.log2(max(1, docs.count()) / mix.range_rows)))
    rows = packed(docs).select(
        ROW,
        source_key(F.col(ROW)["source"]).alias("origin"),
        word_count(F.col(ROW)["text"]).alias("size"),
        F.xxhash64(F.lit(mix.seed), ROW).alias("key"),
    )
    rows = rows.withColumn(
        "range", F.shiftright("key", 64 - bits) if bits else F.lit(0).cast("long")
    )
    ranges = rows.groupBy("origin", "range").agg(F.sum("size").alias("words"))
    before = W.partitionBy("origin").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    starts = ranges.select(
        "origin", "range", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start")
    )
    targets = source_targets(ranges.groupBy("origin").agg(F.sum("words").alias("source_size")), mix)
    plan = starts.join(
        targets.join(_shard_ends(targets, mix), F.col("position") == F.col("place")),
        F.col("origin") == F.col("of_source"),
    ).select("origin", "range", "start", "source_size", "target", "ends")

    in_range = W.partitionBy("origin", "range").orderBy("key", "size")
    offset = F.sum("size").over(in_range.rowsBetween(W.unboundedPreceding, 0)) - F.col("size")
    # The rows stay where the window needs them: it and the join have the same keys.
    placed = rows.withColumn("offset", offset).join(plan, ["origin", "range"])
    middle = F.col("start") + F.col("offset") + F.col("size") / 2
    copies = F.filter(
        F.transform(
            F.sequence(F.lit(0), F.lit(mix.epochs - 1)), lambda epoch: middle + epoch * F.col("source_size")
        ),
        lambda at: at < F.col("target"),
    )
    taken = placed.withColumn("copies", copies).select(
        ROW,
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("copies")).alias("taken"),
        F.transform(
            "copies",
            lambda at: F.size(F.filter("ends", lambda end: end * mix.block_words <= at)),
        ).alias("shards"),
    )
    return unpacked(taken, "size", "source_size", "target", "taken", "shards")


def mix_sources(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mixed corpus: a row for each copy taken, with its ``shard``, in shuffled order.

    Columns are those of ``docs`` and ``shard``. See :func:`plan_mix` for odd values.
    """
    rows = packed(docs).select(ROW, F.col(ROW)["text"].alias("text"), F.col(ROW)["source"].alias("source"))
    copies = plan_mix(rows, mix).select(ROW, F.posexplode("shards").alias("copy", "shard"))
    key = F.xxhash64(F.lit(mix.seed + 1), ROW, "copy")
    parts = math.ceil(docs.count() * mix.volume / mix.shards / mix.range_rows)
    parts = copies.repartition("shard", F.pmod(key, F.lit(max(1, parts))))
    return unpacked(parts.sortWithinPartitions("shard", key).select(ROW, "shard"), "shard")


def source_key(source: Column) -> Column:
    """A source's name as a key that is never null and sorts like the name, no name last."""
    return F.coalesce(F.concat(F.lit("0"), source), F.lit("1"))


def source_targets(sources: DataFrame, mix: Mix) -> DataFrame:
    """Words that the mix takes from each source.

    Filling all sources at rates equal to their weights, the one with the least room for
    its weight is full first; what is left goes to the others. So with sources in that
    order, those up to some point are full and the rest share what remains by weight.
    ``sources`` has one row for each source (``origin``, its key, and ``source_size``).
    """
    weights = F.array(*[F.lit(float(w)) for w in mix.weights])
    place = F.row_number().over(W.orderBy("origin")) - 1
    weighed = sources.select(
        F.col("origin").alias("of_source"),
        "source_size",
        place.alias("position"),
        F.get(weights, place % len(mix.weights)).alias("weight"),
        (F.col("source_size") * mix.epochs).cast("double").alias("room"),
    )
    filling = W.orderBy(F.col("room") / F.col("weight"), "position")
    everything = W.partitionBy()
    earlier = filling.rowsBetween(W.unboundedPreceding, -1)
    weighed = weighed.select(
        "*",
        (F.sum("source_size").over(everything) * mix.volume).alias("wanted"),
        F.coalesce(F.sum("room").over(earlier), F.lit(0.0)).alias("filled"),
        F.sum("weight").over(filling.rowsBetween(0, W.unboundedFollowing)).alias("open_weight"),
    )
    # The level that the open sources would reach if all before this one were full.
    level = (F.col("wanted") - F.col("filled")) / F.col("open_weight")
    overflow = level * F.col("weight") >= F.col("room")
    first_open = F.max(F.when(~overflow, level)).over(everything)
    return weighed.select(
        "of_source",
        "position",
        "source_size",
        F.when(overflow, F.col("room")).otherwise(first_open * F.col("weight")).alias("target"),
    )


def _shard_ends(targets: DataFrame, mix: Mix) -> DataFrame:
    """Per source, the block of its stream at which each shard's run ends."""
    blocks = F.ceil(F.col("target") / mix.block_words).cast("long")
    quotas = targets.agg(
        F.sort_array(F.collect_list(F.struct("position", blocks.alias("blocks")))).alias("quotas")
    ).select(F.transform("quotas", lambda q: q["blocks"]).alias("kinds"))
    total: Column = F.aggregate("kinds", F.lit(0).cast("long"), lambda a, n: a + n)
    margins = quotas.where(F.size("kinds") > 0).select(
        "kinds",
        bound(
            total,
            lambda n: F.transform(
                F.sequence(F.lit(0), F.lit(mix.shards - 1)),
                lambda i: F.floor((n + i) / mix.shards).cast("long"),
            ),
        ).alias("parts"),
    )
    table = contingency_table(margins, mix.shards, mix.seed)
    by_source = table.select("part", F.posexplode("counts").alias("place", "blocks"))
    runs = by_source.groupBy("place").agg(
        F.sort_array(F.collect_list(F.struct("part", "blocks"))).alias("runs")
    )
    return runs.select(
        "place", running_ends(F.transform("runs", lambda r: r["blocks"])).alias("ends")
    )
