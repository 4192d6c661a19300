"""Uniform shuffle of a table into shards of exact, near-equal row counts.

Rows are dealt to blocks by a hash. How many rows each block sends to each shard is
drawn first, as a table of counts with exact margins (a hypergeometric communication
matrix); then every block permutes its own rows and cuts them up by those counts, the
rows travel to their shards, and every shard permutes what arrived. The outcome is
distributed as one global shuffle, yet no task sorts more than a block.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from partnerbook.llm.columns import ROW, packed, unpacked
from partnerbook.llm.hypergeometric import contingency_table

#: Rows that one task permutes at a time, about.
BLOCK_ROWS = 4096


def shard_rows(
    df: DataFrame, shards: int, seed: int = 1, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most. All rows are kept, whatever their values:
    a row is placed by a hash of all its columns, so nulls are values like others, and
    repeated rows are interchangeable. An empty table gives no rows. Columns of the
    table named ``shard`` or ``slot`` are replaced. The same rows and seed give the
    same result.
    """
    n_blocks = max(1, math.ceil(df.count() / block_rows))
    rows = packed(df).select(
        ROW,
        F.xxhash64(F.lit(seed), ROW).alias("first_key"),
        F.xxhash64(F.lit(seed + 1), ROW).alias("second_key"),
    )
    rows = rows.withColumn("block", F.pmod("first_key", F.lit(n_blocks)).cast("int"))
    matrix = _communication_matrix(rows, n_blocks, shards, seed)
    in_block = W.partitionBy("block").orderBy("first_key", "second_key")
    dealt = (
        rows.withColumn("rank", F.row_number().over(in_block))
        .join(matrix, "block")
        .withColumn("shard", _interval(F.col("ends"), F.col("rank")))
    )
    # A shard is permuted in ranges of the second key; the ranges before one tell its first slot.
    bits = max(0, math.ceil(math.log2(n_blocks / shards)))
    spread = dealt.withColumn(
        "range", F.shiftright("second_key", 64 - bits) if bits else F.lit(0).cast("long")
    )
    before = W.partitionBy("shard").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    starts = (
        spread.groupBy("shard", "range")
        .count()
        .select("shard", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    in_range = W.partitionBy("shard", "range").orderBy("second_key", "first_key")
    placed = (
        spread.withColumn("rank", F.row_number().over(in_range))
        .join(starts, ["shard", "range"])
        .withColumn("slot", F.col("start") + F.col("rank") - 1)
    )
    return unpacked(placed.select(ROW, "shard", "slot"), "shard", "slot")


def _communication_matrix(rows: DataFrame, n_blocks: int, shards: int, seed: int) -> DataFrame:
    """Per block, the running ends of its rows' intervals for shard 0, 1, and so on."""
    counts = rows.groupBy("block").count()
    every_block = rows.sparkSession.range(n_blocks).select(F.col("id").cast("int").alias("block"))
    sizes = every_block.join(counts, "block", "left").select(
        "block", F.coalesce("count", F.lit(0)).alias("count")
    )
    margins = sizes.agg(
        F.sum("count").alias("total"),
        F.transform(F.sort_array(F.collect_list(F.struct("block", "count"))), lambda b: b["count"])
        .alias("parts"),
    ).select(
        "parts",
        F.transform(
            F.sequence(F.lit(0), F.lit(shards - 1)),
            lambda i: F.floor((F.col("total") + i) / shards).cast("long"),
        ).alias("kinds"),
    )
    table = contingency_table(margins, n_blocks, seed)
    return table.select(F.col("part").alias("block"), running_ends(F.col("counts")).alias("ends"))


def running_ends(counts: Column) -> Column:
    """The running total after each entry of an array of counts."""
    return F.aggregate(
        counts,
        F.array().cast("array<bigint>"),
        lambda ends, n: F.concat(ends, F.array(F.coalesce(F.try_element_at(ends, F.lit(-1)), F.lit(0)) + n)),
    )


def _interval(ends: Column, rank: Column) -> Column:
    """The interval that holds the item of this 1-based rank."""
    return F.size(F.filter(ends, lambda end: end < rank))
