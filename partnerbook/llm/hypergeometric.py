"""Random contingency tables with fixed margins, drawn with SQL functions.

Dealing the rows of ``parts`` at random to ``kinds`` with fixed capacities gives a
table of counts whose rows and columns add up exactly. Such a table is drawn here
without touching the rows: the parts are halved again and again, and each half gets a
multivariate hypergeometric share of what its parent holds of each kind.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerbook.llm.columns import bound, uniform

#: Halvings done in one task before the nodes are spread over the cluster.
LOCAL_LEVELS = 8


def hypergeometric(total: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """How many of ``drawn`` items, taken from ``total`` without replacement, are ``marked``.

    ``u`` in [0, 1) is turned into the count by inverting the distribution. The sum
    runs over ten standard deviations and thirty counts on each side of the mean; what
    lies outside is below the precision of a double.
    """
    mean = drawn * marked / F.greatest(total, F.lit(1))
    spread = F.sqrt(F.abs(mean * (total - marked) / F.greatest(total, F.lit(1))))
    case = F.struct(
        total.cast("double").alias("total"),
        marked.cast("double").alias("marked"),
        drawn.cast("double").alias("drawn"),
        F.greatest(F.lit(0), drawn + marked - total, F.floor(mean - 10 * spread) - 30)
        .cast("long")
        .alias("low"),
        F.least(drawn, marked, F.ceil(mean + 10 * spread) + 30).cast("long").alias("high"),
        u.alias("u"),
    )

    def count(c: Column) -> Column:
        def following(weight: Column, k: Column) -> Column:
            ways = (c["marked"] - k) * (c["drawn"] - k)
            return weight * ways / ((k + 1) * (c["total"] - c["marked"] - c["drawn"] + k + 1))

        counts = F.sequence(c["low"], c["high"])
        mass = F.aggregate(
            counts,
            F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum")),
            lambda s, k: F.struct(
                following(s["weight"], k).alias("weight"), (s["sum"] + s["weight"]).alias("sum")
            ),
            lambda s: s["sum"],
        )
        return F.aggregate(
            counts,
            F.struct(
                F.lit(1.0).alias("weight"), (c["u"] * mass).alias("left"), c["low"].alias("count")
            ),
            lambda s, k: F.struct(
                following(s["weight"], k).alias("weight"),
                (s["left"] - s["weight"]).alias("left"),
                F.when((s["left"] >= s["weight"]) & (k < c["high"]), k + 1)
                .otherwise(s["count"])
                .alias("count"),
            ),
            lambda s: s["count"],
        )

    return bound(case, count)


def share(kinds: Column, drawn: Column, *seed: Column) -> Column:
    """Draw ``drawn`` items from an urn with ``kinds[i]`` items of kind ``i``: counts by kind."""
    start = F.struct(
        F.aggregate(kinds, F.lit(0).cast("long"), lambda a, n: a + n).alias("rest"),
        drawn.cast("long").alias("want"),
        F.array().cast("array<bigint>").alias("counts"),
    )

    def take(s: Column, i: Column) -> Column:
        x = hypergeometric(s["rest"], kinds[i], s["want"], uniform(*seed, i))
        return bound(
            x,
            lambda n: F.struct(
                (s["rest"] - kinds[i]).alias("rest"),
                (s["want"] - n).alias("want"),
                F.concat(s["counts"], F.array(n)).alias("counts"),
            ),
        )

    return F.aggregate(F.sequence(F.lit(0), F.size(kinds) - 1), start, take, lambda s: s["counts"])


def contingency_table(margins: DataFrame, n_parts: int, seed: int) -> DataFrame:
    """Draw the counts of every part and kind: one row (part, counts) for each part.

    ``margins`` has one row with two arrays of bigint and equal sums: ``parts`` (of
    ``n_parts`` sizes) and ``kinds``. Each array takes eight bytes an entry, and an
    entry stands for a block of rows, a shard or a source, never for a single row.
    The same margins and seed give the same table. Empty arrays give no rows.
    """
    nodes = margins.where(F.size("parts") > 0).select(
        F.lit(0).alias("part"), F.col("parts"), F.col("kinds")
    )
    for level in range(math.ceil(math.log2(max(n_parts, 1)))):
        if level == LOCAL_LEVELS:
            nodes = nodes.repartition(F.col("part"))
        half = F.floor(F.size("parts") / 2).cast("int")
        first = F.slice("parts", F.lit(1), half)
        rows = F.aggregate(first, F.lit(0).cast("long"), lambda a, n: a + n)
        shares = share(F.col("kinds"), rows, F.lit(seed), F.lit(level), F.col("part"))
        halves = F.array(
            F.struct(F.col("part"), F.col("first").alias("parts"), F.col("shares").alias("kinds")),
            F.struct(
                (F.col("part") + F.col("half")).alias("part"),
                F.slice("parts", F.col("half") + 1, F.size("parts")).alias("parts"),
                F.zip_with("kinds", "shares", lambda a, b: a - b).alias("kinds"),
            ),
        )
        nodes = (
            nodes.select("part", "parts", "kinds", half.alias("half"), first.alias("first"), shares.alias("shares"))
            .select(F.explode(halves).alias("node"))
            .select("node.*")
            .where(F.size("parts") > 0)
        )
    return nodes.select("part", F.col("kinds").alias("counts"))
