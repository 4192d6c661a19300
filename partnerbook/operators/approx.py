"""Approximate aggregates and sampling for dashboards and audits over long histories."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerbook.functions import month_label


def approx_distinct_customers(current_headers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct buying customers per partner and month.

    Most partners have few customers in a month. Their sketches hold just these customers,
    so the many small groups take no more room than their rows.
    """
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    return current_headers.groupBy("partner_id", month_label("order_day").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", min(max(registers, 4), 21))).alias("customers")
    )


def approx_order_value_quantiles(normalized: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of curated row value per category and month.

    The sketch's rank error is about 1/accuracy of the group size, and every reported
    value is one of the group's values.
    """
    q = F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy)
    return (
        normalized.groupBy("category_id", month_label("order_day").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "category_id",
            "month",
            "rows",
            F.col("q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("q")[1].cast("decimal(18,2)").alias("p90"),
            F.col("q")[2].cast("decimal(18,2)").alias("p99"),
        )
    )


def heavy_hitter_products(current_items: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Products on at least ``threshold`` of all current item lines, with their share.

    Counts per product are exact: partial aggregation collapses each product on every
    executor, so even the busiest product moves one row per task through the shuffle.
    """
    counts = current_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = current_items.select(F.count(F.lit(1))).scalar()
    return counts.select("product_id", (F.col("n") / total).alias("share")).where(F.col("share") >= threshold)


def uniform_key(seed: int, *columns: str) -> F.Column:
    """A pseudo-random number in [0, 1) fixed by the row's key and the seed.

    Unlike ``rand()``, it does not depend on how rows are partitioned, so a recomputed
    task picks the same rows.
    """
    bits = 1 << 53
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(bits)) / F.lit(float(bits))


def commission_audit_sample(commission: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Exactly max(1, ceil(fraction x n)) random rows of each partner-month stratum.

    Rows get a uniform key; the k smallest keys of a stratum are a uniform sample
    without replacement. Only rows under a per-stratum threshold (a margin above k)
    are ranked, so a huge stratum never sorts whole; a stratum that falls short of k
    candidates is ranked in full instead.
    """
    month = month_label("order_day")
    strata = (
        commission.groupBy("partner_id", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("stratum_rows"))
        .withColumn("k", F.greatest(F.lit(1), F.ceil(F.col("stratum_rows") * F.lit(fraction))).cast("bigint"))
        .withColumn(
            "cut",
            F.least(
                F.lit(1.0), (F.col("k") + F.lit(4.0) * F.sqrt("k") + F.lit(8.0)) / F.col("stratum_rows")
            ),
        )
    )
    rows = (
        commission.select("order_key", "partner_id", "order_day", "commission")
        .withColumn("month", month)
        .withColumn("u", uniform_key(seed, "order_key"))
        .join(strata, ["partner_id", "month"])
    )
    candidates = rows.where(F.col("u") < F.col("cut"))
    short = (
        candidates.groupBy("partner_id", "month")
        .agg(F.count(F.lit(1)).alias("c"))
        .join(strata.select("partner_id", "month", "k"), ["partner_id", "month"], "right")
        .where(F.coalesce("c", F.lit(0)) < F.col("k"))
        .select("partner_id", "month")
    )
    rest = rows.where(F.col("u") >= F.col("cut")).join(short, ["partner_id", "month"], "left_semi")
    pick = Window.partitionBy("partner_id", "month").orderBy("u", "order_key")
    return (
        candidates.unionByName(rest)
        .withColumn("pick", F.row_number().over(pick))
        .where(F.col("pick") <= F.col("k"))
        .select("order_key", "partner_id", "order_day", "commission", "stratum_rows")
    )
