"""Approximate aggregates, sampling and scores checked against exact answers."""

import math

from pyspark.sql import functions as F

from partnerbook import queries as Q


def test_distinct_customer_estimates_are_close(spark, sf_medium):
    est = Q.approx_distinct_customers(spark, sf_medium)
    exact = (
        Q.current_order_headers(spark, sf_medium)
        .groupBy("partner_id", F.date_format("order_day", "yyyy-MM").alias("month"))
        .agg(F.count_distinct("customer_id").alias("exact"))
    )
    both = est.join(exact, ["partner_id", "month"], "full").collect()
    assert all(r.customers is not None and r.exact is not None for r in both)
    assert all(abs(r.customers - r.exact) <= max(1, 0.05 * r.exact) for r in both)


def test_months_with_few_customers_keep_no_registers(spark, sf_small):
    plan = Q.approx_distinct_customers(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "hll_sketch_agg(" in plan
    assert "MS[0]" not in plan


def test_heavy_hitters_against_exact_shares(spark, sf_medium):
    items = Q.current_order_items(spark, sf_medium)
    total = items.count()
    exact = {r.product_id: r.n / total for r in items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.product_id: r.share for r in Q.heavy_hitter_products(spark, sf_medium).collect()}
    assert {p for p, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[p] >= 0.005 and abs(got[p] - exact[p]) <= 0.001 for p in got)


def _auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return 1.0
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))
