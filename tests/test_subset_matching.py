"""The subset matcher against brute-force enumeration."""

import itertools
import random
from decimal import Decimal as D

from partnerbook.operators.attribution import _subset_claims, _unique_subset, multi_item_header_matching
from tests.fixtures import HEADER_SCHEMA, ITEM_SCHEMA


def brute(cents, target):
    found = [
        s
        for size in range(2, len(cents) + 1)
        for s in itertools.combinations(range(len(cents)), size)
        if sum(cents[i] for i in s) == target
    ]
    return found[0] if len(found) == 1 else None


def test_matches_brute_force_on_random_orders():
    rng = random.Random(11)
    for _ in range(400):
        n = rng.randint(0, 9)
        cents = [rng.choice([990, 1990, 2990, 4990, 990 * 3]) for _ in range(n)]
        k = rng.randint(0, n)
        target = sum(rng.sample(cents, k)) if n else 0
        if rng.random() < 0.2:
            target += 1
        assert _unique_subset(cents, target) == brute(cents, target), (cents, target)


def test_non_positive_totals_are_searched_without_pruning():
    cents = [500, -200, 300, 0]
    for target in range(-300, 900, 100):
        assert _unique_subset(cents, target) == brute(cents, target)


def test_claims_in_spark(spark):
    import datetime as dt

    at = dt.datetime(2022, 1, 2)
    # Made-up order: partner 1 sold two items (30 + 20), partner 2 one item of 10.
    headers = spark.createDataFrame(
        [(9, "2022-01-01", 1, 5, 1, D("50.00"), "h", at), (9, "2022-01-01", 2, 5, 1, D("10.00"), "h", at)],
        HEADER_SCHEMA,
    )
    items = spark.createDataFrame(
        [(9, 100, 1, D("30.00"), "i", at), (9, 101, 1, D("20.00"), "i", at), (9, 102, 1, D("10.00"), "i", at)],
        ITEM_SCHEMA,
    )
    from partnerbook.operators.current import current_orders

    ch, ci = current_orders(headers, items)
    got = sorted((r.partner_id, r.product_id) for r in multi_item_header_matching(ch, ci).collect())
    assert got == [(1, 100), (1, 101)]


def test_unattributed_value_adds_up(spark, sf_small):
    from pyspark.sql import functions as F

    from partnerbook import queries as Q

    got = Q.unattributed_partner_value(spark, sf_small).agg(
        F.sum("unmatched_headers"), F.sum("untrackable_headers")
    ).first()
    unmatched = Q.unmatched_headers(spark, sf_small).count()
    claimed = Q.multi_item_header_matching(spark, sf_small).select("order_id", "partner_id").distinct().count()
    assert got[0] <= unmatched and got[0] >= unmatched - claimed
    cov = Q.attribution_coverage(spark, sf_small).agg(F.sum("untrackable_headers")).first()[0]
    assert got[1] == cov


def test_items_claimed_by_two_headers_go_to_neither():
    assert sorted(_subset_claims([30, 7], [10, 20, 3, 4])) == [(0, 0), (0, 1), (1, 2), (1, 3)]
    assert _subset_claims([30, 23], [10, 20, 3]) == []
    assert _subset_claims([5], [5, 8]) == []
