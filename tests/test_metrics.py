"""Metrics and reports worked out by hand, on the seven-order example and on made-up purchases."""

import datetime as dt
from decimal import Decimal as D

import pytest

from partnerbook.chain import CommissionChain
from partnerbook.operators import attribution as at
from partnerbook.operators import metrics as mt
from tests.fixtures import seven_orders


@pytest.fixture(scope="module")
def chain(spark):
    return CommissionChain(seven_orders(spark))


def _purchases(spark, *rows):
    """(partner, customer, day) rows."""
    rows = [(p, c, dt.date.fromisoformat(day)) for p, c, day in rows]
    return spark.createDataFrame(rows, "partner_id long, customer_id long, order_day date")


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_commission_share(chain):
    found = _rows(mt.commission_share(chain.normalized, chain.report), "partner_id")
    assert found == [
        (1, "2021-03", D("360.10"), D("20.41"), pytest.approx(20.41 / 360.10)),
        (2, "2021-03", D("90.00"), D("3.60"), pytest.approx(0.04)),
        (3, "2021-03", D("200000.00"), D("11900.00"), pytest.approx(0.0595)),
    ]


def test_commission_by_category(chain):
    assert _rows(mt.commission_by_category(chain.commission, chain.landing.categories), "category_id") == [
        (1, "2021-03", "Appliances", D("200300.40"), D("12018.02"), 4),
        (2, "2021-03", "Decor", D("149.70"), D("5.99"), 3),
    ]


def test_orders_of_several_partners(chain):
    assert _rows(at.multi_partner_orders(chain.current_headers), "order_id") == [(2, 2), (3, 2), (4, 2)]
    audit = at.order_match_audit(chain.current_headers, chain.current_items, 4)
    assert _rows(audit.select("partner_id", "product_id", "amount_paid"), "partner_id") == [(1, 12, D("59.70")), (2, 13, D("10.00"))]
    assert at.order_match_audit(chain.current_headers, chain.current_items, 5).isEmpty()


def test_inactive_partners(spark):
    headers = _purchases(spark, (1, 1, "2022-12-02"), (2, 1, "2022-12-03"), (3, 1, "2022-01-01"), (3, 1, "2023-01-01"))
    partners = spark.createDataFrame([(i, f"P{i}") for i in range(1, 5)], "partner_id long, partner_name string")
    assert _rows(mt.inactive_partners(headers, partners), "partner_id") == [
        (1, "P1", dt.date(2022, 12, 2), 30),
        (3, "P3", dt.date(2022, 1, 1), 365),
        (4, "P4", None, None),
    ]


def test_cohorts(spark):
    headers = _purchases(
        spark, (1, 1, "2021-01-31"), (1, 2, "2021-01-01"), (1, 1, "2021-02-01"), (1, 1, "2021-02-28"), (1, 3, "2021-02-05"), (2, 1, "2021-02-05")
    )
    assert _rows(mt.cohort_retention(headers), "partner_id", "cohort_month", "month_offset") == [
        (1, "2021-01", 0, 2, 2, 1.0),
        (1, "2021-01", 1, 1, 2, 0.5),
        (1, "2021-02", 0, 1, 1, 1.0),
        (2, "2021-02", 0, 1, 1, 1.0),
    ]


def test_days_until_the_next_purchase(spark):
    headers = _purchases(
        spark, (1, 1, "2021-01-01"), (1, 1, "2021-01-01"), (1, 1, "2021-01-04"), (1, 1, "2021-01-14"), (1, 2, "2021-01-01"), (1, 2, "2021-01-06"),
        (1, 2, "2021-01-10"), (2, 1, "2021-01-02"),
    )
    assert _rows(mt.repurchase_interval(headers, "partner_id"), "partner_id") == [(1, 4, 2, 5.5, 4.5)]


def test_gold_customers_by_first_product(spark):
    days = [(1, 1, 11, "2021-01-01"), (1, 1, 12, "2021-02-01"), (1, 2, 12, "2021-01-01"), (1, 2, 11, "2021-01-01"), (1, 3, 11, "2021-01-01")]
    rows = spark.createDataFrame(
        [(p, c, i, dt.date.fromisoformat(day)) for p, c, i, day in days],
        "partner_id long, customer_id long, product_id long, order_day date",
    )
    gold = spark.createDataFrame([(1, True), (2, False)], "customer_id long, gold boolean")
    assert _rows(mt.gold_acquisition(rows, gold), "product_id") == [(11, 3, 1, pytest.approx(1 / 3)), (12, 1, 0, 0.0)]
