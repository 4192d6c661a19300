"""The seven-order example worked out by hand, in both profiles."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from partnerbook.chain import CommissionChain
from partnerbook.operators import as_written as aw
from partnerbook.operators.attribution import order_partner_baskets, untrackable_orders
from tests.fixtures import seven_orders


def test_documented_report(spark):
    chain = CommissionChain(seven_orders(spark))
    rows = {(r.partner_id, r.month): (r.gross, r.bonus, r.payable) for r in chain.report.collect()}
    assert rows == {
        (1, "2021-03"): (D("20.41"), 0, D("20.41")),
        (2, "2021-03"): (D("3.60"), 0, D("3.60")),
        (3, "2021-03"): (D("12000.00"), 100, D("11900.00")),
    }


def test_documented_curated_rows(spark):
    chain = CommissionChain(seven_orders(spark))
    normalized = chain.normalized
    assert normalized.count() == 9
    assert normalized.agg(F.sum("order_value")).first()[0] == D("200450.10")
    assert order_partner_baskets(chain.attributed).count() == 8
    assert [r.order_id for r in untrackable_orders(chain.current_headers, chain.current_items).collect()] == [3]
    keys = [r.order_key for r in normalized.collect()]
    assert "4-12-1" in keys and len(set(keys)) == len(keys)


def test_as_written_report(spark):
    chain = CommissionChain(seven_orders(spark))
    assert chain.normalized_as_written.count() == 17
    assert chain.normalized_as_written.agg(F.sum("order_value")).first()[0] == 201120.0
    rows = sorted(
        (r.partner_id, r.month_label, round(r.gross, 2), r.bonus, round(r.payable, 2))
        for r in aw.partner_commission_as_written(chain.commission_as_written).collect()
    )
    assert rows == [
        (1, "2021-3", 46.8, 0, 46.8),
        (2, "2021-3", 20.4, 0, 20.4),
        (3, "2021-3", 6000.0, 0, 6000.0),
        (3, "2021-3", 6000.0, 0, 6000.0),
    ]


def test_as_written_untrackable_is_the_same_order(spark):
    lt = seven_orders(spark)
    found = aw.untrackable_orders_as_written(lt.order_headers, lt.order_items).collect()
    assert [r.order_id for r in found] == [3]


def test_payable_plus_bonus_is_gross(spark):
    report = CommissionChain(seven_orders(spark)).report
    assert report.where(F.col("payable") + F.col("bonus") != F.col("gross")).count() == 0
