"""Reports for partners, worked out by hand on made-up rows, and forecasts against what came true."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from partnerbook import queries as Q
from partnerbook.operators import partner_reports as pr

HEADERS = "order_id long, partner_id long, customer_id long, order_day date"


def _headers(spark, *rows):
    return spark.createDataFrame([(i, p, c, dt.date.fromisoformat(day)) for i, (p, c, day) in enumerate(rows)], HEADERS)


def test_loyalty_beside_the_market(spark):
    headers = _headers(
        spark, (1, 1, "2021-01-05"), (1, 1, "2021-01-05"), (1, 1, "2021-02-04"), (1, 2, "2021-02-10"), (1, 2, "2021-02-14"),
        (2, 1, "2021-02-01"),
    )
    gold = spark.createDataFrame([(2, True), (1, None)], "customer_id long, gold boolean")
    rows = pr.beside_the_market(pr.loyalty_figures(headers, gold)).orderBy("partner_id", "month").collect()
    assert [tuple(r) for r in rows] == [
        (1, "2021-01", 1, 1, 0.0, 0.0, None, 0.0, 0.0, None),
        (1, "2021-02", 2, 1, 0.5, 1.0, 17.0, pytest.approx(1 / 3), 0.5, 17.0),
        (2, "2021-02", 1, 1, 0.0, 0.0, None, pytest.approx(1 / 3), 0.5, 17.0),
    ]


def test_income_stays_the_same_under_the_plan(spark):
    schema = "partner_id long, month string, revenue decimal(38,2), payable decimal(18,2)"
    rows = [(1, "2021-01", D(9999), D(500)), (2, "2021-01", D(10000), D(300)), (3, "2021-01", D(100000), D(4000))]
    planned = pr.performance_commission_plan(spark.createDataFrame(rows, schema)).orderBy("partner_id").collect()
    assert sum(r.plan_payable for r in planned) == pytest.approx(4800)
    assert [planned[0].plan_rate - r.plan_rate for r in planned] == pytest.approx([0, 0.5, 1])
    free = pr.performance_commission_plan(spark.createDataFrame([(1, "2021-01", D(0), D(0))], schema)).first()
    assert free.plan_rate is None and free.plan_payable is None


def test_later_commission_elsewhere(spark):
    headers = _headers(spark, (1, 1, "2021-01-05"), (2, 1, "2021-01-05"), (3, 1, "2021-03-01"), (3, 2, "2021-03-01"))
    sales = [
        (1, 1, "2021-01-05", "1.5"), (1, 2, "2021-01-05", "2"), (1, 2, "2021-02-01", "4"), (1, 3, "2021-03-01", "8"),
        (1, 3, "2021-03-01", None),
    ]
    sales = spark.createDataFrame(
        [(c, p, dt.date.fromisoformat(day), v and D(v)) for c, p, day, v in sales],
        "customer_id long, partner_id long, order_day date, commission decimal(38,6)",
    )
    found = pr.partner_acquisition_value(headers, sales).orderBy("partner_id").collect()
    assert [tuple(r) for r in found] == [(1, 1, D("1.5"), 12), (2, 1, 6, 8), (3, 1, 0, 0)]


def test_proposals_fill_the_gaps_of_a_catalogue(spark):
    sold = [(1, p, 7) for p in (1, 2, 5)] + [(2, p, 7) for p in range(1, 9)] + [(2, 20, 8), (3, 9, 7)]
    soon = [(p, float(p // 3), 10 - p) for p in range(1, 9)] + [(20, 1.0, 1)]
    sold = spark.createDataFrame(sold, "partner_id long, product_id long, subcategory_id long")
    soon = spark.createDataFrame(soon, "product_id long, median_days double, intervals long")
    found = {}
    for r in pr.partner_catalogue_proposals(sold, soon, n=3).orderBy("partner_id", "rank").collect():
        found.setdefault(r.partner_id, []).append(r.product_id)
    assert found == {1: [3, 4, 6], 3: [1, 2, 3]}


def test_forecast_follows_season_and_share(spark):
    days = [f"{year}-{month:02d}-03" for year in (2020, 2021, 2022) for month in range(1, 13)]
    rows = [(p, 1, day) for day in days for p in (1, 1, 2) for _ in range(3 if day[5:7] == "11" else 1)]
    rows += [(3, 1, "2021-12-01"), (4, 1, "2022-07-01")]
    found = pr.partner_sales_forecast(_headers(spark, *rows)).collect()
    assert {r.partner_id for r in found} == {1, 2} and len(found) == 12
    november = {r.partner_id: r for r in found if r.month == "2022-11"}
    assert november[1].orders == 6 and november[1].forecast == pytest.approx(6, rel=0.05)
    assert november[2].orders == 3 and november[2].forecast == pytest.approx(3, rel=0.05)
    first = pr.partner_sales_forecast(_headers(spark, (1, 1, "2022-06-30"))).collect()
    assert [r.forecast for r in first] == pytest.approx([1 / 6] * 6)


def test_forecast_beats_the_recent_average(spark, sf_medium):
    forecast = Q.partner_sales_forecast(spark, sf_medium)
    recent = Q.current_order_headers(spark, sf_medium).where("order_day BETWEEN '2022-01-01' AND '2022-06-30'")
    recent = recent.groupBy("partner_id").agg((F.count_distinct("order_id") / 6).alias("usual"))
    error, plain = forecast.join(recent, "partner_id").agg(
        F.sum(F.abs(F.col("forecast") - F.col("orders"))), F.sum(F.abs(F.col("usual") - F.col("orders")))
    ).first()
    assert error <= 0.8 * plain
