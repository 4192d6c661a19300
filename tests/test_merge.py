"""Order store: days and micro-batches that stop, resume and repeat end at the batch result."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from partnerbook.chain import CommissionChain
from partnerbook.operators.current import tagged_rows
from partnerbook.plans.merge import OrderStore, merge_daily_batches
from partnerbook.session import run_folder
from partnerbook.sources import Landing
from partnerbook.streaming import orders as so
from tests.fixtures import HEADER_SCHEMA, ITEM_SCHEMA, MemoryLanding, seven_orders


def same(got, want) -> bool:
    want = want.select(*got.columns)
    return sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_a_stopped_run_resumes_and_late_rows_are_taken_in(spark, sf_small):
    lt = Landing(spark, sf_small)
    late = F.col("order_id") % 500 == 0
    root = run_folder(spark, "t-merge")
    first = merge_daily_batches(spark, lt.order_headers.where(~late), lt.order_items.where(~late), root, stop_after=300)
    assert len(first.deliveries.batches()) == 300
    merge_daily_batches(spark, lt.order_headers.where(~late), lt.order_items.where(~late), root)
    store = merge_daily_batches(spark, lt.order_headers, lt.order_items, root)
    chain = CommissionChain(lt)
    assert same(store.current_headers(), chain.current_headers)
    assert same(store.current_items(), chain.current_items)


def delivery(spark, received, header, item):
    """One made-up order as delivered on a day: tagged header and item rows."""
    at = dt.datetime.fromisoformat(received)
    headers = spark.createDataFrame([(*header, "h.psv", at)], HEADER_SCHEMA)
    items = spark.createDataFrame([(*item, "i.psv", at)], ITEM_SCHEMA)
    return headers, items


@pytest.fixture
def batches(spark):
    """An order, its correction from May to June, a late older delivery, a repeat, another order."""

    def order(received, number, day, amount):
        return delivery(
            spark, received, (number, day, 1, 1, 1, D(amount)), (number, 11, 1, D(amount))
        )

    return [
        order("2021-05-03", 1, "2021-05-02", "200000.00"),
        order("2021-06-03", 1, "2021-06-02", "300000.00"),
        order("2021-05-20", 1, "2021-05-02", "250000.00"),
        order("2021-06-03", 1, "2021-06-02", "300000.00"),
        order("2021-08-03", 2, "2021-08-02", "10.00"),
    ]


class Stopped(Exception):
    """Stands for a lost driver."""


@pytest.mark.parametrize("stop", ["after the store", "inside a write"])
def test_results_of_replayed_batches_equal_the_batch_job(spark, batches, stop, monkeypatch):
    store = OrderStore(spark, run_folder(spark, "t-store"), batches[0][0].schema, batches[0][1].schema)
    dimensions = seven_orders(spark)
    sales, idle_sales = (so.daily_sales_table(spark, run_folder(spark, "t-sales")) for _ in range(2))
    commission = so.commission_table(spark, run_folder(spark, "t-commission"))
    alerts = so.alerts_table(spark, run_folder(spark, "t-alerts"))
    follow_ups = (
        so.daily_sales_follow_up(sales),
        so.monthly_commission_follow_up(commission, dimensions),
        so.idle_alerts_follow_up(idle_sales, alerts),
    )

    def lost(*_):
        raise Stopped

    for number, (headers, items) in enumerate(batches):
        rows, batch = tagged_rows(headers, items), f"{number:012d}"
        if stop == "after the store":
            store.apply(rows, batch)
        else:
            with monkeypatch.context() as patch, pytest.raises(Stopped):
                patch.setattr(DataFrameWriter, "parquet", lost)
                store.apply(rows, batch)
            store.apply(rows, batch)
            with monkeypatch.context() as patch, pytest.raises(Stopped):
                patch.setattr(DataFrameWriter, "parquet", lost)
                follow_ups[0](store, batch)
        for _ in range(2):
            store.apply(rows, batch)
            for follow_up in follow_ups:
                follow_up(store, batch)

    headers, items = batches[0]
    for more_headers, more_items in batches[1:]:
        headers, items = headers.union(more_headers), items.union(more_items)
    tables = dimensions.tables | {"order_headers": headers, "order_items": items}
    chain = CommissionChain(MemoryLanding(spark, tables))
    assert same(store.current_headers(), chain.current_headers)
    assert same(so.read_report(commission), chain.report)
    assert sorted(map(tuple, so.read_daily_sales(sales).collect())) == [
        (1, dt.date(2021, 6, 2), 1, 1, D("300000.00")),
        (1, dt.date(2021, 8, 2), 1, 1, D("10.00")),
    ]
    assert list(map(tuple, alerts.read_latest().collect())) == [(1, dt.date(2021, 6, 2), dt.date(2021, 8, 2), 61)]


def test_only_orders_delivered_before_are_looked_up_again(spark):
    def orders(received, numbers):
        """Made-up orders delivered on one day."""
        at = dt.datetime.fromisoformat(received)
        headers = [(n, "2021-05-02", n % 7, n, 1, D(n), "h.psv", at) for n in numbers]
        items = [(n, 11, 1, D(n), "i.psv", at) for n in numbers]
        return spark.createDataFrame(headers, HEADER_SCHEMA), spark.createDataFrame(items, ITEM_SCHEMA)

    first, second = orders("2021-05-03", range(3000)), orders("2021-06-03", range(2999, 9000))
    store = OrderStore(spark, run_folder(spark, "t-known"), first[0].schema, first[1].schema, parts=1)
    store.apply(tagged_rows(*first), "1")
    store.apply(tagged_rows(*second), "2")
    # The new orders are too many to be sent to every task, the one that is known is not.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "5000")
    try:
        before, after = store.around("2")
        for delivery_of in (before, after):
            plan = delivery_of.rows._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert [r[0] for r in before.current_headers().select("order_id").collect()] == [2999]
        assert after.current_headers().count() == 6001
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
