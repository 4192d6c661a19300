"""Bills and delivery history against reports made from what had arrived at the time."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from partnerbook import queries as Q
from partnerbook.chain import CommissionChain
from partnerbook.operators.billing import commission_changes, commission_ledger, delivery_history, delivery_spans
from partnerbook.plans import billing as bl
from partnerbook.sources import Landing, ReceivedBefore
from tests.fixtures import HEADER_SCHEMA, ITEM_SCHEMA, MemoryLanding, seven_orders

RUNS = [dt.datetime(2020, 3, 1), dt.datetime(2022, 7, 1), dt.datetime(2030, 1, 1)]


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_postings_add_up_to_the_report_of_every_run(spark, folder):
    ledger = commission_ledger(commission_changes(Landing(spark, folder))).cache()
    for run in RUNS:
        sums = ledger.where(F.col("run_day") <= run.date()).groupBy("partner_id", "month").agg(
            *[F.sum(f"{name}_change").cast("decimal(18,2)").alias(name) for name in ("gross", "bonus", "payable")]
        )
        report = CommissionChain(ReceivedBefore(spark, folder, cut=run)).report
        assert _same(sums.where("gross != 0"), report.where("gross != 0").withColumn("bonus", F.col("bonus").cast("decimal(18,2)")))


def test_details_are_the_orders_whose_commission_changed(spark, folder):
    run, before = dt.datetime(2022, 7, 1), dt.datetime(2022, 6, 1)

    def sums(cut, name):
        commission = CommissionChain(ReceivedBefore(spark, folder, cut=cut)).commission
        month = F.date_format("order_day", "yyyy-MM").alias("month")
        return commission.groupBy("partner_id", month, "order_id").agg(F.sum("commission").cast("decimal(38,6)").alias(name))

    both = sums(before, "b").join(sums(run, "a"), ["partner_id", "month", "order_id"], "full").fillna(0)
    found = commission_changes(Landing(spark, folder)).where(F.col("run_day") == run.date()).drop("run_day")
    assert _same(found, both.where("a != b")) and not found.isEmpty()


def _corrected(spark) -> MemoryLanding:
    """The seven made-up orders, of which the first is halved in May and made invalid in June."""
    tables = seven_orders(spark).tables
    headers, items = [], []
    for at, paid in ((dt.datetime(2021, 5, 1), D("50.20")), (dt.datetime(2021, 6, 30, 23), None)):
        headers.append((1, "2021-03-05", 1, 1, 1, paid, "hdr.psv", at))
        items.append((1, 11, 1, D("50.20"), "itm.psv", at))
    more = {"order_headers": spark.createDataFrame(headers, HEADER_SCHEMA), "order_items": spark.createDataFrame(items, ITEM_SCHEMA)}
    return MemoryLanding(spark, tables | {name: tables[name].union(df) for name, df in more.items()})


def test_a_correction_is_posted_once_by_the_run_that_first_sees_it(spark):
    landing = _corrected(spark)
    early = MemoryLanding(spark, landing.tables | {
        name: landing.tables[name].where("received_at < '2021-05-20'") for name in ("order_headers", "order_items")
    })
    warehouse = Q.new_warehouse(spark, "t-billing")
    warehouse.create_zones()
    ledger = lambda: [tuple(r) for r in warehouse.table(warehouse.curated, bl.LEDGER_TABLE).where("partner_id = 1").select(
        F.col("run_day").cast("string"), "month", "gross_change", "bonus_change", "payable_change").orderBy("run_day").collect()]
    for seen, expected in ((early, 2), (early, 2), (landing, 3), (landing, 3)):
        bl.post_bills(warehouse, seen)
        assert ledger() == [
            ("2021-04-01", "2021-03", D("20.41"), 0, D("20.41")),
            ("2021-06-01", "2021-03", D("-3.01"), 0, D("-3.01")),
            ("2021-07-01", "2021-03", D("-3.01"), 0, D("-3.01")),
        ][:expected]


def test_history_holds_the_current_headers_of_every_moment(spark, folder):
    landing = Landing(spark, folder)
    history = delivery_history(delivery_spans(landing.order_headers, landing.order_items)).where("kind = 'h'").cache()
    columns = ["order_id", "partner_id", "customer_id", "branch_id", "amount_paid", "order_day"]
    for moment in RUNS:
        then = history.where((F.col("valid_from") < F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(moment))))
        current = CommissionChain(ReceivedBefore(spark, folder, cut=moment)).current_headers
        assert _same(then.select(columns), current.select(columns))


def test_later_deliveries_only_end_open_spans(spark):
    landing = _corrected(spark)
    warehouse = Q.new_warehouse(spark, "t-history")
    warehouse.create_zones()
    bl.write_history(warehouse, seven_orders(spark))
    bl.write_history(warehouse, landing)
    rows = warehouse.table(warehouse.curated, bl.HEADER_HISTORY_TABLE)
    assert rows.count() == 11 and rows.where("valid_to IS NOT NULL").select("order_id").distinct().collect() == [(1,)]
    assert warehouse.table(warehouse.curated, bl.ITEM_HISTORY_TABLE).where("order_id = 1").count() == 2
