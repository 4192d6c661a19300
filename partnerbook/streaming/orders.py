"""Streaming current orders and the results kept up to date from them.

Header and item deliveries arrive as two streams; they are combined into one stream
of tagged rows so that each micro-batch is applied to the order store as a whole.
Follow-ups then add what the batch changed in results derived from the orders: they
compare the batch's own orders before and after it, and add up the differences.

Every table has a partition for each micro-batch, so a replay after a stop overwrites what
it had written and repeats nothing. The store, the results and the stream's checkpoint
belong together: a new checkpoint needs new folders for all of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from partnerbook.chain import CommissionChain
from partnerbook.operators.curation import partner_monthly_commission
from partnerbook.operators.current import LatestDelivery, tagged_rows
from partnerbook.plans.batch_table import BatchTable, summed_changes
from partnerbook.plans.merge import OrderStore
from partnerbook.sources import Landing

FollowUp = Callable[[OrderStore, str], None]


def start_current_orders(
    headers: DataFrame,
    items: DataFrame,
    store: OrderStore,
    checkpoint: str,
    follow_ups: tuple[FollowUp, ...] = (),
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the store's current tables up to date as deliveries stream in."""

    def handle(rows: DataFrame, batch_id: int) -> None:
        batch = f"{batch_id:012d}"
        store.apply(rows, batch)
        for follow_up in follow_ups:
            follow_up(store, batch)

    writer = tagged_rows(headers, items).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _table(spark: SparkSession, folder: str, schema: str) -> BatchTable:
    return BatchTable(spark, folder, StructType.fromDDL(schema))


def daily_sales_table(spark: SparkSession, folder: str) -> BatchTable:
    """Changes of each partner's daily sales."""
    schema = "partner_id bigint, order_day date, orders bigint, header_rows bigint, amount decimal(38,2)"
    return _table(spark, folder, schema)


def daily_sales(current_headers: DataFrame) -> DataFrame:
    """Per partner and day: distinct orders, header rows and amount paid."""
    return current_headers.groupBy("partner_id", "order_day").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("header_rows"),
        F.sum("amount_paid").cast("decimal(38,2)").alias("amount"),
    )


def daily_sales_follow_up(sales: BatchTable) -> FollowUp:
    """Keep daily sales; late rows and corrections count on their own day."""

    def follow_up(store: OrderStore, batch: str) -> None:
        before, after = (daily_sales(d.current_headers()) for d in store.around(batch))
        sales.add(summed_changes(before, after, ("partner_id", "order_day")), batch)

    return follow_up


def read_daily_sales(sales: BatchTable) -> DataFrame:
    """Daily sales after all batches so far."""
    totals = sales.read().groupBy("partner_id", "order_day").agg(
        F.sum("orders").alias("orders"),
        F.sum("header_rows").alias("header_rows"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"),
    )
    return totals.where("header_rows > 0")


def commission_table(spark: SparkSession, folder: str) -> BatchTable:
    """Changes of each partner's exact monthly commission."""
    schema = "partner_id bigint, order_day date, commission decimal(38,6), lines bigint, charged bigint"
    return _table(spark, folder, schema)


def monthly_commission_follow_up(commission: BatchTable, dimensions: Landing) -> FollowUp:
    """Keep the exact commission per partner and month (kept as the month's first day).

    Commission is taken at the rates in ``dimensions`` when the batch is applied; build the
    log anew when rates are to change for orders already counted.
    """

    def charged(delivery: LatestDelivery) -> DataFrame:
        rows = CommissionChain(dimensions, delivery).commission
        return rows.groupBy("partner_id", F.trunc("order_day", "month").alias("order_day")).agg(
            F.coalesce(F.sum("commission"), F.lit(0)).cast("decimal(38,6)").alias("commission"),
            F.count(F.lit(1)).alias("lines"),
            F.count("commission").alias("charged"),
        )

    def follow_up(store: OrderStore, batch: str) -> None:
        before, after = map(charged, store.around(batch))
        commission.add(summed_changes(before, after, ("partner_id", "order_day")), batch)

    return follow_up


def read_report(commission: BatchTable) -> DataFrame:
    """The monthly report after all batches so far, each bonus from the month's whole sum."""
    totals = commission.read().groupBy("partner_id", "order_day").agg(
        F.sum("lines").alias("lines"),
        F.when(F.sum("charged") > 0, F.sum("commission")).cast("decimal(38,6)").alias("commission"),
    )
    return partner_monthly_commission(totals.where("lines > 0"))


def alerts_table(spark: SparkSession, folder: str) -> BatchTable:
    """Alerts as they stand after each batch."""
    return _table(spark, folder, "partner_id bigint, idle_from date, idle_until date, idle_days int")


def idle_alerts(sale_days: DataFrame, gap_days: int) -> DataFrame:
    """Consecutive sale days of a partner that are at least ``gap_days`` apart."""
    step = Window.partitionBy("partner_id").orderBy("order_day")
    return (
        sale_days.select("partner_id", "order_day")
        .distinct()
        .withColumn("idle_from", F.lag("order_day").over(step))
        .where(F.col("idle_from").isNotNull())
        .select(
            "partner_id",
            "idle_from",
            F.col("order_day").alias("idle_until"),
            F.datediff("order_day", "idle_from").cast("int").alias("idle_days"),
        )
        .where(F.col("idle_days") >= gap_days)
    )


def idle_alerts_follow_up(sales: BatchTable, alerts: BatchTable, gap_days: int = 30) -> FollowUp:
    """Keep the alerts of partners whose sales resume after a gap of ``gap_days`` or more.

    They follow from the daily sales, which are kept in ``sales``: one row per partner and
    day however many orders there are. An alert that a late row invalidates disappears.
    """
    keep_sales = daily_sales_follow_up(sales)

    def follow_up(store: OrderStore, batch: str) -> None:
        keep_sales(store, batch)
        alerts.add(idle_alerts(read_daily_sales(sales), gap_days), batch)

    return follow_up
