"""Bills for partners: what each monthly run changes against the run before.

A run takes place at midnight on the first day of a month and sees all deliveries received
before. Reports as of all runs come from one pass over the deliveries: each is in force
from the first run that sees it until the first run that sees a later delivery of its
order. So a delivery adds its commission at one run and takes it back at another, however
many runs there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerbook.functions import month_label
from partnerbook.operators.attribution import attribute_within_orders
from partnerbook.operators.current import judged, tagged_rows
from partnerbook.operators.curation import geography_chain, join_products, product_chain, volume_bonus
from partnerbook.operators.spread import spread
from partnerbook.sources import Landing

DETAIL_COLUMNS = ("run_day", "partner_id", "month", "order_id", "commission_before", "commission_after")
LEDGER_COLUMNS = ("run_day", "partner_id", "month", "gross_change", "bonus_change", "payable_change")
HISTORY_COLUMNS = ("order_id", "partner_id", "customer_id", "branch_id", "amount_paid", "order_day", "valid_from", "valid_to")
ITEM_HISTORY_COLUMNS = ("order_id", "product_id", "quantity", "unit_price", "valid_from", "valid_to")


def delivery_spans(order_headers: DataFrame, order_items: DataFrame, tasks: int | None = None) -> DataFrame:
    """Header and item rows of all deliveries with ``valid_from`` and ``valid_to``, the next delivery of the order.

    A delivery is the header rows of an order with one ``received_at`` and the item rows
    with the same; item rows without such header rows belong to none and drop out.
    """
    times = F.collect_set(F.when(F.col("kind") == "h", F.col("received_at"))).over(Window.partitionBy("order_id"))
    rows = spread(tagged_rows(order_headers, order_items), tasks, "order_id").withColumn("times", times)
    later = F.filter("times", lambda t: t > F.col("received_at"))
    return (
        rows.where(F.array_contains("times", F.col("received_at")))
        .withColumns({"valid_from": F.col("received_at"), "valid_to": F.array_min(later)})
        .drop("times")
    )


def delivery_history(spans: DataFrame) -> DataFrame:
    """All rows of the deliveries without invalid rows, with the time in which they were in force."""
    return judged(spans, "order_id", "valid_from").where(~F.col("bad"))


def _first_run_after(received: str) -> Column:
    return F.add_months(F.trunc(F.to_date(received), "MM"), 1)


def commission_changes(landing: Landing) -> DataFrame:
    """Per run, partner, month and order: commission at the run before and at this run, where they differ."""
    spans = delivery_spans(landing.order_headers, landing.order_items, landing.tasks)
    runs = spans.withColumns({"run_from": _first_run_after("valid_from"), "run_to": _first_run_after("valid_to")})
    # A delivery that the next run already finds replaced never counts.
    seen = runs.where("run_to IS NULL OR run_from < run_to").drop("valid_from", "valid_to")
    attributed = attribute_within_orders(judged(seen, "order_id", "run_from"), "run_from", "run_to")
    rates = landing.categories.select("category_id", "partner_rate")
    products = product_chain(landing.products, landing.subcategories, landing.categories)
    rows = (
        join_products(attributed, products, landing.tasks)
        .join(geography_chain(landing.branches, landing.cities, landing.states), "branch_id")
        .join(rates, "category_id")
    )
    charged = (F.col("line_total") * F.col("partner_rate") * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(38,6)")
    zero = F.lit(0).cast("decimal(38,6)")
    posts = F.array(
        F.struct(F.col("run_from").alias("run_day"), zero.alias("before"), charged.alias("after")),
        F.struct(F.col("run_to").alias("run_day"), charged.alias("before"), zero.alias("after")),
    )
    return (
        rows.select("partner_id", month_label("order_day").alias("month"), "order_id", F.inline(posts))
        .where("run_day IS NOT NULL")
        .groupBy("run_day", "partner_id", "month", "order_id")
        .agg(*[F.coalesce(F.sum(side), zero).alias(f"commission_{side}") for side in ("before", "after")])
        .where("commission_before != commission_after")
        .select(*DETAIL_COLUMNS)
    )


def commission_ledger(changes: DataFrame) -> DataFrame:
    """What each run posts per partner and month, from the changes of single orders.

    Gross is rounded and the bonus counted on the month's whole sum at each run, so the
    postings of a month always add up to its latest report.
    """
    moved = changes.groupBy("run_day", "partner_id", "month").agg(
        F.sum(F.col("commission_after") - F.col("commission_before")).alias("moved")
    )
    runs = Window.partitionBy("partner_id", "month").orderBy("run_day")
    total = F.sum("moved").over(runs).cast("decimal(38,6)")
    reports = moved.withColumn("total", total).withColumns(
        {"gross": F.round("total", 2).cast("decimal(38,2)"), "bonus": volume_bonus(F.col("total"))}
    )
    change = lambda name: F.col(name) - F.coalesce(F.lag(name).over(runs), F.lit(0))
    return (
        reports.withColumns(
            {"gross_change": change("gross").cast("decimal(38,2)"), "bonus_change": change("bonus").cast("bigint")}
        )
        .where("gross_change != 0 OR bonus_change != 0")
        .withColumn("payable_change", (F.col("gross_change") - F.col("bonus_change")).cast("decimal(38,2)"))
        .select(*LEDGER_COLUMNS)
    )
