"""Current orders: merge every delivery into the latest, valid rows of each order.

Landing files repeat rows (a file delivered twice) and re-send whole orders later
with corrections. The current state of an order is its latest delivery: the header
rows whose ``received_at`` is the greatest among the order's header rows, and the
item rows of the same order with that same ``received_at``. An order whose latest
delivery holds an invalid row is set aside whole.

All steps are keyed by ``order_id``: one shuffle of each fact table on the order id
serves the window, the de-duplication and the joins that follow.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerbook.functions import line_total, order_day
from partnerbook.operators.spread import spread

HEADER_COLUMNS = (
    "order_id",
    "order_date",
    "partner_id",
    "customer_id",
    "branch_id",
    "amount_paid",
    "source_file",
    "received_at",
)
ITEM_COLUMNS = ("order_id", "product_id", "quantity", "unit_price", "source_file", "received_at")

CURRENT_HEADER_COLUMNS = (
    "order_id",
    "partner_id",
    "customer_id",
    "branch_id",
    "amount_paid",
    "order_day",
    "received_at",
)
CURRENT_ITEM_COLUMNS = (
    "order_id",
    "product_id",
    "quantity",
    "unit_price",
    "line_total",
    "order_day",
    "received_at",
)

# Reasons a landing row makes its order unusable, in the order they are tested.
HEADER_REASONS = (
    ("missing_partner", "partner_id IS NULL"),
    ("missing_customer", "customer_id IS NULL"),
    ("missing_amount", "amount_paid IS NULL"),
    ("bad_order_date", "order_day IS NULL"),
)
ITEM_REASONS = (
    ("missing_product", "product_id IS NULL"),
    ("missing_price", "unit_price IS NULL"),
    ("bad_quantity", "quantity IS NULL OR quantity < 1"),
)


def _first_reason(reasons: tuple[tuple[str, str], ...]) -> Column:
    expr = None
    for name, test in reasons:
        cond = F.expr(test)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


@dataclass
class LatestDelivery:
    """The latest delivery of every order, valid or not, exact repeats once.

    ``rows`` holds header rows (``kind = 'h'``) and item rows (``kind = 'i'``) of each
    order's latest delivery with their ``reason`` (NULL for a sound row), the order's
    ``bad`` flag, ``header_count`` and order day; item rows of orders without any
    header row are kept apart with ``kind = 'x'``.
    """

    rows: DataFrame

    def current_headers(self, with_count: bool = False) -> DataFrame:
        cols = list(CURRENT_HEADER_COLUMNS) + (["header_count"] if with_count else [])
        return self.rows.where((F.col("kind") == "h") & ~F.col("bad")).select(*cols)

    def current_items(self, with_count: bool = False) -> DataFrame:
        cols = list(CURRENT_ITEM_COLUMNS) + (["header_count"] if with_count else [])
        return (
            self.rows.where((F.col("kind") == "i") & ~F.col("bad"))
            .withColumn("line_total", line_total())
            .withColumn("order_day", F.col("day_of_order"))
            .select(*cols)
        )


def _typed_null(df: DataFrame, column: str) -> Column:
    return F.lit(None).cast(df.schema[column].dataType).alias(column)


def tagged_rows(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Header rows (``kind = 'h'``) and item rows (``kind = 'i'``) as one table or stream."""
    item_only = ("product_id", "quantity", "unit_price")
    header_only = ("order_date", "partner_id", "customer_id", "branch_id", "amount_paid")
    headers = order_headers.select(
        F.lit("h").alias("kind"),
        *HEADER_COLUMNS,
        *[_typed_null(order_items, c) for c in item_only],
    )
    items = order_items.select(
        F.lit("i").alias("kind"),
        "order_id",
        *[_typed_null(order_headers, c) for c in header_only],
        *item_only,
        "source_file",
        "received_at",
    )
    return headers.unionByName(items)


def latest_delivery(order_headers: DataFrame, order_items: DataFrame, tasks: int | None = None) -> LatestDelivery:
    """Find each order's latest delivery and judge whether the order can be used."""
    return latest_of_tagged(tagged_rows(order_headers, order_items), tasks)


def latest_of_tagged(delivered: DataFrame, tasks: int | None = None) -> LatestDelivery:
    """The latest deliveries among header and item rows that ``tagged_rows`` put together.

    Both kinds are handled in one pass keyed by ``order_id``: a single shuffle and a single
    sort serve the removal of exact repeats, the latest-delivery window and the per-order
    validity flags. ``tasks`` is how many tasks the rows need (see :mod:`.spread`).
    """
    order = Window.partitionBy("order_id")
    is_header = F.col("kind") == "h"
    rows = (
        once(spread(delivered, tasks, "order_id"), "order_id").withColumns(
            {
                "latest_at": F.max(F.when(is_header, F.col("received_at"))).over(order),
                "latest_item_at": F.max("received_at").over(order),
            }
        )
        .where(
            (F.col("received_at") == F.col("latest_at"))
            | (F.col("latest_at").isNull() & (F.col("received_at") == F.col("latest_item_at")))
        )
        .withColumn("kind", F.when(F.col("latest_at").isNull(), F.lit("x")).otherwise(F.col("kind")))
        .drop("latest_at", "latest_item_at")
    )
    return LatestDelivery(rows=_with_judgement(rows, "order_id"))


def once(rows: DataFrame, *key: str) -> DataFrame:
    """The rows with exact repeats once, sorted so that windows over ``key`` need no other sort.

    ``rows`` has a ``kind`` that is never null.
    """
    alike = Window.partitionBy(*key, *[c for c in rows.columns if c not in key]).orderBy(key[0])
    return rows.withColumn("before", F.lag("kind").over(alike)).where("before IS NULL").drop("before")


def judged(rows: DataFrame, *key: str) -> DataFrame:
    """The rows of deliveries told apart by ``key``, exact repeats once, each delivery judged as a whole."""
    return _with_judgement(once(rows, *key), *key)


def _with_judgement(rows: DataFrame, *key: str) -> DataFrame:
    delivery = Window.partitionBy(*key)
    is_header = F.col("kind") == "h"
    reason = F.when(is_header, _first_reason(HEADER_REASONS)).otherwise(_first_reason(ITEM_REASONS))
    return (
        rows.withColumn("order_day", F.when(is_header, order_day("order_date")))
        .withColumn("reason", F.when(F.col("kind") == "x", F.lit("no_header")).otherwise(reason))
        .withColumns(
            {
                "bad": F.bool_or(F.col("reason").isNotNull()).over(delivery),
                "header_count": F.count(F.when(is_header, F.lit(1))).over(delivery),
                "day_of_order": F.min("order_day").over(delivery),
            }
        )
    )


def current_order_headers(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Current header rows: latest delivery per order, repeats once, invalid orders out."""
    return latest_delivery(order_headers, order_items).current_headers()


def current_order_items(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Current item rows of the kept orders, with exact line totals and the order day."""
    return latest_delivery(order_headers, order_items).current_items()


def current_orders(order_headers: DataFrame, order_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current headers and current items, built from one shared latest-delivery plan."""
    delivery = latest_delivery(order_headers, order_items)
    return delivery.current_headers(), delivery.current_items()


def invalid_rows(delivery: LatestDelivery) -> DataFrame:
    """Landing rows of the orders left out of the current tables, each with a reason.

    Rows come from each order's latest delivery, exact repeats once. A row that is
    itself sound but belongs to a rejected order gets ``order_rejected``. Item rows
    of an order that has no header rows at all get ``no_header``; for them the latest
    delivery is the greatest ``received_at`` among their own rows.
    """
    return delivery.rows.where(F.col("bad")).select(
        F.when(F.col("kind") == "h", F.lit("order_headers")).otherwise(F.lit("order_items")).alias("table_name"),
        "order_id",
        "source_file",
        "received_at",
        F.coalesce("reason", F.lit("order_rejected")).alias("reason"),
    )


def quarantine_invalid_rows(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """The rows that ``invalid_rows`` finds among delivered headers and items."""
    return invalid_rows(latest_delivery(order_headers, order_items))
