"""Curated orders, per-row commission and the monthly partner report.

The product chain (product -> subcategory -> category) and the geography chain
(branch -> city -> state) are joined among the dimensions first, then once to the
attributed items. The geography chain is built from fixed dimensions, which Spark
broadcasts. The product chain grows with the data and is met in a hash join, after which
the rows are grouped by order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerbook.functions import month_label, month_start
from partnerbook.operators.attribution import BASKET_ITEM
from partnerbook.operators.spread import spread

NORMALIZED_COLUMNS = (
    "order_key",
    "order_id",
    "partner_id",
    "customer_id",
    "branch_id",
    "city_id",
    "state_id",
    "product_id",
    "category_id",
    "subcategory_id",
    "order_day",
    "items",
    "order_value",
)
COMMISSION_COLUMNS = (
    "order_key",
    "order_id",
    "partner_id",
    "category_id",
    "order_day",
    "order_value",
    "partner_rate",
    "commission",
)
REPORT_COLUMNS = ("partner_id", "month", "gross", "bonus", "payable")

# Volume bonus: every full step of monthly commission earns the partner a reward.
BONUS_STEP = 10000
BONUS_REWARD = 100


def product_chain(products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """product_id -> subcategory_id, category_id; products whose chain breaks drop out."""
    return (
        products.select("product_id", "subcategory_id")
        .join(subcategories.select("subcategory_id", "category_id"), "subcategory_id")
        .join(categories.select("category_id"), "category_id")
    )


def join_products(rows: DataFrame, chain: DataFrame, tasks: int | None = None) -> DataFrame:
    """Add each order row's product chain, then put the rows of an order together again.

    A hash join streams the order rows past the products of its partition, so the rows of the
    busiest product are neither sorted nor held. Grouped by order, they are spread evenly.
    """
    return spread(rows.join(chain.hint("shuffle_hash"), "product_id"), tasks, "order_id")


def geography_chain(branches: DataFrame, cities: DataFrame, states: DataFrame) -> DataFrame:
    """branch_id -> city_id, state_id; a city listed twice yields one row per listing.

    Branches do not grow with the orders, so they are sent to the rows, which stay where they are.
    """
    return (
        branches.select("branch_id", "city_id")
        .join(cities.select("city_id", "state_id"), "city_id")
        .join(states.select("state_id"), "state_id")
        .hint("broadcast")
    )


def normalized_orders(
    attributed: DataFrame,
    products: DataFrame,
    subcategories: DataFrame,
    categories: DataFrame,
    branches: DataFrame,
    cities: DataFrame,
    states: DataFrame,
    tasks: int | None = None,
) -> DataFrame:
    """One curated row per order, product, partner and state.

    ``order_key`` joins the three ids with ``-`` so that different triples never
    collide; ``items`` lists the attributed lines sorted by quantity and price, and
    ``order_value`` keeps cents.
    """
    line = F.struct("product_id", "quantity", "unit_price")
    rows = join_products(attributed, product_chain(products, subcategories, categories), tasks).join(
        geography_chain(branches, cities, states), "branch_id"
    )
    return (
        rows.groupBy("order_id", "product_id", "partner_id", "state_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("branch_id").alias("branch_id"),
            F.min("city_id").alias("city_id"),
            F.min("category_id").alias("category_id"),
            F.min("subcategory_id").alias("subcategory_id"),
            F.min("order_day").alias("order_day"),
            F.array_sort(F.collect_list(line)).cast(f"array<{BASKET_ITEM}>").alias("items"),
            F.sum("line_total").cast("decimal(18,2)").alias("order_value"),
        )
        .withColumn(
            "order_key",
            F.concat_ws("-", F.col("order_id"), F.col("product_id"), F.col("partner_id")),
        )
        .select(*NORMALIZED_COLUMNS)
    )


def with_order_month(df: DataFrame) -> DataFrame:
    """Add ``order_month``, the first day of the order day's month (partition column)."""
    return df.withColumn("order_month", month_start("order_day"))


def commission_rows(normalized: DataFrame, categories: DataFrame) -> DataFrame:
    """Normalized rows with their category's rate and exact commission.

    Commission is ``order_value x partner_rate x 0.01`` in decimals, not rounded; a
    NULL rate gives a NULL commission.
    """
    return normalized.join(categories.select("category_id", "partner_rate"), "category_id", "left").withColumn(
        "commission",
        (F.col("order_value") * F.col("partner_rate") * F.lit(0.01).cast("decimal(3,2)")).cast(
            "decimal(38,6)"
        ),
    )


def order_commission(normalized: DataFrame, categories: DataFrame) -> DataFrame:
    """Commission on each curated order row at its category's rate."""
    return commission_rows(normalized, categories).select(*COMMISSION_COLUMNS)


def volume_bonus(total: Column, step: int = BONUS_STEP, reward: int = BONUS_REWARD) -> Column:
    """The reward for every full step in a month's commission."""
    # Dividing decimals rounds the quotient, which could complete a step; whole numbers do not.
    whole = F.floor(total).cast("bigint")
    return ((whole - F.pmod(whole, F.lit(step))) / F.lit(step) * F.lit(reward)).cast("bigint")


def partner_monthly_commission(
    commission: DataFrame, step: int = BONUS_STEP, reward: int = BONUS_REWARD
) -> DataFrame:
    """Gross commission, volume bonus and payable amount per partner and month.

    ``gross`` is the exact monthly sum rounded half away from zero to cents; the
    bonus counts the full steps in the unrounded sum; ``payable = gross - bonus``. The bonus
    is a discount because the partner pays the commission.
    """
    return (
        commission.groupBy("partner_id", month_label("order_day").alias("month"))
        .agg(F.sum("commission").alias("s"))
        .select(
            "partner_id",
            "month",
            F.round("s", 2).cast("decimal(18,2)").alias("gross"),
            volume_bonus(F.col("s"), step, reward).alias("bonus"),
        )
        .withColumn("payable", (F.col("gross") - F.col("bonus")).cast("decimal(18,2)"))
        .select(*REPORT_COLUMNS)
    )
