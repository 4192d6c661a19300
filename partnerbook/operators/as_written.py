"""The commission chain exactly as the original jobs compute it.

This profile reproduces the original behaviour, kept to measure how far it is from
the documented rules: rows are used as delivered (repeats and older deliveries
included), amounts are compared as binary doubles, every header is paired with
every item of its order and the matched pairs are added again, values are rounded
to whole units, keys are concatenated without separators, a flat six percent is
charged and the monthly bonus is applied per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerbook.functions import as_double, order_day, unpadded_month_label
from partnerbook.operators.curation import geography_chain, join_products, product_chain
from partnerbook.operators.spread import spread

FLAT_RATE = 6
PAIR_COLUMNS = (
    "order_id",
    "partner_id",
    "customer_id",
    "branch_id",
    "amount_paid",
    "order_day",
    "product_id",
    "quantity",
    "unit_price",
)
GROUP_KEYS = (
    "product_id",
    "order_id",
    "partner_id",
    "customer_id",
    "branch_id",
    "city_id",
    "state_id",
    "order_day",
    "category_id",
    "subcategory_id",
    "amount_paid",
)


def _multi_header_orders(order_headers: DataFrame) -> DataFrame:
    return (
        order_headers.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("header_rows"))
        .where(F.col("header_rows") > 1)
        .select("order_id")
    )


def double_matched_pairs(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Header and item rows of multi-header orders whose double amounts are equal."""
    headers = order_headers.join(_multi_header_orders(order_headers), "order_id", "left_semi").select(
        "order_id",
        "partner_id",
        "customer_id",
        "branch_id",
        "amount_paid",
        order_day("order_date").alias("order_day"),
        as_double("amount_paid").alias("amount_double"),
    )
    items = order_items.select(
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        (as_double("unit_price") * F.col("quantity").cast("double")).alias("amount_double"),
    )
    return headers.join(items, ["order_id", "amount_double"])


def untrackable_orders_as_written(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Untrackable orders as first found: all rows as delivered, doubles compared."""
    return (
        double_matched_pairs(order_headers, order_items)
        .groupBy("order_id")
        .agg(
            F.count_distinct("amount_double").alias("distinct_totals"),
            F.count_distinct("product_id").alias("matched_products"),
        )
        .where(F.col("distinct_totals") < F.col("matched_products"))
    )


def attributed_items_as_written(order_headers: DataFrame, order_items: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every header paired with every item of its order, plus the matched pairs again.

    Their number is the sum over orders of header rows x item rows, which is the result being
    reproduced. Rows are grouped by order once; the pairs to repeat are told within each order.
    """
    order = Window.partitionBy("order_id")
    headers = order_headers.select(
        "order_id",
        "partner_id",
        "customer_id",
        "branch_id",
        "amount_paid",
        order_day("order_date").alias("order_day"),
    )
    headers = spread(headers, tasks, "order_id").withColumn("header_rows", F.count(F.lit(1)).over(order))
    items = spread(order_items.select("order_id", "product_id", "quantity", "unit_price"), tasks, "order_id")
    paid = as_double("amount_paid")
    equal = paid == as_double("unit_price") * F.col("quantity").cast("double")
    matched = F.coalesce((F.col("header_rows") > 1) & equal, F.lit(False))
    distinct = lambda value: F.size(F.collect_set(F.when(F.col("matched"), value)).over(order))
    pairs = headers.join(items, "order_id").withColumn("matched", matched)
    again = F.col("matched") & (distinct(paid) >= distinct(F.col("product_id")))
    return pairs.select(*PAIR_COLUMNS).unionByName(pairs.withColumn("again", again).where("again").select(*PAIR_COLUMNS))


def normalized_orders_as_written(
    attributed: DataFrame,
    products: DataFrame,
    subcategories: DataFrame,
    categories: DataFrame,
    branches: DataFrame,
    cities: DataFrame,
    states: DataFrame,
    tasks: int | None = None,
) -> DataFrame:
    """The original curated table: whole-unit values, undelimited keys, one product per list."""
    line = F.create_map(
        F.lit("product_id"),
        F.col("product_id").cast("string"),
        F.lit("quantity"),
        F.col("quantity").cast("string"),
        F.lit("unit_price"),
        F.col("unit_price").cast("string"),
    )
    rows = join_products(attributed, product_chain(products, subcategories, categories), tasks).join(
        geography_chain(branches, cities, states), "branch_id"
    )
    return (
        rows.groupBy(*GROUP_KEYS)
        .agg(F.collect_list(line).alias("items"))
        .select(
            F.concat(
                F.col("order_id").cast("string"),
                F.col("product_id").cast("string"),
                F.col("partner_id").cast("string"),
            ).alias("order_key"),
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
            "amount_paid",
            "items",
            F.round("amount_paid", 0).cast("double").alias("order_value"),
        )
    )


def order_commission_as_written(normalized: DataFrame, categories: DataFrame) -> DataFrame:
    """A flat six percent of the whole-unit value, in doubles, whatever the category."""
    return normalized.join(categories.select("category_id"), "category_id").select(
        "order_id",
        ((F.col("order_value") * F.lit(FLAT_RATE)) * F.lit(0.01)).alias("order_commission"),
        "partner_id",
        "order_day",
    )


def daily_commission_as_written(commission: DataFrame, tasks: int | None = None) -> DataFrame:
    """The original report keyed by day, keeping ``order_day`` for comparisons."""
    return (
        spread(commission, tasks, "partner_id", "order_day")
        .groupBy("partner_id", "order_day")
        .agg(F.sum("order_commission").alias("s"))
        .select(
            "partner_id",
            "order_day",
            unpadded_month_label("order_day").alias("month_label"),
            F.round("s", 2).alias("gross"),
            (F.floor(F.col("s") / F.lit(10000)).cast("bigint") * F.lit(100)).cast("bigint").alias("bonus"),
        )
        .withColumn("payable", F.col("gross") - F.col("bonus"))
    )


def partner_commission_as_written(commission: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per partner and day, labelled with its unpadded month, bonus per day."""
    return daily_commission_as_written(commission, tasks).select(
        "partner_id", "month_label", "gross", "bonus", "payable"
    )


def key_collision_audit(normalized: DataFrame, tasks: int | None = None) -> DataFrame:
    """Undelimited order keys shared by different (order, product, partner) triples."""
    return (
        spread(normalized.select("order_key", "order_id", "product_id", "partner_id"), tasks, "order_key")
        .distinct()
        .groupBy("order_key")
        .agg(F.count(F.lit(1)).alias("triples"))
        .where(F.col("triples") > 1)
    )


def commission_profile_gap(report: DataFrame, daily_as_written: DataFrame) -> DataFrame:
    """Per partner and month: as-written payable minus documented payable, as doubles."""
    as_written = (
        daily_as_written.where(F.col("order_day").isNotNull())
        .groupBy("partner_id", F.date_format("order_day", "yyyy-MM").alias("month"))
        .agg(F.sum("payable").alias("as_written_payable"))
    )
    documented = report.select("partner_id", "month", F.col("payable").cast("double").alias("documented_payable"))
    return (
        documented.join(as_written, ["partner_id", "month"], "full")
        .select(
            "partner_id",
            "month",
            F.coalesce("documented_payable", F.lit(0.0)).alias("documented_payable"),
            F.coalesce("as_written_payable", F.lit(0.0)).alias("as_written_payable"),
        )
        .withColumn("gap", F.col("as_written_payable") - F.col("documented_payable"))
    )
