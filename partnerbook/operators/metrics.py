"""Partner, customer and category metrics over current and curated orders.

Aggregations run with partial (map-side) aggregation, so a partner holding a large
share of the rows is reduced on every executor before the shuffle. Windows are keyed
by (partner, customer) or (product, customer) pairs, never by a partner alone, so no
window partition carries a whole partner's history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerbook.functions import month_label, month_start, round_cents
from partnerbook.operators.spread import spread


def commission_share(normalized: DataFrame, report: DataFrame) -> DataFrame:
    """Share of each partner's monthly revenue that goes to payable commission."""
    revenue = normalized.groupBy("partner_id", month_label("order_day").alias("month")).agg(
        F.sum("order_value").cast("decimal(38,2)").alias("revenue")
    )
    return (
        report.select("partner_id", "month", "payable")
        .join(revenue, ["partner_id", "month"], "left")
        .select(
            "partner_id",
            "month",
            "revenue",
            "payable",
            F.when(F.col("revenue") != 0, F.col("payable").cast("double") / F.col("revenue").cast("double")).alias(
                "share"
            ),
        )
    )


def commission_by_category(commission: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly revenue, commission and distinct orders per product category."""
    return (
        commission.groupBy("category_id", month_label("order_day").alias("month"))
        .agg(
            F.sum("order_value").cast("decimal(38,2)").alias("revenue"),
            round_cents(F.sum("commission")).alias("commission"),
            F.count_distinct("order_id").alias("orders"),
        )
        .join(categories.select("category_id", "category_name"), "category_id", "left")
        .select("category_id", "month", "category_name", "revenue", "commission", "orders")
    )


def commission_by_state(commission_rows: DataFrame, cleaned_states: DataFrame, tasks: int | None = None) -> DataFrame:
    """Monthly revenue and commission per cleaned state code (case and spaces merged).

    Orders are counted where their rows are, then partners; a partner's further rows of an
    order carry no amounts.
    """
    place = ("state_code", "month")
    orders = (
        commission_rows.join(cleaned_states.select("state_id", "state_code"), "state_id")
        .groupBy("order_id", "state_code", month_label("order_day").alias("month"))
        .agg(
            F.sum("order_value").alias("revenue"),
            F.sum("commission").alias("commission"),
            F.collect_set("partner_id").alias("partners"),
        )
        .select("*", F.posexplode_outer("partners").alias("further", "partner_id"))
    )
    amounts = [F.when(F.coalesce("further", F.lit(0)) == 0, F.col(c)).alias(c) for c in ("revenue", "commission", "order_id")]
    partners = (
        spread(orders.select(*place, "partner_id", *amounts), tasks, *place, "partner_id")
        .groupBy(*place, "partner_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("commission").alias("commission"), F.count("order_id").alias("orders"))
    )
    return partners.groupBy(*place).agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        round_cents(F.sum("commission")).alias("commission"),
        F.sum("orders").alias("orders"),
        F.count("partner_id").alias("partners"),
    )


def commission_rollup(commission_rows: DataFrame) -> DataFrame:
    """Monthly revenue and commission per subcategory, per category and overall."""
    rolled = (
        commission_rows.withColumn("month", month_label("order_day"))
        .rollup("month", "category_id", "subcategory_id")
        .agg(
            F.sum("order_value").cast("decimal(38,2)").alias("revenue"),
            round_cents(F.sum("commission")).alias("commission"),
            F.grouping("month").alias("g_month"),
            F.grouping("category_id").alias("g_category"),
            F.grouping("subcategory_id").alias("g_subcategory"),
        )
        .where(F.col("g_month") == 0)
    )
    level = (
        F.when(F.col("g_category") == 1, F.lit("all"))
        .when(F.col("g_subcategory") == 1, F.lit("category"))
        .otherwise(F.lit("subcategory"))
    )
    return rolled.select(
        "month", level.alias("level"), "category_id", "subcategory_id", "revenue", "commission"
    )


def inactive_partners(
    current_headers: DataFrame,
    partners: DataFrame,
    as_of: dt.date = dt.date(2023, 1, 1),
    idle_days: int = 30,
) -> DataFrame:
    """Partners with no sale for at least ``idle_days`` before ``as_of``, or none at all."""
    as_of_col = F.lit(as_of).cast("date")
    last_sale = (
        current_headers.where(F.col("order_day") < as_of_col)
        .groupBy("partner_id")
        .agg(F.max("order_day").alias("last_sale_day"))
    )
    return (
        partners.select("partner_id", "partner_name")
        .join(last_sale, "partner_id", "left")
        .withColumn("idle_days", F.datediff(as_of_col, F.col("last_sale_day")).cast("int"))
        .where(F.col("last_sale_day").isNull() | (F.col("idle_days") >= idle_days))
    )


def _partner_customer_months(current_headers: DataFrame) -> DataFrame:
    months = current_headers.select("partner_id", "customer_id", month_start("order_day").alias("m")).distinct()
    first = Window.partitionBy("partner_id", "customer_id")
    return months.withColumn("first_m", F.min("m").over(first))


def cohort_retention(current_headers: DataFrame) -> DataFrame:
    """Per partner and first-purchase month: customers active at each month offset."""
    active = (
        _partner_customer_months(current_headers)
        .withColumn("month_offset", F.months_between("m", "first_m").cast("int"))
        .groupBy("partner_id", "first_m", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    cohort = Window.partitionBy("partner_id", "first_m")
    return active.select(
        "partner_id",
        F.date_format("first_m", "yyyy-MM").alias("cohort_month"),
        "month_offset",
        "active_customers",
        F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(cohort).alias("cohort_size"),
    ).withColumn("retention", F.col("active_customers") / F.col("cohort_size"))


def new_vs_returning_customers(current_headers: DataFrame) -> DataFrame:
    """Per partner and month: buying customers that are new to the partner, and returning."""
    return (
        _partner_customer_months(current_headers)
        .groupBy("partner_id", F.date_format("m", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("m") == F.col("first_m")).alias("new_customers"),
        )
        .withColumn("returning_customers", F.col("customers") - F.col("new_customers"))
    )


def repurchase_interval(rows: DataFrame, by: str) -> DataFrame:
    """Days between a customer's consecutive distinct purchase days, summarised per ``by``.

    The median is exact, the mean of the two middle values for an even count.
    """
    days = rows.select(by, "customer_id", "order_day").distinct()
    step = Window.partitionBy(by, "customer_id").orderBy("order_day")
    gaps = days.withColumn("gap", F.datediff("order_day", F.lag("order_day").over(step))).where(
        F.col("gap").isNotNull()
    )
    return gaps.groupBy(by).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count_distinct("customer_id").alias("repeat_customers"),
        F.avg("gap").cast("double").alias("mean_days"),
        F.median("gap").cast("double").alias("median_days"),
    )


def gold_acquisition(normalized: DataFrame, gold_status: DataFrame) -> DataFrame:
    """Per product: share of gold customers among those it acquired for some partner.

    A customer's acquisition products with a partner are those on its curated rows of
    its first day with that partner.
    """
    first = Window.partitionBy("customer_id", "partner_id")
    acquired = (
        normalized.select("customer_id", "partner_id", "product_id", "order_day")
        .withColumn("first_day", F.min("order_day").over(first))
        .where(F.col("order_day") == F.col("first_day"))
        .select("product_id", "customer_id")
        .distinct()
    )
    return (
        acquired.join(gold_status.select("customer_id", "gold"), "customer_id", "left")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("acquired_customers"),
            F.count_if(F.coalesce("gold", F.lit(False))).alias("gold_customers"),
        )
        .withColumn("gold_share", F.col("gold_customers") / F.col("acquired_customers"))
    )


def gold_revenue_share(normalized: DataFrame, gold_status: DataFrame) -> DataFrame:
    """Per partner and month: the part of revenue that comes from gold customers."""
    return (
        normalized.select("partner_id", "customer_id", "order_day", "order_value")
        .join(gold_status.select("customer_id", "gold"), "customer_id", "left")
        .groupBy("partner_id", month_label("order_day").alias("month"))
        .agg(
            F.sum("order_value").cast("decimal(38,2)").alias("revenue"),
            F.coalesce(F.sum(F.when(F.col("gold"), F.col("order_value"))), F.lit(0))
            .cast("decimal(38,2)")
            .alias("gold_revenue"),
        )
        .withColumn(
            "gold_share",
            F.when(
                F.col("revenue") != 0, F.col("gold_revenue").cast("double") / F.col("revenue").cast("double")
            ),
        )
    )


def customer_value_summary(current_headers: DataFrame) -> DataFrame:
    """Per customer: orders, partners, purchase days, amount paid, first and last day."""
    return current_headers.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("partner_id").alias("partners"),
        F.count_distinct("order_day").alias("purchase_days"),
        F.sum("amount_paid").cast("decimal(38,2)").alias("total_paid"),
        F.min("order_day").alias("first_day"),
        F.max("order_day").alias("last_day"),
    )


def late_deliveries(current_headers: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Per order month: orders that arrived late or were corrected by a later delivery."""
    orders = current_headers.groupBy("order_id").agg(F.min("order_day").alias("order_day"))
    deliveries = (
        order_headers.join(orders.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(
            F.min("received_at").alias("first_received"),
            F.count_distinct("received_at").alias("deliveries"),
        )
    )
    per_order = orders.join(deliveries, "order_id").withColumn(
        "delay", F.datediff(F.to_date("first_received"), F.col("order_day"))
    )
    return per_order.groupBy(month_label("order_day").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("delay") > 2).alias("late_orders"),
        F.count_if(F.col("deliveries") > 1).alias("corrected_orders"),
        F.max("delay").cast("int").alias("max_delay_days"),
        F.count_if(F.to_date("first_received") > F.last_day("order_day")).alias("late_after_month_end"),
    )


def delivery_lag_distribution(current_headers: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Per partner: exact percentiles of the days from order day to first delivery.

    Orders are counted per partner and delay first, so that the running counts behind the
    percentiles cover one row per delay, however many orders a partner has.
    """
    orders = current_headers.select("order_id", "partner_id", "order_day").distinct()
    first = order_headers.groupBy("order_id").agg(F.min("received_at").alias("first_received"))
    delay = F.datediff(F.to_date("first_received"), F.col("order_day")).cast("int")
    counts = orders.join(first, "order_id").groupBy("partner_id", delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    partner = Window.partitionBy("partner_id")
    ranked = counts.withColumns(
        {"up_to": F.sum("n").over(partner.orderBy("delay")), "total": F.sum("n").over(partner)}
    )
    return ranked.groupBy("partner_id").agg(
        F.sum("n").alias("orders"),
        *[
            F.min(F.when(100 * F.col("up_to") >= percent * F.col("total"), F.col("delay"))).alias(f"p{percent}_days")
            for percent in (50, 90, 99)
        ],
        F.max("delay").alias("max_days"),
        F.sum(F.when(F.col("delay") > 2, F.col("n")).otherwise(0)).alias("late_orders"),
    )


def partner_price_position(attributed: DataFrame) -> DataFrame:
    """Per partner, product and month: its unit price beside that of all other sellers.

    Sales are summed per partner first, so a window holds one row per seller. Prices weigh
    units; ``price_ratio`` is null when the others' price is 0.
    """
    sellers = attributed.groupBy("partner_id", "product_id", month_label("order_day").alias("month")).agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("value")
    )
    market = Window.partitionBy("product_id", "month")
    rival_value = F.sum("value").over(market) - F.col("value")
    rival_units = F.sum("units").over(market) - F.col("units")
    compared = sellers.select(
        "partner_id",
        "product_id",
        "month",
        "units",
        (F.col("value").cast("double") / F.col("units")).alias("own_price"),
        (F.count(F.lit(1)).over(market) - 1).alias("rivals"),
        F.try_divide(rival_value.cast("double"), rival_units).alias("rival_price"),
    )
    return compared.where("rivals > 0").withColumn("price_ratio", F.try_divide("own_price", "rival_price"))
