"""Reports that help partners sell and the marketplace keep and price its partners.

Rows are reduced to one per partner, customer and day, or fewer, before they are compared,
so a busy partner or customer costs no more than its distinct purchase days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerbook.functions import month_label

#: Monthly revenue from which a partner's rate falls, and by how many percentage points.
SALES_DISCOUNTS = ((10_000, 0.5), (100_000, 1.0))


def loyalty_figures(current_headers: DataFrame, gold_status: DataFrame) -> DataFrame:
    """Customers, new ones and days until they buy again, per partner and month and per month.

    Rows with ``market`` set cover all partners of the month together, each pair of
    partner and customer counting separately.
    """
    pair = Window.partitionBy("partner_id", "customer_id").orderBy("order_day")
    days = current_headers.select("partner_id", "customer_id", "order_day").distinct()
    days = days.withColumns({"month": month_label("order_day"), "before": F.lag("order_day").over(pair)})
    new = F.col("before").isNull()
    figures = (
        days.join(gold_status.select("customer_id", "gold"), "customer_id", "left")
        .select(
            "partner_id",
            "month",
            new.alias("new"),
            (new | (month_label("before") != F.col("month"))).alias("first_in_month"),
            (new & F.coalesce("gold", F.lit(False))).alias("new_gold"),
            F.datediff("order_day", "before").alias("gap"),
        )
        .groupingSets([("partner_id", "month"), ("month",)], "partner_id", "month")
        .agg(
            F.grouping("partner_id").cast("boolean").alias("market"),
            F.count_if("first_in_month").alias("customers"),
            F.count_if("new").alias("new_customers"),
            F.count_if("new_gold").alias("new_gold"),
            F.median("gap").cast("double").alias("repurchase_days"),
        )
    )
    return figures.select(
        "market",
        "partner_id",
        "month",
        "customers",
        "new_customers",
        ((F.col("customers") - F.col("new_customers")) / F.col("customers")).alias("returning_share"),
        F.try_divide("new_gold", "new_customers").alias("gold_share"),
        "repurchase_days",
    )


def beside_the_market(figures: DataFrame) -> DataFrame:
    """Each partner's ``loyalty_figures`` with those of the whole marketplace in that month."""
    names = ("returning_share", "gold_share", "repurchase_days")
    market = figures.where("market").select("month", *[F.col(name).alias(f"market_{name}") for name in names])
    # One row per month, so the hint is safe at any size.
    return figures.where("NOT market").drop("market").join(F.broadcast(market), "month").select(
        "partner_id", "month", "customers", "new_customers", *names, *[f"market_{name}" for name in names]
    )


def performance_commission_plan(
    monthly_sales: DataFrame, discounts: tuple[tuple[int, float], ...] = SALES_DISCOUNTS
) -> DataFrame:
    """What partners would pay at one rate for all categories, lower for those that sell more.

    ``monthly_sales`` has ``revenue`` and ``payable`` per partner and month. The base rate is
    the one at which the marketplace earns as much as before.
    """
    discount = F.lit(0.0)
    for revenue, points in sorted(discounts):
        discount = F.when(F.col("revenue") >= revenue, F.lit(points)).otherwise(discount)
    sales = F.col("revenue").cast("double")
    paid = F.sum("payable").cast("double") * 100 + F.sum(sales * discount)
    base = monthly_sales.agg(F.try_divide(paid, F.sum("revenue").cast("double"))).scalar()
    planned = monthly_sales.select("partner_id", "month", "revenue", "payable", (base - discount).alias("plan_rate"))
    return planned.withColumn("plan_payable", sales * F.col("plan_rate") / 100)


def partner_acquisition_value(current_headers: DataFrame, commission_rows: DataFrame) -> DataFrame:
    """Customers whose first day on the marketplace was with a partner, and what they yield.

    A customer who bought from several partners on that day counts for each of them.
    ``later_commission_elsewhere`` comes from the customers' later days at other partners.
    """
    pair = ["customer_id", "partner_id"]
    money = "decimal(38,6)"
    bought = current_headers.groupBy(*pair).agg(F.min("order_day").alias("met_on"))
    earned = commission_rows.groupBy(*pair, "order_day").agg(F.sum("commission").alias("commission"))
    customer = Window.partitionBy("customer_id")
    pairs = (
        bought.unionByName(earned, allowMissingColumns=True)
        .withColumn("first_day", F.min("met_on").over(customer))
        .groupBy(*pair, "first_day")
        .agg(
            F.min("met_on").alias("met_on"),
            F.coalesce(F.sum("commission"), F.lit(0)).cast(money).alias("own"),
            F.coalesce(F.sum(F.when(F.col("order_day") > F.col("first_day"), F.col("commission"))), F.lit(0))
            .cast(money)
            .alias("later"),
        )
        .withColumn("elsewhere", F.sum("later").over(customer) - F.col("later"))
    )
    return (
        pairs.where("met_on = first_day")
        .groupBy("partner_id")
        .agg(
            F.count(F.lit(1)).alias("acquired_customers"),
            F.sum("own").cast(money).alias("own_commission"),
            F.sum("elsewhere").cast(money).alias("later_commission_elsewhere"),
        )
    )


def _ranked_in_subcategory(products: DataFrame) -> DataFrame:
    """``products`` with their ``place`` in the subcategory, soonest bought again first, and its size.

    Places are counted per median first, so no task has to sort a whole subcategory.
    """
    shelf = Window.partitionBy("subcategory_id")
    tied = ["subcategory_id", "median_days"]
    counts = products.groupBy(*tied).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select(
        *tied,
        (F.sum("n").over(shelf.orderBy("median_days")) - F.col("n")).alias("sooner"),
        F.sum("n").over(shelf).alias("shelf_size"),
    )
    order = Window.partitionBy(*tied).orderBy(F.desc("intervals"), "product_id")
    return (
        products.withColumn("within", F.row_number().over(order))
        .join(counts, tied)
        .withColumn("place", F.col("sooner") + F.col("within"))
        .drop("sooner", "within")
    )


def partner_catalogue_proposals(sold: DataFrame, intervals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products missing from each partner's catalogue that customers buy again soonest.

    ``sold`` has ``partner_id``, ``product_id`` and ``subcategory_id``; only subcategories that
    the partner sells are looked at. In each of them the gaps between the places of the
    partner's own products hold the missing ones, and the first ``n`` of these are enough, so
    partners are never paired with all products.
    """
    catalogue = sold.select("partner_id", "product_id", "subcategory_id").distinct()
    shelves = sold.select("product_id", "subcategory_id").distinct()
    ranked = _ranked_in_subcategory(
        intervals.select("product_id", "median_days", "intervals").join(shelves, "product_id")
    )
    sizes = ranked.select("subcategory_id", "shelf_size").distinct()
    own = catalogue.join(ranked.select("subcategory_id", "product_id", "place"), ["subcategory_id", "product_id"])
    start = catalogue.select("partner_id", "subcategory_id", F.lit(0).cast("bigint").alias("place")).distinct()
    shelf = Window.partitionBy("partner_id", "subcategory_id").orderBy("place")
    gaps = (
        own.select("partner_id", "subcategory_id", "place")
        .union(start)
        .withColumns(
            {
                "next_own": F.lead("place").over(shelf),
                "missing_before": F.col("place") - F.row_number().over(shelf) + 1,
            }
        )
        .where(F.col("missing_before") < n)
        .join(sizes, "subcategory_id")
        .withColumn("last", F.least(
            F.coalesce("next_own", F.col("shelf_size") + 1) - 1, F.col("place") + n - F.col("missing_before")
        ))
        .where(F.col("last") > F.col("place"))
    )
    missing = gaps.select(
        "partner_id", "subcategory_id", F.explode(F.sequence(F.col("place") + 1, F.col("last"))).alias("place")
    )
    best = Window.partitionBy("partner_id").orderBy("median_days", F.desc("intervals"), "product_id")
    return (
        missing.join(ranked, ["subcategory_id", "place"])
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= n)
        .select("partner_id", "rank", "product_id", "subcategory_id", "median_days", "intervals")
    )


def _months_after(day: str, cutoff: dt.date) -> Column:
    """Whole calendar months from the cutoff's month to that of ``day``."""
    return ((F.year(day) - cutoff.year) * 12 + F.month(day) - cutoff.month).cast("int")


def _season(market: DataFrame) -> DataFrame:
    """How each of the next six months compared with the half-year before it in earlier years.

    Years run from the half-year's first month; only complete ones count.
    """
    # Month numbers -5 to 0 are the latest half-year and 1 to 6 those ahead; earlier years repeat them.
    past = market.withColumns(
        {"year": F.floor((6 - F.col("at")) / 12), "ahead": F.pmod("at", F.lit(12)).cast("int")}
    ).where("year > 0")
    past = past.withColumn("months", F.count(F.lit(1)).over(Window.partitionBy("year"))).where("months = 12")
    is_ahead = F.col("ahead").between(1, 6)
    usual = past.agg(F.sum(F.when(~is_ahead, F.col("n"))) / 6).scalar()
    ahead = past.where(is_ahead).groupBy("ahead").agg(F.sum("n").alias("n"))
    return ahead.select("ahead", (F.col("n") / usual).alias("season"))


def partner_sales_forecast(current_headers: DataFrame, cutoff: dt.date = dt.date(2022, 6, 30)) -> DataFrame:
    """Orders that each partner will get in each of the six months after the cutoff's month.

    A partner keeps its share of the marketplace's orders of the last twelve months, or of
    those since its first order. The marketplace's orders move from their level of the last
    half-year as they did in earlier years, which covers season and growth. ``orders`` is
    what came true; the forecast uses no row after the cutoff. Partners without an order in
    the last half-year have no rows.
    """
    months = (
        current_headers.select(
            "partner_id",
            "order_id",
            _months_after("order_day", cutoff).alias("at"),
            (F.col("order_day") <= F.lit(cutoff)).alias("known"),
        )
        .where("at <= 6")
        .groupBy("partner_id", "at", "known")
        .agg(F.count_distinct("order_id").alias("n"))
    )
    market = months.where("known").groupBy("at").agg(F.sum("n").alias("n"))
    since = (
        market.where("at > -12")
        .select(F.explode(F.sequence(F.lit(-11), "at")).alias("since"), "n")
        .groupBy("since")
        .agg(F.sum("n").alias("market_orders"))
    )
    level = market.where("at > -6").agg(F.sum("n") / 6).scalar()
    known, n, at = F.col("known"), F.col("n"), F.col("at")
    partners = (
        months.groupBy("partner_id")
        .agg(
            F.sum(F.when(known & (at > -12), n)).alias("own_orders"),
            F.greatest(F.min(F.when(known, at)), F.lit(-11)).alias("since"),
            F.max(F.when(known, at)).alias("latest"),
            *[F.coalesce(F.sum(F.when(~known & (at == i), n)), F.lit(0)).alias(f"orders_{i}") for i in range(1, 7)],
        )
        .where("latest > -6")
    )
    ahead = F.explode(
        F.array(*[F.struct(F.lit(i).alias("ahead"), F.col(f"orders_{i}").alias("orders")) for i in range(1, 7)])
    )
    share = F.col("own_orders") / F.col("market_orders")
    # Both joined tables have a row for each of a few months.
    return (
        partners.join(F.broadcast(since), "since", "left")
        .select("partner_id", share.alias("share"), ahead.alias("next"))
        .select("partner_id", "share", "next.*")
        .join(F.broadcast(_season(market)), "ahead", "left")
        .select(
            "partner_id",
            F.date_format(F.add_months(F.lit(cutoff.replace(day=1)), F.col("ahead")), "yyyy-MM").alias("month"),
            "orders",
            (F.col("share") * level * F.coalesce("season", F.lit(1.0))).alias("forecast"),
        )
    )
