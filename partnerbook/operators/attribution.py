"""Attribution: which partner sold which item of each order.

Order items carry no partner. An order with a single header row gives that header
every item. In an order with several header rows, an item belongs to the header
whose amount paid equals the item's exact line total. When the items of such an
order cannot be told apart by value (fewer distinct totals than matched products),
the order is untrackable and nothing of it is attributed.

The value match is an equi-join on ``(order_id, amount)``, so no order is ever
expanded into all of its header-item pairs.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerbook.functions import as_double, line_total

ATTRIBUTED_COLUMNS = (
    "order_id",
    "partner_id",
    "customer_id",
    "branch_id",
    "order_day",
    "amount_paid",
    "product_id",
    "quantity",
    "unit_price",
    "line_total",
)
BASKET_ITEM = "struct<product_id:bigint,quantity:int,unit_price:decimal(18,2)>"


def with_header_count(current_headers: DataFrame) -> DataFrame:
    """Current headers with the number of header rows of their order."""
    return current_headers.withColumn(
        "header_count", F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    )


def multi_partner_orders(current_headers: DataFrame) -> DataFrame:
    """Orders with more than one current header row (rows, not distinct partners)."""
    return (
        current_headers.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("header_count"))
        .where(F.col("header_count") > 1)
    )


def _item_side(current_items: DataFrame) -> DataFrame:
    return current_items.select(
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "line_total",
        F.col("line_total").alias("amount_paid"),
    )


def _header_side(headers: DataFrame) -> DataFrame:
    return headers.select(
        "order_id", "partner_id", "customer_id", "branch_id", "order_day", "amount_paid"
    )


def _counted(headers: DataFrame) -> DataFrame:
    return headers if "header_count" in headers.columns else with_header_count(headers)


def _counted_items(items: DataFrame, headers: DataFrame) -> DataFrame:
    if "header_count" in items.columns:
        return items
    counts = headers.groupBy("order_id").agg(F.count(F.lit(1)).alias("header_count"))
    return items.join(counts, "order_id")


# Match key of every row of a single-header order: wider than any decimal(18,2)
# amount, so it never equals a real amount.
SINGLE_HEADER_KEY = 10**17


def candidate_pairs(current_headers: DataFrame, current_items: DataFrame) -> DataFrame:
    """Every header-item pair that attribution may keep, with the order's header count.

    One equi-join on ``(order_id, match_key)``: in a single-header order both sides
    carry the same out-of-range key, so its header meets every item; otherwise the key
    is the amount paid (header) or the line total (item), so a multi-header order only
    yields its value-matched pairs.
    """
    headers = _counted(current_headers)
    items = _counted_items(current_items, current_headers)

    def key(amount: str):
        return (
            F.when(F.col("header_count") > 1, F.col(amount))
            .otherwise(F.lit(SINGLE_HEADER_KEY))
            .cast("decimal(20,2)")
            .alias("match_key")
        )

    h = headers.select(
        "order_id", "partner_id", "customer_id", "branch_id", "order_day", "amount_paid", "header_count",
        key("amount_paid"),
    )
    i = items.select("order_id", "product_id", "quantity", "unit_price", "line_total", key("line_total"))
    return h.join(i, ["order_id", "match_key"]).select(*ATTRIBUTED_COLUMNS, "header_count")


def matched_pairs(current_headers: DataFrame, current_items: DataFrame) -> DataFrame:
    """Header and item rows of multi-header orders whose amounts are exactly equal."""
    return candidate_pairs(current_headers, current_items).where(F.col("header_count") > 1).select(*ATTRIBUTED_COLUMNS)


def untrackable_from_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.groupBy("order_id")
        .agg(
            F.count_distinct("line_total").alias("distinct_totals"),
            F.count_distinct("product_id").alias("matched_products"),
        )
        .where(F.col("distinct_totals") < F.col("matched_products"))
    )


def untrackable_orders(current_headers: DataFrame, current_items: DataFrame) -> DataFrame:
    """Multi-header orders whose matched items have fewer distinct totals than products."""
    return untrackable_from_pairs(matched_pairs(current_headers, current_items))


def attributed_items(current_headers: DataFrame, current_items: DataFrame) -> DataFrame:
    """One row per attributed header-item pair.

    Single-header orders pair their only header with every item; multi-header orders
    that are not untrackable keep their value-matched pairs, and an item matching two
    headers is attributed to both. Untrackability is judged per order with a window
    over the order's matched pairs, so the pairs are not joined back to a summary.
    """
    order = Window.partitionBy("order_id")
    pairs = candidate_pairs(current_headers, current_items)
    untrackable = (F.col("header_count") > 1) & (
        F.size(F.collect_set("line_total").over(order)) < F.size(F.collect_set("product_id").over(order))
    )
    return pairs.withColumn("untrackable", untrackable).where(~F.col("untrackable")).select(*ATTRIBUTED_COLUMNS)


def pairs_within_orders(delivery_rows: DataFrame, *version: str) -> DataFrame:
    """Candidate header-item pairs made inside each order's partition of the delivery rows.

    The rows are already partitioned by ``order_id``, so each item row gets the list
    of its order's header rows through a window (a handful per order) and keeps the
    headers it matches: all of them in a single-header order, those with an equal
    amount otherwise. No join and no further shuffle is needed; the result equals
    ``candidate_pairs`` on the current headers and items. Columns in ``version`` tell
    several deliveries of one order apart and are kept.
    """
    order = Window.partitionBy("order_id", *version)
    is_header = F.col("kind") == "h"
    header = F.struct("partner_id", "customer_id", "branch_id", "amount_paid")
    kept = delivery_rows.where(~F.col("bad")).withColumn(
        "order_headers", F.collect_list(F.when(is_header, header)).over(order)
    )
    items = kept.where(F.col("kind") == "i").withColumn("line_total", line_total())
    matches = F.filter(
        "order_headers", lambda h: (F.col("header_count") == 1) | (h["amount_paid"] == F.col("line_total"))
    )
    return (
        items.select(
            "order_id",
            F.col("day_of_order").alias("order_day"),
            "product_id",
            "quantity",
            "unit_price",
            "line_total",
            "header_count",
            *version,
            F.explode(matches).alias("h"),
        )
        .select("*", "h.partner_id", "h.customer_id", "h.branch_id", "h.amount_paid")
        .select(*ATTRIBUTED_COLUMNS, "header_count", *version)
    )


def attribute_within_orders(delivery_rows: DataFrame, *version: str) -> DataFrame:
    """Attribution without a join: in-order pairs, untrackable orders judged per order.

    ``version`` is that of :func:`pairs_within_orders`.
    """
    order = Window.partitionBy("order_id", *version)
    untrackable = (F.col("header_count") > 1) & (
        F.size(F.collect_set("line_total").over(order)) < F.size(F.collect_set("product_id").over(order))
    )
    return (
        pairs_within_orders(delivery_rows, *version)
        .withColumn("untrackable", untrackable)
        .where(~F.col("untrackable"))
        .select(*ATTRIBUTED_COLUMNS, *version)
    )


def unmatched_headers(current_headers: DataFrame, current_items: DataFrame) -> DataFrame:
    """Headers of trackable multi-header orders that no item of the order matches.

    ``unattributed_value`` is the value of the order's items that match no header.
    """
    multi = with_header_count(current_headers).where(F.col("header_count") > 1)
    untrackable = untrackable_orders(current_headers, current_items).select("order_id")
    item_amounts = current_items.select("order_id", F.col("line_total").alias("amount_paid"))
    header_amounts = multi.select("order_id", "amount_paid")
    loose_value = (
        current_items.withColumn("amount_paid", F.col("line_total"))
        .join(header_amounts, ["order_id", "amount_paid"], "left_anti")
        .groupBy("order_id")
        .agg(F.sum("line_total").alias("loose_value"))
    )
    return (
        multi.join(untrackable, "order_id", "left_anti")
        .join(item_amounts, ["order_id", "amount_paid"], "left_anti")
        .join(loose_value, "order_id", "left")
        .select(
            "order_id",
            "partner_id",
            "amount_paid",
            "order_day",
            F.coalesce(F.col("loose_value"), F.lit(0)).cast("decimal(18,2)").alias("unattributed_value"),
        )
    )


def order_match_audit(
    current_headers: DataFrame, current_items: DataFrame, order_id: int | None = None
) -> DataFrame:
    """Value-matched pairs of one multi-header order; by default the smallest such order."""
    if order_id is None:
        target = multi_partner_orders(current_headers).agg(F.min("order_id").alias("order_id"))
    else:
        target = multi_partner_orders(current_headers.where(F.col("order_id") == order_id)).select(
            "order_id"
        )
    headers = current_headers.join(target, "order_id", "left_semi")
    items = current_items.join(target, "order_id", "left_semi")
    return (
        _header_side(headers)
        .join(_item_side(items), ["order_id", "amount_paid"])
        .select(
            "order_id",
            "partner_id",
            "customer_id",
            "branch_id",
            "amount_paid",
            "product_id",
            "quantity",
            "unit_price",
            "order_day",
        )
    )


def double_match_loss(current_headers: DataFrame, current_items: DataFrame) -> DataFrame:
    """Exact decimal matches that a comparison of binary doubles would miss."""
    return double_match_loss_from_pairs(matched_pairs(current_headers, current_items))


def double_match_loss_from_pairs(pairs: DataFrame) -> DataFrame:
    """Matched pairs whose double product differs from the double amount."""
    return pairs.where(
        as_double("unit_price") * F.col("quantity").cast("double") != as_double("amount_paid")
    ).select("order_id", "partner_id", "product_id", "quantity", "unit_price", "amount_paid")


def order_partner_baskets(attributed: DataFrame) -> DataFrame:
    """One basket per order and partner with its attributed lines sorted, and their value."""
    line = F.struct("product_id", "quantity", "unit_price")
    return (
        attributed.groupBy("order_id", "partner_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("order_day").alias("order_day"),
            F.min("amount_paid").alias("amount_paid"),
            F.array_sort(F.collect_list(line)).alias("items"),
            F.count(F.lit(1)).alias("item_count"),
            F.sum("line_total").cast("decimal(18,2)").alias("basket_value"),
        )
        .withColumn("value_matches", F.coalesce(F.col("basket_value") == F.col("amount_paid"), F.lit(False)))
        .withColumn("items", F.col("items").cast(f"array<{BASKET_ITEM}>"))
    )


def header_item_reconciliation(current_headers: DataFrame, current_items: DataFrame) -> DataFrame:
    """Per current order: what the headers say was paid against the value of the items."""
    headers = current_headers.groupBy("order_id").agg(
        F.min("order_day").alias("order_day"),
        F.count(F.lit(1)).alias("header_rows"),
        F.sum("amount_paid").cast("decimal(38,2)").alias("header_total"),
    )
    items = current_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum("line_total").cast("decimal(38,2)").alias("item_total"),
    )
    return (
        headers.join(items, "order_id", "left")
        .select(
            "order_id",
            "order_day",
            "header_rows",
            F.coalesce("item_rows", F.lit(0)).cast("bigint").alias("item_rows"),
            "header_total",
            F.coalesce("item_total", F.lit(0)).cast("decimal(38,2)").alias("item_total"),
        )
        .withColumn("difference", (F.col("header_total") - F.col("item_total")).cast("decimal(38,2)"))
        .withColumn("balanced", F.col("difference") == 0)
    )


HEADER_KEY = ("order_id", "partner_id", "customer_id", "branch_id", "amount_paid")
ITEM_KEY = ("order_id", "product_id", "quantity", "unit_price")


def attribution_coverage(current_headers: DataFrame, current_items: DataFrame) -> DataFrame:
    """Per order month: what attribution covered, and why the rest was not.

    Every current header is attributed (in at least one pair), in an untrackable
    order, or unmatched; item value is counted once per item row.
    """
    attributed = attributed_items(current_headers, current_items)
    untrackable = untrackable_orders(current_headers, current_items).select(
        "order_id", F.lit(True).alias("untrackable")
    )
    attributed_headers = attributed.select(*HEADER_KEY).distinct().withColumn("attributed", F.lit(True))
    attributed_lines = attributed.select(*ITEM_KEY).distinct().withColumn("attributed", F.lit(True))
    month = F.date_format("order_day", "yyyy-MM")
    headers = (
        current_headers.join(attributed_headers, list(HEADER_KEY), "left")
        .join(untrackable, "order_id", "left")
        .groupBy(month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("headers"),
            F.count_if(F.col("attributed")).alias("attributed_headers"),
            F.count_if(F.col("attributed").isNull() & F.col("untrackable")).alias("untrackable_headers"),
        )
        .withColumn(
            "unmatched_headers",
            F.col("headers") - F.col("attributed_headers") - F.col("untrackable_headers"),
        )
    )
    items = (
        current_items.join(attributed_lines, list(ITEM_KEY), "left")
        .groupBy(month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_if(F.col("attributed")).alias("attributed_items_count"),
            F.sum("line_total").cast("decimal(38,2)").alias("value"),
            F.coalesce(
                F.sum(F.when(F.col("attributed"), F.col("line_total"))), F.lit(0)
            ).cast("decimal(38,2)").alias("attributed_value"),
        )
    )
    return headers.join(items, "month", "full").select(
        "month",
        F.coalesce("headers", F.lit(0)).cast("bigint").alias("headers"),
        F.coalesce("attributed_headers", F.lit(0)).cast("bigint").alias("attributed_headers"),
        F.coalesce("untrackable_headers", F.lit(0)).cast("bigint").alias("untrackable_headers"),
        F.coalesce("unmatched_headers", F.lit(0)).cast("bigint").alias("unmatched_headers"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("attributed_items_count", F.lit(0)).cast("bigint").alias("attributed_items_count"),
        F.coalesce("value", F.lit(0)).cast("decimal(38,2)").alias("value"),
        F.coalesce("attributed_value", F.lit(0)).cast("decimal(38,2)").alias("attributed_value"),
    )


def _unique_subset(cents: list[int], target: int) -> tuple[int, ...] | None:
    """The only set of two or more items whose totals add up to ``target``, if unique.

    Exact dynamic programme over reachable sums: for each (sum, has two or more
    members) it keeps how many item sets reach it, capped at two, and the members
    while there is just one. With positive totals, sums above the target are cut.
    """
    prune = all(c > 0 for c in cents)
    states: dict[tuple[int, bool], tuple[int, tuple[int, ...] | None]] = {}

    def add(table, key, n, members):
        old = table.get(key)
        if old is None:
            table[key] = (n, members)
        else:
            table[key] = (min(2, old[0] + n), None)

    for i, c in enumerate(cents):
        grown: dict[tuple[int, bool], tuple[int, tuple[int, ...] | None]] = {}
        for (s, _), (n, members) in states.items():
            t = s + c
            if prune and t > target:
                continue
            add(grown, (t, True), n, members + (i,) if members is not None else None)
        if not (prune and c > target):
            add(grown, (c, False), 1, (i,))
        for key, (n, members) in grown.items():
            add(states, key, n, members)
    found = states.get((target, True))
    if found is None or found[0] != 1:
        return None
    return found[1]


def _subset_claims(headers: list[int], items: list[int]) -> list[tuple[int, int]]:
    """(header, item) places: items that one header alone claims by its unique subset sum, in cents."""
    found = [_unique_subset(items, paid) for paid in headers]
    owners = Counter(m for members in found for m in members or ())
    return [
        (h, m) for h, members in enumerate(found) if members and all(owners[m] == 1 for m in members) for m in members
    ]


def multi_item_header_matching(current_headers: DataFrame, current_items: DataFrame) -> DataFrame:
    """The items that header_claims gives to unmatched headers."""
    return header_claims(current_headers, current_items).drop("amount_paid")


def header_claims(current_headers: DataFrame, current_items: DataFrame) -> DataFrame:
    """Give an unmatched header the unique set of two or more free items adding up to it.

    Free items are current items of the order in no attributed pair. A header with no
    or several candidate sets stays unmatched, and an item claimed by two headers goes
    to neither. Each order is searched on its own; only amounts in cents leave Spark's rows,
    many orders at a time.
    """
    unmatched = unmatched_headers(current_headers, current_items).select(
        "order_id", "partner_id", "amount_paid"
    )
    attributed_lines = attributed_items(current_headers, current_items).select(*ITEM_KEY).distinct()
    free = current_items.join(unmatched.select("order_id").distinct(), "order_id", "left_semi").join(
        attributed_lines, list(ITEM_KEY), "left_anti"
    )

    @F.pandas_udf("array<struct<header:int,item:int>>")
    def claims(paid: pd.Series, totals: pd.Series) -> pd.Series:
        return pd.Series([_subset_claims(h.tolist(), i.tolist()) for h, i in zip(paid, totals)], dtype=object)

    header = F.struct("partner_id", "amount_paid")
    item = F.struct("product_id", "quantity", "unit_price", "line_total")
    cents = lambda rows, amount: F.transform(rows, lambda r: (r[amount] * 100).cast("long"))
    orders = (
        unmatched.groupBy("order_id")
        .agg(F.collect_list(header).alias("headers"))
        .join(free.groupBy("order_id").agg(F.collect_list(item).alias("items")).where(F.size("items") > 1), "order_id")
    )
    found = orders.withColumn("claim", F.explode(claims(cents("headers", "amount_paid"), cents("items", "line_total"))))
    return found.select(
        "order_id", F.col("headers")[F.col("claim.header")].alias("h"), F.col("items")[F.col("claim.item")].alias("i")
    ).select("order_id", "h.partner_id", "i.*", "h.amount_paid")


def unattributed_partner_value(current_headers: DataFrame, current_items: DataFrame) -> DataFrame:
    """Per partner and month: headers no item could be attributed to, and their amount.

    Headers of trackable multi-header orders that match no single item and claim no
    unique set of items stay unattributed; the marketplace charges no commission on
    their amount. Headers of untrackable orders are counted apart.
    """
    unmatched = unmatched_headers(current_headers, current_items)
    # A partner may have several headers in an order, so the amount tells which one is claimed.
    header = ["order_id", "partner_id", "amount_paid"]
    claimed = header_claims(current_headers, current_items).select(*header).distinct()
    open_headers = unmatched.join(claimed, header, "left_anti").select(
        "order_id", "partner_id", "amount_paid", "order_day", F.lit("unmatched").alias("cause")
    )
    untrackable = untrackable_orders(current_headers, current_items).select("order_id")
    lost = current_headers.join(untrackable, "order_id", "left_semi").select(
        "order_id", "partner_id", "amount_paid", "order_day", F.lit("untrackable").alias("cause")
    )
    rows = open_headers.unionByName(lost)
    return rows.groupBy("partner_id", F.date_format("order_day", "yyyy-MM").alias("month")).agg(
        F.count_if(F.col("cause") == "unmatched").alias("unmatched_headers"),
        F.coalesce(F.sum(F.when(F.col("cause") == "unmatched", F.col("amount_paid"))), F.lit(0))
        .cast("decimal(38,2)")
        .alias("unmatched_amount"),
        F.count_if(F.col("cause") == "untrackable").alias("untrackable_headers"),
        F.coalesce(F.sum(F.when(F.col("cause") == "untrackable", F.col("amount_paid"))), F.lit(0))
        .cast("decimal(38,2)")
        .alias("untrackable_amount"),
    )
