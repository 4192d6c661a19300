"""Which products are bought in the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_COLUMNS = ("product_a", "product_b", "orders_together", "orders_a", "orders_b", "lift")


def products_bought_together(current_items: DataFrame) -> DataFrame:
    """Every pair of products that some order holds, with its lift over chance.

    ``lift`` is the number of orders with both, divided by what it would be if the two were
    bought independently. Pairs come from a join on the order id, so a very large order is
    spread over tasks like any skewed key, and are counted before they are shuffled.
    """
    held = current_items.select("order_id", "product_id").distinct()
    one, other = held.withColumnRenamed("product_id", "product_a"), held.withColumnRenamed("product_id", "product_b")
    pairs = one.join(other, "order_id").where("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    orders = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    of = lambda side: orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    everything = held.select("order_id").distinct().agg(F.count("*").alias("n"))
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        together.join(of("a"), "product_a")
        .join(of("b"), "product_b")
        .crossJoin(F.broadcast(everything))
        .withColumn("lift", F.col("orders_together") * F.col("n") / expected)
        .select(*PAIR_COLUMNS)
    )
