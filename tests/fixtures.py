"""Small hand-made landing tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from partnerbook.sources import Landing

HEADER_SCHEMA = (
    "order_id bigint, order_date string, partner_id bigint, customer_id bigint, branch_id bigint, "
    "amount_paid decimal(18,2), source_file string, received_at timestamp_ntz"
)
ITEM_SCHEMA = (
    "order_id bigint, product_id bigint, quantity int, unit_price decimal(18,2), source_file string, "
    "received_at timestamp_ntz"
)


class MemoryLanding(Landing):
    """Landing tables given as DataFrames instead of files."""

    def __init__(self, spark: SparkSession, tables: dict):
        super().__init__(spark, "memory")
        self.tables = tables

    def table(self, name):
        return self.tables[name]


def seven_orders(spark: SparkSession) -> MemoryLanding:
    """Seven orders covering cents, clean matches, an untrackable order, a double
    comparison, a two-item basket and a bonus earned across days."""
    at = dt.datetime(2021, 3, 21, 8, 0)
    hdr = [
        (1, "2021-03-05", 1, 1, 1, D("100.40")),
        (2, "2021-03-05", 1, 1, 1, D("200.00")),
        (2, "2021-03-05", 2, 1, 1, D("50.00")),
        (3, "2021-03-05", 1, 1, 1, D("80.00")),
        (3, "2021-03-05", 2, 1, 1, D("80.00")),
        (4, "2021-03-05", 1, 1, 1, D("59.70")),
        (4, "2021-03-05", 2, 1, 1, D("10.00")),
        (5, "2021-03-05", 2, 1, 1, D("30.00")),
        (6, "2021-03-10", 3, 1, 1, D("100000.00")),
        (7, "2021-03-20", 3, 1, 1, D("100000.00")),
    ]
    itm = [
        (1, 11, 1, D("100.40")),
        (2, 11, 2, D("100.00")),
        (2, 12, 1, D("50.00")),
        (3, 11, 1, D("80.00")),
        (3, 12, 2, D("40.00")),
        (4, 12, 3, D("19.90")),
        (4, 13, 1, D("10.00")),
        (5, 12, 1, D("10.00")),
        (5, 13, 1, D("20.00")),
        (6, 11, 1, D("100000.00")),
        (7, 11, 1, D("100000.00")),
    ]
    tables = {
        "order_headers": spark.createDataFrame([r + ("hdr_20210321_01.psv", at) for r in hdr], HEADER_SCHEMA),
        "order_items": spark.createDataFrame([r + ("itm_20210321_01.psv", at) for r in itm], ITEM_SCHEMA),
        "products": spark.createDataFrame(
            [(11, "Kettle", 1), (12, "Lamp", 2), (13, "Mug", 2)], "product_id bigint, product_name string, subcategory_id bigint"
        ),
        "subcategories": spark.createDataFrame(
            [(1, "Kitchen", 1), (2, "Home", 2)], "subcategory_id bigint, subcategory_name string, category_id bigint"
        ),
        "categories": spark.createDataFrame(
            [(1, "Appliances", D("6.00")), (2, "Decor", D("4.00"))],
            "category_id bigint, category_name string, partner_rate decimal(5,2)",
        ),
        "partners": spark.createDataFrame(
            [(1, "North"), (2, "South"), (3, "East")], "partner_id bigint, partner_name string"
        ),
        "customers": spark.createDataFrame([(1, "Ana", "1")], "customer_id bigint, customer_name string, gold_flag string"),
        "branches": spark.createDataFrame([(1, "Hub 1", 1)], "branch_id bigint, branch_name string, city_id bigint"),
        "cities": spark.createDataFrame([(1, "Capital", 1)], "city_id bigint, city_name string, state_id bigint"),
        "states": spark.createDataFrame([(1, "SP")], "state_id bigint, state_code string"),
    }
    return MemoryLanding(spark, tables)
