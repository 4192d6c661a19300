"""The landing tables of the marketplace, as delivered to the raw zone."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from partnerbook.operators.spread import tasks_for

# The ten landing tables: two growing facts and the dimensions around them.
LANDING_TABLES = (
    "order_headers",
    "order_items",
    "products",
    "subcategories",
    "categories",
    "partners",
    "customers",
    "branches",
    "cities",
    "states",
)


def read_landing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Landing:
    """Lazily opened landing tables of one folder.

    Each attribute is a plain Parquet scan, so a query that uses two columns of a
    table reads only those two columns and gets its filters pushed into the scan.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_landing(self.spark, self.folder, name)

    @cached_property
    def order_headers(self) -> DataFrame:
        return self.table("order_headers")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def subcategories(self) -> DataFrame:
        return self.table("subcategories")

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @cached_property
    def partners(self) -> DataFrame:
        return self.table("partners")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def branches(self) -> DataFrame:
        return self.table("branches")

    @cached_property
    def cities(self) -> DataFrame:
        return self.table("cities")

    @cached_property
    def states(self) -> DataFrame:
        return self.table("states")

    @cached_property
    def tasks(self) -> int:
        """How many tasks the rows of all orders need. Counting whole tables reads no column."""
        return tasks_for(self.order_headers.count() + self.order_items.count())

    def all_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in LANDING_TABLES}


@dataclass
class ZoneTables(Landing):
    """The same tables read by name from a warehouse zone instead of landing files."""

    warehouse: object = None
    zone: str = ""

    def table(self, name: str) -> DataFrame:
        return self.warehouse.table(self.zone, name)


@dataclass
class ReceivedBefore(Landing):
    """Landing tables as they stood before ``cut``: only deliveries received earlier."""

    cut: object = None

    def table(self, name: str) -> DataFrame:
        df = super().table(name)
        if name in ("order_headers", "order_items"):
            df = df.where(df["received_at"] < self.cut)
        return df


@dataclass
class OrderSubset(Landing):
    """Landing tables restricted to the rows of the orders in ``orders`` (one column)."""

    base: Landing = None
    orders: DataFrame = None

    @cached_property
    def tasks(self) -> int:
        """Those of all orders: enough for some of them."""
        return self.base.tasks

    def table(self, name: str) -> DataFrame:
        df = self.base.table(name)
        if name in ("order_headers", "order_items"):
            df = df.join(self.orders, "order_id", "left_semi")
        return df
