"""The landing spec: validation rules and partitioning of each landing table.

Rules are listed per column in the order they are declared; ``partition`` names the
column a raw table is partitioned by and how its value is derived (``date`` gives
the order day of text dates, ``string`` the value as text).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

NN, UQ = "not_null", "unique"


@dataclass(frozen=True)
class ColumnCheck:
    """A user's own rule for a whole column.

    ``violation`` tells of one value whether it breaks the rule; ``passes`` decides from
    the number of violations and of rows, by default that there may be none.
    """

    name: str
    violation: Callable[[Column], Column]
    passes: Callable[[int, int], bool] = lambda violations, rows: violations == 0


@dataclass(frozen=True)
class TableSpec:
    """How a table is loaded: rules and user checks per column, and its partition column."""

    name: str
    rules: tuple[tuple[str, str], ...] = ()
    partition: tuple[str, str] | None = None
    delimiter: str = "|"
    checks: tuple[tuple[str, ColumnCheck], ...] = ()

    @property
    def partition_column(self) -> str | None:
        if self.partition is None:
            return None
        return "partition_day" if self.partition[1] == "date" else "partition_value"


def _both(column: str) -> tuple[tuple[str, str], ...]:
    return ((column, UQ), (column, NN))


LANDING_SPECS = (
    TableSpec(
        "order_headers",
        tuple((c, NN) for c in ("order_id", "order_date", "partner_id", "customer_id", "branch_id", "amount_paid")),
        partition=("order_date", "date"),
    ),
    TableSpec("order_items", tuple((c, NN) for c in ("order_id", "product_id", "quantity", "unit_price"))),
    TableSpec("products", _both("product_id") + (("product_name", NN), ("subcategory_id", NN))),
    TableSpec(
        "subcategories",
        _both("subcategory_id") + (("subcategory_name", NN), ("category_id", NN)),
        partition=("category_id", "string"),
    ),
    TableSpec("categories", _both("category_id") + (("partner_rate", NN),)),
    TableSpec("partners", _both("partner_id") + _both("partner_name")),
    TableSpec("customers", _both("customer_id") + (("customer_name", NN),), partition=("gold_flag", "string")),
    TableSpec("branches", _both("branch_id") + _both("branch_name") + (("city_id", NN),)),
    TableSpec("cities", (("city_id", NN), ("state_id", NN)), partition=("state_id", "string")),
    TableSpec("states"),
)
SPEC_BY_NAME = {s.name: s for s in LANDING_SPECS}

# Columns that should identify one row: the first column of every landing table and
# the two name columns that must be unique.
UNIQUE_KEY_CHECKS = (
    ("order_headers", "order_id"),
    ("order_items", "order_id"),
    ("products", "product_id"),
    ("subcategories", "subcategory_id"),
    ("categories", "category_id"),
    ("partners", "partner_id"),
    ("customers", "customer_id"),
    ("branches", "branch_id"),
    ("cities", "city_id"),
    ("states", "state_id"),
    ("partners", "partner_name"),
    ("branches", "branch_name"),
)

# (child table, id column, parent table) for every reference of the order snowflake.
ORDER_REFERENCES = (
    ("order_headers", "partner_id", "partners"),
    ("order_headers", "customer_id", "customers"),
    ("order_headers", "branch_id", "branches"),
    ("order_items", "order_id", "order_headers"),
    ("order_items", "product_id", "products"),
    ("products", "subcategory_id", "subcategories"),
    ("subcategories", "category_id", "categories"),
    ("branches", "city_id", "cities"),
    ("cities", "state_id", "states"),
)
