"""Money expressions. Amounts stay decimal(18,2) so that equality is exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def line_total(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """Exact quantity x unit price of an item line, as decimal(18,2)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return (q * p).cast(MONEY)


def round_cents(amount: Column, to: str = "decimal(38,2)") -> Column:
    """Round half away from zero to cents."""
    return F.round(amount, 2).cast(to)


def as_double(amount: Column | str) -> Column:
    """Nearest binary double of a decimal amount."""
    return (F.col(amount) if isinstance(amount, str) else amount).cast("double")
