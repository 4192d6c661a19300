"""Readers for landing data and writers for warehouse tables."""

from partnerbook.sources.landing import (
    LANDING_TABLES,
    Landing,
    OrderSubset,
    ReceivedBefore,
    ZoneTables,
    read_landing,
)

__all__ = ["LANDING_TABLES", "Landing", "OrderSubset", "ReceivedBefore", "ZoneTables", "read_landing"]
