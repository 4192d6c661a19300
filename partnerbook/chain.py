"""The commission chain from landing tables to the monthly report, built once per run.

Each stage is a lazy DataFrame; a caller that needs several stages gets them from
one ``CommissionChain`` so they share the same plan fragments.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerbook.operators import as_written as aw
from partnerbook.operators.attribution import (
    ATTRIBUTED_COLUMNS,
    attribute_within_orders,
    pairs_within_orders,
)
from partnerbook.operators.current import LatestDelivery, latest_delivery
from partnerbook.operators.curation import (
    commission_rows,
    normalized_orders,
    order_commission,
    partner_monthly_commission,
)
from partnerbook.sources import Landing


class CommissionChain:
    """Current orders -> attribution -> curated orders -> commission -> report."""

    def __init__(self, landing: Landing, delivery: LatestDelivery | None = None):
        """``delivery`` optionally supplies the orders' latest deliveries from elsewhere
        (for example an order store) instead of deriving them from landing."""
        self.landing = landing
        if delivery is not None:
            self.__dict__["delivery"] = delivery

    @cached_property
    def delivery(self):
        return latest_delivery(self.landing.order_headers, self.landing.order_items, self.landing.tasks)

    @cached_property
    def current_headers(self) -> DataFrame:
        return self.delivery.current_headers()

    @cached_property
    def current_items(self) -> DataFrame:
        return self.delivery.current_items()

    @cached_property
    def matched_pairs(self) -> DataFrame:
        """Value-matched header-item pairs of multi-header orders."""
        pairs = pairs_within_orders(self.delivery.rows)
        return pairs.where(F.col("header_count") > 1).select(*ATTRIBUTED_COLUMNS)

    @cached_property
    def attributed(self) -> DataFrame:
        return attribute_within_orders(self.delivery.rows)

    @cached_property
    def normalized(self) -> DataFrame:
        lt = self.landing
        return normalized_orders(
            self.attributed, lt.products, lt.subcategories, lt.categories, lt.branches, lt.cities, lt.states, lt.tasks
        )

    @cached_property
    def commission_rows(self) -> DataFrame:
        """Normalized rows with rate and commission (all curated columns kept)."""
        return commission_rows(self.normalized, self.landing.categories)

    @cached_property
    def commission(self) -> DataFrame:
        return order_commission(self.normalized, self.landing.categories)

    @cached_property
    def report(self) -> DataFrame:
        return partner_monthly_commission(self.commission)

    # The original jobs' profile.
    @cached_property
    def attributed_as_written(self) -> DataFrame:
        return aw.attributed_items_as_written(self.landing.order_headers, self.landing.order_items, self.landing.tasks)

    @cached_property
    def normalized_as_written(self) -> DataFrame:
        lt = self.landing
        return aw.normalized_orders_as_written(
            self.attributed_as_written,
            lt.products,
            lt.subcategories,
            lt.categories,
            lt.branches,
            lt.cities,
            lt.states,
            lt.tasks,
        )

    @cached_property
    def commission_as_written(self) -> DataFrame:
        return aw.order_commission_as_written(self.normalized_as_written, self.landing.categories)

    @cached_property
    def daily_as_written(self) -> DataFrame:
        return aw.daily_commission_as_written(self.commission_as_written, self.landing.tasks)
