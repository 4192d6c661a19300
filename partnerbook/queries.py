"""Named queries over a folder of landing tables.

Each function takes a ``SparkSession`` and the folder holding the landing tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Queries that write tables do so
at once, in a new folder under the session's shared checkpoint folder, and return the
written rows; the others are lazy. The operators underneath never write.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerbook.chain import CommissionChain
from partnerbook.operators import approx as ap
from partnerbook.operators import as_written as aw
from partnerbook.operators import attribution as at
from partnerbook.operators import baskets as bk
from partnerbook.operators import dimensions as dm
from partnerbook.operators import metrics as mt
from partnerbook.operators import partner_reports as pr
from partnerbook.operators import quality as qa
from partnerbook.operators.billing import HISTORY_COLUMNS, LEDGER_COLUMNS, commission_changes
from partnerbook.operators.current import LatestDelivery, invalid_rows
from partnerbook.operators.curation import partner_monthly_commission as monthly_report
from partnerbook.operators.curation import with_order_month
from partnerbook.operators.quality import ValidationFailed
from partnerbook.plans import billing as bl
from partnerbook.plans import loading as ld
from partnerbook.plans import merge as mg
from partnerbook.plans.specs import (
    LANDING_SPECS,
    ORDER_REFERENCES,
    SPEC_BY_NAME,
    UNIQUE_KEY_CHECKS,
    ColumnCheck,
    TableSpec,
)
from partnerbook.plans.warehouse import Warehouse
from partnerbook.session import run_folder
from partnerbook.sources import Landing, ReceivedBefore, ZoneTables


def _chain(spark: SparkSession, source_dir: str) -> CommissionChain:
    return CommissionChain(Landing(spark, source_dir))


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A warehouse in a new folder of the shared folder, with zone names of its own."""
    tag = uuid.uuid4().hex[:10]
    return Warehouse(spark, run_folder(spark, purpose), raw_zone=f"raw_{tag}", curated_zone=f"curated_{tag}")


def _zones(spark: SparkSession, purpose: str) -> Warehouse:
    wh = new_warehouse(spark, purpose)
    wh.create_zones()
    return wh


def _written(wh: Warehouse, df: DataFrame, table: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a curated table; returns the table's rows."""
    wh.replace(df, wh.curated, table, partition_by)
    return wh.table(wh.curated, table).select(*df.columns)


def _shared_orders(spark: SparkSession, source_dir: str) -> LatestDelivery:
    """Current rows of the orders with several headers, written.

    Only their items have to be matched to headers. Matching reads them many times over, so
    they are picked out of all deliveries once.
    """
    rows = _chain(spark, source_dir).delivery.rows.where(~F.col("bad") & (F.col("header_count") > 1))
    return LatestDelivery(_written(_zones(spark, "shared-orders"), rows, "shared_orders"))


def _purchases(chain: CommissionChain) -> DataFrame:
    """Who bought from whom, when and for how much, written: models read it many times over."""
    columns = ("customer_id", "partner_id", "order_day", "amount_paid")
    return _written(_zones(chain.landing.spark, "purchases"), chain.current_headers.select(*columns), "purchases")


# Current orders -------------------------------------------------------------------


def current_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current header table, written; rows of unusable orders are set aside in a table beside it."""
    delivery = _chain(spark, source_dir).delivery
    wh = _zones(spark, "current-headers")
    wh.replace(invalid_rows(delivery), wh.raw, "quarantine")
    return _written(wh, delivery.current_headers(), "current_order_headers")


def current_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current item table, written."""
    return _written(_zones(spark, "current-items"), _chain(spark, source_dir).current_items, "current_order_items")


def quarantine_invalid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of unusable orders with their reason, written as a table for correction at the source."""
    wh = _zones(spark, "quarantine")
    wh.replace(invalid_rows(_chain(spark, source_dir).delivery), wh.raw, "quarantine")
    return wh.table(wh.raw, "quarantine")


# Attribution ----------------------------------------------------------------------


def multi_partner_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return at.multi_partner_orders(_chain(spark, source_dir).current_headers)


def untrackable_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return at.untrackable_from_pairs(_chain(spark, source_dir).matched_pairs)


def attributed_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _chain(spark, source_dir).attributed


def unmatched_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    shared = _shared_orders(spark, source_dir)
    return at.unmatched_headers(shared.current_headers(), shared.current_items())


def order_match_audit(spark: SparkSession, source_dir: str, order_id: int | None = None) -> DataFrame:
    c = _chain(spark, source_dir)
    return at.order_match_audit(c.current_headers, c.current_items, order_id)


def double_match_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    return at.double_match_loss_from_pairs(_chain(spark, source_dir).matched_pairs)


def order_partner_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    return at.order_partner_baskets(_chain(spark, source_dir).attributed)


def header_item_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _chain(spark, source_dir)
    return at.header_item_reconciliation(c.current_headers, c.current_items)


def attribution_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _chain(spark, source_dir)
    return at.attribution_coverage(c.current_headers, c.current_items)


def multi_item_header_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    shared = _shared_orders(spark, source_dir)
    return at.multi_item_header_matching(shared.current_headers(), shared.current_items())


# Curated orders, commission and report ----------------------------------------------


# The original jobs' profile ------------------------------------------------------------


def untrackable_orders_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    lt = Landing(spark, source_dir)
    return aw.untrackable_orders_as_written(lt.order_headers, lt.order_items)


def attributed_items_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    return _chain(spark, source_dir).attributed_as_written


def commission_profile_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _chain(spark, source_dir)
    return aw.commission_profile_gap(c.report, c.daily_as_written)


def key_collision_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _chain(spark, source_dir)
    return aw.key_collision_audit(c.normalized_as_written, c.landing.tasks)


# Data quality ---------------------------------------------------------------------------


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.check_not_null(Landing(spark, source_dir).all_tables())


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.check_unique(Landing(spark, source_dir).all_tables(), UNIQUE_KEY_CHECKS)


def check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared load rule and its result, written as the validation report."""
    rules = [(spec.name, column, rule) for spec in LANDING_SPECS for column, rule in spec.rules]
    results = qa.run_rules(Landing(spark, source_dir).all_tables(), rules).drop("position")
    return _written(_zones(spark, "validation"), results, "validation_report")


# Example row rules a user adds next to the declared ones.
EXAMPLE_RULES = (
    qa.CustomRule("positive_quantity", "order_items", "quantity >= 1"),
    qa.CustomRule("non_negative_amount", "order_headers", "amount_paid >= 0"),
    qa.CustomRule("rate_in_range", "categories", "partner_rate BETWEEN 0 AND 100"),
)


def check_custom_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.check_custom_rule(Landing(spark, source_dir).all_tables(), EXAMPLE_RULES)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.orphan_references(Landing(spark, source_dir).all_tables(), ORDER_REFERENCES)


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.table_profile(Landing(spark, source_dir).all_tables())


def duplicate_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    lt = Landing(spark, source_dir)
    return qa.duplicate_deliveries({"order_headers": lt.order_headers, "order_items": lt.order_items})


def order_date_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.order_date_audit(Landing(spark, source_dir).order_headers)


def state_code_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    return dm.state_code_cleanup(Landing(spark, source_dir).states)


def customer_gold_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return dm.customer_gold_status(Landing(spark, source_dir).customers)


# Metrics ------------------------------------------------------------------------------------


def commission_share(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _chain(spark, source_dir)
    return mt.commission_share(c.normalized, c.report)


def commission_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _chain(spark, source_dir)
    return mt.commission_by_category(c.commission, c.landing.categories)


def commission_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _chain(spark, source_dir)
    return mt.commission_by_state(c.commission_rows, dm.state_code_cleanup(c.landing.states), c.landing.tasks)


def commission_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return mt.commission_rollup(_chain(spark, source_dir).commission_rows)


def inactive_partners(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _chain(spark, source_dir)
    return mt.inactive_partners(c.current_headers, c.landing.partners)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return mt.cohort_retention(_chain(spark, source_dir).current_headers)


def new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return mt.new_vs_returning_customers(_chain(spark, source_dir).current_headers)


def repurchase_interval_by_partner(spark: SparkSession, source_dir: str) -> DataFrame:
    return mt.repurchase_interval(_chain(spark, source_dir).current_headers, "partner_id")


def repurchase_interval_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return mt.repurchase_interval(_chain(spark, source_dir).normalized, "product_id")


def gold_acquisition(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _chain(spark, source_dir)
    return mt.gold_acquisition(c.normalized, dm.customer_gold_status(c.landing.customers))


def gold_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _chain(spark, source_dir)
    return mt.gold_revenue_share(c.normalized, dm.customer_gold_status(c.landing.customers))


def customer_value_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return mt.customer_value_summary(_chain(spark, source_dir).current_headers)


def late_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _chain(spark, source_dir)
    return mt.late_deliveries(c.current_headers, c.landing.order_headers)


def partner_price_position(spark: SparkSession, source_dir: str) -> DataFrame:
    return mt.partner_price_position(_chain(spark, source_dir).attributed)


def delivery_lag_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _chain(spark, source_dir)
    return mt.delivery_lag_distribution(c.current_headers, c.landing.order_headers)


# Reports ---------------------------------------------------------------------------------------


def partner_acquisition_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partners by the customers they brought and the commission these yield, there and elsewhere."""
    c = _chain(spark, source_dir)
    return pr.partner_acquisition_value(c.current_headers, c.commission_rows)


def partner_catalogue_proposals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that partners lack and customers soon buy again, over the written purchase days."""
    columns = ("partner_id", "product_id", "subcategory_id", "customer_id", "order_day")
    days = _chain(spark, source_dir).normalized.select(*columns).distinct()
    days = _written(_zones(spark, "catalogue"), days, "purchase_days")
    return pr.partner_catalogue_proposals(days, mt.repurchase_interval(days, "product_id"))


def partner_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that each partner will get in the next six months, beside what came true."""
    return pr.partner_sales_forecast(_chain(spark, source_dir).current_headers)


# Approximate aggregates, sampling and scores -----------------------------------------------------


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return ap.approx_distinct_customers(_chain(spark, source_dir).current_headers)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return ap.approx_order_value_quantiles(_chain(spark, source_dir).normalized)


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return ap.heavy_hitter_products(_chain(spark, source_dir).current_items)


def commission_audit_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return ap.commission_audit_sample(_chain(spark, source_dir).commission)


# Warehouse jobs ----------------------------------------------------------------------------------


def warehouse_initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the zones and load every landing table with the gate on; one row per table."""
    wh = new_warehouse(spark, "initial-load")
    return ld.load_summary(spark, ld.initial_load(spark, wh, source_dir, gate=True))


# A user's own tables, with checks beside the built-in rules.
NOT_NEGATIVE = ColumnCheck("not_negative", lambda c: c.isNull() | F.isnan(c) | (c < 0))
MOSTLY_FILLED = ColumnCheck(
    "mostly_filled", lambda c: c.isNull(), lambda violations, rows: violations <= 0.05 * rows
)
TRADE_SPECS = (
    TableSpec(
        "supplier",
        (("s_suppkey", qa.NOT_NULL), ("s_suppkey", qa.UNIQUE)),
        checks=(("s_acctbal", NOT_NEGATIVE),),
    ),
    TableSpec(
        "orders",
        (("o_orderkey", qa.NOT_NULL), ("o_orderkey", qa.UNIQUE)),
        partition=("o_orderdate", "date"),
        checks=(("o_custkey", MOSTLY_FILLED),),
    ),
    TableSpec("part", (("p_partkey", qa.NOT_NULL), ("p_partkey", qa.UNIQUE)), partition=("p_brand", "string")),
)


def user_spec_load(
    spark: SparkSession, source_dir: str, specs: tuple[TableSpec, ...] = TRADE_SPECS
) -> DataFrame:
    """Load the tables that the caller's specs name; one row per table and rule."""
    wh = new_warehouse(spark, "user-load")
    return ld.load_report(spark, ld.initial_load(spark, wh, source_dir, specs=specs))


def warehouse_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns, types and partition column of every raw table after a load with the gate off."""
    wh = new_warehouse(spark, "describe")
    ld.initial_load(spark, wh, source_dir, gate=False)
    schema = "table_name string, column_name string, data_type string, is_partition boolean"
    return spark.createDataFrame(wh.describe(wh.raw), schema)


def ingest_validated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load customers with the gate on; the rule report, whether or not it stopped the load."""
    wh = new_warehouse(spark, "ingest-validated")
    wh.create_zones()
    try:
        result = ld.load_table(wh, Landing(spark, source_dir).customers, SPEC_BY_NAME["customers"], gate=True)
        report = result.report
    except ValidationFailed as failed:
        report = failed.report
    return ld.rule_report(spark, report)


def ingest_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load order headers twice in the default mode; the raw table, partitioned by order day."""
    wh = new_warehouse(spark, "ingest-partitioned")
    wh.create_zones()
    headers = Landing(spark, source_dir).order_headers
    for _ in range(2):
        ld.load_table(wh, headers, SPEC_BY_NAME["order_headers"], gate=False)
    return wh.table(wh.raw, "order_headers").select(*headers.columns, "partition_day")


def ingest_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load partners once replacing, then again appending; every row ends up twice."""
    wh = new_warehouse(spark, "ingest-append")
    wh.create_zones()
    partners = Landing(spark, source_dir).partners
    ld.load_table(wh, partners, SPEC_BY_NAME["partners"], gate=False)
    ld.load_table(wh, partners, SPEC_BY_NAME["partners"], gate=False, append=True)
    return wh.table(wh.raw, "partners").select(*partners.columns)


def commission_billing_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every monthly run bills or credits each partner for each month, posted to a ledger."""
    wh = _zones(spark, "billing")
    bl.post_bills(wh, Landing(spark, source_dir))
    return wh.table(wh.curated, bl.LEDGER_TABLE).select(*LEDGER_COLUMNS)


def commission_billing_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """The orders behind every posted change, with their commission before and after."""
    return commission_changes(Landing(spark, source_dir))


def order_delivery_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable delivery's header rows with the time in which they were in force; items in a table beside it."""
    wh = _zones(spark, "history")
    bl.write_history(wh, Landing(spark, source_dir))
    return wh.table(wh.curated, bl.HEADER_HISTORY_TABLE).select(*HISTORY_COLUMNS)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products in the same orders, with their lift over chance."""
    return bk.products_bought_together(_chain(spark, source_dir).current_items)


def incremental_order_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries merged by received day into current tables, each day committed in order."""
    lt = Landing(spark, source_dir)
    store = mg.merge_daily_batches(spark, lt.order_headers, lt.order_items, run_folder(spark, "order-merge"))
    return store.current_headers()


def unattributed_partner_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per partner and month: header amounts left without attributed items."""
    shared = _shared_orders(spark, source_dir)
    return at.unattributed_partner_value(shared.current_headers(), shared.current_items())
