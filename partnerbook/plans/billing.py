"""Tables that only grow: posted bills and the history of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerbook.operators.billing import (
    HISTORY_COLUMNS,
    ITEM_HISTORY_COLUMNS,
    commission_changes,
    commission_ledger,
    delivery_history,
    delivery_spans,
)
from partnerbook.plans.warehouse import Warehouse
from partnerbook.sources import Landing

LEDGER_TABLE = "commission_billing_ledger"
HEADER_HISTORY_TABLE = "order_header_history"
ITEM_HISTORY_TABLE = "order_item_history"


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("received_month", F.trunc(F.to_date("valid_from"), "MM"))


def post_bills(warehouse: Warehouse, landing: Landing) -> None:
    """Post what all runs up to the latest delivery change, a partition for each run.

    Runs that are posted already stay as they are. A run's postings appear together, so
    repeating a run, also after a stop, posts nothing twice.
    """
    ledger = commission_ledger(commission_changes(landing)).persist()
    try:
        if warehouse.exists(warehouse.curated, LEDGER_TABLE):
            name = warehouse.name(warehouse.curated, LEDGER_TABLE)
            # After a stop, runs may be written that the catalog does not list yet.
            warehouse.spark.sql(f"MSCK REPAIR TABLE {name}")
            posted = [r[0].split("=")[1] for r in warehouse.spark.sql(f"SHOW PARTITIONS {name}").collect()]
            missing = ledger.where(~F.col("run_day").cast("string").isin(posted))
        else:
            missing = ledger
        warehouse.replace_partitions(missing, warehouse.curated, LEDGER_TABLE, "run_day")
    finally:
        ledger.unpersist()


def write_history(warehouse: Warehouse, landing: Landing) -> None:
    """Write header and item rows of all usable deliveries, partitioned by the month received.

    Only months with new deliveries, or with deliveries that these replace, are rewritten.
    """
    history = delivery_history(delivery_spans(landing.order_headers, landing.order_items, landing.tasks)).persist()
    try:
        for kind, table, columns in (
            ("h", HEADER_HISTORY_TABLE, HISTORY_COLUMNS),
            ("i", ITEM_HISTORY_TABLE, ITEM_HISTORY_COLUMNS),
        ):
            rows = _with_month(history.where(F.col("kind") == kind).select(*columns))
            if warehouse.exists(warehouse.curated, table):
                known = warehouse.table(warehouse.curated, table).select(*columns, "received_month")
                months = rows.exceptAll(known).select("received_month").distinct().collect()
                rows = rows.where(F.col("received_month").isin([r[0] for r in months]))
            warehouse.replace_partitions(rows, warehouse.curated, table, "received_month")
    finally:
        history.unpersist()
