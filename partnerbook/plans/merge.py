"""Upserting deliveries into current order tables, batch by batch.

The store keeps delivered rows by batch. A batch writes its own rows and nothing else; the
current header and item tables are merged when they are read, with the rules of the batch
job, so both change in the same instant and a late, older delivery never replaces a newer
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from partnerbook.operators.current import LatestDelivery, latest_of_tagged, tagged_rows
from partnerbook.plans.batch_table import BATCH, BatchTable

PART = "part"


class OrderStore:
    """Current headers and items of all orders, from the deliveries under one folder.

    Orders are dealt to ``parts`` by a hash, so that what a batch changed is found by
    reading only the parts that hold its orders.
    """

    def __init__(self, spark: SparkSession, root: str, header_schema: StructType, item_schema: StructType, parts: int = 16):
        self.parts = parts
        empty = tagged_rows(spark.createDataFrame([], header_schema), spark.createDataFrame([], item_schema))
        self.deliveries = BatchTable(spark, root, StructType([*empty.schema.fields, StructField(PART, IntegerType())]), (PART,))
        # Spark passes over folders with such a name when it reads the deliveries.
        self.known = BatchTable(spark, f"{self.deliveries.root}/_known_orders", StructType([empty.schema["order_id"]]))

    def parted(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(PART, F.pmod(F.xxhash64("order_id"), F.lit(self.parts)).cast("int"))

    def apply(self, rows: DataFrame, batch: str) -> None:
        """Upsert one batch of tagged landing rows; applying it again changes nothing."""
        self.deliveries.add(self.parted(rows), batch)

    def current_headers(self) -> DataFrame:
        return latest_of_tagged(self.deliveries.read().drop(PART)).current_headers()

    def current_items(self) -> DataFrame:
        return latest_of_tagged(self.deliveries.read().drop(PART)).current_items()

    def around(self, batch: str) -> tuple[LatestDelivery, LatestDelivery]:
        """The orders that a batch touched, as they were before it and after it.

        Most orders of a batch are new. Those delivered before are found by their ids alone
        and written, so that Spark knows how few they are when it looks up their rows.
        """
        rows = self.deliveries.read_batch(batch).where(F.col("order_id").isNotNull())
        parts = [r[0] for r in rows.select(PART).distinct().collect()]
        earlier = self.deliveries.read(before=batch).where(F.col(PART).isin(parts))
        self.known.add(rows.select("order_id").distinct().join(earlier.select("order_id"), "order_id", "left_semi"), batch)
        before = earlier.join(self.known.read_batch(batch), "order_id", "left_semi")
        return latest_of_tagged(before.drop(PART)), latest_of_tagged(before.unionByName(rows).drop(PART))


def merge_daily_batches(
    spark: SparkSession,
    order_headers: DataFrame,
    order_items: DataFrame,
    root: str,
    stop_after: int | None = None,
) -> OrderStore:
    """Apply the landing rows to an order store under ``root``, a batch for each received day.

    Days whose rows the store does not hold yet, or not all of them, are written in one job;
    the others stay as they are. So a rerun after a stop goes on with the missing days, and
    rows that land late for an earlier day are taken in. ``stop_after`` ends the run after
    that many days, as a stop would.
    """
    store = OrderStore(spark, root, order_headers.schema, order_items.schema, parts=1)
    day = F.date_format("received_at", "yyyy-MM-dd")
    rows = store.parted(tagged_rows(order_headers, order_items)).withColumn(BATCH, day).where(F.col(BATCH).isNotNull())

    def content(df: DataFrame) -> DataFrame:
        return df.groupBy(BATCH).agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*store.deliveries.schema.names)).alias("rows"))

    missing = content(rows).exceptAll(content(store.deliveries.read(with_batch=True)))
    days = sorted(r[0] for r in missing.select(BATCH).collect())[:stop_after]
    if days:
        store.deliveries.add_many(rows.where(F.col(BATCH).isin(days)))
    return store
