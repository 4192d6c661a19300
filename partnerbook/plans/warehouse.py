"""The warehouse: a raw zone of validated landing tables and a curated zone.

Tables are Parquet folders under the warehouse root, registered by name in the
session catalog so analysts can query them with SQL. Three ways to write a table:

* ``replace``: the whole table is rewritten (a second load changes nothing);
* ``append``: rows are added, the table is created on the first append;
* ``replace_partitions``: only the partitions present in the new rows are
  rewritten, and partitions named as emptied are cleared, leaving other
  partitions' files untouched.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
log = logging.getLogger(__name__)

#: Folder value of the partition that holds rows without a partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Warehouse:
    """Raw and curated zones under one root folder."""

    def __init__(self, spark: SparkSession, root: str, raw_zone: str = "raw", curated_zone: str = "curated"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = raw_zone
        self.curated = curated_zone

    def create_zones(self) -> None:
        """Create both zones if they do not exist yet."""
        for zone in (self.raw, self.curated):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {zone} LOCATION '{self.root}/{zone}'")

    def path(self, zone: str, table: str) -> str:
        return f"{self.root}/{zone}/{table}"

    def name(self, zone: str, table: str) -> str:
        return f"{zone}.{table}"

    def exists(self, zone: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(zone, table))

    def table(self, zone: str, table: str) -> DataFrame:
        return self.spark.table(self.name(zone, table))

    def replace(self, df: DataFrame, zone: str, table: str, partition_by: str | None = None) -> None:
        """Rewrite the whole table; rows are clustered by partition value first."""
        writer = self._clustered(df, partition_by).write.mode("overwrite").option("path", self.path(zone, table))
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.saveAsTable(self.name(zone, table))

    def append(self, df: DataFrame, zone: str, table: str, partition_by: str | None = None) -> None:
        """Add rows to the table, creating it on the first append."""
        writer = df.write.mode("append").option("path", self.path(zone, table))
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.saveAsTable(self.name(zone, table))
        self.spark.sql(f"REFRESH TABLE {self.name(zone, table)}")

    def replace_partitions(
        self,
        df: DataFrame,
        zone: str,
        table: str,
        partition_by: str,
        emptied: Iterable[str] = (),
    ) -> None:
        """Rewrite only the partitions present in ``df``; clear those named in ``emptied``.

        ``emptied`` lists partition values (as written in folder names) that the new
        rows no longer reach; each is replaced by an empty partition and dropped from
        the catalog, so readers see no stale rows there.
        """
        if not self.exists(zone, table):
            self.replace(df, zone, table, partition_by)
            return
        path = self.path(zone, table)
        (
            self._clustered(df, partition_by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_by)
            .parquet(path)
        )
        data_columns = [c for c in df.columns if c != partition_by]
        for value in emptied:
            df.select(*data_columns).limit(0).write.mode("overwrite").parquet(f"{path}/{partition_by}={value}")
            self.spark.sql(
                f"ALTER TABLE {self.name(zone, table)} DROP IF EXISTS PARTITION ({partition_by} = '{value}')"
            )
        # Only what was written is added: looking for folders would find the emptied ones again.
        for value in partition_values(df, partition_by):
            spec = "NULL" if value == NULL_PARTITION else f"'{value}'"
            self.spark.sql(
                f"ALTER TABLE {self.name(zone, table)} ADD IF NOT EXISTS PARTITION ({partition_by} = {spec})"
            )
        self.spark.sql(f"REFRESH TABLE {self.name(zone, table)}")

    def describe(self, zone: str) -> list[tuple[str, str, str, bool]]:
        """(table, column, type, is partition) of every table in a zone."""
        rows = []
        for t in self.spark.catalog.listTables(zone):
            for c in self.spark.catalog.listColumns(f"{zone}.{t.name}"):
                rows.append((t.name, c.name, c.dataType, bool(c.isPartition)))
        return rows

    @staticmethod
    def _clustered(df: DataFrame, partition_by: str | None) -> DataFrame:
        return cluster_for_write(df, partition_by) if partition_by else df


def cluster_for_write(df: DataFrame, *partition_by: str) -> DataFrame:
    """Group rows by partition value so each task writes few partitions.

    A small partition lands in one task (one file) instead of one small file per task
    and partition; adaptive execution splits a large one over several tasks.
    """
    return df.hint("rebalance", *partition_by)


def partition_values(df: DataFrame, column: str) -> list[str]:
    """Distinct values of a partition column as folder names (small: one per partition)."""
    values = [r[0] for r in df.select(column).distinct().collect()]
    return [NULL_PARTITION if v is None else str(v) for v in values]


def month_bounds(month: str):
    """First day of ``yyyy-MM`` and first day of the next month, as columns."""
    start = F.to_date(F.lit(f"{month}-01"))
    return start, F.add_months(start, 1)
