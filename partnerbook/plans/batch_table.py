"""Rows that arrive in batches, in a plain Parquet table with a partition for each batch.

A batch that is applied again, after a stop or because more of it has arrived, overwrites
its own partition and no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from partnerbook.session import file_names

BATCH = "batch"


class BatchTable:
    """A table that grows by named batches; names sort in the order of the batches.

    Within a batch, rows may be partitioned further by columns in ``within``.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, within: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.within = within

    def add(self, rows: DataFrame, batch: str) -> None:
        """Write one batch in place of what it held before."""
        writer = rows.select(*self.schema.names).write.mode("overwrite")
        (writer.partitionBy(*self.within) if self.within else writer).parquet(f"{self.root}/{BATCH}={batch}")

    def add_many(self, rows: DataFrame) -> None:
        """Write all batches named in the column ``batch`` in one job."""
        writer = rows.select(*self.schema.names, BATCH).hint("rebalance", BATCH).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(BATCH, *self.within).parquet(self.root)

    def batches(self) -> list[str]:
        """The names of all batches in order."""
        folders = [name.split("=", 1) for name in file_names(self.spark, self.root)]
        return sorted(parts[1] for parts in folders if parts[0] == BATCH)

    def read(self, until: str | None = None, before: str | None = None, with_batch: bool = False) -> DataFrame:
        """All rows, or those of the batches until one (with it) or before one (without it)."""
        schema = StructType([*self.schema.fields, StructField(BATCH, StringType())])
        known = self.spark.read.schema(schema).parquet(self.root) if self.batches() else self.spark.createDataFrame([], schema)
        known = known if until is None else known.where(F.col(BATCH) <= until)
        known = known if before is None else known.where(F.col(BATCH) < before)
        return known.select(*self.schema.names, *([BATCH] if with_batch else []))

    def read_batch(self, batch: str | None) -> DataFrame:
        """The rows of one batch."""
        return self.read(with_batch=True).where(F.col(BATCH) == batch).drop(BATCH)

    def read_latest(self) -> DataFrame:
        """The rows of the latest batch."""
        return self.read_batch(max(self.batches(), default=None))


def summed_changes(before: DataFrame, after: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """What to add to earlier sums so that rows counted as ``before`` count as ``after``."""
    measures = [c for c in after.columns if c not in keys]
    undone = before.select(*keys, *[(-F.col(c)).alias(c) for c in measures])
    changes = after.unionByName(undone).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in measures])
    return changes.where(" OR ".join(f"{c} <> 0" for c in measures))
