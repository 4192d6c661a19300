"""Continuous raw ingestion: each distinct landing row stored once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from partnerbook.session import path_exists


def append_new_rows(
    batch: DataFrame, target: str, partition_by: str | None = None, narrow_by: str = "received_at"
) -> None:
    """Append the batch's distinct rows that the target does not hold yet.

    An exact repeat carries the same ``received_at``, so only target rows between the
    batch's first and last ``received_at`` are compared (a pushed-down filter on the scan);
    when ``partition_by`` is set, only the batch's partitions are read. Comparison is
    null-safe on every column, so re-running a batch after a stop appends nothing.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates()
    if path_exists(spark, target):
        existing = spark.read.schema(rows.schema).parquet(target)
        first, last = rows.agg(F.min(narrow_by), F.max(narrow_by)).first()
        in_range = F.col(narrow_by).between(F.lit(first), F.lit(last))
        existing = existing.where(in_range | F.col(narrow_by).isNull())
        if partition_by:
            parts = [r[0] for r in rows.select(partition_by).distinct().collect()]
            known = [p for p in parts if p is not None]
            cond = F.col(partition_by).isin(known) if known else F.lit(False)
            if len(known) < len(parts):
                cond = cond | F.col(partition_by).isNull()
            existing = existing.where(cond)
        same = None
        for c in rows.columns:
            test = rows[c].eqNullSafe(existing[c])
            same = test if same is None else same & test
        rows = rows.join(existing, same, "left_anti")
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)


def start_ingest(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    partition_by: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start storing each distinct row of ``stream`` once in the Parquet folder ``target``."""
    source = prepare(stream) if prepare else stream

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new_rows(batch, target, partition_by)

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
