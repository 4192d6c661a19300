"""Stored rows: each once across restarts and repeats, and no table from repeated keys."""

import datetime as dt
from decimal import Decimal as D

import pytest
from partnerbook.functions import order_day
from partnerbook.queries import new_warehouse
from partnerbook.session import run_folder
from partnerbook.streaming.ingest import start_ingest
from tests.fixtures import HEADER_SCHEMA


def test_restarted_ingest_stores_each_row_once(spark):
    # Made-up deliveries: a file sent twice, a late order, a date that cannot be read.
    def header(order_id, day, received):
        return (order_id, day, 1, 1, 1, D("5.00"), "h.psv", dt.datetime.fromisoformat(received))

    first = [header(1, "2021-03-05", "2021-03-06"), header(2, "05/03/2021", "2021-03-06")]
    second = [*first, header(3, "2021-01-02", "2021-03-09"), header(3, "2021-01-02", "2021-03-09")]
    landing, target = run_folder(spark, "t-landing"), run_folder(spark, "t-raw")

    def run(checkpoint):
        stream = spark.readStream.schema(HEADER_SCHEMA).parquet(landing)
        start_ingest(
            stream,
            target,
            checkpoint,
            partition_by="partition_day",
            prepare=lambda df: df.withColumn("partition_day", order_day("order_date")),
        ).awaitTermination()

    checkpoint = run_folder(spark, "t-checkpoint")
    for rows in (first, second):
        spark.createDataFrame(rows, HEADER_SCHEMA).write.mode("append").parquet(landing)
        run(checkpoint)
    run(run_folder(spark, "t-checkpoint"))  # everything arrives again, as after a lost checkpoint
    stored = spark.read.parquet(target).select("order_id", "partition_day").collect()
    assert sorted(map(tuple, stored)) == [(1, dt.date(2021, 3, 5)), (2, None), (3, dt.date(2021, 1, 2))]
