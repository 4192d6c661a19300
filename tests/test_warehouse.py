"""Warehouse writes: replace, append, partition replacement, refresh and export."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from partnerbook import queries as Q
from partnerbook.plans import loading as ld
from partnerbook.plans.specs import SPEC_BY_NAME
from partnerbook.sources import Landing
from partnerbook.sources.delimited import NULL_MARKER, read_delimited, write_delimited


def _files(folder):
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_second_load_replaces_and_append_doubles(spark, sf_small):
    partners = Landing(spark, sf_small).partners
    wh = Q.new_warehouse(spark, "t-append")
    wh.create_zones()
    ld.load_table(wh, partners, SPEC_BY_NAME["partners"], gate=False)
    ld.load_table(wh, partners, SPEC_BY_NAME["partners"], gate=False)
    assert wh.table(wh.raw, "partners").count() == partners.count()
    doubled = Q.ingest_append(spark, sf_small)
    assert doubled.count() == 2 * partners.count()
    assert doubled.exceptAll(partners.union(partners)).count() == 0


def test_partitioned_load_keeps_rows_and_source_column(spark, sf_small):
    out = Q.ingest_partitioned(spark, sf_small)
    headers = Landing(spark, sf_small).order_headers
    assert out.drop("partition_day").exceptAll(headers).count() == 0
    assert out.count() == headers.count()
    bad = out.where(F.col("partition_day").isNull()).select("order_date").distinct().collect()
    assert all(r.order_date is None or not r.order_date[:4].isdigit() or r.order_date[4] != "-" or "0000" in r.order_date
               or r.order_date.strip() == "" for r in bad)


def test_delimited_round_trip_is_lossless(spark, sf_small, tmp_path):
    headers = Landing(spark, sf_small).order_headers
    path = str(tmp_path / "order_headers.psv")
    write_delimited(headers, path)
    back = read_delimited(spark, path, "|", headers.schema, null_value=NULL_MARKER)
    assert back.exceptAll(headers).count() == 0 and headers.exceptAll(back).count() == 0


def test_initial_load_skips_tables_without_spec_and_gates(spark, sf_small):
    summary = {r.table_name: r for r in Q.warehouse_initial_load(spark, sf_small).collect()}
    assert set(summary) == set(SPEC_BY_NAME)
    assert summary["customers"].written is False and summary["customers"].rules_failed > 0
    assert summary["categories"].written is True and summary["states"].rules_run == 0
    assert sum(r.rules_run for r in summary.values()) == 35


def test_describe_lists_types_and_partition_columns(spark, sf_small):
    rows = {(r.table_name, r.column_name): (r.data_type, r.is_partition) for r in Q.warehouse_describe(spark, sf_small).collect()}
    assert rows[("order_headers", "partition_day")] == ("date", True)
    assert rows[("cities", "partition_value")] == ("string", True)
    assert rows[("order_headers", "received_at")] == ("timestamp_ntz", False)
    assert rows[("categories", "partner_rate")] == ("decimal(5,2)", False)


def test_quarantine_and_current_rows_cover_latest_deliveries(spark, sf_small):
    from partnerbook.operators.current import latest_delivery

    lt = Landing(spark, sf_small)
    quarantined = Q.quarantine_invalid_rows(spark, sf_small)
    rows = latest_delivery(lt.order_headers, lt.order_items).rows
    current = Q.current_order_headers(spark, sf_small).count() + Q.current_order_items(spark, sf_small).count()
    assert current + quarantined.count() == rows.count()
