"""Small hand-worked cases of results that are easy to get nearly right. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F
from partnerbook.operators import attribution as at
from partnerbook.operators import quality as qa
from partnerbook.operators.curation import partner_monthly_commission
from partnerbook.plans.loading import initial_load
from partnerbook.plans.specs import ColumnCheck, TableSpec
from partnerbook.plans.warehouse import Warehouse
from partnerbook.sources.delimited import NULL_MARKER, read_delimited, write_delimited


def test_bonus_counts_full_steps_only(spark):
    sums = {1: "9999.997", 2: "10000", 3: "19999.996", 4: "20000.01", 5: "0"}
    rows = [(p, dt.date(2022, 5, 1), D(s)) for p, s in sums.items()]
    report = partner_monthly_commission(
        spark.createDataFrame(rows, "partner_id long, order_day date, commission decimal(38,6)")
    )
    assert {r.partner_id: r.bonus for r in report.collect()} == {1: 0, 2: 100, 3: 100, 4: 200, 5: 0}


def test_empty_tables_are_profiled(spark):
    empty = spark.createDataFrame([], "a long, b string")
    rows = {tuple(r) for r in qa.table_profile({"t": empty}).collect()}
    assert rows == {("t", "a", 0, 0, 0, None, None), ("t", "b", 0, 0, 0, None, None)}


def test_each_unclaimed_header_counts(spark, monkeypatch):
    header = "order_id long, partner_id long, amount_paid decimal(18,2), order_day date"
    day = dt.date(2022, 5, 1)
    unmatched = spark.createDataFrame([(1, 7, D(30), day), (1, 7, D(77), day)], header)
    claimed = spark.createDataFrame([(1, 7, D(30))], "order_id long, partner_id long, amount_paid decimal(18,2)")
    monkeypatch.setattr(at, "unmatched_headers", lambda *_: unmatched)
    monkeypatch.setattr(at, "header_claims", lambda *_: claimed)
    monkeypatch.setattr(at, "untrackable_orders", lambda *_: unmatched.limit(0))
    row = at.unattributed_partner_value(unmatched, unmatched).first()
    assert (row.unmatched_headers, row.unmatched_amount) == (1, D("77.00"))


def test_delimited_text_keeps_its_edges(spark, tmp_path):
    df = spark.createDataFrame([(" AB",), (" ",), ("",), (None,), ("x ",)], "name string")
    write_delimited(df.withColumn("n", F.lit(1)), str(tmp_path / "t"))
    back = read_delimited(spark, str(tmp_path / "t"), null_value=NULL_MARKER)
    assert {r.name for r in back.collect()} == {" AB", " ", "", None, "x "}


def test_emptied_partitions_are_dropped(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "raw_emptied", "curated_emptied")
    warehouse.create_zones()
    rows = lambda *pairs: spark.createDataFrame(pairs, "v long, day string")
    warehouse.replace(rows((1, "a"), (2, "b")), warehouse.raw, "t", "day")
    for kept in (rows((3, "a"), (4, None)), rows((5, "a"))):
        warehouse.replace_partitions(kept, warehouse.raw, "t", "day", emptied=["b"])
        listed = {r.partition for r in spark.sql("SHOW PARTITIONS raw_emptied.t").collect()}
        assert listed == {"day=a", "day=__HIVE_DEFAULT_PARTITION__"}
    assert sorted(r.v for r in warehouse.table(warehouse.raw, "t").collect()) == [4, 5]


def test_user_checks_gate_a_load(spark, tmp_path):
    spark.createDataFrame([(1, 5), (2, -5)], "id long, n int").write.parquet(str(tmp_path / "in/bad.parquet"))
    spark.createDataFrame([(1, 5)], "id long, n int").write.parquet(str(tmp_path / "in/good.parquet"))
    positive = ColumnCheck("positive", lambda c: c <= 0)
    specs = [TableSpec(name, (("id", "unique"),), checks=(("n", positive),)) for name in ("bad", "good")]
    warehouse = Warehouse(spark, str(tmp_path / "wh"), "raw_user", "curated_user")
    results = {r.table: r for r in initial_load(spark, warehouse, str(tmp_path / "in"), specs=specs)}
    assert results["bad"].report[1]["violations"] == 1 and not results["bad"].written
    assert results["good"].written and warehouse.exists("raw_user", "good")
    assert not warehouse.exists("raw_user", "bad")
