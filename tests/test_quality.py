"""Validation rules on small made-up frames, and the gate."""

import pytest

from partnerbook.operators import quality as qa
from partnerbook.operators.dimensions import customer_gold_status, state_code_cleanup
from partnerbook.plans.loading import load_table, validate
from partnerbook.plans.specs import TableSpec
from partnerbook.plans.warehouse import Warehouse


def _report(spark, rows, schema, rules):
    df = spark.createDataFrame(rows, schema)
    return {(r.column_name, r.rule): (r.violations, r.passed) for r in qa.run_rules({"t": df}, rules).collect()}


def test_not_null_counts_empty_null_and_nan_text(spark):
    rows = [("a",), ("",), (None,), ("NaN",), (" ",)]
    report = _report(spark, rows, "c string", [("t", "c", "not_null")])
    assert report == {("c", "not_null"): (3, False)}


def test_unique_and_not_null_both_reported(spark):
    report = _report(spark, [(1,), (2,), (None,)], "k bigint", [("t", "k", "unique"), ("t", "k", "not_null")])
    assert report == {("k", "unique"): (0, True), ("k", "not_null"): (1, False)}


def test_two_nulls_are_a_repeated_value(spark):
    report = _report(spark, [(1,), (None,), (None,)], "k bigint", [("t", "k", "unique")])
    assert report == {("k", "unique"): (1, False)}


def test_empty_table_passes(spark):
    report = _report(spark, [], "k bigint", [("t", "k", "unique"), ("t", "k", "not_null")])
    assert all(passed for _, passed in report.values())


def test_unknown_rules_are_ignored(spark):
    df = spark.createDataFrame([(1,)], "k bigint")
    assert qa.run_rules({"t": df}, [("t", "k", "positive")]).count() == 0


def test_floating_nan_is_null_like(spark):
    report = _report(spark, [(1.0,), (float("nan"),), (None,)], "x double", [("t", "x", "not_null")])
    assert report == {("x", "not_null"): (2, False)}


def test_gate_raises_with_report_and_writes_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), "raw_gate", "curated_gate")
    wh.create_zones()
    df = spark.createDataFrame([(1, "a"), (1, "b")], "customer_id bigint, customer_name string")
    spec = TableSpec("customers", (("customer_id", "unique"), ("customer_id", "not_null")))
    with pytest.raises(qa.ValidationFailed) as failed:
        load_table(wh, df, spec, gate=True)
    assert [(r["rule"], r["violations"]) for r in failed.value.report] == [("unique", 1), ("not_null", 0)]
    assert not wh.exists("raw_gate", "customers")
    load_table(wh, df, spec, gate=False)
    assert wh.table("raw_gate", "customers").count() == 2


def test_validate_counts_rows_once(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "a bigint, b string")
    rows, report = validate(df, TableSpec("t", (("a", "unique"), ("b", "not_null"))))
    assert rows == 2 and [r["violations"] for r in report] == [0, 1]


def test_custom_rule_counts_false_and_null(spark):
    df = spark.createDataFrame([(1,), (0,), (None,), (-2,)], "quantity int")
    out = qa.check_custom_rule({"items": df}, [qa.CustomRule("positive", "items", "quantity >= 1")]).first()
    assert (out.violations, out.passed) == (3, False)


def test_state_codes_compare_equal_after_cleanup(spark):
    states = spark.createDataFrame([(1, "Ab"), (2, " AB"), (3, "ab "), (4, "31")], "state_id bigint, state_code string")
    rows = {r.state_id: (r.state_code, r.is_valid, r.same_code_ids) for r in state_code_cleanup(states).collect()}
    assert rows == {1: ("AB", True, 3), 2: ("AB", True, 3), 3: ("AB", True, 3), 4: ("31", False, 1)}


def test_gold_flag_decoding(spark):
    # Made-up registrations in the mixed flag encodings.
    rows = [(1, " S"), (1, "0"), (2, "false"), (2, ""), (3, None), (3, "maybe"), (4, "TRUE")]
    customers = spark.createDataFrame(rows, "customer_id bigint, gold_flag string")
    got = {r.customer_id: (r.gold, r.registrations, r.conflicting) for r in customer_gold_status(customers).collect()}
    assert got == {1: (True, 2, True), 2: (False, 2, False), 3: (None, 2, False), 4: (True, 1, False)}


def test_orphans_count_rows_and_values_but_not_nulls(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "partner_id bigint")
    parent = spark.createDataFrame([(1,)], "partner_id bigint")
    out = qa.orphan_references({"c": child, "p": parent}, [("c", "partner_id", "p")]).first()
    assert (out.orphan_rows, out.orphan_values) == (2, 1)
