"""Physical plans: built-in operators only, pruned scans, no cartesian products."""

import re

import pytest

from partnerbook import queries as Q
from partnerbook.chain import CommissionChain
from partnerbook.sources import Landing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_chain_has_no_python_and_no_cartesian(spark, sf_small):
    plan = _plan(CommissionChain(Landing(spark, sf_small)).report)
    assert "Exchange hashpartitioning(order_id" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_orders_are_searched_for_subsets_in_batches(spark, sf_small):
    plan = _plan(Q.multi_item_header_matching(spark, sf_small))
    assert "ArrowEvalPython" in plan
    assert "InPandas" not in plan


def test_current_orders_shuffle_once_per_pass(spark, sf_small):
    plan = _plan(CommissionChain(Landing(spark, sf_small)).current_headers)
    assert plan.count("Exchange hashpartitioning(order_id") == 1


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(Q.check_custom_rule(spark, sf_small))
    assert "ReadSchema: struct<partner_rate:decimal(5,2)>" in plan


def test_statement_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(Q.order_match_audit(spark, sf_small, order_id=3000000261))
    assert "PushedFilters: [IsNotNull(order_id), EqualTo(order_id,3000000261)]" in plan


@pytest.mark.parametrize("query", [Q.key_collision_audit, Q.repurchase_interval_by_product, Q.commission_billing_detail])
def test_rows_of_the_busiest_product_are_not_sorted_together(spark, sf_small, query):
    # As with tables that are too large to be sent to every executor.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(query(spark, sf_small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin [product_id" in plan
    assert "SortMergeJoin [product_id" not in plan


@pytest.mark.parametrize(
    "query",
    [Q.attributed_items_as_written, Q.key_collision_audit, Q.commission_profile_gap, Q.commission_by_state],
)
def test_larger_tables_have_their_orders_in_more_tasks(spark, sf_small, monkeypatch, query):
    monkeypatch.setattr("partnerbook.operators.spread.ROWS_PER_TASK", 100)
    tasks = Landing(spark, sf_small).tasks
    assert tasks > 8
    by_order = re.findall(r"hashpartitioning\((?:order_id|order_key|partner_id#\d+L, order_day)#\d+[^)]*, (\d+)\)", _plan(query(spark, sf_small)))
    assert by_order and set(by_order) == {str(tasks)}


def test_orders_are_matched_from_written_rows(spark, sf_small):
    plan = _plan(Q.unattributed_partner_value(spark, sf_small))
    assert "shared_orders" in plan and "order_items.parquet" not in plan
