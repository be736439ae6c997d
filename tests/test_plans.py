"""Physical plans: pre-aggregation before hot keys, one exchange per change log."""

from __future__ import annotations

import re

import pytest

from salesatlas.plans import market_jobs


@pytest.fixture()
def large_tables(spark):
    """Plan as for tables too large to broadcast: every join shuffles."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_exchanges_carry_partial_aggregates_only(large_tables, small_dir):
    plan = _plan(market_jobs.revenue_per_region(large_tables, small_dir))
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if re.search(r"Exchange hashpartitioning\(customer_id#\d+L?, ", line)]
    for i in exchanges:
        below = lines[i + 1]
        assert "HashAggregate" in below, f"customer exchange not fed by an aggregate: {below}"
    assert exchanges
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_change_logs_are_exchanged_once_on_order_number(large_tables, small_dir):
    plan = _plan(market_jobs.revenue_per_region(large_tables, small_dir))
    order_exchanges = re.findall(r"Exchange hashpartitioning\(order_number#\d+L?, \d+\)", plan)
    assert len(order_exchanges) == 2  # order lines and order headers, nothing else
