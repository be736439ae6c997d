"""Monthly summaries of markets against all orders, and their renewal."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from salesatlas.operators import activity
from salesatlas.plans import market_jobs, sql_equivalents as sql

from helpers import duckdb_rows

ORDERS = "order_number long, customer_id long, month date, value double"


def _months_between(a: dt.date, b: dt.date) -> int:
    return 12 * (b.year - a.year) + b.month - a.month


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rolling_activity_within_its_bounds(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    orders = [r for r in duckdb_rows(source, sql.PLACED_ORDERS) if r[3] is not None]
    spans = {region: [r[3] for r in orders if r[0] == region] for region in {r[0] for r in orders}}
    got = market_jobs.rolling_market_activity(spark, source).collect()
    assert len(got) == len({(r.region, r.month) for r in got})
    assert len(got) == sum(_months_between(min(months), max(months)) + 1 for months in spans.values())
    for row in got:
        window = [o for o in orders if o[0] == row.region and 0 <= _months_between(o[3], row.month) < 12]
        customers, values = len({o[2] for o in window}), [o[4] for o in window if o[4] is not None]
        assert row.orders == len(window)
        assert abs(row.approx_customers - customers) <= 0.05 * customers
        if values:
            median, n = row.approx_median_value, len(values)
            assert median in values
            assert sum(v < median for v in values) <= 0.51 * n and sum(v <= median for v in values) >= 0.49 * n
        else:
            assert row.approx_median_value is None


def test_months_without_orders_and_orders_without_value(spark):
    placed = spark.createDataFrame(
        [(1, 7, dt.date(2020, 1, 1), None, "Asia"), (2, 7, dt.date(2021, 3, 1), 5.0, "Asia"), (3, 8, None, 9.0, "Asia")],
        ORDERS + ", region string")
    rows = {r.month: r[2:] for r in activity.rolling_activity(activity.summarize(placed)).collect()}
    assert len(rows) == 15
    assert rows[dt.date(2020, 12, 1)] == (1, 1, None)
    assert rows[dt.date(2021, 1, 1)] == (0, 0, None)
    assert rows[dt.date(2021, 3, 1)] == (1, 1, 5.0)
    assert activity.approx_customers(activity.summarize(placed)).first().approx_customers == 2


def test_only_changed_months_are_summarized_again(spark, scratch):
    def placed(*rows):
        return spark.createDataFrame([(*r, "Europe") for r in rows], ORDERS + ", region string")

    root = os.path.join(scratch, "months")
    jan, feb, mar = (dt.date(2020, m, 1) for m in (1, 2, 3))
    first = [(1, 1, jan, 10.0), (2, 2, feb, 20.0), (3, 3, None, 30.0), (4, 4, mar, 1.0)]
    activity.renewed_summaries(placed(*first), root)
    activity.renewed_summaries(placed(*reversed(first)), root)
    assert [n for n in os.listdir(root)] == ["version=1"]
    # The stored summary of January is marked, so that a kept one can be told from a new one.
    marked = spark.read.parquet(f"{root}/version=1").replace(1, 100, subset=["valued"])
    marked.write.parquet(f"{root}/version=2")
    second = [(1, 1, jan, 10.0), (2, 2, feb, 21.0), (3, 3, None, 31.0)]
    rows = {r.month: r for r in activity.renewed_summaries(placed(*second), root).collect()}
    assert {month: r.valued for month, r in rows.items()} == {jan: 100, feb: 1, None: 1}
    assert {r.region: r.p99 for r in activity.approx_order_values(activity.summarize(placed(*second))).collect()} == {"Europe": 31.0}


def test_no_orders(spark, scratch):
    none = spark.createDataFrame([], ORDERS + ", region string")
    for _ in range(2):
        assert activity.rolling_activity(activity.renewed_summaries(none, os.path.join(scratch, "none"))).count() == 0
