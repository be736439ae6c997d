"""Approximate market measures stay within their stated bounds of the exact ones."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from salesatlas.operators import markets
from salesatlas.plans import market_jobs
from salesatlas.plans.context import Run


def _run(spark, data_root):
    return Run(spark, f"{data_root}/sf0.01")


def test_approx_customers_within_five_percent(spark, data_root):
    run = _run(spark, data_root)
    exact = {r.region: r.total_customers for r in markets.customers_per_region(run.segments, run.current_orders).collect()}
    approx = {r.region: r.approx_customers
              for r in market_jobs.approx_customers_per_region(spark, run.source_dir).collect()}
    assert set(approx) == set(exact)
    for region, n in exact.items():
        assert approx[region] >= 1 and abs(approx[region] - n) <= 0.05 * n


def test_percentiles_are_order_values_near_the_exact_rank(spark, data_root):
    run = _run(spark, data_root)
    got = {r.region: r for r in market_jobs.approx_order_value_percentiles(spark, run.source_dir).collect()}
    values = (
        run.current_items.where(F.col("revenue_usd").isNotNull())
        .groupBy("order_number").agg(F.sum("revenue_usd").cast("double").alias("v"))
        .join(run.current_orders.select("order_number", "customer_id"), "order_number")
        .join(run.segments.select("customer_id", F.col("cluster_name").alias("region")), "customer_id")
        .select("region", "v").collect()
    )
    by_region: dict = {}
    for r in values:
        by_region.setdefault(r.region, []).append(r.v)
    for region, vs in by_region.items():
        vs.sort()
        n = len(vs)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = max(1, math.ceil(q * n))
            value = getattr(got[region], name)
            ranks = [i + 1 for i, v in enumerate(vs) if abs(v - value) < 1e-6]
            assert ranks, f"{region} {name} is not an order value"
            assert min(abs(rk - exact_rank) for rk in ranks) <= 0.01 * n + 1


def test_heavy_hitters_meet_the_bounds(spark, data_root):
    run = _run(spark, data_root)
    got = {(r.region, r.product_id): r.approx_units for r in markets.approx_top_products_per_region(
        run.segments, run.current_items, run.current_orders).collect()}
    units = (
        run.current_items.where(F.col("product_id").isNotNull() & (F.col("sales_quantity") > 0))
        .join(run.current_orders.select("order_number", "customer_id"), "order_number")
        .join(run.segments.select("customer_id", F.col("cluster_name").alias("region")), "customer_id")
        .groupBy("region", "product_id").agg(F.sum("sales_quantity").alias("u")).collect()
    )
    totals: dict = {}
    for r in units:
        totals[r.region] = totals.get(r.region, 0) + r.u
    for r in units:
        n = totals[r.region]
        if r.u >= 0.01 * n:
            assert (r.region, r.product_id) in got
        if (r.region, r.product_id) in got:
            assert r.u >= 0.005 * n
            assert abs(got[(r.region, r.product_id)] - r.u) <= 0.005 * n
