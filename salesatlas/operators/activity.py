"""Order activity of markets, from one stored summary per market and month.

A summary holds the number of orders, a sketch of their distinct customers and
a sketch of their values. Sketches of several months merge into one, so any
span of months is measured without reading its orders again. A summary has a
fixed greatest size, however many orders it covers.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesatlas.sources.tables import child_names, path_exists, replace_table

#: Base-2 logarithm of the distinct-count sketch's cells: a standard error of 0.8 %.
CUSTOMER_CELLS = 14
#: Size of the quantile sketch: ranks are wrong by less than 0.3 % of the orders in 99 of 100 cases.
VALUE_SIZE = 1000


def valued_orders(current_items: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Orders of known customers with the month of their date and their value.

    The month is NULL without a date, and the value without any known revenue.
    """
    values = current_items.groupBy("order_number").agg(F.sum("revenue_usd").cast("double").alias("value"))
    orders = current_orders.where(F.col("customer_id").isNotNull()).select(
        "order_number", "customer_id", F.trunc("order_date", "month").alias("month"))
    return orders.join(values, "order_number", "left")


def placed_orders(orders: DataFrame, segments: DataFrame) -> DataFrame:
    """Each order once in every market of its customer."""
    return orders.join(segments.select("customer_id", F.col("cluster_name").alias("region")).distinct(), "customer_id")


def _state() -> Column:
    """Changes when an order of the group is added, removed or altered."""
    row = F.xxhash64("order_number", "customer_id", "value").cast("decimal(20,0)")
    return F.concat_ws(":", F.count(F.lit(1)), F.sum(row)).alias("state")


def summarize(placed: DataFrame) -> DataFrame:
    """One summary per market and month; orders without a date have one of their own."""
    return placed.groupBy("region", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.count("value").alias("valued"),
        F.hll_sketch_agg("customer_id", CUSTOMER_CELLS).alias("customers"),
        F.kll_sketch_agg_double("value", VALUE_SIZE).alias("values"), _state(),
    )


def _in_months(months: set) -> Column:
    known = F.col("month").isin([m for m in months if m is not None])
    return known | F.col("month").isNull() if None in months else known


def renewed_summaries(placed: DataFrame, root: str) -> DataFrame:
    """The summaries stored under ``root``, brought up to date with the orders.

    Only months whose orders differ from those of the last call are summarized
    again. Each update is a new version in a folder of its own, so one that
    stops half-way leaves the version before it in use.
    """
    spark = placed.sparkSession

    def states(df: DataFrame) -> dict:  # one row per market and month
        return {(r.region, r.month): r.state for r in df.select("region", "month", "state").collect()}

    versions = [int(name.removeprefix("version=")) for name in child_names(spark, root)]
    finished = [v for v in versions if path_exists(spark, os.path.join(root, f"version={v}", "_SUCCESS"))]
    now = states(placed.groupBy("region", "month").agg(_state()))
    if not finished:
        return replace_table(summarize(placed), os.path.join(root, f"version={max(versions, default=0) + 1}"))
    stored = spark.read.parquet(os.path.join(root, f"version={max(finished)}"))
    before = states(stored)
    changed = {month for region, month in before.keys() | now.keys()
               if before.get((region, month)) != now.get((region, month))}
    if not changed:
        return stored
    renewed = stored.where(~F.coalesce(_in_months(changed), F.lit(False))).unionByName(summarize(placed.where(_in_months(changed))))
    return replace_table(renewed.coalesce(1), os.path.join(root, f"version={max(versions) + 1}"))


def _quantile(sketch: str, rank: float) -> Column:
    return F.kll_sketch_get_quantile_double(sketch, F.lit(rank))


def rolling_activity(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Orders, customers and median order value of the last ``months`` months, for each market and month.

    A market has a row for every month from its first order to its last.
    Earlier windows than the first full one are shorter.
    """
    dated = summaries.where("month is not null")
    step = F.expr("interval 1 month")
    span = dated.groupBy("region").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    calendar = span.select("region", F.explode(F.sequence("first", "last", step)).alias("month"))
    reached = F.explode(F.sequence("month", F.add_months("month", months - 1), step)).alias("month")
    windows = dated.select("region", "orders", "valued", "customers", "values", reached).groupBy("region", "month").agg(
        F.sum("orders").alias("orders"), F.sum("valued").alias("valued"),
        F.hll_union_agg("customers").alias("customers"), F.kll_merge_agg_double("values").alias("values"))
    customers = F.greatest(F.hll_sketch_estimate("customers"), F.lit(1))
    return calendar.join(windows, ["region", "month"], "left").select(
        "region", "month", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.when(F.col("orders") > 0, customers).otherwise(0).alias("approx_customers"),
        F.when(F.col("valued") > 0, _quantile("values", 0.5)).alias("approx_median_value"),
    )


def approx_customers(summaries: DataFrame) -> DataFrame:
    """Estimated ordering customers per market over all dates."""
    found = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return summaries.groupBy("region").agg(F.greatest(found, F.lit(1)).alias("approx_customers"))


def approx_order_values(summaries: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per market over all dates."""
    merged = summaries.where("valued > 0").groupBy("region").agg(F.kll_merge_agg_double("values").alias("values"))
    return merged.select("region", *(_quantile("values", q / 100).alias(f"p{q}") for q in (50, 90, 99)))
