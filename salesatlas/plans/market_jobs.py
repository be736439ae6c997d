"""Ready-to-run jobs: measuring and ranking the geographic markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesatlas.operators import activity, markets
from salesatlas.plans.context import Run


def _customer_revenue(run: Run) -> DataFrame:
    return markets.customer_revenue(run.current_items, run.current_orders)


def customers_per_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with at least one order, per market."""
    run = Run(spark, source_dir)
    return markets.customers_per_region(run.segments, run.current_orders)


def revenue_per_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue per market over all dates (USD)."""
    run = Run(spark, source_dir)
    return markets.revenue_per_region(run.segments, _customer_revenue(run))


def primary_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """The market with the highest revenue, then the most ordering customers."""
    run = Run(spark, source_dir)
    revenue = markets.revenue_per_region(run.segments, _customer_revenue(run))
    return markets.primary_market(revenue, markets.customers_per_region(run.segments, run.current_orders))


def market_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Located and ordering customers, revenue and revenue share per market."""
    run = Run(spark, source_dir)
    return markets.market_summary(
        run.segments,
        markets.customers_per_region(run.segments, run.current_orders),
        markets.revenue_per_region(run.segments, _customer_revenue(run)),
    )


def segment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and revenue per market and located city, stored for the map."""
    run = Run(spark, source_dir)
    report = markets.segment_report(run.segments, run.repaired_customers, _customer_revenue(run))
    return run.publish("segment_report", report)


def revenue_per_region_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per market and order year."""
    run = Run(spark, source_dir)
    return markets.revenue_per_region_year(run.segments, run.current_items, run.current_orders)


def revenue_per_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and lines per customer country and order year."""
    run = Run(spark, source_dir)
    return markets.revenue_per_country_year(run.extract("customer_attr"), run.current_items, run.current_orders)


def top_products_per_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest revenue in each market."""
    run = Run(spark, source_dir)
    return markets.top_products_per_region(run.segments, run.current_items, run.current_orders,
                                           run.extract("product_text"))


def top_customers_in_primary_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty customers with the highest revenue in the primary market."""
    run = Run(spark, source_dir)
    cust_revenue = _customer_revenue(run)
    revenue = markets.revenue_per_region(run.segments, cust_revenue)
    top = markets.primary_market(revenue, markets.customers_per_region(run.segments, run.current_orders))
    return markets.top_customers_in_region(run.segments, cust_revenue, run.repaired_customers, top)


def revenue_depending_on_materials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of each market that depends on each material, to see which shortage hurts most."""
    run = Run(spark, source_dir)
    return markets.revenue_depending_on_materials(
        markets.product_revenue(run.segments, run.current_items, run.current_orders),
        run.extract("product_mat"),
        markets.revenue_per_region(run.segments, _customer_revenue(run)),
    )


def _monthly_summaries(run: Run) -> DataFrame:
    """The stored summary of each market and month; only months whose orders changed are summarized anew."""
    orders = run.kept("valued_orders", ["sales_orders", "order_items"], lambda: activity.valued_orders(
        run.current_items, run.current_orders).sortWithinPartitions("month"))
    layout = f"customers-{activity.CUSTOMER_CELLS}-values-{activity.VALUE_SIZE}"
    return activity.renewed_summaries(activity.placed_orders(orders, run.segments), run.path("market_months", layout))


def rolling_market_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, customers and typical order value per market over the last twelve months, month by month."""
    return activity.rolling_activity(_monthly_summaries(Run(spark, source_dir)))


def approx_customers_per_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated ordering customers per market, from the monthly summaries."""
    return activity.approx_customers(_monthly_summaries(Run(spark, source_dir)))


def approx_order_value_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per market, from the monthly summaries."""
    return activity.approx_order_values(_monthly_summaries(Run(spark, source_dir)))


def approx_top_products_per_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products selling at least 1% of their market's units."""
    run = Run(spark, source_dir)
    return markets.approx_top_products_per_region(run.segments, run.current_items, run.current_orders)
