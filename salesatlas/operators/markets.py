"""Measuring geographic markets: customers, revenue, rankings.

Order lines are the large table and a single customer may own a large share
of all orders. Every measure is therefore pre-aggregated along the way:
lines are summed per order inside the ``order_number`` partitioning that the
change-log merge already produced, orders are summed per customer with a
map-side partial aggregate, and only then does the (customer-sized) result
meet the segment table. A hot customer becomes one row per task before any
shuffle on ``customer_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


MONEY = "decimal(28,2)"


def order_revenue(current_items: DataFrame) -> DataFrame:
    """Per order: exact revenue (NULLs ignored) and number of lines."""
    return current_items.groupBy("order_number").agg(
        F.sum("revenue_usd").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )


def customer_revenue(current_items: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Per customer with at least one line: exact revenue and line count."""
    orders = current_orders.select("order_number", "customer_id").where(F.col("customer_id").isNotNull())
    return (
        order_revenue(current_items).join(orders, "order_number")
        .groupBy("customer_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))
    )


def ordering_customers(current_orders: DataFrame) -> DataFrame:
    """Distinct customers with at least one current order."""
    return current_orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()


def customers_per_region(segments: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Distinct ordering customers per market; markets without orders have no row."""
    return (
        segments.select("customer_id", F.col("cluster_name").alias("region"))
        .join(ordering_customers(current_orders), "customer_id")
        .groupBy("region")
        .agg(F.count_distinct("customer_id").alias("total_customers"))
    )


def revenue_per_region(segments: DataFrame, cust_revenue: DataFrame) -> DataFrame:
    """Exact revenue per market over all dates, in USD.

    A customer with points in two markets contributes its whole revenue to
    each; one joined row per segment row, as a plain join would give.
    """
    return (
        segments.select("customer_id", F.col("cluster_name").alias("region"))
        .join(cust_revenue, "customer_id")
        .groupBy("region")
        .agg(F.sum("revenue").cast(MONEY).alias("total_revenue"))
    )


def primary_market(revenue: DataFrame, customers: DataFrame) -> DataFrame:
    """The market with the highest revenue, then most customers, then name."""
    return (
        revenue.join(customers, "region", "left")
        .select("region", F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers"),
                "total_revenue")
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("total_customers").desc(), F.col("region").asc())
        .limit(1)
    )


def market_summary(segments: DataFrame, customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """One row per market: located and ordering customers, revenue and share."""
    located = segments.groupBy(F.col("cluster_name").alias("region")).agg(
        F.count_distinct("customer_id").alias("located_customers")
    )
    all_markets = Window.partitionBy()  # one row per market: a handful of rows
    total = F.sum("total_revenue").over(all_markets)
    return (
        located.join(customers, "region", "left").join(revenue, "region", "left")
        .select(
            "region", "located_customers",
            F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("ordering_customers"),
            F.coalesce("total_revenue", F.lit(0).cast(MONEY)).cast(MONEY).alias("total_revenue"),
        )
        .withColumn("revenue_share", F.when(total != 0, F.col("total_revenue").cast("double") / total.cast("double")))
    )


def segment_report(segments: DataFrame, customers: DataFrame, cust_revenue: DataFrame) -> DataFrame:
    """Customers and revenue per market and located city, for the map."""
    return (
        segments.join(customers.select("customer_id", "city"), "customer_id")
        .join(cust_revenue.select("customer_id", "revenue"), "customer_id", "left")
        .groupBy(F.col("cluster_name").alias("region"), "city", "latitude", "longitude")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        )
    )


def revenue_per_region_year(segments: DataFrame, current_items: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Revenue per market and order year; orders without a date are left out."""
    orders = current_orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "order_number", "customer_id", F.year("order_date").alias("order_year")
    )
    per_customer_year = (
        order_revenue(current_items).join(orders, "order_number")
        .groupBy("customer_id", "order_year").agg(F.sum("revenue").alias("revenue"))
    )
    return (
        segments.select("customer_id", F.col("cluster_name").alias("region"))
        .join(per_customer_year, "customer_id")
        .groupBy("region", "order_year")
        .agg(F.sum("revenue").cast(MONEY).alias("total_revenue"))
    )


def revenue_per_country_year(customers: DataFrame, current_items: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Revenue and line count per customer country and order year."""
    orders = current_orders.where(F.col("customer_id").isNotNull()).select(
        "order_number", "customer_id", F.year("order_date").alias("order_year")
    )
    per_customer_year = (
        order_revenue(current_items).join(orders, "order_number")
        .groupBy("customer_id", "order_year")
        .agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))
    )
    return (
        customers.select("customer_id", "country")
        .join(per_customer_year, "customer_id")
        .groupBy("country", "order_year")
        .agg(F.sum("revenue").cast(MONEY).alias("total_revenue"), F.sum("lines").cast("bigint").alias("lines"))
    )


def top_n(df: DataFrame, group: str, order: list, n: int, rank_col: str = "rank", buckets: int = 64,
          bucket_key: str | None = None) -> DataFrame:
    """Top ``n`` rows per group without gathering a whole group in one task.

    Rows are first ranked inside (group, hash bucket) sub-groups and only each
    sub-group's top ``n`` survive; the final ranking per group then sees at
    most ``buckets * n`` rows. Ranks are 1..n without gaps; ``order`` must
    make them unique.
    """
    key = bucket_key or df.columns[0]
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    first = Window.partitionBy(group, "_bucket").orderBy(*order)
    pruned = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= n).drop("_r", "_bucket")
    final = Window.partitionBy(group).orderBy(*order)
    return pruned.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= n)


def product_revenue(segments: DataFrame, current_items: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Exact revenue of each product in each market; NULL if no line has a known one."""
    per_order_product = (
        current_items.where(F.col("product_id").isNotNull())
        .groupBy("order_number", "product_id").agg(F.sum("revenue_usd").alias("revenue"))
    )
    orders = current_orders.where(F.col("customer_id").isNotNull()).select("order_number", "customer_id")
    per_customer_product = (
        per_order_product.join(orders, "order_number")
        .groupBy("customer_id", "product_id").agg(F.sum("revenue").alias("revenue"))
    )
    return (
        segments.select("customer_id", F.col("cluster_name").alias("region"))
        .join(per_customer_product, "customer_id")
        .groupBy("region", "product_id").agg(F.sum("revenue").cast(MONEY).alias("revenue"))
    )


def revenue_depending_on_materials(per_product: DataFrame, bom: DataFrame, region_revenue: DataFrame) -> DataFrame:
    """Revenue of each market that would be lost without each material, and its share of the market.

    ``per_product`` comes from ``product_revenue``, so the bill of materials
    meets one row for each market and product instead of every order line. A
    product counts in full for each of its materials, once for repeated bill rows.
    """
    needs = bom.select("product_id", "mat_id").distinct()
    total = F.col("total_revenue")
    return (
        per_product.join(needs, "product_id").groupBy("region", "mat_id")
        .agg(F.count(F.lit(1)).alias("products"), F.sum("revenue").cast(MONEY).alias("revenue_usd"))
        .join(region_revenue, "region")
        .select("region", "mat_id", "products", "revenue_usd",
                F.when(total != 0, F.col("revenue_usd").cast("double") / total.cast("double")).alias("revenue_share"))
    )


def top_products_per_region(segments: DataFrame, current_items: DataFrame, current_orders: DataFrame,
                            products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue in each market."""
    per_region_product = product_revenue(segments, current_items, current_orders).where(F.col("revenue").isNotNull())
    ranked = top_n(per_region_product, "region", [F.col("revenue").desc(), F.col("product_id").asc()], n,
                   bucket_key="product_id")
    return ranked.join(products.select("product_id", "prod_descr"), "product_id", "left").select(
        "region", F.col("rank").cast("int").alias("rank"), "product_id", "prod_descr", "revenue"
    )


def top_customers_in_region(segments: DataFrame, cust_revenue: DataFrame, customers: DataFrame,
                            region: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the highest revenue in the given one-row region."""
    in_region = segments.join(region.select(F.col("region").alias("cluster_name")), "cluster_name", "left_semi")
    per_customer = (
        in_region.select("customer_id").join(cust_revenue, "customer_id")
        .groupBy("customer_id").agg(F.sum("revenue").cast(MONEY).alias("revenue"))
        .where(F.col("revenue").isNotNull())
        .withColumn("_all", F.lit(0))
    )
    ranked = top_n(per_customer, "_all", [F.col("revenue").desc(), F.col("customer_id").asc()], n,
                   bucket_key="customer_id")
    return ranked.join(customers.select("customer_id", "city"), "customer_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "customer_id", "city", "revenue"
    )


def approx_order_value_percentiles(segments: DataFrame, current_items: DataFrame, current_orders: DataFrame,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of order value per market.

    ``percentile_approx`` keeps a mergeable sketch per market, so a market's
    orders are summarized map-side instead of gathered; its rank error is at
    most ``1 / accuracy`` of the market's orders.
    """
    values = (
        current_items.where(F.col("revenue_usd").isNotNull())
        .groupBy("order_number").agg(F.sum("revenue_usd").cast("double").alias("order_value"))
    )
    orders = current_orders.where(F.col("customer_id").isNotNull()).select("order_number", "customer_id")
    q = F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy)
    # A customer may have several points in one market; its orders count once there.
    regions = segments.select("customer_id", F.col("cluster_name").alias("region")).distinct()
    return (
        values.join(orders, "order_number").join(regions, "customer_id")
        .groupBy("region").agg(q.alias("q"))
        .select("region", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_top_products_per_region(segments: DataFrame, current_items: DataFrame, current_orders: DataFrame,
                                   share: float = 0.01, cells: int = 1 << 16) -> DataFrame:
    """Products whose units sold reach ``share`` of their market's units.

    Units are first summed per market and hash cell of the product, a summary
    of at most ``cells`` rows a market however many products there are. A
    product can reach the share only in a cell that does, and at most
    ``1 / share`` cells of a market do. Only the lines of products in these
    cells are summed per product, so the units reported are exact.
    """
    cell = F.pmod(F.xxhash64("product_id"), F.lit(cells)).cast("int")
    lines = (
        current_items.where(F.col("product_id").isNotNull() & (F.col("sales_quantity") > 0))
        .select("order_number", "product_id", cell.alias("cell"), F.col("sales_quantity").alias("units"))
    )
    # A customer with several points in a market counts once for each, as in the revenue reports.
    placed = current_orders.select("order_number", "customer_id").join(
        segments.select("customer_id", F.col("cluster_name").alias("region")), "customer_id")

    per_cell = lines.join(placed, "order_number").groupBy("region", "cell").agg(F.sum("units").alias("units"))
    heavy = (
        per_cell.withColumn("total", F.sum("units").over(Window.partitionBy("region")))  # at most ``cells`` rows each
        .where(F.col("units") >= F.col("total") * share).select("region", "cell", "total").collect()
    )
    if not heavy:
        return placed.sparkSession.createDataFrame([], "region string, product_id bigint, approx_units bigint")
    heavy_cells = placed.sparkSession.createDataFrame(heavy, "region string, cell int, total bigint")
    candidates = lines.where(F.col("cell").isin(sorted({r.cell for r in heavy})))
    return (
        candidates.join(placed, "order_number").join(F.broadcast(heavy_cells), ["region", "cell"])
        .groupBy("region", "product_id").agg(F.sum("units").alias("units"), F.first("total").alias("total"))
        .where(F.col("units") >= F.col("total") * share)
        .select("region", "product_id", F.col("units").cast("bigint").alias("approx_units"))
    )
